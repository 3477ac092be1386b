from __future__ import annotations

from rentwise.llm.decontamination import contaminated

from .conftest import prose

# Exercises and texts are made up for these tests.
EXERCISE = "yesterday Anna bought 12 apples and gave 5 of them to Bob so how many apples does Anna still have after 3 days"


def found(make_docs, spark, docs, items):
    benchmark = spark.createDataFrame([(*i, "extra") for i in items], "item_id long, text string, doc_id string")
    return {(r.doc_id, r.item_id): r for r in contaminated(make_docs(docs), benchmark).collect()}


def test_copies_and_new_parameters(make_docs, spark, odd_rows):
    other = EXERCISE.replace("12", "40").replace("5 ", "7 ").replace("Anna", "Maria").replace("Bob", "Tom")
    mixed = other.replace("does Maria", "does Tom")  # one slip leaves the rest of the exercise
    docs = odd_rows + [(20, f"{prose(1, 50)} {EXERCISE} {prose(2, 50)}"), (21, f"{prose(3, 30)}. {other}"), (22, mixed),
                       (23, prose(4, 200)), (24, " ".join(EXERCISE.split()[:9]))]
    got = found(make_docs, spark, docs, [(1, EXERCISE), (2, None), (3, ""), (4, prose(9, 40))])
    assert set(got) == {(20, 1), (21, 1), (22, 1)}
    assert not got[20, 1].reworded and got[21, 1].reworded
    assert got[20, 1].first_word == 50


def test_conflicting_parameters_cost_only_their_windows(make_docs, spark):
    item = "take 5 red balls out of the box then put 5 blue ones back and count the 3 or 4 left over"
    docs = [(1, item.replace("put 5", "put 6")), (2, item.replace("3 or 4", "5 or 5")),
            (3, "the 1 or 2 or 3 or 4 then we pay")]
    got = found(make_docs, spark, docs, [(1, item), (2, "the 7 or 7 or 7 or 7 then we pay")])
    assert set(got) == {(1, 1), (2, 1)}


def test_short_items_are_found_as_a_whole(make_docs, spark):
    docs = [(1, "what is love"), (2, "so what is love then"), (1, "what is love"), (3, "what is it to love")]
    assert set(found(make_docs, spark, docs, [(7, "What is love?")])) == {(1, 7), (2, 7)}


def test_an_edited_word_does_not_hide_an_item(make_docs, spark):
    item = prose(5, 15)
    edited = [" ".join([*item.split()[:i], "edited", *item.split()[i + 1:]]) for i in range(15)]
    docs = [(i, f"{prose(50 + i, 30)} {text} {prose(80 + i, 30)}") for i, text in enumerate(edited)]
    docs.append((90, f"{prose(6, 30)} {' '.join(item.split()[4:11])} {prose(7, 30)}"))
    assert set(found(make_docs, spark, docs, [(1, item)])) == {(i, 1) for i in range(15)}


def test_empty_tables(make_docs, spark):
    assert found(make_docs, spark, [], [(1, EXERCISE)]) == {}
    assert found(make_docs, spark, [(1, EXERCISE)], []) == {}
