from __future__ import annotations

import random

from rentwise.llm.lines import LineRuns, drop_common_lines, hashed_lines

from .conftest import prose

LONG = "A line that is long enough to be compared with others"


def test_common_lines_stay_in_the_last_document_only(make_docs, odd_rows):
    rows = [(i, f"own {i}\n  {LONG.upper() if i % 2 else LONG}\t\nend") for i in range(10, 16)]
    rare = [(i, f"{LONG} but rare") for i in range(20, 24)]
    every = rows + rare + odd_rows
    got = drop_common_lines([make_docs(every[:4]), make_docs(every[4:9]), make_docs(every[9:])]).collect()
    assert len(got) == len(every)
    texts = {r.doc_id: r.text for r in got if r.doc_id}
    assert texts[15] == rows[5][1]
    assert all(texts[i] == f"own {i}\nend" for i in range(10, 15))
    assert all(texts[i] == text for i, text in rare)
    assert {(r.n_lines, r.n_dropped) for r in got if r.doc_id in (1, 2)} == {(1, 0)}
    assert sum(r.n_dropped for r in got) == 5


def test_letters_outside_ascii_keep_their_case(make_docs):
    rows = [(i, LONG + (" É" if i < 4 else " é")) for i in range(8)]
    assert sum(r.n_dropped for r in drop_common_lines([make_docs(rows)]).collect()) == 0


def test_compacted_runs_hold_what_single_runs_held(make_docs):
    runs = LineRuns(fan_out=2)
    for day in range(5):
        runs.add(hashed_lines(make_docs([(day, LONG), (10 + day, f"{LONG} {day}")])))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert sorted((r.n_docs, r.keeper) for r in runs.merged().collect()) == [(1, 10), (1, 11), (1, 12), (1, 13), (1, 14), (5, 4)]


def test_known_lines_are_not_written_again(make_docs):
    runs = LineRuns()
    runs.add(hashed_lines(make_docs([(1, LONG), (2, LONG)])))
    runs.add(hashed_lines(make_docs([(3, f"{LONG}\n{LONG} new"), (0, LONG)])))
    assert [[(r.n_docs, r.keeper) for r in run.collect()] for run in runs.levels[0]] == [[(2, 2)], [(1, 3)]]
    assert [(r.n_docs, r.keeper) for r in runs.repeats[0].collect()] == [(2, 3)]


def by_hand(rows):
    """Every line of every document looked up in one dictionary."""
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))

    holders = {}
    for doc_id, text in rows:
        for line in {key(line) for line in (text or "").split("\n")}:
            holders.setdefault(line, []).append(doc_id)
    gone = {line: max(ids) for line, ids in holders.items() if len(line) >= 40 and len(ids) >= 5}
    return {doc_id: "\n".join(line for line in (text or "").split("\n") if gone.get(key(line), doc_id) == doc_id)
            for doc_id, text in rows}


def test_equals_a_plain_version_however_documents_arrive(make_docs):
    rng = random.Random(5)
    pool = [prose(i, 9 + i % 3) for i in range(12)] + ["", "short", f"\t{LONG} ", LONG.upper()]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(0, 6)) + [prose(100 + i, 12)]) if i % 9 else None) for i in range(40)]
    expected = by_hand(rows)
    assert expected != dict(rows)
    for size in (40, 9):
        batches = [make_docs(rows[i:i + size]) for i in range(0, 40, size)]
        assert {r.doc_id: r.text for r in drop_common_lines(batches).collect()} == expected
