from __future__ import annotations

import re

from rentwise.llm.quality import Rule, quality_verdicts

from .conftest import prose


def by_hand(text):
    """The counts of one text, one window and one line at a time."""
    found = [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]
    places = {}
    for i in range(len(found) - 7):
        places.setdefault(tuple(found[i:i + 8]), []).append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_those_by_hand(make_docs, odd_rows):
    passage = prose(1, 12)
    rows = odd_rows + [(20, f"{passage} # {passage}\n{passage} $$"), (21, " ".join(["same"] * 30)), (22, "é ö | <b>")]
    got = quality_verdicts(make_docs(rows)).collect()
    measured = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got]
    assert sorted(measured, key=str) == sorted([(i, *by_hand(t)) for i, t in rows], key=str)


def test_verdict_follows_the_threshold_table(make_docs):
    text = "the " + prose(2, 30) + " of the"
    docs = make_docs([(1, text), (2, text.replace(" ", "### ")), (3, "too short"), (4, None)])
    assert {r.doc_id: (r.base_failed, r.kept) for r in quality_verdicts(docs).collect()} == {
        1: (False, True), 2: (False, False), 3: (True, False), 4: (True, False)}
    strict = quality_verdicts(docs, (Rule("mean_word_chars", 0, 1),))
    assert not any(r.kept for r in strict.collect())


def test_empty_table(make_docs):
    assert quality_verdicts(make_docs([])).count() == 0
