from __future__ import annotations

from rentwise.llm.licenses import Template, scan_licenses


def labels(docs, **options):
    return {r.doc_id: r for r in scan_licenses(docs, **options).collect()}


def test_every_place_of_a_phrase_counts(make_docs, odd_rows):
    docs = make_docs(odd_rows + [
        (30, "x MIT License, mit-license; the MIT\nlicense"), (31, "CC BY-NC 4.0 and cc by"), (32, "summit license cc"),
        (33, "GNU General Public License, version 3.")])
    rows = scan_licenses(docs).collect()
    assert len(rows) == docs.count()
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score) for r in rows}
    assert got[30] == (8, 3, 1, 6, "mit", "mit", 1.0)
    assert got[31] == (8, 2, 0, 6, "cc-by", "cc-by,cc-by-nc", 1.0)
    assert got[32] == (3, 0, None, None, "", "", 0.0)
    assert got[33][1:] == (1, 0, 0, "gpl", "gpl,gpl-3", 1.0)
    assert got[1] == got[2] == got[3] == (0, 0, None, None, "", "", 0.0)


def test_altered_notices_are_found_and_likenesses_are_not(make_docs):
    notice = ("Redistribution and use in source and binary forms, with or without any modification, are permitted "
              "provided that all following conditions are met")
    got = labels(make_docs([(1, notice), (2, "use in source and binary forms is permitted"), (3, "apache license version 1.1")]))
    assert got[1].labels == "bsd" and 0.7 < got[1].score < 1
    assert got[2].labels == "" and got[3].labels == "apache"


def test_own_templates(make_docs):
    got = labels(make_docs([(1, "all rights reserved")]), templates=(Template("closed", "all rights reserved", True),))
    assert (got[1].n_base, got[1].base_labels) == (1, "closed")
