"""Exact de-duplication against plain grouping of the texts."""

import hashlib
from collections import defaultdict

from tests.llm.conftest import by_id
from tidemark.llm import exact_copies

TEXTS = ["a", "b", None, "", "a", "A", "a ", "x" * 100_000, "x" * 100_000, "é", "é"] + ["hot"] * 40


def test_marks_match_plain_grouping(corpus):
    groups = defaultdict(list)
    for place, text in enumerate(TEXTS):
        groups[text or ""].append(place)
    marked = by_id(exact_copies.mark_copies(corpus(TEXTS), bucket_keys=2))
    assert len(marked) == len(TEXTS)
    for text, ids in groups.items():
        for i in ids:
            row = marked[i]
            assert (row.keep_id, row.group_size, row.kept) == (max(ids), len(ids), i == max(ids))
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_dropping_keeps_one_row_per_text_and_all_columns(corpus):
    docs = corpus(TEXTS + [(999, "twice"), (999, "twice")])
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({t or "" for t in TEXTS} | {"twice"})


def test_empty_table(corpus):
    assert exact_copies.mark_copies(corpus([])).count() == 0


def test_directory_doubles_until_buckets_fit():
    directory = exact_copies.bucket_directory({0: 5, 1: 5, 40_000: 3}, 6)
    cells = 1 << exact_copies.CELL_BITS
    assert len(directory) == cells                      # cells 0 and 1 part on the last bit only
    assert directory[:2] == [(0, 1), (1, 1)]
    assert directory[40_000] == (cells // 2, cells // 2)  # never split
    assert exact_copies.bucket_directory({}, 6) == [(0, cells)]
