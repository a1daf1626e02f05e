"""Periodic runs against a comparison of all periods, on small made-up texts."""

import hashlib
import random

import numpy as np
import pytest

from tests.llm.conftest import by_id
from tidemark.llm import periodic


def all_runs(words, least=12):
    """Every maximal stretch of each period, with the smallest period that it has."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def texts(seed, count=120):
    draw = random.Random(seed)
    made = []
    for _ in range(count):
        words = []
        while len(words) < draw.choice([5, 40, 150]):
            part = [draw.choice("abcdefgh"[:draw.choice([1, 2, 8])]) for _ in range(draw.randint(1, 12))]
            times = draw.choice([1, 1, 2, 3, 9])
            words += (part * times)[:len(part) * times - draw.randrange(len(part))]
        made.append(words)
    return made


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_runs_match_all_periods(corpus, seed, monkeypatch):
    monkeypatch.setattr(periodic, "SLICE", 3_000)
    made = texts(seed)
    rows = by_id(periodic.periodic_runs(corpus([" \t".join(words) for words in made])))
    for i, words in enumerate(made):
        expected = all_runs(words)
        assert [tuple(run) for run in rows[i].runs] == expected, words
        dropped = {at for start, length, period in expected for at in range(start + period, start + length)}
        assert rows[i].collapsed == " ".join(w for at, w in enumerate(words) if at not in dropped)


def test_suffix_array_and_prefixes():
    codes = np.array([0, *np.random.default_rng(1).integers(1, 4, 300), 9])
    order, place = periodic.suffix_array(codes)
    plain = sorted(range(len(codes)), key=lambda i: codes[i:].tolist())
    assert order.tolist() == plain and place[order].tolist() == list(range(len(codes)))
    shared = periodic.common_prefixes(codes, order, place)
    for slot in range(1, len(codes)):
        a, b = codes[order[slot - 1]:], codes[order[slot]:]
        n = min(len(a), len(b))
        assert shared[slot] == np.append(a[:n] != b[:n], True).argmax()


def test_odd_rows_and_digests(corpus):
    odd = [None, "", " \n\t ", "one", "same " * 50_000, "é" * 40_000, "a\u00a0b " * 12, "x y " * 6 + "z", "x y " * 5]
    docs = corpus([(i, text) for i, text in enumerate(odd)] + [(7, odd[7])]).withColumnRenamed("source", "runs")
    rows = periodic.run_digests(docs).collect()
    found = {row.doc_id: row for row in rows}
    assert len(rows) == len(odd) + 1
    empty = hashlib.sha256(b"").hexdigest()
    for i in (0, 1, 2):
        assert tuple(found[i])[1:] == (0, None, None, None, None, empty, empty)
    assert tuple(found[4])[1:6] == (1, 0, 50_000, 1, 50_000_000)
    assert found[4].collapsed_sha256 == hashlib.sha256(b"same").hexdigest()
    assert found[4].runs_sha256 == hashlib.sha256(b"0,50000,1\n").hexdigest()
    assert tuple(found[6])[1:6] == (1, 0, 12, 1, 12_000)
    assert tuple(found[7])[1:6] == (1, 0, 12, 2, 6_000)
    assert found[8].n_runs == 0


def test_empty_table(corpus):
    assert periodic.run_digests(corpus([])).count() == 0
