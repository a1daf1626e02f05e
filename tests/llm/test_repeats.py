"""Removal of repeats against a table of all 400-byte strings."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import by_id
from tidemark.llm import repeats


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 400] for t in data for i in range(len(t) - 399))
    for t in data:
        gone = [False] * len(t)
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                gone[i:i + 400] = [True] * 400
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        left = bytes(b for b, g in zip(t, gone) if not g)
        yield len(t), sum(gone), spans, hashlib.sha256(left).hexdigest()


def test_suffix_order():
    draw = random.Random(5)
    for alphabet in ("a", "ab", "abcé"):
        for _ in range(30):
            text = "".join(draw.choices(alphabet, k=draw.randint(1, 60))).encode()
            expected = sorted(range(len(text)), key=lambda i: text[i:])
            assert repeats.suffix_order(text).tolist() == expected
            wanted = np.array([draw.random() < 0.2 for _ in text])
            order = repeats.suffix_order(text, wanted=wanted)
            assert order[wanted[order]].tolist() == [i for i in expected if wanted[i]]


@pytest.mark.parametrize("group", [2_000, 3])
def test_matches_brute_force(corpus, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    draw = random.Random(6)
    noise = lambda n: "".join(draw.choices("abcdefgh é\n", k=n))
    shared = [noise(n) for n in (395, 400, 401, 450, 900, 2500)]
    texts = [None, "", "short", "x" * 1200, "ab" * 700, noise(399)]
    for _ in range(40):
        parts = [noise(draw.randint(0, 500))]
        for _ in range(draw.randint(0, 2)):
            passage = draw.choice(shared)
            cut = draw.choice([0, 0, draw.randint(0, 60)])
            parts += [passage[cut:], noise(draw.choice([0, 1, 300]))]
        texts.append("".join(parts))
    texts += [texts[8], texts[8], texts[9] + "!", "short"]
    found = by_id(repeats.remove_repeats(corpus(texts)), "id")
    assert len(found) == len(texts)
    for i, expected in enumerate(brute_force(texts)):
        row = found[i]
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == expected, i


def test_anchors_do_not_depend_on_other_documents(monkeypatch):
    class Coarse(repeats.Stretches):
        """Tells pieces apart by eight bits only, so that many are equal in the others."""

        def hashes(self, starts, ends):
            found = super().hashes(starts, ends)
            return found & np.uint64(0x1FE00) if (ends - starts == repeats.PIECE).all() else found

    monkeypatch.setattr(repeats, "Stretches", Coarse)
    draw = random.Random(7)
    text, other = ("".join(draw.choices("abcdefgh", k=n)) for n in (400, 200_000))

    def core(*texts):
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
        found = next(repeats._stretches([batch]))
        return found["core"].to_pylist()[0]

    assert core(text) == core(text, other)


def test_query_returns_the_text_left(spark, tmp_path):
    draw = random.Random(8)
    noise = lambda n: "".join(draw.choices("abcdefgh", k=n))
    shared = noise(450)
    # The repeat begins within a character: é and ũ share their last byte.
    rows = [(1, "one é" + shared + "X end"), (2, "two ũ" + shared + "Y"), (3, "alone"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = by_id(repeats.remove_repeated_passages(spark, str(tmp_path)), "doc_id")
    assert {i: row.text for i, row in found.items()} == {
        1: "one \ufffdX end", 2: "two \ufffdY", 3: "alone", 4: ""}


def test_empty_table(corpus):
    assert repeats.remove_repeats(corpus([])).count() == 0
