"""Packing: ids against whole-text tokenizing, sequences against their limits."""

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm import packing

ODD = [None, "", " ", "a", "It's  l'été\tÓ Ünï code\r\nΑΣ ΑΣ. ́x 12345 <|endoftext|> don't!", "東京 🙂🙂", "İ, i, é.) ß-a (x)! K&R e\u0301, ء.",
       "x" * 30_000]


def test_pieces_hold_every_id_once_and_fill_sequences(corpus):
    draw = random.Random(2)
    words = ["the", "tion", "ereat", "de", "and,", "Über.", "\n"]
    texts = ODD + [" ".join(draw.choices(words, k=draw.choice([3, 50, 400, 9000]))) for _ in range(150)]
    rows = packing.pack_documents(corpus(texts)).collect()
    tokenizer = Tokenizer.from_str(packing.read_tokenizer())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.LENGTH
    tokens = sum(r.length for r in rows)
    assert len(by_sequence) * packing.LENGTH < 1.05 * tokens + packing.LENGTH
    assert sorted(by_sequence) == list(range(len(by_sequence)))


def test_plan_places_the_demand_exactly():
    draw = random.Random(3)
    for capacity in (10, 256):
        demand = {draw.randint(1, capacity): draw.randint(1, 5000) for _ in range(60)}
        plan = packing.cutting_plan(demand, capacity)
        placed = defaultdict(int)
        for pattern, times in plan:
            assert sum(size * n for size, n in pattern.items()) <= capacity and times > 0
            for size, n in pattern.items():
                placed[size] += n * times
        assert placed == demand
    assert packing.cutting_plan({}, 10) == []


def test_short_pieces_fill_the_sequences(spark):
    draw = random.Random(4)
    for lengths in ([17] * 2400, [draw.choice([2, 17, 33, 200, 2100, 3000]) for _ in range(3000)]):
        pieces = spark.createDataFrame([(i, 0, n, 0, n) for i, n in enumerate(lengths)], packing.PIECES)
        filled = defaultdict(int)
        rows = packing.pack_pieces(pieces).collect()
        for r in rows:
            filled[r.sequence_id] += r.length
        assert sorted(r.doc_id for r in rows) == list(range(len(lengths)))
        assert max(filled.values()) <= packing.LENGTH
        long = sum(n > 2048 for n in lengths)   # no two of these share a sequence
        assert len(filled) == (long or 10)


def test_empty_table(corpus):
    assert packing.pack_documents(corpus([])).count() == 0
