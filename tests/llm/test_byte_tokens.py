"""Byte-level tokens against whole-text encoding, and back to the same bytes."""

from zlib import compress

import numpy as np
import pyarrow as pa
import tiktoken

from tests.llm.conftest import by_id
from tidemark.llm import byte_tokens

# The vocabulary's own pattern, as its users give it to the encoding library.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ODD = [None, "", " ", "  \n\n  a", "it's they'll 'S ''s", "<|endoftext|>", "x" * 40_000, " " * 3_000, "1234 ½ Ⅷ",
       "é ß   　漢字かな 🙂🙂‍", "\x1c\x1d \x85 ᠎​", "a\x00b", "tab\t\tend \r\n"]


def whole_texts():
    table = byte_tokens.token_table(byte_tokens.read_ranks())
    return tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def test_matches_whole_text_encoding_and_round_trip(corpus, monkeypatch):
    monkeypatch.setattr(byte_tokens, "BLOCK", 2_000)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x30000)]))
    texts = ODD + [every[at:at + 97] for at in range(0, len(every), 970)] + [" the cat sat, the cat's mat\n" * 40] * 3
    ranks = byte_tokens.read_ranks()
    docs = corpus([(i, text) for i, text in enumerate(texts)] + [(3, texts[3]), (None, "no id")])
    rows = byte_tokens.decode(byte_tokens.encode(docs.withColumnRenamed("source", "block"), ranks), ranks).collect()
    whole = whole_texts()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.token_ids == whole.encode_ordinary(text), repr(text[:100])
        assert row.decoded == text.encode()


def test_unknown_and_missing_ids(spark):
    tokens = spark.createDataFrame([(1, None), (2, []), (3, [64, 10**6])], "doc_id long, token_ids array<int>")
    found = by_id(byte_tokens.decode(tokens, byte_tokens.read_ranks()))
    assert found[1].decoded == found[2].decoded == b""
    assert found[3].decoded.endswith("�".encode())


def test_empty_table(corpus):
    ranks = byte_tokens.read_ranks()
    assert byte_tokens.decode(byte_tokens.encode(corpus([]), ranks), ranks).count() == 0


def test_a_block_is_put_together_in_short_runs(monkeypatch):
    monkeypatch.setattr(byte_tokens, "RUN", 10)
    # 40 documents of 3 words; the block's two words have the ids 7 and 8, 9.
    def packed(*numbers):
        return byte_tokens._packed(np.array(numbers))
    block = pa.RecordBatch.from_pydict({
        "ids": [list(range(40))], "ends": [list(range(3, 121, 3))], "places": [packed(*[0, 1, 0] * 40)],
        "counts": [[compress(packed(1, 2))]], "found": [[compress(packed(7, 8, 9))]]})
    runs = list(byte_tokens._in_order(iter([block])))
    assert max(len(run) for run in runs) <= 4
    assert [row for run in runs for row in run.to_pylist()] == [{"id": i, "token_ids": [7, 8, 9, 7]} for i in range(40)]


def test_words_are_packed_for_the_way_to_their_encoder(corpus):
    words = [f"word{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyz'[i // 100]}" for i in range(600)]
    blocks = corpus([" ".join(words)] * 3).coalesce(1).select("doc_id", "text").mapInArrow(
        byte_tokens._blocks(4), "block long, ids array<long>, ends array<long>, places binary, words array<binary>")
    [block] = blocks.collect()
    assert sum(map(len, block.words)) < len(" ".join(words)) / 2
