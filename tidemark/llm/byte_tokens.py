"""Byte-level BPE encoding and decoding, with every distinct word encoded once.

A text is split into words by the vocabulary's pattern. Texts lie together in blocks; a
block keeps its distinct words and, for each position of its texts, the word's place among
them. Only the distinct words are exploded and shuffled, in buckets by their hash: each is
encoded once for the whole corpus, its ids go back to every block that holds it, and the
block puts them in order by position. So a word that makes up a twentieth of all text is
sent once per block, and the positions are never moved.

Decoding joins the ids with the table of token bytes. The vocabulary fixes that table's size,
so every task gets a copy.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import ROW_BITS, bucketed, read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The split pattern that the vocabulary was made with; white space is the Unicode property.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
                     r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
BLOCK = 8 << 20  # bytes of text in a block; a longer text is a block of its own
RUN = 1 << 18    # words or ids put together at a time; a longer text is put together on its own
BUCKETS = 4      # of words, for each shuffle partition; a task remembers the words of one bucket at a time
END = b"\xff"    # of a packed word; never part of UTF-8
UNKNOWN = "�".encode()


def read_ranks(folder: str | None = None) -> bytes:
    """The vocabulary file: a token's bytes in base 64 and its id on each line."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def token_table(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(number) for token, number in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    import tiktoken

    # Words come in already split, so the pattern takes each of them whole.
    return tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=token_table(ranks), special_tokens={})


def _runs(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """First row and end of each run of rows, cut each time the rows, of the given sizes, fill ``most``."""
    cuts = (np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most)) + 1).tolist()
    return ((first, last) for first, last in zip([0, *cuts], [*cuts, len(sizes)]) if last > first)


def _parts(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    for first, last in _runs(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), most):
        yield batch.slice(first, last - first)


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers with all their lowest bytes first, then the next ones: small numbers compress well."""
    return np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _joined(pieces: pa.Array) -> np.ndarray:
    """The numbers of all compressed ``pieces`` in a row."""
    return np.concatenate([np.empty(0, np.int32), *(_unpacked(decompress(piece)) for piece in pieces.to_pylist())])


def _list_of(column: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)


def _blocks(buckets: int):
    """Map documents (id, text) to blocks: distinct words by bucket, and by position each word's place among them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << ROW_BITS
        for batch in batches:
            for part in _parts(batch, pc.binary_length(batch.column(1)), BLOCK):
                known = defaultdict()
                known.default_factory = known.__len__       # a new word gets the next number
                found = [np.fromiter(map(known.__getitem__, WORD.findall(text.as_py() or "")), np.int32)
                         for text in part.column(1)]
                ends = np.cumsum([len(numbers) for numbers in found])
                words = [word.encode() for word in known]
                words = pa.table({"bucket": pa.array([crc32(word) % buckets for word in words], pa.int32()),
                                  "word": pa.array(words, pa.binary())})
                order = pc.sort_indices(words, [("bucket", "ascending"), ("word", "ascending")]).to_numpy()
                place = np.empty(len(order), np.int32)
                place[order] = np.arange(len(order))
                words = words.take(order)
                bounds = np.searchsorted(words["bucket"].to_numpy(), np.arange(buckets + 1))
                words = words["word"].to_pylist()
                packed = [compress(END.join(words[first:last])) if last > first else None
                          for first, last in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), *map(_list_of, (part.column(0), pa.array(ends, pa.int64()))),
                     pa.array([_packed(place[np.concatenate(found)])], pa.binary()),
                     _list_of(pa.array(packed, pa.binary()))],
                    ["block", "ids", "ends", "places", "words"])
                block += 1
    return run


def _taken(pieces: pa.Array, places: pa.Array, ends: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The pieces at ``places``, and where each document's content begins and the last one's ends."""
    taken = pieces.take(places)
    length = pc.binary_length if pa.types.is_binary(taken.type) else pc.list_value_length
    bounds = np.append(0, np.cumsum(length(taken).to_numpy(zero_copy_only=False), dtype=np.int64))
    return taken, pa.array(bounds[np.append(0, ends)], pa.int32())


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            ids, ends, counts, found = (batch.column(name).slice(row, 1).flatten()
                                        for name in ("ids", "ends", "counts", "found"))
            of_words = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(_joined(counts))), pa.int32()), pa.array(_joined(found)))
            places, bounds = _unpacked(batch.column("places")[row].as_py()), np.append(0, ends.to_numpy())
            for first, last in _runs(np.diff(bounds), RUN):
                start, end = bounds[first], bounds[last]
                taken, cuts = _taken(of_words, pa.array(places[start:end]), bounds[first + 1:last + 1] - start)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, last - first), pa.ListArray.from_arrays(cuts, taken.flatten())],
                    ["id", "token_ids"])


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``token_ids`` for every row of ``docs``; a null or empty text has no ids.

    Each row is encoded on its own, so repeated rows and ids, null ids and further columns
    do no harm. Special tokens are ordinary text.
    """
    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, last, known = _encoding(ranks), None, {}
        for batch in batches:
            counts, found = [], []
            for bucket, words in zip(batch.column(1).to_pylist(), batch.column(2)):
                if bucket != last:
                    last, known = bucket, {}
                words = decompress(words.as_py()).split(END)
                for word in words:
                    if word not in known:
                        known[word] = encoding.encode_ordinary(word.decode())
                ids = [known[word] for word in words]
                counts.append(compress(_packed(np.array(list(map(len, ids))))))
                found.append(compress(_packed(np.fromiter(chain.from_iterable(ids), np.int32))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(counts, pa.binary()), pa.array(found, pa.binary())],
                ["block", "bucket", "counts", "found"])

    kind = docs.schema[id_col].dataType.simpleString()
    buckets = BUCKETS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = bucketed(docs.select(id_col, text_col).mapInArrow(
        _blocks(buckets),
        f"block long, ids array<{kind}>, ends array<long>, places binary, words array<binary>"),
        "word-blocks", "block")
    words = blocks.select("block", F.posexplode("words").alias("bucket", "words")).where("words IS NOT NULL")
    found = words.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        encode_words, "block long, bucket int, counts binary, found binary").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "counts", "found"))).alias("found")).select(
        "block", "found.counts", "found.found")
    return blocks.drop("words").join(found, "block", "left").mapInArrow(_in_order, f"id {kind}, token_ids array<int>") \
        .withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, ranks: bytes, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """``id_col``, ``token_ids`` and ``decoded``, the text's bytes, for every row of ``tokens``.

    A null list counts as empty. An id that the vocabulary lacks gives U+FFFD.
    """
    kind = tokens.schema[id_col].dataType.simpleString()
    by_id = {number: token for token, number in token_table(ranks).items()}
    table = pa.array([by_id.get(number, UNKNOWN) for number in range(max(by_id) + 2)], pa.binary())

    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, pc.list_value_length(batch.column(1)), RUN):
                ids, ends = part.column(1).flatten(), np.cumsum(pc.list_value_length(part.column(1)).to_numpy())
                places = np.minimum(ids.to_numpy().view(np.uint32), len(table) - 1)
                taken, bounds = _taken(table, pa.array(places), ends)
                data = taken.buffers()[2] or pa.py_buffer(b"")
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.Array.from_buffers(pa.binary(), len(part), [None, bounds.buffers()[1], data])],
                    ["id", "token_ids", "decoded"])

    ids = F.coalesce(ids_col, F.array().cast("array<int>"))
    return tokens.select(id_col, ids).mapInArrow(join_bytes, f"id {kind}, token_ids array<int>, decoded binary") \
        .withColumnRenamed("id", id_col)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the number of its tokens, and digests of its ids and of the text decoded from them."""
    ranks = read_ranks()
    decoded = decode(encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
