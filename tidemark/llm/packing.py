"""Packing documents into fixed-length training sequences as a cutting-stock problem.

Documents are tokenized and cut into full sequences and a remainder. The remainders'
lengths form a histogram, and a linear program asks how often to use which pattern - a set
of lengths that fits one sequence - to place them all in the fewest sequences. Patterns are
generated as needed: a knapsack over the program's prices finds the one that would help
most. Short remainders keep their exact lengths and fill the room that the others leave, then
sequences of their own. The patterns are dealt to the pieces by their rank within a length.

Only the histogram reaches the driver; its size is fixed by the sequence length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import numbered, read_table, written

LENGTH = 4096
STEP = 16              # longer remainders are packed as if rounded up to a multiple of this
SHORT = 512            # below this, where rounding would waste much, lengths are exact
END_OF_DOCUMENT = 2
CACHED_WORDS = 1_000_000
SLICE = 1024            # documents tokenized at a time
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


# The tokenizer reads a letter and one of these marks as separate words, so a blank may part them.
# Not so after İ, whose lower case ends in a combining dot.
MARK_AFTER_LETTER = r"([A-Za-zÀ-ÖØ-öø-įı-ɏ])([.,;:!?$&#*)-])"


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    """The tokenizer and the words it has met, kept while the worker process lives."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition), {}


def _learn(words: list[str], tokenizer, known: dict[str, bytes]) -> None:
    """Add the ids of ``words``, which hold no blanks, to ``known``; many go in one call."""
    for first in range(0, len(words), 1000):
        part = words[first:first + 1000]
        found = tokenizer.encode(" ".join(part), add_special_tokens=False)
        places = np.fromiter((start for start, _ in found.offsets), np.int64)
        ends = 4 * np.searchsorted(places, np.cumsum(np.fromiter(map(len, part), np.int64) + 1))
        ids, start = np.array(found.ids, "<u4").tobytes(), 0
        for word, end in zip(part, ends.tolist()):
            known[word], start = ids[start:end], end


def tokenized(texts: pa.Array, tokenizer, known: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``texts`` in a row, and where each text's begin and the last one's end.

    Texts are cut at blanks and line ends, which the tokenizer drops and never reads across.
    Each word is tokenized once; ``known`` keeps its ids as little-endian 32-bit numbers.
    """
    if len(known) > CACHED_WORDS:
        known.clear()
    spaced = pc.replace_substring_regex(pc.fill_null(texts, ""), MARK_AFTER_LETTER, r"\1 \2")
    split = pc.split_pattern(pc.replace_substring(spaced, "\n", " "), " ")
    places = split.flatten().dictionary_encode()
    words = places.dictionary.to_pylist()
    _learn([word for word in words if word not in known], tokenizer, known)
    parts = [known[word] for word in words]
    sizes = np.fromiter(map(len, parts), np.int64) // 4
    ids, starts = np.frombuffer(b"".join(parts), "<u4"), np.cumsum(sizes) - sizes
    word = places.indices.to_numpy()
    ends = np.append(0, np.cumsum(sizes[word]))
    ids = ids[np.repeat(starts[word] - ends[:-1], sizes[word]) + np.arange(ends[-1])]
    bounds = split.offsets.to_numpy()
    return ids, ends[bounds - bounds[0]]


def document_pieces(docs: DataFrame, tokenizer_json: str, length: int = LENGTH,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids, with the end mark, cut every ``length`` ids: the columns of PIECES."""
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer, known = _tokenizer(tokenizer_json)
        for batch in batches:
            for first in range(0, len(batch), SLICE):
                part = batch.slice(first, SLICE)
                ids, bounds = tokenized(part.column(1), tokenizer, known)
                rows = []
                for doc_id, start, stop in zip(part.column(0).to_pylist(), bounds, bounds[1:]):
                    body = ids[start:stop].tobytes() + end
                    rows += [(doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(body) // 4)
                             for at in range(0, len(body), 4 * length)
                             for piece in (body[at:at + 4 * length],)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(id_col, text_col).mapInArrow(cut, PIECES)


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The pattern of greatest total price, by dynamic programming over the capacity."""
    value = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = sizes <= room
        worth = np.where(fits, prices + value[np.maximum(room - sizes, 0)], -1.0)
        best = int(worth.argmax())
        value[room] = value[room - 1]
        if worth[best] > value[room]:
            value[room], taken[room] = worth[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return pattern


def cutting_plan(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (size -> pieces) and how often each is used, placing exactly ``demand``.

    Column generation solves the program with fractions. Whole uses are kept, and the few
    pieces left over, less than one use of each pattern, are placed largest first.
    """
    sizes = np.array(sorted(size for size, n in demand.items() if n), int)
    if not len(sizes):
        return []
    needed = np.array([demand[size] for size in sizes], float)
    basis = np.diag((capacity // sizes).astype(float))     # patterns as columns
    for _ in range(10 * len(sizes)):
        inverse = np.linalg.inv(basis)
        prices = inverse.sum(axis=0)
        entering = _best_pattern(prices, sizes, capacity)
        if prices @ entering <= 1 + 1e-6:
            break
        used, change = inverse @ needed, inverse @ entering
        ratios = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratios.argmin())] = entering
    uses = np.floor(np.maximum(np.linalg.solve(basis, needed), 0) + 1e-9).astype(int)
    plan, left = [], Counter({int(s): int(n) for s, n in zip(sizes, needed)})
    for column, times in zip(basis.T.astype(int), uses):
        pattern = {int(s): int(n) for s, n in zip(sizes, column) if n}
        times = min([int(times), *(left[s] // n for s, n in pattern.items())])
        if times:
            plan.append((pattern, times))
            left.subtract({s: n * times for s, n in pattern.items()})
    while left := +left:
        pattern, room = {}, capacity
        for size in sorted(left, reverse=True):
            if n := min(left[size], room // size):
                pattern[size] = n
                room -= n * size
        times = min(left[s] // n for s, n in pattern.items())
        plan.append((pattern, times))
        left.subtract({s: n * times for s, n in pattern.items()})
    return plan


def filled_plan(demand: dict[int, int], capacity: int, step: int = STEP) -> list[tuple[dict[int, int], int]]:
    """As :func:`cutting_plan`, for exact sizes below SHORT and multiples of ``step`` from there on.

    The short pieces go largest first into the room that the plan of the others leaves.
    """
    left = Counter({size: n for size, n in demand.items() if size < SHORT})
    others = cutting_plan({size // step: n for size, n in demand.items() if size >= SHORT}, capacity // step)
    plan = []
    for units, times in [*others, ({}, sum(left.values()))]:
        pattern = {size * step: n for size, n in units.items()}
        while times and (pattern or left):
            added, room = {}, capacity - sum(size * n for size, n in pattern.items())
            for size in sorted(left, reverse=True):
                if n := min(left[size], room // size):
                    added[size] = n
                    room -= n * size
            uses = min([times, *(left[size] // n for size, n in added.items())])
            plan.append((pattern | added, uses))
            left = +(left - Counter({size: n * uses for size, n in added.items()}))
            times -= uses
    return plan


def pack_pieces(pieces: DataFrame, length: int = LENGTH, step: int = STEP) -> DataFrame:
    """``pieces`` (at most ``length`` ids each) with ``sequence_id`` and ``offset`` columns.

    Offsets in a sequence run without gaps from 0, and no sequence exceeds ``length``.
    """
    rounded = F.ceil(F.col("length") / step) * step
    size = F.when(F.col("length") < SHORT, F.col("length")).otherwise(rounded).cast("int")
    ranked = numbered(pieces.withColumn("_size", size), "_size", "doc_id", "start", name="_rank")
    demand = {row[0]: row[1] for row in ranked.groupBy("_size").count().collect()}
    next_rank, total = {}, 0
    for of_size in sorted(demand):
        next_rank[of_size], total = total, total + demand[of_size]
    rows, sequence = [], 0
    for pattern, times in filled_plan(demand, length, step):
        for of_size, n in pattern.items():
            rows.append((of_size, next_rank[of_size], next_rank[of_size] + n * times, n, sequence))
            next_rank[of_size] += n * times
        sequence += times
    deal = pieces.sparkSession.createDataFrame(
        rows, "_of_size int, _first long, _last long, _each int, _sequence long")
    mine = ((F.col("_size") == F.col("_of_size")) & (F.col("_rank") >= F.col("_first"))
            & (F.col("_rank") < F.col("_last")))
    number = F.col("_sequence") + F.floor((F.col("_rank") - F.col("_first")) / F.col("_each"))
    before = Window.partitionBy("sequence_id").orderBy("_rank")
    return (ranked.join(F.broadcast(deal), mine).withColumn("sequence_id", number.cast("long"))
            .withColumn("offset", F.sum("length").over(before) - F.col("length"))
            .drop("_size", "_rank", "_of_size", "_first", "_last", "_each", "_sequence"))


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame, tokenizer_json: str | None = None) -> DataFrame:
    """Where each piece of each document lies among the sequences.

    A null text is an empty one and still has its end mark. Rows that repeat an id are
    packed one by one.
    """
    # Written first, as ranking the pieces reads them twice.
    return pack_pieces(written(document_pieces(docs, tokenizer_json or read_tokenizer()), "pieces"))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
