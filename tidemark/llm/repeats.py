"""Removal of long passages that stand anywhere else too, with suffix arrays.

A byte is removed when a 400-byte string around it also starts at another place, in the
same document or in another. Equal strings must meet in one task, so every 400-byte string
is filed under an anchor: the 32-byte piece in it of smallest hash, which depends on the
string alone. Strings that start at about the same distance before their anchor share a
core of 300 bytes and form a stretch. Cores that occur once are dropped. The stretches
around the others are gathered by core; equal stretches settle each other at once and are
compared as one.

Each task then sorts the suffixes of what it has gathered in two stages. Only suffixes
smaller than the one that follows them are compared directly. All others follow from those
by scanning the buckets of first bytes in order. Neighbours in the sorted order with 400
common bytes are repeats.

A core with thousands of different stretches (a notice found on a large part of all pages)
would be too much for one task; its strings are counted by hash across all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, written
from tidemark.llm.rolling import Stretches, joined_bytes, mixed

LENGTH = 400           # bytes of a string that may stand only once
PIECE = 32             # bytes of an anchor
SPAN = LENGTH - PIECE  # an anchor lies at most this far into its strings
REACH = SPAN // 4 + 1  # starts of a stretch's strings
SLICE = 64             # documents read at a time
PLACE_BITS = 36        # low bits of an anchor's hash that give way to its place in those
GROUP = 2_000          # stretches with one core that a task compares itself
BLOCK = 500_000        # bytes sorted at a time, at least one core's
END = 0xFF             # never part of UTF-8


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:count], left[width - 1:width - 1 + count])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, start, end, core, whole): stretches, and hashes of their core and of all."""
    for batch in batches:
        for first in range(0, len(batch), SLICE):
            part = batch.slice(first, SLICE)
            data, bounds = joined_bytes(part.column(1))
            if len(data) < LENGTH:
                continue
            text = Stretches(data)
            starts = np.arange(len(data) - PIECE + 1)
            hashes = text.hashes(starts, starts + PIECE)
            # Of equal hashes the leftmost counts, so the place fills the low bits: always the
            # same number of them, as an anchor may not depend on the documents read with it.
            low = np.uint64((1 << PLACE_BITS) - 1)
            anchor = (_window_minimum((hashes & ~low) | starts.astype(np.uint64), SPAN + 1) & low).astype(np.int64)
            start = np.arange(len(anchor))
            inside = start + LENGTH <= np.repeat(bounds[1:], np.diff(bounds))[:len(start)]
            anchor, start = anchor[inside], start[inside]
            # The anchor, and how many times REACH before it a string starts.
            steps = SPAN // REACH + 1
            placed = anchor * steps + (anchor - start) // REACH
            anchor, step = np.divmod(placed[np.diff(placed, prepend=-1) != 0], steps)
            latest, earliest = anchor - step * REACH, anchor - np.minimum((step + 1) * REACH - 1, SPAN)
            core = text.hashes(latest, earliest + LENGTH) + mixed(step.astype(np.uint64))
            doc = np.searchsorted(bounds, anchor, "right") - 1
            start, end = np.maximum(earliest, bounds[doc]), np.minimum(latest + LENGTH, bounds[doc + 1])
            # Equal stretches also have their anchor at the same place.
            whole = text.hashes(start, end) + mixed((anchor - start).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(doc)), pa.array(start - bounds[doc]), pa.array(end - bounds[doc]),
                 pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))],
                ["id", "start", "end", "core", "whole"])


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, places) to one row per place with its bytes."""
    for batch in batches:
        for row in range(len(batch)):
            text = batch.column(1)[row].as_buffer().to_pybytes()
            places = batch.column(2)[row].as_py()
            yield pa.RecordBatch.from_arrays(
                [pa.array([p["core"] for p in places], pa.int64()), pa.array([p["large"] for p in places], pa.bool_()),
                 pa.array([batch.column(0)[row].as_py()] * len(places), batch.column(0).type),
                 pa.array([p["start"] for p in places], pa.int64()),
                 pa.array([text[p["start"]:p["end"]] for p in places], pa.binary())],
                ["core", "large", "id", "start", "bytes"])


def suffix_order(text: bytes, depth: int = LENGTH, wanted: np.ndarray | None = None) -> np.ndarray:
    """The suffixes of ``text`` in the order of their first ``depth`` bytes at least.

    Where only the suffixes ``wanted`` (a mask) matter, those that they do not follow from
    are left out.
    """
    data = np.frombuffer(text, np.uint8).astype(np.int16)
    step = np.sign(np.diff(data, append=-1))     # the end counts as the smallest byte
    turns = np.flatnonzero(step)
    rising = step[turns[np.searchsorted(turns, np.arange(len(data)))]] > 0
    needed = np.ones(len(data), bool)
    if wanted is not None:  # a suffix follows from the next one, up to one that is compared
        compared = np.append(np.flatnonzero(rising), len(data) - 1)
        first = np.flatnonzero(wanted)
        last = compared[np.searchsorted(compared[:-1], first)]
        change = np.bincount(first, minlength=len(data) + 1) - np.bincount(last + 1, minlength=len(data) + 1)
        needed = np.cumsum(change)[:-1] > 0
    # Stage one: compare the suffixes that are smaller than their successors.
    direct = np.array(sorted(np.flatnonzero(rising & needed).tolist(), key=lambda i: text[i:i + depth]), np.int64)
    edges = np.searchsorted(data[direct], np.arange(257)) if len(direct) else np.zeros(257, int)
    # Stage two: any other suffix is its first byte before a smaller suffix. Buckets are
    # scanned in order, and each suffix found puts the one before it into a later bucket.
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if needed[-1]:
        waiting[data[-1]].append(np.array([len(data) - 1]))
    order = []
    for byte in range(256):
        found = []
        induced = np.concatenate(waiting[byte]) if waiting[byte] else np.empty(0, np.int64)
        while len(induced):                     # runs of one byte: the shorter run is smaller
            found.append(induced)
            induced = induced[induced > 0] - 1
            induced = induced[(data[induced] == byte) & needed[induced]]
        found.append(direct[edges[byte]:edges[byte + 1]])
        bucket = np.concatenate(found)
        if len(bucket):
            order.append(bucket)
            before = bucket[bucket > 0] - 1
            before = before[(data[before] > byte) & needed[before]]
            before = before[np.argsort(data[before], kind="stable")]
            bytes_met, firsts = np.unique(data[before], return_index=True)
            for later, part in zip(bytes_met, np.split(before, firsts[1:]) if len(firsts) else []):
                waiting[later].append(part)
    return np.concatenate(order) if order else np.empty(0, np.int64)


def _runs(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings at (id, start) as the fewest stretches (id, from, to) that cover them."""
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + LENGTH)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(ids)) - 1
    return ids[first], starts[first], starts[last] + LENGTH


def _repeats_in(rows: pa.Table) -> pa.RecordBatch:
    """The parts of a block of stretches whose strings stand at two places of the corpus."""
    ids, doc = np.unique(rows["id"].to_numpy(), return_inverse=True)
    pieces = rows["bytes"].to_pylist()
    text = b"".join(piece + bytes([END]) for piece in pieces)
    sizes = np.array([len(piece) + 1 for piece in pieces])
    begin = np.cumsum(sizes) - sizes
    whole = np.arange(len(text)) + LENGTH < np.repeat(begin + sizes, sizes)
    order = suffix_order(text, wanted=whole)
    order = order[whole[order]]
    piece = np.repeat(np.arange(len(sizes)), sizes)[order]
    strings = [text[i:i + LENGTH] for i in order.tolist()]
    new = np.array([True] + [a != b for a, b in zip(strings, strings[1:])])
    group = np.flatnonzero(new)
    # The same place may have been gathered under two cores.
    place = doc[piece] * (1 << 40) + rows["start"].to_numpy()[piece] + order - begin[piece]
    apart = np.minimum.reduceat(place, group) != np.maximum.reduceat(place, group)
    place = place[np.repeat(apart, np.diff(np.append(group, len(order))))]
    found, start, end = _runs(place >> 40, place & ((1 << 40) - 1))
    return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(start), pa.array(end)], ["id", "start", "end"])


def _sorted_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ordered by core, sorted in blocks that keep each core together."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        core = batch.column(0).to_numpy()
        cuts = np.append(np.flatnonzero(np.append(True, core[1:] != core[:-1])), len(core))
        for first, last in zip(cuts, cuts[1:]):
            if size > BLOCK and held[-1].column(0)[-1].as_py() != core[first]:
                yield _repeats_in(pa.Table.from_batches(held))
                held, size = [], 0
            held.append(batch.slice(first, last - first))
            size += (last - first) * (LENGTH + REACH)
    if held:
        yield _repeats_in(pa.Table.from_batches(held))


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string in the stretches: (id, start, hash)."""
    for batch in batches:
        for first in range(0, len(batch), SLICE):
            part = batch.slice(first, SLICE)
            data, bounds = joined_bytes(part.column(2))
            row = np.repeat(np.arange(len(part)), np.diff(bounds))
            at = np.flatnonzero(np.arange(len(data)) + LENGTH <= bounds[row + 1])
            row = row[at]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(row)), pa.array(part.column(1).to_numpy()[row] + at - bounds[row]),
                 pa.array(Stretches(data).hashes(at, at + LENGTH).view(np.int64))], ["id", "start", "hash"])


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Stretches (id, start, end) of ``docs`` (id, text) to remove; they may overlap.

    Ids are integers, each of one row.
    """
    kind = docs.schema["id"].dataType.simpleString()
    stretches = written(docs.mapInArrow(
        _stretches, f"id {kind}, start long, end long, core long, whole long"), "stretches")
    kinds = written(stretches.groupBy("core", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "start", "end")).alias("first")), "kinds")
    settled = stretches.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"]).select("id", "start", "end")
    several = kinds.groupBy("core").count().where("count > 1").select("core", (F.col("count") > GROUP).alias("large"))
    places = kinds.join(several, "core").groupBy("first.id").agg(
        F.collect_list(F.struct("first.start", "first.end", "core", "large")).alias("places"))
    gathered = written(
        docs.select("id", F.col("text").cast("binary").alias("text")).join(places, "id").mapInArrow(
            _gathered, f"core long, large boolean, id {kind}, start long, bytes binary"), "gathered")
    found = f"id {kind}, start long, end long"
    compared = gathered.where("not large").select("core", "id", "start", "bytes").repartition("core") \
        .sortWithinPartitions("core").mapInArrow(_sorted_blocks, found)
    strings = gathered.where("large").select("id", "start", "bytes").mapInArrow(
        _strings, f"id {kind}, start long, hash long")
    place = F.struct("id", "start")
    common = strings.groupBy("hash").agg(F.min(place).alias("low"), F.max(place).alias("high")) \
        .where("low != high").select("hash")
    counted = strings.join(common, "hash").select("id", "start", (F.col("start") + LENGTH).alias("end"))
    return settled.union(compared).union(counted)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row's columns..., text, spans) to what is left of each text and how much went."""
    for batch in batches:
        for first in range(0, len(batch), SLICE):
            part = batch.slice(first, SLICE)
            rows = []
            for text, spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                kept, end, count = [], 0, 0
                for span in sorted((s["start"], s["end"]) for s in spans or []):
                    if span[0] > end or not count:
                        kept.append(text[end:span[0]])
                        count += 1
                    end = max(end, span[1])
                left = b"".join(kept) + text[end:]
                rows.append((len(text), len(text) - len(left), count, hashlib.sha256(left).hexdigest(), left))
            columns = [pa.array(column) for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the bytes left) of every document.

    Texts count as UTF-8, a null one as empty. n_spans is the number of removed runs. Equal
    texts of 400 bytes or more remove each other entirely. Rows that repeat an id count as
    two places, so their texts go as well.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    copies = written(docs.select("id", F.octet_length("text").cast("long").alias("size"), F.sha2("text", 256).alias("digest"))
                     .where(F.col("size") >= LENGTH).groupBy("digest", "size")
                     .agg(F.min("id").alias("id"), F.count("*").alias("n")), "copies")
    # One of each group of copies stands for all.
    double = copies.where("n > 1").select("digest", F.col("id").alias("first"))
    others = docs.select("id", F.sha2("text", 256).alias("digest")).join(double, "digest")
    whole = docs.select("id", F.octet_length("text").cast("long").alias("end")).join(
        others.select("id").distinct(), "id", "left_semi").select("id", F.lit(0).cast("long").alias("start"), "end")
    single = docs.join(others.where("id != first").select("id").distinct(), "id", "left_anti")
    stretches = written(repeated_stretches(single).union(whole), "stretches")
    spans = stretches.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", F.col("text").cast("binary").alias("text")).join(spans, "id", "left").mapInArrow(
        _cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, a digest of the rest, and the rest as text.

    A removed run may end within a character; what is left of that shows as U+FFFD in ``text``.
    """
    return remove_repeats(read_table(spark, data_dir, "documents")) \
        .withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))) \
        .drop("kept").withColumnRenamed("id", "doc_id")
