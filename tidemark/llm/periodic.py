"""Periodic runs: passages that repeat themselves at once, such as looping text.

A run is a stretch of words in which every word equals the one a period before it, at least
twice the period long, that can't be extended on either side. Runs are found per document
with an enhanced suffix array over its words: the array, its inverse and the common prefixes
of neighbours.

Two copies of a word sequence stand side by side exactly where a suffix and the one that
follows it a period later share a prefix of that length. So for each interval of the array with
common prefix d, the suffixes i of its smaller side are taken and i + d and i - d looked up in
the inverse array: on the other side, they mark the last such pair of copies in a run. Rotating
it to the left gives the run. Documents are read many at a time, and a mark of its own before
and after each keeps their words apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST = 12        # words of the shortest run
SLICE = 1 << 20   # bytes of text searched together; a longer text is searched alone


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``codes`` in order, and each one's place, by doubling the compared length.

    The last code must occur once. Only suffixes that are still tied are sorted again.
    """
    order = np.argsort(codes, kind="stable")
    place = np.empty(len(codes), np.int64)
    sorted_codes = codes[order]
    new = np.append(True, sorted_codes[1:] != sorted_codes[:-1])
    slots, length = np.arange(len(codes)), 1
    while True:
        # A suffix's place is the first slot of those it is tied with.
        first = np.maximum.accumulate(np.where(new, slots, 0))
        place[order[slots]] = first
        tied = ~new | np.append(~new[1:], False)
        slots = slots[tied]
        if not len(slots):
            return order, place
        suffixes, group = order[slots], first[tied]
        beyond = place[suffixes + length]
        turn = np.lexsort((beyond, group))
        order[slots] = suffixes[turn]
        group, beyond = group[turn], beyond[turn]
        new = np.append(True, (group[1:] != group[:-1]) | (beyond[1:] != beyond[:-1]))
        length *= 2


def agreement(codes: np.ndarray, one: np.ndarray, other: np.ndarray, step: int) -> np.ndarray:
    """How many codes agree from ``one`` and ``other`` on, to the right (step 1) or left (-1)."""
    agreed = np.zeros(len(one), np.int64)
    active, width = np.arange(len(one)), 4
    while len(active):
        reach = agreed[active, None] + np.arange(width)
        pair = [np.clip(at[active, None] + step * reach, 0, len(codes) - 1) for at in (one, other)]
        differ = codes[pair[0]] != codes[pair[1]]
        stopped = differ.any(axis=1)
        agreed[active] += np.where(stopped, differ.argmax(axis=1), width)
        active, width = active[~stopped], width * 2
    return agreed


def common_prefixes(codes: np.ndarray, order: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each slot, the length of the prefix that its suffix shares with the one before.

    Where the codes before both suffixes agree too, the length follows from theirs; the others
    are compared, which takes few steps in all.
    """
    at = np.arange(len(codes))
    before = np.where(place > 0, order[place - 1], -1)
    follows = (before > 0) & (at > 0) & (codes[at - 1] == codes[before - 1])
    compared = np.flatnonzero(~follows & (before >= 0))
    shared = np.zeros(len(codes), np.int64)
    shared[compared] = agreement(codes, compared, before[compared], 1)
    source = np.maximum.accumulate(np.where(follows, 0, at))
    return (shared[source] - (at - source))[order]


def _nearest(values: np.ndarray, slots: np.ndarray, step: int, equal: bool) -> np.ndarray:
    """For each of ``slots``, the next one in direction ``step`` whose value is smaller (or equal)."""
    near = np.arange(len(values)) + step
    active = slots
    while len(active):
        at = near[active]
        higher = values[at] > values[active] if equal else values[at] >= values[active]
        active = active[higher]
        near[active] = near[near[active]]
    return near[slots]


def last_squares(order: np.ndarray, place: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of each pair of adjoining copies that doesn't stay one when moved right."""
    shared = np.concatenate([shared, [-1]])   # the first slot's own value is 0 or less
    shared[0] = -1
    slots = np.flatnonzero(shared > 0)
    low, high = _nearest(shared, slots, -1, True), _nearest(shared, slots, 1, False)
    # Suffixes low .. slot-1 and slot .. high-1 share shared[slot] codes with each other, and no more.
    left, right = slots - low, high - slots
    on_left = left <= right
    begin, size = np.where(on_left, low, slots), np.minimum(left, right)
    from_, to = np.where(on_left, slots, low), np.where(on_left, high, slots)
    owner = np.repeat(np.arange(len(slots)), size)
    suffix = order[np.arange(len(owner)) - np.repeat(np.cumsum(size) - size - begin, size)]
    period = shared[slots][owner]
    starts, periods = [], []
    for partner, start in ((suffix + period, suffix), (suffix - period, suffix - period)):
        inside = (partner >= 0) & (partner < len(place))
        found = place[np.where(inside, partner, 0)]
        inside &= (found >= from_[owner]) & (found < to[owner])
        starts.append(start[inside])
        periods.append(period[inside])
    return np.concatenate(starts), np.concatenate(periods)


def runs(codes: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``least`` codes, by start and period.

    The period is the smallest. The first and the last code must occur once.
    """
    order, place = suffix_array(codes)
    start, period = last_squares(order, place, common_prefixes(codes, order, place))
    end = start + 2 * period
    turn = np.lexsort((period, end))
    start, period, end = start[turn], period[turn], end[turn]
    # Copies of a whole number of shorter copies belong to the shorter ones' run, found before.
    found, at_end, here = [], -1, []
    for s, p, e in zip(start.tolist(), period.tolist(), end.tolist()):
        if e != at_end:
            at_end, here = e, []
        if not any(p % q == 0 and first <= s for first, q in here):
            first = s - int(agreement(codes, np.array([s - 1]), np.array([s + p - 1]), -1)[0])
            here.append((first, p))
            if e - first >= least:
                found.append((first, e - first, p))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _searched(texts: pa.Array, least: int) -> tuple[list[list[tuple[int, int, int]]], pa.Array]:
    """Each text's runs, and the texts without the repeats in them."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
    flat = words.flatten()
    filled = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    bounds = np.append(0, np.cumsum(filled))[bounds]
    flat = flat.filter(pa.array(filled))
    count, sizes = len(texts), np.diff(bounds)
    document = np.repeat(np.arange(count), sizes)
    coded = flat.dictionary_encode()
    # A code holds its document's number first, so that no word meets another document's.
    width = len(coded.dictionary) + 2
    codes = np.empty(len(flat) + count + 1, np.int64)
    inner = np.arange(len(flat)) + document + 1
    marks = bounds + np.arange(count + 1)
    codes[inner] = document * width + coded.indices.to_numpy() + 1
    codes[marks] = np.arange(count + 1) * width
    found = [[] for _ in range(count)]
    cover = np.zeros(len(flat) + 1, np.int64)
    for start, length, period in runs(codes, least):
        owner = int(np.searchsorted(marks, start)) - 1
        first = start - owner - 1
        found[owner].append((first - int(bounds[owner]), length, period))
        cover[first + period] += 1
        cover[first + length] -= 1
    kept = np.cumsum(cover[:-1]) == 0
    offsets = np.append(0, np.cumsum(kept))[bounds]
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat.filter(pa.array(kept)))
    return found, pc.binary_join(lists, " ")


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST) -> DataFrame:
    """``id_col``, ``runs`` and ``collapsed`` for every row of ``docs``.

    ``runs`` lists (start, length, period) in words, by start, then period. ``collapsed`` is the
    text's words, joined by one blank, without those that any run holds after its first period.
    A null or empty text has no runs and collapses to the empty text. Each row is searched on
    its own, so repeated rows, repeated or null ids and further columns do no harm.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE)) + 1
            for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                part = batch.slice(first, last - first)
                if len(part):
                    found, collapsed = _searched(part.column(1), least)
                    rows = [[dict(zip(("start", "length", "period"), run)) for run in one] for one in found]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(rows, pa.list_(pa.struct(
                            [(name, pa.int64()) for name in ("start", "length", "period")]))), collapsed],
                        ["id", "runs", "collapsed"])

    return docs.select(id_col, text_col).mapInArrow(
        search, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string") \
        .withColumnRenamed("id", id_col)


def run_digests(docs: DataFrame) -> DataFrame:
    """For every document: the number of its runs, its longest one, and digests of all runs and of what stays.

    Of runs of equal length the first counts, then the one of smaller period.
    """
    found = periodic_runs(docs)
    order = F.transform("runs", lambda run: F.struct(
        (-run["length"]).alias("shorter"), run["start"].alias("start"), run["period"].alias("period")))
    found = found.withColumn("longest", F.array_min(order))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    length, period = -F.col("longest.shorter"), F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        length.alias("length"), period.alias("period"), F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256)
        .alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
