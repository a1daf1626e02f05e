"""Near copies by exact n-gram Jaccard similarity, with vertically partitioned counting.

A document is the set of its distinct five-word runs, as 64-bit hashes. Two documents link
when their sets' intersection is at least 75% of the union. All links count, by exact
rules only:

1. Equal sets form one class and are handled once.
2. If two sets link, then in any common order of the n-grams they share several among the
   first third of each. A first pass in hash order keeps the documents that share enough.
3. Among those, n-grams are ordered from rare to common, and documents that share one of
   the first quarter meet in a group. A group is not compared pair by pair: each member is
   compared with the group's centre only, the member with the most common n-grams.
4. Members near the centre are connected through it. One that is far from it differs from
   the centre in many n-grams, and whoever links with it must differ from the centre in
   much the same ones. Few do, and only those are compared, so a large group of loosely
   similar texts takes little more work than its own size, and no link is left out.
5. A comparison is cut along the n-gram order: each fragment counts its own part, and the
   partial counts are summed per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, unused, written
from tidemark.llm.rolling import Stretches, joined_bytes, mixed

WORDS = 5
SHARE = 75            # least intersection, in hundredths of the union
EXTRA = 12            # the first pass looks at n/EXTRA n-grams beyond the quarter it must
FRAGMENTS = 4
SCALE = 1.34          # sizes of linked documents differ by less than this factor
SLICE = 256           # documents hashed at a time

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TURNS = mixed(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)  # a factor for each place in a run


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word runs; a shorter text is one run.

    Words are hashed together, as differences of one running polynomial over all bytes.
    """
    data, bounds = joined_bytes(texts)
    blank = np.concatenate([[True], _BLANK[data], [True]])
    # Word starts and ends, also where one document follows the other without a blank.
    first, last = ~blank[1:] & np.append(blank[:-2], True), np.append(~blank[1:-1] & blank[2:], False)
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    first[inner] = ~blank[1:][inner]
    last[inner - 1] = ~blank[inner]
    starts, ends = np.flatnonzero(first[:len(data)]), np.flatnonzero(last[:len(data)]) + 1
    words = Stretches(_LOWER[data]).hashes(starts, ends)
    runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for i, turn in enumerate(_TURNS):
        runs += words[i:i + len(runs)] * turn
    runs = mixed(runs)
    of_doc = np.searchsorted(starts, bounds)
    found = []
    for begin, end in zip(of_doc, of_doc[1:]):
        if end - begin >= WORDS:
            found.append(np.unique(runs[begin:end - WORDS + 1]))
        elif end > begin:
            short = (words[begin:end] * _TURNS[:end - begin]).sum(dtype=np.uint64)
            found.append(mixed(np.array([short + np.uint64(end - begin)], np.uint64)))
        else:
            found.append(np.empty(0, np.uint64))
    return found


def _least_overlap(size: np.ndarray) -> np.ndarray:
    return -(-size * SHARE // 100)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map documents to their set's size, two order-free digests, and the n-grams that the first pass looks at."""
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            part = batch.slice(at, SLICE)
            sets = shingle_sets(part.column(1))
            sizes = np.array([len(s) for s in sets])
            kept = np.minimum(sizes, sizes - _least_overlap(sizes) - (-sizes // EXTRA))
            digest = [np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                      np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), *map(pa.array, digest),
                 _lists([s[:k] for s, k in zip(sets, kept)])], ["id", "size", "one", "two", "grams"])


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map documents to their n-grams, cut into fragments by value; a fragment may be empty."""
    cuts = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 64) // FRAGMENTS)
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            part = batch.slice(at, SLICE)
            sets = shingle_sets(part.column(1))
            places = pa.array(np.repeat(np.arange(len(sets)), FRAGMENTS))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(places), pa.array(np.repeat([len(s) for s in sets], FRAGMENTS), pa.int64()),
                 pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(sets))),
                 _lists([piece for s in sets for piece in np.split(s, np.searchsorted(s, cuts))])],
                ["id", "size", "fragment", "grams"])


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays).view(np.int64)))


def _may_be_near(sets: DataFrame) -> DataFrame:
    """Ids, one per class of equal sets, that share enough of their first n-grams with others."""
    grams = sets.select("id", "size", "one", F.explode("grams").alias("gram"))
    shared = grams.groupBy("gram").agg(F.min("one").alias("low"), F.max("one").alias("high")) \
        .where("low != high").select("gram")
    # The partner has three quarters of the size at least, and so has what it must share.
    enough = F.ceil(F.ceil(F.col("size") * SHARE / 100) / EXTRA)
    found = grams.join(shared, "gram").groupBy("id", "size").count().where(F.col("count") >= enough)
    classes = sets.groupBy("one", "two").agg(F.min("id").alias("id"))
    return found.select("id").join(classes, "id", "left_semi")


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b): the smallest node it is connected with.

    Each round takes over the smallest label among the neighbours and then that label's
    own label, so chains shorten quickly.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.col("node")).alias("label")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("at"), F.col("label").alias("beyond"))
        lower = written(lower.join(jump, F.col("label") == F.col("at"), "left").select(
            "node", "old", F.least("label", "beyond").alias("label")), "labels")
        labels = lower.select("node", "label")
        if not lower.where("old != label").limit(1).count():
            return labels


def _compared(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with both sizes and, per fragment, the n-grams that only one of the two has."""
    one = parts.select(F.col("id").alias("a"), F.col("size").alias("size_a"), "fragment", F.col("grams").alias("of_a"))
    other = parts.select(F.col("id").alias("b"), F.col("size").alias("size_b"), "fragment", F.col("grams").alias("of_b"))
    return pairs.join(one, "a").join(other, ["b", "fragment"]).select(
        "a", "b", "size_a", "size_b",
        F.concat(F.array_except("of_a", "of_b"), F.array_except("of_b", "of_a")).alias("differing"))


def _counted(compared: DataFrame) -> DataFrame:
    """The fragments' differences summed per pair, as ``apart``, and whether the two are ``linked``.

    With d differing n-grams in sets of n in all, the intersection is (n - d) / 2 and the union (n + d) / 2.
    """
    return compared.groupBy("a", "b", "size_a", "size_b").agg(F.sum(F.size("differing")).alias("apart")).withColumn(
        "linked", F.col("apart") * (100 + SHARE) <= (F.col("size_a") + F.col("size_b")) * (100 - SHARE))


def _centres(lists: DataFrame) -> DataFrame:
    """Pairs (a, b) of a document and the centre of a group it belongs to.

    Documents that share a listed n-gram and are of like size form a group. Its centre is the most
    typical document that its members meet in any of their groups, so groups of similar texts agree on one.
    """
    scale = F.floor(F.log("size") / math.log(SCALE))
    rows = lists.select("gram", F.explode(F.array(scale, scale + 1)).alias("scale"), "id",
                        F.struct("typical", "id").alias("top"))
    tops = rows.groupBy("gram", "scale").agg(
        F.max("top").alias("top"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = written(rows.drop("top").join(tops, ["gram", "scale"]), "groups")
    met = rows.groupBy("id", "scale").agg(F.max("top").alias("top"))
    centres = rows.drop("top").join(met, ["id", "scale"]).groupBy("gram", "scale").agg(F.max("top")["id"].alias("b"))
    return rows.join(centres, ["gram", "scale"]).select(F.col("id").alias("a"), "b").where("a != b").distinct()


def _far_pairs(compared: DataFrame, counted: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs (a, b) not connected yet that may link, at least one of them far from their common centre.

    Two documents differ in exactly those n-grams in which one of them, but not both, differs from the
    centre. A far one has more differences than a link allows, so its partner must share more than half of
    its own, give or take the difference in size. Ordered from rare to common, one of those comes early.
    """
    members = counted.join(labels, F.col("a") == F.col("node"), "left").select(
        "a", "b", "apart", "linked", F.coalesce("label", "a").alias("label"))
    open_centres = counted.where("not linked").select("b").distinct()
    rows = compared.join(open_centres, "b", "left_semi").select(
        "a", "b", "size_a", "size_b", F.explode("differing").alias("gram"))
    rows = rows.join(rows.groupBy("b", "gram").count().where("count > 1"), ["b", "gram"]).join(members, ["a", "b"])
    own = Window.partitionBy("a", "b")
    # Differences of one member only are the rarest and come first, but match nothing.
    place = F.row_number().over(own.orderBy("count", "gram")) + F.col("apart") - F.count("*").over(own)
    shared = F.floor((F.col("apart") * (100 + SHARE) + (F.col("size_b") - F.col("size_a")) * (100 - SHARE))
                     / (2 * (100 + SHARE))) + 1
    rows = written(rows.withColumn("place", place).withColumn("early", F.col("place") <= F.col("apart") - shared + 1)
                   .where("early or not linked").drop("count", "size_b"), "differences")
    far = rows.where("not linked")
    other = rows.where("early").select("b", "gram", *[F.col(c).alias(f"other_{c}") for c in (
        "a", "size_a", "apart", "linked", "label", "place")])
    # Beyond this n-gram and those before it, both can share at most what follows in each.
    room = F.least("place", "other_place") + F.least(
        F.col("apart") - F.col("place"), F.col("other_apart") - F.col("other_place"))
    least = F.col("apart") + F.col("other_apart") - 2 * room
    return far.join(other, ["b", "gram"]).where(
        (F.col("label") != F.col("other_label"))
        & (F.col("other_linked") | (F.col("early") & (F.col("a") < F.col("other_a"))))
        & (least * (100 + SHARE) <= (F.col("size_a") + F.col("other_size_a")) * (100 - SHARE))
    ).select("a", F.col("other_a").alias("b")).distinct()


def _links(docs: DataFrame, near: DataFrame) -> DataFrame:
    """Links that connect all documents of ``near`` that any chain of links connects."""
    kind = docs.schema["id"].dataType.simpleString()
    parts = written(docs.join(near, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(
        _fragments, f"id {kind}, size long, fragment int, grams array<long>"), "fragments")
    grams = parts.select("id", "size", F.explode("grams").alias("gram"))
    shared = grams.join(grams.groupBy("gram").count().where("count > 1"), "gram")
    own = Window.partitionBy("id")
    place = F.row_number().over(own.orderBy("count", "gram"))
    first = F.col("size") - F.ceil(F.col("size") * SHARE / 100) + 1
    # N-grams of one document only are the rarest and come first, but match nothing.
    lists = shared.select("gram", "id", "size", (place + F.col("size") - F.count("*").over(own)).alias("place"),
                          (F.sum("count").over(own) / F.col("size")).alias("typical")).where(F.col("place") <= first)
    compared = written(_compared(written(_centres(written(lists, "lists")), "pairs"), parts), "compared")
    counted = written(_counted(compared), "counted")
    links = counted.where("linked").select("a", "b")
    pairs = written(_far_pairs(compared, counted, components(links)), "pairs")
    return links.union(_counted(_compared(pairs, parts)).where("linked").select("a", "b"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    component_id is the smallest id that a chain of links reaches, the row's own included.
    A text without words, or null, has an empty set and links with nothing. An id should
    name one text: repeated rows are harmless, but of different texts under one id only
    one is compared with other documents.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    sets = written(docs.mapInArrow(_hashed, f"id {kind}, size long, one long, two long, grams array<long>"), "sets")
    filled = sets.where("size > 0")
    near = written(_may_be_near(filled), "near")
    groups = components(_links(docs, near))
    classes = filled.groupBy("one", "two").agg(F.min("id").alias("first"))
    classes = classes.join(groups, F.col("first") == F.col("node"), "left").select(
        "one", "two", F.coalesce("label", "first").alias("component"))
    found = filled.select("id", "size", "one", "two").join(classes, ["one", "two"])
    return found.select("id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id")).union(
        sets.where("size = 0").select("id", "size", "id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns unchanged whatever their names."""
    name, = unused(docs, "_id")
    dropped = near_copies(docs).where("id != component_id").select(F.col("id").alias(name)).distinct()
    return docs.join(dropped, F.col("doc_id") == F.col(name), "left_anti")


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the size of its set and the group of near copies it belongs to."""
    return near_copies(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
