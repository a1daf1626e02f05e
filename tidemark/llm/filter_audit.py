"""How quality filters overlap: what each removes in every order that they can be applied in.

Four filters look at a document alone; the fifth drops repeated texts. Repeats are found with
radix tries: texts are range-partitioned by prefixes, each long enough that few texts share it,
and every prefix's texts go into a compressed trie that holds the smallest id at the end of
each text. Documents that aren't the first of their text fail.

Which filters a document fails is a mask of five bits. Counts per mask and part of the corpus
answer for all orders, so no document is read more than once for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, written
from tidemark.session import maybe_broadcast

FILTERS = "ABCDE"            # short, repetitive, capitals, symbols, repeated text
BLANKS = r"[\x20\x09-\x0D]+"
TRIE_BYTES = 32 << 20        # of texts under one prefix; beyond it, longer prefixes part them
FIRST_PREFIX = 8             # characters; each longer prefix has eight times as many


class TextTrie:
    """Texts with a number each. An edge holds all bytes up to the next place where texts part."""

    def __init__(self):
        self._edges: dict[int, tuple[bytes, TextTrie]] = {}
        self._least = None

    def insert(self, text: bytes, number: tuple) -> None:
        """Add ``text``; of the numbers given for one text the smallest is kept."""
        node, at = self, 0
        while at < len(text):
            if text[at] not in node._edges:
                node._edges[text[at]] = text[at:], TextTrie()
            label, below = node._edges[text[at]]
            if not text.startswith(label, at):
                shared, differ = 1, len(label)  # the first byte agrees, and some later one doesn't
                while differ - shared > 1:
                    middle = (shared + differ) // 2
                    shared, differ = (middle, differ) if text.startswith(label[:middle], at) else (shared, middle)
                parted = TextTrie()
                parted._edges[label[shared]] = label[shared:], below
                node._edges[text[at]] = label[:shared], parted
                label, below = label[:shared], parted
            node, at = below, at + len(label)
        node._least = number if node._least is None else min(node._least, number)

    def numbers(self) -> Iterator[tuple]:
        """The smallest number of each text."""
        open_ = [self]
        while open_:
            node = open_.pop()
            if node._least is not None:
                yield node._least
            open_ += [below for _, below in node._edges.values()]


def with_prefix(texts: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``texts`` with ``prefix``: the first characters of ``text``, as many as keep its group small.

    Prefixes whose texts are too large together are listed, and the texts under them tried with
    a longer one, until only equal texts are left together.
    """
    length, prefix = FIRST_PREFIX, F.substring("text", 1, FIRST_PREFIX)
    texts = texts.withColumn("prefix", prefix)
    while True:
        large = written(texts.where(F.length("prefix") == length).groupBy("prefix").agg(
            F.sum(F.octet_length("text")).alias("bytes"), F.max(F.length("text")).alias("longest"))
            .where((F.col("bytes") > trie_bytes) & (F.col("longest") > length)).select("prefix"), "large-prefixes")
        if large.isEmpty():
            return texts
        length *= 8
        texts = texts.join(maybe_broadcast(large.withColumn("is_large", F.lit(True))), "prefix", "left").select(
            *[c for c in texts.columns if c != "prefix"],
            F.when(F.col("is_large"), F.substring("text", 1, length)).otherwise(F.col("prefix")).alias("prefix"))


def first_copies(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``id`` and ``key`` of the row with the smallest id of every distinct text in ``docs`` (id, key, text).

    Copies that lie together are collapsed before any text is moved.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = pa.Table.from_batches([batch]).group_by(["key", "text"]).aggregate([("id", "min")])
            yield from first.rename_columns(["key", "text", "id"]).select(["id", "key", "text"]).to_batches()

    def in_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ends(trie: TextTrie) -> pa.RecordBatch:
            ids, keys = zip(*trie.numbers())
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.int64())], ["id", "key"])

        prefix, trie = None, None
        for batch in batches:
            for number, key, text, begins in zip(*(column.to_pylist() for column in batch.columns)):
                if begins != prefix or trie is None:
                    if trie:
                        yield ends(trie)
                    prefix, trie = begins, TextTrie()
                trie.insert(text, (number, key))
        if trie:
            yield ends(trie)

    texts = docs.where("id is not null").select("id", "key", "text").mapInArrow(collapse, "id long, key long, text string")
    texts = with_prefix(written(texts, "texts"), trie_bytes)
    return texts.select("id", "key", F.col("text").cast("binary"), "prefix").repartitionByRange("prefix") \
        .sortWithinPartitions("prefix").mapInArrow(in_tries, "id long, key long")


def _bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def failed_filters(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``id``, ``part`` and ``mask`` for every row of ``docs`` (doc_id, text, source): a bit per failed filter.

    A null text counts as empty and a null source as the empty name. A row without an id has no
    place among its copies and never counts as a repeat; rows equal in id and text are each
    other's first copy.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("source", F.lit("")).alias("part"),
                       text.alias("text"), F.xxhash64(text).alias("key"))
    words = F.array_remove(F.split("text", BLANKS), "")
    fails = {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": F.regexp_count("text", F.lit("[A-Z]")).cast("long") * 100 > F.length("text").cast("long") * 2,
        "D": F.col("text").rlike(r"[#$%&*|]"),
    }
    alone = docs.select("id", "part", "key", sum(F.when(fails[f], _bit(f)).otherwise(0) for f in fails).alias("alone"))
    first = first_copies(docs, trie_bytes).withColumn("is_first", F.lit(True))
    repeated = F.col("is_first").isNull() & F.col("id").isNotNull()
    return alone.join(first, ["id", "key"], "left").select(
        "id", "part", (F.col("alone") + F.when(repeated, _bit("E")).otherwise(0)).alias("mask"))


def audit(failed: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, per part.

    ``failed`` has part, mask, good and toxic, the last two 0 or 1. ``shapley`` is a filter's
    removals summed over all orders: of the filters that a document fails, each comes first in
    an equal share of the orders.
    """
    masks = failed.groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    parts = masks.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = parts.select("part", "masks", F.explode(F.array(*map(F.lit, orders))).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))

    def bits(letters: Column) -> Column:
        return sum(F.when(F.contains(letters, F.lit(f)), _bit(f)).otherwise(0) for f in FILTERS)

    steps = steps.select("part", "filter_order", "step", "masks",
                         bits(F.expr("substring(filter_order, step, 1)")).alias("this"),
                         bits(F.expr("substring(filter_order, 1, step - 1)")).alias("before"))

    def total(condition, amount=lambda m: m["n"]) -> Column:
        return F.aggregate(F.filter("masks", condition), F.lit(0).cast("long"),
                           lambda sum_, m: sum_ + amount(m).cast("long"))

    def fails(m: Column) -> Column:
        return m["mask"].bitwiseAND(F.col("this")) != 0

    def gone(m: Column) -> Column:
        return m["mask"].bitwiseAND(F.col("before")) != 0

    def removed(m: Column) -> Column:
        return fails(m) & ~gone(m)

    return steps.select(
        "part", "filter_order", "step",
        total(lambda m: ~fails(m) & ~gone(m)).alias("kept"),
        total(removed).alias("removed"),
        total(lambda m: fails(m) & gone(m)).alias("redundant"),
        total(lambda m: m["mask"] == F.col("this")).alias("unique_fails"),
        total(removed, lambda m: m["good"]).alias("good_lost"),
        total(removed, lambda m: m["toxic"]).alias("toxic_lost"),
        total(fails, lambda m: m["n"] * len(orders) / F.bit_count(m["mask"])).alias("shapley"))


def audit_filters(spark: SparkSession, data_dir: str, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """The filters' effects on every source of the documents, and on those labelled good or toxic."""
    labels = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    failed = failed_filters(read_table(spark, data_dir, "documents"), trie_bytes)
    return audit(failed.join(labels, "id", "left").select(
        "part", "mask", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")))
