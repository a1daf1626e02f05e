"""Sharding: the numbers are a permutation, shards are equal, slots have no gaps."""

import pytest
from pyspark.sql import functions as F

from tidemark.llm import shards


@pytest.mark.parametrize("count", [1, 2, 3, 7, 8, 10, 99, 1000, 5003])
def test_permutation(spark, count):
    placed = spark.range(count).select(shards.permuted_number(F.col("id"), count, 5).alias("p"))
    got = [r.p for r in placed.collect()]
    assert sorted(got) == list(range(count))
    if count > 50:
        assert got != sorted(got)


def test_shards_and_slots(corpus):
    docs = corpus([None, "", "a", "a"] + [f"text {i}" for i in range(97)])
    first = shards.assign_shards(docs, "doc_id", shards=8).collect()
    again = shards.assign_shards(docs.repartition(7), "doc_id", shards=8).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in first} == {(r.doc_id, r.shard, r.slot) for r in again}
    sizes = []
    for shard in range(8):
        slots = sorted(r.slot for r in first if r.shard == shard)
        assert slots == list(range(len(slots)))
        sizes.append(len(slots))
    assert sum(sizes) == 101 and max(sizes) - min(sizes) <= 1


def test_empty_table(corpus):
    assert shards.assign_shards(corpus([]), "doc_id").count() == 0
