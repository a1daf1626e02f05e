"""Stream sinks on shared storage: newest versions, end offsets, replays and failures, without a database."""

from __future__ import annotations

import itertools

import pytest
from tidemark.streaming.stored_sinks import  StoredUpsert


def amounts(rows):
    return {r.oid: r.total_money for r in rows.collect()}


def test_failed_batch_changes_neither_orders_nor_offsets(spark, tmp_path):
    sink = StoredUpsert(spark, str(tmp_path / "table"))
    ends = "topic string, `partition` int, until_offset bigint"
    order = "'o1' as oid, 2.0D as total_money, id as ts_us, 0 as partition, id as offset"
    sink.write_batch(spark.range(1, 2).selectExpr(*order.split(", ")), spark.createDataFrame([("t", 0, 2)], ends), "a", "g")
    # The failure is made up for the test.
    bad = spark.range(5, 6).selectExpr(order.replace("2.0D", "double(raise_error('made up'))").split(", "))
    with pytest.raises(Exception):
        sink.write_batch(bad, spark.createDataFrame([("t", 0, 6)], ends), "a", "g")
    assert amounts(sink.rows()) == {"o1": 2.0}
    assert [tuple(r) for r in sink.starts("a", "g").collect()] == [("t", 0, 2)]
