"""Replay-safe micro-batch sinks in files on shared storage, which every executor can reach.

They hold the same rows as their counterparts in :mod:`.sinks` and need no database. Each
batch writes the table anew, end offsets included, as one version: readers find all of a
batch or nothing of it, and a batch that fails half-way changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.stored import StoredTable

KEPT_VERSIONS = 3  # so that a query may go on reading while two more batches are written


class StoredUpsert:
    """Rows keyed by oid, overwritten only by a newer version (ts_us, partition, offset)."""

    ROW = ["oid", "ts_us", "partition", "offset", "total_money"]
    PLACE = ["app_id", "group_id", "topic", "partition"]
    # A row is either an order or an end offset, and leaves the other's columns null.
    SCHEMA = ("oid string, ts_us bigint, `partition` int, `offset` bigint, total_money double, "
              "app_id string, group_id string, topic string, until_offset bigint")

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, self.SCHEMA, keep=KEPT_VERSIONS)

    def write_batch(self, latest: DataFrame, ends: DataFrame, app_id: str, group_id: str) -> None:
        """Merge ``latest`` (the columns of ROW) and ``ends`` (topic, partition, until_offset)."""
        stored = self.table.current()
        orders = stored.where("oid is not null").select(*self.ROW).union(latest.select(*self.ROW)) \
            .groupBy("oid").agg(F.max(F.struct(*self.ROW[1:])).alias("newest")).select("oid", "newest.*")
        reached = ends.select(F.lit(app_id), F.lit(group_id), "topic", "partition", "until_offset")
        offsets = stored.where("topic is not null").select(*self.PLACE, "until_offset").union(reached) \
            .groupBy(*self.PLACE).agg(F.max("until_offset").alias("until_offset"))
        self.table.replace(orders.unionByName(offsets, allowMissingColumns=True))

    def starts(self, app_id: str, group_id: str) -> DataFrame:
        return self.table.current().where((F.col("app_id") == app_id) & (F.col("group_id") == group_id)) \
            .select("topic", "partition", F.col("until_offset").alias("start_offset"))

    def rows(self) -> DataFrame:
        return self.table.current().where("oid is not null").select(*self.ROW)


class StoredKeys:
    """A keyed store of absolute values: (namespace, kind, name, part) -> value.

    Writes replace values, so a replayed batch is harmless; values of kind 'offset' only grow.
    """

    KEY = ["namespace", "kind", "name", "part"]
    SCHEMA = "namespace string, kind string, name string, part int, value bigint"

    def __init__(self, spark: SparkSession, path: str, namespace: str):
        self.namespace = namespace
        self.table = StoredTable(spark, path, self.SCHEMA, keep=KEPT_VERSIONS)

    def put(self, entries: DataFrame) -> None:
        """Write (kind, name, part, value) entries, replacing stored values."""
        new = entries.select(F.lit(self.namespace), "kind", "name", F.col("part").cast("int"),
                             F.col("value").cast("bigint"), F.lit(True))
        both = self.table.current().select(*self.KEY, "value", F.lit(False).alias("new")).union(new)
        value = F.when(F.col("kind") == "offset", F.max("value")).otherwise(F.max_by("value", "new"))
        self.table.replace(both.groupBy(*self.KEY).agg(value.alias("value")))

    def entries(self, kind: str) -> DataFrame:
        return self.table.current().where((F.col("namespace") == self.namespace) & (F.col("kind") == kind))
