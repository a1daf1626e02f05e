"""Keyed aggregates over pairs: value lists, cogroups, sums and lookups with defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import maybe_broadcast


def sorted_value_lists(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """One row per ``key`` with all its non-null ``value``s ascending, duplicates kept.

    Equal (key, value) pairs are first counted with a partial aggregate, so a group of
    many copies moves through the shuffle as one row with a count; the list is then
    rebuilt with ``array_repeat``. Keys whose values are all null get an empty list.
    """
    counted = (df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n")))
    return (counted.groupBy(key)
            .agg(F.sort_array(F.collect_list(
                F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))))
                .alias("_runs"))
            .select(key, F.flatten(F.transform(
                "_runs", lambda r: F.array_repeat(r["v"], r["n"].cast("int")))).alias(out)))


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, left_value: str,
                  right_value: str, left_out: str, right_out: str) -> DataFrame:
    """Every key of either side with the sorted non-null values of each side.

    Both sides are tagged and unioned, equal (key, side, value) rows are counted with
    a partial aggregate, and one aggregation by key builds both lists, so there is no
    join. A null key is a group of its own. A side where the key is absent gives an
    empty list, never null.
    """
    vtype = left.schema[left_value].dataType
    both = (left.select(F.col(key), F.lit(0).alias("_side"), F.col(left_value).cast(vtype).alias("_v"))
            .unionByName(right.select(F.col(key), F.lit(1).alias("_side"), F.col(right_value).cast(vtype).alias("_v"))))
    counted = both.groupBy(key, "_side", "_v").agg(F.count(F.lit(1)).alias("_n"))

    def side_list(side: int):
        run = F.when((F.col("_side") == side) & F.col("_v").isNotNull(),
                     F.struct(F.col("_v").alias("v"), F.col("_n").alias("n")))
        return F.flatten(F.transform(F.sort_array(F.collect_list(run)),
                                     lambda r: F.array_repeat(r["v"], r["n"].cast("int"))))

    return counted.groupBy(key).agg(side_list(0).alias(left_out), side_list(1).alias(right_out))


def lookup_with_default(df: DataFrame, dim: DataFrame, df_key: str, dim_key: str,
                        dim_value: str, out: str, default: str,
                        max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Replace ``df_key`` codes by ``dim_value`` names; unknown or null codes get ``default``.

    The dimension is broadcast when its row count is checked to be small, else joined
    with a shuffle. Codes are compared exactly.
    """
    d = dim.select(F.col(dim_key).alias("_code"), F.col(dim_value).alias("_name")) \
        .dropDuplicates(["_code"])
    joined = df.join(maybe_broadcast(d, max_broadcast_rows), F.col(df_key) == F.col("_code"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_name"), F.lit(default))).drop("_code", "_name")
