"""Top-N per group, whole-group ordering and global top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: str | list[str], order: list[Column], n: int,
                    rank_col: str | None = None) -> DataFrame:
    """At most ``n`` rows per group, the first ``n`` in ``order``.

    ``order`` must be a total order within a group for a repeatable result. Spark
    plans this as a partial and a final ``WindowGroupLimit``, so each map task keeps
    only its local top ``n`` per group before the shuffle.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    return ranked.withColumnRenamed("_rank", rank_col) if rank_col else ranked.drop("_rank")


def sort_within_groups(df: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """All rows, each group's rows together, ordered by ``order`` inside the group.

    A global range-partitioned sort on (group, order...): groups are contiguous and
    a hot group is split over several range partitions instead of one task.
    """
    return df.orderBy(F.col(group).asc(), *order)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (duplicates kept), planned as TakeOrderedAndProject."""
    return df.orderBy(*order).limit(k)
