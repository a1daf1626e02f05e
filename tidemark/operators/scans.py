"""Running values over long ordered groups, without bringing a group into one task.

A group's rows are cut into chunks that follow its order. Each chunk is windowed on its own,
and a summary per chunk is carried forward to the chunks after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import maybe_broadcast

CHUNK_ROWS = 1_000_000   # of one group in one task
PARTS = 64               # that a larger chunk is cut into


# Each fold over a group's rows, and how the results of two parts of it are put together.
_FOLDS = {
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
    "max": (F.max, F.greatest),
}


def running_before(df: DataFrame, keys: list[str], chunk: str, order: list[str], value: str, name: str,
                   how: str) -> DataFrame:
    """``df`` with ``name``: the sum or max (``how``) of ``value`` over the rows before each in its group.

    ``keys`` name the group, and ``chunk`` must not fall along its ``order``. Without a value before
    a row, ``name`` is null.
    """
    fold, together = _FOLDS[how]
    in_chunk = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    chunks_before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = df.groupBy(*keys, chunk).agg(fold(value).alias("_chunk")).select(
        *keys, chunk, fold("_chunk").over(chunks_before).alias("_carried"))
    return df.join(carried, [*keys, chunk]).withColumn("_here", fold(value).over(in_chunk)) \
        .withColumn(name, together(F.col("_carried"), F.col("_here"))).drop("_carried", "_here")


def even_chunks(df: DataFrame, keys: list[str], chunk: str, position: str, rows: int = CHUNK_ROWS) -> DataFrame:
    """``df`` with ``chunk`` cut further wherever a group has more than ``rows`` rows in one.

    ``chunk`` and ``position`` are integers that rise along the group. Afterwards ``chunk`` is a
    struct (chunk, part), which sorts like the rows: parts are cut at quantiles of ``position``, so
    they are about equal in size. Rows of one position stay together.
    """
    large = df.groupBy(*keys, chunk).count().where(F.col("count") > rows).drop("count")
    if large.isEmpty():
        return df.withColumn(chunk, F.struct(F.col(chunk).alias("chunk"), F.lit(0).alias("part")))
    # There is at most one chunk too large for every ``rows`` rows.
    cuts = df.join(maybe_broadcast(large), [*keys, chunk], "left_semi").groupBy(*keys, chunk).agg(
        F.percentile_approx(position, [i / PARTS for i in range(1, PARTS)], 100 * PARTS).alias("_cuts"))
    part = F.size(F.filter("_cuts", lambda cut: cut < F.col(position)))
    return df.join(maybe_broadcast(cuts), [*keys, chunk], "left").withColumn(chunk, F.struct(
        F.col(chunk).alias("chunk"), F.coalesce(F.when(F.col("_cuts").isNotNull(), part), F.lit(0)).alias("part"))) \
        .drop("_cuts")
