"""Helpers shared by the corpus operations: tables in the shared folder, row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import new_run_dir

ROW_BITS = 33  # monotonically_increasing_id keeps the row within its partition in these low bits


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def unused(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores added until ``df`` has no column of that name."""
    taken = {column.lower() for column in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the cluster's shared folder and read back.

    This cuts the lineage: later steps reread the files, also after a lost executor,
    instead of computing ``df`` again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, name: str, key: str) -> DataFrame:
    """``df`` written like :func:`written`, in buckets of ``key``: joins on ``key`` leave its rows in place.

    The files lie in the shared folder; the session's catalog gets an entry of a new name for them.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).options(path=path, compression="zstd").saveAsTable(table, format="parquet")
    return spark.table(table)


def numbered(df: DataFrame, *order: str | Column, name: str = "row_no") -> DataFrame:
    """``df`` with global row numbers from 0 in the given order, without a single-task window.

    Rows are range-partitioned and sorted; a row's number is its place in its partition
    plus the sizes of the partitions before it. Only those sizes, one row per partition,
    are brought together and broadcast. Rows equal in ``order`` are numbered as they come.
    """
    at, part, start = unused(df, "_at", "_part", "_start")
    placed = written(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn(at, F.monotonically_increasing_id()), "numbered")
    partition = F.shiftrightunsigned(at, ROW_BITS)
    starts = placed.groupBy(partition.alias(part)).count().select(
        part, (F.sum("count").over(Window.orderBy(part)) - F.col("count")).alias(start))
    return (placed.join(F.broadcast(starts), partition == F.col(part))
            .withColumn(name, F.col(start) + F.col(at).bitwiseAND(F.lit((1 << ROW_BITS) - 1)))
            .drop(at, part, start))
