"""Reproducible shuffling into shards by a Feistel permutation of the row numbers.

Row numbers 0..n-1 are laid out on a grid a little larger than n. Each round shifts a row
by a hash of its column and a column by a hash of its row, which permutes the grid. A
number that lands outside 0..n-1 is permuted again until it falls inside (cycle walking),
so the result permutes exactly 0..n-1. Shard and slot follow from the permuted number by
division: any row's place can be computed without looking at another row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import numbered, read_table, unused

ROUNDS = 4


def _permuted(number: Column, rows: int, columns: int, seed: int) -> Column:
    """The Feistel network on a grid of ``rows`` x ``columns`` cells."""
    def shifted(part: Column, other: Column, turn: Column, size: int) -> Column:
        return F.pmod(part + F.pmod(F.xxhash64(other, turn, F.lit(seed)), F.lit(size)), F.lit(size))

    def one_round(cell: Column, turn: Column) -> Column:
        row = shifted(cell["row"], cell["column"], turn, rows)
        return F.struct(row.alias("row"), shifted(cell["column"], row, -turn, columns).alias("column"))

    start = F.struct(F.floor(number / columns).cast("long").alias("row"),
                     F.pmod(number, F.lit(columns)).alias("column"))
    turns = F.array(*[F.lit(turn) for turn in range(1, ROUNDS + 1)])
    return F.aggregate(turns, start, one_round, lambda cell: cell["row"] * columns + cell["column"])


def permuted_number(number: Column, count: int, seed: int = 0) -> Column:
    """``number`` (a long in 0..count-1) under the permutation of 0..count-1 that ``seed`` names."""
    columns = max(1, math.isqrt(count))
    rows = max(1, -(-count // columns))
    outside = rows * columns - count
    # A walk meets each outside cell once at most; on a large grid a walk of several steps
    # has a chance below 2**-64, and would stop the job rather than misplace a row.
    steps = min(outside, 1 + 128 // max(1, columns.bit_length() - 1))
    once = _permuted(number, rows, columns, seed)
    if not steps:
        return once
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)), once,
        lambda at, _: F.when(at < count, at).otherwise(_permuted(at, rows, columns, seed)))
    return walked if steps == outside else F.when(walked < count, walked).otherwise(
        F.raise_error(F.lit("cycle walk too long; choose another seed")).cast("long"))


def assign_shards(rows: DataFrame, *order: str, shards: int = 8, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot`` columns.

    Rows are numbered in ``order`` (which should identify a row; rows equal in it may swap
    places) and their numbers permuted. Shard sizes differ by one row at most, and the
    slots of a shard run from 0 without gaps. An empty table stays empty. Columns of any name
    are kept, but for earlier ones named shard or slot, which are replaced.
    """
    row, at = unused(rows, "_row", "_place")
    placed = numbered(rows, *order, name=row)
    return (placed.withColumn(at, permuted_number(F.col(row), rows.count(), seed))
            .withColumn("shard", F.pmod(at, F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col(at) / shards).cast("long"))
            .drop(row, at))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot among eight shards of equal row counts.

    Even row counts come first: equal texts may lie in different shards, since one group of
    copies can be larger than a shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(rows, "doc_id", "size", "text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
