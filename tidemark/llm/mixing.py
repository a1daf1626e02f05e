"""Mixing sources to target weights by repeating and thinning their documents.

The words of each source are totalled and compared with the source's target, which gives
the rate at which its documents are taken. A document is taken floor(rate) times, and once
more when a hash of its id, read as a number from 0 to 1, lies below the fraction that is
left. The hash makes reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import numbered, read_table, unused, written

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 32


def _draw(doc_id: Column, seed: Column | int) -> Column:
    """A number from 0 up to 1 fixed by the id and the seed."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(doc_id, seed), 11) / F.lit(float(1 << 53))


def source_targets(sources: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """``sources`` (source, source_size) with a ``target`` for each.

    Sources in code-point order, null last, carry the given weights, repeated as needed,
    and share the total size. No target exceeds ``most_repeats`` times its source's size;
    what it would have had beyond is shared among the others by weight, until none is above.
    """
    listed = numbered(sources, F.col("source").asc_nulls_last(), name="_row")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod("_row", F.lit(len(weights))) + 1).cast("int"))
    listed = written(listed.select("source", "source_size", weight.alias("_weight"),
                                   (F.col("source_size") * most_repeats).alias("_most")), "sources")
    total = listed.agg(F.sum("source_size")).first()[0] or 0
    level = -1.0  # words per unit of weight; rises as full sources hand on their excess
    while True:
        full = F.col("_most") <= F.col("_weight") * level
        used, open_weight = listed.agg(F.sum(F.when(full, F.col("_most")).otherwise(0.0)),
                                       F.sum(F.when(~full, F.col("_weight")))).first()
        higher = (total - used) / open_weight if open_weight else level
        if higher <= level:
            break
        level = higher
    return listed.select("source", "source_size",
                         F.least("_most", F.col("_weight") * max(level, 0.0)).alias("target"))


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: float = 3.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: doc_id, size, source, source_size, target, copies.

    Size is the number of words; a null text has none. Each source picks, among SEEDS hash
    seeds, the one whose draws bring its total nearest to the target, so that a few long
    documents do not pull a small source off. Rows that repeat an id share its draw.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = written(docs.select(F.col(id_col).alias("doc_id"), size.alias("size"),
                                F.col(source_col).alias("source")), "sizes")
    targets = source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = written(targets.withColumn("_rate", F.least(rate, F.lit(float(most_repeats)))), "targets")

    def joined(right: DataFrame) -> DataFrame:
        return sizes.join(right.withColumnRenamed("source", "_source"),
                          F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    def copies(seed: Column | int) -> Column:
        whole = F.floor("_rate")
        return whole + (_draw(F.col("doc_id"), seed) < F.col("_rate") - whole).cast("long")

    trials = joined(targets).groupBy("source").agg(
        F.first("target").alias("target"),
        *[F.sum(F.col("size") * copies(seed)).alias(f"_{seed}") for seed in range(SEEDS)])
    misses = F.array(*[F.struct(F.abs(F.col(f"_{seed}") - F.col("target")).alias("miss"),
                                F.lit(seed).alias("seed")) for seed in range(SEEDS)])
    seeds = trials.select("source", F.array_min(misses)["seed"].alias("_seed"))
    chosen = written(
        targets.join(seeds.withColumnRenamed("source", "_source"),
                     F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "seeds")
    return joined(chosen).select("doc_id", "size", "source", "source_size", "target",
                                 copies(F.col("_seed")).alias("copies"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1),
                  most_repeats: float = 3.0) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, columns unchanged whatever their names.

    Rows that repeat an id are all taken equally often. The text's length plays no part beyond its words.
    """
    taken_id, copies, copy = unused(docs, "_doc_id", "_copies", "_copy")
    times = mixing_plan(docs, weights, most_repeats).where("copies > 0") \
        .groupBy(F.col("doc_id").alias(taken_id)).agg(F.max("copies").alias(copies))
    return (docs.join(times, F.col("doc_id").eqNullSafe(F.col(taken_id)))
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies))))
            .drop(taken_id, copies, copy))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a 5:2:1 mix of the sources takes from each document."""
    plan = mixing_plan(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "source")
