"""Exact de-duplication through an extendible-hash index kept in shared files.

A text's 64-bit hash is its key. The index starts as one bucket; while a bucket holds more
keys than it may, the directory doubles and the bucket is split on the next bit of the
hash. A bucket is therefore a range of keys, and the index is written range by range, each
by the task that owns it. Equal keys form a chain whose members are told apart by
comparing the texts themselves, byte by byte.

Copies are collapsed within each task before any row is shuffled, so a text that makes up
a third of the corpus costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, written

CELL_BITS = 16  # the directory never has more than 2**16 entries, so it may be broadcast
BUCKET_KEYS = 1_000_000


def _cell(key: Column) -> Column:
    """The first CELL_BITS bits of a key, the finest split a directory can make."""
    return F.shiftrightunsigned(key, 64 - CELL_BITS).cast("int")


def bucket_directory(cell_sizes: dict[int, int], bucket_keys: int) -> list[tuple[int, int]]:
    """The directory as a list of (first cell, cells) per entry, doubled until no bucket is overfull.

    Entries that share a bucket hold the same pair. A bucket of a single cell is never
    split, whatever its size.
    """
    cells = 1 << CELL_BITS
    before = [0]
    for cell in range(cells):
        before.append(before[-1] + cell_sizes.get(cell, 0))

    def overfull(bucket: tuple[int, int]) -> bool:
        first, width = bucket
        return width > 1 and before[first + width] - before[first] > bucket_keys

    directory = [(0, cells)]
    while any(map(overfull, directory)):
        doubled = []
        for place, (first, width) in enumerate(directory):
            if overfull((first, width)):
                half = width // 2
                doubled += [(first, half), (first + half, half)]
            else:
                doubled += [(first, width)] * 2
        directory = doubled
    return directory


def text_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """One row per distinct text: bucket, key, text_sha256, keep_id, group_size.

    ``keep_id`` is the largest id among the text's rows and ``group_size`` their number.
    A null text counts as the empty text; rows without an id never stay unless the whole
    group has none. The index lies in the shared folder, one key range per task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    chains = written(
        docs.select(F.col(id_col).alias("id"), text.alias("body"), F.xxhash64(text).alias("key"))
        .groupBy("key", "body").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"),
        "text-keys")
    spark = docs.sparkSession
    sizes = {row[0]: row[1] for row in chains.groupBy(_cell(F.col("key"))).count().collect()}
    buckets = sorted(set(bucket_directory(sizes, bucket_keys)))
    owners = spark.createDataFrame(
        [(cell, bucket) for bucket, (first, width) in enumerate(buckets)
         for cell in range(first, first + width)], "cell int, bucket int")
    placed = (chains.join(F.broadcast(owners), _cell(F.col("key")) == F.col("cell")).drop("cell")
              .repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"))
    return written(placed, "text-index").select(
        "bucket", "key", "text_sha256", "keep_id", "group_size")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """One row per row of ``docs``: its id, keep_id, group_size, kept, text_sha256, bucket.

    Of equal texts the row with the largest id is kept. Where that very id repeats with
    the same text, all of its rows are marked as kept (:func:`drop_copies` leaves one).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), F.xxhash64(text).alias("key"),
                       F.sha2(text, 256).alias("text_sha256"))
    index = text_index(docs, id_col, text_col, bucket_keys)
    return rows.join(index, ["key", "text_sha256"]).select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256", "bucket")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = text_index(docs, id_col, text_col, bucket_keys).select(
        F.col("keep_id").alias("_keep_id"), F.col("key").alias("_key"))
    stay = docs.join(kept, docs[id_col].eqNullSafe(kept["_keep_id"])
                     & (F.xxhash64(text) == kept["_key"]), "left_semi")
    repeats = docs.groupBy(id_col).count().where("count > 1").limit(1).count()
    return stay.dropDuplicates([id_col, text_col]) if repeats else stay


def copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the equal text that stays, the number of copies, the text's digest."""
    return mark_copies(read_table(spark, data_dir, "documents")).drop("bucket")
