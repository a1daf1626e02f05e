"""Daily reports over record streams that stay right when records come late or are replaced.

* Revenue: only the newest message of an order counts. When a newer one arrives, the old amount
  is taken back from its day and province and the new one added to its own.
* Top words: counts are stored by day. A batch updates the lists of the days that its records
  belong to, however old those are, and reads no other day's counts.

Each batch writes a folder of its own, which it replaces when it runs again after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.dates import utc_day
from tidemark.functions.text import space_tokens
from tidemark.operators.ranking import top_n_per_group
from tidemark.operators.records import RECORD_KEY
from tidemark.plans.orders import (ORDER_GEO_ENRICH_SQL, exact_money_sum, located_orders_from, order_lines_table,
                                   parse_order_lines, regions_table)
from tidemark.plans.records import ORDER_TOPIC, WORD_TOPIC
from tidemark.session import new_run_dir
from tidemark.streaming.jobs import _RECORDS_SQL, UNTIL_DONE, Trigger, all_records, order_messages, topic_records
from tidemark.streaming.positions import as_first_kept, each_record_once, stream_folder

# A message's fields in the order that tells which is the newest.
VERSION = ["ts", "partition", "offset", "total_money"]
MESSAGES = "oid string, ts timestamp, `partition` int, `offset` bigint, total_money double, batch_id bigint"
REVENUE_CHANGES = "day date, province string, total_money double, orders long"
DAY_COUNTS = "day date, word string, counts long"


# --- revenue per day and province -------------------------------------------------------

def newest_changes(messages: DataFrame, batch_id: int) -> DataFrame:
    """What batch ``batch_id`` of ``messages`` changes: (oid, the fields of VERSION, orders).

    ``orders`` is 1 for a message that counts from now on and -1 for the one that did before.
    ``messages`` holds those of earlier batches too; copies and older messages change nothing.
    """
    touched = messages.where(F.col("batch_id") == batch_id).select("oid").distinct()
    message = F.struct(*VERSION)
    newest = messages.join(touched, "oid", "left_semi").groupBy("oid").agg(
        F.max(message).alias("now"), F.max(F.when(F.col("batch_id") < batch_id, message)).alias("before"))
    return newest.where(~F.col("now").eqNullSafe(F.col("before"))).select("oid", F.explode(F.array(
        F.struct(F.col("now").alias("m"), F.lit(1).alias("orders")),
        F.struct(F.col("before").alias("m"), F.lit(-1).alias("orders")))).alias("c")) \
        .where("c.m is not null").select("oid", "c.m.*", "c.orders")


def order_places(order_lines: DataFrame, regions: DataFrame) -> DataFrame:
    """(oid, province) of every order that any of its lines places in a region; the smallest region_id wins."""
    lines = parse_order_lines(order_lines).where("valid and oid is not null").select("oid", "longitude", "latitude")
    located = located_orders_from(lines, regions).where("region_id is not null")
    return located.groupBy("oid").agg(F.min_by("province", "region_id").alias("province"))


def daily_province_revenue(records: DataFrame, places: DataFrame, out_dir: str, checkpoint: str,
                           trigger: Trigger = UNTIL_DONE) -> StreamingQuery:
    """Write each batch's changes to the revenue per UTC day and province; :func:`current_revenue` adds them up.

    ``places`` (oid, province) is kept as it is when the stream first starts, so an amount is
    taken back from the province that it was added to. Under ``out_dir``, ``newest`` holds each
    batch's newest message per order, and ``changes`` what it changed.
    """
    spark = records.sparkSession
    stored, changes = (stream_folder(spark, f"{out_dir}/{name}", checkpoint) for name in ("newest", "changes"))
    places = as_first_kept(places, checkpoint, "order_places")

    def write(batch: DataFrame, batch_id: int) -> None:
        order_messages(batch).where("valid").groupBy("oid").agg(F.max(F.struct(*VERSION)).alias("m")) \
            .select("oid", "m.*").write.mode("overwrite").parquet(f"{stored}/batch_id={batch_id}")
        messages = spark.read.schema(MESSAGES).parquet(stored).where(F.col("batch_id") <= batch_id)
        (newest_changes(messages, batch_id).join(places, "oid", "left")
         .groupBy(utc_day("ts").alias("day"), "province", "total_money").agg(F.sum("orders").alias("orders"))
         .where("orders <> 0").write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}"))

    return (topic_records(records, ORDER_TOPIC).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def current_revenue(spark: SparkSession, out_dir: str, checkpoint: str) -> DataFrame:
    """``orders`` and ``revenue`` per (day, province) after the last batch.

    Equal amounts are counted before any are added, so what was taken back leaves no rounding error.
    """
    changes = spark.read.schema(REVENUE_CHANGES).parquet(stream_folder(spark, f"{out_dir}/changes", checkpoint))
    counted = changes.groupBy("day", "province", "total_money").agg(F.sum("orders").alias("orders")).where("orders <> 0")
    return counted.withColumn("amount", F.col("total_money") * F.col("orders")).groupBy("day", "province").agg(
        F.sum("orders").alias("orders"), exact_money_sum("amount").alias("revenue"))


def stream_daily_province_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders and revenue per UTC day and province, each order counted with its newest message."""
    base = out_dir or new_run_dir(spark, "daily_province_revenue")
    places = order_places(order_lines_table(spark, data_dir), regions_table(spark, data_dir))
    daily_province_revenue(all_records(spark, data_dir), places, base, f"{base}/checkpoint").awaitTermination()
    return current_revenue(spark, base, f"{base}/checkpoint")


# --- top words per day ------------------------------------------------------------------

def daily_top_words(records: DataFrame, out_dir: str, checkpoint: str, n: int = 10,
                    trigger: Trigger = UNTIL_DONE) -> StreamingQuery:
    """Keep each UTC day's ``n`` most frequent words, ties by word; read them with :func:`current_top_words`.

    Under ``out_dir``, ``counts`` holds every batch's word counts by day, and ``top`` the lists of the
    days that a batch has changed.
    """
    spark = records.sparkSession
    counts, top = (stream_folder(spark, f"{out_dir}/{name}", checkpoint) for name in ("counts", "top"))

    def write(batch: DataFrame, batch_id: int) -> None:
        words = batch.select(utc_day("ts").alias("day"), F.explode(space_tokens("value")).alias("word"))
        new = words.groupBy("day", "word").agg(F.count("*").alias("counts")).persist()
        try:
            new.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{counts}/batch_id={batch_id}")
            top_n_per_group(day_totals(new.where("day is not null"), batch_id), ["day"],
                            [F.col("counts").desc(), F.col("word").asc()], n) \
                .write.mode("overwrite").parquet(f"{top}/batch_id={batch_id}")
        finally:
            new.unpersist()

    def day_totals(new: DataFrame, batch_id: int) -> DataFrame:
        if not batch_id:
            return new
        # The days of a batch are few, and named in the filter they keep all others from being read.
        days = [row.day for row in new.select("day").distinct().collect()]
        stored = spark.read.schema(DAY_COUNTS + ", batch_id long").option("basePath", counts).parquet(f"{counts}/*")
        earlier = stored.where(F.col("day").isin(days) & (F.col("batch_id") < batch_id)).select("day", "word", "counts")
        return earlier.union(new).groupBy("day", "word").agg(F.sum("counts").alias("counts"))

    words_only = topic_records(records, WORD_TOPIC).select(*RECORD_KEY, "value", "ts")
    return each_record_once(words_only, checkpoint, write, trigger)


def current_top_words(spark: SparkSession, out_dir: str, checkpoint: str) -> DataFrame:
    """(day, word, counts) of every day's list as the last batch that changed it left it."""
    lists = spark.read.schema(DAY_COUNTS + ", batch_id long").parquet(stream_folder(spark, f"{out_dir}/top", checkpoint))
    last = lists.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return lists.join(last, ["day", "batch_id"]).select("day", "word", "counts")


def stream_daily_top_words(spark: SparkSession, data_dir: str, n: int = 10, out_dir: str | None = None) -> DataFrame:
    """Each UTC day's ``n`` most frequent words in the text topic, late records counted on their own day."""
    base = out_dir or new_run_dir(spark, "daily_top_words")
    daily_top_words(all_records(spark, data_dir), base, f"{base}/checkpoint", n).awaitTermination()
    return current_top_words(spark, base, f"{base}/checkpoint")


# --- the same final results as DuckDB SQL, used by the tests ---------------------------------

STREAM_DAILY_PROVINCE_REVENUE_SQL = f"""
WITH newest AS ({_RECORDS_SQL}
  SELECT oid, total_money, day FROM (
    SELECT o ->> '$.oid' AS oid, CAST(o ->> '$.totalMoney' AS DOUBLE) AS total_money,
           CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
           row_number() OVER (PARTITION BY o ->> '$.oid' ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
    FROM msgs WHERE valid) WHERE rn = 1),
places AS (SELECT oid, min_by(province, region_id) AS province FROM ({ORDER_GEO_ENRICH_SQL})
           WHERE region_id IS NOT NULL GROUP BY oid)
SELECT day, province, count(*)::BIGINT AS orders, sum(CAST(total_money AS DECIMAL(38,10)))::DOUBLE AS revenue
FROM newest LEFT JOIN places USING (oid) GROUP BY day, province"""

STREAM_DAILY_TOP_WORDS_SQL = """
WITH rec AS (SELECT DISTINCT "partition", "offset", value, ts FROM broker_records WHERE topic = 'word_lines'),
words AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, unnest(string_split(value, ' ')) AS word FROM rec),
counted AS (SELECT day, word, count(*)::BIGINT AS counts FROM words WHERE word <> '' GROUP BY day, word)
SELECT day, word, counts FROM counted
QUALIFY row_number() OVER (PARTITION BY day ORDER BY counts DESC, word) <= 10"""
