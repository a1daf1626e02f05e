"""Every amount an order has had, with the time it was valid, so revenue can be restated as of any moment.

Valid messages are stored as they arrive. A batch works out anew the history of the orders that
it has messages for, from all of theirs, so a late message can split or move periods that were
written before. The last batch that touched an order holds its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.records import ORDER_TOPIC
from tidemark.session import new_run_dir
from tidemark.streaming.jobs import _RECORDS_SQL, UNTIL_DONE, Trigger, all_records, order_messages, topic_records
from tidemark.streaming.positions import stream_folder

MESSAGES = "oid string, ts timestamp, `partition` int, `offset` bigint, total_money double, batch_id bigint"
PERIODS = "oid string, valid_from timestamp, valid_to timestamp, total_money double"


def amount_periods(messages: DataFrame) -> DataFrame:
    """The columns of PERIODS from valid messages (oid, ts, partition, offset, total_money).

    Of an order's messages of one time the last by position counts. Neighbours of equal amount
    share a period, which ends where the next begins. Repeated messages change nothing.
    """
    counted = messages.groupBy("oid", "ts").agg(
        F.max_by("total_money", F.struct("partition", "offset")).alias("total_money"))
    in_order = Window.partitionBy("oid").orderBy("ts")
    changed = ~F.col("total_money").eqNullSafe(F.lag("total_money").over(in_order))
    return counted.withColumn("changed", changed).where("changed").select(
        "oid", F.col("ts").alias("valid_from"), F.lead("ts").over(in_order).alias("valid_to"), "total_money")


def order_history(records: DataFrame, out_dir: str, checkpoint: str, trigger: Trigger = UNTIL_DONE) -> StreamingQuery:
    """Keep every order's amounts under ``out_dir``; read them with :func:`current_history`.

    A batch replaces what it wrote itself when it runs again, so replays leave the history as it is.
    """
    spark = records.sparkSession
    messages, periods = (stream_folder(spark, f"{out_dir}/{name}", checkpoint) for name in ("messages", "periods"))

    def write(batch: DataFrame, batch_id: int) -> None:
        order_messages(batch).where("valid").select("oid", "ts", "partition", "offset", "total_money") \
            .write.mode("overwrite").parquet(f"{messages}/batch_id={batch_id}")
        stored = spark.read.schema(MESSAGES).parquet(messages).where(F.col("batch_id") <= batch_id)
        touched = stored.where(F.col("batch_id") == batch_id).select("oid").distinct()
        amount_periods(stored.join(touched, "oid", "left_semi")) \
            .write.mode("overwrite").parquet(f"{periods}/batch_id={batch_id}")

    return (topic_records(records, ORDER_TOPIC).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def current_history(spark: SparkSession, out_dir: str, checkpoint: str) -> DataFrame:
    """One row per period of every order: oid, valid_from, valid_to (null for the last) and total_money."""
    periods = spark.read.schema(PERIODS + ", batch_id bigint").parquet(stream_folder(spark, f"{out_dir}/periods", checkpoint))
    last = periods.groupBy("oid").agg(F.max("batch_id").alias("batch_id"))
    return periods.join(last, ["oid", "batch_id"]).select("oid", "valid_from", "valid_to", "total_money")


def stream_order_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every amount that each streamed order has had, with the time it was valid."""
    base = out_dir or new_run_dir(spark, "order_history")
    order_history(all_records(spark, data_dir), base, f"{base}/checkpoint").awaitTermination()
    return current_history(spark, base, f"{base}/checkpoint")


# --- the same final result as DuckDB SQL, used by the tests ---------------------------------

STREAM_ORDER_HISTORY_SQL = _RECORDS_SQL + """
, m AS (SELECT o ->> '$.oid' AS oid, ts, last(CAST(o ->> '$.totalMoney' AS DOUBLE) ORDER BY "partition", "offset") AS total_money
        FROM msgs WHERE valid GROUP BY ALL),
c AS (SELECT * FROM m QUALIFY total_money IS DISTINCT FROM lag(total_money) OVER (PARTITION BY oid ORDER BY ts))
SELECT oid, ts AS valid_from, lead(ts) OVER (PARTITION BY oid ORDER BY ts) AS valid_to, total_money FROM c"""
