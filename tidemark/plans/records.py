"""Batch analyses of the Kafka-shaped record log and the committed consumer offsets.

A record is identified by (topic, partition, offset); redelivered copies count once.
Word tokens are the pieces of a ``word_lines`` value split on U+0020, empty pieces
dropped, with case and Unicode form kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import fixed_offset_hour, fixed_offset_minute
from tidemark.functions.text import space_tokens
from tidemark.operators.records import RECORD_KEY, distinct_records, first_records
from tidemark.operators.scans import running_before
from tidemark.session import new_run_dir
from tidemark.sources import files
from tidemark.sources.tables import TABLE_NAMES, read_table

WORD_TOPIC = "word_lines"
ORDER_TOPIC = "order_events"


def records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "broker_records")


def word_counts_from(records: DataFrame) -> DataFrame:
    """(word, counts) over the given records' values; no de-duplication here."""
    words = records.select(F.explode(space_tokens("value")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("counts"))


def distinct_topic_records(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    records = records_table(spark, data_dir).where(F.col("topic") == topic)
    return distinct_records(records)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word in the text topic, most frequent first, then by word."""
    lines = distinct_topic_records(spark, data_dir, WORD_TOPIC).select("value")
    return word_counts_from(lines).orderBy(F.col("counts").desc(), F.col("word").asc())


def text_sink_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts written as text lines ``(word,count)`` and read back."""
    out = out_dir or new_run_dir(spark, "word_count_text")
    counts = word_counts_from(distinct_topic_records(spark, data_dir, WORD_TOPIC).select("value"))
    files.write_text(counts, F.format_string("(%s,%d)", F.col("word"), F.col("counts")), out, mode="errorifexists")
    return files.read_text_lines(spark, out)


def sender_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records per sender key over all topics; null keys form one row."""
    records = distinct_records(records_table(spark, data_dir).select(*RECORD_KEY, "key"))
    return records.groupBy("key").agg(F.count(F.lit(1)).alias("records"))


def earliest_records(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` distinct records by broker time, then topic, partition, offset."""
    return first_records(records_table(spark, data_dir), n) \
        .select("topic", "partition", "offset", "key", "value", "ts")


def prefix_lines_upper(spark: SparkSession, data_dir: str, prefix: str = "qu") -> DataFrame:
    """Text-topic records whose value starts with ``prefix`` (exactly), upper-cased."""
    records = records_table(spark, data_dir).where(
        (F.col("topic") == WORD_TOPIC) & F.col("value").startswith(prefix))
    return distinct_records(records).select("partition", "offset", F.upper("value").alias("value"))


def records_per_utc12_hour(spark: SparkSession, data_dir: str, offset: str = "+12:00") -> DataFrame:
    """Distinct records per local hour at a fixed UTC offset, with the hour's epoch start."""
    records = distinct_records(records_table(spark, data_dir).select(*RECORD_KEY, "ts"))
    b = fixed_offset_hour("ts", offset)
    return records.groupBy(b["bucket"].alias("bucket"), b["bucket_start_ms"].alias("bucket_start_ms")) \
        .agg(F.count(F.lit(1)).alias("records"))


def daily_peak_minute(spark: SparkSession, data_dir: str, offset: str = "+12:00") -> DataFrame:
    """Each day's minute with the most distinct records at a fixed UTC offset, the earliest on a tie."""
    records = distinct_records(records_table(spark, data_dir).select(*RECORD_KEY, "ts"))
    minutes = records.groupBy(fixed_offset_minute("ts", offset).alias("at")).agg(F.count(F.lit(1)).alias("records"))
    busiest = F.max_by(F.struct("at", "records"), F.struct("records", -F.col("at.minute_start_ms")))
    return minutes.groupBy("at.day").agg(busiest.alias("top")).select(
        "day", "top.at.minute", "top.records", "top.at.minute_start_ms")


def table_row_counts(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Row count of every input table, all rows included."""
    counts = [read_table(spark, data_dir, t).select(F.lit(1).alias("_one"))
              .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
              for t in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


OFFSET_BLOCK = 1_000_000  # offsets of one partition that one task puts in order


def record_log_audit(spark: SparkSession, data_dir: str, block: int = OFFSET_BLOCK) -> DataFrame:
    """Missing, redelivered and late records of each partition of the log.

    A record is late when one before it has a later time. ``wait_seconds`` is how long a stream
    has to wait for late records to lose none. Partitions are read in blocks of offsets, with the
    latest time of each block carried to the next, so a few large partitions use many tasks.
    """
    records = records_table(spark, data_dir).groupBy(*RECORD_KEY).agg(
        F.count("*").alias("copies"), F.max(F.unix_micros("ts")).alias("at"))
    records = records.withColumn("block", F.floor(F.col("offset") / block))
    seen = running_before(records, ["topic", "partition"], "block", ["offset"], "at", "latest", "max")
    delay = F.greatest(F.col("latest") - F.col("at"), F.lit(0))
    return seen.groupBy("topic", "partition").agg(
        F.count("*").alias("records"), F.sum(F.col("copies") - 1).alias("redelivered"),
        (F.max("offset") - F.min("offset") + 1 - F.count("*")).alias("missing"),
        F.count_if(F.col("latest") > F.col("at")).alias("late"),
        F.coalesce(F.ceil(F.max(delay) / 1_000_000), F.lit(0)).cast("bigint").alias("wait_seconds"))


# --- consumer offsets ----------------------------------------------------------------

def start_offsets_from(commits: DataFrame) -> DataFrame:
    """Start position per (app_id, group_id, topic, partition): the largest committed end offset.

    Taking the maximum ignores commit times, so a late write of an older offset never
    moves a consumer back. Names are kept whole.
    """
    return commits.groupBy("app_id", "group_id", "topic", "partition") \
        .agg(F.max("until_offset").alias("start_offset"))


def stream_resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each consumer's start position per topic and partition from the commit history."""
    return start_offsets_from(read_table(spark, data_dir, "offset_commits"))


def stream_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start position and lag of every consumer for all partitions of the topics it reads.

    A partition that a consumer never committed starts at 0. Both tables are reduced to
    one row per partition before they are joined.
    """
    ends = records_table(spark, data_dir).groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"))
    starts = start_offsets_from(read_table(spark, data_dir, "offset_commits"))
    wanted = starts.select("app_id", "group_id", "topic").distinct().join(ends, "topic")
    start = F.coalesce("start_offset", F.lit(0).cast("bigint"))
    return wanted.join(starts, ["app_id", "group_id", "topic", "partition"], "left").select(
        "app_id", "group_id", "topic", "partition", start.alias("start_offset"), "end_offset",
        F.greatest(F.col("end_offset") - start, F.lit(0).cast("bigint")).alias("lag"))


# --- the same results as DuckDB SQL, used by the tests --------------------------------------

_DISTINCT_RECORDS_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", key, value, ts FROM broker_records),
words AS (SELECT w AS word FROM (SELECT unnest(string_split(value, ' ')) AS w FROM rec WHERE topic = 'word_lines')
          WHERE w <> ''),
wc AS (SELECT word, count(*)::BIGINT AS counts FROM words GROUP BY word)
"""

WORD_COUNT_SQL = _DISTINCT_RECORDS_SQL + "SELECT word, counts FROM wc ORDER BY counts DESC, word"

TEXT_SINK_PAIRS_SQL = _DISTINCT_RECORDS_SQL + "SELECT '(' || word || ',' || counts || ')' AS value FROM wc"

SENDER_RECORD_COUNTS_SQL = _DISTINCT_RECORDS_SQL + "SELECT key, count(*)::BIGINT AS records FROM rec GROUP BY key"

EARLIEST_RECORDS_SQL = _DISTINCT_RECORDS_SQL + """
SELECT topic, "partition", "offset", key, value, ts FROM rec ORDER BY ts, topic, "partition", "offset" LIMIT 20"""

PREFIX_LINES_UPPER_SQL = _DISTINCT_RECORDS_SQL + """
SELECT "partition", "offset", upper(value) AS value FROM rec WHERE topic = 'word_lines' AND starts_with(value, 'qu')"""

RECORDS_PER_UTC12_HOUR_SQL = _DISTINCT_RECORDS_SQL + """
, b AS (SELECT (floor((epoch_us(ts) + 43200000000) / 3600000000) * 3600000000)::BIGINT AS local_hour_us FROM rec)
SELECT strftime(make_timestamp(local_hour_us), '%Y-%m-%d %H') AS bucket,
       ((local_hour_us - 43200000000) // 1000)::BIGINT AS bucket_start_ms, count(*)::BIGINT AS records
FROM b GROUP BY local_hour_us"""

DAILY_PEAK_MINUTE_SQL = _DISTINCT_RECORDS_SQL + """
, m AS (SELECT ((epoch_us(ts) + 43200000000) // 60000000)::BIGINT AS m, count(*)::BIGINT AS records FROM rec GROUP BY m),
r AS (SELECT *, row_number() OVER (PARTITION BY m // 1440 ORDER BY records DESC, m) AS place FROM m)
SELECT make_timestamp(m * 60000000)::DATE AS day, strftime(make_timestamp(m * 60000000), '%Y-%m-%d %H:%M') AS minute,
       records, m * 60000 - 43200000 AS minute_start_ms
FROM r WHERE place = 1"""

STREAM_CONSUMER_LAG_SQL = """
WITH e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM broker_records GROUP BY ALL),
s AS (SELECT app_id, group_id, topic, "partition", max(until_offset) AS start_offset FROM offset_commits GROUP BY ALL),
c AS (SELECT DISTINCT app_id, group_id, topic FROM offset_commits)
SELECT app_id, group_id, topic, "partition", coalesce(start_offset, 0) AS start_offset, end_offset,
       greatest(end_offset - coalesce(start_offset, 0), 0) AS lag
FROM c JOIN e USING (topic) LEFT JOIN s USING (app_id, group_id, topic, "partition")"""

RECORD_LOG_AUDIT_SQL = """
WITH r AS (SELECT topic, "partition", "offset", count(*) AS copies, max(epoch_us(ts)) AS us FROM broker_records GROUP BY ALL),
s AS (SELECT *, max(us) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - us AS delay FROM r)
SELECT topic, "partition", count(*)::BIGINT AS records, sum(copies - 1)::BIGINT AS redelivered,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS missing, count(*) FILTER (delay > 0)::BIGINT AS late,
       ceil(greatest(coalesce(max(delay), 0), 0) / 1000000.0)::BIGINT AS wait_seconds
FROM s GROUP BY topic, "partition\""""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows FROM {t}" for t in TABLE_NAMES)

STREAM_RESUME_OFFSETS_SQL = """
SELECT app_id, group_id, topic, "partition", max(until_offset) AS start_offset
FROM offset_commits GROUP BY app_id, group_id, topic, "partition\""""
