"""Course URL hit log: teacher rankings, daily hits, rejects and folder-per-subject output.

A hit line is parsed by :func:`tidemark.functions.text.url_parts`; lines it cannot
split into a non-empty subject and teacher are rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_wall_time, wall_time_text
from tidemark.functions.text import url_parts
from tidemark.operators.ranking import sort_within_groups, top_n_per_group
from tidemark.session import new_run_dir
from tidemark.sources import files
from tidemark.sources.tables import read_table


def hits_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "url_hits")


def with_parts(hits: DataFrame, line: str = "line") -> DataFrame:
    """Add ``subject`` and ``teacher`` (null for lines that do not parse)."""
    return hits.withColumn("_p", url_parts(line)) \
        .withColumn("subject", F.col("_p.subject")).withColumn("teacher", F.col("_p.teacher")) \
        .drop("_p")


def parsed_hits(hits: DataFrame, line: str = "line") -> DataFrame:
    return with_parts(hits, line).where(F.col("subject").isNotNull())


def teacher_hits(lines: DataFrame, line: str = "line") -> DataFrame:
    """(subject, teacher, hits) over the parsed lines; every hit counts."""
    return parsed_hits(lines, line).groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("hits"))


def top_teachers_from(lines: DataFrame, n: int = 3, line: str = "line") -> DataFrame:
    """The ``n`` most visited teachers per subject, ties broken by teacher (code point order)."""
    return top_n_per_group(teacher_hits(lines, line), "subject",
                           [F.col("hits").desc(), F.col("teacher").asc()], n)


def url_top_teachers(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most visited teachers in each subject of the hit log."""
    return top_teachers_from(hits_table(spark, data_dir).select("line"), n)


def url_top_teachers_from_text(spark: SparkSession, path: str, n: int = 3) -> DataFrame:
    """The same ranking over a plain text log, one line per hit."""
    return top_teachers_from(files.read_text_lines(spark, path), n, line="value")


def subject_teacher_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (subject, teacher) hit count; subjects together, by hits descending inside."""
    counts = teacher_hits(hits_table(spark, data_dir).select("line"))
    return sort_within_groups(counts, "subject", [F.col("hits").desc(), F.col("teacher").asc()])


def subject_daily_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed hits per (day of ts, subject); late rows count on their own day."""
    hits = parsed_hits(hits_table(spark, data_dir).select("ts", "line"))
    return hits.groupBy(F.to_date("ts").alias("day"), "subject").agg(F.count(F.lit(1)).alias("hits"))


def rejected_lines(hits: DataFrame) -> DataFrame:
    return with_parts(hits).where(F.col("subject").isNull()).select("hit_id", "line")


def url_line_rejects(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Hits whose line does not parse, written to a quarantine table and read back."""
    out = quarantine_dir or new_run_dir(spark, "url_line_rejects")
    files.write_parquet(rejected_lines(hits_table(spark, data_dir)), out, mode="errorifexists")
    return spark.read.schema("hit_id BIGINT, line STRING").parquet(out)


def hits_by_subject_folders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed hits written one folder per subject, read back with the subject from the folder.

    Rows are rebalanced by subject, so a small subject gets one file instead of one per
    task, while a subject holding most hits is split and written by many tasks.
    """
    out = out_dir or new_run_dir(spark, "hits_by_subject")
    hits = parsed_hits(hits_table(spark, data_dir)).select("hit_id", "ts", "teacher", "subject")
    files.write_parquet(hits.hint("rebalance", "subject"), out, mode="errorifexists", partition_by=["subject"])
    back = spark.read.schema("hit_id BIGINT, ts TIMESTAMP_NTZ, teacher STRING, subject STRING").parquet(out)
    return back.select("hit_id", "ts", "subject", "teacher")


def subject_hit_counts_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed hits per subject written as headerless CSV ``subject,num`` and read back."""
    out = out_dir or new_run_dir(spark, "subject_hit_counts")
    counts = parsed_hits(hits_table(spark, data_dir).select("line")) \
        .groupBy("subject").agg(F.count(F.lit(1)).alias("num"))
    files.write_csv(counts, out, header=False, mode="errorifexists")
    return files.read_csv_schema(spark, out, "subject STRING, num BIGINT")


# The written times, by column, and their patterns.
EXPORT_TIMES = {"long_time": "yyyy-MM-dd HH:mm:ss SSS", "short_time": "yyMMddHHmmss", "clock": "HHmmss"}


def hit_log_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed hits exported as CSV with a header line and read back, ``hit_time`` typed again.

    Times are cut to the parts that their pattern has. Any character in subject or teacher
    comes back as it was, and every hit is one line of the file, so large files can be split.
    """
    out = out_dir or new_run_dir(spark, "hit_log")
    hits = parsed_hits(hits_table(spark, data_dir))
    files.write_csv(hits.select(
        "hit_id", *(files.one_line(name).alias(name) for name in ("subject", "teacher")),
        *(wall_time_text("ts", pattern).alias(name) for name, pattern in EXPORT_TIMES.items())), out, header=True)
    back = files.read_csv_header(spark, out)
    return back.select(
        F.col("hit_id").cast("bigint").alias("hit_id"),
        *(files.from_one_line(name).alias(name) for name in ("subject", "teacher")), *EXPORT_TIMES,
        parse_wall_time("long_time", EXPORT_TIMES["long_time"]).alias("hit_time"))


def hit_epoch_millis(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Epoch milliseconds of each hit time read as a wall-clock time in ``zone``."""
    from tidemark.functions.dates import epoch_millis_in_zone
    hits = hits_table(spark, data_dir)
    return hits.select("hit_id", epoch_millis_in_zone("ts", zone).alias("epoch_ms"))


# --- the same results as DuckDB SQL, used by the tests --------------------------------------

_URL_PARTS_SQL = """
WITH f AS (SELECT *, string_split(regexp_replace(line, '/+$', ''), '/') AS f FROM url_hits),
p AS (SELECT *, CASE WHEN len(f) >= 4 AND split_part(f[3], '.', 1) <> '' AND f[4] <> ''
                     THEN split_part(f[3], '.', 1) END AS subject,
                CASE WHEN len(f) >= 4 AND split_part(f[3], '.', 1) <> '' AND f[4] <> '' THEN f[4] END AS teacher
      FROM f),
ok AS (SELECT * FROM p WHERE subject IS NOT NULL),
th AS (SELECT subject, teacher, count(*)::BIGINT AS hits FROM ok GROUP BY subject, teacher)
"""

URL_TOP_TEACHERS_SQL = _URL_PARTS_SQL + """
SELECT subject, teacher, hits FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY hits DESC, teacher) AS rn FROM th) WHERE rn <= 3"""

SUBJECT_TEACHER_RANKING_SQL = _URL_PARTS_SQL + "SELECT * FROM th ORDER BY subject, hits DESC, teacher"

SUBJECT_DAILY_HITS_SQL = _URL_PARTS_SQL + \
    "SELECT CAST(ts AS DATE) AS day, subject, count(*)::BIGINT AS hits FROM ok GROUP BY 1, 2"

URL_LINE_REJECTS_SQL = _URL_PARTS_SQL + "SELECT hit_id, line FROM p WHERE subject IS NULL"

HITS_BY_SUBJECT_FOLDERS_SQL = _URL_PARTS_SQL + "SELECT hit_id, ts, subject, teacher FROM ok"

SUBJECT_HIT_COUNTS_CSV_SQL = _URL_PARTS_SQL + "SELECT subject, count(*)::BIGINT AS num FROM ok GROUP BY subject"

HIT_LOG_EXPORT_SQL = _URL_PARTS_SQL + """
SELECT hit_id, subject, teacher, strftime(ms, '%Y-%m-%d %H:%M:%S %g') AS long_time,
       strftime(ms, '%y%m%d%H%M%S') AS short_time, strftime(ms, '%H%M%S') AS clock, ms AS hit_time
FROM (SELECT *, date_trunc('milliseconds', ts) AS ms FROM ok)"""

HIT_EPOCH_MILLIS_SQL = "SELECT hit_id, floor(epoch_us(ts) / 1000)::BIGINT AS epoch_ms FROM url_hits"
