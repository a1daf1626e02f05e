"""Device traffic intervals: gap sessions, per-device summaries, stats and elapsed units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import elapsed_units, ntz_epoch_micros, ntz_micros_between
from tidemark.operators.runs import gap_sessions
from tidemark.operators.scans import even_chunks, running_before
from tidemark.sources.tables import read_table


def flow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_records")


def sessions_from(flows: DataFrame, gap_seconds: int = 600, chunk_seconds: int = 3600) -> DataFrame:
    return gap_sessions(flows, "id", "begin_time", "end_time", "down_flow", gap_seconds, chunk_seconds)


def flow_gap_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 600,
                      chunk_seconds: int = 3600) -> DataFrame:
    """Each device's intervals merged into sessions split by gaps over ``gap_seconds``.

    ``chunk_seconds`` sets how much of one device's time line one task sorts, unless that
    stretch holds too many rows and is cut further.
    """
    return sessions_from(flow_table(spark, data_dir), gap_seconds, chunk_seconds)


def device_session_summary(spark: SparkSession, data_dir: str, gap_seconds: int = 600,
                           chunk_seconds: int = 3600) -> DataFrame:
    """Per device: number of sessions, total flow and the longest session span in seconds."""
    sessions = sessions_from(flow_table(spark, data_dir), gap_seconds, chunk_seconds)
    span = (ntz_micros_between("begin_time", "end_time") / 1_000_000).cast("bigint")
    return sessions.groupBy("id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("total_down_flow").alias("total_down_flow"),
        F.max(span).alias("longest_seconds"))


def device_flow_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of intervals and sum, min, max and mean of downloaded bytes per device."""
    flows = flow_table(spark, data_dir)
    return flows.groupBy("id").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.sum("down_flow").alias("flow_sum"),
        F.min("down_flow").alias("flow_min"),
        F.max("down_flow").alias("flow_max"),
        F.avg("down_flow").alias("flow_mean"))


def device_interval_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's interval records as one list ordered by begin, end, flow (nulls first).

    The output row of a device holds all its records, so its size grows with that
    device's row count; the collect is partially aggregated on the map side.
    """
    flows = flow_table(spark, data_dir)
    element = F.struct("begin_time", "end_time", "down_flow")
    return flows.groupBy("id").agg(F.sort_array(F.collect_list(element)).alias("intervals"))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloaded bytes per clock hour, each interval spread evenly over the hours it touches.

    An interval without an end after its begin counts in the hour of its begin. Rows are
    split by hour and summed within each task before anything is shuffled.
    """
    hour = 3_600_000_000
    flows = flow_table(spark, data_dir).where(F.col("down_flow").isNotNull()).select(
        "down_flow", ntz_epoch_micros("begin_time").alias("b"), ntz_epoch_micros("end_time").alias("e"))
    flows = flows.withColumn("e", F.when(F.col("e") > F.col("b"), F.col("e")))
    last = F.coalesce(F.col("e") - 1, F.col("b"))
    starts = F.sequence(F.col("b") - F.pmod("b", F.lit(hour)), last - F.pmod(last, F.lit(hour)), F.lit(hour))
    inside = F.least(F.col("e"), F.col("start") + hour) - F.greatest("b", "start")
    flow = F.col("down_flow").cast("double")
    share = F.when(F.col("e").isNull(), flow).otherwise(flow * inside / (F.col("e") - F.col("b")))
    loads = flows.withColumn("start", F.explode(starts)).groupBy("start").agg(
        F.count(F.lit(1)).alias("intervals"), F.sum(share).alias("bytes"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    wall_time = epoch + F.make_dt_interval(hours=(F.col("start") / hour).cast("int"))
    return loads.select(wall_time.alias("hour"), "intervals", "bytes")


def peak_online_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's largest number of devices online at once, and when it was first reached.

    A device is online from an interval's begin up to its end. Of overlapping intervals of one
    device, each adds only what the earlier ones don't cover. Comings and goings are summed per
    moment before they are ordered, and both the devices' and the common time line are cut into
    chunks, so neither a busy device nor a busy hour falls to one task.
    """
    hour, day = 3_600_000_000, 86_400_000_000
    flows = flow_table(spark, data_dir).where("end_time > begin_time").select(
        "id", ntz_epoch_micros("begin_time").alias("b"), ntz_epoch_micros("end_time").alias("e")).distinct()
    flows = even_chunks(flows.withColumn("chunk", F.floor(F.col("b") / hour)), ["id"], "chunk", "b")
    pieces = running_before(flows, ["id"], "chunk", ["b", "e"], "e", "covered", "max").select(
        F.greatest("b", "covered").alias("b"), "e").where("e > b")
    # A day that begins with devices online gets a moment of its own at midnight.
    midnights = F.sequence(F.col("b") - F.pmod("b", F.lit(day)) + day, F.col("e") - 1, F.lit(day))
    midnights = F.when(F.floor((F.col("e") - 1) / day) > F.floor(F.col("b") / day), midnights)
    moments = pieces.select(F.inline(F.array(
        F.struct(F.col("b").alias("at"), F.lit(1).alias("change")), F.struct(F.col("e").alias("at"), F.lit(-1).alias("change"))))).union(
        pieces.select(F.explode(midnights).alias("at")).distinct().select("at", F.lit(0)))
    moments = moments.groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", F.floor(F.col("at") / hour))
    online = running_before(moments, [], "hour", ["at"], "change", "before", "sum").select(
        "at", F.floor(F.col("at") / day).cast("int").alias("day"),
        (F.coalesce("before", F.lit(0)) + F.col("change")).alias("devices"))
    peaks = online.groupBy("day").agg(F.max(F.struct("devices", (-F.col("at")).alias("at"))).alias("peak"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    since = F.make_dt_interval(secs=(F.pmod(-F.col("peak.at"), F.lit(day)) / 1_000_000).cast("decimal(18,6)"))
    return peaks.where("peak.devices > 0").select(
        F.date_from_unix_date("day").alias("day"), F.col("peak.devices").alias("devices"),
        (epoch + F.make_dt_interval(days=F.col("day")) + since).alias("peak_start"))


def flow_elapsed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed whole seconds, days, weeks, months and years from begin to end of each interval."""
    flows = flow_table(spark, data_dir).where(F.col("end_time").isNotNull())
    u = elapsed_units("begin_time", "end_time")
    return flows.select("id", "begin_time", "end_time", u["seconds"].alias("seconds"),
                        u["days"].alias("days"), u["weeks"].alias("weeks"),
                        u["months"].alias("months"), u["years"].alias("years"))


# --- the same results as DuckDB SQL, used by the tests --------------------------------------

_SESSIONS_SQL = """
WITH o AS (SELECT *, lag(end_time) OVER w AS prev_end, row_number() OVER w AS rn FROM flow_records
           WINDOW w AS (PARTITION BY id ORDER BY begin_time NULLS FIRST, end_time NULLS FIRST, down_flow NULLS FIRST)),
f AS (SELECT *, CASE WHEN rn = 1 THEN 1
                     WHEN prev_end IS NOT NULL AND epoch_us(begin_time) - epoch_us(prev_end) > 600000000 THEN 1
                     ELSE 0 END AS s FROM o),
g AS (SELECT *, sum(s) OVER (PARTITION BY id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess FROM f),
sessions AS (SELECT id, sess, min(begin_time) AS begin_time, max(end_time) AS end_time,
                    sum(down_flow)::BIGINT AS total_down_flow FROM g GROUP BY id, sess)
"""

FLOW_GAP_SESSIONS_SQL = _SESSIONS_SQL + "SELECT id, begin_time, end_time, total_down_flow FROM sessions"

DEVICE_SESSION_SUMMARY_SQL = _SESSIONS_SQL + """
SELECT id, count(*)::BIGINT AS sessions, sum(total_down_flow)::BIGINT AS total_down_flow,
       max(trunc((epoch_us(end_time) - epoch_us(begin_time)) / 1000000.0))::BIGINT AS longest_seconds
FROM sessions GROUP BY id"""

DEVICE_FLOW_STATS_SQL = """
SELECT id, count(*)::BIGINT AS intervals, sum(down_flow)::BIGINT AS flow_sum, min(down_flow) AS flow_min,
       max(down_flow) AS flow_max, avg(down_flow) AS flow_mean
FROM flow_records GROUP BY id"""

DEVICE_INTERVAL_ROWS_SQL = """
SELECT id, list({'begin_time': begin_time, 'end_time': end_time, 'down_flow': down_flow}
                ORDER BY begin_time NULLS FIRST, end_time NULLS FIRST, down_flow NULLS FIRST) AS intervals
FROM flow_records GROUP BY id"""

HOURLY_TRAFFIC_SQL = """
WITH r AS (SELECT down_flow, epoch_us(begin_time) AS b,
                  CASE WHEN end_time > begin_time THEN epoch_us(end_time) END AS e
           FROM flow_records WHERE down_flow IS NOT NULL),
h AS (SELECT *, unnest(range(b // 3600000000, coalesce(e - 1, b) // 3600000000 + 1)) AS h FROM r)
SELECT make_timestamp(h * 3600000000) AS hour, count(*)::BIGINT AS intervals,
       sum(CASE WHEN e IS NULL THEN down_flow ELSE down_flow::DOUBLE
           * (least(e, (h + 1) * 3600000000) - greatest(b, h * 3600000000)) / (e - b) END)::DOUBLE AS bytes
FROM h GROUP BY h"""

PEAK_ONLINE_DEVICES_SQL = """
WITH r AS (SELECT DISTINCT id, epoch_us(begin_time) AS b, epoch_us(end_time) AS e FROM flow_records
           WHERE end_time > begin_time),
c AS (SELECT *, max(e) OVER (PARTITION BY id ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM r),
p AS (SELECT greatest(b, coalesce(m, b)) AS b, e FROM c WHERE e > coalesce(m, b)),
t AS (SELECT b AS us, 1 AS d FROM p UNION ALL SELECT e, -1 FROM p UNION ALL
      SELECT unnest(range((b // 86400000000 + 1) * 86400000000, e, 86400000000)), 0 FROM p),
s AS (SELECT us, sum(sum(d)) OVER (ORDER BY us) AS n FROM t GROUP BY us)
SELECT CAST(make_timestamp(us) AS DATE) AS day, n::BIGINT AS devices, make_timestamp(us) AS peak_start
FROM s WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY us // 86400000000 ORDER BY n DESC, us) = 1"""

FLOW_ELAPSED_UNITS_SQL = """
WITH e AS (SELECT id, begin_time, end_time,
                  trunc((epoch_us(end_time) - epoch_us(begin_time)) / 1000000.0)::BIGINT AS seconds,
                  ((year(end_time) - year(begin_time)) * 12 + month(end_time) - month(begin_time)) * 32
                    + day(end_time) - day(begin_time)
                    + ((epoch_us(end_time) - epoch_us(date_trunc('day', end_time)))
                       - (epoch_us(begin_time) - epoch_us(date_trunc('day', begin_time)))) / 86400000000.0 AS packed
           FROM flow_records WHERE end_time IS NOT NULL)
SELECT id, begin_time, end_time, seconds, trunc(seconds / 86400.0)::BIGINT AS days,
       trunc(trunc(seconds / 86400.0) / 7.0)::BIGINT AS weeks, trunc(packed / 32.0)::BIGINT AS months,
       trunc(trunc(packed / 32.0) / 12.0)::BIGINT AS years
FROM e"""
