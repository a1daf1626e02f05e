"""The raw input tables, their declared schemas, and a loader.

Each table is one Parquet dataset named ``<name>.parquet`` under a data folder.
Jobs read through :func:`read_table` and select only the columns they use, so the
Parquet scan reads just those columns and receives the jobs' filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw tables (DDL). Timestamps: TIMESTAMP is an instant,
# TIMESTAMP_NTZ a local wall-clock time.
SCHEMAS = {
    "broker_records": "topic STRING, `partition` INT, `offset` BIGINT, key STRING, "
                      "value STRING, ts TIMESTAMP",
    "offset_commits": "app_id STRING, group_id STRING, topic STRING, `partition` INT, "
                      "until_offset BIGINT, committed_at TIMESTAMP",
    "url_hits": "hit_id BIGINT, ts TIMESTAMP_NTZ, line STRING",
    "login_days": "guid STRING, date_day STRING",
    "shop_days": "sid STRING, dt DATE, money INT",
    "flow_records": "id BIGINT, begin_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, "
                    "down_flow BIGINT",
    "order_lines": "line STRING",
    "user_lines": "line STRING",
    "geo_regions": "region_id INT, province STRING, city STRING, min_lon DOUBLE, "
                   "min_lat DOUBLE, max_lon DOUBLE, max_lat DOUBLE",
    "area_codes": "code STRING, name STRING",
}

# The tables every inventory job covers, in a stable order.
TABLE_NAMES = tuple(SCHEMAS)

# The Kafka record shape shared by the batch and streaming record jobs.
RECORD_SCHEMA = SCHEMAS["broker_records"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
