"""User profiles from dirty JSON lines: cleansing, format conversion, means, lookups, nested fields.

A line counts when it is one complete JSON object. ``name``, ``gender`` and ``area``
are JSON strings, ``age`` a JSON integer and ``fw`` a JSON number; a missing or
wrongly typed field (``"age": "35"``) is null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json_fields import (array_size, evaluate_once, integer_field, number_field, parse_object,
                                             string_field)
from tidemark.functions.udfs import mean_from_sum_count, register_merge_mean
from tidemark.operators.keyed import lookup_with_default
from tidemark.session import new_run_dir
from tidemark.sources import files
from tidemark.sources.tables import read_table

USER_COLUMNS = "name STRING, age BIGINT, fw DOUBLE, gender STRING"

# Province name given to unknown, empty or missing area codes ("unknown").
UNKNOWN_PROVINCE = "未知"


def user_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_lines")


def parse_user_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed user fields of the lines that are JSON objects, plus ``_v`` (the parsed VARIANT)."""
    parsed = lines.select(parse_object(line).alias("_v"))
    v = F.col("_v")
    typed = evaluate_once(parsed, ["_v"], {
        "name": string_field(v, "$.name"),
        "age": integer_field(v, "$.age", "bigint"),
        "fw": number_field(v, "$.fw"),
        "gender": string_field(v, "$.gender"),
        "area": string_field(v, "$.area")})
    return typed.where(F.col("_v").isNotNull())


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """name, age, fw, gender of every counted line; other fields left out."""
    return parse_user_lines(user_lines_table(spark, data_dir)).select("name", "age", "fw", "gender")


def user_json_cleanse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleansed users written as Parquet, ORC and JSON, each replacing its folder.

    Returns the Parquet copy read back; the ORC and JSON copies hold the same rows
    under ``<out>/orc`` and ``<out>/json``.
    """
    out = out_dir or new_run_dir(spark, "user_json_cleanse")
    files.write_parquet(clean_users(spark, data_dir), f"{out}/parquet", mode="overwrite")
    users = spark.read.schema(USER_COLUMNS).parquet(f"{out}/parquet")  # parsed once for all copies
    files.write_orc(users, f"{out}/orc", mode="overwrite")
    files.write_json(users, f"{out}/json", mode="overwrite")
    return users


def json_sink_single_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleansed users written as exactly one JSON-lines data file and read back.

    The single file is written by one task; meant for result-sized tables.
    """
    out = out_dir or new_run_dir(spark, "users_json_single")
    files.write_json(clean_users(spark, data_dir), out, mode="overwrite", single_file=True)
    return spark.read.schema(USER_COLUMNS).json(out)


def load_stamp_users(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Cleansed users stamped with the load date and month; ``as_of`` fixes the date."""
    day = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return clean_users(spark, data_dir).select(
        "*", day.alias("load_date"), F.date_format(day, "yyyy-MM").alias("load_month"))


def mean_fw_by_gender(spark: SparkSession, data_dir: str, salt_buckets: int = 64,
                      function_name: str = "merge_mean") -> DataFrame:
    """Users and mean fw per gender, the mean taken by a registered aggregate in SQL.

    Spark's built-in partial aggregation first reduces each (gender, bucket) to a
    (sum, count) buffer; the registered pandas aggregate then merges at most
    ``salt_buckets`` buffers per gender, so no group is shipped whole to Python.
    """
    name = register_merge_mean(spark, function_name)
    users = parse_user_lines(user_lines_table(spark, data_dir)).select("gender", "fw", "name", "age", "area")
    view = f"users_{abs(hash((data_dir, salt_buckets))) % 10**8}"
    users.createOrReplaceTempView(view)
    buffers = spark.sql(f"""
        SELECT gender, pmod(xxhash64(name, age, fw, area), {int(salt_buckets)}) AS bucket,
               count(1) AS n, sum(fw) AS fw_sum, count(fw) AS fw_count
        FROM {view} GROUP BY gender, bucket""")
    buffers.createOrReplaceTempView(view + "_buf")
    means = spark.sql(f"SELECT gender, {name}(fw_sum, fw_count) AS mean_fw FROM {view}_buf GROUP BY gender")
    sizes = spark.sql(f"SELECT gender, sum(n) AS users FROM {view}_buf GROUP BY gender")
    return sizes.join(means, sizes["gender"].eqNullSafe(means["gender"])) \
        .select(sizes["gender"], "users", "mean_fw")


def mean_age_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of integer ages and their mean per area code (null mean when none)."""
    users = parse_user_lines(user_lines_table(spark, data_dir))
    return users.groupBy("area").agg(F.count("age").alias("ages"), mean_from_sum_count(F.col("age")).alias("mean_age"))


def user_area_names(spark: SparkSession, data_dir: str, default: str = UNKNOWN_PROVINCE) -> DataFrame:
    """Each user's area code replaced by its province name; unknown, empty or null codes get ``default``."""
    users = parse_user_lines(user_lines_table(spark, data_dir)).select("name", "area")
    codes = read_table(spark, data_dir, "area_codes")
    return lookup_with_default(users, codes, "area", "code", "name", "province", default) \
        .select("name", "area", "province")


def user_profile_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """name, the integer ``profile.level`` and the length of the array ``profile.tags``."""
    users = parse_user_lines(user_lines_table(spark, data_dir))
    v = F.col("_v")
    return users.select("name", integer_field(v, "$.profile.level", "int").alias("level"),
                        array_size(v, "$.profile.tags").alias("tags_count"))


def user_line_rejects(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """User lines that are not one complete JSON object, written to a quarantine table and
    read back; together with the cleansed rows they cover every line once."""
    out = quarantine_dir or new_run_dir(spark, "user_line_rejects")
    lines = user_lines_table(spark, data_dir)
    files.write_parquet(lines.where(parse_object("line").isNull()).select("line"), out, mode="errorifexists")
    return spark.read.schema("line STRING").parquet(out)

# --- the same results as DuckDB SQL, used by the tests --------------------------------------

_USER_FIELDS_SQL = """
WITH j AS (SELECT CASE WHEN coalesce(json_valid(line), false) THEN line END AS line FROM user_lines),
raw AS (SELECT line FROM j WHERE json_type(line) = 'OBJECT'),
users AS (SELECT line,
  CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN line ->> '$.name' END AS name,
  CASE WHEN json_type(line, '$.age') IN ('BIGINT', 'UBIGINT') THEN try_cast(line ->> '$.age' AS BIGINT) END AS age,
  CASE WHEN json_type(line, '$.fw') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(line ->> '$.fw' AS DOUBLE) END AS fw,
  CASE WHEN json_type(line, '$.gender') = 'VARCHAR' THEN line ->> '$.gender' END AS gender,
  CASE WHEN json_type(line, '$.area') = 'VARCHAR' THEN line ->> '$.area' END AS area
  FROM raw)
"""

USER_JSON_CLEANSE_SQL = _USER_FIELDS_SQL + "SELECT name, age, fw, gender FROM users"

JSON_SINK_SINGLE_FILE_SQL = USER_JSON_CLEANSE_SQL

MEAN_FW_BY_GENDER_SQL = _USER_FIELDS_SQL + \
    "SELECT gender, count(*)::BIGINT AS users, avg(fw) AS mean_fw FROM users GROUP BY gender"

MEAN_AGE_BY_AREA_SQL = _USER_FIELDS_SQL + \
    "SELECT area, count(age)::BIGINT AS ages, avg(age) AS mean_age FROM users GROUP BY area"

USER_AREA_NAMES_SQL = _USER_FIELDS_SQL + """
SELECT u.name, u.area, coalesce(c.name, '未知') AS province FROM users u LEFT JOIN area_codes c ON u.area = c.code"""

USER_PROFILE_LEVELS_SQL = _USER_FIELDS_SQL + """
SELECT name,
  CASE WHEN json_type(line, '$.profile') = 'OBJECT' AND json_type(line, '$.profile.level') IN ('BIGINT', 'UBIGINT')
       THEN try_cast(line ->> '$.profile.level' AS INTEGER) END AS level,
  CASE WHEN json_type(line, '$.profile') = 'OBJECT' AND json_type(line, '$.profile.tags') = 'ARRAY'
       THEN CAST(json_array_length(line, '$.profile.tags') AS INTEGER) END AS tags_count
FROM users"""

USER_LINE_REJECTS_SQL = """
SELECT line FROM user_lines
WHERE NOT coalesce(json_type(CASE WHEN coalesce(json_valid(line), false) THEN line END) = 'OBJECT', false)"""

LOAD_STAMP_USERS_SQL = _USER_FIELDS_SQL + """
SELECT name, age, fw, gender, current_date AS load_date, strftime(current_date, '%Y-%m') AS load_month FROM users"""
