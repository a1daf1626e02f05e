"""Daily shop takings: monthly running totals, folds, amount lists, sorts, geometric means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.udfs import geometric_mean
from tidemark.operators.keyed import sorted_value_lists
from tidemark.sources import files
from tidemark.sources.tables import read_table


def shop_days_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_days")


def monthly_cumulative_from(shop_days: DataFrame) -> DataFrame:
    """Sales per (sid, month) and the running total over the shop's months.

    Rows without a day or amount are ignored. The shop's rows are first summed per
    month, so the running-total window sees one row per month however hot the shop.
    """
    monthly = (shop_days.where(F.col("dt").isNotNull() & F.col("money").isNotNull())
               .groupBy("sid", F.date_format("dt", "yyyy-MM").alias("mth"))
               .agg(F.sum(F.col("money").cast("bigint")).alias("mth_sales")))
    w = Window.partitionBy("sid").orderBy("mth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("total_sales", F.sum("mth_sales").over(w))


def monthly_cumulative_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_cumulative_from(shop_days_table(spark, data_dir))


def monthly_cumulative_sales_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The same report over a CSV file with a header line and inferred types."""
    return monthly_cumulative_from(files.read_csv_infer(spark, path))


def shop_money_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total money per shop starting from 0, so a shop without amounts totals 0."""
    days = shop_days_table(spark, data_dir)
    return days.groupBy("sid").agg(
        (F.lit(0).cast("bigint") + F.coalesce(F.sum(F.col("money").cast("bigint")), F.lit(0))).alias("total"))


def shop_amount_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shop's non-null amounts, ascending, duplicates kept; empty when none."""
    return sorted_value_lists(shop_days_table(spark, data_dir), "sid", "money", "amounts")


def shop_days_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows by money descending (nulls last), then sid, then day (nulls last)."""
    return shop_days_table(spark, data_dir).orderBy(
        F.col("money").desc_nulls_last(), F.col("sid").asc(), F.col("dt").asc_nulls_last())


def shop_geo_mean_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geometric mean of each shop's amounts, computed in log space (no overflow)."""
    days = shop_days_table(spark, data_dir)
    return days.groupBy("sid").agg(geometric_mean(F.col("money")).alias("geo_mean"))


# --- the same results as DuckDB SQL, used by the tests --------------------------------------

MONTHLY_CUMULATIVE_SALES_SQL = """
SELECT sid, mth, mth_sales,
       (sum(mth_sales) OVER (PARTITION BY sid ORDER BY mth ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT
         AS total_sales
FROM (SELECT sid, strftime(dt, '%Y-%m') AS mth, sum(money)::BIGINT AS mth_sales FROM shop_days
      WHERE dt IS NOT NULL AND money IS NOT NULL GROUP BY 1, 2)"""

SHOP_MONEY_FOLD_SQL = "SELECT sid, coalesce(sum(money), 0)::BIGINT AS total FROM shop_days GROUP BY sid"

SHOP_AMOUNT_LISTS_SQL = """
SELECT sid, coalesce(list_sort(list(money) FILTER (WHERE money IS NOT NULL)), []::INTEGER[]) AS amounts
FROM shop_days GROUP BY sid"""

SHOP_DAYS_SORTED_SQL = "SELECT sid, dt, money FROM shop_days ORDER BY money DESC NULLS LAST, sid, dt NULLS LAST"

SHOP_GEO_MEAN_MONEY_SQL = """
SELECT sid, CASE WHEN count(money) = 0 OR min(money) < 0 THEN NULL WHEN min(money) = 0 THEN 0.0
                 ELSE exp(avg(ln(money))) END AS geo_mean
FROM shop_days GROUP BY sid"""
