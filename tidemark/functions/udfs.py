"""User-defined functions callable from SQL, and aggregate expressions built from built-ins.

* :func:`register_join3` registers a SQL function (no Python worker) that joins three
  strings with a separator and writes nulls as the text ``null``.
* :func:`register_merge_mean` registers a pandas aggregate that merges (sum, count)
  buffers into a mean. The buffers are built by Spark's own partial aggregation, so
  the Python aggregate only ever sees a bounded number of rows per group.
* :func:`geometric_mean` is an overflow-free geometric mean in log space.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def register_join3(spark: SparkSession, name: str = "join3_nulls") -> str:
    """Register ``name(sep, a, b, c)``: a, b, c joined by sep, a null part written as 'null'."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(sep STRING, a STRING, b STRING, c STRING) "
        "RETURNS STRING RETURN concat(coalesce(a, 'null'), sep, coalesce(b, 'null'), sep, coalesce(c, 'null'))")
    return name


def register_merge_mean(spark: SparkSession, name: str = "merge_mean") -> str:
    """Register the aggregate ``name(partial_sum, partial_count)`` returning sum/count (null if 0)."""

    def merge_mean(sums: pd.Series, counts: pd.Series) -> float:
        total = counts.sum()
        return float(sums.sum() / total) if total else None

    spark.udf.register(name, F.pandas_udf(merge_mean, DoubleType()))
    return name


def mean_from_sum_count(c: Column) -> Column:
    """Arithmetic mean of the non-null values of ``c`` from a (sum, count) buffer; null when none."""
    return F.try_divide(F.sum(c.cast("double")), F.count(c))


def geometric_mean(c: Column) -> Column:
    """n-th root of the product of the n non-null values, as exp(mean(ln x)).

    Null when there is no value or any value is negative; 0 when a value is 0.
    """
    n = F.count(c)
    low = F.min(c)
    return (F.when((n == 0) | (low < 0), F.lit(None).cast("double"))
            .when(low == 0, F.lit(0.0))
            .otherwise(F.exp(F.avg(F.ln(F.when(c > 0, c.cast("double")))))))
