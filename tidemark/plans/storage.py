"""Format round trips and save modes over the raw tables.

Each job writes into a fresh folder under the session's work folder (see
:func:`tidemark.session.new_run_dir`) unless a folder is given, and returns what it
reads back, so a caller can check that nothing was lost or changed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import new_run_dir
from tidemark.sources import files
from tidemark.sources.tables import SCHEMAS, read_table


def parquet_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """flow_records written to a new Parquet folder and read back with the file's own schema."""
    out = out_dir or new_run_dir(spark, "flow_parquet")
    files.write_parquet(read_table(spark, data_dir, "flow_records"), out, mode="errorifexists")
    return spark.read.parquet(out)


def orc_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """shop_days written to a new ORC folder and read back with the file's own schema."""
    out = out_dir or new_run_dir(spark, "shop_orc")
    files.write_orc(read_table(spark, data_dir, "shop_days"), out, mode="errorifexists")
    return spark.read.orc(out)


def save_modes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write area_codes with modes error, append, ignore and error again; return the folder.

    The first write creates the folder, append adds a second copy, ignore leaves it as
    it is, and the second error-mode write must fail without changing anything, so the
    folder ends with every row exactly twice. Overwrite is then checked on a second
    folder built the same way: afterwards it holds every row once.
    """
    base = out_dir or new_run_dir(spark, "save_modes")
    codes = read_table(spark, data_dir, "area_codes")
    schema = SCHEMAS["area_codes"]

    def modes_into(path: str) -> None:
        codes.write.mode("error").parquet(path)
        codes.write.mode("append").parquet(path)
        codes.write.mode("ignore").parquet(path)
        try:
            codes.write.mode("error").parquet(path)
        except AnalysisException:
            pass
        else:
            raise RuntimeError(f"mode error wrote into the existing folder {path}")

    twice = f"{base}/modes"
    modes_into(twice)

    replaced = f"{base}/overwrite"
    modes_into(replaced)
    codes.write.mode("overwrite").parquet(replaced)
    once, total = spark.read.schema(schema).parquet(replaced).count(), codes.count()
    if once != total:
        raise RuntimeError(f"overwrite left {once} rows, expected {total}")
    return spark.read.schema(schema).parquet(twice)


# --- the same results as DuckDB SQL, used by the tests --------------------------------------

PARQUET_ROUNDTRIP_SQL = "SELECT id, begin_time, end_time, down_flow FROM flow_records"

ORC_ROUNDTRIP_SQL = "SELECT sid, dt, money FROM shop_days"

SAVE_MODES_SQL = "SELECT code, name FROM area_codes UNION ALL SELECT code, name FROM area_codes"
