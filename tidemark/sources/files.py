"""File sources and sinks: text, CSV, JSON, Parquet and ORC, with explicit options.

Writers fail when the target folder exists unless a caller asks for another save mode,
so a folder passed in is never replaced by accident.

Readers take declared schemas wherever the layout is known (inference costs an
extra pass over the data and can change types between runs). Writers keep values
byte for byte: CSV leading and trailing blanks are preserved, and text sinks get
one line per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options that keep values unchanged in a write/read round trip: RFC 4180 quote
# doubling, no trimming, null as an empty unquoted field. An empty string is written
# as "" (CSV_EMPTY_WRITE) and a quoted empty field reads back as an empty string.
CSV_EMPTY_WRITE = {"emptyValue": '""'}
# Spark reads a quoted empty field as null when nullValue is empty, so readers take it
# as this marker (a NUL character, absent from text data) and turn it back into "".
_EMPTY_MARK = "\u0000"


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.simpleString() == "string" else F.col(f.name)
        for f in df.schema.fields])
CSV_EXACT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


# Characters that end a line or have a meaning in CSV files, written as a backslash and a letter.
_LINE_BREAKS = {"\n": "n", "\r": "r", "\u0000": "0"}


def one_line(text: Column | str) -> Column:
    """``text`` without line breaks or NUL, reversible by :func:`from_one_line`."""
    text = F.replace(F.col(text) if isinstance(text, str) else text, F.lit("\\"), F.lit("\\\\"))
    for mark, letter in _LINE_BREAKS.items():
        text = F.replace(text, F.lit(mark), F.lit("\\" + letter))
    return text


def from_one_line(text: Column | str) -> Column:
    """The text that :func:`one_line` was given."""
    def restore(part: Column) -> Column:
        for mark, letter in _LINE_BREAKS.items():
            part = F.replace(part, F.lit("\\" + letter), F.lit(mark))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\"), restore), "\\")


# --- readers -----------------------------------------------------------------------

def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, ``value`` without its terminator; empty lines are kept.

    Lines end at '\n' only, so a carriage return inside a value is kept.
    """
    return spark.read.option("lineSep", "\n").text(path)


def read_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV whose first line names the columns; every column is text."""
    return _restore_empty(spark.read.options(header="true", emptyValue=_EMPTY_MARK, **CSV_EXACT).csv(path))


def read_csv_infer(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and types inferred from the data (one extra pass)."""
    return _restore_empty(spark.read.options(header="true", inferSchema="true", dateFormat="yyyy-MM-dd",
                                             emptyValue=_EMPTY_MARK, **CSV_EXACT).csv(path))


def read_csv_schema(spark: SparkSession, path: str, schema: str,
                    timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Headerless CSV read with declared column names and types; nothing is inferred."""
    return _restore_empty(spark.read.schema(schema)
                          .options(header="false", mode="FAILFAST", timestampNTZFormat=timestamp_format,
                                   timestampFormat=timestamp_format, emptyValue=_EMPTY_MARK, **CSV_EXACT)
                          .csv(path))


# --- writers -----------------------------------------------------------------------

def write_text(df: DataFrame, line: Column, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per row."""
    df.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists",
              timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> None:
    """Write CSV with exact round-trip options; ``header`` adds a line of column names."""
    (df.write.mode(mode)
     .options(header=str(header).lower(), timestampNTZFormat=timestamp_format,
              timestampFormat=timestamp_format, dateFormat="yyyy-MM-dd", **CSV_EXACT, **CSV_EMPTY_WRITE)
     .csv(path))


def write_json(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write JSON lines. ``single_file`` merges the output into one data file.

    ``single_file`` shuffles the finished rows to one task that writes the file; the
    work before it stays parallel (``repartition(1)``, not ``coalesce(1)``, which would
    run the whole upstream plan in that one task). Use it for result-sized tables.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_orc(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).orc(path)


# --- line-oriented records ------------------------------------------------------------

def split_first_fields(lines: DataFrame, names: tuple[str, str], line: str = "value",
                       sep: str = ",") -> DataFrame:
    """Split delimited lines into two text columns, keeping spaces and case.

    The first column is the text before the first ``sep``; the second the text between
    the first and second ``sep``, null when the line has none. A short line never
    fails the job.
    """
    parts = F.split(F.col(line), sep.replace("\\", "\\\\").replace("|", "\\|").replace(".", "\\."))
    return lines.select(F.get(parts, 0).alias(names[0]), F.get(parts, 1).alias(names[1]))


def read_user_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines users with a corrupt-record column, one row per non-blank line.

    A line that is one complete JSON object gives its typed fields (a missing or
    wrongly typed field is null) and a null ``corrupt_record``; any other line keeps
    its text in ``corrupt_record`` with every other column null.
    """
    from tidemark.functions.json_fields import evaluate_once, integer_field, number_field, parse_object, string_field

    lines = read_text_lines(spark, path).where(F.trim(F.col("value"), F.lit(" \t\r\n\f")) != "")
    parsed = lines.select("value", parse_object("value").alias("_v"))
    v = F.col("_v")
    return evaluate_once(parsed, [], {
        "corrupt_record": F.when(v.isNull(), F.col("value")),
        "name": string_field(v, "$.name"),
        "age": integer_field(v, "$.age", "bigint"),
        "fw": number_field(v, "$.fw"),
        "gender": string_field(v, "$.gender"),
        "area": string_field(v, "$.area")})
