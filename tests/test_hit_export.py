"""Exported hits come back unchanged, whatever characters they hold and wherever the job runs."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_wall_time, wall_time_text
from tidemark.plans import urls
from tidemark.sources import files

# Teachers made up for the test, with characters that CSV files treat in a special way.
ODD = ['"', '""', "a,b", " lead and trail ", "line\nbreak", "\r", "\r\n", "\\", "\\n", "\\\\n\n", "\\\n", "a\\", "\u0000",
       "\\0", "'", "#", "\t", "﻿", " ", "🙂", "null", '\\"', '"\n"', "é́"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_export_round_trip(spark, tables, zone):
    # 02:30 on 10 March 2024 does not exist in New York.
    times = [dt.datetime(2024, 3, 10, 2, 30, 0, 999_999), dt.datetime(2024, 12, 31, 23, 59, 59, 999_500),
             dt.datetime(1999, 1, 2, 3, 4, 5), dt.datetime(2024, 7, 1, 0, 0, 0, 50_000)]
    rows = [(i, times[i % 4], f"http://s{name}.learnhub.example/{name}") for i, name in enumerate(ODD)]
    folder = tables(url_hits=rows + [(99, times[0], "garbage")])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = {row.hit_id: row for row in urls.hit_log_export(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(found) == len(ODD)
    for i, name in enumerate(ODD):
        ts = times[i % 4]
        cut = ts.replace(microsecond=ts.microsecond // 1000 * 1000)
        assert (found[i].subject, found[i].teacher, found[i].hit_time) == ("s" + name, name, cut)
        assert found[i].long_time == ts.strftime("%Y-%m-%d %H:%M:%S ") + f"{ts.microsecond // 1000:03d}"
        assert (found[i].short_time, found[i].clock) == (ts.strftime("%y%m%d%H%M%S"), ts.strftime("%H%M%S"))


def test_one_line_is_reversible(spark):
    texts = ["".join(c) for c in itertools.product("\\\n\r\u0000nr0", repeat=4)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    back = rows.select("t", files.one_line("t").alias("line")).select("t", "line", files.from_one_line("line").alias("back"))
    assert back.where("t <> back").count() == 0
    assert back.where(F.col("line").rlike("[\\n\\r\\x00]")).count() == 0


@pytest.mark.parametrize("pattern,text", [
    ("HHmmss", "235958"), ("yyyy-MM", "2024-02"), ("yyMMdd", "240229"), ("yyyy-MM-dd", "2024-02-29"),
    ("yyMMddHHmmss", "240229235958"), ("yyyy-MM-dd HH:mm:ss", "2024-02-29 23:59:58"),
    ("yyyy-MM-dd HH:mm:ss SSS", "2024-02-29 23:59:58 007")])
def test_time_patterns_both_ways(spark, pattern, text):
    rows = spark.createDataFrame([(text,), (text + " ",), (text + "\n",), ("x" + text[1:],), ("9" * len(text),), ("",)], "t string")
    found = rows.select("t", parse_wall_time("t", pattern).alias("ts")).select("*", wall_time_text("ts", pattern).alias("back"))
    assert [row.back for row in found.collect()] == [text] + [None] * 5
