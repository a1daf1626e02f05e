"""Results do not depend on the session time zone, DST gaps included."""

from __future__ import annotations

import datetime as dt

from tidemark.plans import flows, records, urls


def _collect_in_zone(spark, zone, make):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return sorted(tuple(r) for r in make().collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_zone_independent_results(spark, tables):
    gap = dt.datetime(2024, 3, 10, 2, 30, 0, 250_000)  # does not exist in New York
    utc = dt.timezone.utc
    d = tables(
        url_hits=[(1, gap, "http://a.x/t"), (2, dt.datetime(2024, 11, 3, 1, 30), "http://a.x/t")],
        flow_records=[(1, gap, dt.datetime(2024, 4, 10, 1, 0), 5), (2, dt.datetime(2024, 1, 31, 23, 0), gap, None)],
        broker_records=[("word_lines", 0, 0, None, "a", dt.datetime(2024, 3, 10, 7, 30, tzinfo=utc)),
                        ("word_lines", 0, 1, None, "b", dt.datetime(2024, 11, 3, 5, 30, tzinfo=utc))])
    jobs = [lambda: urls.hit_epoch_millis(spark, d), lambda: urls.subject_daily_hits(spark, d),
            lambda: flows.flow_elapsed_units(spark, d).drop("begin_time", "end_time"),
            lambda: records.records_per_utc12_hour(spark, d),
            lambda: flows.device_session_summary(spark, d),
            lambda: flows.flow_gap_sessions(spark, d).drop("begin_time", "end_time")]
    for make in jobs:
        assert _collect_in_zone(spark, "UTC", make) == _collect_in_zone(spark, "America/New_York", make)
    millis = dict(_collect_in_zone(spark, "America/New_York", jobs[0]))
    assert millis[1] == int(gap.replace(tzinfo=utc).timestamp() * 1000)
