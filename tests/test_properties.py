"""Property tests: the distributed operators agree with direct single-machine versions
on random inputs, whatever the row order, repeats or chunk size."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2024, 1, 1)


def _null_first(v):
    return (v is not None, v)


def brute_sessions(rows, gap):
    by_id = defaultdict(list)
    for r in rows:
        by_id[r[0]].append(r)
    out = []
    for key, rs in by_id.items():
        rs.sort(key=lambda r: (r[1], _null_first(r[2]), _null_first(r[3])))
        sessions, prev_end = [], None
        for i, (_, b, e, f) in enumerate(rs):
            if i == 0 or (prev_end is not None and (b - prev_end).total_seconds() > gap):
                sessions.append([])
            sessions[-1].append((b, e, f))
            prev_end = e
        for s in sessions:
            ends = [e for _, e, _ in s if e is not None]
            flows = [f for _, _, f in s if f is not None]
            out.append((key, min(b for b, _, _ in s), max(ends) if ends else None, sum(flows) if flows else None))
    return sorted(out, key=repr)


row = st.tuples(
    st.sampled_from([1, 7, 7, 7, 9]),
    st.integers(0, 20_000),
    st.one_of(st.none(), st.integers(-300, 3_000)),
    st.one_of(st.none(), st.integers(0, 100)))


def brute_runs(pairs):
    by = defaultdict(set)
    for k, d in pairs:
        if d is not None:
            by[k].add(d)
    out = []
    for k, days in by.items():
        days = sorted(days)
        start = prev = days[0]
        for d in days[1:] + [None]:
            if d is not None and (d - prev).days == 1:
                prev = d
                continue
            out.append((k, (prev - start).days + 1, start, prev))
            if d is not None:
                start = prev = d
    return sorted(out)


shop_row = st.tuples(st.sampled_from(["SH-1", "SH-1", "SH-1", " sh-2", "SH-3"]),
                     st.one_of(st.none(), st.integers(0, 700)),
                     st.one_of(st.none(), st.integers(-500, 5000)))


@SETTINGS
@given(st.lists(shop_row, min_size=1, max_size=60), st.integers(1, 7))
def test_running_totals_end_at_the_shop_sum(spark, raw, parts):
    from tidemark.plans.shops import monthly_cumulative_from
    base = dt.date(2023, 1, 1)
    rows = [(s, None if d is None else base + dt.timedelta(days=d), m) for s, d, m in raw]
    df = spark.createDataFrame(rows, "sid string, dt date, money int")
    a = sorted(tuple(r) for r in monthly_cumulative_from(df).collect())
    b = sorted(tuple(r) for r in monthly_cumulative_from(df.repartition(parts)).collect())
    assert a == b  # the result does not depend on how the input is partitioned
    last = {}
    for sid, mth, _, total in a:
        if sid not in last or mth > last[sid][0]:
            last[sid] = (mth, total)
    sums = defaultdict(int)
    for s, d, m in rows:
        if d is not None and m is not None:
            sums[s] += m
    assert {s: t for s, (_, t) in last.items()} == dict(sums)


box = st.tuples(st.integers(-6, 6), st.integers(-6, 6), st.integers(1, 5), st.integers(1, 5))
coord = st.one_of(st.none(), st.integers(-16, 24).map(lambda v: v / 2))


@SETTINGS
@given(st.lists(box, min_size=1, max_size=8), st.lists(st.tuples(coord, coord), min_size=1, max_size=40),
       st.sampled_from([0, 1, 3]), st.sampled_from([1.0, 0.001, 90.0]))
def test_region_lookup_matches_brute_force(spark, boxes, points, splits, scale):
    from tidemark.operators.regions import locate
    regions = [(i + 1, f"P{i % 3}", f"C{i}", x * scale, y * scale, (x + w) * scale, (y + h * h) * scale)
               for i, (x, y, w, h) in enumerate(boxes)]
    points = [tuple(v if v is None else v * scale for v in point) for point in points]
    rdf = spark.createDataFrame(regions, "region_id int, province string, city string, min_lon double, "
                                         "min_lat double, max_lon double, max_lat double")
    pdf = spark.createDataFrame(points + points[:3], "longitude double, latitude double")
    got = sorted((tuple(r) for r in locate(pdf, rdf, splits=splits)
                  .select("longitude", "latitude", "region_id").collect()), key=repr)

    def brute(x, y):
        if x is None or y is None:
            return None
        ids = [r[0] for r in regions if r[3] <= x < r[5] and r[4] <= y < r[6]]
        return min(ids) if ids else None

    assert got == sorted(((x, y, brute(x, y)) for x, y in points + points[:3]), key=repr)


def test_large_and_crowded_regions_take_few_cells(spark):
    from tidemark.operators.regions import locate, region_cells
    rows = [(0, "World", "all", -180.0, -90.0, 180.0, 90.0)]
    rows += [(i + 1, "Dense", str(i), 5 + i % 100 / 100, 5 + i // 100 / 100, 5.01 + i % 100 / 100, 5.01 + i // 100 / 100)
             for i in range(10_000)]
    regions = spark.createDataFrame(rows, "region_id int, province string, city string, min_lon double, "
                                          "min_lat double, max_lon double, max_lat double")
    cells = region_cells(regions).selectExpr("_level", "size(_cands) as n").collect()
    assert sum(row.n == 1 for row in cells if row._level < 6) < 81
    assert max(row.n for row in cells) <= 16
    points = spark.createDataFrame([(5.505, 5.505), (-120.0, 40.0), (200.0, 0.0)], "longitude double, latitude double")
    found = locate(points, regions.where("region_id > 0")).collect()
    assert [row.region_id for row in found] == [50 * 100 + 50 + 1, None, None]
    assert [row.province for row in locate(points, regions).collect()] == ["World", "World", None]


pair = st.tuples(st.one_of(st.none(), st.sampled_from(["k1", "k2", "k3"])),
                 st.one_of(st.none(), st.integers(-3, 3).map(float)))


@SETTINGS
@given(st.lists(pair, max_size=30), st.lists(pair, max_size=30))
def test_cogroup_lists_match_brute_force(spark, left, right):
    from tidemark.operators.keyed import cogroup_lists
    ldf = spark.createDataFrame(left or [(None, None)], "k string, v double").limit(len(left))
    rdf = spark.createDataFrame(right or [(None, None)], "k string, v double").limit(len(right))
    got = {r.k: (r.a, r.b) for r in cogroup_lists(ldf, rdf, "k", "v", "v", "a", "b").collect()}
    keys = {k for k, _ in left} | {k for k, _ in right}
    want = {k: (sorted(v for kk, v in left if kk == k and v is not None),
                sorted(v for kk, v in right if kk == k and v is not None)) for k in keys}
    assert got == want
