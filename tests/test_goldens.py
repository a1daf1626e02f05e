"""Small hand-built inputs with known answers."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tidemark.functions.udfs import register_join3
from tidemark.operators.keyed import cogroup_lists, sorted_value_lists
from tidemark.operators.ranking import top_k
from tidemark.plans import flows, orders, records, shops, urls, users

D = dt.date


def _days(guid, days):
    return [(guid, d) for d in days]


LOGINS = (
    _days("guid01", ["2018-02-28", "2018-03-01", "2018-03-02", "2018-03-04", "2018-03-05", "2018-03-06", "2018-03-07"])
    + _days("guid02", ["2018-03-01", "2018-03-02", "2018-03-03", "2018-03-06"])
)


TEACHERS = {"bigdata": {"laozhao": 539, "laosun": 324, "laoduan": 144, "laolong": 115, "laozhang": 24},
            "javaee": {"xiaoxu": 360, "laojiang": 300, "laoyang": 276},
            "php": {"laowang": 187, "laoli": 144, "laowu": 131}}


def test_known_top_teachers(spark, tables):
    hits, i = [], 0
    for subject, teachers in TEACHERS.items():
        for teacher, n in teachers.items():
            for _ in range(n):
                i += 1
                hits.append((i, dt.datetime(2024, 1, 1), f"http://{subject}.learnhub.example/{teacher}"))
    # Lines that do not parse (made up for the test).
    for line in ["", "http://bigdata.learnhub.example", "http://bigdata.learnhub.example/", "garbage"]:
        i += 1
        hits.append((i, dt.datetime(2024, 1, 1), line))
    d = tables(url_hits=hits)
    got = sorted(tuple(r) for r in urls.url_top_teachers(spark, d).collect())
    want = sorted((s, t, n) for s, ts in TEACHERS.items() for t, n in sorted(ts.items(), key=lambda x: -x[1])[:3])
    assert got == want
    assert urls.url_line_rejects(spark, d).count() == 4
    ranking = [tuple(r) for r in urls.subject_teacher_ranking(spark, d).collect()]
    assert ranking == [(s, t, n) for s in sorted(TEACHERS)
                       for t, n in sorted(TEACHERS[s].items(), key=lambda x: (-x[1], x[0]))]


def test_url_parts_edge_cases(spark, tables):
    lines = ["http://a.x/t1/", "http://a.x/t1?from=app", "HTTP://A.X/t1", " http://a.x/t1", "http://a.x/t1/deep/path",
             "http://.x/t1", "http:///t1", "https://b/t2"]
    d = tables(url_hits=[(i, dt.datetime(2024, 1, 1), s) for i, s in enumerate(lines)])
    got = sorted(tuple(r) for r in urls.subject_teacher_ranking(spark, d).collect())
    assert got == [("A", "t1", 1), ("a", "t1", 3), ("a", "t1?from=app", 1), ("b", "t2", 1)]


def test_top_n_ties_by_teacher(spark, tables):
    hits = [(i, dt.datetime(2024, 1, 1), f"http://s.x/{t}") for i, t in enumerate(["b", "a", "c", "c"])]
    d = tables(url_hits=hits)
    got = [tuple(r) for r in urls.url_top_teachers(spark, d, n=2).orderBy("hits", "teacher").collect()]
    assert sorted(got) == [("s", "a", 1), ("s", "c", 2)]


SHOP = [("a", "2019-01-10", 3000), ("a", "2019-02-10", 6000), ("a", "2019-02-11", 3000), ("a", "2019-02-12", 3500),
        ("a", "2019-05-01", 3800), ("a", "2019-06-01", 3900), ("a", "2019-07-01", 2000), ("a", "2019-08-01", 1000),
        ("a", None, 99), ("a", "2019-08-02", None)]


def test_monthly_cumulative(spark, tables):
    d = tables(shop_days=[(s, None if t is None else D.fromisoformat(t), m) for s, t, m in SHOP])
    got = [tuple(r) for r in shops.monthly_cumulative_sales(spark, d).orderBy("mth").collect()]
    assert got == [("a", "2019-01", 3000, 3000), ("a", "2019-02", 12500, 15500), ("a", "2019-05", 3800, 19300),
                   ("a", "2019-06", 3900, 23200), ("a", "2019-07", 2000, 25200), ("a", "2019-08", 1000, 26200)]


def test_shop_folds_lists_and_geo_mean(spark, tables):
    d = tables(shop_days=[("a", None, 2), ("a", None, 8), ("a", None, 2), ("b", None, None), ("c", None, 5),
                          ("c", None, -1), ("z", None, 0), ("z", None, 7)]
               + [("big", None, v) for v in range(1, 22)])
    fold = {r.sid: r.total for r in shops.shop_money_fold(spark, d).collect()}
    assert fold == {"a": 12, "b": 0, "c": 4, "z": 7, "big": 231}
    lists = {r.sid: r.amounts for r in shops.shop_amount_lists(spark, d).collect()}
    assert lists["a"] == [2, 2, 8] and lists["b"] == [] and lists["c"] == [-1, 5]
    gm = {r.sid: r.geo_mean for r in shops.shop_geo_mean_money(spark, d).collect()}
    assert math.isclose(gm["a"], 32 ** (1 / 3)) and gm["b"] is None and gm["c"] is None and gm["z"] == 0.0
    assert math.isclose(gm["big"], math.exp(sum(math.log(v) for v in range(1, 22)) / 21))


def test_known_geo_mean_one_to_nine(spark):
    from tidemark.functions.udfs import geometric_mean
    got = spark.range(1, 10).agg(geometric_mean(F.col("id"))).first()[0]
    assert math.isclose(got, 4.147166274396913, rel_tol=1e-12)


def _t(s):
    return dt.datetime.fromisoformat("2024-01-01 " + s)


def test_gap_sessions(spark, tables):
    rows = [(1, _t("10:00:00"), _t("10:05:00"), 10), (1, _t("10:15:00"), _t("10:20:00"), 20),
            (1, _t("10:30:01"), _t("10:31:00"), 5), (2, _t("09:00:00"), _t("12:00:00"), 1),
            (2, _t("09:10:00"), _t("09:15:00"), 2), (2, _t("10:00:00"), _t("10:05:00"), 4)]
    d = tables(flow_records=rows)
    got = sorted(tuple(r) for r in flows.flow_gap_sessions(spark, d).collect())
    assert got == [(1, _t("10:00:00"), _t("10:20:00"), 30), (1, _t("10:30:01"), _t("10:31:00"), 5),
                   (2, _t("09:00:00"), _t("12:00:00"), 3), (2, _t("10:00:00"), _t("10:05:00"), 4)]
    summary = {r.id: (r.sessions, r.total_down_flow, r.longest_seconds)
               for r in flows.device_session_summary(spark, d).collect()}
    assert summary == {1: (2, 35, 1200), 2: (2, 7, 10800)}


def test_elapsed_units(spark, tables):
    rows = [(1, dt.datetime(2024, 1, 31, 10), dt.datetime(2024, 2, 28, 9), None),
            (2, dt.datetime(2024, 3, 1, 0, 0, 1), dt.datetime(2023, 1, 1), 5),
            (3, dt.datetime(2024, 1, 1), None, 1)]
    d = tables(flow_records=rows)
    got = {r.id: (r.seconds, r.days, r.weeks, r.months, r.years) for r in flows.flow_elapsed_units(spark, d).collect()}
    assert got[1] == (2415600, 27, 3, 0, 0)
    assert got[2] == (-36720001, -425, -60, -14, -1)
    assert 3 not in got


def test_known_keyed_pairs(spark):
    left = spark.createDataFrame([("tom", 1), ("tom", 2), ("jerry", 3), ("kitty", 2)], "k string, v int")
    right = spark.createDataFrame([("tom", 1), ("jerry", 3), ("shuke", 2)], "k string, w int")
    inner = sorted(tuple(r) for r in left.join(right, "k").collect())
    assert inner == [("jerry", 3, 3), ("tom", 1, 1), ("tom", 2, 1)]
    lj = sorted(tuple(r) for r in left.join(right, "k", "left").collect())
    assert ("kitty", 2, None) in lj and len(lj) == 4
    co = {r.k: (r.vs, r.ws) for r in cogroup_lists(left, right, "k", "v", "w", "vs", "ws").collect()}
    assert co == {"tom": ([1, 2], [1]), "jerry": ([3], [3]), "kitty": ([2], []), "shuke": ([], [2])}
    sums = {k: sum(a) + sum(b) for k, (a, b) in co.items()}
    assert sums == {"tom": 4, "jerry": 6, "kitty": 2, "shuke": 2}


def test_known_group_sizes_and_top_k(spark):
    words = spark.createDataFrame([(w,) for w in ["spark"] * 4 + ["kafka"] * 4 + ["flink"] * 3 + ["hadoop"] * 2
                                   + ["hive"] * 2 + ["hbase"]], "w string")
    lists = {r.w: len(r.vs) for r in sorted_value_lists(words.withColumn("v", F.lit(1)), "w", "v", "vs").collect()}
    assert lists == {"spark": 4, "kafka": 4, "flink": 3, "hadoop": 2, "hive": 2, "hbase": 1}
    nums = spark.createDataFrame([(v,) for v in [1, 2, 35, 46, 4, 5, 9, 59, 9, 9, 5]], "v int")
    assert [r.v for r in top_k(nums, [F.col("v").desc()], 6).collect()] == [59, 46, 35, 9, 9, 9]


# Order lines and regions; every value is made up for the test.
ORDER_LINES = [
    '{"oid":"o1","cid":1,"money":100.5,"longitude":0.5,"latitude":0.5}',
    '  {"latitude":1.0,"money":10,"oid":"o2","cid":"2","longitude":1.0}  ',
    '{"oid":"o3","cid":3,"money":1.25,"longitude":2.0,"latitude":0.5}',
    '{"oid":"o4","cid":4,"money":7,"longitude":null,"latitude":0.5}',
    '{"oid":"o1","cid":1,"money":100.5,"longitude":0.5,"latitude":0.5}',
    '{"oid":"o5","cid":5}',
    '{"oid":"o6","cid":6,"money":3,"longitude":0.2,"latitude',
    '',
    'not json',
]
REGIONS = [(1, "P1", "C1", 0.0, 0.0, 1.0, 1.0), (2, "P1", "C2", 1.0, 0.0, 2.0, 1.0),
           (3, "P2", "C3", 0.0, 0.0, 0.6, 0.6), (4, "P3", "C4", 1.0, 1.0, 3.0, 3.0)]


def test_orders_locate_and_revenue(spark, tables):
    d = tables(order_lines=[(x,) for x in ORDER_LINES], geo_regions=REGIONS)
    parsed = orders.order_lines_parse(spark, d).collect()
    assert [r.valid for r in parsed].count(True) == 6
    o2 = [r for r in parsed if r.oid == "o2"][0]
    assert o2.cid is None and o2.money == 10.0
    located = {(r.oid, r.money): (r.region_id, r.province, r.city) for r in orders.order_geo_enrich(spark, d).collect()}
    assert located[("o1", 100.5)] == (1, "P1", "C1")        # overlap: smallest region id wins
    assert located[("o2", 10.0)] == (4, "P3", "C4")         # on the max edge of 1 and 2: belongs to 4
    assert located[("o3", 1.25)] == (None, None, None)      # on region 2's max_lon: unlocated
    assert located[("o4", 7.0)] == (None, None, None)
    revenue = {r.province: r.revenue for r in orders.revenue_by_province(spark, d).collect()}
    assert revenue == {"P1": 201.0, "P3": 10.0, None: 8.25}
    assert orders.order_line_rejects(spark, d).count() == 3
    labels = {r.label for r in orders.order_place_labels(spark, d).collect()}
    assert {"P1|C1|o1", "P3|C4|o2", "o3", "o4", "o5"} == labels
    udf_labels = {r.label for r in orders.order_place_labels_udf(spark, d).collect()}
    assert {"P1|C1|o1", "P3|C4|o2", "null|null|o3", "null|null|o4", "null|null|o5"} == udf_labels


def test_sql_function_writes_nulls(spark):
    name = register_join3(spark, "join3_test")
    got = spark.sql(f"SELECT {name}('|', '河北省', NULL, '石家庄') AS s").first().s
    assert got == "河北省|null|石家庄"


# User lines from a recorded sample, some of them altered or broken for the test.
USER_LINES = ['{"name":"laozhao","age":18,"fw":99.5,"gender":"M","area":"ald"}',
              '{"name":"laoduan","age":"35","fw":90,"area":"ALD"}',
              '{"name":"nianhang","age":20,"fw":97.5,"profile":{"level":3,"tags":["x","y"]}}',
              '{"name":"laoyang","fw":98.5,"profile":"flat","area":""',
              '', '{"name":"x","age":30,"gender":"F","area":"dun","profile":{"level":"3"}}']


def test_users(spark, tables):
    d = tables(user_lines=[(x,) for x in USER_LINES], area_codes=[("ald", "Aldmark"), ("dun", "Dunmere")])
    clean = {r.name: (r.age, r.fw, r.gender) for r in users.clean_users(spark, d).collect()}
    assert clean == {"laozhao": (18, 99.5, "M"), "laoduan": (None, 90.0, None), "nianhang": (20, 97.5, None),
                     "x": (30, None, "F")}
    names = {r.name: r.province for r in users.user_area_names(spark, d).collect()}
    assert names == {"laozhao": "Aldmark", "laoduan": "未知", "nianhang": "未知", "x": "Dunmere"}
    levels = {r.name: (r.level, r.tags_count) for r in users.user_profile_levels(spark, d).collect()}
    assert levels["nianhang"] == (3, 2) and levels["x"] == (None, None) and levels["laozhao"] == (None, None)
    means = {r.gender: (r.users, r.mean_fw) for r in users.mean_fw_by_gender(spark, d).collect()}
    assert means == {"M": (1, 99.5), None: (2, 93.75), "F": (1, None)}
    ages = {r.area: (r.ages, r.mean_age) for r in users.mean_age_by_area(spark, d).collect()}
    assert ages == {"ald": (1, 18.0), "ALD": (0, None), None: (1, 20.0), "dun": (1, 30.0)}
    stamped = users.load_stamp_users(spark, d, as_of="2024-03-05").first()
    assert stamped.load_date == D(2024, 3, 5) and stamped.load_month == "2024-03"


def _rec(topic, p, o, value, key=None, ts=None):
    return (topic, p, o, key, value, ts or dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))


def test_word_count_tokens(spark, tables):
    rows = [_rec("word_lines", 0, 0, "Dai dai  DAI\tx "), _rec("word_lines", 0, 0, "Dai dai  DAI\tx "),
            _rec("word_lines", 0, 1, "café café "), _rec("order_events", 0, 0, "dai")]
    d = tables(broker_records=rows)
    got = {r.word: r.counts for r in records.word_count(spark, d).collect()}
    assert got == {"Dai": 1, "dai": 1, "DAI\tx": 1, "café": 1, "café": 1}
    pairs = {r.value for r in records.text_sink_pairs(spark, d).collect()}
    assert "(DAI\tx,1)" in pairs


def test_utc12_buckets(spark, tables):
    ts = dt.datetime(2024, 12, 31, 12, 30, tzinfo=dt.timezone.utc)
    d = tables(broker_records=[_rec("word_lines", 0, 0, "a", ts=ts), _rec("word_lines", 0, 0, "a", ts=ts)])
    r = records.records_per_utc12_hour(spark, d).first()
    assert (r.bucket, r.records) == ("2025-01-01 00", 1)
    assert r.bucket_start_ms == int(dt.datetime(2024, 12, 31, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_hour_text_round_trip(spark, tables):
    from tidemark.functions.dates import hour_text_epoch_millis
    ts = [dt.datetime(2024, m, d, h, 17, tzinfo=dt.timezone.utc) for m, d, h in [(1, 1, 0), (2, 29, 11), (12, 31, 23)]]
    d = tables(broker_records=[_rec("word_lines", 0, i, "x", ts=t) for i, t in enumerate(ts)])
    rows = records.records_per_utc12_hour(spark, d)
    back = rows.select("bucket_start_ms", hour_text_epoch_millis("bucket").alias("again")).collect()
    assert all(r.bucket_start_ms == r.again for r in back) and len(back) == 3
