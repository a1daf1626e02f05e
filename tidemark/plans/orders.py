"""Located orders: parsing, quarantine, region lookup, revenue, labels, joins with order messages.

Order lines are JSON text ``{"oid", "cid", "money", "longitude", "latitude"}``. A
line counts when it is one complete JSON object; a missing, null or wrongly typed
field is null (``"cid": "48"`` gives a null cid). Money is summed as DECIMAL so the
totals do not depend on the order rows are added in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json_fields import evaluate_once, integer_field, number_field, parse_object, string_field
from tidemark.functions.udfs import register_join3
from tidemark.operators.keyed import cogroup_lists
from tidemark.operators.regions import locate
from tidemark.operators.ranking import top_k
from tidemark.session import new_run_dir
from tidemark.sources import files
from tidemark.sources.tables import read_table

# Amounts are added as decimals of this type, whose sums hold ten digits more.
MONEY_DECIMAL = "decimal(28,10)"


def exact_money_sum(c: str) -> F.Column:
    """Sum of a DOUBLE column without rounding errors, as DOUBLE.

    What the decimal cannot hold, very large amounts and digits beyond the tenth, is added
    as DOUBLE, so no amount is lost or stops the job.
    """
    exact = F.col(c).try_cast(MONEY_DECIMAL)
    rest = F.col(c) - F.coalesce(exact.cast("double"), F.lit(0.0))
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.sum(rest)


def parse_order_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every input line with ``valid`` and the typed order fields (all null when invalid)."""
    parsed = lines.select(F.col(line).alias("line"), parse_object(line).alias("_v"))
    v = F.col("_v")
    return evaluate_once(parsed, ["line"], {
        "valid": v.isNotNull(),
        "oid": string_field(v, "$.oid"),
        "cid": integer_field(v, "$.cid", "int"),
        "money": number_field(v, "$.money"),
        "longitude": number_field(v, "$.longitude"),
        "latitude": number_field(v, "$.latitude")})


def order_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def regions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_regions")


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed orders of the lines that are complete JSON objects; repeated lines kept."""
    return parse_order_lines(order_lines_table(spark, data_dir)).where("valid").drop("valid", "line")


def located_orders_from(orders: DataFrame, regions: DataFrame) -> DataFrame:
    return locate(orders, regions, "longitude", "latitude")


def located_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return located_orders_from(valid_orders(spark, data_dir), regions_table(spark, data_dir))


# --- parsing and quarantine ---------------------------------------------------------

def order_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with a validity flag and its typed fields."""
    return parse_order_lines(order_lines_table(spark, data_dir))


def order_line_rejects(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Lines that are not one complete JSON object, written to a quarantine table and read back."""
    out = quarantine_dir or new_run_dir(spark, "order_line_rejects")
    rejects = parse_order_lines(order_lines_table(spark, data_dir)).where(~F.col("valid")).select("line")
    files.write_parquet(rejects, out, mode="errorifexists")
    return spark.read.schema("line STRING").parquet(out)


def top_orders_by_money(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest amounts, ties by oid (null last); repeated orders keep their places."""
    orders = valid_orders(spark, data_dir).where(F.col("money").isNotNull()).select("oid", "money")
    return top_k(orders, [F.col("money").desc(), F.col("oid").asc_nulls_last()], k)


# --- region lookup and revenue ------------------------------------------------------

def order_geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed order with the region_id, province and city holding its point (or nulls)."""
    return located_orders(spark, data_dir).select(
        "oid", "cid", "money", "longitude", "latitude", "region_id", "province", "city")


def revenue_by_province_from(located: DataFrame) -> DataFrame:
    return located.groupBy("province").agg(exact_money_sum("money").alias("revenue"))


def revenue_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money per province; orders without coordinates or region form the null province."""
    return revenue_by_province_from(located_orders(spark, data_dir))


def revenue_by_province_from_json_file(spark: SparkSession, path: str, regions: DataFrame) -> DataFrame:
    """The same report over a JSON-lines text file; lines that fail to parse are dropped."""
    lines = files.read_text_lines(spark, path)
    orders = parse_order_lines(lines, "value").where("valid")
    return revenue_by_province_from(located_orders_from(orders, regions))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of orders and money per (province, city)."""
    return located_orders(spark, data_dir).groupBy("province", "city").agg(
        F.count(F.lit(1)).alias("orders"), exact_money_sum("money").alias("revenue"))


def customer_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and home province of every customer; lines without an integer cid are left out.

    The home province has most of the customer's located orders, the first by name on a tie.
    Lines are first reduced to one row per customer and province.
    """
    exact = F.col("money").try_cast(MONEY_DECIMAL)
    visited = located_orders(spark, data_dir).where("cid is not null").groupBy("cid", "province").agg(
        F.count("*").alias("n"), F.sum(exact).alias("exact"),
        F.sum(F.col("money") - F.coalesce(exact.cast("double"), F.lit(0.0))).alias("rest"))
    home = F.min_by("province", F.when(F.col("province").isNotNull(), F.struct(-F.col("n"), "province")))
    return visited.groupBy("cid").agg(
        F.sum("n").alias("orders"),
        (F.coalesce(F.sum("exact").cast("double"), F.lit(0.0)) + F.sum("rest")).alias("revenue"),
        F.count("province").alias("provinces"), home.alias("home_province"))


def unlocated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed orders without coordinates or outside every region."""
    return located_orders(spark, data_dir).where(F.col("region_id").isNull()) \
        .select("oid", "money", "longitude", "latitude")


def order_place_labels(spark: SparkSession, data_dir: str, sep: str = "|") -> DataFrame:
    """``province|city|oid`` per order, missing parts skipped."""
    located = located_orders(spark, data_dir)
    return located.select("oid", F.concat_ws(sep, "province", "city", "oid").alias("label"))


def order_place_labels_udf(spark: SparkSession, data_dir: str, sep: str = "|",
                           function_name: str = "join3_nulls") -> DataFrame:
    """``province|city|oid`` per order through a SQL function that writes nulls as 'null'."""
    name = register_join3(spark, function_name)
    located = located_orders(spark, data_dir)
    escaped = sep.replace("\\", "\\\\").replace("'", "\\'")
    return located.select("oid", F.expr(f"{name}('{escaped}', province, city, oid)").alias("label"))


# --- joins with order messages -------------------------------------------------------

def order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order_events records whose value is a JSON object with a non-empty string
    oid and a numeric totalMoney: (oid, total_money)."""
    records = read_table(spark, data_dir, "broker_records").where(F.col("topic") == "order_events")
    parsed = records.select("topic", "partition", "offset", parse_object("value").alias("_v"))
    msgs = evaluate_once(parsed, ["topic", "partition", "offset"], {
        "oid": string_field(F.col("_v"), "$.oid"),
        "total_money": number_field(F.col("_v"), "$.totalMoney")})
    # Parsed before de-duplication, so only the small parsed columns are shuffled. Copies
    # of a record are identical rows, so a hash distinct over (position, parsed fields)
    # keeps one row per position.
    valid = msgs.where((F.col("oid") != "") & F.col("total_money").isNotNull())
    return valid.distinct().select("oid", "total_money")


def _order_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return valid_orders(spark, data_dir).select("oid", "money"), order_messages(spark, data_dir)


def order_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pairing of a parsed order and an order message with the same non-null oid."""
    left, right = _order_sides(spark, data_dir)
    return left.join(right, "oid", "inner").select("oid", "money", "total_money")


def order_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed order with each matching message amount, or null when none matches."""
    left, right = _order_sides(spark, data_dir)
    return left.join(right, "oid", "left").select("oid", "money", "total_money")


def order_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per oid of either side: sorted order amounts and sorted message amounts."""
    left, right = _order_sides(spark, data_dir)
    return cogroup_lists(left, right, "oid", "money", "total_money", "moneys", "totals")


def order_cogroup_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per oid of either side: all order and message amounts added together."""
    left, right = _order_sides(spark, data_dir)
    both = left.select("oid", F.col("money").alias("amount")) \
        .unionByName(right.select("oid", F.col("total_money").alias("amount")))
    return both.groupBy("oid").agg(exact_money_sum("amount").alias("amount"))


# --- the same results as DuckDB SQL, used by the tests --------------------------------------

_ORDER_FIELDS_SQL = """
WITH j AS (SELECT line, CASE WHEN coalesce(json_valid(line), false) THEN line END AS j FROM order_lines),
raw AS (SELECT line, coalesce(json_type(j) = 'OBJECT', false) AS valid, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j
        FROM j),
parsed AS (SELECT line, valid,
  CASE WHEN valid AND json_type(j, '$.oid') = 'VARCHAR' THEN j ->> '$.oid' END AS oid,
  CASE WHEN valid AND json_type(j, '$.cid') IN ('BIGINT', 'UBIGINT') THEN try_cast(j ->> '$.cid' AS INTEGER) END AS cid,
  CASE WHEN valid AND json_type(j, '$.money') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j ->> '$.money' AS DOUBLE) END AS money,
  CASE WHEN valid AND json_type(j, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j ->> '$.longitude' AS DOUBLE) END AS longitude,
  CASE WHEN valid AND json_type(j, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j ->> '$.latitude' AS DOUBLE) END AS latitude
  FROM raw),
orders AS (SELECT row_number() OVER () AS rid, oid, cid, money, longitude, latitude FROM parsed WHERE valid),
hits AS (SELECT o.rid, min(r.region_id) AS region_id FROM orders o JOIN geo_regions r
         ON o.longitude >= r.min_lon AND o.longitude < r.max_lon AND o.latitude >= r.min_lat AND o.latitude < r.max_lat
         GROUP BY o.rid),
located AS (SELECT o.oid, o.cid, o.money, o.longitude, o.latitude, h.region_id, g.province, g.city
            FROM orders o LEFT JOIN hits h ON o.rid = h.rid LEFT JOIN geo_regions g ON g.region_id = h.region_id),
msgs AS (SELECT value ->> '$.oid' AS oid, CAST(value ->> '$.totalMoney' AS DOUBLE) AS total_money
         FROM (SELECT CASE WHEN json_type(j) = 'OBJECT' THEN j END AS value FROM (
                 SELECT CASE WHEN coalesce(json_valid(value), false) THEN value END AS j FROM (
                   SELECT DISTINCT topic, "partition", "offset", value FROM broker_records WHERE topic = 'order_events')))
         WHERE json_type(value, '$.oid') = 'VARCHAR' AND value ->> '$.oid' <> ''
           AND json_type(value, '$.totalMoney') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
"""

ORDER_LINES_PARSE_SQL = _ORDER_FIELDS_SQL + "SELECT line, valid, oid, cid, money, longitude, latitude FROM parsed"

ORDER_LINE_REJECTS_SQL = _ORDER_FIELDS_SQL + "SELECT line FROM parsed WHERE NOT valid"

TOP_ORDERS_BY_MONEY_SQL = _ORDER_FIELDS_SQL + \
    "SELECT oid, money FROM orders WHERE money IS NOT NULL ORDER BY money DESC, oid NULLS LAST LIMIT 10"

ORDER_GEO_ENRICH_SQL = _ORDER_FIELDS_SQL + "SELECT * FROM located"

REVENUE_BY_PROVINCE_SQL = _ORDER_FIELDS_SQL + \
    "SELECT province, sum(CAST(money AS DECIMAL(38,10)))::DOUBLE AS revenue FROM located GROUP BY province"

REVENUE_BY_CITY_SQL = _ORDER_FIELDS_SQL + """
SELECT province, city, count(*)::BIGINT AS orders, sum(CAST(money AS DECIMAL(38,10)))::DOUBLE AS revenue
FROM located GROUP BY province, city"""

CUSTOMER_ORDER_PROFILE_SQL = _ORDER_FIELDS_SQL + """
, v AS (SELECT cid, province, count(*) AS n FROM located WHERE cid IS NOT NULL AND province IS NOT NULL GROUP BY ALL),
h AS (SELECT cid, count(*) AS provinces, first(province ORDER BY n DESC, province) AS home FROM v GROUP BY cid)
SELECT cid, count(*)::BIGINT AS orders, sum(CAST(money AS DECIMAL(38,10)))::DOUBLE AS revenue,
       coalesce(any_value(provinces), 0)::BIGINT AS provinces, any_value(home) AS home_province
FROM located LEFT JOIN h USING (cid) WHERE cid IS NOT NULL GROUP BY cid"""

UNLOCATED_ORDERS_SQL = _ORDER_FIELDS_SQL + \
    "SELECT oid, money, longitude, latitude FROM located WHERE region_id IS NULL"

ORDER_PLACE_LABELS_SQL = _ORDER_FIELDS_SQL + "SELECT oid, concat_ws('|', province, city, oid) AS label FROM located"

ORDER_PLACE_LABELS_UDF_SQL = _ORDER_FIELDS_SQL + """
SELECT oid, coalesce(province, 'null') || '|' || coalesce(city, 'null') || '|' || coalesce(oid, 'null') AS label
FROM located"""

ORDER_INNER_JOIN_SQL = _ORDER_FIELDS_SQL + \
    "SELECT o.oid, o.money, m.total_money FROM orders o JOIN msgs m ON o.oid = m.oid"

ORDER_LEFT_JOIN_SQL = _ORDER_FIELDS_SQL + \
    "SELECT o.oid, o.money, m.total_money FROM orders o LEFT JOIN msgs m ON o.oid = m.oid"

ORDER_COGROUP_SQL = _ORDER_FIELDS_SQL + """
, l AS (SELECT oid, coalesce(list_sort(list(money) FILTER (WHERE money IS NOT NULL)), []::DOUBLE[]) AS moneys
        FROM orders GROUP BY oid),
r AS (SELECT oid, list_sort(list(total_money)) AS totals FROM msgs GROUP BY oid)
SELECT coalesce(l.oid, r.oid) AS oid, coalesce(l.moneys, []::DOUBLE[]) AS moneys, coalesce(r.totals, []::DOUBLE[]) AS totals
FROM l FULL JOIN r ON l.oid IS NOT DISTINCT FROM r.oid"""

ORDER_COGROUP_SUM_SQL = _ORDER_FIELDS_SQL + """
SELECT oid, sum(CAST(amount AS DECIMAL(38,10)))::DOUBLE AS amount FROM (
  SELECT oid, money AS amount FROM orders UNION ALL SELECT oid, total_money FROM msgs) GROUP BY oid"""


def order_geo_enrich_external(spark: SparkSession, data_dir: str,
                              client_factory=None, max_regions: int = 100_000) -> DataFrame:
    """Province and city of every parsed order from an external resolver.

    The resolver is opened once per partition of distinct points and its answers are
    joined back, so each point is resolved once however many orders share it. By
    default a local client over the region boxes stands in for a geocoding service.
    """
    from tidemark.operators.enrich import box_region_client_factory, enrich_distinct_keys
    from tidemark.session import fits_in_broadcast

    if client_factory is None:
        regions = regions_table(spark, data_dir)
        if not fits_in_broadcast(regions, max_regions):
            raise ValueError(f"more than {max_regions} regions for the stand-in resolver")
        client_factory = box_region_client_factory([tuple(r) for r in regions.select(
            "region_id", "province", "city", "min_lon", "min_lat", "max_lon", "max_lat").collect()])
    orders = valid_orders(spark, data_dir)
    answers = "longitude DOUBLE, latitude DOUBLE, province STRING, city STRING"
    return enrich_distinct_keys(orders, ["longitude", "latitude"], client_factory, answers) \
        .select("oid", "cid", "money", "longitude", "latitude", "province", "city")
