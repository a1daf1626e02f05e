"""Personal data: well-formed identifiers by rule, others by the company they keep.

E-mail addresses, IP addresses, card and phone numbers are found by pattern and checked.
They are the seeds of a bootstrap: the words before them become lexical patterns, every
other number, with all its groups of digits, is an instance of the pattern it follows, and
scores run back and forth over the graph of patterns and instances. A pattern whose
instances are nearly all known identifiers is trusted, and what else it introduces is
reported as well and joins the seeds, until no further pattern is trusted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, written

# In the order in which spans that start together are listed. Possessive quantifiers and the
# look-behinds keep the time linear on long runs; they leave the same matches.
_LOCAL = r"[A-Za-z0-9._%+-]"
KINDS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HINTS = {"email": "@", "ip": ".", "phone": "+"}  # a text without it has no such match
CONTEXT = "context"
TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"   # every match of a kind starts in such a token
CLOSED = r"[,;:.!?]$"   # ends a number, so that the next token is not a group of it
# In patterns, what stands for a token and for the start of the text. Other words hold no digit.
NUMBER, START = "#0", "^0"
WORD_TAIL = 60      # letters at the end of a longer word that tell it apart
MIN_DIGITS = 6      # digits that a number needs to count as an instance
MIN_SEEDS = 3       # different known identifiers that a trusted pattern introduces
TRUST = 0.8         # share of a trusted pattern's instances that must be known
ROUNDS = 2


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a digit string is right."""
    def added(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * (1 + i % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    parts = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""), added)
    return F.aggregate(parts, F.lit(0), lambda total, part: total + part) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = _digits(value)
    size = F.length(digits)
    return (F.when(kind == "email", True)
            .when(kind == "ip", ~value.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])"))
            .when(kind == "card", size.between(12, 19) & F.when(size.between(12, 19), _luhn(digits)))
            .when(kind == "phone", size.between(9, 15)).otherwise(False))


def _last_words(text: Column) -> Column:
    """The last two words of a text in lower case, the last one first."""
    words = F.slice(F.reverse(F.array_remove(F.split(text, r"\s+"), "")), 1, 2)
    return F.transform(words, lambda word: F.lower(F.substring(word, -WORD_TAIL, WORD_TAIL)))


def _matches(docs: DataFrame) -> DataFrame:
    """One row per match of each kind and per token, and one per document.

    A match starts where the stretches before it, matched or not, add up to. The pattern of a
    token is the two words before it, of which earlier tokens may be one or both. ``near``
    tells whether a single blank parts it from the token before.
    """
    def found(kind: str, pattern: str) -> Column:
        values = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        parts = F.zip_with(F.split("text", pattern), values, lambda gap, value: F.struct(
            F.lit(kind).alias("kind"), F.length(gap).alias("gap"), value.alias("value"), (gap == " ").alias("near"),
            (_last_words(gap) if kind == CONTEXT else F.lit(None).cast("array<string>")).alias("before")))
        parts = F.filter(parts, lambda part: part["value"].isNotNull())
        return F.when(F.col("text").contains(HINTS[kind]) if kind in HINTS else F.col("text").rlike("[0-9@]"), parts)

    itself = F.array(F.struct(F.lit(None).cast("string").alias("kind"), F.lit(0).alias("gap"),
                              F.lit(None).cast("string").alias("value"), F.lit(False).alias("near"),
                              F.lit(None).cast("array<string>").alias("before")))
    kinds = {**KINDS, CONTEXT: TOKEN}
    everything = F.flatten(F.array_compact(F.array(itself, *[found(k, p) for k, p in kinds.items()])))
    rows = docs.select("id", "version", everything.alias("parts")).select(
        "id", "version", F.posexplode_outer("parts").alias("i", "part")).select(
        "id", "version", "i", "part.*").distinct().repartition("id", "version")
    so_far = Window.partitionBy("id", "version", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.coalesce(F.length("value"), F.lit(0))).over(so_far)
    earlier = F.lag("before").over(so_far)
    first = F.when(F.lag("i", 2).over(so_far).isNull(), START).otherwise(NUMBER)
    words = F.concat("before", F.when(earlier.isNull(), F.array(F.lit(START)))
                     .otherwise(F.concat(F.array(F.lit(NUMBER)), earlier, F.array(first))))
    pattern = F.array_join(F.reverse(F.slice(words, 1, 2)), " ")
    return rows.withColumns({"end": end, "pattern": pattern}).withColumn("start", F.col("end") - F.length("value"))


def _numbers(rows: DataFrame) -> DataFrame:
    """The matches that are valid, and of the tokens outside them the numbers they form.

    Neighbouring tokens are groups of one number, unless each has digits enough for its own.
    A valid match follows the pattern of the token it starts in.
    """
    context, valid = F.col("kind") == CONTEXT, F.col("valid")
    place = Window.partitionBy("id", "version").orderBy("start", "valid")
    ended = F.max(F.when(valid, F.col("end"))).over(place)
    follows = F.min(F.when(valid, F.col("start"))).over(
        place.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    known = F.coalesce(ended > F.col("start"), F.lit(False)) | F.coalesce(follows < F.col("end"), F.lit(False))
    rows = rows.withColumns({"pattern": F.last("pattern", ignorenulls=True).over(place), "known": known,
                             "digits": F.length(_digits(F.col("value")))})
    rows = rows.withColumn("loose", F.coalesce(context & ~F.col("known") & (F.col("digits") > 0), F.lit(False)))

    line = Window.partitionBy("id", "version", "kind").orderBy("start")
    whole = (F.col("digits") >= MIN_DIGITS) & (F.lag("digits").over(line) >= MIN_DIGITS)
    joined = (F.col("near") & F.col("loose") & F.lag("loose").over(line) & ~whole
              & ~F.lag("value").over(line).rlike(CLOSED))
    rows = rows.withColumn("number", F.sum(F.when(joined, 0).otherwise(1)).over(line))
    groups = F.array_sort(F.collect_list(F.struct("start", "value")))
    return rows.where(F.col("kind").isNull() | valid | F.col("loose")).groupBy("id", "version", "kind", "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        F.when(F.col("kind").isNotNull(), F.array_join(groups["value"], " ")).alias("value"),
        F.max("valid").alias("valid"), F.min_by("pattern", "start").alias("pattern"),
        F.sum("digits").alias("digits")).where(~F.coalesce(context, F.lit(False)) | (F.col("digits") >= MIN_DIGITS))


def _trusted(instances: DataFrame) -> DataFrame:
    """Patterns that mostly introduce known identifiers, from (pattern, value, known) rows.

    In each round a pattern is worth the mean score of its instances, and an instance that
    is no seed takes the score of its best pattern with enough seeds. The instances of trusted
    patterns then become seeds wherever they stand, which may make further patterns trusted.
    Seeds only increase, so this ends.
    """
    first = graph = written(instances.groupBy("pattern", "value").agg(F.max("known").cast("double").alias("seed")),
                            "patterns")
    before = 0
    while True:
        trusted = written(_worthy(graph), "trusted")
        count = trusted.count()
        if count <= before:
            return trusted
        before = count
        learned = written(first.where(F.col("seed") == 0).join(trusted, "pattern", "left_semi").select(
            "value", F.lit(1.0).alias("learned")).distinct(), "learned")
        graph = first.join(learned, "value", "left").select(
            "pattern", "value", F.greatest("seed", "learned").alias("seed"))


def _worthy(graph: DataFrame) -> DataFrame:
    """The patterns that the present seeds make trusted."""
    scored = graph.withColumn("score", F.col("seed"))
    for turn in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("worth"), F.sum("seed").alias("seeds")) \
            .where(F.col("seeds") >= MIN_SEEDS)
        if turn + 1 < ROUNDS:
            best = graph.join(patterns, "pattern").groupBy("value").agg(F.max("worth").alias("best"))
            scored = graph.join(best, "value", "left").withColumn(
                "score", F.greatest("seed", F.coalesce("best", F.lit(0.0)) * F.lit(0.5)))
    return patterns.where(F.col("worth") >= TRUST).select("pattern")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data: id, version, kind, start, end, value, i.

    start and end are code points, the end exclusive. ``kind`` is one of KINDS, or
    "context" for what only its surroundings give away; such spans never overlap the
    others. Each document also has one row without a kind. A null text is empty. Rows that
    repeat id and text are one document; ``version``, a hash of the text, tells apart
    different texts under one id.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    rows = _matches(docs)
    context = F.col("kind") == CONTEXT
    rows = rows.withColumn("valid", F.coalesce(_valid(F.col("kind"), F.col("value")), F.lit(False)))
    rows = rows.where(F.col("kind").isNull() | F.col("valid") | context)
    rows = written(_numbers(rows).select("id", "version", "kind", "start", "end", "value", "valid", "pattern"),
                   "personal-data")
    # The same identifier may be written with other blanks and signs.
    plain = F.lower(F.regexp_replace("value", r"[^\p{L}\p{N}.@]|\.(?![\p{L}\p{N}])", ""))
    trusted = _trusted(rows.where(F.col("kind").isNotNull()).select(
        "pattern", plain.alias("value"), F.col("valid").alias("known")))
    learned = rows.where(context).join(trusted, "pattern", "left_semi")
    wanted = ("id", "version", "kind", "start", "end", "value")
    return rows.where(F.col("kind").isNull() | F.col("valid")).select(*wanted).unionByName(learned.select(*wanted))


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: identifiers of each kind, and where they and the learned ones stand."""
    spans = find_personal_data(read_table(spark, data_dir, "documents"))
    order = F.array_position(F.array(*[F.lit(k) for k in (*KINDS, CONTEXT)]), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", order.alias("order"), "end", "kind"))

    def listed(spans_of: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(spans_of)), lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return spans.groupBy(F.col("id").alias("doc_id"), "version").agg(
        *[F.count(F.when(F.col("kind") == kind, 1)).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.when(F.col("kind") != CONTEXT, span)), 256).alias("base_sha256"),
        listed(span).alias("spans")).drop("version")
