"""Running values over chunks equal those over whole groups, and a busy stretch is cut up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.scans import even_chunks, running_before


@pytest.mark.parametrize("how,fold", [("sum", sum), ("max", max)])
def test_running_values_over_a_hot_key(spark, how, fold):
    draw = random.Random(3)
    rows = [(draw.choice(["hot", "hot", "hot", "x"]), place, draw.choice([None, *range(-5, 9)])) for place in range(400)]
    df = spark.createDataFrame(rows, "k string, place bigint, v bigint").withColumn("chunk", F.floor(F.col("place") / 150))
    cut = even_chunks(df, ["k"], "chunk", "place", rows=20)
    assert cut.where("k = 'hot'").select("chunk").distinct().count() > 50
    found = {(r.k, r.place): r.before for r in running_before(cut, ["k"], "chunk", ["place"], "v", "before", how).collect()}
    for key, place, _ in rows:
        before = [v for k, p, v in rows if k == key and p < place and v is not None]
        assert found[key, place] == (fold(before) if before else None)
