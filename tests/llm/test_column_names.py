"""Steps that keep a table's columns keep those that are named like their own, too."""

import pytest
from pyspark.sql import functions as F

from tidemark.llm import exact_copies, mixing, near_copies, shards, toxicity

NAMES = ["_id", "_copy", "_copies", "_doc_id", "_AT", "_row", "_place", "_part", "_start", "_key", "_keep_id"]


@pytest.mark.parametrize("step", [
    exact_copies.drop_copies, near_copies.drop_near_copies, mixing.mix_documents,
    lambda docs: toxicity.drop_toxic(docs, docs.selectExpr("doc_id", "0 as toxic")),
    lambda docs: shards.assign_shards(docs, "doc_id").drop("shard", "slot")],
    ids=["exact copies", "near copies", "mixing", "toxicity", "shards"])
def test_columns_of_any_name_stay(corpus, step):
    texts = ["one two three four five six " + str(i) * 6 for i in range(6)] + ["long " * 200_000]
    docs = corpus([(i, text, "ab"[i % 2]) for i, text in enumerate(texts)])
    for name in NAMES:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id")))
    rows = step(docs).collect()
    assert rows and rows[0].__fields__ == docs.columns
    assert all(row[name] == f"{name}{row.doc_id}" for row in rows for name in NAMES)
