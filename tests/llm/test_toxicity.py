"""Toxicity: held-out accuracy on made-up texts whose insults are made-up words too."""

import random

import pytest

from tests.llm.conftest import by_id
from tidemark.llm import toxicity

PLAIN = [f"word{i}" for i in range(300)]
INSULTS = [f"insult{i}" for i in range(5)]


def made_up(spark, corpus, tmp_path):
    draw = random.Random(1)
    toxic = {i for i in range(1500) if draw.random() < 0.15}
    texts = [" ".join(draw.choices(PLAIN, k=30) + (draw.choices(INSULTS, k=2) if i in toxic else []))
             for i in range(1500)] + [None, "", "x" * 100_000]
    corpus(texts).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i in toxic)) for i in range(0, 1500, 2)] + [(7, 1, None), (None, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    return toxic, len(texts)


def test_held_out_accuracy(spark, corpus, tmp_path):
    toxic, count = made_up(spark, corpus, tmp_path)
    scored = by_id(toxicity.score_documents(spark, str(tmp_path)))
    assert len(scored) == count
    held_out = [i for i, row in scored.items() if row.held_out and i < 1500]
    assert 200 < len(held_out) < 400
    right = sum(scored[i].predicted == (i in toxic) for i in held_out)
    assert right >= 0.97 * len(held_out)
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored.values())
    assert scored[1500].score == scored[1501].score
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = toxicity.drop_toxic(docs, spark.read.parquet(str(tmp_path / "labels.parquet")))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, row in scored.items() if not row.predicted}


@pytest.mark.parametrize("share", [0.02, 0.15, 0.4])
def test_positive_labels_alone_keep_clean_texts(spark, corpus, share):
    draw = random.Random(2)
    toxic = {i for i in range(3000) if draw.random() < share}
    docs = corpus([" ".join(draw.choices(PLAIN, k=30) + (draw.choices(INSULTS, k=2) if i in toxic else []))
                   for i in range(3000)])
    labels = spark.createDataFrame([(i, 1) for i in sorted(toxic)[::2]], "doc_id long, toxic int")
    kept = {row.doc_id for row in toxicity.drop_toxic(docs, labels).collect()}
    clean = set(range(3000)) - toxic
    assert len(clean - kept) <= 0.01 * len(clean)
    # The estimated prior catches as much as the true one, up to a twentieth of the toxic texts.
    informed = toxicity.learn(docs, labels, prior=share)
    missed = docs.where(toxicity.toxicity(docs["text"], informed) < 0.5).where(docs["doc_id"].isin(list(toxic))).count()
    assert len(toxic & kept) <= missed + 0.05 * len(toxic)


def test_nothing_to_learn_from(spark, corpus):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(corpus(["a", None]), none).count() == 2
    assert toxicity.drop_toxic(corpus([]), none).count() == 0
