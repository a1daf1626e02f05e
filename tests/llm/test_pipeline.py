"""The pipeline on a small corpus of made-up texts, some with a made-up insult."""

import random

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, corpus, tmp_path):
    draw = random.Random(7)
    texts = []
    for i in range(400):
        words = [f"w{draw.randrange(300)}" for _ in range(40)]
        texts.append(" ".join(words + ["insult"] * (i % 6 == 0)))
    texts += [texts[1]] * 5 + [texts[2] + " more", None, "", ""]
    docs = corpus([(i, t, "ab"[i % 2]) for i, t in enumerate(texts)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 6 == 0)) for i in range(400)], "doc_id long, quality int, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        kept[name] = sorted(r.doc_id for r in docs.collect())
    clean = [i for i in range(len(texts)) if i >= 400 or i % 6]
    assert kept["toxicity"] == clean
    assert kept["exact copies"] == [i for i in clean if i not in (1, 400, 401, 402, 403, 406, 407)]
    assert set(kept["exact copies"]) - set(kept["near copies"]) == {405}
    assert set(kept["mixing"]) <= set(kept["near copies"])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(kept["mixing"])
    assert max(r.offset + r.length for r in packed) <= 4096
