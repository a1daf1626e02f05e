"""Licence scans by diagonal voting.

Every run of k words in a document is hashed and joined to the places where the same run
stands in a licence phrase or notice. A hit votes for a diagonal: its place in the document
minus its place in the template. An unchanged copy puts all its votes on one diagonal; an
inserted or missing word moves the rest to a neighbouring one, so neighbours are merged.
A span is verified by the words that lie in matching runs: all words of a phrase on one
diagonal, or most words of a notice on the merged ones. Hashes have 64 bits, so among 10**13 words the chance that any
run is mistaken for one of a few hundred in the templates stays below one in a thousand.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read_table

# Names by which texts mention a licence.
PHRASES = {
    "gpl": ["gnu general public license"],
    "apache": ["apache license"],
    "cc-by": ["cc by"],
    "mit": ["mit license"],
}
# Further names, and opening sentences of the public notices.
NOTICES = {
    "agpl": ["gnu affero general public license"],
    "apache": ["you may not use this file except in compliance with the license you may obtain a "
               "copy of the license at"],
    "bsd": ["bsd license",
            "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met"],
    "cc-by": ["creative commons attribution"],
    "cc-by-nc": ["cc by nc"],
    "cc-by-nd": ["cc by nd"],
    "cc-by-sa": ["cc by sa"],
    "gpl": ["this program is free software you can redistribute it and or modify it under the terms "
            "of the gnu general public license as published by the free software foundation"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or "
            "without fee is hereby granted"],
    "lgpl": ["gnu lesser general public license"],
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files"],
    "mpl": ["mozilla public license"],
}
# Words, once in lower case, are runs of digits, letters and anything beyond ASCII; this is
# what stands between them.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHORT, LONG = 2, 4   # words in a run: templates of up to three words use the short one,
                     # and a long run is two short ones
DRIFT = 3            # diagonals this close belong to one span
DOCUMENT = 0         # in place of a hash: the row that stands for the document itself
COVERAGE = 0.8       # share of a notice's words that a span must hold


def _templates(spark: SparkSession, phrases: Mapping[str, Sequence[str]],
               notices: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per run of words in a template. Its size is that of the given texts."""
    rows, template = [], 0
    for base, labelled in ((True, phrases), (False, notices)):
        for label, texts in labelled.items():
            for words in map(str.split, texts):
                k = SHORT if len(words) < LONG else LONG
                rows += [(template, label, base, len(words), k, at, words[at:at + k])
                         for at in range(len(words) - k + 1)]
                template += 1
    table = spark.createDataFrame(
        rows, "template int, label string, base boolean, size int, k int, at int, run array<string>")
    words = table.withColumn("words", F.transform("run", lambda word: F.xxhash64(word)))
    short = words.withColumn("short", _pairs("words", 1))
    run_hash = F.when(F.size("run") == SHORT, F.col("short")[0]).otherwise(_pairs("short", SHORT)[0])
    whole = spark.createDataFrame([(DOCUMENT,)], "hash long")
    return short.withColumn("hash", run_hash).drop("run", "words", "short").unionByName(whole, allowMissingColumns=True)


def _pairs(hashes: str, apart: int) -> Column:
    """The hash of each element together with the one ``apart`` places on."""
    return F.transform(hashes, lambda first, i: F.xxhash64(first, F.get(hashes, i + apart)))


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: Mapping[str, Sequence[str]] = PHRASES,
                  notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """Spans that mention a licence: id, n_words, label, base, coverage, first_word, last_word.

    ``base`` spans are exact places of a phrase; the others are merged spans of a notice.
    first_word and last_word are the starts of the span's first and last run. coverage is the
    share of words in matching runs, of the template or of the span if that is longer. Every
    document also has one row without a label, which carries its number of words. A null
    text has no words. Rows that repeat an id are read as one document.
    """
    # Lower-casing beyond A-Z never turns a word into one of ASCII templates without a "k"
    # from another alphabet, and moves no word boundary.
    text = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    words = F.transform(F.array_remove(F.split(text, BETWEEN), ""), lambda word: F.xxhash64(word))
    docs = docs.select(F.col(id_col).alias("id"), words.alias("words"))
    # A step of its own for each array, so that none is computed again for every element.
    docs = docs.select("id", "words", _pairs("words", 1).alias("short"))
    runs = F.concat("short", _pairs("short", SHORT), F.array(F.lit(DOCUMENT).cast("long")))
    runs = docs.select("id", F.size("words").alias("n_words"), runs.alias("runs"))
    # The outer form changes nothing, as no array is empty; the plain one would first test that
    # by computing the array twice.
    runs = runs.select("id", "n_words", F.posexplode_outer("runs").alias("i", "hash"))
    place = F.when(F.col("i") < F.col("n_words"), F.col("i")).otherwise(F.col("i") - F.col("n_words"))
    votes = (runs.join(F.broadcast(_templates(docs.sparkSession, phrases, notices)), "hash")
             .select("id", F.col("n_words").cast("long"), "template", "label", "base", "size", "k", "at",
                     F.when(F.col("label").isNotNull(), place).cast("long").alias("place"))
             .distinct())
    diagonals = (votes.withColumn("diagonal", F.col("place") - F.col("at"))
                 .groupBy("id", "template", "label", "base", "size", "k", "diagonal")
                 .agg(F.max("n_words").alias("n_words"), F.collect_set("at").alias("runs"),
                      F.min("place").alias("first_word"), F.max("place").alias("last_word")))
    in_order = Window.partitionBy("id", "template").orderBy("diagonal")
    far = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > DRIFT, F.lit(True))
    # A phrase must stand word for word, so its diagonals are not merged.
    span = F.sum((far | F.col("base")).cast("int")).over(in_order)
    merged = diagonals.withColumn("span", span).groupBy("id", "template", "label", "base", "size", "k", "span").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("runs")).alias("runs"),
        F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"))
    words = F.flatten(F.transform("runs", lambda at: F.sequence(at, at + F.col("k") - 1)))
    merged = merged.withColumn("held", F.size(F.array_distinct(words)))
    length = F.greatest("size", F.col("last_word") + F.col("k") - F.col("first_word"))
    return merged.withColumn("coverage", F.col("held") / length).where(
        F.col("label").isNull() | (F.col("held") / F.col("size") >= F.when(F.col("base"), 1.0).otherwise(COVERAGE))
    ).select("id", "n_words", "label", "base", "coverage", "first_word", "last_word")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document mentions, with the number and range of the places."""
    spans = license_spans(read_table(spark, data_dir, "documents"))
    base = F.col("base") & F.col("label").isNotNull()

    def labels(wanted: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(wanted, F.col("label")))), ",")

    return spans.groupBy(F.col("id").alias("doc_id")).agg(
        F.max("n_words").alias("n_words"), F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("label").isNotNull()).alias("labels"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score"))
