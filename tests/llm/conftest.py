"""Small corpora for the corpus operations. All texts are made up for the tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def corpus(spark):
    """Build a documents table from texts, or from (doc_id, text[, source]) rows."""

    def make(rows):
        full = []
        for place, row in enumerate(rows):
            row = (place, row) if row is None or isinstance(row, str) else row
            source = row[2] if len(row) > 2 else "web"
            full.append((row[0], row[1], "en", source, len(row[1] or "")))
        return spark.createDataFrame(full, DOCUMENTS).repartition(3)

    return make


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
