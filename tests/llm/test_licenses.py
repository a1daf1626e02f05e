"""Licence scans against a word-by-word search."""

import re

from tests.llm.conftest import by_id
from tidemark.llm import licenses

TEXTS = [
    "Released under the MIT License. Apache-License; CC BY 4.0 mit license", None, "", "!!!",
    "cc by cc by cc by", "GNU  General,Public\nLicense v3", "gnu general public", "mit licenseé license",
    "x " * 20_000 + "MIT LICENSE", "mit mit license license", "Licensed under CC BY-NC 4.0.",
    "Permission is hereby granted, free of charge, to any one person obtaining a copy of this software "
    "and associated documentation files",
]


def test_places_match_a_direct_search(spark, corpus, tmp_path):
    corpus(TEXTS + [(500, "an mit license"), (500, "an mit license")]).write.parquet(
        str(tmp_path / "documents.parquet"))
    got = by_id(licenses.scan_licenses(spark, str(tmp_path)))
    assert len(got) == len(TEXTS) + 1
    for i, text in [*enumerate(TEXTS), (500, "an mit license")]:
        words = [w for w in re.split(licenses.BETWEEN, (text or "").lower()) if w]
        places = [(at, label) for label, phrases in licenses.PHRASES.items() for phrase in map(str.split, phrases)
                  for at in range(len(words)) if words[at:at + len(phrase)] == phrase]
        row = got[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.first_word == min((p for p, _ in places), default=None)
        assert row.last_word == max((p for p, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
    assert got[10].labels == "cc-by,cc-by-nc"
    assert got[11].labels == "mit" and 0.8 <= got[11].score < 1   # one word was inserted
    assert got[2].score == 0


def test_notices_with_a_missing_or_replaced_word(corpus):
    texts, labels = ["Permission to use, copy, modify, and distribute this software for any purpose with or "
                     "without fee is hereby granted"], ["isc"]
    for label, notices in licenses.NOTICES.items():
        for words in (notice.split() for notice in notices if len(notice.split()) >= 20):
            for at in range(len(words)):
                texts += [" ".join(words[:at] + other + words[at + 1:]) for other in ([], ["something"])]
                labels += [label] * 2
    spans = licenses.license_spans(corpus(texts)).where("not base").collect()
    assert {(s.id, s.label) for s in spans} == set(enumerate(labels))
    assert max(s.coverage for s in spans if s.id == 0) == 19 / 20


def test_empty_table(corpus):
    assert licenses.license_spans(corpus([])).count() == 0
