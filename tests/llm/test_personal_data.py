"""Personal data against the plain patterns. All identifiers are made up for the tests."""

import hashlib
import re

from tests.llm.conftest import by_id
from tidemark.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "write to a.b@mail.example.com now", "é🙂 x@y.zz_q@r.st x@y@z.example", "300.1.2.3 1.2.3.4.5.6.7.8 007.0.0.1",
    "card 4539 5787-6362 1486, 4539578763621487 and 0000-0000 0000", "+1 (555) 555-0100 +12 +1.2.3.4.5.6.7.8.9",
    "1" * 30_000, "a" * 30_000, "1.1." * 5_000, "@.@ +++ 1", "x@y.zz\n" * 50,
]


def luhn(digits):
    turned = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in turned) % 10 == 0


def expected(text):
    spans = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(p.lstrip("0").rjust(3, "0") <= "255" and len(p.lstrip("0")) <= 3
                                                           for p in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                spans.append((m.start(), order, m.end(), kind))
    return sorted(spans)


def test_spans_match_the_plain_patterns(corpus, spark, tmp_path):
    corpus(TEXTS + [(100, "a@b.cc"), (100, "a@b.cc")]).write.parquet(str(tmp_path / "documents.parquet"))
    got = by_id(personal_data.scan_personal_data(spark, str(tmp_path)))
    assert len(got) == len(TEXTS) + 1 and got[100].n_email == 1
    for i, text in enumerate(TEXTS):
        spans = expected(text or "")
        line = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert [got[i][f"n_{kind}"] for kind in PATTERNS] == [sum(s[3] == kind for s in spans) for kind in PATTERNS]
        assert got[i].base_sha256 == hashlib.sha256(line.encode()).hexdigest(), (i, got[i].spans[:200], line[:200])


def test_a_trusted_context_gives_away_unknown_identifiers(corpus):
    known = [f"Please write to u{i}2345678@mail.example.com today" for i in range(12)]
    other = ["Please write to 99-88-77-6x today", "It was about 20240101 again", "and about 3000000 more"]
    spans = personal_data.find_personal_data(corpus(known + other)).where("kind = 'context'").collect()
    assert [(s.id, s.value, s.start) for s in spans] == [(12, "99-88-77-6x", 16)]


def test_context_reaches_over_numbers_and_to_the_start(corpus):
    known = [f"SSN u{i}2345678@mail.example.com" for i in range(12)]
    known += [f"member id AB1234567, member v{i}2345678@mail.example.com" for i in range(12)]
    known += [f"both 1234567 w{i}2345678@mail.example.com" for i in range(12)]
    other = ["SSN 078-05-1120 is mine", "member id AB1234567, member CD7654321", "both 1234567 7654321"]
    spans = personal_data.find_personal_data(corpus(known + other)).where("kind = 'context'").collect()
    assert {(s.id, s.value) for s in spans} >= {(36, "078-05-1120"), (37, "CD7654321"), (38, "7654321")}


def test_numbers_in_groups_are_seeds_and_finds(corpus):
    seeds = {
        "call me": [f"+1 555 123 456{i}" for i in range(5)],
        "paid with": ["4111 1111 1111 1111", "5500 0000 0000 0004", "3400 0000 0000 009", "6011 0000 0000 0004"],
        "mail to": [f"{name}@mail.example.com" for name in ("ann", "bob", "cem", "dee")],
        "host at": [f"10.0.0.{i}" for i in range(5)],
    }
    known = [f"please {words} {value} today" for words, values in seeds.items() for value in values]
    account = "DE89 3704 0044 0532 0130 00"
    spans = personal_data.find_personal_data(
        corpus(known + [f"please {words} {account}, 20 times" for words in seeds])).where("kind = 'context'").collect()
    assert sorted((s.id, s.start, s.end, s.value) for s in spans) == [
        (len(known) + i, len(f"please {words} "), len(f"please {words} {account},"), f"{account},")
        for i, words in enumerate(seeds)]


def test_learned_identifiers_are_seeds_of_further_patterns(corpus):
    first, second = [f"AB{i}123456" for i in range(12)], [f"CD{i}123456" for i in range(3)]
    texts = [f"please write to u{i}@mail.example.com today" for i in range(60)]
    texts += [f"please write to {value} today" for value in first]
    texts += [f"the staff badge {value} is lost" for value in first + second]
    texts += [f"an open locker {value} was found" for value in [*second, "EF0123456"]]
    spans = personal_data.find_personal_data(corpus(texts)).where("kind = 'context'").collect()
    assert sorted(s.id for s in spans) == list(range(60, len(texts)))


def test_empty_table(corpus):
    assert personal_data.find_personal_data(corpus([])).count() == 0
