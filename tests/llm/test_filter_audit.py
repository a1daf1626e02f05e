"""The filter audit against filters applied one after the other, on made-up texts."""

import random
import re
from itertools import permutations

import pytest

from tidemark.llm import filter_audit


def failing(rows):
    """The letters of the filters that each (id, text, source) row fails."""
    found = []
    for number, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 2 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
        earlier = number is not None and any(n is not None and n < number and (t or "") == text for n, t, _ in rows)
        found.append(fails + "E" * earlier)
    return found


def one_after_the_other(rows, labels):
    fails, expected, shares = failing(rows), {}, {}
    for order in map("".join, permutations("ABCDE")):
        for part in {r[2] or "" for r in rows}:
            left = [i for i, r in enumerate(rows) if (r[2] or "") == part]
            everyone = left[:]
            for step, letter in enumerate(order, 1):
                out = [i for i in left if letter in fails[i]]
                left = [i for i in left if letter not in fails[i]]
                shares[part, letter] = shares.get((part, letter), 0) + len(out)
                expected[part, order, step] = [
                    len(left), len(out), sum(letter in fails[i] for i in everyone) - len(out),
                    sum(fails[i] == letter for i in everyone),
                    sum(labels.get(rows[i][0], (0, 0))[0] == 1 for i in out),
                    sum(labels.get(rows[i][0], (0, 0))[1] == 1 for i in out)]
    return {key: (*counts, shares[key[0], key[1][key[2] - 1]]) for key, counts in expected.items()}


def made_up_rows(seed):
    draw = random.Random(seed)
    word = lambda: draw.choice(["Tide", "mark", "é", "x%", "A"]) + str(draw.randrange(draw.choice([3, 900])))
    start = "The same opening words stand before many of these texts, and " * 3
    texts = [None, "", " \n", "漢" * 70, "a" * 90_000, "a" * 90_000 + "b"]
    texts += [draw.choice(["", start]) + " ".join(word() for _ in range(draw.choice([0, 3, 230]))) for _ in range(60)]
    rows = [(i, draw.choice(texts), draw.choice(["web", "web", "books", "", None])) for i in range(150)]
    draw.shuffle(rows)
    return rows + rows[:3] + [(None, texts[7], "web"), (None, texts[7], "web")]


@pytest.mark.parametrize("trie_bytes", [1, 5_000, 32 << 20])
def test_matches_filters_applied_in_turn(spark, corpus, tmp_path, trie_bytes):
    rows = made_up_rows(trie_bytes)
    labels = {i: (random.Random(i).choice([0, 1, None]), i % 3 % 2) for i in range(0, 150, 2)}
    schema = "doc_id long, text string, source string, prefix string, part string"
    spark.createDataFrame([(*r, "x", "y") for r in rows], schema).repartition(4) \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:]
             for r in filter_audit.audit_filters(spark, str(tmp_path), trie_bytes).collect()}
    assert found == one_after_the_other(rows, labels)


def test_trie_keeps_the_smallest_number_of_each_text():
    draw = random.Random(4)
    texts = [bytes(draw.choices(b"ab", k=draw.randrange(9))) for _ in range(400)]
    trie = filter_audit.TextTrie()
    for number, text in enumerate(texts):
        trie.insert(text, (-number, 0))
    assert sorted(trie.numbers()) == sorted({text: (-number, 0) for number, text in enumerate(texts)}.values())


def test_empty_table(corpus):
    assert filter_audit.failed_filters(corpus([])).count() == 0
