"""Near copies against a comparison of all pairs."""

import random
import re

import pytest

from tests.llm.conftest import by_id
from tidemark.llm import near_copies


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force(texts):
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for _ in range(len(texts)):
        before = label[:]
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return sets, label


def made_up_texts(seed):
    draw = random.Random(seed)
    word = lambda: draw.choice(["a", "B", "é", "x1"]) + str(draw.randrange(400))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \n", "one", "One", "one two", "two one", "a b c d e", "a b c d e f", "x" * 50_000]
    for _ in range(12):
        base = [word() for _ in range(draw.choice([8, 30, 120]))] + passage * draw.randint(0, 1)
        for _ in range(draw.randint(1, 9)):
            copy = base[:]
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(draw.choice([" ", "\t", "\n "]).join(copy))
            base = draw.choice([base, copy])                # chains as well as stars
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_all_pairs(corpus, seed):
    texts = made_up_texts(seed)
    sets, label = brute_force(texts)
    docs = corpus([(i, t) for i, t in enumerate(texts)] + [(len(texts), texts[20]), (len(texts), texts[20])])
    found = by_id(near_copies.near_copies(docs), "id")
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(texts))] == label
    assert found[len(texts)].component_id == label[20]
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label))


@pytest.mark.parametrize("seed", [3, 4])
def test_loosely_similar_group(corpus, seed):
    """Copies around the least similarity, some linked only through changes that they share; made up for the test."""
    draw = random.Random(seed)
    base = [f"w{i}" for i in range(120)]
    changes = [(draw.randrange(120), f"c{i}") for i in range(14)]
    texts = []
    for _ in range(150):
        copy = base[:draw.choice([90, 110, 120, 120])]
        for at, word in draw.sample(changes, draw.randint(0, 7)) + [
                (draw.randrange(120), f"own{draw.random()}") for _ in range(draw.randint(0, 3))]:
            copy[at:at + draw.randint(0, 2)] = [word]
        texts.append(" ".join(copy))
    _, label = brute_force(texts)
    assert 2 < len(set(label)) < 140
    found = by_id(near_copies.near_copies(corpus(list(enumerate(texts)))), "id")
    assert [found[i].component_id for i in range(len(texts))] == label


def test_empty_table(corpus):
    assert near_copies.near_copies(corpus([])).count() == 0
