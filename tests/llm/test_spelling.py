"""Spelling groups against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from ledgerloom.llm.spelling import spelling_groups


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(texts, min_length=7):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= 10 * counts[w]}
    rows = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None))
    return sorted(rows)


def made_texts(seed):
    """Texts of few stems with many small changes, so that words crowd together, tie and form chains."""
    rng = random.Random(seed)
    stems = ["".join(rng.choices("aabcñÉ", k=rng.randint(6, 12))) for _ in range(25)] + ["aaaaaaaa", "abababab"]
    words = []
    for stem in stems:
        for _ in range(12):
            w, at = list(stem), rng.randrange(len(stem))
            w[at:at + rng.randint(0, 1)] = rng.choices("abÿ", k=rng.randint(0, 2))
            words += ["".join(w)] * rng.choice([1, 2, 2, 3, 30, 400])
    rng.shuffle(words)
    return [" ".join(words[i::40]) for i in range(40)] + [None, "", "1, 2!", "Ab" * 3000 + " " + "aB" * 3000 + "c"] * 2


@pytest.mark.parametrize("crowded", [3, 4096])
def test_equals_a_comparison_of_all_pairs(spark, crowded):
    texts = made_texts(1)
    docs = spark.createDataFrame([(t, t, 1) for t in texts], "text string, word string, n int").repartition(5)
    expected = plain_groups(texts)
    assert sorted(map(tuple, spelling_groups(docs, crowded=crowded).collect())) == expected
    assert any(r[1] and r[1] != r[2] for r in expected)


def test_texts_without_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("short words only",)], "text string")
    assert spelling_groups(docs).count() == 0
    assert spelling_groups(docs.limit(0)).count() == 0
