"""Near-duplicate groups against all pairs of brute-force fingerprints."""

import random

import pytest
from xxhash import xxh64

from ledgerloom.llm.simhash import fingerprint, near_duplicates


def plain_fingerprint(text, k=4):
    words, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\v\f\r":
            words, word = (words + [word] if word else words), ""
        else:
            word += c.lower() if "A" <= c <= "Z" else c
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows, max_bits):
    fps = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if bin(fps[i] ^ fps[j]).count("1") <= max_bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {}
    for (doc, _), g in zip(rows, group):
        if doc is not None:
            lowest[g] = min(doc, lowest.get(g, doc))
    return sorted(((d, f"{f:016x}", lowest.get(g)) for (d, _), f, g in zip(rows, fps, group)), key=str)


def made_rows(seed=5):
    """Made-up texts: families of near copies, exact copies, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(500)] + ["Été", "ÀB", "x y", "naïve"]
    texts = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(5, 220))]
        for _ in range(9):
            near = list(base)
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
            texts.append(" ".join(near))
        texts.append(" ".join(base).upper())
    texts += [None, "", " \t\n", "one", "ONE", "two words", "a b c", "a\vb\fc d", "a b c d", "same " * 50, "z " * 3000]
    return [(i * 3, t) for i, t in enumerate(texts)]


def test_fingerprint_matches_definition():
    for _, text in made_rows(6):
        assert fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize(("crowded", "max_bits"), [(1000, 4), (3, 4), (0, 2)])
def test_components_match_brute_force(spark, crowded, max_bits):
    rows = made_rows() + [(0, "repeated row"), (0, "repeated row"), (None, "one"), (None, "no one else")]
    docs = spark.createDataFrame([(i, t, "fp", 1) for i, t in rows], "doc_id long, text string, fp string, bit int")
    got = near_duplicates(docs.repartition(5), max_bits=max_bits, crowded=crowded)
    assert sorted(map(tuple, got.collect()), key=str) == plain_components(rows, max_bits)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_unsupported_distance(spark):
    with pytest.raises(ValueError):
        near_duplicates(spark.createDataFrame([], "doc_id long, text string"), max_bits=3)
