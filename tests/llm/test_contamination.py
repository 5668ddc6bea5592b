"""Contamination against a brute-force search of every window in every document."""

import random
import re

from ledgerloom.llm.contamination import build_index, contamination, matches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, items, size):
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, t in items:
            iw = words(t)
            n = min(size, len(iw))
            for window in {tuple(iw[i:i + n]) for i in range(len(iw) - n + 1)} if n else ():
                for i in range(len(w) - n + 1):
                    if tuple(w[i:i + n]) == window:
                        hit.update(range(i, i + n))
                        found.add(str(item_id))
        out.append((doc_id, len(w), len(hit), len(found), sorted(found), bool(hit)))
    return sorted(out, key=str)


def made_rows():
    """Made-up items and documents that quote parts of them."""
    rng = random.Random(8)
    vocabulary = [f"t{i}" for i in range(60)] + ["été", "Ça", "a"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.randint(1, 40))) for i in range(25)] + [(25, ""), (26, None), (27, "one, two!"), (9, "a a a")]
    docs = []
    for i in range(80):
        quoted = words(rng.choice(items)[1])
        a = rng.randint(0, max(0, len(quoted) - 5))
        docs.append((i, text(rng.randint(0, 60)) + "! " + ", ".join(quoted[a:a + rng.randint(5, 30)]).upper() + ". " + text(20)))
    docs += [(80, None), (81, ""), (82, "..."), (83, "ONE-two"), (83, "ONE-two"), (None, "a A a a"), (84, "a " * 3000)]
    return docs, items


def test_matches_brute_force(spark):
    docs, items = made_rows()
    d = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, items string, block int")
    i = spark.createDataFrame(items, "item_id int, text string")
    for size in (10, 4):
        got = contamination(d.repartition(3), i, size).drop("spans").collect()
        assert sorted(map(tuple, got), key=str) == plain(docs, items, size)


def test_proximity_allows_words_between(spark, tmp_path):
    d = spark.createDataFrame([(1, "the quick very brown fox jumps"), (2, "fox brown quick the")], "doc_id long, text string")
    i = spark.createDataFrame([("q", "the quick brown fox")], "item_id string, text string")
    index = build_index(d, f"{tmp_path}/index")
    assert matches(index, i, slop=0).count() == 0
    assert {r.item_id for r in matches(index, i, slop=1).collect()} == {"q"}


def test_empty_tables(spark):
    d = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    i = spark.createDataFrame([], "item_id int, text string")
    assert [r.n_hit for r in contamination(d, i).collect()] == [0]
    assert contamination(d.limit(0), i).count() == 0
