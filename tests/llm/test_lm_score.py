"""Scores against counts kept in plain dictionaries."""

import math
import re
from collections import Counter

from ledgerloom.llm import words
from ledgerloom.llm.lm_score import BACKOFF, COMMON, FREQUENT, score


def plain(docs):
    """Each document scored by counts over the other documents, gathered anew for each."""
    words = [[None, *re.findall(r"[a-z0-9\x80-\U0010FFFF]+", (t or "").lower())] for _, t in docs]
    single = [Counter(ws if len(ws) > 1 else []) for ws in words]
    pairs = [Counter(zip(ws, ws[1:])) for ws in words]
    out = []
    for i, (doc_id, _) in enumerate(docs):
        word, both = Counter(), Counter()
        for j in range(len(docs)):
            if j != i:
                word.update(single[j])
                both.update(pairs[j])
        total = max(1, sum(n for w, n in word.items() if w is not None))
        s = sum(n * math.log(both[a, b] / word[a] if both[a, b] else BACKOFF * max(1, word[b]) / total) for (a, b), n in pairs[i].items())
        out.append((doc_id, len(words[i]) - 1, round(s, 5)))
    return sorted(out, key=str)


def test_scores(spark):
    docs = [(i, " ".join(f"t{(i * j) % 13}" for j in range(i % 40))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "Only Once, été"), (403, "t1 " * 20000), (404, "t1 t2"), (404, "t1 t2"), (None, "t1")]
    df = spark.createDataFrame([(*d, 7, 7) for d in docs], "doc_id long, text string, doc int, n int")
    got = [(r.doc_id, r.n_words, round(r.log_score, 5)) for r in score(df.repartition(4)).collect()]
    assert sorted(got, key=str) == plain(docs)
    assert score(df.limit(0)).count() == 0


def test_repeating_itself_gains_a_document_nothing(spark):
    other = [(0, "a b c d"), (1, "b c a")]
    for text in ("x y", "x y x y x y", "a b", "a b a b"):
        docs = [*other, (2, text)]
        got = score(spark.createDataFrame(docs, "doc_id long, text string")).where("doc_id = 2").first()
        assert (2, got.n_words, round(got.log_score, 5)) == plain(docs)[2]


def test_words_beyond_the_most_frequent_keep_their_counts(spark):
    # Each of these words is more frequent than the start of a text, which so is beyond them too.
    many = " ".join(f"w{i} " * 5 for i in range(FREQUENT))
    docs = [(0, many), (1, "rare x rare y x rare"), (2, "rare x once w5 y rare"), (3, "x rare w7 w7 y")]
    got = score(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_words, round(r.log_score, 4)) for r in got), key=str) == [
        (*d[:2], round(d[2], 4)) for d in plain(docs)]


def test_texts_are_split_twice_whatever_the_number_of_ranges(spark, monkeypatch):
    read, map_blocks = [], words.map_blocks

    def noting(table, *args, **kwargs):
        read.extend(table.columns)
        return map_blocks(table, *args, **kwargs)

    monkeypatch.setattr(words, "map_blocks", noting)
    docs = [(0, "a b c d"), (1, "b c a"), (2, None), (3, "a b a b")]
    for ranges in (1, 3):
        read.clear()
        got = score(spark.createDataFrame(docs, "doc_id long, text string"), ranges=ranges).collect()
        assert sorted(((r.doc_id, r.n_words, round(r.log_score, 5)) for r in got), key=str) == plain(docs)
        assert read.count("text") == 2


def test_pairs_of_common_and_of_other_words_add_up(spark):
    # Words 0 to 999 are the common ones; each text steps over that border and back.
    ranked = [(0, " ".join(f"w{i} " * (3 if i < COMMON else 2) for i in range(COMMON + 200)))]
    docs = ranked + [(i, f"w1 w{COMMON + i} w2 w3 w{COMMON + i} w{COMMON + i + 1} w2 w3 w1") for i in range(1, 60)]
    got = score(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    assert sorted(((r.doc_id, r.n_words, round(r.log_score, 5)) for r in got), key=str) == plain(docs)
