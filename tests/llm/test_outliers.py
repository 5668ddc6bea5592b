"""Statistics against plain Python; outliers among made-up documents."""

import random
import re
from collections import Counter

from ledgerloom.llm.outliers import chi2_cdf, chi2_quantile, estimate_cells, judge


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    threes = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if threes[w] > 1 for k in range(3)}
    n, repeated = len(words), len(covered)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated,
            n < 50 or 100 * repeated > 50 * n)


def test_counts_and_outliers(spark):
    rng = random.Random(3)
    text = lambda n: "\n".join(" ".join("".join(rng.choices("etaoinsé", k=rng.randint(1, 9))) for _ in range(12)) + "." for _ in range(n))
    rows = [(i, text(rng.randint(3, 40)), rng.choice(["en", None]), rng.choice(["a", "a", "b"])) for i in range(900)]
    junk = [(1000 + i, re.sub(r"(\S) ", r"\1### ", text(10)), "en", "a") for i in range(30)]
    odd = [None, "", " \n\t\n", "a b c " * 40, "x\n x\nx\r\nx\nx", "w " * 60000, "Ab aB\vab\fAB " * 3 + text(9), text(4) + "\n" + text(1) * 3]
    odd = [(2000 + i, t, None, None) for i, t in enumerate([*odd, *odd])] + [(None, text(9), "en", "a")]
    docs = spark.createDataFrame([(*r, 1, "k") for r in rows + junk + odd],
                                 "doc_id long, text string, lang string, source string, n_words int, cell string")
    got = {r.doc_id: r for r in judge(docs.repartition(4)).collect()}
    assert len(got) == docs.count()
    for doc_id, t, *_ in rows + junk + odd:
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(t), t
        assert not (r.base_failed and r.kept)
    assert not any(got[r[0]].kept for r in junk)
    assert sum(not got[r[0]].kept and not got[r[0]].base_failed for r in rows) < 3
    assert judge(docs.limit(0)).count() == 0


def test_chi_square():
    assert abs(chi2_cdf(5.348, 6) - 0.5) < 1e-3 and abs(chi2_quantile(0.99, 6) - 16.812) < 1e-2


def test_small_groups_use_their_language(spark):
    sizes = {("en", "a"): 300, ("en", "b"): 20, ("fr", "a"): 150, ("fr", "b"): 150, ("xx", "a"): 9, ("de", "a"): 200, (None, None): 5}
    rows = spark.createDataFrame([(f"{k}", k[0], False) for k, n in sizes.items() for _ in range(n)], "own_cell string, lang string, base_failed boolean")
    en, fr = 'language {"lang":"en"}', 'language {"lang":"fr"}'
    expected = {("en", "a"): ("en", "a"), ("en", "b"): en, ("fr", "a"): fr, ("fr", "b"): fr, ("xx", "a"): "all", ("de", "a"): ("de", "a"), (None, None): "all"}
    got = {r.own_cell: r for r in estimate_cells(rows).collect()}
    assert {k: r.cell for k, r in got.items()} == {str(k): str(v) for k, v in expected.items()}
    assert got["('en', 'a')"].cells == ["('en', 'a')", en, "all"] and got["('de', 'a')"].cells == ["('de', 'a')", "all"]


def test_rare_source_of_an_unusual_language(spark):
    """A small group is like its language, whose capitals and marks are unlike those of all other documents."""
    rng = random.Random(5)
    word = lambda letters, low, high: "".join(rng.choices(letters, k=rng.randint(low, high)))
    plain_text = lambda: " ".join(word("etaoinsr", 3, 8) for _ in range(150))
    capitals = lambda: " ".join(word("ETAOINSR", 3, 8) + "!" for _ in range(150))
    rows = [(i, plain_text(), "en", f"s{i % 20}") for i in range(2000)] + [(5000 + i, capitals(), "xx", f"s{i % 4}") for i in range(240)]
    rows.append((9000, capitals(), "en", "s1"))
    got = {r.doc_id: r.kept for r in judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [k for k, kept in got.items() if not kept] == [9000]
