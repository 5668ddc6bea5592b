"""URL parts and rules against plain Python; host words by hand."""

import math
import re
import time
from collections import Counter

import pytest

from ledgerloom.llm.url_filter import RULES, SMOOTHING, host_words, judge, segment, word_counts


def plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits, key=lambda f: len(f[0])) if fits else (None, None))


def test_rules_and_method(spark):
    urls = [f"http://{s}{h}.example.{t}/{lang}/{i}?x=/y" for i, s in enumerate(["", "www.", "m."]) for h in
            ("cheap-pills", "cheappills", "garden", "Gärten", "books", "gardenbooks") for t in ("net", "org", "com") for lang in ("en", "es", "fr", "de")]
    urls += [None, "", "no-scheme.org/en/1", "http://", "HTTP://EXAMPLE.ORG", "https://example.org/en/1#a?b", "x://a://b/c", "http://org/",
             "http://notexample.org/es/", "http://a.net?q#f", "http://a.net#f/es/\nx", "http://a.net/p\nq?r", "http://b.com/fr/", "http://b.com/fr/"]
    pages = spark.createDataFrame([(i, u, "<title>Cheap pills, garden books</title>" if i % 2 else None, "v", 3) for i, u in enumerate(urls)],
                                  "page_id long, url string, html string, verdict string, n int")
    got = {r.page_id: r for r in judge(pages.repartition(3)).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == (verdict or ("block" if "pills" in host else "allow")), url
    assert judge(pages.limit(0)).count() == 0


def test_segmentation(spark, tmp_path):
    costs = {"cheap": 3.0, "pills": 3.0, "a": 1.0, "gar": 9.0, "den": 9.0, "garden": 5.0}
    assert segment("cheappills", costs, 10.0) == ["cheap", "pills"]
    assert segment("garden", costs, 10.0) == ["garden"]
    assert segment("qqq", costs, 10.0) == ["qqq"]
    hosts = spark.createDataFrame([("www.cheap-pills.example.com",), ("",), (None,)], "host string")
    assert {tuple(r.words) for r in host_words(
        hosts.na.drop(), spark.createDataFrame([], "word string, n long"), str(tmp_path)).collect()} == {("www", "cheap", "pills", "example"), ()}


def test_rare_words_split_hosts(spark):
    """Neither many more frequent words nor a missing mention keep an unwanted word from being found."""
    letters = "abcdefghij"
    filler = " ".join("q" + "".join(letters[int(d)] for d in f"{i:05}") for i in range(60_000))
    rows = [(1, "http://gowarez.net/a", "<p>go my way</p>"), (2, "http://mygarden.net/a", "<p>my <b>garden</b></p><script>mygarden</script>"),
            (3, "http://example.net/", f"{filler} {filler}")]
    got = {r.page_id: r.verdict for r in judge(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "block", 2: "allow", 3: "allow"}


def test_words_come_from_page_text(spark, tmp_path):
    pages = spark.createDataFrame([("a.net", "/x", "<p class=c>My&nbsp;garden</p><script>var q</script><!-- no -->")], "host string, path string, html string")
    counts = word_counts(pages, ["warez"])
    assert {(r.word, r.n) for r in counts.collect()} == {("my", 1), ("garden", 1), ("x", 1), ("warez", 1)}
    hosts = spark.createDataFrame([("www.mygarden.net",), ("gowarez.com",)], "host string")
    assert {r.host: r.words for r in host_words(hosts, counts, str(tmp_path)).collect()} == {
        "www.mygarden.net": ["www", "my", "garden"], "gowarez.com": ["go", "warez"]}


def pages_of(spark, urls, html="<p>words of pages</p>"):
    return spark.createDataFrame([(i, u, html) for i, u in enumerate(urls)], "page_id long, url string, html string")


def test_nothing_is_blocked_without_bad_examples(spark):
    hosts = [f"{a}{b}" for a in ("garden", "music", "quilt", "sound", "race") for b in ("track", "club", "zine", "lab", "fair")]
    urls = [f"http://{h}.net/{h[:3]}/{i}" for i, h in enumerate(hosts * 2)]
    assert judge(pages_of(spark, urls)).where("verdict = 'block'").isEmpty()


def test_rare_words_speak_for_neither_side(spark):
    urls = [f"http://garden-books.net/page/{i}" for i in range(300)] + ["http://cheap-pills.net/buy"] * 3
    urls += [f"http://garden.net/{w}/{w[::-1]}" for w in ("zither", "quokka", "plinth")] + ["http://garden.net/buy"]
    got = [r.verdict for r in judge(pages_of(spark, urls)).orderBy("page_id").collect()]
    assert got == ["allow"] * 300 + ["block"] * 3 + ["allow"] * 4


def test_scores_equal_naive_bayes_in_plain_python(spark):
    urls = [f"http://{h}.net/{p}" for i, (h, p) in enumerate([("garden-books", "a/b"), ("garden-seeds", "a"), ("cheap-pills", "buy"),
            ("cheap-books", "buy/a"), ("casino-night", "a/a"), ("good-casino", "buy")]) for _ in range(i + 1)]
    labelled = spark.createDataFrame([("good-casino.net", False), ("cheap-books.net", True), ("elsewhere.net", True)], "host string, unwanted boolean")
    rows = [(re.findall("[a-z]+", u[7:].split(".")[0] + " " + u.split(".net")[1]), any(h in u for h in ("pills", "books.net/buy", "casino-night")))
            for u in urls]
    counts = {bad: Counter(w for ws, b in rows if b == bad for w in ws) for bad in (True, False)}
    total = counts[True] + counts[False]

    def chance(word, bad):
        return (counts[bad][word] + SMOOTHING * total[word] / sum(total.values())) / (sum(counts[bad].values()) + SMOOTHING)

    n_bad = sum(b for _, b in rows)
    prior = math.log((n_bad + 1) / (len(rows) - n_bad + 1))
    expected = [prior + sum(math.log(chance(w, True) / chance(w, False)) for w in ws) for ws, _ in rows]
    got = [r.score for r in judge(pages_of(spark, urls, "garden books seeds cheap pills casino night good"), labelled=labelled).orderBy("page_id").collect()]
    assert got == pytest.approx(expected)


def test_unclosed_comments_and_long_hosts_take_no_longer(spark):
    judge(pages_of(spark, ["http://a.net/"])).collect()
    start = time.time()
    judge(pages_of(spark, ["http://a.net/"])).collect()
    usual = time.time() - start
    hostile = pages_of(spark, ["http://a.net/", "http://" + "ab" * 50_000 + ".net/"], "<!-- <script> " * 80_000)
    start = time.time()
    assert judge(hostile).count() == 2
    assert time.time() - start < 3 * usual + 5
