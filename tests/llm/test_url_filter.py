from itertools import islice, product

from journey_attribution.llm import url_filter

#: Made-up pages: url, expected host, path, rule, verdict.
PAGES = [
    ("http://Shop.Example.com/en/1?x#y", "shop.example.com", "/en/1", "example.com/en/", "block"),
    ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("https://m.www.example.com/en/a", "m.www.example.com", "/en/a", "www.example.com/en/", "allow"),
    ("https://notexample.com/en/a", "notexample.com", "/en/a", "com/", "allow"),
    ("http://a.net/fr/", "a.net", "/fr/", "net/fr/", "block"),
    ("http://a.net/FR/", "a.net", "/FR/", None, "allow"),
    ("http://a.com?x=/", "a.com", "", None, "allow"),
    ("http://cheapcasinowin.org/en/5", "cheapcasinowin.org", "/en/5", None, "block"),
    ("http://gardenwork.org/en/5", "gardenwork.org", "/en/5", None, "allow"),
    ("no-scheme.com/x", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_parts_rules_and_verdicts(spark):
    html = "<p>cheap win garden work</p><script>casino()</script>"
    more = [(f"http://garden{k}.org/en/{k}", html) for k in range(40)]
    rows = [(k, u, h, "clash") for k, (u, h) in enumerate([*((p[0], html) for p in PAGES), *more])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {r.page_id: r for r in url_filter.judged_urls(pages).collect()}
    assert len(found) == len(rows)
    for k, page in enumerate(PAGES):
        r = found[k]
        assert (r.host, r.path, r.rule, r.verdict) == page[1:], page


def test_rare_words_stay_whole(spark):
    # Made-up words, all more frequent than the host's own.
    common = " ".join(map("".join, islice(product("bcdfghklmnprstvw", repeat=4), 55_000)))
    html = f"{common} {common} alphabets alpha alpha alpha alpha"
    rows = [(0, "http://alphabets.org/", html), *((k, f"http://garden{k}.org/", "garden") for k in range(1, 40))]
    found = url_filter.judged_urls(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert found.where("page_id = 0").first().verdict == "allow"


def test_segmenter_takes_the_likeliest_words():
    split = url_filter.Segmenter({"cheap": 50, "pills": 20, "online": 80, "on": 300, "line": 100, "che": 1}).split
    assert split("cheappillsonline") == ["cheap", "pills", "online"]
    assert split("qzqz") == ["qzqz"]
    assert split("") == []


def test_empty_table_and_missing_text(spark):
    schema = "page_id long, url string, html string"
    assert url_filter.judged_urls(spark.createDataFrame([], schema)).count() == 0
    assert url_filter.judged_urls(spark.createDataFrame([(1, None, None), (1, None, None)], schema)).count() == 2


def test_words_with_like_hashes_have_weights_of_their_own(spark):
    # Made-up words; the hash of path:defuna ends in the same 16 bits as that of host:casino.
    urls = ["http://garden.org/defuna", "http://casino.org/win", *(f"http://garden{k}.org/work" for k in range(40))]
    rows = [(k, u, "garden work win") for k, u in enumerate(urls)]
    found = url_filter.judged_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.page_id for r in found if r.verdict == "block"] == [1]
