import pytest

from ludex.llm import jobs, url_filter


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.train(url_filter.labelled_urls(spark))


def judged(spark, model, urls):
    pages = spark.createDataFrame([(i, url, "x", "x") for i, url in enumerate(urls)],
                                  "page_id long, url string, host string, rule string")
    return {row["page_id"]: row for row in url_filter.judge_urls(pages, jobs.URL_RULES, model).collect()}


def test_longest_rule_wins(spark, model):
    cases = [("http://a.com/x", "com/", "allow"), ("https://A.Example.COM/en/1?q=/", "example.com/en/", "block"),
             ("http://www.example.com/en/", "www.example.com/en/", "allow"), ("http://x.net/es/1#f", "net/es/", "block"),
             ("http://m.www.example.com/en/4", "www.example.com/en/", "allow"), ("//a.com/x", None, None),
             ("http://xcom/", None, None), ("http://b.net/fr", None, None), ("http://a.com?x=/", None, None),
             (None, None, None), ("", None, None), ("http://x.net/de/://a.com/", None, None)]
    rows = judged(spark, model, [url for url, _, _ in cases])
    for i, (_, rule, verdict) in enumerate(cases):
        assert rows[i]["rule"] == rule
        assert rows[i]["verdict"] == verdict if verdict else rows[i]["verdict"] in ("allow", "block")
    assert (rows[1]["host"], rows[1]["path"]) == ("a.example.com", "/en/1")
    assert (rows[8]["host"], rows[8]["path"]) == ("a.com", "")
    assert (rows[9]["host"], rows[9]["path"]) == ("", "")


def test_unseen_addresses(spark, model):
    # Addresses made up for this test.
    unwanted = ["http://mega-casino.test/en/3", "https://www.buy-pills.test/de/8", "http://adult-films.test/7"]
    wanted = ["https://blog.carpenter.test/en/3", "http://www.observatory.test/de/8", "https://cookbook.test/fr/7.html"]
    rows = judged(spark, model, unwanted + wanted)
    assert [rows[i]["verdict"] for i in range(6)] == ["block"] * 3 + ["allow"] * 3


def test_ordinary_hosts_are_rarely_blocked(spark, model):
    # Hosts made up for this test, of words that the labelled table does not hold.
    words = ("lantern puppet quarry saddle walnut glacier violin harvest cobbler meadow lighthouse thimble orchard falcon "
             "compass blanket sparrow tunnel copper almond windmill parcel ladder marble thunder pepper velvet canyon "
             "otter juniper").split()
    assert not set(words) & set(url_filter.WANTED_WORDS)
    rows = judged(spark, model, [f"https://{word}.test/en/{i}" for i, word in enumerate(words)])
    assert sum(row["verdict"] == "block" for row in rows.values()) <= 1
