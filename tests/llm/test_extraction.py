from itertools import combinations

import pytest

from ludex.llm import extraction


def texts(spark, pages):
    rows = [(i, url, html, "x", "x") for i, (url, html) in enumerate(pages)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string, host string")
    return {row["page_id"]: row["text"] for row in extraction.main_text(df).collect()}


# Pages made up for this test.
FRAMED = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><a>Home</a></header><nav><ul><li>Menu</li></ul></nav><!-- note --><div class="ad">Buy</div>
<article class="post-ad-free"><h1>Bread &amp; salt</h1><p><b>First<br>line <i>goes</i> on<p>Second&nbsp;&eacute; &lt;b&gt;
  wraps</p><form>Mail <input></form><aside>Aside</aside><ul><li>One</li><li>Two</li></ul>
<div id="comments"><p>Nice!</p></div></article><div class="cookie-notice">Cookies</div><footer>&copy; us</footer>"""


def test_marked_article(spark):
    clean = FRAMED.replace(' class="post-ad-free"', "")
    got = texts(spark, [("http://a.b/1", clean), ("http://a.b/2", None), (None, ""), ("http://a.b/3", "<nav>x<article>y"),
                        ("x", "<article><p>" + "long words " * 50_000)])
    assert got[0] == "Bread & salt\n\nFirst line goes on\n\nSecond é <b> wraps\n\nOne\n\nTwo"
    assert (got[1], got[2], got[3]) == ("", "", "y")
    assert len(got[4]) == 11 * 50_000 - 1


def test_template_lines_go_by_comparing_neighbours(spark):
    def page(*own):
        return "<div>Welcome</div>" + "".join(f"<p>{text}</p>" for text in own) + "<div>All rights reserved</div>"

    pages = [(f"http://h.example/a/{i}", page(f"story {i} " * 9, f"ending {i} " * 9)) for i in range(4)]
    pages += [("http://other.example/1", page("alone"))]
    got = texts(spark, pages)
    joined = [got[i] for i in range(4)]
    assert all(f"story {i}" in text and f"ending {i}" in text and "Welcome" not in text for i, text in enumerate(joined))
    assert got[4] == "Welcome\n\nalone\n\nAll rights reserved"


def test_pages_with_an_article_show_the_template_too(spark):
    def page(i, tag):
        return f"<div>Welcome</div><{tag}><p>{f'story {i} ' * 9}</p></{tag}><div>All rights reserved</div>"

    empty = "<article></article>" + page(3, "div")
    got = texts(spark, [("http://h.example/1", page(1, "article")), ("http://h.example/2", page(2, "div")),
                        ("http://h.example/3", empty), ("http://h.example/4", page(1, "article"))])
    assert got == {i: " ".join([f"story {n}"] * 9) for i, n in enumerate([1, 2, 3, 1])}


@pytest.mark.parametrize("partitions", [1, 4, 60])
def test_any_number_of_partitions_gives_the_same_text(spark, partitions):
    settings = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    pages = [(f"http://h.example/{i:02}", f"<div>Welcome</div><p>{f'story {i} ' * 9}</p><div>Bye</div>") for i in range(40)]
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = texts(spark, pages)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == {i: f"story {i} " * 8 + f"story {i}" for i in range(40)}


def test_pages_of_very_many_lines_are_aligned():
    n = 20_000
    assert len(extraction.shared_lines(["same"] * n, ["same"] * (n - 5))) == n - 5
    assert extraction.shared_lines([str(i) for i in range(n)], [str(i) for i in range(0, n, 2)]) == set(range(0, n, 2))


def test_copies_keep_their_text():
    lines = ["one", "two", "three"]
    assert extraction.without_template(lines, [lines]) == lines
    assert extraction.without_template(["menu", "a long story"], [["menu", "another"], ["menu", "a long story"]]) == [
        "a long story"]


def test_shared_lines_are_a_longest_common_subsequence():
    a, b = list("abcbdabx"), list("bdcabay")
    found = extraction.shared_lines(a, b)
    longest = max(n for n in range(len(a) + 1) for picked in combinations(range(len(a)), n)
                  if _within([a[i] for i in picked], b))
    assert len(found) == longest and _within([a[i] for i in sorted(found)], b)


def _within(part, whole):
    rest = iter(whole)
    return all(x in rest for x in part)
