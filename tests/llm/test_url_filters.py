from flowsentry.llm.url_filters import ALLOW, BLOCK, Rule, judge_urls, page_links

# Hosts and rules made up for the test.
RULES = [Rule(BLOCK, "bad.test", "/"), Rule(ALLOW, "bad.test", "/fine/"), Rule(ALLOW, "good.test", "/"),
         Rule(BLOCK, "test", "/ads/")]
PAGES = [(1, "http://bad.test/x"), (2, "http://WWW.Bad.test/fine/x?q#y"), (3, "https://mirror.test/1#top"),
         (4, "https://mirror.test/2"), (5, "https://mirror.test/3"), (6, "https://other.test"), (7, None), (8, "no address"),
         (9, "https://notbad.test/"), (10, "https://mirror.test/ads/"), (11, "https://mirror.test/4"),
         (12, "https://mirror.test/5"), (12, "https://mirror.test/5")]
LINKS = [("https://mirror.test/1", "https://mirror.test/2#part", "redirect"),
         ("https://mirror.test/2", "http://bad.test/gone", "canonical"),  # the target is no page
         ("http://bad.test/x", "https://mirror.test/3", "redirect"), ("https://mirror.test/3", "https://good.test/", "redirect"),
         ("https://mirror.test/4", None, "redirect"), (None, None, "redirect"), ("no address", "http://bad.test/x", "redirect"),
         ("https://mirror.test/5", "https://mirror.test/5", "redirect")]


def test_rules_and_groups_decide(spark):
    pages = spark.createDataFrame([(k, u, "h", 1) for k, u in PAGES], "page_id long, url string, host string, node int")
    links = spark.createDataFrame(LINKS, "source string, target string, kind string")
    got = judge_urls(pages, links, RULES)
    assert got.columns == ["page_id", "host", "path", "rule", "verdict", "group_verdict"]
    rows = sorted(got.collect(), key=lambda r: r.page_id)
    assert [(r.page_id, r.rule, r.verdict) for r in rows] == [
        (1, "bad.test/", BLOCK), (2, "bad.test/fine/", ALLOW),
        (3, None, BLOCK), (4, None, BLOCK),  # both lead to a blocked address, in one and two steps
        (5, None, ALLOW),  # connected with a blocked and an allowed address
        (6, None, ALLOW), (7, None, ALLOW), (8, None, ALLOW), (9, None, ALLOW), (10, "test/ads/", BLOCK),
        (11, None, ALLOW), (12, None, ALLOW), (12, None, ALLOW)]
    assert [(r.host, r.path) for r in rows[:2] + rows[5:8]] == [
        ("bad.test", "/x"), ("www.bad.test", "/fine/x"), ("other.test", ""), ("", ""), ("", "")]


def test_empty_tables(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string")
    links = spark.createDataFrame(LINKS, "source string, target string, kind string")
    assert judge_urls(pages.limit(0), links, RULES).count() == 0
    assert {r.verdict for r in judge_urls(pages, links.limit(0), []).collect()} == {ALLOW}


def test_links_that_pages_state(spark):
    html = ["<LINK href='/main' rel=canonical>", '<link rel="canonical" href="https://b.test/x">', None, "<p>rel=canonical",
            '<meta http-equiv="refresh" content="0; url=next.html">', '<link rel="canonical" href="//c.test/y">']
    pages = spark.createDataFrame([(f"http://a.test/dir/{i}?q=a/b", h, "s", "t") for i, h in enumerate(html)],
                                  "url string, html string, source string, target string")
    assert sorted(map(tuple, page_links(pages).collect())) == [
        ("http://a.test/dir/0?q=a/b", "http://a.test/main", "canonical"),
        ("http://a.test/dir/1?q=a/b", "https://b.test/x", "canonical"),
        ("http://a.test/dir/4?q=a/b", "http://a.test/dir/next.html", "redirect"),
        ("http://a.test/dir/5?q=a/b", "http://c.test/y", "canonical")]
