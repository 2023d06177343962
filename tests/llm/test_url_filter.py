"""URL parts, rules, and the models' verdict on sites without a rule."""

from rentscope.llm.url_filter import Rule, judge_urls

RULES = [Rule("allow", "org", "/"), Rule("block", "a.org", "/x/"), Rule("block", "com", "/spam/")]


def test_parts_and_rules(spark):
    urls = ["HTTP://www.A.org/x/1?q=/y#z", "http://a.org/y", "http://ba.org/x/", "http://a.org", "no scheme", None, "x://b.com/spam/é?", "//c.com/spam/"]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(8)] == [
        ("www.a.org", "/x/1", "a.org/x/"),
        ("a.org", "/y", "org/"),
        ("ba.org", "/x/", "org/"),
        ("a.org", "", None),
        ("", "", None),
        ("", "", None),
        ("b.com", "/spam/é", "com/spam/"),
        ("", "", None),
    ]
    assert [found[i].verdict for i in (0, 1, 2, 6)] == ["block", "allow", "allow", "block"]
    assert all(r.verdict in ("allow", "block") for r in found.values())


def test_models_judge_other_sites(spark):
    urls = [f"http://s{i}.org/news/{i}" for i in range(300)] + [f"http://s{i}.com/spam/{i}" for i in range(300)] + ["http://t.net/spam/7", "http://t.net/news/7"]
    found = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).collect()}
    assert (found[600], found[601]) == ("block", "allow")


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
