"""Path templates learn from the labels of other hosts; the pages are made up."""

from __future__ import annotations

from pulse.llm import url_templates

RULES = (("block", "com/de/"), ("allow", "com/fr/"), ("allow", "org/"))


def verdicts(spark, urls: list[str]) -> dict[str, str]:
    # The last columns share their names with those the operator uses.
    names = "page_id long, url string, shape string, row string, prior string"
    pages = spark.createDataFrame([(i, url, "a", "b", "c") for i, url in enumerate(urls)], names)
    rows = url_templates.judge_urls(pages, rules=RULES).collect()
    assert len(rows) == len(urls) and {(r.shape, r.row, r.prior) for r in rows} <= {("a", "b", "c")}
    return {r.url: r.verdict for r in rows}


def test_paths_are_judged_like_those_of_labelled_hosts(spark):
    urls = [f"http://h{h}.com/{part}/a{i}/{i}" for h in range(4) for part in ("de", "fr") for i in range(30)]
    urls += [f"http://h{h}.org/de/{i}" for h in range(9) for i in range(30)]
    new = [f"http://new.net/{part}/b/{i}" for part in ("de", "fr") for i in range(5)]
    got = verdicts(spark, urls + new)
    assert {url: got[url] for url in new} == {url: "block" if "/de/" in url else "allow" for url in new}


def test_deep_paths_are_told_apart(spark):
    start = "a/b/c/d/e/f"
    rules_url = [f"http://x.com/{'de' if i % 2 else 'fr'}/{start}/{i}" for i in range(40)]
    deep = (("block", f"com/{start}/x/"), ("allow", f"com/{start}/y/"))
    urls = [f"http://h.com/{start}/{'x' if i % 2 else 'y'}/{i}" for i in range(80)]
    new = [f"http://new.net/{start}/x/1", f"http://new.net/{start}/y/1"]
    pages = spark.createDataFrame(list(enumerate(urls + new + rules_url)), "page_id long, url string")
    got = {r.url: r.verdict for r in url_templates.judge_urls(pages, rules=deep).collect()}
    assert [got[url] for url in new] == ["block", "allow"]


def test_without_labels_every_page_is_allowed(spark):
    assert set(verdicts(spark, ["http://a.net/x/1", "http://a.net/", "no url"]).values()) == {"allow"}
