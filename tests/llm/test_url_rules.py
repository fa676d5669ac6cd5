"""URL rules against plain scans; the URLs are invented."""

import random
from collections import Counter
from itertools import combinations

from tickbars.llm import jobs, url_rules

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "a.b.example.org/")]


def test_longest_listed_rule_wins():
    listed = url_rules.UrlList(RULES)
    cases = {
        "http://WWW.Example.ORG/es/5": "example.org/es/", "https://example.org/en/17?x#y": "example.org/en/1", "x://example.org/en/2": "org/",
        "http://notexample.org/es/": "org/", "http://borg/": None, "http://org/": "org/", "http://example.org": None, "example.org/es/": None,
        "http://x.a.b.example.org/es/1": "a.b.example.org/", "http://example.org?/es/": None, "": None, None: None, "a://b://example.org/": None,
    }
    for url, want in cases.items():
        assert listed(*url_rules.split_url(url))[0] == want, url
    assert url_rules.split_url("http://É.COM/A?b") == ("É.com", "/A")
    assert url_rules.UrlList([])("a.org", "/") == (None, None)


def test_mined_rules_equal_brute_force(spark):
    draw = random.Random(3)
    urls = [f"http://{draw.choice('ab')}.{draw.choice('xyz')}.{draw.choice(['com', 'net'])}/{draw.choice(['de', 'en'])}/{draw.randint(1, 99)}" for _ in range(300)]
    rows = [(u, "block" if ".x." in u or ".net/de" in u else "allow") for u in urls] + [(urls[0], None)]
    got = url_rules.mine_rules(spark.createDataFrame(rows, "url string, verdict string"), 0.02, 0.8)
    seen = Counter()
    for url, verdict in rows[:-1]:
        parts = url_rules.url_parts(*url_rules.split_url(url))
        for n in range(1, len(parts) + 1):
            for some in combinations(parts, n):
                seen[frozenset(some), verdict] += 1
                seen[frozenset(some)] += 1
    sure = {key: seen[key] / seen[key[0]] for key in seen if isinstance(key, tuple) and seen[key] >= 6 and seen[key] >= 0.8 * seen[key[0]]}
    want = {(parts, v): c for (parts, v), c in sure.items() if not any(smaller < parts and v == w and d >= c for (smaller, w), d in sure.items())}
    assert {(r.parts, r.verdict): r.confidence for r in got} == want
    index = url_rules.RuleIndex(got)
    for url in urls:
        parts = set(url_rules.url_parts(*url_rules.split_url(url)))
        fits = sorted((r for r in got if r.parts <= parts), key=url_rules.MinedRule.rank)
        assert index(parts) == (fits[0].verdict if fits else None)


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (None, "http://a.org/b"), (3, "http://q.net/"), (3, "http://q.net/"), (4, "http://" + "a." * 50_000 + "org/" + "x/" * 50_000)]
    pages = spark.createDataFrame([(*r, "h", "p") for r in rows], "page_id long, url string, host string, path string")
    assert url_rules.mine_rules(url_rules.listed_verdicts(pages.limit(0), RULES)) == []
    mined = url_rules.mine_rules(url_rules.listed_verdicts(pages, RULES))
    got = [(r.page_id, r.rule, r.verdict) for r in url_rules.judge_urls(pages, RULES, mined, "block").collect()]
    assert sorted(got, key=str) == sorted(
        [(1, None, "block"), (2, None, "block"), (None, "org/", "allow"), (3, None, "block"), (3, None, "block"), (4, "org/", "allow")], key=str
    )
    assert url_rules.judge_urls(pages.limit(0), RULES, mined).count() == 0


def test_verdicts_carry_over_to_unlisted_hosts(spark, data_root):
    rows = jobs.page_verdicts(spark, f"{data_root}/sf0.01").toPandas()
    rest = rows[rows["rule"].isna()]
    assert len(rows) == 250 and set(rest["verdict"]) == {"allow", "block"}
    assert (rest[rest["path"].str.startswith("/es/")]["verdict"] == "block").all()
