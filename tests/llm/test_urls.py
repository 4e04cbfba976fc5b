"""URL verdicts against trying every rule on every URL."""

from __future__ import annotations

import random
import re

from churnstar.llm import urls


def expected(url, rules):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules
            if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_verdicts_match_all_rules(spark):
    rng = random.Random(3)
    hosts = ["com", "example.com", "www.example.com", "a.b.example.com", "net", "my-example.com", "example.net", "x.net"]
    paths = ["", "/", "/en", "/en/", "/en/a", "/fr/"]
    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h, p in
                  [(rng.choice(hosts), rng.choice(paths)) for _ in range(20)]}.values())
    found = [None, "", "no scheme", "http://", "://x.net", "HTTP://WWW.Example.COM/en/?a=/fr/", "http://org/en/", "a://b.com://c"]
    found += [f"http://{rng.choice(['', 'www.', 'q.', 'my-'])}{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', 'x', '?y', '#/en/'])}"
              for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(found)), "page_id long, url string").selectExpr("*", "1 AS host")
    for some in (rules, rules[:1], []):
        table = spark.createDataFrame(some, "host string, path string, verdict string")
        out = urls.judge_urls(df, table).collect()
        assert len(out) == len(found)
        for r in out:
            assert tuple(r)[1:] == expected(found[r["row"]["page_id"]], some), found[r["row"]["page_id"]]


def test_only_spark_functions_and_no_empty_table_failure(spark):
    df = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame([("com", "/", "block"), ("com", "/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    out = urls.judge_urls(df, rules)
    assert [r["verdict"] for r in out.collect()] == ["block"]
    assert not re.search("Python|Pandas|Arrow", out._jdf.queryExecution().toString())
    assert urls.judge_urls(df.limit(0), rules).count() == 0
