"""URL rules against a plain search, and learned rules on URLs that no rule settles."""

from __future__ import annotations

import re

from changeflow.llm.urls import RuleIndex, judge_urls

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def expected(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].lower(), match[2]) if match else ("", "")
    fits = [(len(r), r, v) for v, r in RULES for name, _, folder in [r.partition("/")]
            if (host == name or host.endswith("." + name)) and path.startswith("/" + folder)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_and_learned_verdicts(spark):
    urls = [None, "", "no url", "http://", "https://WWW.Example.com/en/1?q=http://a/b", "http://xexample.com/en/", "http://a.com",
            "http://a.example.com/en/x#/es/", "ftp://b.net/es/1", "http://b.net/fr/?/es/", "http://net/es/", "http://c.org/a\nb"]
    urls += [f"http://s{i % 9}.example.net/es/{i}.php" for i in range(100)] + [f"http://t{i}.com/de/{i}" for i in range(100)]
    urls += ["http://u.org/es/5.php", "http://u.org/de/5"]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {r.page_id: r for r in judge_urls(df, RULES).collect()}
    for i, url in enumerate(urls):
        host, path, rule, verdict = expected(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == verdict or rule is None
    assert [got[len(urls) - k].verdict for k in (2, 1)] == ["block", "allow"]
    assert got[0].verdict == "allow"


def test_nothing_to_learn(spark):
    df = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(df, RULES).collect()] == ["allow"]
    assert judge_urls(df.limit(0), RULES).count() == 0


def test_rules_on_any_folder_and_any_query_name(spark):
    deep = "/".join(f"d{i}" for i in range(40))
    urls = [f"http://a{i}.net/es/{i}/ads/{i}?p={i}&track={i}" for i in range(60)] + [f"http://b{i}.com/x/{i}/{deep}/" for i in range(60)]
    asked = ["http://c.org/1/2/ads/3", "http://c.org/?q=1&r=2&track=3", "http://c.org/d7/", "http://c.org/?q=track#?track=1"]
    df = spark.createDataFrame(list(enumerate(urls + asked)), "page_id long, url string")
    got = [r.verdict for r in judge_urls(df, RULES).orderBy("page_id").collect()[-4:]]
    assert got == ["block", "block", "allow", "allow"]
    assert judge_urls(df, RULES, default="block").where(f"page_id = {len(urls) + 2}").first().verdict == "allow"


def test_the_surest_rule_decides():
    rules = [(["a"], "allow", 0.95, 0.5), (["a", "b"], "block", 1.0, 0.1), (["c"], "allow", 1.0, 0.05)]
    index = RuleIndex(rules, {"a": "a", "b": "b", "b2": "b", "c": "c"})
    for tokens in ("a", "a b", "a b2", "b", "a b c", "b b2", "c x", "x", ""):
        known = {index.names.get(t) for t in tokens.split()}
        fits = [(confidence, support, verdict) for need, verdict, confidence, support in rules if known >= set(need)]
        assert index.judge(tokens.replace(" ", "\n")) == (max(fits)[2] if fits else None)
