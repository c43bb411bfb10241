from pyspark.sql import functions as F

from tessera.llm import url_filter

URLS = {
    "https://www.Example.com/en/1?x=/fr/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "ftp://x.net/fr/a#b": ("x.net", "/fr/a", "net/fr/", "block"),
    "http://x.com": ("x.com", "", None, None),
    "http://x.com?u=http://y.net/es/": ("x.com", "", None, None),
    "x.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def test_longest_rule_decides_and_models_the_rest(spark):
    pages = spark.createDataFrame([(u, "clash") for u in [*URLS, None]], "url string, rule string")
    for r in url_filter.judge_urls(pages).collect():
        host, path, rule, verdict = URLS[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_models_tell_unseen_urls_apart(spark):
    """Learn from rules for two hosts, then judge hosts without a rule that look alike."""
    rules = [url_filter.Rule("allow", "library.org"), url_filter.Rule("block", "pills.biz")]
    words = ["history", "science", "music", "maps", "poems", "letters"]
    rows = [f"http://{w}.library.org/books/{w}-{i}" for w in words for i in range(8)] + [f"http://{w[::-1]}.pills.biz/cheap-casino-{w[::-1]}?q={i}" for w in words for i in range(8)]
    new = [f"http://nature.info/books/{w}" for w in words] + [f"http://win.info/cheap-casino?q={w[::-1]}" for w in words]
    judged = url_filter.judge_urls(spark.createDataFrame([(u,) for u in rows + new], "url string"), rules).filter(F.col("rule").isNull())
    verdicts = {r.url: r.verdict for r in judged.collect()}
    right = sum(verdicts[u] == ("allow" if "books" in u else "block") for u in new)
    assert right >= 11
