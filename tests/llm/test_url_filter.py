import re

from pyspark.sql import functions as F

from pricepulse.llm import url_filter

URLS = [
    None, "", "no scheme", "http://", "HTTP://A.Example.ORG/es/1?x=http://b.com/de/", "http://example.org", "http://example.org/en/12#x",
    "http://badexample.org/en/1", "http://x.com/fr/\n2", "https://x.com/de/9?a=1&b=2", "ftp://user@x.com:80/de/", "http://É.com/fr/", "a\nb://x.net?q",
    "http://other.net/en/123", "http://x.com/" + "a/" * 20_000,
]


def parts(url):
    if "://" not in (url or ""):
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]


def rule(url):
    host, path = parts(url)
    fits = [r for r in url_filter.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.prefix), default=None)


def test_rules_come_first(spark):
    rows = [(i, u, "x") for i, u in enumerate(URLS * 2)]
    got = url_filter.judge(spark.createDataFrame(rows, "page_id int, url string, host string")).collect()
    assert len(got) == len(rows)
    for r in got:
        url = rows[r.page_id][1]
        found = rule(url)
        assert (r.host, r.path) == parts(url)
        assert r.rule == (found and found.prefix) and r.verdict in ("allow", "block")
        assert not found or r.verdict == found.verdict


def test_trees_find_lexical_signs(spark):
    """Labels follow the number of digits in the host; the trees must find it on URLs they have not seen."""
    made = spark.range(1_200).select(
        F.concat(F.lit("http://"), F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 8), F.lit(".net/a")).alias("url"), "id"
    )
    rows = made.withColumns({"host": url_filter.host(F.col("url")), "path": url_filter.path(F.col("url"))})
    rows = rows.withColumn("label", (F.regexp_count("host", F.lit("[0-9]")) > 5).cast("int"))
    known = rows.where("id % 4 > 0")
    suffixes = url_filter.suffix_statistics(known)
    model = url_filter.train(known, suffixes)
    tested = model.transform(url_filter._vectors(url_filter.with_features(rows.where("id % 4 = 0"), suffixes)))
    assert tested.where("prediction = label").count() >= 0.95 * tested.count()


def test_nothing_to_learn(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x"), (2, None)], "page_id int, url string")
    assert {r.verdict for r in url_filter.judge(pages).collect()} == {"allow"}
    assert url_filter.judge(pages.where("false")).count() == 0


def test_suffixes_are_counted_over_all_labels(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(url_filter, "train", lambda labelled, suffixes: seen.append((labelled.count(), suffixes.collect())))
    urls = [f"http://a.com/{i}" for i in range(30)] + [f"http://a.net/{i}" for i in range(10)]
    rules = (url_filter.Rule("allow", "com/"), url_filter.Rule("block", "net/"))
    url_filter.judge(spark.createDataFrame(list(enumerate(urls * 2)), "page_id int, url string"), rules, training_rows=1)
    [(rows, suffixes)] = seen
    assert rows == 1 and {r.suffix: (r.suffix_blocked, r.suffix_share) for r in suffixes} == {"com": (1 / 32, 0.75), "net": (11 / 12, 0.25)}
