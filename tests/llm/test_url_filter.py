import re

from pyspark.sql import functions as F

from saleslake.llm.url_filter import RULES, blocked_bloom, judge_urls, possibly_listed


def plain_verdict(url, rules, unlisted="allow"):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [(len(h + p), h + p, v) for h, p, v in rules if match and path.startswith(p)
               and (host == h or host.endswith("." + h))]
    _, rule, verdict = max(fitting, default=(0, None, unlisted))
    return host, path, rule, verdict


URLS = [None, "", "no scheme", "http://", "http://com", "http://com/", "https://A.Example.COM/en/x?y#z",
        "http://www.example.com/en/", "http://notexample.com/en/", "http://a.net/es/1", "http://a.net/esx",
        "http://a.net/fr/?q=http://b.com/", "x://y.org#/en/", "http://a.com:80/en/", "http://www.example.com/en",
        "http://a.b.example.com/en/" + "p" * 3000, "http://é.com/ü", "http://a.net/es/1"]


def test_verdicts_of_odd_urls(spark):
    rows = [(i % 15, u, "clash") for i, u in enumerate(URLS)] + [(None, "http://a.net/fr/", "clash")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, rule string")
    found = sorted((tuple(r) for r in judge_urls(pages).collect()), key=str)
    assert found == sorted(((i, *plain_verdict(u, RULES)) for i, u, _ in rows), key=str)
    assert judge_urls(pages.limit(0)).count() == 0


def test_long_lists_and_no_list(spark):
    rules = [(f"h{i}.org", f"/{'p' * (i % 7)}", "block") for i in range(3000)]
    rows = [(i, f"http://w.h{i}.org/{'p' * (i % 5)}") for i in range(0, 6000, 7)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    assert {tuple(r) for r in judge_urls(pages, listed).collect()} == {(i, *plain_verdict(u, rules)) for i, u in rows}
    assert {r.verdict for r in judge_urls(pages, listed.limit(0)).collect()} == {"allow"}


def test_filter_passes_all_members_and_few_others(spark):
    members = spark.range(20_000).select(F.xxhash64("id").alias("hash"))
    others = spark.range(100_000, 150_000).select(F.xxhash64("id").alias("hash"))
    test = possibly_listed(spark, blocked_bloom(members))
    passed = [df.groupBy(F.spark_partition_id()).agg(F.collect_list("hash").alias("h")).select(
        F.explode(test("h")).alias("p")).where("p").count() for df in (members, others)]
    assert passed[0] == 20_000 and passed[1] < 500


def test_given_tables(spark, sf001):
    from saleslake.llm.queries import url_verdicts
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    found = {r.page_id: tuple(r)[1:] for r in url_verdicts(spark, sf001).collect()}
    assert found == {i: plain_verdict(u, RULES) for i, u in urls.items()}
