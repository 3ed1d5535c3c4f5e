"""Page addresses, made up for the tests, judged by rules and by a list."""

import pytest
from pyspark.sql import functions as F

from cohortwise.llm import url_filter
from cohortwise.llm.url_filter import Rule

RULES = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "com", "/de/"), Rule("allow", "good.com", "/de/1")]
PAGES = [
    ("http://Example.ORG/es/1?a=b", "example.org", "/es/1", "example.org/es/", "block"),
    ("https://www.example.org/en#x", "www.example.org", "/en", "org/", "allow"),
    ("http://badexample.org/es/1", "badexample.org", "/es/1", "org/", "allow"),
    ("http://good.com/de/12", "good.com", "/de/12", "good.com/de/1", "allow"),
    ("http://good.com/de/2", "good.com", "/de/2", "com/de/", "block"),
    ("http://org", "org", "", None, "allow"),
    ("http://www.Listed.net/page/?utm_source=x#top", "www.listed.net", "/page/", None, "block"),
    ("https://listed.net/page?id=1", "listed.net", "/page", None, "allow"),
    ("http://other.net/a://b.org/c", "other.net", "/a://b.org/c", None, "allow"),
    ("no address", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def judge(spark, pages, listed, **names):
    listed = spark.createDataFrame([(url,) for url in listed], "url string")
    return url_filter.judge_urls(pages, listed, RULES, **names)


@pytest.mark.parametrize("broadcast_blocks", [0, 1 << 20])
def test_pages_judged_by_longest_rule_and_list(spark, monkeypatch, broadcast_blocks):
    monkeypatch.setattr(url_filter, "BROADCAST_BLOCKS", broadcast_blocks)
    # Columns named like inner ones, and every page twice.
    pages = spark.createDataFrame([(at, page[0], "x", 1) for at, page in enumerate(PAGES)] * 2, "page_id int, url string, host string, block int")
    listed = ["http://listed.net/page", "https://listed.net/page/#again", "http://example.org/en", None, "not an address"]
    found = sorted(tuple(row)[:5] for row in judge(spark, pages, listed).collect())
    assert found == sorted([(at, *page[1:]) for at, page in enumerate(PAGES)] * 2, key=lambda row: row[0])


def test_filter_knows_every_listed_address_and_few_others(spark):
    addresses = spark.range(20_000).select(F.concat(F.lit("host.net/"), "id").alias("address"), (F.col("id") < 10_000).alias("listed"))
    blocks = 10_000 // url_filter.BLOCK_ADDRESSES
    marks = url_filter.bloom_filter(addresses.where("listed"), "address", blocks)
    bits = url_filter._bits("address")
    let_through = addresses.withColumn("block", url_filter._block("address", blocks)).join(marks, "block").where(F.col("mask").bitwiseAND(bits) == bits)
    counts = {row["listed"]: row["count"] for row in let_through.groupBy("listed").count().collect()}
    assert counts[True] == 10_000 and counts.get(False, 0) < 1_000


def test_list_is_exact_whatever_the_filter_lets_through(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BLOCK_ADDRESSES", 10_000)
    pages = spark.range(1000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://site.net/"), "id").alias("url"))
    found = judge(spark, pages, [f"http://site.net/{at}/" for at in range(0, 2000, 4)]).where("verdict = 'block'").collect()
    assert sorted(row["page_id"] for row in found) == list(range(0, 1000, 4))


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert [row["verdict"] for row in judge(spark, pages, []).collect()] == ["allow"]
    assert judge(spark, pages.limit(0), ["http://a.net/"]).count() == 0


def test_no_python_in_the_plan(spark):
    pages = spark.createDataFrame([(1, "http://a.net/", "<p>text</p>")], "page_id long, url string, html string")
    judged = url_filter.judge_urls(pages, url_filter.junk_addresses(pages), RULES)
    assert "Python" not in judged._jdf.queryExecution().toString() and "Arrow" not in judged._jdf.queryExecution().toString()


def test_junk_pages_told_by_their_text(spark):
    pages = [("a", "<p class='$$$$'>plain words &amp; more</p><script>$('#x') || $$$</script>"), ("b", "<p>buy### now*** cheap%%%</p>"), ("c", None), ("d", "")]
    found = url_filter.junk_addresses(spark.createDataFrame(pages, "url string, html string")).collect()
    assert [row["url"] for row in found] == ["b"]
