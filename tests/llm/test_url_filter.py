import pytest
from pyspark.sql import functions as F

from fundrecon.llm.url_filter import filter_cascade, in_cascade, judge_urls

SCHEMA = "page_id long, url string, host string, listed int"

CASES = [
    ("http://a.Example.COM/en/1?x#y", "a.example.com", "/en/1", "example.com/en/", "block"),
    ("http://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://x.www.example.com/en/", "x.www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("http://bad.org/en/1", "bad.org", "/en/1", None, "block"),
    ("http://good.org?u=http://bad.org/", "good.org", "", None, "allow"),
    ("http://bad.com/", "bad.com", "/", "com/", "allow"),
    ("http://bad.com", "bad.com", "", None, "block"),
    ("http://b.net/es/#top", "b.net", "/es/", "net/es/", "block"),
    ("http://b.net/es", "b.net", "/es", None, "allow"),
    ("no url", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("http://É.org/é", "É.org", "/é", None, "allow"),
    ("x\ny://a.org/p\nq", "a.org", "/p\nq", None, "allow"),
]


def test_rules_then_the_list_decide(spark):
    pages = spark.createDataFrame([(i, c[0], "clash", 1) for i, c in enumerate(CASES)] + [(0, CASES[0][0], None, None)], SCHEMA)
    listed = spark.createDataFrame([("bad.org",), ("bad.com",), ("unseen.org",)], "host string")
    rows = sorted(judge_urls(pages, listed).collect(), key=lambda r: r.page_id)
    assert len(rows) == len(CASES) + 1
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == CASES[r.page_id][1:], CASES[r.page_id][0]


@pytest.mark.parametrize("every", [2, 50, 10**9])
def test_the_cascade_is_exact_for_all_its_keys(spark, every):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("key"), (F.col("id") % every == 1).alias("listed"))
    levels = filter_cascade(keys)
    assert keys.filter(in_cascade(levels, F.col("key")) != F.col("listed")).count() == 0


def test_an_empty_table_gives_no_rows(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "host string")).count() == 0
