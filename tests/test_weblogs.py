import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import weblogs
from tests.oracle import assert_same, duck

ORACLES = [
    ("click_log_parse", weblogs.click_log_parse, weblogs.CLICK_LOG_PARSE_SQL),
    ("url_hits", weblogs.url_hits, weblogs.URL_HITS_SQL),
    ("top_urls_per_host", weblogs.top_urls_per_host, weblogs.TOP_URLS_PER_HOST_SQL),
    ("top_urls_for_hosts", weblogs.top_urls_for_hosts, weblogs.TOP_URLS_FOR_HOSTS_SQL),
    ("distinct_hosts", weblogs.distinct_hosts, weblogs.DISTINCT_HOSTS_SQL),
    ("apply_schema", weblogs.apply_schema, weblogs.APPLY_SCHEMA_SQL),
    ("host_daily_clicks", weblogs.host_daily_clicks, weblogs.HOST_DAILY_CLICKS_SQL),
    ("host_path_terms", weblogs.host_path_terms, weblogs.HOST_PATH_TERMS_SQL),
    ("user_visits", weblogs.user_visits, weblogs.USER_VISITS_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same(job(spark, data_dir), sql, data_dir) > 0


def test_per_host_export_folders(spark, sf001, scratch):
    out = f"{scratch}/hosts"
    top = weblogs.per_host_url_export(spark, sf001, out_dir=out)
    assert_same(top, weblogs.PER_HOST_URL_EXPORT_SQL, sf001)
    back = spark.read.parquet(out)
    per_file = back.select(F.input_file_name().alias("f"), "host").distinct().groupBy("f").count()
    assert per_file.where("count > 1").count() == 0
    weblogs.per_host_url_export(spark, sf001, out_dir=out)
    assert spark.read.parquet(out).count() == top.count()


def test_top_urls_of_odd_urls(spark, scratch):
    urls = ["http://a.test/x", "http://a.test/x", "://a.test", "a.test/x", "http:/a.test", "http:///x", "x://", "", "http://@:80"]
    lines = [f"20240101000000\t{u}" for u in urls] + ["", "http://a.test/x", None]
    spark.createDataFrame([(x,) for x in lines], "value string").write.parquet(f"{scratch}/click_log.parquet")
    got = sorted(tuple(r) for r in weblogs.top_urls_per_host(spark, scratch).collect())
    assert got == [("", "http:///x", 1, 1), ("", "http://@:80", 1, 2), ("", "x://", 1, 3), ("a.test", "://a.test", 1, 2), ("a.test", "http://a.test/x", 2, 1)]


def test_url_host_rules(spark):
    urls = [
        ("http://Ex.Test/a", "Ex.Test"),
        ("https://user:pw@host.test:8080/x?y", "host.test"),
        ("ftp://a@b@c.test:21", "c.test"),
        ("host.test/no-scheme", None),
        ("http://h_1.test?q=1", "h_1.test"),
        ("http://h.test#frag", "h.test"),
        ("http://h.test:/p", "h.test:"),
        ("http://例え.test/パス", "例え.test"),
        ("http:///empty", ""),
    ]
    from tessera.functions.urls import url_host

    df = spark.createDataFrame([(u,) for u, _ in urls], "url string")
    got = [r.h for r in df.select(url_host(F.col("url")).alias("h")).collect()]
    assert got == [h for _, h in urls]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_hitters_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.url: r.hits for r in weblogs.approx_top_urls(spark, data_dir).collect()}
    con = duck(data_dir)
    exact = dict(con.execute(f"WITH {weblogs.CLICK_URLS_SQL} SELECT url, count(*) FROM urls GROUP BY url").fetchall())
    n = sum(exact.values())
    for url, c in exact.items():
        if c >= 0.01 * n:
            assert url in got
    for url, h in got.items():
        assert exact[url] >= 0.005 * n and 0 <= h and abs(h - exact[url]) <= 0.001 * n


def test_heavy_hitters_split_tasks(spark):
    from tessera.operators.sketches import heavy_hitters

    rows = [("hot",)] * 300 + [(f"k{i % 50}",) for i in range(700)] + [(f"rare{i}",) for i in range(1000)]
    df = spark.createDataFrame(rows, "k string").repartition(7)
    got = {r.k: r.hits for r in heavy_hitters(df, "k", 0.01, 0.001).collect()}
    assert abs(got["hot"] - 300) <= 2
    assert all(abs(got[k] - 14) <= 2 for k in got if k.startswith("k"))
    assert not any(k.startswith("rare") for k in got)


def test_heavy_hitters_among_many_keys(spark):
    """Far more keys than counters, in small batches."""
    from tessera.operators.sketches import heavy_hitters

    n = 60_000
    key = F.when(F.col("id") % 50 == 0, "hot").when(F.col("id") % 80 == 1, "warm").otherwise(F.concat(F.lit("k"), "id"))
    df = spark.range(0, n, 1, 3).select(key.alias("k"))
    exact = {r.k: r.n for r in df.groupBy("k").agg(F.count("*").alias("n")).where("n > 1").collect()}
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    try:
        got = {r.k: r.hits for r in heavy_hitters(df, "k", 0.01, 0.005).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert set(got) == set(exact) == {"hot", "warm"}
    assert all(exact[k] - 0.005 * n <= got[k] <= exact[k] for k in got)


def test_words_of_paths(spark, scratch):
    urls = ["http://u@H.net:80/News/news-Été/été?later=1", "http://H.net/NEWS#old/news", "HTTPS://H.net", "H.net/none", "http://a/Ελλάδα/新闻2新闻_x%20y/http://b/z", "http://"]
    lines = [(f"20160301000000\t{u}",) for u in [*urls, urls[0]]] + [("20160301000000",), ("",)]
    spark.createDataFrame(lines, "value string").write.parquet(f"{scratch}/click_log.parquet")
    got = {(r.host, r.word): r.clicks for r in weblogs.host_path_terms(spark, scratch).collect()}
    a = dict.fromkeys([("a", w) for w in ("ελλάδα", "新闻", "x", "y", "http", "b", "z")], 1)
    assert got == {("H.net", "news"): 3, ("H.net", "été"): 2, **a}


def test_visits_of_any_span(spark):
    """Events exactly the gap apart stay together, over several spans and in any order."""
    from tessera.operators.visits import visits

    moments = [("a", t) for t in (0, 10, 20, 30, 41, 41, 51, 300, -5)] + [("b", 5), ("b", 16)]
    df = spark.createDataFrame(moments[::-1], "who string, at long").repartition(4)
    for span in (7, 25, 10_000):
        got = {(r.who, r.start, r.end, r.n) for r in visits(df, "who", "at", 10, {"n": F.lit(1)}, span).collect()}
        assert got == {("a", -5, 30, 5), ("a", 41, 51, 3), ("a", 300, 300, 1), ("b", 5, 5, 1), ("b", 16, 16, 1)}


def test_host_folders_are_written_by_several_tasks(spark, scratch):
    import glob

    from tessera.plans.weblogs import export_per_host

    top = spark.createDataFrame([(f"h{i}.example", f"http://h{i}.example/", 1, 1) for i in range(60)], "host string, url string, hits long, rank int")
    export_per_host(top, f"{scratch}/hosts")
    files = glob.glob(f"{scratch}/hosts/host=*/part-*.parquet")
    assert len(files) == 60
    assert len({os.path.basename(f).split("-")[1] for f in files}) > 1
