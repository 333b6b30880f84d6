"""Physical plans: what runs where, checked on the sf0.01 tables."""

import pytest

from tessera.plans import  mobility, people, weblogs


def plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hosts_are_parsed_once_per_url(spark, sf001):
    final = plan(weblogs.top_urls_per_host(spark, sf001)).split("== Initial Plan ==")[0]
    assert "regexp_extract" not in final[final.rindex("HashAggregate") :]


def test_top_locations_joins_after_aggregating(spark, sf001):
    df = mobility.top_locations_of(mobility.station_events(spark, sf001), mobility.read_table(spark, sf001, "stations"))
    p = plan(df)
    assert "WindowGroupLimit" in p and "NestedLoop" not in p and "CartesianProduct" not in p


def test_scan_reads_only_needed_columns(spark, sf001):
    df = mobility.dwell_time(spark, sf001)
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<phone:string,time:bigint,station:string,flag:string>" in scan
    hosts = weblogs.top_urls_for_hosts_of(weblogs.read_lines(spark, sf001, "click_log"), ["a.test"])
    p = plan(hosts)
    final = p.split("== Initial Plan ==")[0]
    assert final.index("a.test") > final.index("HashAggregate")
