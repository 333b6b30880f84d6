import re

import pytest
from pyspark.sql import functions as F

from tessera.plans import mobility
from tessera.operators.dwell import dwell_totals, hourly_load, paired_stays, split_station_events, station_moves, station_stays, with_next
from tessera.session import materialize
from tests.oracle import assert_same

ORACLES = [
    ("dwell_time", mobility.dwell_time, mobility.DWELL_TIME_SQL),
    ("rank_stations", mobility.rank_stations, mobility.RANK_STATIONS_SQL),
    ("top_stations", mobility.top_stations, mobility.TOP_STATIONS_SQL),
    ("phone_stays", mobility.phone_stays, mobility.PHONE_STAYS_SQL),
    ("station_hourly_load", mobility.station_hourly_load, mobility.STATION_HOURLY_LOAD_SQL),
    ("station_flows", mobility.station_flows, mobility.STATION_FLOWS_SQL),
    ("commuter_flows", mobility.commuter_flows, mobility.COMMUTER_FLOWS_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same(job(spark, data_dir), sql, data_dir) > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_top_locations_sql_and_text(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    out = f"{scratch}/top"
    df = mobility.top_locations(spark, data_dir, out_dir=out)
    n = assert_same(df, mobility.TOP_LOCATIONS_SQL, data_dir)
    lines = spark.read.text(out)
    assert lines.count() == n
    assert lines.where(~F.col("value").rlike(r"^\(.*\)$")).count() == 0
    with pytest.raises(Exception):
        mobility.top_locations(spark, data_dir, out_dir=out)


def _log(spark, rows):
    return spark.createDataFrame(rows, "phone string, time bigint, station string, flag string")


def test_dwell_values(spark):
    # Stays made up for the test, each an enter and a leave: a second visit, an
    # hour's change and a stay of one second.
    stays = [("p", "N", "060000", "061530"), ("p", "N", "120000", "130000"), ("p", "S", "235958", "235959"), ("q", "S", "095950", "100010")]
    rows = [(phone, int("20160305" + t), station, flag) for phone, station, a, b in stays for t, flag in ((a, "1"), (b, "0"))]
    events, rejected = split_station_events(_log(spark, rows))
    assert rejected.count() == 0
    got = {(r.phone, r.station): (r.dwell_packed, r.dwell_seconds) for r in dwell_totals(events, packed=True).collect()}
    assert got == {("p", "N"): (1530 + 10000, 930 + 3600), ("p", "S"): (1, 1), ("q", "S"): (4060, 20)}


def test_unpaired_and_null_rows(spark):
    rows = [
        ("p", 20160301080000, "S", "1"),
        ("p", 20160301090000, "S", "enter"),  # not exactly "1": a leave
        ("p", None, "S", "1"),
        (None, 20160301090000, "S", "1"),
        ("p", 20160301100000, None, "0"),
        ("p", 20160301100000, "T", None),
    ]
    events, rejected = split_station_events(_log(spark, rows))
    assert rejected.count() == 3
    got = {(r.station): r for r in dwell_totals(events).collect()}
    assert got["S"].dwell_seconds == 3600 and got["S"].balanced
    assert got["T"].leaves == 1 and not got["T"].balanced


def test_stays_cross_bucket_boundaries(spark):
    rows = [
        ("p", 20160301085900, "S", "1"),
        ("p", 20160301090100, "S", "0"),
        ("p", 20160301100000, "S", "1"),
        ("p", 20160301100000, "S", "1"),  # exact repeat, kept once
        ("p", 20160301120000, "T", "0"),  # wrong station, no stay
        ("p", 20160301130000, "T", "1"),
        ("p", 20160301130000, "T", "0"),  # same time: the leave sorts first
    ]
    events, _ = split_station_events(_log(spark, rows))
    for bucket in (60, 3600, 86400):
        got = sorted((r.station, r.seconds) for r in paired_stays(events, bucket).collect())
        assert got == [("S", 120)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_station_visitor_estimates(spark, request, which):
    from tests.oracle import duck

    data_dir = request.getfixturevalue(which)
    got = {r.station: r.phones for r in mobility.approx_station_visitors(spark, data_dir).collect()}
    exact = dict(
        duck(data_dir)
        .execute("SELECT station, count(DISTINCT phone) FROM bs_log WHERE phone IS NOT NULL AND station IS NOT NULL GROUP BY 1")
        .fetchall()
    )
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert got[s] == n if n <= 100 else abs(got[s] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dwell_quantiles_are_near_rank(spark, request, which):
    import math

    from tests.oracle import duck

    data_dir = request.getfixturevalue(which)
    got = {r.station: r for r in mobility.approx_dwell_quantiles(spark, data_dir).collect()}
    lists = {}
    for station, dwell in duck(data_dir).execute("WITH " + mobility.STATION_EVENTS_SQL + " SELECT station, dwell FROM dw").fetchall():
        lists.setdefault(station, []).append(dwell)
    assert set(got) == set(lists)
    for station, values in lists.items():
        values.sort()
        n = len(values)
        r = got[station]
        assert r.phones == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_hourly_load_counts_every_second(spark):
    """Against a count of who is present in each second, with stays over several hours and changes within one second."""
    import random

    r = random.Random(4)
    rows, presence = [], {}
    for phone in range(40):  # made-up stays, most of them at one busy station
        t = r.randrange(3000)
        while t < 12_000:
            length, station = r.choice([1, 5, 600, 4000]), r.choice("AAAB")
            for at, flag in ((t, "1"), (t + length, "0")):
                rows.append((f"p{phone}", 20160305000000 + at // 3600 * 10000 + at // 60 % 60 * 100 + at % 60, station, flag))
            for second in range(t, t + length):
                presence.setdefault((station, second), set()).add(phone)
            t += length + r.choice([1, 1800])
    want = {}
    for (station, second), phones in presence.items():
        hour = want.setdefault((station, second // 3600), [set(), 0, 0])
        hour[0] |= phones
        hour[1] += len(phones)
        hour[2] = max(hour[2], len(phones))
    events, _ = split_station_events(_log(spark, rows))
    first = 16865 * 24  # hours from 1970 to 5 March 2016
    got = {(x.station, x.hour - first): (x.phones, x.phone_seconds, x.peak) for x in hourly_load(station_stays(events)).collect()}
    assert got == {k: (len(p), seconds, peak) for k, (p, seconds, peak) in want.items()}


@pytest.mark.parametrize("span", [1, 10, 10**6])
def test_next_row_skips_repeats(spark, span):
    """Repeated rows at the start, at the end and alone in a window."""
    rows = [("p", 1, "a"), ("p", 2, "a"), ("p", 2, "b"), ("p", 9, "a"), ("p", 50, "a"), ("p", 95, "b"), ("q", 3, "a")]
    df = spark.createDataFrame(rows * 3 + rows[:2], "phone string, at int, station string")
    got = [(r.phone, r.at, r.station, r.next.at, r.next.station) for r in with_next(df, "phone", ["at", "station"], span).collect()]
    want = [(*a, *(b[1:] if a[0] == b[0] else (None, None))) for a, b in zip(rows, [*rows[1:], ("", 0, "")])]
    assert sorted(got, key=lambda r: r[:3]) == want


def test_events_and_stays_are_shuffled_once(spark, sf001):
    """Events go by phone and hour, then the first and last ones of the hours by phone; stays go by station and hour."""
    stays = station_stays(mobility.station_events(spark, sf001))
    keys = {}
    for name, df in (("stays", stays), ("load", hourly_load(materialize(stays, spark, "stays")))):
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        keys[name] = re.findall(r"[+:]- Exchange hashpartitioning\((\w+)#\d+(?:, (\w+)#\d+L?)?, \d+\)", final)
        assert len(re.findall(r"[+:]- (?:Broadcast)?Exchange", final)) == len(keys[name])
    assert keys == {"stays": [("phone", "_span"), ("phone", "")], "load": [("station", "hour")]}


def test_moves_over_gaps_and_unpaired_events(spark):
    at = lambda day, time: int(f"201603{day:02}{time:06}")
    rows = [
        ("p", at(1, 80000), "A", "1"), ("p", at(1, 81000), "A", "0"),
        ("p", at(1, 90000), "C", "1"), ("p", at(2, 90000), "D", "0"),  # neither is a stay
        ("p", at(9, 80000), "B", "1"), ("p", at(9, 80500), "B", "0"),  # over a week later
        ("p", at(9, 80500), "B", "1"), ("p", at(9, 80600), "B", "0"),  # the same station again: no move
        ("p", at(9, 80600), "A", "1"), ("p", at(9, 80700), "A", "0"),
        ("q", at(9, 80700), "A", "1"), ("q", at(9, 80800), "A", "0"),
    ]
    events, _ = split_station_events(_log(spark, rows))
    for span in (60, 3600, 10**7):
        moves = station_moves(station_stays(events, span), span).collect()
        assert {(m.phone, m.from_station, m.to_station, m.seconds) for m in moves} == {("p", "A", "B", 8 * 86400 - 600), ("p", "B", "A", 0)}
