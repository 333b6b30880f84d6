import json
import os

import pytest
from pyspark.sql import functions as F
from tessera.plans import cells, people
from tessera.sinks.cell_store import FileCellStore, write_partitions
from tessera.sources.json_records import SCANNED_PERSON_SCHEMA, json_records, json_scan
from tests.oracle import assert_same

ORACLES = [
    ("people_typed_scan", people.people_typed_scan, people.PEOPLE_TYPED_SCAN_SQL),
    ("nested_ingest", people.nested_ingest, people.NESTED_INGEST_SQL),
    ("people_by_age", people.people_by_age, people.PEOPLE_BY_AGE_SQL),
    ("teen_names", people.teen_names, people.TEEN_NAMES_SQL),
    ("people_as_maps", people.people_as_maps, people.PEOPLE_AS_MAPS_SQL),
    ("people_age_next_year", people.people_age_next_year, people.PEOPLE_AGE_NEXT_YEAR_SQL),
    ("people_older_than", people.people_older_than, people.PEOPLE_OLDER_THAN_SQL),
    ("cells_upsert", cells.cells_upsert, cells.CELLS_UPSERT_SQL),
    ("cells_bulk_export", cells.cells_bulk_export, cells.CELLS_BULK_EXPORT_SQL),
    ("cells_store_writer", cells.cells_store_writer, cells.CELLS_STORE_WRITER_SQL),
    ("cells_sync", cells.cells_sync, cells.CELLS_SYNC_SQL),
    ("client_cells_bulk_load", cells.client_cells_bulk_load, cells.CLIENT_CELLS_BULK_LOAD_SQL),
    ("member_history", cells.member_history, cells.MEMBER_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same(job(spark, data_dir), sql, data_dir) > 0


def test_json_scan_rejects(spark, scratch):
    # Person lines made up for the test: reordered fields, a quoted age, a truncated line.
    lines = [
        {"id": 1, "name": "Oda"},
        {"name": "Bren", "age": 44, "id": 2, "favorite_numbers": [8, 5]},
        {"id": 3, "name": " Tamsin ", "age": "61", "address": {"city": "X", "zip": "9"}},
    ]
    text = [json.dumps(x) for x in lines] + ['{"id": 4, "name": "Trunc']
    path = f"{scratch}/people"
    spark.createDataFrame([(t,) for t in text], "value string").coalesce(1).write.text(path)
    records, rejected = json_scan(spark, path, SCANNED_PERSON_SCHEMA)
    got = {r.id: r for r in records.collect()}
    assert set(got) == {1, 2, 3} and rejected.count() == 1
    assert got[1].age is None and got[2].age == "44" and got[3].age == "61"
    assert got[3].name == " Tamsin " and got[3].address.city == "X" and got[2].favorite_numbers == [8, 5]
    assert records.columns == ["address", "age", "favorite_color", "favorite_numbers", "id", "name", "note"]


def test_age_rules(spark):
    from tessera.sources.json_records import PERSON_JSON_SCHEMA, json_records

    lines = [
        '{"id":1,"age":7}', '{"id":2,"age":"07"}', '{"id":3,"age":"7 "}', '{"id":4,"age":null}',
        '{"id":5,"age":7.5}', '{"id":6}', '{"id":7,"age":-3}', '{"id":8,"age":"-3"}',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    recs, bad = json_records(df, PERSON_JSON_SCHEMA, integers=("age",))
    got = {r.id: r.age for r in recs.select("id", F.col("age").try_cast("int").alias("age")).collect()}
    assert got == {1: 7, 2: 7, 3: None, 4: None, 5: None, 6: None, 7: -3, 8: None} and bad.count() == 0


def test_only_objects_are_records(spark, scratch):
    """Fields of another type become NULL in every job; arrays and text are rejected."""
    from tessera.plans import people

    # Lines made up for the test.
    good = ['{"id":3,"name":"c","age":15,"favorite_numbers":[1.5]}', '{"id":6,"age":15,"address":"str"}', '{"id":7,"name":"d","age":-3}']
    bad = ['[{"id":8},{"id":9}]', '"text"', "7", '{"id":10', ""]
    spark.createDataFrame([(x,) for x in good + bad], "value string").write.parquet(f"{scratch}/people_json.parquet")
    records, rejected = people.person_records(spark, scratch)
    got = {r.id: r for r in records.collect()}
    assert set(got) == {3, 6, 7} and got[3].name == "c" and got[6].address is None and got[7].age == -3
    assert sorted(r.value for r in rejected.collect()) == sorted(bad)
    for job in (people.people_typed_scan, people.nested_ingest, people.people_by_age, people.teen_names,
                people.people_as_maps, people.people_age_next_year, people.people_older_than):
        job(spark, scratch).collect()
    assert people.people_typed_scan(spark, scratch).count() == 3
    path = f"{scratch}/lines"
    spark.createDataFrame([(x,) for x in good + bad], "value string").write.text(path)
    records, _ = json_scan(spark, path, SCANNED_PERSON_SCHEMA)
    assert records.count() == 3


def test_only_one_object_a_line(spark):
    """Text after the object is no JSON, also if it would close a list or an object; keys may repeat."""
    good = ['{"id":1}', ' {"id":1} \t', '{"id":7,"id":1}', '{"id":1,"note":"a","note":"] } x"}']
    bad = ['{"id":1} x', '{"id":1}]', '{"id":1}}', '{"id":1}] x', '{"id":1}} x', '{"id":1},{"id":2}', '{"id":1},"b":2', '{"id":1}{"id":2}', '"{"', "{'id':1}", '{"id":NaN}', '{"id":01}']
    df = spark.createDataFrame([(t,) for t in good + bad], "value string")
    records, rejected = json_records(df, SCANNED_PERSON_SCHEMA)
    assert [r.id for r in records.collect()] == [1] * len(good)
    assert [r.value for r in rejected.collect()] == bad


def test_store_writer_batches_and_reruns(spark, sf001, scratch):
    seen = []

    class Recording(FileCellStore):
        def open(self, partition_id, attempt):
            inner = super().open(partition_id, attempt)

            class W:
                def put(self, batch):
                    assert batch.num_rows <= 7
                    inner.put(batch)

                def close(self):
                    inner.close()

            return W()

    store = Recording(f"{scratch}/store")
    puts = cells.puts(spark, sf001)
    n = write_partitions(puts.repartition(3), store.open, batch_size=7)
    assert n == puts.count()
    assert len(os.listdir(f"{scratch}/store")) == 3  # a file for each partition
    first = sorted(store.read(spark).collect())
    write_partitions(puts.repartition(3), store.open, batch_size=7)
    assert sorted(store.read(spark).collect()) == first


def test_two_attempts_of_one_task(spark, scratch):
    """Attempts that write side by side, one of which is killed, keep every put."""
    import pyarrow as pa

    schema = pa.schema([("rowkey", pa.string()), ("family", pa.string()), ("qualifier", pa.string()), ("value", pa.binary()), ("version", pa.int64())])
    batch = lambda keys: pa.RecordBatch.from_pylist([{"rowkey": k, "family": "f", "qualifier": "q", "value": b"v", "version": 1} for k in keys], schema)
    store = FileCellStore(f"{scratch}/store")
    slow, fast, killed = store.open(0, 0), store.open(0, 1), store.open(0, 0)
    killed.put(batch("a"))  # never closed
    slow.put(batch("a"))
    fast.put(batch("ab"))
    fast.close()
    slow.close()
    assert sorted(r.rowkey for r in store.read(spark).collect()) == ["a", "b"]


def test_store_writer_failure_fails_job(spark):
    class Broken:
        def put(self, batch):
            raise IOError("store unavailable")

        def close(self):
            pass

    df = spark.createDataFrame([("1", "f", "q", bytearray(b"v"), 1)], cells.CELL_PUTS_SCHEMA)
    with pytest.raises(Exception):
        write_partitions(df, lambda pid, attempt: Broken())


def test_delimited_scan_error_modes(spark):
    from tessera.sources.delimited import UnreadableLine, delimited_scan

    # Person lines made up for the test: "id name age", one short and one non-numeric.
    lines = spark.createDataFrame([("1 Oda 52",), ("2 Bren 44 extra",), ("3 Tamsin",), ("x Bad 5",), ("4  Doubled 61",)], "value string")
    fields = [(0, "id", "bigint"), (1, "name", "string"), (2, "age", "int")]
    with pytest.raises(UnreadableLine):
        delimited_scan(lines, " ", fields)
    kept = delimited_scan(lines, " ", fields, on_error="null").collect()
    assert len(kept) == 5 and kept[2].age is None and kept[3].id is None
    dropped = sorted(r.id for r in delimited_scan(lines, " ", fields, on_error="drop").collect())
    assert dropped == [1, 2]
    comma = spark.createDataFrame([("Oda, 52",), ("Bren, 44",)], "value string")
    got = delimited_scan(comma, ",", [(0, "name", "string"), (1, "age", "int")]).collect()
    assert [(r.name, r.age) for r in got] == [("Oda", 52), ("Bren", 44)]


def test_client_cells_are_in_address_order(spark, scratch):
    from tessera.sources.logs import client_requests

    addresses = ["9.0.0.1", "127.255.255.255", "128.0.0.0", "63.255.0.0", "64.0.0.0", "200.1.1.1", "1.2.3.04", "1.2.3.4", "10.0.0.1"]
    lines = [f"201603010000000{i:02}|{a}|h" for i, a in enumerate(addresses)]
    bad = ["20160301000000000|256.1.1.1|h", "20160301000000000|1.2.3|h", "20160230000000000|1.2.3.4|h", "20160301000000|1.2.3.4|h", "20160301000000000", ""]
    df = spark.createDataFrame([(v,) for v in lines + bad], "value string")
    df.write.parquet(f"{scratch}/access_log.parquet")
    assert [r.value for r in client_requests(df)[1].collect()] == bad
    out = f"{scratch}/cells"
    rows = cells.client_cells_bulk_load(spark, scratch, out_dir=out).collect()
    assert {tuple(r.rowkey) for r in rows} == {tuple(map(int, a.split("."))) for a in addresses}
    assert all(r.range_id == r.rowkey[0] // 64 for r in rows) and {r.range_id for r in rows} == {0, 1, 2, 3}
    assert {r.qualifier: bytes(r.value) for r in rows if bytes(r.rowkey) == bytes([1, 2, 3, 4])} == {"hits": b"2", "last_seen": b"20160301000000007"}
    for name in os.listdir(out):
        for file in os.listdir(f"{out}/{name}") if name.startswith("range_id") else []:
            if file.endswith(".parquet"):
                keys = [(bytes(r.rowkey), r.qualifier) for r in spark.read.parquet(f"{out}/{name}/{file}").coalesce(1).collect()]
                assert keys == sorted(keys)
