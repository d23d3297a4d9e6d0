"""CSV export lines, JSON payloads and event-time text."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from funnelab.functions.timeparse import format_epoch_millis, parse_event_time
from funnelab.sources import export_csv, landed_json

HEADER = "event_uuid,event_name,experiment_uuid,experiment_group,user_uuid,event_ts"
UTC = dt.timezone.utc

# Made-up export lines covering the malformations the loader must handle.
LINES = [
    ("f1.csv", 1, HEADER + "\r"),
    ("f1.csv", 2, 'e1,homepage_viewed,x1,"A",u1,2024-01-01 00:00:01.000001'),
    ("f1.csv", 3, "e2, product_viewed ,x1,A,u1,2024-01-01T00:00:30Z\r"),
    ("f1.csv", 4, ""),
    ("f1.csv", 5, "\r"),
    ("f1.csv", 6, "e3,order_placed,x1,B,,05/01/2024 10:00"),
    ("f1.csv", 7, 'e4,product_viewed,x1,B,u2,2024-01-01T00:00:30Z,"note, with comma"'),
    ("f1.csv", 8, "e5,product_viewed,x1,B,u2"),
    ("f1.csv", 9, 'e6,"product_viewed,x1,B,u2,2024-01-01T00:00:30Z'),
    ("f1.csv", 10, "e7,product_viewed,x1,B,u2,2024-01-01T00:00:30Z"),
    ("f1.csv", 11, "e7,product_viewed,x1,B,u2,2024-01-01T00:00:30Z"),
    ("f2.csv", 1, HEADER),
    ("f2.csv", 2, 'e8,"a,b",x2,A,u3,2024-01-01T02:00:00+02:00'),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no int, line string")


def test_scan_keeps_six_field_lines(lines):
    rows = [tuple(r) for r in export_csv.scan_export_lines(lines).collect()]
    assert ("e1", "homepage_viewed", "x1", "A", "u1", "2024-01-01 00:00:01.000001") in rows
    assert ("e2", " product_viewed ", "x1", "A", "u1", "2024-01-01T00:00:30Z") in rows
    assert ("e3", "order_placed", "x1", "B", None, "05/01/2024 10:00") in rows
    assert ("e8", "a,b", "x2", "A", "u3", "2024-01-01T02:00:00+02:00") in rows
    assert rows.count(("e7", "product_viewed", "x1", "B", "u2", "2024-01-01T00:00:30Z")) == 2
    assert len(rows) == 6


def test_quarantine_lists_malformed_lines(lines):
    bad = sorted((r["file_name"], r["line_no"]) for r in export_csv.quarantined_lines(lines).collect())
    assert bad == [("f1.csv", 7), ("f1.csv", 8), ("f1.csv", 9)]


def test_wrong_header_fails(spark):
    df = spark.createDataFrame(
        [("g.csv", 1, "event_name,event_uuid,experiment_uuid,experiment_group,user_uuid,event_ts"),
         ("g.csv", 2, "a,b,c,d,e,f")],
        "file_name string, line_no int, line string",
    )
    with pytest.raises(Exception, match="unexpected CSV header"):
        export_csv.scan_export_lines(df).collect()


def test_events_parse_time(lines):
    ev = {r["event_uuid"]: r["event_ts"] for r in export_csv.events_from_export_lines(lines).collect()}
    assert ev["e1"] == dt.datetime(2024, 1, 1, 0, 0, 1, 1)
    assert ev["e8"] == dt.datetime(2024, 1, 1, 0, 0, 0)
    assert ev["e3"] is None


def test_read_export_lines_from_files(spark, scratch):
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    for name in ("f1.csv", "f2.csv"):
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("\n".join(line for f, _, line in LINES if f == name) + "\n")
    read = export_csv.read_export_lines(spark, folder)
    got = sorted((os.path.basename(r["file_name"]), r["line_no"], r["line"]) for r in read.collect())
    assert got == sorted(LINES)


def test_read_export_lines_numbers_lines_across_splits(spark, scratch):
    folder = os.path.join(scratch, "big")
    os.makedirs(folder)
    # Made-up export: one file of 3,000 lines, read in splits of 2 KB.
    body = [HEADER] + [f"e{i},homepage_viewed,x,A,u{i % 7},2024-01-01 00:00:00" for i in range(2999)]
    with open(os.path.join(folder, "big.csv"), "w") as fh:
        fh.write("\n".join(body) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        read = export_csv.read_export_lines(spark, folder)
        assert read.rdd.getNumPartitions() > 10
        got = sorted((r["line_no"], r["line"]) for r in read.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == list(enumerate(body, start=1))


def test_spark_csv_reader_rejects_reordered_header(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as fh:
        fh.write("event_name,event_uuid,experiment_uuid,experiment_group,user_uuid,event_ts\nb,a,c,d,e,f\n")
    with pytest.raises(Exception):
        export_csv.read_csv_files(spark, path).collect()


PAYLOADS = [
    '{"event_uuid":"e1","event_name":"review_written","experiment_uuid":"x","experiment_group":"A","user_uuid":"u","event_ts":"2024-01-01T00:00:00.123456Z"}',
    '{"user_uuid":"u","event_ts":"2024-01-01T00:00:00Z","experiment_group":null,"event_name":"review_written","event_uuid":"e2","experiment_uuid":"x","client":{"app":"web"}}',
    '{"event_uuid":"e3","event_name":"review_written","experiment_uuid":"x","experiment_group":"B","user_uuid":"u"}',
    '{"event_uuid":"e4","event_name":"review_wri',
    "[1, 2]",
]


def test_json_lines(spark):
    # Made-up payloads: valid, with null and extra keys, missing a key, truncated, not an object.
    df = spark.createDataFrame([(p,) for p in PAYLOADS], "line string")
    rows = {r["event_uuid"]: r for r in landed_json.events_from_json_lines(df).collect()}
    assert set(rows) == {"e1", "e2", "e3"}
    assert rows["e1"]["event_ts"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    assert rows["e2"]["experiment_group"] is None and rows["e3"]["event_ts"] is None
    bad = [r["line"] for r in landed_json.quarantined_json_lines(df).collect()]
    assert bad == PAYLOADS[3:]


def test_parse_event_time(spark):
    cases = [
        ("2024-01-01T02:00:00+02:00", dt.datetime(2024, 1, 1)),
        ("2024-01-01 00:00:00.5", dt.datetime(2024, 1, 1, 0, 0, 0, 500000)),
        ("2024-01-05T10:00:00.1234567Z", None),
        ("2024-01-05", None),
        (" 2024-01-05 10:00:00", None),
        ("05/01/2024 10:00", None),
        ("junk", None),
        ("2024-02-30 00:00:00", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "raw string")
    got = [r["t"] for r in df.select(parse_event_time("raw").alias("t")).collect()]
    assert got == [want for _, want in cases]
    nums = spark.createDataFrame([("1704067200",), ("1704067200000",)], "raw string")
    secs = nums.select(parse_event_time("raw", unit="seconds").alias("t")).first()["t"]
    millis = nums.where("length(raw) = 13").select(parse_event_time("raw", unit="milliseconds").alias("t")).first()["t"]
    assert secs == millis == dt.datetime(2024, 1, 1)


def test_time_zone_independent(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2024-01-01 00:00:00",)], "raw string")
        row = df.select(F.unix_micros(parse_event_time("raw")).alias("us"), format_epoch_millis(F.lit(1704067259999)).alias("s")).first()
        assert row["us"] == 1704067200 * 1_000_000
        assert row["s"] == "2024-01-01 00:00:59"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_json_object_check_allows_trailing_whitespace(spark):
    from funnelab.functions.payload import is_json_object

    df = spark.createDataFrame([('{"a":1}\t\n',), ('{"a":1} x',), ('{"a":1}',)], "t string")
    assert [r[0] for r in df.select(is_json_object(F.col("t"))).collect()] == [True, False, True]
