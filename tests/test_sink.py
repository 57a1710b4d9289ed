"""The NDJSON landing zone: partition layout, reruns, empty batches, text and order."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from offerlake.plans.sink import landing_manifest, read_daily_ndjson, write_daily_ndjson
from offerlake.plans.zone import day_line_numbers

SCHEMA = "source string, day date, run_id long, page_no int, pos int, payload string"
D1, D2 = dt.date(2024, 1, 15), dt.date(2024, 1, 16)


def _root(spark) -> str:
    return f"{spark.sparkContext.getCheckpointDir()}/sink-{uuid.uuid4().hex}"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _read(spark, root):
    return sorted((r.source, r.day, r.line_no, r.line) for r in read_daily_ndjson(spark, root).collect())


def test_rerun_replaces_only_its_day(spark):
    root = _root(spark)
    first = [("f", D1, 1, 0, i, json.dumps({"id": i})) for i in range(3)]
    first += [("f", D2, 2, 0, i, json.dumps({"id": 10 + i})) for i in range(2)]
    write_daily_ndjson(_rows(spark, first), root)
    write_daily_ndjson(_rows(spark, [("f", D1, 3, 0, 0, '{"id":99}')]), root)
    got = _read(spark, root)
    assert [r for r in got if r[1] == D1] == [("f", D1, 1, '{"id":99}')]
    assert [r[3] for r in got if r[1] == D2] == ['{"id":10}', '{"id":11}']


def test_empty_rerun_keeps_earlier_output(spark):
    root = _root(spark)
    write_daily_ndjson(_rows(spark, [("f", D1, 1, 0, 0, '{"id":1}')]), root)
    write_daily_ndjson(_rows(spark, []), root)
    assert _read(spark, root) == [("f", D1, 1, '{"id":1}')]


def test_text_is_utf8_on_one_line(spark):
    root = _root(spark)
    payload = '{"t":"Ing\\u00e9nieur\\nData","e":null}'
    write_daily_ndjson(_rows(spark, [("f", D1, 1, 0, 0, payload), ("f", D1, 1, 0, 1, None)]), root)
    got = _read(spark, root)
    assert got == [("f", D1, 1, '{"t":"Ingénieur\\nData","e":null}'), ("f", D1, 2, "null")]


def test_lines_follow_page_and_position(spark):
    root = _root(spark)
    rows = [("f", D1, 1, p, i, json.dumps({"k": p * 100 + i})) for p in (2, 0, 1) for i in (1, 0)]
    write_daily_ndjson(_rows(spark, rows), root, files_per_write=3)
    got = [json.loads(r[3])["k"] for r in _read(spark, root)]
    assert got == [0, 1, 100, 101, 200, 201]


def test_writing_twice_gives_the_same_lines(spark):
    root = _root(spark)
    rows = _rows(spark, [("f", D1, 1, 0, i, json.dumps({"i": i})) for i in range(5)])
    write_daily_ndjson(rows, root)
    once = _read(spark, root)
    write_daily_ndjson(rows, root)
    assert _read(spark, root) == once


def test_manifest_names_the_daily_object(spark):
    feeds = spark.createDataFrame(
        [("f", "range", "data", 150, 3000, None, "range-feed/data", "raw")],
        "source string, api string, keyword string, page_size int, guard int, country string, prefix string, bucket string",
    )
    counts = spark.createDataFrame([("f", D1, 2)], "source string, day date, n_lines long")
    row = landing_manifest(counts, feeds).first()
    assert row.object_name == "range-feed/data/offres_2024-01-15.json"
    assert row.uri == "gs://raw/range-feed/data/offres_2024-01-15.json"
    assert row.n_lines == 2


def test_day_line_numbers(spark):
    rows = _rows(spark, [("f", D1, 1, p, i, "{}") for p in (0, 1, 2) for i in range(p + 1)])
    got = sorted((r.page_no, r.pos, r.line_no) for r in day_line_numbers(rows).collect())
    assert [g[2] for g in got] == [1, 2, 3, 4, 5, 6]
