"""Reading the landing zone and the offer-level operators, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from offerlake.operators import landing, offers

LINES_SCHEMA = "source string, day date, file_name string, line_no int, line string, written_at timestamp"
D = dt.date(2025, 10, 1)
W = dt.datetime(2025, 10, 2, 5)


def _lines(spark, lines, source="pg", day=D, file_name="a.json"):
    rows = [(source, day, file_name, i + 1, text, W) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def _feeds(spark):
    return spark.createDataFrame(
        [("pg", "page"), ("rng", "range")], "source string, api string"
    )


def test_valid_and_rejected_lines(spark):
    lines = _lines(spark, ['﻿{"a":1}', "   ", '{"a":', "null", " [1] ", "<html>"])
    good = sorted((r.line_no, r.payload, r.is_null) for r in landing.read_landing_zone(lines).collect())
    assert good == [(1, '{"a":1}', False), (4, "null", True), (5, "[1]", False)]
    bad = sorted((r.line_no, r.reason) for r in landing.invalid_json_lines(lines).collect())
    assert bad == [(2, "blank"), (3, "not_json"), (6, "not_json")]


def test_repeated_landing_rows_count_once(spark):
    lines = _lines(spark, ['{"objectID":"x"}'])
    doubled = lines.unionByName(lines)
    assert landing.read_landing_zone(doubled).count() == 1
    stats = landing.landed_bytes_per_day(doubled).first()
    assert (stats.n_files, stats.n_lines, stats.n_bytes) == (1, 1, len('{"objectID":"x"}') + 1)


def _typed(spark, lines, source="pg"):
    zone = landing.read_landing_zone(_lines(spark, lines, source=source))
    objects = landing.objects_only(landing.with_api(zone, _feeds(spark)))
    return offers.typed_offer_fields(objects)


def test_typed_fields_need_their_json_type(spark):
    hits = [
        '{"objectID":"a","name":"Data Engineer","published_at_timestamp":1759300000,'
        '"offices":[{"country_code":"FR"},{"country_code":"fr"},{"country_code":1},"FR"]}',
        '{"objectID":5,"name":7,"published_at_timestamp":"1759300000","offices":[]}',
        '{"objectID":"b","published_at_timestamp":1759300000.5}',
    ]
    typed = _typed(spark, hits).withColumn("epoch", F.unix_seconds("offer_ts"))
    rows = sorted(typed.collect(), key=lambda r: r.line_no)
    assert (rows[0].offer_id, rows[0].title, rows[0].country_codes) == ("a", "Data Engineer", ["FR", "fr"])
    assert rows[0].epoch == 1759300000
    assert (rows[1].offer_id, rows[1].title, rows[1].offer_ts, rows[1].country_codes) == (None, None, None, [])
    assert (rows[2].offer_ts, rows[2].country_codes) == (None, [])


def test_office_country_filter(spark):
    hits = [
        '{"offices":[{"country_code":"FR"},{"country_code":"FR"}]}',
        '{"offices":[{"country_code":"fr"}]}',
        '{"offices":[]}',
        '{"offices":null}',
        '{"x":1}',
    ]
    zone = landing.read_landing_zone(_lines(spark, hits))
    objects = landing.objects_only(landing.with_api(zone, _feeds(spark)))
    got = [(r.line_no, r.n_offices) for r in offers.filter_office_country(objects, "FR").collect()]
    assert got == [(1, 2)]


def test_created_between_is_inclusive_to_the_second(spark):
    recs = [
        '{"id":"1","created_at":"2025-10-31T23:59:59.900Z"}',
        '{"id":"2","created_at":"2025-11-01T00:00:00Z"}',
        '{"id":"3","created_at":"2025-10-01T02:00:00+02:00"}',
        '{"id":"4","created_at":"2025-09-30T23:59:59Z"}',
        '{"id":"5","created_at":null}',
        '{"id":"6","created_at":20251001}',
    ]
    zone = landing.read_landing_zone(_lines(spark, recs, source="rng"))
    objects = landing.objects_only(landing.with_api(zone, _feeds(spark)))
    got = sorted(r.line_no for r in offers.filter_created_between(
        objects, "2025-10-01T00:00:00Z", "2025-10-31T23:59:59Z").collect())
    assert got == [1, 3]


def test_empty_object_census_ignores_text(spark):
    lines = _lines(spark, ['{"a":{},"b":"{}","c":[{},{"d":{ }}]}', '{"a":1}'])
    row = landing.empty_object_census(landing.read_landing_zone(lines)).first()
    assert (row.n_lines, row.lines_with_empty, row.n_empty) == (2, 1, 3)


def test_field_census_paths_and_types(spark):
    hits = ['{"a":1,"o":[{"c":"FR"},{"c":null}],"e":{}}', '{"a":"x"}']
    zone = landing.read_landing_zone(_lines(spark, hits))
    objects = landing.objects_only(landing.with_api(zone, _feeds(spark)))
    got = {(r.path, r.json_type): r.n_lines for r in landing.payload_field_census(objects).collect()}
    assert got == {
        ("a", "number"): 1, ("a", "string"): 1, ("o", "array"): 1, ("o[]", "object"): 1,
        ("o[].c", "string"): 1, ("o[].c", "null"): 1, ("e", "object"): 1,
    }


def test_upsert_keeps_latest_day(spark):
    rows = spark.createDataFrame(
        [
            ("pg", "x", dt.date(2025, 10, 2), W, "b.json", 1, "{}"),
            ("pg", "x", dt.date(2025, 10, 1), dt.datetime(2025, 12, 1), "a.json", 9, "{}"),
            ("pg", "y", dt.date(2025, 10, 1), W, "a.json", 2, "{}"),
        ],
        "source string, offer_id string, day date, written_at timestamp, file_name string, line_no int, payload string",
    )
    got = sorted((r.offer_id, r.file_name, r.line_no) for r in offers.offer_upsert_by_id(rows).collect())
    assert got == [("x", "b.json", 1), ("y", "a.json", 2)]


def test_line_length_quantiles_are_observed_sizes(spark):
    lines = _lines(spark, ["x" * n for n in range(1, 101)])
    row = landing.line_length_quantiles(lines).first()
    assert row.n_lines == 100
    assert (row.p50, row.p90, row.p99) == (50, 90, 99)


def test_off_window_records_on_built_rows(spark):
    recs = [
        '{"id":"1","created_at":"2025-10-01T01:00:00+02:00"}',
        '{"id":"2","created_at":"2025-09-28T10:00:00Z"}',
        '{"id":"3","created_at":"2025-10-01T23:59:59.999Z"}',
        '{"id":"4","created_at":"2025-10-02T00:00:00Z"}',
    ]
    zone = landing.read_landing_zone(_lines(spark, recs, source="rng"))
    typed = offers.typed_offer_fields(landing.objects_only(landing.with_api(zone, _feeds(spark))))
    got = sorted((r.line_no, str(r.record_day), r.lag_days) for r in offers.off_window_records(typed).collect())
    assert got == [(1, "2025-09-30", 1), (2, "2025-09-28", 3), (4, "2025-10-02", -1)]
