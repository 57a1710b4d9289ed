"""Streaming jobs against their batch counterparts, with responses arriving out of order and a
restart in between."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from offerlake.operators import landing, offers
from offerlake.plans.ingest import FeedIngest
from offerlake.plans.reports import batch_counts, error_report
from offerlake.sources.tables import FeedTables
from offerlake.streaming.ingest_stream import (
    batch_counts_view,
    error_report_view,
    landed_view,
    run_dedup_stream,
    run_ingest_stream,
    store_new_responses,
)
from offerlake.streaming.offer_stream import run_offer_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _scratch(spark) -> str:
    return f"{spark.sparkContext.getCheckpointDir()}/stream-{uuid.uuid4().hex}"


def _split(df, root: str, key: str) -> tuple[str, str]:
    """Write the rows in two arrivals (a later-fetched half first), each as several files."""
    late = df.where(F.xxhash64(key) % 2 == 0)
    early = df.where(F.xxhash64(key) % 2 != 0)
    late.repartition(3).write.parquet(f"{root}/in/a")
    return f"{root}/in/*/*.parquet", early


def test_ingest_stream_equals_batch_after_restart(spark, sf_check):
    t = FeedTables(spark, sf_check)
    root = _scratch(spark)
    pattern, second = _split(t.page_responses, root, "response_id")
    out = f"{root}/out"
    run_ingest_stream(spark, t.feeds, t.feed_runs, pattern, out, max_files_per_trigger=1)
    second.repartition(2).write.parquet(f"{root}/in/b")
    run_ingest_stream(spark, t.feeds, t.feed_runs, pattern, out, max_files_per_trigger=1)

    model = FeedIngest(t.feeds, t.feed_runs, t.page_responses)
    assert _rows(landed_view(spark, out)) == _rows(model.landed)
    assert _rows(batch_counts_view(spark, out)) == _rows(batch_counts(model))
    assert _rows(error_report_view(spark, out)) == _rows(error_report(model))


def test_dedup_stream_stores_each_response_once(spark, sf_check):
    t = FeedTables(spark, sf_check)
    root = _scratch(spark)
    doubled = t.page_responses.unionByName(t.page_responses)
    pattern, second = _split(doubled, root, "response_id")
    out = f"{root}/out"
    run_dedup_stream(spark, t.feed_runs, pattern, out, max_files_per_trigger=1)
    second.write.parquet(f"{root}/in/b")
    stored = run_dedup_stream(spark, t.feed_runs, pattern, out, max_files_per_trigger=1)
    assert stored.count() == t.page_responses.select("response_id").distinct().count()
    assert stored.select("response_id").distinct().count() == stored.count()


def test_offer_stream_keeps_newest_day(spark, sf_check):
    t = FeedTables(spark, sf_check)
    root = _scratch(spark)
    lines = t.landing_lines
    newest_first = lines.where(F.col("day") >= "2025-10-15")
    newest_first.repartition(2).write.parquet(f"{root}/in/a")
    out = f"{root}/out"
    pattern = f"{root}/in/*/*.parquet"
    run_offer_stream(spark, t.feeds, pattern, out, max_files_per_trigger=1)
    lines.where(F.col("day") < "2025-10-15").repartition(2).write.parquet(f"{root}/in/b")
    got = run_offer_stream(spark, t.feeds, pattern, out, max_files_per_trigger=1)

    objects = landing.objects_only(landing.with_api(landing.read_landing_zone(lines), t.feeds))
    typed = offers.typed_offer_fields(objects)
    rows = typed.join(objects.select("file_name", "line_no", "payload", "written_at"), ["file_name", "line_no"])
    want = offers.offer_upsert_by_id(rows)
    assert _rows(got) == _rows(want.select(*got.columns))


def test_hourly_fetch_counts_drop_late_responses(spark):
    from offerlake.streaming.fetch_counts import run_fetch_counts_stream

    root = _scratch(spark)
    schema = "response_id long, source string, status int, fetched_at timestamp"
    day = dt.datetime(2025, 10, 1)
    first = [(1, "f", 200, day.replace(hour=5, minute=10)), (2, "f", 500, day.replace(hour=6, minute=20)),
             (3, "f", 200, day.replace(hour=9, minute=50))]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{root}/in/a")
    pattern = f"{root}/in/*/*.parquet"
    run_fetch_counts_stream(spark, pattern, f"{root}/out", max_files_per_trigger=1)
    late = [(4, "f", 200, day.replace(hour=5, minute=30)), (5, "f", None, day.replace(hour=12, minute=30))]
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(f"{root}/in/b")
    got = run_fetch_counts_stream(spark, pattern, f"{root}/out", max_files_per_trigger=1)
    rows = sorted((r.window_start.hour, r.n_responses, r.n_failures) for r in got.where("is_final").collect())
    assert rows == [(5, 1, 0), (6, 1, 1), (9, 1, 0)]
    still_open = [(r.window_start.hour, r.n_responses, r.n_failures) for r in got.where("not is_final").collect()]
    assert still_open == [(12, 1, 1)]


def test_hourly_fetch_counts_hold_each_response_once(spark, sf_check):
    from offerlake.streaming.fetch_counts import run_fetch_counts_stream

    responses = FeedTables(spark, sf_check).page_responses
    root = _scratch(spark)
    responses.unionByName(responses).repartition(2).write.parquet(f"{root}/in/a")
    pattern = f"{root}/in/*/*.parquet"
    run_fetch_counts_stream(spark, pattern, f"{root}/out", lateness="1000 days", max_files_per_trigger=1)
    responses.write.parquet(f"{root}/in/b")
    got = run_fetch_counts_stream(spark, pattern, f"{root}/out", lateness="1000 days", max_files_per_trigger=1)
    want = (
        responses.dropDuplicates(["response_id"])
        .groupBy("source", F.date_trunc("hour", "fetched_at").alias("window_start"))
        .agg(F.count("*"), F.count_if(F.coalesce(F.col("status") >= 400, F.lit(True))))
    )
    assert _rows(got.select("source", "window_start", "n_responses", "n_failures")) == _rows(want)


def test_stored_responses_of_a_day_share_a_file(spark):
    instant = dt.datetime(2025, 10, 2, 4)
    runs = spark.createDataFrame([(1, "f", instant, "schedule")], "run_id long, source string, run_ts timestamp, trigger string")
    schema = (
        "response_id long, run_id long, source string, page_no int, attempt int, fetched_at timestamp, "
        "status int, content_range string, body string"
    )
    rows = [(i, 1, "f", i, 1, instant, 200, None, "{}") for i in range(40)]
    path = f"{_scratch(spark)}/responses"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if each task had plenty
    try:
        store_new_responses(spark.createDataFrame(rows, schema), runs, path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = spark.read.parquet(path)
    assert stored.count() == 40
    assert stored.select(F.input_file_name()).distinct().count() == 1


def test_landed_rows_are_read_without_a_shuffle(spark, capsys):
    out = _scratch(spark)
    day = dt.date(2025, 10, 1)
    state = "source string, day date, n_runs long, winner_run_id long, n_records long, last_batch long, batch int"
    spark.createDataFrame([("f", day, 2, 2, 1, 0, 0)], state).write.partitionBy("batch").parquet(f"{out}/state")
    rows = [(1, 0, 0, "{}", "f", day), (2, 0, 0, "{}", "f", day)]
    landed = spark.createDataFrame(rows, "run_id long, page_no int, pos int, payload string, source string, day date")
    landed.write.partitionBy("source", "day").parquet(f"{out}/landed")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        view = landed_view(spark, out)
        view.explain()
        assert [r.run_id for r in view.collect()] == [2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning(source" not in capsys.readouterr().out
