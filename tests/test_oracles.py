"""Jobs against their DuckDB reference statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from offerlake import jobs, oracles

from compare import assert_same_rows

CASES = [
    ("validate_runs", jobs.validate_runs, oracles.VALIDATE_RUNS_SQL),
    ("previous_day_window", jobs.previous_day_window, oracles.PREVIOUS_DAY_WINDOW_SQL),
    ("parse_content_range", jobs.parse_content_range, oracles.PARSE_CONTENT_RANGE_SQL),
    ("retry_summary", jobs.retry_summary, oracles.RETRY_SUMMARY_SQL),
    ("landed_bytes_per_day", jobs.landed_bytes_per_day, oracles.LANDED_BYTES_PER_DAY_SQL),
    ("late_landings", jobs.late_landings, oracles.LATE_LANDINGS_SQL),
    ("read_landing_zone", jobs.read_landing_zone, oracles.READ_LANDING_ZONE_SQL),
    ("invalid_json_lines", jobs.invalid_json_lines, oracles.INVALID_JSON_LINES_SQL),
    ("filter_published_between", jobs.filter_published_between, oracles.FILTER_PUBLISHED_BETWEEN_SQL),
    ("filter_office_country", jobs.filter_office_country, oracles.FILTER_OFFICE_COUNTRY_SQL),
    ("repeated_offers_report", jobs.repeated_offers_report, oracles.REPEATED_OFFERS_REPORT_SQL),
    ("daily_keyword_counts", jobs.daily_keyword_counts, oracles.DAILY_KEYWORD_COUNTS_SQL),
    ("country_offer_counts", jobs.country_offer_counts, oracles.COUNTRY_OFFER_COUNTS_SQL),
    ("offer_lifetimes", jobs.offer_lifetimes, oracles.OFFER_LIFETIMES_SQL),
    ("persist_responses", jobs.persist_responses, oracles.PERSIST_RESPONSES_SQL),
    ("stream_dedup_responses", jobs.stream_dedup_responses, oracles.PERSIST_RESPONSES_SQL),
]


@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), folder, sql)
