"""Request latency quantiles on rows built here."""

from __future__ import annotations

import datetime as dt

from offerlake.plans.monitoring import request_latency_quantiles

SCHEMA = "response_id long, source string, status int, elapsed_ms int, fetched_at timestamp"


def test_latency_quantiles_by_outcome(spark):
    at = dt.datetime(2025, 10, 1, 5)
    rows = [(i, "f", 200, i, at) for i in range(1, 101)]
    rows += [(1000 + i, "f", 503, 5000 + i, at) for i in range(3)]
    rows += [(2000, "f", None, 30000, at), (2000, "f", None, 30000, at)]
    got = {
        r.outcome: (r.n_responses, r.p50_ms, r.p90_ms, r.p99_ms, r.max_ms)
        for r in request_latency_quantiles(spark.createDataFrame(rows, SCHEMA)).collect()
    }
    assert got == {
        "ok": (100, 50, 90, 99, 100),
        "http_error": (3, 5001, 5002, 5002, 5002),
        "no_status": (1, 30000, 30000, 30000, 30000),
    }
