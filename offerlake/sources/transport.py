"""Reading live feeds through a transport.

A transport is a picklable callable that takes one request (a dict with run_id, source, api,
page_no, request_range, params and query, as built by `render_requests`) and returns
`(status, content_range, body)`. The caller puts the endpoint, credentials, timeout and retries
inside it, so no secret enters a table. A connection that fails gives status None, which the
classifier labels fatal.

Requests are spread over `parallelism` tasks (one request at a time in each), so the partition
count bounds how many requests reach a service at once. Every response is written to storage
before anything reads it: Spark may evaluate a DataFrame more than once, and a live page must be
asked once. Keep speculative execution off for these jobs.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transport = Callable[[dict], tuple]

REQUEST_COLUMNS = ("run_id", "source", "api", "page_no", "request_range", "params", "query")
FETCHED_SCHEMA = (
    "run_id long, source string, page_no int, request_range string, fetched_at timestamp, "
    "status int, content_range string, body string, elapsed_ms int"
)


def _fetcher(transport: Transport):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for request in pdf.to_dict("records"):
                if request.get("params") is not None:
                    request["params"] = dict(request["params"])
                started = time.time()
                try:
                    status, content_range, body = transport(request)
                except Exception:
                    status, content_range, body = None, None, None
                out.append(
                    {
                        "run_id": request["run_id"],
                        "source": request["source"],
                        "page_no": request["page_no"],
                        "request_range": request["request_range"],
                        "fetched_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                        "status": status,
                        "content_range": content_range,
                        "body": body,
                        "elapsed_ms": int((time.time() - started) * 1000),
                    }
                )
            frame = pd.DataFrame(out, columns=[c.split(" ")[0] for c in FETCHED_SCHEMA.split(", ")])
            frame["status"] = frame["status"].astype("Int32")
            yield frame

    return fetch


def fetch_pages(requests: DataFrame, transport: Transport, parallelism: int) -> DataFrame:
    """Ask every request through the transport; one response row per request (attempt 1).

    response_id is a hash of (run_id, page_no, attempt), so asking the same page again in a later
    job gives the same id and the store keeps one row.
    """
    spread = requests.select(*REQUEST_COLUMNS).repartition(parallelism, "run_id", "page_no")
    fetched = spread.mapInPandas(_fetcher(transport), FETCHED_SCHEMA)
    return fetched.select(
        F.xxhash64("run_id", "page_no", F.lit(1)).alias("response_id"),
        "run_id",
        "source",
        "page_no",
        "request_range",
        F.lit(1).alias("attempt"),
        "fetched_at",
        "status",
        "content_range",
        "body",
        "elapsed_ms",
    )


def append_responses(responses: DataFrame, path: str) -> DataFrame:
    """Append fetched responses to the response store at `path` and return the whole store."""
    responses.write.mode("append").parquet(path)
    return responses.sparkSession.read.parquet(path)