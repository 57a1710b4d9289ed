"""Live reading through a transport, with a made-up transport that replays recorded responses."""

from __future__ import annotations

import sys
import uuid

import pandas as pd
from pyspark import cloudpickle

from offerlake.plans.ingest import FeedIngest
from offerlake.plans.ingest_job import ingest_live
from offerlake.sources.tables import FeedTables

# The transport below runs on executors, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ReplayTransport:
    """Made up for the test: answers each request with the kept recorded response of its page,
    and checks that the request carries the parameters of its feed."""

    def __init__(self, answers: dict):
        self.answers = answers

    def __call__(self, request: dict):
        if request["api"] == "range":
            assert set(request["params"]) == {"motsCles", "minCreationDate", "maxCreationDate", "range"}
            assert request["params"]["range"] == request["request_range"]
        else:
            assert request["query"].startswith("query=") and f"&page={request['page_no']}&" in request["query"]
        answer = self.answers.get((request["run_id"], request["page_no"]))
        if answer is None:
            raise ConnectionError("no such page")
        return answer


def _answers(folder: str) -> dict:
    resp = pd.read_parquet(f"{folder}/page_responses.parquet")
    resp = resp.sort_values(["attempt", "fetched_at", "response_id"]).drop_duplicates(["run_id", "page_no"], keep="last")
    out = {}
    for r in resp.itertuples():
        status = None if pd.isna(r.status) else int(r.status)
        out[(int(r.run_id), int(r.page_no))] = (status, r.content_range, r.body)
    return out


def test_live_reading_lands_what_the_recorded_run_lands(spark, sf_check):
    t = FeedTables(spark, sf_check)
    out = f"{spark.sparkContext.getCheckpointDir()}/live-{uuid.uuid4().hex}"
    model, outputs = ingest_live(t.feeds, t.feed_runs, ReplayTransport(_answers(sf_check)), out, parallelism=4)
    want = FeedIngest(t.feeds, t.feed_runs, t.page_responses).landed
    got_rows = sorted(tuple(r) for r in model.landed.collect())
    assert got_rows == sorted(tuple(r) for r in want.collect())
    assert spark.read.parquet(outputs.batch_counts).count() > 0
