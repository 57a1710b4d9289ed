"""One standing landing zone: the journal, later responses, and stops after every write."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from offerlake import jobs
from offerlake.plans.operations import LandingZone
from offerlake.plans.zone import day_line_numbers
from offerlake.storage import shared_dir
from test_odd_bodies import FEEDS, PAGES, RUNS

D = [dt.date(2025, 10, d) for d in range(1, 6)]
LISTED = "source string, day date, file_name string, line_no int, line string, written_at timestamp"


def at(day: int, hour: int = 6) -> dt.datetime:
    return dt.datetime(2025, 10, day, hour)


def page(run: int, ids: str, status: int = 200, attempt: int = 1):
    """A run's only page, made up for the test."""
    body = ",".join(f'{{"id":"{x}"}}' for x in ids)
    return (run * 10 + attempt, run, "r", 0, None, attempt, at(9), status, f"offres 0-9/{len(ids)}", f'{{"resultats":[{body}]}}', 5)


RUN_LOG = [(1, "r", at(2), None), (2, "r", at(2, 9), None), (3, "r", at(3), None), (4, "r", at(4), None), (5, "r", at(4, 7), None), (5, "r", at(4, 7), None)]
RESPONSES = [page(1, "abc"), page(2, "", 204), page(3, "xy"), page(4, "k"), page(5, "lmno")]
FIRST = [("r", D[0], "f1", n, f"old {n}", at(3)) for n in (1, 2)] + [("r", D[4], "f5", 1, "", at(3))]


@pytest.fixture
def tables(spark):
    feeds = [("r", "range", "data", 10, None, None, "p", "b")]
    return lambda pages: (spark.createDataFrame(feeds, FEEDS), spark.createDataFrame(RUN_LOG, RUNS), spark.createDataFrame(pages, PAGES))


def new_zone(spark) -> LandingZone:
    zone = LandingZone(spark, f"{shared_dir(spark)}/zone-{uuid.uuid4().hex}")
    zone.open(spark.createDataFrame(FIRST + FIRST[:1], LISTED))
    return zone


def state(zone):
    stands = sorted((r.day, r.line_no, r.line) for r in zone.lines().collect())
    return stands, sorted((r.run_id, r.day, r.action, r.lines_before, r.lines_after) for r in zone.record().collect())


EXPECTED_RECORD = [
    (1, D[0], "replaced", 2, 3), (2, D[0], "kept", 3, 3), (3, D[1], "created", 0, 2),
    (4, D[2], "created", 0, 1), (5, D[2], "replaced", 1, 4),
]


def test_stops_after_every_write(spark, tables, monkeypatch):
    zone, write = new_zone(spark), DataFrameWriter.parquet

    class Stop(Exception):
        pass

    def stop_after(writes: int):
        left = [writes]

        def parquet(self, *args, **kwargs):
            if not left[0]:
                raise Stop
            left[0] -= 1
            return write(self, *args, **kwargs)
        monkeypatch.setattr(DataFrameWriter, "parquet", parquet)

    zone.execute(*tables(RESPONSES), D[1:2])
    for writes in range(20):
        stop_after(writes)
        try:
            zone.execute(*tables(RESPONSES), D[2:4])
            break
        except Stop:
            continue
    assert writes > 5
    lines, record = state(zone)
    assert record == EXPECTED_RECORD
    assert [x[0] for x in lines] == [D[0]] * 3 + [D[1]] * 2 + [D[2]] * 4 + [D[4]]
    assert lines[-1] == (D[4], 1, "") and lines[5][2] == '{"id":"l"}'


def test_later_responses_count_when_an_execution_is_repeated(spark, tables):
    zone = new_zone(spark)
    for dates in (D[1:3], D[3:4]):
        zone.execute(*tables(RESPONSES), dates)
    assert state(zone)[1] == EXPECTED_RECORD
    # Retries recorded since: run 1 and run 3 failed after all, run 2 brought two offers.
    more = RESPONSES + [page(1, "", 500, 2), page(2, "uv", 200, 2), page(3, "", 500, 2)]
    zone.execute(*tables(more), D[1:3])
    clean = new_zone(spark)
    clean.execute(*tables(more), D[1:4])
    assert state(zone) == state(clean)
    assert state(zone)[1][:3] == [(1, D[0], "kept", 2, 2), (2, D[0], "replaced", 2, 2), (3, D[1], "kept", 0, 0)]
    zone.execute(*tables([page(5, "q")]), D[1:4])  # nothing lands on the first day any more
    assert [x[2] for x in state(zone)[0]] == ["old 1", "old 2", '{"id":"q"}', ""]


def test_the_zone_equals_one_merge(spark, sf_small, monkeypatch):
    zones = []
    monkeypatch.setattr(jobs, "LandingZone", lambda *a: zones.append(LandingZone(*a)) or zones[0])
    record = jobs.operate_landing_zone(spark, sf_small).collect()
    landed = {r.run_id: r.records_landed for r in jobs.day_outcomes(spark, sf_small).collect()}
    assert {r.run_id for r in record} == set(landed)
    assert all((r.action == "kept") == (landed[r.run_id] == 0) and r.lines_after == (landed[r.run_id] or r.lines_before) for r in record)
    key = lambda r: (r.source, r.day, r.file_name or "", r.line_no, r.line)
    merged = jobs.merge_into_landing(spark, sf_small).collect()
    assert sorted(map(key, zones[0].lines().collect())) == sorted(map(key, merged))


def test_lines_are_numbered_without_gathering_a_day(spark, capsys):
    rows = [("f", dt.date(2025, 10, 1), page, pos) for page in range(3) for pos in range(2)]
    numbered = day_line_numbers(spark.createDataFrame(rows, "source string, day date, page_no int, pos int"))
    assert sorted((r.page_no, r.pos, r.line_no) for r in numbered.collect()) == [
        (page, pos, 2 * page + pos + 1) for _, _, page, pos in rows
    ]
    numbered.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
