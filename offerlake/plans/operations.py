"""Operating one standing landing zone: daily executions, a journal of runs, and restarts.

Layout below the zone's folder:

    zone/        the lines as they stand, partitioned by source and day; `batch` names what wrote them
    first/       the first lines of partitions that have been replaced since
    executions/  what each execution took in: runs (figures) and lines (the last landing of each day)
    commits/     one row for the opening and for each complete execution, with the dates it covers
    journal/     one row for each run: what it created, replaced or left alone

An execution takes in the runs of some dates and first stores their figures and lines in a folder of its
own. Nothing counts until its row in `commits` is written, which is one file and so happens wholly or not
at all. For each date the latest commit counts, so repeating an execution puts its new result in the place
of the old one, whatever has been recorded since. Publishing then compares what each partition holds with
what the commits say and rewrites only partitions that differ. If it stops midway, the next execution, or
`publish` alone, finishes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from offerlake.functions.json import encode_json_line
from offerlake.operators.landing import distinct_lines
from offerlake.plans.ingest import FeedIngest
from offerlake.plans.ingest_job import stored_model
from offerlake.plans.zone import day_line_numbers

LINES = "file_name string, line_no int, line string, batch string, source string, day date"
FIGURES = "run_id long, source string, day date, run_ts timestamp, run_date date, records_landed long, execution string"
COMMITS = "execution string, at timestamp, dates array<date>"
JOURNAL = "run_id long, source string, day date, action string, lines_before long, lines_after long"
#: Names the lines that the zone held at first.
FIRST = "first"


class LandingZone:
    """A standing landing zone in one folder. One execution runs at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _table(self, name: str, schema: str) -> DataFrame:
        """A table of the zone; empty before anything was written to it."""
        try:
            table = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
            table.limit(0).collect()
            return table
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _replace_partitions(self, rows: DataFrame, name: str) -> None:
        writer = rows.hint("rebalance", "source", "day").write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("source", "day").parquet(f"{self.folder}/{name}")

    def _commit(self, execution: str, dates: Iterable) -> None:
        row = self.spark.createDataFrame([(execution, list(dates))], "execution string, dates array<date>")
        row.coalesce(1).withColumn("at", F.current_timestamp()).write.mode("append").parquet(f"{self.folder}/commits")

    def open(self, landing_lines: DataFrame) -> None:
        """Fill the zone with lines that landed before it was operated. Only the first call does; one that
        was stopped before it was complete starts again."""
        if self._table("commits", COMMITS).where(F.col("execution") == FIRST).isEmpty():
            lines = distinct_lines(landing_lines).withColumn("batch", F.lit(FIRST))
            self._replace_partitions(lines.select("file_name", "line_no", "line", "batch", "source", "day"), "zone")
            counts = self._table("zone", LINES).groupBy("source", "day").agg(F.count("*").alias("n_lines"))
            counts.write.mode("overwrite").parquet(f"{self.folder}/first_counts")
            self._commit(FIRST, [])

    def execute(self, feeds: DataFrame, feed_runs: DataFrame, page_responses: DataFrame, dates: list) -> None:
        """Take in the valid runs whose instant lies on one of the UTC dates, then publish."""
        name = uuid.uuid4().hex
        out = f"{self.folder}/executions/{name}"
        run_date = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("run_ts") / 86_400).cast("int"))
        model = stored_model(feeds, feed_runs.where(run_date.isin(dates)), page_responses, out)
        runs = model.outcomes.select("run_id", "source", "day", "run_ts", run_date.alias("run_date"), "records_landed")
        runs.withColumn("execution", F.lit(name)).write.parquet(f"{out}/runs")
        lines = self._landed_lines(model, name).hint("rebalance", "source", "day")
        lines.write.partitionBy("source", "day").parquet(f"{out}/lines")
        self._commit(name, dates)
        self.publish()

    def _landed_lines(self, model: FeedIngest, name: str) -> DataFrame:
        line = encode_json_line("payload").alias("line")
        none = F.lit(None).cast("string").alias("file_name")
        return day_line_numbers(model.landed).select(none, "line_no", line, F.lit(name).alias("batch"), "source", "day")

    def runs(self) -> DataFrame:
        """Every run taken in, with the execution that counts for its date."""
        dates = self._table("commits", COMMITS).select("execution", "at", F.explode("dates").alias("run_date"))
        counts = dates.groupBy("run_date").agg(F.max_by("execution", F.struct("at", "execution")).alias("execution"))
        figures = self._table("executions/*/runs", FIGURES)
        return figures.join(F.broadcast(counts), ["run_date", "execution"])  # a row for each date

    def publish(self) -> None:
        """Bring partitions and journal in line with the commits; without a difference, nothing changes."""
        latest = F.max_by("execution", F.struct("run_ts", "run_id"))
        landed = self.runs().where("records_landed > 0").groupBy("source", "day").agg(latest.alias("wanted"))
        present = self._table("zone", LINES).groupBy("source", "day").agg(F.first("batch").alias("batch"))
        change = present.join(landed, ["source", "day"], "full_outer").withColumn("wanted", F.coalesce("wanted", F.lit(FIRST)))
        change = change.where("batch is null or batch <> wanted").checkpoint()
        replaced = change.where(F.col("batch") == FIRST).select("source", "day")
        self._replace_partitions(self._table("zone", LINES).join(F.broadcast(replaced), ["source", "day"], "left_semi"), "first")
        wanted = change.select("source", "day", F.col("wanted").alias("batch"))
        used = [r.batch for r in wanted.select("batch").distinct().collect() if r.batch != FIRST]  # executions
        lines = self._table("first", LINES)
        # A partition that no run lands any more and that held nothing at first becomes one blank row.
        blank = wanted.where(F.col("batch") == FIRST).join(lines, ["source", "day"], "left_anti")
        blank = blank.selectExpr("null as file_name", "null as line_no", "null as line", "batch", "source", "day")
        if used:
            landed = self.spark.read.schema(LINES).parquet(*(f"{self.folder}/executions/{x}/lines" for x in used))
            lines = lines.unionByName(landed)
        # A row for each day that changes is broadcast, so that lines are shuffled once only, to be written.
        rows = lines.join(F.broadcast(wanted), ["source", "day", "batch"], "left_semi").select(*blank.columns).unionByName(blank)
        self._replace_partitions(rows, "zone")
        self.journal().write.mode("overwrite").parquet(f"{self.folder}/journal")

    def journal(self) -> DataFrame:
        """What each run did to its partition, runs of a day in the order of their instants."""
        first = self._table("first_counts", "source string, day date, n_lines long")
        order = Window.partitionBy("source", "day").orderBy("run_ts", "run_id")
        landed = F.when(F.col("records_landed") > 0, F.col("records_landed"))
        before = F.last(landed, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
        runs = self.runs().join(first, ["source", "day"], "left").withColumn(
            "lines_before", F.coalesce(before, "n_lines", F.lit(0))
        )
        action = F.when(landed.isNull(), "kept").when(F.col("lines_before") > 0, "replaced").otherwise("created")
        return runs.select(
            "run_id", "source", "day", action.alias("action"), "lines_before",
            F.coalesce(landed, "lines_before").alias("lines_after"),
        )

    def lines(self) -> DataFrame:
        """The zone as it stands."""
        return self._table("zone", LINES).where("line_no is not null")

    def record(self) -> DataFrame:
        """The journal as written."""
        return self._table("journal", JOURNAL)
