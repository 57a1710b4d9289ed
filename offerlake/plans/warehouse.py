"""The offer catalogue kept up to date as new batches land.

Layout below the warehouse folder:

    lines/        the typed fields of stored lines, one folder for each batch
    days/         the feed-days of each batch whose lines are complete
    catalogue/    one folder for each refresh: offers, companies and offer_cities
    changes/      one folder for each refresh: which offers came, changed or went
    commits/      one row for each complete refresh

A feed-day stands as the last batch that names it in `days` left it, so a batch replaces its days without
touching earlier files, and the number of files grows with the lines, not with the feed-days. A refresh first
stores the batch, then derives the catalogue from the typed lines and compares it with the last complete one.
Stored payloads are never parsed again. A refresh that stops before its row in `commits` is written is made
good by the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from offerlake.operators.landing import objects_only, with_api
from offerlake.operators.offers import line_details
from offerlake.plans.catalogue import catalogue_of, write_catalogue
from offerlake.plans.zone import day_line_numbers

TYPED = (
    "api string, offer_id string, written_at timestamp, file_name string, line_no int, title string, company string, "
    "contract_type string, cities array<string>, offer_ts timestamp, source string, day date"
)
DAYS = "source string, day date, batch string, at timestamp"
KEY = ["api", "offer_id"]


class OfferWarehouse:
    """An offer catalogue in one folder. One refresh runs at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def offers(self) -> DataFrame | None:
        """The offers of the last complete refresh."""
        try:
            commits = self.spark.read.schema("refresh string, at timestamp").parquet(f"{self.folder}/commits")
            last = commits.orderBy(F.desc("at")).first()
        except AnalysisException:
            return None
        return self.spark.read.parquet(f"{self.folder}/catalogue/{last.refresh}/offers")

    def _add(self, lines: DataFrame, days: DataFrame | None = None) -> None:
        """Store a batch of typed lines that replaces `days` (those it has lines of, if not given)."""
        batch = f"b{uuid.uuid4().hex}"
        path = f"{self.folder}/lines/batch={batch}"
        lines.write.parquet(path)
        days = self.spark.read.schema(TYPED).parquet(path) if days is None else days
        named = days.select("source", "day").distinct().select(
            "source", "day", F.lit(batch).alias("batch"), F.current_timestamp().alias("at")
        )
        named.write.mode("append").parquet(f"{self.folder}/days")

    def _lines(self) -> DataFrame:
        """The lines of offers as they stand."""
        lines = self.spark.read.schema(f"{TYPED}, batch string").parquet(f"{self.folder}/lines")
        days = self.spark.read.schema(DAYS).parquet(f"{self.folder}/days")
        standing = days.groupBy("source", "day").agg(F.max_by("batch", "at").alias("batch"))
        return lines.where("offer_id is not null").join(standing, ["source", "day", "batch"], "left_semi").drop("batch")

    def open(self, objects: DataFrame) -> DataFrame:
        """Build the catalogue from stored lines (JSON objects with their feed's api)."""
        self._add(_typed(objects))
        self._refresh()
        return self.offers()

    def land(self, landed: DataFrame, feeds: DataFrame) -> DataFrame:
        """Let a landed batch (source, day, page_no, pos, payload) replace its days and bring the catalogue up
        to date. Returns the offers that were added, updated or removed, with their fields after the refresh;
        removed ones with those before. Landing a batch again changes nothing."""
        later = self._lines().agg(F.max("written_at") + F.expr("interval 1 second")).first()[0]
        rows = day_line_numbers(landed).withColumn("file_name", F.col("source"))
        new = _typed(objects_only(with_api(rows.withColumn("written_at", F.lit(later).cast("timestamp")), feeds)))
        self._add(new, landed)  # a day that lands no offer loses its old lines too
        return self._refresh()

    def _refresh(self) -> DataFrame:
        name, before = uuid.uuid4().hex, self.offers()
        after = write_catalogue(catalogue_of(self._lines()), f"{self.folder}/catalogue/{name}")
        path = f"{self.folder}/changes/{name}"
        compare(after.limit(0) if before is None else before, after).write.parquet(path)
        commit = self.spark.range(1).coalesce(1).select(F.lit(name).alias("refresh"), F.current_timestamp().alias("at"))
        commit.write.mode("append").parquet(f"{self.folder}/commits")
        return self.spark.read.parquet(path)


def _typed(objects: DataFrame) -> DataFrame:
    names = [c.strip().split(" ")[0] for c in TYPED.split(",")]
    return line_details(objects).select(*names)


def compare(before: DataFrame, after: DataFrame) -> DataFrame:
    """Offers whose catalogue row is not the same in both tables."""
    fields = [c for c in after.columns if c not in KEY]
    old = before.select(*KEY, F.struct(*fields).alias("_old"))
    both = old.join(after.select(*KEY, F.struct(*fields).alias("_new")), KEY, "full_outer")
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("updated")
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        *KEY, change.alias("change"), F.coalesce("_new", "_old").alias("_row")
    ).select(*KEY, "change", "_row.*")
