"""Loading the feed tables.

Each table is one Parquet dataset under a folder: `feeds` (saved searches), `feed_runs` (the run
log), `page_responses` (the recorded HTTP responses) and `landing_lines` (the landing zone, one row
per NDJSON line). Only the columns a job uses are read: Parquet prunes the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("feeds", "feed_runs", "page_responses", "landing_lines")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class FeedTables:
    """The four ingestion tables of one folder, read lazily."""

    spark: SparkSession
    folder: str

    @property
    def feeds(self) -> DataFrame:
        return read_table(self.spark, self.folder, "feeds")

    @property
    def feed_runs(self) -> DataFrame:
        return read_table(self.spark, self.folder, "feed_runs")

    @property
    def page_responses(self) -> DataFrame:
        return read_table(self.spark, self.folder, "page_responses")

    @property
    def landing_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "landing_lines")
