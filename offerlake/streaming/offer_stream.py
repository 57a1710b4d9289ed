"""The current-offer table kept up to date as landing files appear.

Landing lines arrive as Parquet files in any order. Each micro batch parses its lines, keeps those
with an offer id, and merges them into the offer table by (source, offer_id): the version of the
latest day wins, so an older day arriving late never replaces a newer one. Progress is kept in a
checkpoint; a replayed batch merges the same rows again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlake.operators import landing, offers
from offerlake.plans.zone import read_offer_table, upsert_offers


def _merge_batch(batch: DataFrame, feeds: DataFrame, table_path: str) -> None:
    zone = landing.read_landing_zone(batch)
    objects = landing.objects_only(landing.with_api(zone, feeds))
    rows = offers.typed_offer_fields(objects, keep=("payload", "written_at"))
    upsert_offers(rows, table_path)


def run_offer_stream(
    spark: SparkSession,
    feeds: DataFrame,
    source_path: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge every landing line available under `source_path` into the offer table, then stop.

    Returns the current offer table: source, offer_id, day, file_name, line_no, payload.
    """
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    table_path = f"{out_dir}/offers"
    query = (
        reader.parquet(source_path)
        .writeStream.foreachBatch(lambda df, _: _merge_batch(df, feeds, table_path))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    current = read_offer_table(spark, table_path)
    if current is None:
        return spark.createDataFrame(
            [], "source string, offer_id string, day date, file_name string, line_no int, payload string"
        )
    return current.select("source", "offer_id", "day", "file_name", "line_no", "payload")
