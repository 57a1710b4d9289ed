"""Recorded page responses: de-duplication, the kept attempt of each page, and its class.

Two APIs are served. A range feed pages by inclusive offset ranges and answers
`{"resultats": [record, ...]}` with a `Content-Range: offres first-last/total` header; a page feed
pages by zero-based page number and answers `{"results": [{"hits": [...], "nbPages": n,
"nbHits": n}, ...]}`. Each kept response is labelled:

* ok          - records to land
* empty       - no records: the run stops here and lands what came before
* http_error  - status 400 or more: the run stops here and lands what came before
* no_range    - a later range page without its header: the run stops here
* fatal       - nothing usable (no connection, a body that is not JSON, a first page without paging
                data): the run is withheld and lands nothing
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.json import as_json_text, is_json_object, shield_numbers, unshield_numbers
from offerlake.functions.ranges import has_range, range_first, range_last, range_total

# The fields read from each body. Only the first element of results is looked into.
RANGE_ENVELOPE = "struct<resultats: array<string>>"
PAGE_ENVELOPE = "struct<results: array<string>>"
RESULT_ENVELOPE = "struct<hits: array<string>, nbPages: int, nbHits: bigint>"
# First elements that count as an empty result although they are no objects.
EMPTY_RESULTS = ("null", "false", "0", '""', "[]")

RESPONSE_COLUMNS = (
    "response_id",
    "run_id",
    "page_no",
    "attempt",
    "fetched_at",
    "status",
    "content_range",
    "body",
)


def distinct_responses(page_responses: DataFrame) -> DataFrame:
    """One row per response_id: a response logged twice is a copy of the whole row, so a
    row-level distinct removes it (map-side first, before the shuffle)."""
    return page_responses.distinct()


def keep_latest_attempt(responses: DataFrame) -> DataFrame:
    """The kept response of each (run_id, page_no): highest attempt, then latest fetch, then id.

    Copies of one response rank equal, so this also drops responses logged twice. The window is
    keyed by page, and a page holds a handful of attempts, so no task sees a large group.
    """
    w = Window.partitionBy("run_id", "page_no").orderBy(
        F.col("attempt").desc(), F.col("fetched_at").desc(), F.col("response_id").desc()
    )
    return responses.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def run_responses(runs: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Kept responses of the given runs, with the run's source, day and feed settings.

    `runs` is one row per run (as from valid_runs); responses of other runs are ignored.
    """
    resp = page_responses.select(*RESPONSE_COLUMNS)
    joined = resp.join(runs, "run_id", "inner")
    return keep_latest_attempt(joined)


def classify(kept: DataFrame) -> DataFrame:
    """Parse each kept response by its feed's api and label it.

    Adds: is_object, records (the page's records as JSON text), n_records, r_first, r_last,
    r_total (range header), nb_pages, nb_hits (page feed, first results element), body_head (the
    first 200 characters of the body), class and fatal_reason (no_status, not_json, no_results or
    no_paging, for fatal pages only).
    """
    is_range = F.col("api") == "range"
    shielded = kept.select("*", is_json_object("body").alias("is_object"), shield_numbers(F.col("body")).alias("_body"))
    parsed = shielded.select(
        "*",
        F.when(is_range, F.from_json("_body", RANGE_ENVELOPE).resultats).alias("_env"),
        F.when(~is_range, F.from_json("_body", PAGE_ENVELOPE).results).alias("_res"),
    )
    first, result = F.get(F.col("_res"), 0), F.col("_result")
    parsed = parsed.withColumn("_result", F.when(~is_range, F.from_json(first, RESULT_ENVELOPE)))
    body = F.try_parse_json("_body")
    odd_result = F.coalesce(F.to_json(F.try_variant_get(body, "$.results[0]", "variant")), F.lit("null"))
    range_values = F.try_variant_get(body, "$.resultats", "array<variant>")
    hit_values = F.try_variant_get(body, "$.results[0].hits", "array<variant>")
    records = F.when(is_range, as_json_text(F.col("_env"), range_values)).otherwise(as_json_text(result.hits, hit_values))
    step = parsed.select(
        "*",
        records.alias("records"),
        F.when(~is_range, result.nbPages).alias("nb_pages"),
        F.when(~is_range, result.nbHits).alias("nb_hits"),
        F.when(
            ~is_range,
            F.when(F.coalesce(F.size("_res"), F.lit(0)) <= 0, F.lit(False))
            .when(F.coalesce(first.startswith("{"), F.lit(False)), F.lit(True))
            .otherwise(odd_result.isin(*EMPTY_RESULTS)),
        ).alias("_has_results"),
        F.when(is_range, has_range("content_range")).alias("_has_range"),
        F.when(is_range, range_first("content_range")).alias("r_first"),
        F.when(is_range, range_last("content_range")).alias("r_last"),
        F.when(is_range, range_total("content_range")).alias("r_total"),
    ).drop("_env", "_res", "_result", "_body")

    status = F.col("status")
    n_records = F.greatest(F.coalesce(F.size("records"), F.lit(0)), F.lit(0))
    no_records = n_records <= 0
    first_page = F.col("page_no") == 0
    range_class = (
        F.when(status.isNull(), "fatal")
        .when(status == 204, "empty")
        .when(status >= 400, "http_error")
        .when(~F.col("is_object"), "fatal")
        .when(no_records, "empty")
        .when(first_page & ~F.col("_has_range"), "fatal")
        .when(
            ~first_page & (F.col("content_range").isNull() | (F.col("content_range") == "")),
            "no_range",
        )
        .otherwise("ok")
    )
    page_class = (
        F.when(status.isNull(), "fatal")
        .when(status >= 400, "http_error")
        .when(~F.col("is_object") | ~F.col("_has_results"), "fatal")
        .when(no_records, "empty")
        .when(first_page & F.col("nb_pages").isNull(), "fatal")
        .otherwise("ok")
    )
    cls = F.when(is_range, range_class).otherwise(page_class)
    reason = (
        F.when(status.isNull(), "no_status")
        .when(~F.col("is_object"), "not_json")
        .when(~is_range & ~F.col("_has_results"), "no_results")
        .otherwise("no_paging")
    )
    return step.select(
        "*",
        n_records.alias("n_records"),
        cls.alias("class"),
        F.substring("body", 1, 200).alias("body_head"),
    ).select(
        "*",
        F.when(F.col("class") == "fatal", reason).alias("fatal_reason"),
    ).drop("_has_results", "_has_range").withColumn("records", F.transform("records", unshield_numbers))
