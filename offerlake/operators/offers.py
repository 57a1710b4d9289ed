"""Offers in the landing zone: typed fields, the feeds' search filters, and offer-level reports.

The two APIs name their fields differently: a range record has `id`, `title` and `created_at`
(ISO text); a page-feed hit has `objectID`, `name`, `published_at_timestamp` (epoch seconds) and
`offices[].country_code`. Each line is parsed once into a variant; a field counts only when it has
the expected JSON type, so a number never passes for a string or a string for a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.text import matches_keyword, normalize_title
from offerlake.functions.windows import (
    day_end_epoch,
    day_start_epoch,
    parse_iso_instant,
    utc_date,
)

TYPED_COLUMNS = (
    "file_name", "line_no", "source", "day", "api", "offer_id", "title", "offer_ts", "country_codes",
)


# How range offers tell a yearly pay.
YEARLY_PAY = r"\AAnnuel de ([0-9]+) à ([0-9]+) EUR\z"

# 9999-12-31T23:59:59Z: a larger epoch is in another unit, such as microseconds.
LAST_EPOCH_SECOND = 253_402_300_799


def _parsed(df: DataFrame) -> Column:
    """The payload as a variant. A name that an object repeats keeps its last value, as JSON parsers
    do; the session must allow that, or the whole line would be lost."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    return F.try_parse_json("payload")


def _string_at(v: Column, path: str) -> Column:
    field = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def _integer_at(v: Column, path: str) -> Column:
    field = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == "BIGINT", F.try_variant_get(field, "$", "bigint"))


def epoch_instant(seconds: Column) -> Column:
    """The instant of an epoch in seconds; null when no timestamp can hold it."""
    return F.when(F.abs(seconds) <= LAST_EPOCH_SECOND, F.timestamp_seconds(seconds))


def _code(office: Column) -> Column:
    return F.try_variant_get(office, "$.country_code", "variant")


def _country_codes(v: Column) -> Column:
    offices = F.try_variant_get(v, "$.offices", "array<variant>")
    strings = F.filter(offices, lambda o: F.schema_of_variant(_code(o)) == "STRING")
    return F.coalesce(
        F.transform(strings, lambda o: F.try_variant_get(o, "$.country_code", "string")),
        F.array().cast("array<string>"),
    )


def typed_offer_fields(objects: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed offer columns out of JSON-object lines that carry their feed's api.

    offer_id: id (range) or objectID (page) when a string. title: title (range) or name (page)
    when a string. offer_ts: created_at as an ISO instant (range) or published_at_timestamp as
    integer epoch seconds (page). country_codes: the string country codes of a hit's offices in
    order (empty when there are none), null for range lines. Columns named in `keep` (such as
    payload or written_at) are carried along.
    """
    parsed = objects.withColumn("_v", _parsed(objects))
    is_range = F.col("api") == "range"
    pv = F.col("_v")
    offer_ts = F.when(is_range, parse_iso_instant(_string_at(pv, "$.created_at"))).otherwise(
        epoch_instant(_integer_at(pv, "$.published_at_timestamp"))
    )
    return parsed.select(
        "file_name",
        "line_no",
        "source",
        "day",
        "api",
        F.when(is_range, _string_at(pv, "$.id")).otherwise(_string_at(pv, "$.objectID")).alias("offer_id"),
        F.when(is_range, _string_at(pv, "$.title")).otherwise(_string_at(pv, "$.name")).alias("title"),
        offer_ts.alias("offer_ts"),
        F.when(~is_range, _country_codes(pv)).alias("country_codes"),
        *keep,
    )


def offer_details(objects: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines of offers with an id: the typed fields, written_at, company, contract_type,
    description and cities. A value that is no string is null; cities holds only strings."""
    return line_details(objects, keep).where(F.col("offer_id").isNotNull())


def line_details(objects: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The same for all lines, also those without an id. A table of them is written with one parse of each
    line; a test for the id in the same query would parse it once more."""
    typed = typed_offer_fields(objects, keep=("written_at", "_v", *[x for x in keep if x != "_v"]))
    v, is_range = F.col("_v"), F.col("api") == "range"

    def either(range_path: str, page_path: str) -> Column:
        return F.when(is_range, _string_at(v, range_path)).otherwise(_string_at(v, page_path))

    offices = F.try_variant_get(v, "$.offices", "array<variant>")
    cities = F.when(is_range, F.array(_string_at(v, "$.location.label"))).otherwise(
        F.transform(offices, lambda office: _string_at(office, "$.city"))
    )
    rows = typed.select(
        "*",
        either("$.company.name", "$.organization.name").alias("company"),
        _string_at(v, "$.contract_type").alias("contract_type"),
        either("$.description", "$.summary").alias("description"),
        F.coalesce(F.array_compact(cities), F.array().cast("array<string>")).alias("cities"),
    )
    return rows if "_v" in keep else rows.drop("_v")


def range_offer_skills(objects: DataFrame) -> DataFrame:
    """Lines of range offers with an id, the distinct labels of the skills they ask for, and their pay: the
    middle of a yearly span in euros, null when the salary is told otherwise."""
    rows = typed_offer_fields(objects.where("api = 'range'"), keep=("written_at", "_v")).where("offer_id is not null")
    skills = F.try_variant_get("_v", "$.skills", "array<variant>")
    labels = F.array_compact(F.transform(skills, lambda skill: _string_at(skill, "$.label")))
    ends = [F.regexp_extract(_string_at(F.col("_v"), "$.salary.label"), YEARLY_PAY, i).try_cast("double") for i in (1, 2)]
    return rows.withColumns({
        "skills": F.coalesce(F.array_distinct(labels), F.array().cast("array<string>")), "pay": (ends[0] + ends[1]) / 2,
    }).drop("_v")


def filter_keyword(typed: DataFrame, keyword: str = "data") -> DataFrame:
    """Offers whose title holds the keyword as a whole word, case-insensitively."""
    return typed.where(matches_keyword("title", keyword)).select(
        "file_name", "line_no", "source", "day", "title"
    )


def filter_created_between(objects: DataFrame, min_iso: str, max_iso: str) -> DataFrame:
    """Range offers created in [min_iso, max_iso + 1 second): both ends inclusive to the second."""
    v = _parsed(objects)
    created = parse_iso_instant(_string_at(v, "$.created_at"))
    lo = parse_iso_instant(F.lit(min_iso))
    hi = parse_iso_instant(F.lit(max_iso)) + F.expr("INTERVAL 1 SECOND")
    rng = objects.where(F.col("api") == "range").withColumn("created_at", created)
    return rng.where((F.col("created_at") >= lo) & (F.col("created_at") < hi)).select(
        "file_name", "line_no", "source", "day", "created_at"
    )


def filter_published_between(objects: DataFrame, min_ts: int, max_ts: int) -> DataFrame:
    """Page offers whose integer publication epoch lies in [min_ts, max_ts]."""
    v = _parsed(objects)
    pg = objects.where(F.col("api") == "page").withColumn(
        "published_at_timestamp", _integer_at(v, "$.published_at_timestamp")
    )
    return pg.where(F.col("published_at_timestamp").between(min_ts, max_ts)).select(
        "file_name", "line_no", "source", "day", "published_at_timestamp"
    )


def filter_office_country(objects: DataFrame, country: str = "FR") -> DataFrame:
    """Page offers with at least one office whose country_code is exactly the given string."""
    v = _parsed(objects)
    pg = objects.where(F.col("api") == "page").select(
        "file_name", "line_no", "source", "day",
        F.try_variant_get(v, "$.offices", "array<variant>").alias("_offices"),
    )
    hit = F.exists(
        "_offices",
        lambda o: (F.schema_of_variant(_code(o)) == "STRING")
        & (F.try_variant_get(o, "$.country_code", "string") == country),
    )
    return pg.where(F.coalesce(hit, F.lit(False))).select(
        "file_name", "line_no", "source", "day", F.size("_offices").cast("int").alias("n_offices")
    )


def keyword_country_window_offers(typed: DataFrame, keyword: str = "data", country: str = "FR") -> DataFrame:
    """The page feed's search re-run on stored offers: keyword, publication inside the partition
    day, and an office in the country."""
    pg = typed.where(F.col("api") == "page")
    epoch = F.unix_seconds("offer_ts")
    in_day = epoch.between(day_start_epoch("day"), day_end_epoch("day"))
    in_country = F.array_contains("country_codes", country)
    keep = matches_keyword("title", keyword) & F.coalesce(in_day, F.lit(False)) & in_country
    return pg.where(keep).select("file_name", "line_no", "source", "day")


def keyword_created_window_offers(typed: DataFrame, keyword: str = "data") -> DataFrame:
    """The range feed's search re-run on stored offers: keyword and creation inside the day."""
    rng = typed.where(F.col("api") == "range")
    micros = F.unix_micros("offer_ts")
    lo = day_start_epoch("day") * F.lit(1_000_000)
    in_day = (micros >= lo) & (micros < lo + F.lit(86_400_000_000))
    keep = matches_keyword("title", keyword) & F.coalesce(in_day, F.lit(False))
    return rng.where(keep).select("file_name", "line_no", "source", "day")


def daily_keyword_counts(zone: DataFrame, typed: DataFrame, keyword: str = "data") -> DataFrame:
    """Per feed-day of the landing zone: lines, JSON objects, and keyword matches."""
    base = zone.groupBy("source", "day").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.count(F.when(F.col("payload").startswith("{"), 1)).cast("long").alias("n_objects"),
    )
    kw = typed.where(matches_keyword("title", keyword)).groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("_kw")
    )
    return base.join(kw, ["source", "day"], "left").select(
        "source", "day", "n_lines", "n_objects", F.coalesce("_kw", F.lit(0)).cast("long").alias("n_keyword")
    )


def country_offer_counts(typed: DataFrame) -> DataFrame:
    """Page offers per (day, office country code as written); a line counts once per code."""
    pg = typed.where(F.col("api") == "page").select(
        "day", F.explode(F.array_distinct("country_codes")).alias("country_code")
    )
    return pg.groupBy("day", "country_code").agg(F.count(F.lit(1)).cast("long").alias("n_offers"))


def off_window_records(typed: DataFrame) -> DataFrame:
    """Offers filed under a day other than their own creation or publication day."""
    rec = typed.where(F.col("offer_ts").isNotNull()).withColumn("record_day", utc_date("offer_ts"))
    return rec.where(F.col("record_day") != F.col("day")).select(
        "file_name", "line_no", "source", "day", "record_day",
        F.datediff("day", "record_day").cast("int").alias("lag_days"),
    )


def repeated_offers_report(typed: DataFrame) -> DataFrame:
    """Offers stored on more than one line of the same feed-day; nothing is removed."""
    ids = typed.where(F.col("offer_id").isNotNull())
    return (
        ids.groupBy("source", "day", "offer_id")
        .agg(F.count(F.lit(1)).cast("long").alias("n_lines"))
        .where(F.col("n_lines") >= 2)
    )


def offer_upsert_by_id(typed_with_payload: DataFrame) -> DataFrame:
    """One current version per (source, offer_id): the line of the latest day, then latest write,
    then greatest file name and line number. A partial aggregate: hot ids reduce map-side."""
    ids = typed_with_payload.where(F.col("offer_id").isNotNull())
    latest = F.max(F.struct("day", "written_at", "file_name", "line_no", "payload"))
    agg = ids.groupBy("source", "offer_id").agg(latest.alias("_v"))
    return agg.select(
        "source", "offer_id", "_v.day", "_v.file_name", "_v.line_no", "_v.payload"
    )


def feed_overlap(typed: DataFrame) -> DataFrame:
    """Range offers that two or more saved searches landed on the same day."""
    ids = typed.where((F.col("api") == "range") & F.col("offer_id").isNotNull())
    pairs = ids.select("day", "offer_id", "source").distinct()
    agg = pairs.groupBy("day", "offer_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_sources"),
        F.array_sort(F.collect_list("source")).alias("sources"),
    )
    return agg.where(F.col("n_sources") >= 2)


def approx_distinct_offers(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct offer ids per feed, across all days (HyperLogLog++ sketch per feed)."""
    ids = typed.where(F.col("offer_id").isNotNull())
    return ids.groupBy("source").agg(
        F.approx_count_distinct("offer_id", rsd).cast("double").alias("approx_distinct")
    )


def approx_frequent_titles(typed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Job titles (normalized) that make up at least `min_share` of an api's offers, with counts.

    Counting is a partial aggregate per (api, title), so a very common title is reduced map-side;
    the share threshold is applied against the api's total in one small join.
    """
    titled = typed.where(F.col("title").isNotNull()).select("api", normalize_title("title").alias("title"))
    counts = titled.groupBy("api", "title").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy("api").agg(F.sum("_n").alias("_total"))
    j = counts.join(totals, "api")
    return j.where(F.col("_n") >= F.col("_total") * F.lit(min_share)).select(
        "api", "title", F.col("_n").cast("double").alias("approx_count")
    )


def offer_ids_from_payload(df: DataFrame) -> DataFrame:
    """Adds offer_id (id of a range record, objectID of a page hit, when a string) from payload."""
    v = _parsed(df)
    oid = F.when(F.col("api") == "range", _string_at(v, "$.id")).otherwise(_string_at(v, "$.objectID"))
    return df.withColumn("offer_id", oid)
