"""The offer catalogue: the offers of both APIs in one typed table, and what is derived from it.

An offer is named by (api, offer_id), whichever feeds stored it. Its current line is the one of the
latest day, then latest write, greatest file name and greatest line number. A line that is listed
twice cannot change any result here, so copies of lines are never looked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.text import plain_form
from offerlake.operators.offers import offer_details

#: Tasks that pick the best offers of one search before the final pick.
SLICES = 64
#: BM25: how fast repeated words saturate, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

FIELDS = ("title", "company", "contract_type", "cities", "offer_ts")


def current_lines(lines: DataFrame, keys: list[str], fields: tuple[str, ...], *more: Column) -> DataFrame:
    """One row per key with the fields of its current line."""
    latest = F.max(F.struct("day", "written_at", "file_name", "line_no", *fields)).alias("_line")
    rows = lines.groupBy(*keys).agg(latest, *more)
    kept = [c for c in rows.columns if c != "_line"]
    return rows.select(*kept, "_line.day", *[f"_line.{x}" for x in fields])


def offer_catalogue(objects: DataFrame) -> DataFrame:
    """One row per offer: its current line's fields and every feed that ever stored it."""
    return catalogue_of(offer_details(objects))


def catalogue_of(lines: DataFrame) -> DataFrame:
    """The same from lines whose fields are typed already."""
    sources = F.array_sort(F.collect_set("source")).alias("sources")
    rows = current_lines(lines, ["api", "offer_id"], FIELDS, sources)
    return rows.select(
        "api", "offer_id", "day", "title", "company", "contract_type", "cities", "offer_ts", "sources"
    )


def write_catalogue(catalogue: DataFrame, path: str) -> DataFrame:
    """Write the tables `offers`, `companies` and `offer_cities` below `path`, check their keys and
    references, and return the offers. Offers name their company; a city link names its offer."""
    spark = catalogue.sparkSession
    catalogue.write.parquet(f"{path}/offers")
    offers = spark.read.schema(catalogue.schema).parquet(f"{path}/offers")
    named = offers.where(F.col("company").isNotNull())
    named.groupBy("company").agg(F.count(F.lit(1)).alias("n_offers")).write.parquet(f"{path}/companies")
    links = offers.select("api", "offer_id", F.explode(F.array_distinct("cities")).alias("city"))
    links.write.parquet(f"{path}/offer_cities")

    companies = spark.read.parquet(f"{path}/companies")
    links = spark.read.parquet(f"{path}/offer_cities")
    for name, table, key in (
        ("offers", offers, ["api", "offer_id"]),
        ("companies", companies, ["company"]),
        ("offer_cities", links, ["api", "offer_id", "city"]),
    ):
        if not table.groupBy(*key).count().where("count > 1").isEmpty():
            raise ValueError(f"{name} has repeated keys")
    if not named.join(companies, "company", "left_anti").isEmpty():
        raise ValueError("offers refer to companies that are not there")
    if not links.join(offers, ["api", "offer_id"], "left_anti").isEmpty():
        raise ValueError("offer_cities refers to offers that are not there")
    return offers


def jobs_on_both_apis(catalogue: DataFrame) -> DataFrame:
    """Jobs that both APIs advertise. A job is a company, title and city, compared without case,
    accents, punctuation and spacing; an offer in several cities belongs to a job in each."""
    named = catalogue.where("title is not null and company is not null")
    rows = named.select("api", "offer_id", "offer_ts", "company", "title", F.explode("cities").alias("city"))
    jobs = rows.select(
        "api", "offer_id", "offer_ts", *[plain_form(x).alias(x) for x in ("company", "title", "city")]
    ).where("company <> '' and title <> '' and city <> ''").distinct()
    on_range, on_page = F.col("api") == "range", F.col("api") == "page"
    both = jobs.groupBy("company", "title", "city").agg(
        F.count_if(on_range).alias("n_range"),
        F.count_if(on_page).alias("n_page"),
        F.min(F.when(on_range, F.col("offer_ts"))).alias("_range"),
        F.min(F.when(on_page, F.col("offer_ts"))).alias("_page"),
    ).where("n_range > 0 and n_page > 0")
    first = F.least("_range", "_page")
    return both.select(
        "company", "title", "city", "n_range", "n_page", first.alias("first_ts"),
        F.when(F.col("_range") == F.col("_page"), "both")
        .when(F.col("_range") == first, "range").when(F.col("_page") == first, "page").alias("first_api"),
    )


def weekly_market_report(objects: DataFrame) -> DataFrame:
    """Offers per week and api, in total and by company, contract type and city, with their share
    of the week and the change against the week before. An offer counts once a week."""
    lines = offer_details(objects).withColumn("week_start", F.trunc("day", "week"))
    offers = current_lines(lines, ["week_start", "api", "offer_id"], ("company", "contract_type", "cities"))

    def figure(dimension: str, value: Column) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), value.alias("value"))

    figures = F.concat(
        F.array(
            figure("total", F.lit("all")), figure("company", F.col("company")),
            figure("contract_type", F.col("contract_type")),
        ),
        F.transform(F.array_distinct("cities"), lambda city: figure("city", city)),
    )
    counts = (
        offers.select("week_start", "api", F.inline(figures)).where("value is not null")
        .groupBy("week_start", "api", "dimension", "value").agg(F.count(F.lit(1)).alias("n_offers"))
    )
    week = Window.partitionBy("week_start", "api")
    total = F.max(F.when(F.col("dimension") == "total", F.col("n_offers"))).over(week)
    line = Window.partitionBy("api", "dimension", "value").orderBy("week_start")
    follows = F.lag("week_start").over(line) == F.date_sub("week_start", 7)
    before = F.when(follows, F.lag("n_offers").over(line)).otherwise(0)
    return counts.select(
        "week_start", "api", "dimension", "value", "n_offers",
        (F.col("n_offers") / total).alias("share"), (F.col("n_offers") - before).alias("change"),
    )


def offer_version_history(objects: DataFrame) -> DataFrame:
    """Every version of each offer with the days it was valid and the members that changed.

    Each stored day has one standing line, the last written. Its JSON is compared with members in
    order of their names, so only values and the order of arrays count.
    """
    lines = offer_details(objects, keep=("_v",)).withColumn("payload", F.to_json("_v"))
    last = F.max(F.struct("written_at", "file_name", "line_no", "payload"))
    days = lines.groupBy("api", "offer_id", "day").agg(last.alias("_line"))
    days = days.select("api", "offer_id", "day", "_line.payload")
    offer = Window.partitionBy("api", "offer_id")
    by_day = offer.orderBy("day")
    begun = days.select(
        "*", F.lag("payload").over(by_day).alias("_before"), F.row_number().over(by_day).alias("_n"),
        F.count(F.lit(1)).over(offer).alias("_days"),
    ).where("_before is null or payload <> _before")

    def members(payload: str) -> Column:
        return F.try_variant_get(F.try_parse_json(payload), "$", "map<string, variant>")

    def value(side: Column, name: Column) -> Column:
        return F.when(F.map_contains_key(side, name), F.coalesce(F.to_json(side[name]), F.lit("null")))

    versions = begun.select(
        "*", F.row_number().over(by_day).alias("version"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("valid_to"),
        (F.coalesce(F.lead("_n").over(by_day), F.col("_days") + 1) - F.col("_n")).cast("long").alias("n_days"),
        members("payload").alias("_new"), members("_before").alias("_old"),
    )
    new, old = F.col("_new"), F.col("_old")
    names = F.array_union(F.map_keys(new), F.map_keys(old))
    changed = F.filter(names, lambda name: ~value(new, name).eqNullSafe(value(old, name)))
    return versions.select(
        "api", "offer_id", "version", F.col("day").alias("valid_from"), "valid_to", "n_days",
        F.coalesce(F.array_sort(changed), F.array().cast("array<string>")).alias("changed"), "payload",
    )


def search_documents(objects: DataFrame) -> DataFrame:
    """Every offer with the words of its title and description, for `search_offers`."""
    offers = current_lines(offer_details(objects), ["api", "offer_id"], ("title", "description"))
    text = F.concat_ws(" ", "title", "description")
    return offers.select(
        "api", "offer_id", "title", F.filter(F.split(plain_form(text), " "), lambda w: w != "").alias("words")
    )


def search_offers(documents: DataFrame, feeds: DataFrame, top: int = 20) -> DataFrame:
    """The `top` offers for each saved search's keyword by BM25; ties go by api and offer id.

    `documents` is read several times and should be a stored table. Only words that are searched
    for are counted, and each search's best offers are picked in slices first.
    """
    searches = feeds.select(plain_form("keyword").alias("search")).where("search <> ''").distinct()
    terms = searches.select("search", F.explode(F.array_distinct(F.split("search", " "))).alias("word"))
    n_docs, mean = documents.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    words = documents.select("api", "offer_id", F.size("words").alias("_size"), F.explode("words").alias("word"))
    found = (
        words.join(terms.select("word").distinct(), "word")
        .groupBy("word", "api", "offer_id", "_size").agg(F.count(F.lit(1)).alias("_f"))
    )
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("_n"))
    rarity = F.log(1 + (F.lit(n_docs) - F.col("_n") + 0.5) / (F.col("_n") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("_size") / F.lit(mean or 1.0)
    part = rarity * F.col("_f") * (SATURATION + 1) / (F.col("_f") + SATURATION * length)
    scores = (
        found.join(spread, "word").join(terms, "word").groupBy("search", "api", "offer_id")
        .agg(F.round(F.sum(part), 6).alias("score"))
    )
    best = [F.col("score").desc(), "api", "offer_id"]
    sliced = scores.withColumn("_slice", F.pmod(F.xxhash64("offer_id"), F.lit(SLICES)))
    in_slice = F.row_number().over(Window.partitionBy("search", "_slice").orderBy(*best))
    first = sliced.withColumn("_row", in_slice).where(F.col("_row") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("search").orderBy(*best)))
    return ranked.where(F.col("rank") <= top).join(
        documents.select("api", "offer_id", "title"), ["api", "offer_id"]
    ).select("search", "rank", "api", "offer_id", "title", "score")
