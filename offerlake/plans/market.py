"""Reports on the job market for the dashboards: supply against demand, and what skills pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.operators.offers import range_offer_skills
from offerlake.plans.catalogue import current_lines

PLACE = ["api", "city", "contract_type"]


def market_tension_report(offers: DataFrame, seekers: DataFrame, feeds: DataFrame) -> DataFrame:
    """Offers and job seekers who would take them, by api, city and contract type, with their ratio.

    `offers` is the offer catalogue. A seeker without a city or contract type would take any; seekers of
    unknown feeds are left out. A combination is listed when an offer has it or a seeker names it in full.
    """
    supply = offers.where("contract_type is not null").select("api", F.explode(F.array_distinct("cities")).alias("city"), "contract_type")
    wishes = seekers.join(feeds.select("source", "api"), "source").groupBy(*PLACE).agg(F.count("*").alias("n"))
    named = wishes.where("city is not null and contract_type is not null")
    rows = supply.groupBy(*PLACE).agg(F.count("*").alias("n_offers")).join(
        named.withColumnRenamed("n", "_exact"), PLACE, "full_outer"
    )
    # What seekers leave open is counted once for each value they do name.
    for name, keys, open_ in (
        ("_city", ["api", "city"], "city is not null and contract_type is null"),
        ("_contract", ["api", "contract_type"], "city is null and contract_type is not null"),
        ("_any", ["api"], "city is null and contract_type is null"),
    ):
        rows = rows.join(wishes.where(open_).select(*keys, F.col("n").alias(name)), keys, "left")
    rows = rows.fillna(0, ["n_offers", "_exact", "_city", "_contract", "_any"])
    total = F.col("_exact") + F.col("_city") + F.col("_contract") + F.col("_any")
    return rows.select(*PLACE, "n_offers", total.alias("n_seekers")).withColumn(
        "tension", F.when(F.col("n_seekers") > 0, F.col("n_offers") / F.col("n_seekers"))
    )


def skill_pay_report(objects: DataFrame) -> DataFrame:
    """For each skill that range offers ask for: the offers, those that name a yearly pay and its median, and
    the other skill that most of them ask for too (the smallest text on a tie)."""
    offers = current_lines(range_offer_skills(objects), ["api", "offer_id"], ("skills", "pay"))
    asked = offers.select("pay", "skills", F.explode("skills").alias("skill"))
    figures = asked.groupBy("skill").agg(
        F.count("*").alias("n_offers"), F.count("pay").alias("n_paid"), F.median("pay").alias("median_pay")
    )
    pairs = asked.select("skill", F.explode("skills").alias("companion")).where("skill <> companion")
    together = pairs.groupBy("skill", "companion").agg(F.count("*").alias("n_together"))
    best = Window.partitionBy("skill").orderBy(F.desc("n_together"), "companion")
    first = together.withColumn("_row", F.row_number().over(best)).where("_row = 1").drop("_row")
    return figures.join(first, "skill", "left").select(
        "skill", "n_offers", "n_paid", "median_pay", "companion", F.coalesce("n_together", F.lit(0)).alias("n_together")
    )
