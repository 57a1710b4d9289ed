"""Offers for job seekers, learned from what seekers did with earlier offers.

An offer has traits: the words of its title, its contract type and its cities. A seeker's profile asks for
some of them, and every reaction speaks for or against the traits of its offer. Factorising seekers by traits
(implicit feedback) tells how much a seeker likes traits that neither profile nor reactions name. An offer's
score for a seeker is the sum of

* the traits it shares with the profile, rare ones weighing more,
* the learned taste for the traits of its kind, times `TASTE_WEIGHT`,
* the logarithm of 1 plus the seekers who liked it.

Offers of one feed with the same title words and contract are one *kind*. Seekers are compared with kinds, in
blocks, and only the best kinds' offers are read. This gives the same offers as comparing with all of them:
the best `top_k` unseen offers come from the `top_k` + n kinds with the best first offers, n being the number
of offers that the seeker has reacted to.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.text import plain_form
from offerlake.operators.offers import offer_details
from offerlake.plans.catalogue import current_lines
from offerlake.storage import new_job_dir

TOP_K = 10
TASTE_WEIGHT = 3.0
FACTORS = 16
#: Seekers and kinds that one task compares at most, on average.
SEEKER_BLOCK, KIND_BLOCK = 5_000, 20_000
#: Ids that one window numbers at most, on average.
ID_BLOCK = 50_000

PICKED = "seeker_id long, kind string, base double, first double"


def _stored(df: DataFrame, job: str) -> DataFrame:
    path = new_job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _words(text: str) -> Column:
    words = F.filter(F.split(plain_form(text), " "), lambda w: F.length(w) > 1)
    return F.coalesce(F.array_sort(F.array_distinct(words)), F.array().cast("array<string>"))


def _marked(mark: str, values: Column) -> Column:
    return F.transform(F.array_distinct(F.array_compact(values)), lambda x: F.concat(F.lit(mark), x))


def _traits(words: Column, contract: Column, cities: Column) -> Column:
    return F.concat(_marked("word ", words), _marked("contract ", F.array(contract)), _marked("city ", cities))


def _numbered(values: DataFrame, name: str) -> DataFrame:
    """Distinct rows with a number from 0 without gaps, counted in blocks so that no task orders all."""
    values = _stored(values.distinct(), "tastes-ids")
    blocks = values.count() // ID_BLOCK + 1
    cut = values.withColumn("_block", F.pmod(F.xxhash64(*values.columns), F.lit(blocks)))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy("_block").count().select("_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_block").orderBy(*values.columns))
    rows = cut.withColumn("_place", place).join(starts, "_block")
    return rows.select(*values.columns, (F.col("_start") + F.col("_place") - 1).cast("int").alias(name))


def latest_reactions(reactions: DataFrame) -> DataFrame:
    """What each seeker last did with each offer: seeker_id, offer_id, liked. Without both ids a row says nothing."""
    rows = reactions.where("seeker_id is not null and offer_id is not null")
    last = F.max(F.struct("reacted_at", "reaction_id", "reaction"))["reaction"]
    return rows.groupBy("seeker_id", "offer_id").agg(F.coalesce(last.isin("applied", "saved"), F.lit(False)).alias("liked"))


def learn_tastes(evidence: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vectors of seekers (seeker_id, taste) and traits (trait, vector) from evidence (seeker_id, trait, weight);
    a seeker's taste for a trait is the product of both."""
    seekers = _stored(_numbered(evidence.select("seeker_id"), "user"), "tastes-seekers")
    traits = _stored(_numbered(evidence.select("trait"), "item"), "tastes-traits")
    ratings = evidence.groupBy("seeker_id", "trait").agg(F.sum("weight").alias("rating"))
    ratings = _stored(ratings.join(seekers, "seeker_id").join(traits, "trait").select("user", "item", "rating"), "tastes")
    if ratings.isEmpty():
        return (seekers.select("seeker_id", F.array().cast("array<double>").alias("taste")),
                traits.select("trait", F.array().cast("array<double>").alias("vector")))
    als = ALS(rank=FACTORS, implicitPrefs=True, alpha=1.0, regParam=0.1, userCol="user", itemCol="item",
              ratingCol="rating", seed=1)
    model = als.fit(ratings)
    vector = F.col("features").cast("array<double>")
    return (
        seekers.join(model.userFactors.withColumnRenamed("id", "user"), "user").select("seeker_id", vector.alias("taste")),
        traits.join(model.itemFactors.withColumnRenamed("id", "item"), "item").select("trait", vector.alias("vector")),
    )


def _best_kinds(top_k: int, taste_weight: float):
    """Compare a block of seekers with a block of kinds: the kinds with the best first offers for each seeker."""

    def compare(seekers: pd.DataFrame, kinds: pd.DataFrame) -> pd.DataFrame:
        if seekers.empty or kinds.empty:
            return pd.DataFrame(columns=["seeker_id", "kind", "base", "first"])
        holders, in_city = {}, {}
        for i, (traits, firsts) in enumerate(zip(kinds["traits"], kinds["firsts"])):
            for trait in traits:
                holders.setdefault(trait, []).append(i)
            for first in firsts:
                in_city.setdefault(first["city"], []).append((i, first["liked"]))
        anywhere = np.zeros(len(kinds))
        for i, liked in in_city[""]:
            anywhere[i] = liked
        width = max(map(len, kinds["vector"]))
        vectors = np.array([v if len(v) else np.zeros(width) for v in kinds["vector"]]).reshape(len(kinds), width)
        names, found = kinds["kind"].to_numpy(), []
        for row in seekers.itertuples():
            base = taste_weight * (vectors @ row.taste) if len(row.taste) and width else np.zeros(len(kinds))
            for want in row.wants:
                base[holders.get(want["trait"], [])] += want["rarity"]
            first = base + anywhere
            for i, liked in in_city.get(row.city, []) if row.city else []:
                first[i] = max(first[i], base[i] + liked + row.city_rarity)
            best = np.argsort(-first, kind="stable")[: top_k + row.n_seen]
            found.append((np.full(len(best), row.seeker_id), names[best], base[best], first[best]))
        ids, picked, bases, best_firsts = map(np.concatenate, zip(*found))
        return pd.DataFrame({"seeker_id": ids, "kind": pd.Series(picked, dtype=object), "base": bases, "first": best_firsts})

    return compare


def recommend_to_seekers(seekers: DataFrame, reactions: DataFrame, objects: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """The `top_k` best stored offers of each seeker's feed that the seeker has not reacted to yet.

    `objects` are the landing zone's lines that hold JSON objects. Returns seeker_id, rank (from 1), offer_id,
    title, score and liked_by, the number of seekers who liked the offer. A seeker without profile and reactions
    gets the offers that most seekers liked. Offers without a title are left out.
    """
    spark = objects.sparkSession
    # A repeated seeker keeps the latest profile.
    profile = F.max(F.struct("joined_at", "source", "headline", "contract_type", "city")).alias("p")
    people = seekers.where("seeker_id is not null").groupBy("seeker_id").agg(profile).select("seeker_id", "p.*")
    people = people.where("source is not null").withColumn(
        "traits", _traits(_words("headline"), F.col("contract_type"), F.array("city")))
    lines = current_lines(offer_details(objects), ["source", "offer_id"], ("title", "contract_type", "cities"))
    lines = lines.where("title is not null").withColumn("words", _words("title"))
    done = latest_reactions(reactions).join(people.select("seeker_id", "source"), "seeker_id")
    likes = done.groupBy("source", "offer_id").agg(F.count_if("liked").alias("liked_by"))
    kind = F.concat_ws("\t", "source", F.concat_ws(" ", "words"), "contract_type")
    offers = lines.join(likes, ["source", "offer_id"], "left").select(
        "source", "offer_id", "title", "day", "cities", kind.alias("kind"),
        F.coalesce("liked_by", F.lit(0)).alias("liked_by"),
        _traits(F.col("words"), F.col("contract_type"), F.col("cities")).alias("traits"),
    )
    offers, people = _stored(offers, "tastes-offers"), _stored(people, "tastes-people")
    seen = done.join(offers.select("source", "offer_id", "kind", "traits"), ["source", "offer_id"])
    seen = _stored(seen, "tastes-seen")

    weight = F.when(F.col("liked"), 1.0).otherwise(-1.0)
    asked = people.select("seeker_id", F.explode("traits").alias("trait"))
    evidence = seen.select("seeker_id", F.explode("traits").alias("trait"), weight.alias("weight"))
    tastes, vectors = learn_tastes(evidence.unionByName(asked.withColumn("weight", F.lit(1.0))))

    n_offers = offers.count()
    rarity = offers.select(F.explode("traits").alias("trait")).groupBy("trait").agg(
        F.log(F.lit(float(max(n_offers, 1))) / F.count(F.lit(1))).alias("rarity"))
    is_city = F.col("trait").startswith("city ")
    wants = asked.join(rarity, "trait").groupBy("seeker_id").agg(
        F.collect_list(F.when(~is_city, F.struct("trait", "rarity"))).alias("wants"),
        F.coalesce(F.sum(F.when(is_city, F.col("rarity"))), F.lit(0.0)).alias("city_rarity"))
    readers = (
        people.select("seeker_id", "source", F.coalesce("city", F.lit("")).alias("city"))
        .join(wants, "seeker_id", "left").join(tastes, "seeker_id", "left")
        .join(seen.groupBy("seeker_id").agg(F.count(F.lit(1)).alias("n_seen")), "seeker_id", "left")
        .select(
            "seeker_id", "source", "city", F.coalesce("city_rarity", F.lit(0.0)).alias("city_rarity"),
            F.coalesce("wants", F.array().cast("array<struct<trait:string,rarity:double>>")).alias("wants"),
            F.coalesce("taste", F.array().cast("array<double>")).alias("taste"),
            F.coalesce("n_seen", F.lit(0)).alias("n_seen"),
        )
    )
    readers = _stored(readers, "tastes-readers")

    # Each kind's offers stand on one shelf for all cities ('') and one for each city, the most liked first.
    liking = F.log1p("liked_by")
    cities = F.array_distinct(F.concat(F.array(F.lit("")), "cities"))
    seen_of_kind = seen.groupBy("seeker_id", "kind").agg(F.count(F.lit(1)).alias("n_kind"))
    most_seen = seen_of_kind.agg(F.coalesce(F.max("n_kind"), F.lit(0))).first()[0]
    order = Window.partitionBy("kind", "shelf").orderBy(F.desc("liked_by"), F.desc("day"), "offer_id")
    shelves = offers.select("source", "kind", "offer_id", "title", "day", "liked_by", F.explode(cities).alias("shelf"))
    shelves = _stored(shelves.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top_k + most_seen), "tastes-shelves")
    firsts = shelves.where("place = 1").groupBy("source", "kind").agg(
        F.collect_list(F.struct(F.col("shelf").alias("city"), liking.alias("liked"))).alias("firsts"))
    of_kind = offers.groupBy("kind").agg(F.first(F.filter("traits", lambda t: ~t.startswith("city "))).alias("traits"))
    meaning = of_kind.select("kind", F.explode("traits").alias("trait")).join(vectors, "trait").join(rarity, "trait")
    meaning = meaning.groupBy("kind").agg(
        vector_to_array(Summarizer.mean(array_to_vector("vector"), F.col("rarity") + 1e-9)).alias("vector"))
    kinds = firsts.join(of_kind, "kind").join(meaning, "kind", "left").withColumn(
        "vector", F.coalesce("vector", F.array().cast("array<double>")))
    kinds = _stored(kinds, "tastes-kinds")

    def blocks(table: DataFrame, rows: int) -> int:
        most = table.groupBy("source").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
        return most // rows + 1

    def dealt(table: DataFrame, key: str, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)
        return table.select("*", F.pmod(F.xxhash64(key), F.lit(n_own)).cast("int").alias(own), every)

    n_readers, n_kinds = blocks(readers, SEEKER_BLOCK), blocks(kinds, KIND_BLOCK)
    cell = ["source", "reader_block", "kind_block"]
    left = dealt(readers, "seeker_id", "reader_block", n_readers, "kind_block", n_kinds).groupBy(*cell)
    right = dealt(kinds, "kind", "kind_block", n_kinds, "reader_block", n_readers).groupBy(*cell)
    picked = left.cogroup(right).applyInPandas(_best_kinds(top_k, TASTE_WEIGHT), PICKED)
    picked = picked.join(readers.select("seeker_id", "n_seen", "city", "city_rarity"), "seeker_id")
    best = Window.partitionBy("seeker_id").orderBy(F.desc("first"), "kind")
    picked = picked.withColumn("_turn", F.row_number().over(best)).where(F.col("_turn") <= top_k + F.col("n_seen"))

    looked = F.explode(F.array_distinct(F.array(F.lit(""), F.col("city")))).alias("shelf")
    asked_for = picked.join(seen_of_kind, ["seeker_id", "kind"], "left").select(
        "seeker_id", "kind", "base", "city_rarity", looked, F.coalesce("n_kind", F.lit(0)).alias("n_kind"))
    found = asked_for.join(shelves, ["kind", "shelf"]).where(F.col("place") <= top_k + F.col("n_kind"))
    score = F.col("base") + liking + F.when(F.col("shelf") != "", F.col("city_rarity")).otherwise(0.0)
    found = found.join(seen.select("seeker_id", "offer_id"), ["seeker_id", "offer_id"], "left_anti")
    found = found.groupBy("seeker_id", "offer_id", "title", "day", "liked_by").agg(F.max(score).alias("score"))
    ranks = Window.partitionBy("seeker_id").orderBy(F.desc("score"), F.desc("day"), "offer_id")
    top = found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top_k)
    return top.select("seeker_id", "rank", "offer_id", "title", F.round("score", 6).alias("score"), "liked_by")
