"""Offer recommendation for job seekers, content-based.

Each saved search stands for a job seeker: its keyword is what they look for and, for page feeds,
its country is where. Every stored offer is scored for every seeker by the words its title shares
with the keyword, each word weighted by its inverse document frequency over all stored titles, with
a bonus when the whole keyword appears as a phrase. Each seeker gets their top offers, the most
recent version of each offer only.

Scale: searches are never paired with offers one by one. Offers that hold the same searched words and
phrases and lie in the same country score alike in every search, so only the newest few of each such
kind can be recommended. Kinds are found by joins on words and on runs of words, which grow with the
titles; searches are then paired with kinds. Each best-of pick is taken in two steps, first within slices
of the candidates, then over the slice winners, so no task ranks all candidates of a popular search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.text import matches_keyword_column
from offerlake.storage import shared_dir

TOP_K = 10
SLICES = 16


def _words(col: str) -> F.Column:
    return F.array_distinct(
        F.filter(F.split(F.lower(F.col(col)), r"[^\p{L}\p{Nd}]+"), lambda w: F.length(w) > 1)
    )


def _tokens(col: str) -> F.Column:
    """All words in order. Texts that are equal without regard to case give equal words."""
    folded = F.translate(F.lower(F.upper(F.col(col))), "\u03c2\u0307", "\u03c3")
    return F.filter(F.split(folded, r"[^\p{L}\p{Nd}]+"), lambda w: w != "")


def _word_runs(tokens: str, longest: int) -> F.Column:
    """Every run of up to `longest` neighbouring words, joined by spaces."""
    def starting_at(i):
        lengths = F.sequence(F.lit(1), F.least(F.size(tokens) - i, F.lit(longest)))
        return F.transform(lengths, lambda n: F.array_join(F.slice(tokens, i + 1, n), " "))

    starts = F.when(F.size(tokens) > 0, F.sequence(F.lit(0), F.size(tokens) - 1))
    return F.array_distinct(F.flatten(F.transform(starts, starting_at)))


def _phrases(offers: DataFrame, keywords: DataFrame) -> DataFrame:
    """(offer_id, keyword) for each keyword that stands in an offer's title as a phrase."""
    keywords = keywords.select("keyword", _tokens("keyword").alias("_tokens"))
    longest = keywords.agg(F.max(F.size("_tokens"))).first()[0] or 1
    titles = offers.select("offer_id", "title", _tokens("title").alias("_tokens"))
    runs = titles.select("offer_id", "title", F.explode(_word_runs("_tokens", longest)).alias("_run"))
    near = runs.join(keywords.select("keyword", F.array_join("_tokens", " ").alias("_run")), "_run")
    return near.where(matches_keyword_column("title", "keyword")).select("offer_id", "keyword")


def _best(rows: DataFrame, keys: list[str], order: list, top_k: int) -> DataFrame:
    """The first `top_k` rows of each group, with their rank."""
    salted = rows.withColumn("_slice", F.pmod(F.xxhash64("offer_id"), F.lit(SLICES)))
    in_slice = F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order))
    first = salted.withColumn("_r", in_slice).where(F.col("_r") <= top_k).drop("_r", "_slice")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return first.withColumn("rank", rank).where(F.col("rank") <= top_k)


def newest_of_each_kind(offers: DataFrame, words: DataFrame, phrases: DataFrame, top_k: int) -> DataFrame:
    """The newest `top_k` offers of each country and overall among those that hold the same searched words
    (offer_id, word) and phrases (offer_id, keyword)."""
    kinds = words.unionByName(phrases, allowMissingColumns=True).groupBy("offer_id").agg(
        F.array_sort(F.collect_set("word")).alias("_words"), F.array_sort(F.collect_set("keyword")).alias("_phrases")
    )
    anywhere = F.array(F.lit(None).cast("string"))  # what a search without a country asks for
    countries = F.array_distinct(F.concat(anywhere, F.coalesce("country_codes", anywhere)))
    placed = kinds.join(offers, "offer_id").select(
        "offer_id", "title", "day", "_words", "_phrases", F.explode(countries).alias("_country")
    )
    return _best(placed, ["_words", "_phrases", "_country"], [F.col("day").desc(), F.col("offer_id")], top_k)


def recommend_offers(typed: DataFrame, feeds: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Top `top_k` stored offers for every saved search, with their score and rank."""
    shared_dir(typed.sparkSession)
    offers = typed.where(F.col("offer_id").isNotNull() & F.col("title").isNotNull())
    latest = F.max(F.struct("day", "file_name", "line_no", "title", "country_codes", "api"))
    current = offers.groupBy("offer_id").agg(latest.alias("_o")).select(
        "offer_id",
        F.col("_o.day").alias("day"),
        F.col("_o.title").alias("title"),
        F.col("_o.country_codes").alias("country_codes"),
    ).checkpoint()
    n_offers = current.count()
    searches = feeds.select("keyword", "country").distinct()
    terms = searches.select("keyword", "country", F.explode(_words("keyword")).alias("word"))
    found = current.select("offer_id", F.explode(_words("title")).alias("word")).join(
        terms.select("word").distinct(), "word"
    )
    df = found.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    idf = df.select("word", F.log(F.lit(n_offers + 1) / (F.col("_df") + 1)).alias("idf"))
    weighed = terms.join(idf, "word").groupBy("keyword", "country").agg(
        F.array_sort(F.collect_list(F.struct("word", "idf"))).alias("_terms")
    )

    phrases = _phrases(current, terms.select("keyword").distinct())
    newest = newest_of_each_kind(current, found, phrases, top_k)

    by_word = newest.drop("rank").withColumn("_word", F.explode("_words"))
    wanted = weighed.withColumn("_term", F.explode("_terms.word"))
    shared = F.filter("_terms", lambda t: F.array_contains("_words", t.word))
    matched = by_word.join(
        wanted, (F.col("_word") == F.col("_term")) & F.col("_country").eqNullSafe(F.col("country"))
    ).where(F.col("_word") == shared[0].word)  # once, however many words are shared
    phrase = F.when(F.array_contains("_phrases", F.col("keyword")), F.lit(1.0)).otherwise(F.lit(0.0))
    score = F.aggregate(shared, F.lit(0.0), lambda total, t: total + t.idf) + phrase
    ranked = matched.select("keyword", "country", "offer_id", "title", "day", score.alias("score"))
    order = [F.col("score").desc(), F.col("day").desc(), F.col("offer_id")]
    top = _best(ranked, ["keyword", "country"], order, top_k)
    seekers = feeds.select(F.col("source").alias("seeker"), F.col("keyword").alias("_k"), F.col("country").alias("_c"))
    return top.join(
        seekers, (F.col("keyword") == F.col("_k")) & F.col("country").eqNullSafe(F.col("_c"))
    ).select("seeker", "rank", "offer_id", "title", "day", F.round("score", 6).alias("score"))
