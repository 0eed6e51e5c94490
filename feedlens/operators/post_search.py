"""Full-text search over posts: the posts whose words match a phrase best (BM25)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SATURATION = 1.2  # how fast further occurrences of a word stop counting
LENGTH_SHARE = 0.75  # how much a post's length counts against it


def words_of(text: Column) -> Column:
    """The runs of letters and digits of a text in lower case; none for NULL."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    return F.transform(found, F.lower)


def search_posts(posts: DataFrame, phrases: DataFrame, k: int = 10) -> DataFrame:
    """(phrase, rank, ind, score): for each phrase the k posts of highest score.

    ``posts`` has ind, unique, and text; ``phrases`` has phrase.  Rare words weigh
    more, and a word counts more the more often a post has it for its length.
    Only words of the phrases are moved, one row for each post that has the word.
    Equal scores rank by ind.
    """
    asked = phrases.select("phrase").distinct().select("phrase", F.explode(F.array_distinct(words_of(F.col("phrase")))).alias("word"))
    texts = posts.select("ind", words_of(F.col("text")).alias("words")).withColumn("length", F.size("words")).where("length > 0")
    n_posts, mean_length = texts.agg(F.count("*"), F.avg("length")).first()
    found = (texts.select("ind", "length", F.explode("words").alias("word")).join(asked.select("word").distinct(), "word", "left_semi")
             .groupBy("word", "ind", "length").agg(F.count("*").alias("times")))
    holders = found.groupBy("word").agg(F.count("*").alias("n"))
    weight = F.log(1 + (F.lit(n_posts) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    penalty = SATURATION * (1 - LENGTH_SHARE) + SATURATION * LENGTH_SHARE * F.col("length") / F.lit(mean_length or 1.0)
    share = (SATURATION + 1) * F.col("times") / (F.col("times") + penalty)
    weighted = asked.join(holders, "word").select("phrase", "word", weight.alias("weight"))
    scores = weighted.join(found, "word").groupBy("phrase", "ind").agg(F.sum(F.col("weight") * share).alias("score"))
    best_first = Window.partitionBy("phrase").orderBy(F.desc("score"), "ind")
    return (scores.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("phrase", "rank", "ind", "score"))
