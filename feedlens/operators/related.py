"""For every post the posts whose tags are most alike, exactly and without comparing all posts.

Two posts that share the tags S are the more alike the fewer other tags they have.
So for any set of tags S only the few posts with the fewest tags that hold all of S
can be the best partners of a post through S.  Every post looks these up for each
subset of its own tags.  However common a tag is, it contributes a few posts.

The number of subsets doubles with every tag.  Posts with unusually many tags are
instead compared with all posts that share a tag with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import null_sentinel, split_tags

MOST_SUBSET_TAGS = 8  # tags up to which subsets are looked up: 255 of them


def tag_set(tag_list: Column) -> Column:
    """The distinct tags of a cleaned tag list in lower case, sorted; NULL without any."""
    tags = F.array_sort(F.array_distinct(F.transform(split_tags(null_sentinel(tag_list)), F.lower)))
    return F.when(F.size(tags) > 0, tags)


def _subsets(tags: Column) -> Column:
    """Every non-empty subset of up to ``MOST_SUBSET_TAGS`` tags, as one text (tags hold no comma)."""
    every = F.sequence(F.lit(1), F.call_function("shiftleft", F.lit(1), F.size(tags)) - 1)
    return F.transform(every, lambda chosen: F.array_join(
        F.filter(tags, lambda tag, i: F.call_function("shiftright", chosen, i).bitwiseAND(F.lit(1)) == 1), ","))


def _first(df: DataFrame, n: int, by: str, *order: str | Column) -> DataFrame:
    """The first n rows of each group; tasks drop further rows before they are moved."""
    return df.withColumn("_place", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("_place") <= n).drop("_place")


def related_posts(posts: DataFrame, k: int = 5) -> DataFrame:
    """(ind, rank, related_ind, similarity): the k other posts that are most alike.

    ``posts`` has ind, unique and not NULL, and tag_list.  Similarity is the number of shared tags
    divided by the number of tags that either post has.  Posts without tags have no
    rows, and posts that share tags with fewer than k others have fewer.  Equally
    similar posts rank by ind.
    """
    tagged = posts.select("ind", tag_set(F.col("tag_list")).alias("tags")).where("tags IS NOT NULL")
    tagged = tagged.select("ind", "tags", F.array_join("tags", ",").alias("label"))
    # Posts with the same tags have the same partners, so only distinct sets are compared.
    # k + 1 posts stand for a set, since a post is no partner of its own.
    members = _first(tagged, k + 1, "label", "ind")
    sets = members.groupBy("label").agg(F.first("tags").alias("tags")).withColumn("n", F.size("tags"))
    is_small = F.col("n") <= MOST_SUBSET_TAGS

    subsets = sets.where(is_small).select("label", "n", "tags", F.explode(_subsets(F.col("tags"))).alias("shared"))
    best = _first(subsets, k + 1, "shared", "n", "label").select("shared", F.col("label").alias("other"), F.col("tags").alias("other_tags"))
    small = subsets.join(best, "shared").select("label", "other", "tags", "other_tags")

    by_tag = sets.select("label", "tags", F.explode("tags").alias("tag"))
    large = by_tag.join(sets.where(~is_small).select(F.col("label").alias("other"), F.col("tags").alias("other_tags"),
                                                     F.explode("tags").alias("tag")), "tag").drop("tag")
    reverse = large.select(F.col("other").alias("label"), F.col("label").alias("other"), F.col("other_tags").alias("tags"),
                           F.col("tags").alias("other_tags"))
    pairs = small.unionByName(large).unionByName(reverse).groupBy("label", "other").agg(
        F.first(F.size(F.array_intersect("tags", "other_tags")) / F.size(F.array_union("tags", "other_tags"))).alias("similarity"))

    partners = pairs.join(members.select(F.col("label").alias("other"), F.col("ind").alias("related_ind")), "other")
    partners = (_first(partners, k + 1, "label", F.desc("similarity"), "related_ind")
                .groupBy("label").agg(F.collect_list(F.struct((-F.col("similarity")).alias("distance"), "related_ind")).alias("partners")))
    others = F.slice(F.array_sort(F.filter("partners", lambda p: p["related_ind"] != F.col("ind"))), 1, k)
    return (tagged.join(partners, "label").select("ind", F.posexplode(others).alias("place", "partner"))
            .select("ind", (F.col("place") + 1).alias("rank"), "partner.related_ind", (-F.col("partner.distance")).alias("similarity")))
