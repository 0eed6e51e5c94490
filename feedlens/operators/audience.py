"""Who follows and who stays: follower counts over time, active accounts and lookalike names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import utc_year
from feedlens.operators.accounts import has_account
from feedlens.operators.labels import label_of


def follower_growth(posts: DataFrame, places: DataFrame) -> DataFrame:
    """(poster_name, month, posts, followers, change) from each poster's first to last month with a post.

    ``posts`` and ``places`` are cleaned; ``places`` has the time of each post.  A
    month's followers are those of the latest post so far, the highest count among
    posts of the same time.  Posts are reduced to months before months are put in
    order, so a busy poster costs no more than the months it was active.
    """
    timed = (posts.where("poster_name IS NOT NULL AND follower_count IS NOT NULL").select("ind", "poster_name", "follower_count")
             .join(places.where("timestamp IS NOT NULL").select("ind", "timestamp"), "ind"))
    months = timed.groupBy("poster_name", F.trunc("timestamp", "month").alias("month")).agg(
        F.count("*").alias("posts"), F.max(F.struct("timestamp", "follower_count"))["follower_count"].cast("long").alias("followers"))
    in_order = Window.partitionBy("poster_name").orderBy("month")
    spans = months.select("*", F.lag("followers").over(in_order).alias("before"),
                          F.coalesce(F.add_months(F.lead("month").over(in_order), -1), "month").alias("last"))
    filled = spans.select("poster_name", "posts", "followers", "before",
                          F.posexplode(F.sequence("month", "last", F.expr("INTERVAL 1 MONTH"))).alias("later", "month"))
    has_posts = F.col("later") == 0
    return filled.select("poster_name", "month", F.when(has_posts, F.col("posts")).otherwise(0).alias("posts"), "followers",
                         F.when(has_posts, F.col("followers") - F.col("before")).otherwise(0).alias("change"))


def account_retention(users: DataFrame, places: DataFrame) -> DataFrame:
    """(join_year, post_year, accounts, active_accounts): how many of a year's new accounts posted in each year since.

    ``users`` and ``places`` are cleaned feeds.  An account is active in a year with a
    post that is not older than the account.  Repeated deliveries change nothing.
    """
    owned = users.where(has_account())
    joined = owned.select("user_name", "date_joined").distinct().groupBy(utc_year(F.col("date_joined")).alias("join_year")).agg(
        F.count("*").alias("accounts"))
    # The latest time of a post in a year tells whether any of them counts.
    times = (places.where("ind IS NOT NULL AND timestamp IS NOT NULL")
             .groupBy("ind", utc_year(F.col("timestamp")).alias("post_year")).agg(F.max("timestamp").alias("latest")))
    active = (owned.where("ind IS NOT NULL").select("user_name", "date_joined", "ind").distinct().join(times, "ind")
              .where("latest >= date_joined").select("user_name", "date_joined", "post_year").distinct()
              .groupBy(utc_year(F.col("date_joined")).alias("join_year"), "post_year").agg(F.count("*").alias("active_accounts")))
    return active.join(joined, "join_year").select("join_year", "post_year", "accounts", "active_accounts")


def lookalike_posters(posters: DataFrame) -> DataFrame:
    """(poster_name, lookalike, followers, lookalike_followers): names that one inserted, deleted or replaced character makes equal.

    ``posters`` has poster_name and follower_count.  Case and white space don't tell
    names apart.  The name with more followers comes first.  Every name is listed
    without each of its characters.  Two names that differ in one character agree
    without it, and a name that lacks one equals the other without it, so both joins
    find nothing but true pairs.
    """
    names = (posters.select(label_of(F.col("poster_name")).alias("name"), "follower_count").where("name != ''")
             .groupBy("name").agg(F.max("follower_count").cast("long").alias("followers")))
    name, size = F.col("name"), F.length("name")
    without = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        i.alias("place"), F.concat(name.substr(F.lit(1), i - 1), name.substr(i + 1, size)).alias("rest")))
    shorter = names.select("name", "followers", F.inline(without))
    other = shorter.select(F.col("name").alias("other"), F.col("followers").alias("other_followers"), "place", "rest")
    replaced = shorter.join(other, ["place", "rest"]).where("name < other")
    deleted = names.join(other.drop("place").distinct(), F.col("name") == F.col("rest"))
    columns = ["name", "followers", "other", "other_followers"]
    pairs = replaced.select(columns).unionByName(deleted.select(columns))
    ahead = F.coalesce("followers", F.lit(-1)) - F.coalesce("other_followers", F.lit(-1))
    first = (ahead > 0) | ((ahead == 0) & (F.col("name") < F.col("other")))
    return pairs.select(*(F.when(first, F.col(a)).otherwise(F.col(b)).alias(alias) for a, b, alias in (
        ("name", "other", "poster_name"), ("other", "name", "lookalike"),
        ("followers", "other_followers", "followers"), ("other_followers", "followers", "lookalike_followers"))))
