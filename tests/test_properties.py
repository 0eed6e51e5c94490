"""Properties that hold for any input: row counts, round trips, subsets and
independence from partitioning."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.operators.cleaning import clean_geo, clean_pin, clean_user
from feedlens.operators.ranking import top_with_ties
from feedlens.plans import feed_jobs, reports
from feedlens.sources import publish
from feedlens.sources.tables import read_table
from feedlens.streaming import ingest

texts = st.one_of(st.none(), st.text(max_size=12),
                  st.sampled_from(["N/A", "", "No", "Nordic", "12k", "1.5k", "2.3M", " 3k", "Error"]))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), texts, texts, texts),
                max_size=25))
def test_cleaning_keeps_every_row(spark, rows):
    raw = spark.createDataFrame(
        [(k, t, f, c) for k, t, f, c in rows],
        "index bigint, title string, follower_count string, category string")
    for c in ["unique_id", "description", "poster_name", "tag_list", "is_image_or_video",
              "image_src", "save_location"]:
        raw = raw.withColumn(c, F.col("title"))
    raw = raw.withColumn("downloaded", F.lit(1).cast("bigint"))
    for mode in ("literal", "scaled"):
        assert clean_pin(raw, followers=mode).count() == len(rows)


@pytest.mark.parametrize("feed,key,table", [("pin", "index", "pin_source"),
                                            ("geo", "ind", "geo_source"),
                                            ("user", "ind", "user_source")])
def test_stream_envelope_decodes_to_the_source_row(spark, sf_medium, feed, key, table):
    source = read_table(spark, sf_medium, table)
    messages = publish.stream_messages(source, feed, key, "app")
    records = messages.select(F.col("stream_name"),
                              F.get_json_object("message", "$.Data").cast("binary").alias("data"))
    decoded = ingest.decode_payloads(records, feed)
    want = source.select(*[F.col(f.name).cast(f.dataType) for f in ingest.FEEDS[feed]["stream"].fields])
    assert decoded.exceptAll(want).count() == 0 and want.exceptAll(decoded).count() == 0


def test_cleaning_keeps_row_counts_on_feeds(spark, sf_small):
    for name, clean in (("pin_feed", clean_pin), ("geo_feed", clean_geo), ("user_feed", clean_user)):
        raw = read_table(spark, sf_small, name)
        assert clean(raw).count() == raw.count()


def test_single_winners_are_among_tied_winners(spark, sf_medium):
    pin, user = feed_jobs.cleaned_pin(spark, sf_medium), feed_jobs.cleaned_user(spark, sf_medium)
    counts = reports.age_band_category_counts(pin, user)
    ties = top_with_ties(counts, ["age_group"], [F.col("category_count").desc()])
    single = reports.top_category_by_age(pin, user)
    assert single.exceptAll(ties).count() == 0
    assert single.count() == ties.select("age_group").distinct().count()


@pytest.mark.parametrize("job", [feed_jobs.run_top_category_by_country,
                                 feed_jobs.run_median_followers_by_age_and_year,
                                 feed_jobs.run_top_poster_by_country])
def test_results_do_not_depend_on_partitioning(spark, sf_medium, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("1", "5", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append(sorted(map(tuple, job(spark, sf_medium).collect()), key=repr))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize("feed,key,table", [("pin", "index", "pin_source"),
                                            ("geo", "ind", "geo_source"),
                                            ("user", "ind", "user_source")])
def test_topic_message_lands_as_the_source_row(spark, sf_medium, feed, key, table):
    from feedlens.schemas import FEEDS
    from feedlens.sources.landed import parse_json_lines
    source = read_table(spark, sf_medium, table)
    messages = publish.topic_messages(source, feed, key, "app")
    # A connector lands the value of each record as one bare JSON line.
    lines = messages.select(F.get_json_object("message", "$.records[0].value").alias("line"))
    landed = parse_json_lines(lines, FEEDS[feed]["landed"]).drop("_malformed", "_corrupt_record")
    def as_text(c):
        # Seconds, plus the six-digit fraction only when it is not zero.
        return F.regexp_replace(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), r"\.000000$", "")

    want = source.select(*[
        (as_text(F.col(f.name)) if f.name in ("timestamp", "date_joined")
         else F.col(f.name)).cast(f.dataType).alias(f.name) for f in FEEDS[feed]["landed"].fields])
    assert landed.exceptAll(want).count() == 0 and want.exceptAll(landed).count() == 0
