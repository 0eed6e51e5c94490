"""Stored-table jobs and the category model."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from feedlens import duckdb_sql
from feedlens.plans import feed_jobs, jobs
from feedlens.sources.tables import read_table
from tests.compare import assert_same_rows


def test_all_reports_can_register_tables(spark, sf_small):
    raw = [read_table(spark, sf_small, n) for n in ("pin_feed", "geo_feed", "user_feed")]
    counts = {r.report: r.rows for r in jobs.all_reports(*raw, tempfile.mkdtemp(), register=True).collect()}
    assert spark.table("posts_by_year").count() == counts["posts_by_year"]
    assert spark.table("top_poster_country").columns == ["country", "follower_count"]


def test_enriched_tables(spark, sf_small):
    for name, job in (("enrich_posts_with_location", jobs.run_enrich_posts_with_location),
                      ("enrich_posts_with_user", jobs.run_enrich_posts_with_user)):
        assert_same_rows(job(spark, sf_small), sf_small, duckdb_sql.statement(name))


def test_stream_repeat_payloads(spark, sf_medium):
    assert_same_rows(feed_jobs.run_stream_repeat_payloads(spark, sf_medium), sf_medium,
                     duckdb_sql.statement("stream_repeat_payloads"))


def test_category_model_holds_out_and_predicts_known_labels(spark, sf_medium):
    accuracy = feed_jobs.run_category_model_accuracy(spark, sf_medium).first()
    assert accuracy.held_out > 100 and accuracy.accuracy >= 0.8
    pins = feed_jobs.cleaned_pin(spark, sf_medium)
    labels = {r.category for r in pins.where(F.col("category").isNotNull())
              .select("category").distinct().collect()}
    predicted = feed_jobs.run_impute_missing_category(spark, sf_medium)
    assert predicted.count() == pins.where(F.col("category").isNull()).count()
    assert {r.predicted_category for r in predicted.collect()} <= labels
