"""Physical plans keep the properties the jobs are designed for."""

from __future__ import annotations

import contextlib
import io

from feedlens.plans import feed_jobs


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_cleaning_never_shuffles_or_calls_python(spark, sf_small):
    for job in (feed_jobs.run_clean_pin, feed_jobs.run_clean_geo, feed_jobs.run_clean_user,
                feed_jobs.run_clean_pin_scaled_followers, feed_jobs.run_clean_pin_word_sentinels):
        plan = _plan(job(spark, sf_small))
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_reports_read_only_needed_columns(spark, sf_small):
    plan = _plan(feed_jobs.run_top_category_by_country(spark, sf_small))
    assert "ReadSchema: struct<index:bigint,category:string>" in plan
    assert "ReadSchema: struct<ind:bigint,country:string>" in plan
    assert "PushedFilters: [IsNotNull(index)]" in plan


def test_top_per_group_limits_before_the_shuffle(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for job in (feed_jobs.run_top_category_by_country, feed_jobs.run_top_poster_by_country,
                    feed_jobs.run_top_category_by_age):
            plan = _plan(job(spark, sf_small))
            assert "WindowGroupLimit" in plan and "Partial" in plan
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_aggregations_are_partial_before_exchange(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(feed_jobs.run_median_followers_by_join_year(spark, sf_small))
        assert "partial_count" in plan and "partial_sum" in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_no_cross_joins_anywhere(spark, sf_small):
    for name in dir(feed_jobs):
        if name.startswith("run_") and "impute" not in name and "accuracy" not in name:
            plan = _plan(getattr(feed_jobs, name)(spark, sf_small))
            assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
