"""Join, ranking and quantile operators against brute-force answers."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from feedlens.operators.joins import row_digest
from feedlens.operators.joins import joined_counts, weighted_pairs
from feedlens.operators.quantiles import weighted_lower_quantile
from feedlens.operators.ranking import top_one, top_with_ties


def test_joined_counts_equal_materialised_join(spark):
    rnd = random.Random(7)
    # One hot key carries a third of the rows on both sides.
    left = [(0 if i % 3 == 0 else rnd.randint(1, 30), rnd.choice(["a", "b", None])) for i in range(600)]
    right = [(0 if i % 3 == 0 else rnd.randint(1, 30), rnd.choice(["x", "y"])) for i in range(300)]
    left += [(None, "a")]
    l = spark.createDataFrame(left, "k bigint, cat string")
    r = spark.createDataFrame(right, "k bigint, country string")
    got = {(row.cat, row.country): row.rows for row in joined_counts(l, r, "k", ["cat"], ["country"]).collect()}
    want = Counter()
    for lk, cat in left:
        for rk, country in right:
            if lk is not None and lk == rk:
                want[(cat, country)] += 1
    assert got == dict(want)


def _lower_quantile(values, q):
    values = sorted(values)
    if not values:
        return None
    return values[max(1, math.ceil(q * len(values))) - 1]


def test_weighted_quantile_matches_sorted_list(spark):
    rnd = random.Random(11)
    rows, expanded = [], defaultdict(list)
    for _ in range(400):
        g = rnd.choice(["g1", "g2", None])
        v = rnd.choice([None, rnd.randint(-70000, 70000), rnd.randint(0, 5), 2**31 - 1, -2**31])
        w = rnd.randint(1, 4)
        rows.append((g, v, w))
        if v is not None:
            expanded[g] += [v] * w
        else:
            expanded.setdefault(g, expanded.get(g, []))
    rows.append(("only_nulls", None, 3))
    df = spark.createDataFrame(rows, "g string, v int, w bigint")
    for q in (0.25, 0.5, 0.99):
        got = {r.g: r.m for r in weighted_lower_quantile(df, ["g"], "v", "w", q, "m").collect()}
        want = {g: _lower_quantile(vals, q) for g, vals in expanded.items()}
        want["only_nulls"] = None
        assert got == want, q


def test_median_of_four_is_second(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("a", 4), ("a", None)], "g string, v int")
    assert weighted_lower_quantile(df, ["g"], "v", None, 0.5, "m").collect()[0].m == 2
    overall = weighted_lower_quantile(df, [], "v", None, 0.75, "m").collect()
    assert [r.m for r in overall] == [3]


def test_weighted_pairs_on_names(spark):
    pins = spark.createDataFrame([("Ann", 5), ("Ann", 7), ("Bo", 1), (None, 3)], "name string, fc int")
    users = spark.createDataFrame([("Ann", 2020), ("Ann", 2020), ("Bo", 2019), (None, 2020)],
                                  "user string, year int")
    got = {(r.fc, r.year): r.weight for r in
           weighted_pairs(pins, users, "name", "user", ["fc"], ["year"]).collect()}
    assert got == {(5, 2020): 2, (7, 2020): 2, (1, 2019): 1}


def test_ranking_ties_and_single_winner(spark):
    df = spark.createDataFrame([("c", "a", 3), ("c", "b", 3), ("c", "z", 1), (None, "q", 2)],
                               "g string, cat string, n bigint")
    ties = top_with_ties(df, ["g"], [F.col("n").desc()])
    assert sorted((r.g or "", r.cat) for r in ties.collect()) == [("", "q"), ("c", "a"), ("c", "b")]
    one = top_one(df, ["g"], [F.col("n").desc(), F.col("cat").asc_nulls_last()])
    assert sorted((r.g or "", r.cat) for r in one.collect()) == [("", "q"), ("c", "a")]


def test_coordinates_keep_null_parts(spark):
    from feedlens.operators.cleaning import clean_geo
    raw = spark.createDataFrame([(1, "2020-01-02 03:04:05", 1.5, None, "X"), (2, None, None, None, "")],
                                "ind bigint, timestamp string, latitude double, longitude double, country string")
    rows = {r.ind: r for r in clean_geo(raw).collect()}
    assert rows[1].coordinates == [1.5, None] and rows[2].coordinates == [None, None]
    assert rows[2].country == "" and rows[2].timestamp is None


def test_repeated_deliveries_multiply_unless_deduplicated(spark):
    from feedlens.plans import reports
    pin = spark.createDataFrame([(7, "art"), (7, "art")], "ind bigint, category string")
    geo = spark.createDataFrame([(7, "X"), (7, "X")], "ind bigint, country string")
    assert reports.top_category_by_country(pin, geo).first().category_count == 4
    assert reports.top_category_by_country_dedup(pin, geo).first().category_count == 1
    newer = spark.createDataFrame([(7, "art"), (7, "art"), (7, "craft")], "ind bigint, category string")
    counts = {r.category: r.category_count for r in
              reports.top_category_by_country_dedup(newer, geo).collect()}
    assert counts == {"art": 1, "craft": 1}


def test_digest_of_equal_rows(spark):
    rows = spark.createDataFrame([(1, [0.0, 1.0], 0.0), (1, [-0.0, 1.0], -0.0)], "ind long, coordinates array<double>, x double")
    assert rows.distinct().count() == 1
    assert rows.select(row_digest(rows)).distinct().count() == 1
