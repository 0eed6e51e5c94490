"""Quality rules with robust multivariate outlier rejection, in SQL expressions only.

Every document gets a few statistics, which are transformed so that ordinary
documents form one cloud per language and source.  A minimum covariance
determinant estimate finds the centre and spread of that cloud from its densest
three quarters, so junk cannot stretch the cloud and hide in it.  A source's
estimate is blended with that of its whole language, which counts as much as
``PRIOR_DOCS`` documents, so small sources lean on their language.  Documents far
outside the blended cloud by Mahalanobis distance are rejected.

The spread is regularised: each statistic has a smallest standard deviation
(``Feature.least``).  Without it a statistic that is 0 for most documents, such
as the share of repeated lines, would make any other value an outlier.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.storage import stored
from feedlens.llm.text_columns import words
from feedlens.sources.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
CORE_SHARE = 0.75  # share of a group that the estimate is made from
CONCENTRATION_STEPS = 3
# The inner three quarters of five normal statistics vary less than all of them, by this factor.
CORE_CORRECTION = 1.412
PRIOR_DOCS = 200  # weight of a language's estimate in that of each of its sources


@dataclass(frozen=True)
class Feature:
    """A transformed statistic and the smallest standard deviation it is given."""

    name: str
    value: str  # SQL over the document statistics
    least: float


FEATURES = (
    Feature("x0", "ln(n_words + 1)", 1.0),
    Feature("x1", "ln((word_chars + 1) / (n_words + 1))", 0.15),
    Feature("x2", "sqrt(n_symbols / greatest(word_chars, 1))", 0.04),
    Feature("x3", "ln(n_dup_lines + 1)", 0.5),
    Feature("x4", "sqrt(n_repeat_words / greatest(n_words, 1))", 0.12),
)
# Squared distance that one in a hundred thousand normal vectors of five features exceeds.
MOST_DISTANCE = 30.9


def _window_rows(word_list: Column, n: Column, bits: Column) -> Column:
    """Three-word windows in hash order: the upper bits hold the hash, the lower ``bits`` the position."""
    def window(i: Column) -> Column:
        hashed = F.xxhash64(F.get(word_list, i), F.get(word_list, i + 1), F.get(word_list, i + 2))
        return F.call_function("shiftleft", hashed, bits).bitwiseOR(i.cast("long"))

    return F.sort_array(F.transform(F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))), window))


def _repeats(rows: Column, bits: Column) -> Column:
    """Positions of windows that equal a neighbour in hash order, two packed in each number."""
    low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

    def pair(x: Column, y: Column) -> Column:
        both = F.shiftleft(x.bitwiseAND(low), 31).bitwiseOR(y.bitwiseAND(low))
        return F.when(F.call_function("shiftrightunsigned", x.bitwiseXOR(y), bits) == 0, both).otherwise(F.lit(-1).cast("long"))

    ahead = F.slice(rows, F.lit(2), F.greatest(F.size(rows) - 1, F.lit(0)))
    behind = F.slice(rows, F.lit(1), F.greatest(F.size(rows) - 1, F.lit(0)))
    return F.array_remove(F.zip_with(behind, ahead, pair), F.lit(-1).cast("long"))


def _covered_words(pairs: Column) -> Column:
    """How many words the windows at these packed positions cover."""
    first = F.transform(pairs, lambda p: F.shiftright(p, 31))
    second = F.transform(pairs, lambda p: p.bitwiseAND(F.lit((1 << 31) - 1)))
    starts = F.array_distinct(F.concat(first, second))
    return F.size(F.flatten(F.transform(F.array(starts), lambda at: F.array_distinct(F.concat(
        at, F.transform(at, lambda p: p + 1), F.transform(at, lambda p: p + 2)))))).cast("long")


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts the rules look at.

    Words are runs without white space.  ``word_chars`` are their characters,
    ``n_symbols`` the characters ``#*$%&|<>`` of the text, ``n_dup_lines`` the
    lines with a word that equal an earlier line, and ``n_repeat_words`` the
    words in repeated three-word windows.  NULL and blank texts have no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    bits = F.coalesce(F.ceil(F.log2(F.size("words") + 1)), F.lit(1)).cast("int")  # never NULL: numbers sort faster
    return (
        docs.select("doc_id", "lang", "source", text.alias("text"), words(text).alias("words"))
        .select("doc_id", "lang", "source", "words", F.size("words").alias("n"), bits.alias("bits"),
                lines.alias("lines"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                (F.size(F.split("text", r"[#*$%&|<>]", -1)) - 1).cast("long").alias("n_symbols"))
        .withColumn("rows", _window_rows(F.col("words"), F.col("n"), F.col("bits")))
        .withColumn("repeats", _repeats(F.col("rows"), F.col("bits")))
        .select("doc_id", "lang", "source", F.col("n").cast("long").alias("n_words"), "word_chars", "n_symbols",
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                _covered_words(F.col("repeats")).alias("n_repeat_words"))
    )


NAMES = [f.name for f in FEATURES]
PAIRS = [(i, j) for i in range(len(NAMES)) for j in range(i + 1)]


def _moments(core: DataFrame) -> DataFrame:
    """Number of core rows (n), centre (m0, ...) and covariance (s00, s10, ...) of each group's cloud."""
    return core.groupBy("cloud").agg(
        F.count("*").alias("n"), *[F.avg(n).alias(f"m{i}") for i, n in enumerate(NAMES)],
        *[(F.covar_pop(NAMES[i], NAMES[j]) * CORE_CORRECTION).alias(f"s{i}{j}") for i, j in PAIRS])


def _blended(moments: DataFrame, clouds: DataFrame) -> DataFrame:
    """Moments of each source (cloud) mixed with those of its language (whole), by size."""
    whole = moments.select(F.col("cloud").alias("whole"), *[F.col(c).alias(f"of_{c}") for c in moments.columns[2:]])
    both = moments.join(clouds, "cloud").join(whole, "whole")
    own = F.col("n") / (F.col("n") + PRIOR_DOCS * CORE_SHARE)

    names = [c for c in moments.columns if c not in ("cloud", "n")]
    return both.select("cloud", *[(own * F.col(c) + (1 - own) * F.col(f"of_{c}")).alias(c) for c in names])


def _factored(moments: DataFrame) -> DataFrame:
    """Centre (m0, ...) and Cholesky factor (c00, c10, ...) of each cloud, every spread at least ``Feature.least``."""
    for i, j in PAIRS:
        done = sum((F.col(f"c{i}{k}") * F.col(f"c{j}{k}") for k in range(j)), F.lit(0.0))
        if i == j:
            floor = FEATURES[i].least ** 2
            moments = moments.withColumn(f"c{i}{i}", F.sqrt(F.greatest(F.col(f"s{i}{i}") + floor - done, F.lit(floor / 4))))
        else:
            moments = moments.withColumn(f"c{i}{j}", (F.col(f"s{i}{j}") - done) / F.col(f"c{j}{j}"))
    return moments.select("cloud", *[f"m{i}" for i in range(len(NAMES))], *[f"c{i}{j}" for i, j in PAIRS])


def _with_distance(rows: DataFrame, spread: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of every row to its group's cloud."""
    out = rows.join(spread, "cloud")
    for i, feature in enumerate(FEATURES):
        known = sum((F.col(f"c{i}{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"z{i}", (F.col(feature.name) - F.col(f"m{i}") - known) / F.col(f"c{i}{i}"))
    distance = sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(len(FEATURES))), F.lit(0.0))
    return out.select(*rows.columns, distance.alias("distance"))


def _core(rows: DataFrame, by: Column) -> DataFrame:
    """The ``CORE_SHARE`` of each group with the smallest ``by`` (quantile within 1/1000 of the group).

    The limits are stored so that their size is known and rows need not be
    shuffled by group to meet them; one group may hold most rows.
    """
    ranked = rows.withColumn("by", by)
    limits = stored(ranked.groupBy("cloud").agg(F.percentile_approx("by", CORE_SHARE, 1000).alias("limit")), "quality-limits")
    return ranked.join(limits, "cloud").where("by <= limit").select(*rows.columns)


def outlier_distances(statistics: DataFrame) -> DataFrame:
    """Adds ``distance``: how far a document lies from its language and source's cloud, squared.

    Concentration steps start from the documents nearest to the medians and
    each keep the nearest three quarters for the next estimate.  Documents that
    fail the fixed rules are measured but take no part in the estimates; a source
    without others gives no distance (NULL).
    """
    own = F.to_json(F.struct(F.lit(True).alias("own"), "lang", "source"))
    rows = stored(statistics.select("*", *[F.expr(f.value).alias(f.name) for f in FEATURES], own.alias("cloud"),
                                    F.to_json(F.struct("lang")).alias("whole")), "quality-statistics")
    # Every document counts for its source and for its language.
    sound = rows.where(~F.col("base_failed")).select(F.explode(F.array("cloud", "whole")).alias("cloud"), *NAMES)
    medians = stored(sound.groupBy("cloud").agg(
        *[F.percentile_approx(n, 0.5, 1000).alias(f"median_{n}") for n in NAMES]), "quality-medians")
    start = sum(((F.col(f.name) - F.col(f"median_{f.name}")) / f.least) ** 2 for f in FEATURES)
    core = _core(sound.join(medians, "cloud"), start).select("cloud", *NAMES)
    for _ in range(CONCENTRATION_STEPS):
        spread = stored(_factored(_moments(core)), "quality-spread")
        core = _core(_with_distance(sound, spread), F.col("distance")).drop("distance")
    clouds = rows.select("cloud", "whole").distinct()
    spread = stored(_factored(_blended(stored(_moments(core), "quality-moments"), clouds)), "quality-spread")
    missing = rows.join(spread, "cloud", "left_anti").withColumn("distance", F.lit(None).cast("double"))
    return _with_distance(rows, spread).unionByName(missing).select(*statistics.columns, "distance")


def judge(docs: DataFrame) -> DataFrame:
    """The statistics of every document, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: under 50 words, or over half of the words repeat.  ``kept``
    is false for those and for outliers.  NULL language or source is a group of
    its own.  An empty table gives no rows.
    """
    statistics = document_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS)
        | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    return outlier_distances(statistics).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce(F.col("distance"), F.lit(0.0)) <= MOST_DISTANCE))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict and statistics of every document."""
    return judge(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance", "lang", "source")
