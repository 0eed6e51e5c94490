"""Mix sources to target weights: choose how often each document is used.

Every source gets a share of the total by weight, at most ``max_epochs`` times
its own size; what a small source cannot take goes to the others by weight.
Each document then gets a hash-random key.  Keys are cut into ranges within
their source, sizes are summed per range and then within each range, and the
running sum decides where the source's budget ends.  A budget above the
source's size repeats the whole source first and cuts in the last epoch.

A large source is spread over many ranges, so no task sorts a whole source.
Only (id, source, size, key) is shuffled, never the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.storage import stored
from feedlens.llm.text_columns import SPACE_CHARS, word_count
from feedlens.sources.tables import read_table

WEIGHTS = (5, 2, 1)
DOCUMENTS_PER_RANGE = 5_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = 3) -> DataFrame:
    """One row per source: its size, documents and target.

    ``sizes`` has (source, size).  Sources in code point order, NULL last, take
    the weights in turn.  Targets add up to the total size; none is above
    ``max_epochs`` times its source, so sources without words get 0.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    most = F.col("source_size") * max_epochs
    # Sources fill up in order of how little they hold for their weight.  A
    # source is full if its cap is below its share of what those before leave.
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    return (
        sources.select("*", weight.alias("weight"), most.alias("most"))
        .select("*", F.sum("source_size").over(everything).alias("total"),
                F.coalesce(F.sum("most").over(before), F.lit(0)).alias("filled"),
                F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)).alias("open_weight"))
        .withColumn("full", F.col("most") / F.col("weight") <= (F.col("total") - F.col("filled")) / F.col("open_weight"))
        .select("*", F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0)).alias("full_size"),
                F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything).alias("rest_weight"))
        .select("source", "source_size", "source_docs",
                F.when(F.col("full"), F.col("most").cast("double"))
                .otherwise(F.col("weight") * (F.col("total") - F.col("full_size")) / F.col("rest_weight")).alias("target"))
    )


def mix(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """How much of each document the mix takes.

    ``sizes`` has (doc_id, source, size); size is in words, tokens or any other
    unit.  Returns doc_id, source, size, source_size, target and ``taken``: the
    units used over all epochs.  A source's ``taken`` add up to its target,
    rounded to a whole unit; the one document at the cut is taken in part.
    Repeated rows count as documents of their own.  An empty table gives no
    rows.  The same rows and seed give the same mix.
    """
    targets = source_targets(sizes, weights, max_epochs).withColumnRenamed("source", "target_source")
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size"))
    position = (F.shiftrightunsigned("key", 11) / F.lit(float(1 << 53))).cast("double")
    ranges = F.ceil(F.col("source_docs") / DOCUMENTS_PER_RANGE)
    keyed = (
        sizes.select("doc_id", "source", "size", key.alias("key"))
        .join(targets, F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")
        .withColumn("range", F.floor(position * ranges))
    )
    sums = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("start_source"), F.col("range").alias("start_range"),
                         F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("start"))
    within = (Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = F.col("budget") - F.col("epochs") * F.col("source_size") - F.col("before")
    return (
        keyed.withColumn("in_range", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("start_source")) & (F.col("range") == F.col("start_range")))
        .select("doc_id", "source", "size", "source_size", "target", budget.alias("budget"),
                epochs.cast("long").alias("epochs"), (F.col("start") + F.col("in_range")).alias("before"))
        .select("doc_id", "source", "size", "source_size", "target",
                (F.col("epochs") * F.col("size") + F.least(F.greatest(left, F.lit(0)), F.col("size"))).alias("taken"))
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and number of words of every document, stored for several passes."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word, spacing between words kept."""
    pieces = F.split(F.ltrim(text, F.lit(SPACE_CHARS)), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    return F.rtrim(F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), ""), F.lit(SPACE_CHARS))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = 3,
                    seed: int = 0) -> DataFrame:
    """The mixed corpus: each taken document once per epoch, with its ``epoch`` from 1.

    Documents are told apart by doc_id.  The document at a source's cut ends
    after the last word that fits; its ``n_chars`` follows.  Documents that the
    mix does not take, and those without words, are left out.
    """
    plan = (mix(document_sizes(docs), weights, max_epochs, seed).where("taken > 0")
            .groupBy(F.col("doc_id").alias("mixed_id"))
            .agg(F.max("taken").alias("taken"), F.max("size").alias("size")))
    epochs = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    cut = F.col("taken") - (F.col("epoch") - 1) * F.col("size")
    text = F.when(cut < F.col("size"), first_words(F.col("text"), cut)).otherwise(F.col("text"))
    columns = [F.col(c) for c in docs.columns if c not in ("text", "n_chars", "epoch", "taken", "size", "mixed_id")]
    return (
        docs.drop("taken", "size", "epoch", "mixed_id").join(plan, F.col("doc_id").eqNullSafe(F.col("mixed_id")))
        .withColumn("epoch", F.explode(epochs))
        .select(*columns, text.alias("text"), F.length(text).cast("long").alias("n_chars"), "epoch")
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents with weights 5, 2 and 1: words taken of each document."""
    sizes = document_sizes(read_table(spark, tables_dir, "documents"))
    return mix(sizes).select("doc_id", "size", "source_size", "target", "taken", "source")
