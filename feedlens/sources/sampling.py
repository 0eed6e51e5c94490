"""Rows by position in key order, and seeded samples drawn with replacement.

A producer picks database rows by zero-based offset.  Offsets are positions
in ascending key order.  Rows are first counted per key range, which tells the
ranges that hold the wanted positions; only keys in those are read again and
numbered, without a single-partition sort:

1. the keys are range-partitioned and sorted within partitions;
2. rows per range partition are counted (one row per partition);
3. a running sum over those counts gives each partition's first position;
4. a row's position is its partition's first position plus its index inside
   the partition (the low bits of ``monotonically_increasing_id``).

The key table is checkpointed between steps 1 and 2, so the counts and the
positions are taken from the same materialised partitioning even if an
executor is lost.  Only the keys at the requested positions are joined back
to the full rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.session import checkpoint_root

# Offsets a producer draws: 0 to 11000 inclusive, under seed 100.
DEFAULT_SEED = 100
DEFAULT_OFFSETS = 11001
DEFAULT_DRAWS = 100000
# Key ranges that rows are counted in to find a position.
RANGES = 10_000

_LOW_33_BITS = (1 << 33) - 1


def key_positions(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """``key`` and ``position``: zero-based rank of each row in ascending key order."""
    spark = df.sparkSession
    checkpoint_root(spark)
    # One range per task slot by default: only the key column is moved, so
    # each range stays small while every slot sorts one of them.
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    keys = (df.select(key).repartitionByRange(n, key).sortWithinPartitions(key)
              .withColumn("_id", F.monotonically_increasing_id()))
    keys = keys.checkpoint()
    part = F.shiftright(F.col("_id"), 33)
    counts = keys.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # The running sum runs over one row per partition, so the unpartitioned
    # window holds a few thousand rows at most, whatever the table size.
    starts = counts.withColumn(
        "_start", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per partition: small by construction.
    starts = F.broadcast(starts.select("_part", "_start"))
    return (keys.join(starts, part == F.col("_part"))
                .select(key, (F.col("_start") + F.col("_id").bitwiseAND(_LOW_33_BITS))
                        .alias("position")))


def _key_ranges(df: DataFrame, key: str) -> list:
    """Smallest key (``low``), largest key (``high``) and ``rows`` of each range, in key order, NULL first.

    Keys that are not numbers make one range."""
    numeric = isinstance(df.schema[key].dataType, T.NumericType)
    number = F.col(key).cast("double") if numeric else F.lit(None).cast("double")
    low, high = df.agg(F.min(number), F.max(number)).first()
    # Infinite bounds have no ranges (NULL): all keys then share the last one.
    place = F.coalesce(F.width_bucket(number, F.lit(low), F.lit(high), F.lit(RANGES)), F.lit(RANGES + 2)) if low != high else F.lit(0)
    found = (df.groupBy(F.when(F.col(key).isNull(), -1).otherwise(place).alias("range"))
               .agg(F.min(key).alias("low"), F.max(key).alias("high"), F.count(F.lit(1)).alias("rows")))
    # At most RANGES + 3 rows, whatever the table size.
    return sorted(found.collect(), key=lambda r: r["range"])


def keys_between(df: DataFrame, key: str, start: int, end: int) -> DataFrame:
    """``key`` and ``position`` of the rows at positions ``start`` .. ``end - 1``."""
    before, skipped, wanted = 0, 0, []
    for r in _key_ranges(df, key):
        if before + r["rows"] <= start:
            skipped = before + r["rows"]
        elif before < end:
            wanted.append(r)
        before += r["rows"]
    inside = F.lit(False)
    if wanted and wanted[0]["low"] is None:
        inside = F.col(key).isNull()
        wanted = wanted[1:]
    if wanted:
        inside = inside | F.col(key).between(F.lit(wanted[0]["low"]), F.lit(wanted[-1]["high"]))
    numbered = key_positions(df.where(inside), key).withColumn("position", F.col("position") + skipped)
    return numbered.where((F.col("position") >= start) & (F.col("position") < end))


def slice_by_offset(df: DataFrame, key: str, offset: int, count: int = 1) -> DataFrame:
    """Rows at positions ``offset`` .. ``offset + count - 1`` in ascending key
    order (fewer, or none, past the end), all columns unchanged."""
    if offset < 0 or count < 0:
        raise ValueError("offset and count must not be negative")
    return df.join(keys_between(df, key, offset, offset + count), key).select(*df.columns)


def draw_offsets(spark, draws: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED,
                 offsets: int = DEFAULT_OFFSETS) -> DataFrame:
    """``draw, offset``: draw i takes the first 8 hex digits of md5('<seed>:<i>')
    as an integer, modulo ``offsets``.  Repeats are kept."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")))
    offset = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(offsets)
    return spark.range(draws).select(F.col("id").alias("draw"), offset.alias("offset"))


def keys_at_offsets(source: DataFrame, key: str, offsets: int = DEFAULT_OFFSETS) -> DataFrame:
    """``position`` -> ``key`` for the first ``offsets`` positions of a table."""
    return keys_between(source, key, 0, offsets)


def sample_aligned(pin: DataFrame, geo: DataFrame, user: DataFrame,
                   draws: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED,
                   offsets: int = DEFAULT_OFFSETS) -> DataFrame:
    """One row per draw: ``draw, offset`` and the key of the row at that offset
    in each source table (``index``, ``geo_ind``, ``user_ind``; NULL when the
    table is shorter)."""
    spark = pin.sparkSession
    out = draw_offsets(spark, draws, seed, offsets)
    for df, key, name in ((pin, "index", "index"), (geo, "ind", "geo_ind"),
                          (user, "ind", "user_ind")):
        at = keys_at_offsets(df, key, offsets).select(
            F.col("position").alias("offset"), F.col(key).alias(name))
        out = out.join(at, "offset", "left")
    return out.select("draw", "offset", "index", "geo_ind", "user_ind")


def sampled_rows(draws: DataFrame, source: DataFrame, key: str, key_column: str) -> DataFrame:
    """The full source row of every draw (``draw`` first), skipping draws whose
    offset is past the end of the table; a repeated offset repeats the row."""
    picked = draws.where(F.col(key_column).isNotNull()).select("draw", F.col(key_column).alias(key))
    return picked.join(source, key).select("draw", *source.columns)
