"""Landed topic files: JSON lines under ``topics/<topic>/partition=<n>/``.

A connector lands each topic's messages as JSON-lines files, one folder per
topic partition.  Lines are read as text and parsed against the declared
schema of their feed, so there is no inference pass and every line gives
exactly one row:

* only a line feed ends a line;
* one leading byte-order mark is ignored;
* a line that is not one complete JSON object gives NULL in every field and
  its full text in ``_corrupt_record``;
* a field that cannot convert is NULL, the other fields are kept and the
  line's text also goes to ``_corrupt_record``.

Choosing a topic or partition selects folders, so other partitions' files
are never listed or read.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.operators.cleaning import clean_geo, clean_pin, clean_user
from feedlens.schemas import CORRUPT_COLUMN, FEEDS, with_corrupt_column
from feedlens.session import glob_matches

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])
_FILE_NAME = r"(topics/[^/]+/partition=[0-9]+/[^/]+)$"
_TOPIC = r"topics/([^/]+)/partition=[0-9]+/[^/]+$"
_PARTITION = r"topics/[^/]+/partition=([0-9]+)/[^/]+$"
# (?s). matches line breaks too, and much faster than a character class does.
_OBJECT = r"(?s)^\s*\{.*\}\s*$"

CLEANERS = {"pin": clean_pin, "geo": clean_geo, "user": clean_user}


def topic_glob(landing_root: str, feed: str = "*", partition: int | str = "*") -> str:
    """Folder glob for one feed's topic (any app prefix) and partition."""
    topic = "*" if feed == "*" else f"*.{feed}"
    return f"{landing_root.rstrip('/')}/topics/{topic}/partition={partition}"


def read_landed_lines(spark: SparkSession, landing_root: str, feed: str = "*",
                      partition: int | str = "*", files: str = "*.json") -> DataFrame:
    """Raw lines with their ``topic``, ``partition`` and ``file_name``
    (relative to the landing root).  ``files`` is the pattern of file names to
    read, for example ``*.json.gz``.  Empty when no folder matches."""
    pattern = topic_glob(landing_root, feed, partition)
    if not glob_matches(spark, pattern):
        return spark.createDataFrame([], "topic string, partition int, file_name string, line string")
    raw = spark.read.schema(LINE_SCHEMA).option("pathGlobFilter", files).option("lineSep", "\n").text(pattern)
    return with_file_columns(raw)


def with_file_columns(raw: DataFrame) -> DataFrame:
    """``topic``, ``partition``, ``file_name`` and ``line`` from text rows read
    under a landing root (batch or streaming)."""
    path = F.col("_metadata.file_path")
    return raw.select(F.regexp_extract(path, _TOPIC, 1).alias("topic"),
                      F.regexp_extract(path, _PARTITION, 1).cast("int").alias("partition"),
                      F.regexp_extract(path, _FILE_NAME, 1).alias("file_name"),
                      F.col("value").alias("line"))


def without_bom(line: Column) -> Column:
    """The text without one leading byte-order mark."""
    return F.regexp_replace(line, "^\ufeff", "")


# Standard JSON only: no single quotes, no NaN or Infinity.
STRICT_JSON = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN,
               "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SYNTAX_ONLY = T.StructType([T.StructField(CORRUPT_COLUMN, T.StringType(), True)])
_TWO_ENDS = r"(?s)\}.*\}"


def is_malformed(line: Column, parsed_corrupt: Column | None = None) -> Column:
    """True when the text (after one byte-order mark) is not exactly one JSON object.

    ``parsed_corrupt`` is the corrupt-record field of a typed parse of the same
    text with ``STRICT_JSON``; without one, a parse that keeps no field stands in.
    That parse settles most texts.  It can't tell a syntax error from a value that
    failed to convert, and it ignores what follows the object, so texts that it
    rejects or that have a second closing brace are parsed again: as the only item
    of an array and as the only value of an object.  A stray bracket or brace can
    end one of the two early, but not both.
    """
    text = without_bom(line)
    if parsed_corrupt is None:
        parsed_corrupt = F.from_json(text, _SYNTAX_ONLY, STRICT_JSON)[CORRUPT_COLUMN]
    as_item = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    as_value = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,string>", STRICT_JSON)
    is_one_object = F.coalesce((F.size(as_item) == 1) & (F.size(as_value) == 1), F.lit(False))
    return ~text.rlike(_OBJECT) | F.when(parsed_corrupt.isNotNull() | text.rlike(_TWO_ENDS), ~is_one_object).otherwise(F.lit(False))


def parse_json_lines(lines: DataFrame, schema: T.StructType, line_col: str = "line",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows from JSON text lines, one per line, plus ``_corrupt_record``
    and a ``_malformed`` flag; ``keep`` columns of ``lines`` are carried along."""
    line = F.col(line_col)
    full = with_corrupt_column(schema)
    parsed = F.from_json(without_bom(line), full, STRICT_JSON)
    step = lines.select(*keep, line.alias("_line"), parsed.alias("_p"))
    bad = is_malformed(F.col("_line"), F.col(f"_p.{CORRUPT_COLUMN}"))
    fields = [F.when(~F.col("_malformed"), F.col(f"_p.{f.name}")).alias(f.name) for f in schema.fields]
    corrupt = F.when(F.col("_malformed") | F.col(f"_p.{CORRUPT_COLUMN}").isNotNull(), F.col("_line"))
    return (step.withColumn("_malformed", bad)
                .select(*keep, *fields, corrupt.alias(CORRUPT_COLUMN), "_malformed"))


def scan_landed(spark: SparkSession, landing_root: str, feed: str,
                partition: int | str = "*") -> DataFrame:
    """Raw typed rows of one feed's landed topic (all partitions by default)."""
    lines = read_landed_lines(spark, landing_root, feed, partition)
    return parse_json_lines(lines, FEEDS[feed]["landed"]).drop("_malformed")


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not one complete JSON object: ``topic, file_name, line``."""
    return (lines.where(is_malformed(F.col("line")))
                 .select("topic", "file_name", "line"))


def quarantine_landed(spark: SparkSession, landing_root: str, quarantine_path: str) -> DataFrame:
    """Store every malformed landed line of all topics as the Parquet table at
    ``quarantine_path`` (replacing it, so a rerun gives the same table) and
    return the table.  ``feedlens.streaming.landed_load.start_landed_quarantine``
    appends new files' bad lines instead."""
    bad = quarantine_lines(read_landed_lines(spark, landing_root))
    bad.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def clean_landed_feeds(spark: SparkSession, landing_root: str, output_root: str) -> DataFrame:
    """Daily batch job: read all landed files of the three topics, clean each
    feed, store the cleaned tables under ``output_root/<feed>`` and report
    ``feed, lines_read, malformed_lines, rows_written``.

    Line and malformed counts are observed while the table is written, so the
    landed files are read once.
    """
    def load(feed: str) -> tuple[str, int, int, int]:
        lines = read_landed_lines(spark, landing_root, feed)
        parsed = parse_json_lines(lines, FEEDS[feed]["landed"])
        seen = Observation(f"landed_{feed}_{uuid.uuid4().hex[:8]}")
        observed = parsed.observe(seen, F.count(F.lit(1)).alias("lines"),
                                  F.count_if(F.col("_malformed")).alias("malformed"))
        path = f"{output_root.rstrip('/')}/{feed}"
        CLEANERS[feed](observed.drop("_malformed")).write.mode("overwrite").parquet(path)
        metrics = seen.get
        written = spark.read.parquet(path).count()
        return feed, int(metrics.get("lines", 0)), int(metrics.get("malformed", 0)), int(written)

    # The three feeds are independent jobs; submitting them together lets
    # them share the cluster.
    with ThreadPoolExecutor(max_workers=3) as pool:
        results = list(pool.map(load, ("pin", "geo", "user")))
    return spark.createDataFrame(
        results, "feed string, lines_read bigint, malformed_lines bigint, rows_written bigint")


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None,
                    keep_corrupt: bool = True) -> DataFrame:
    """Any JSON-lines files by path or glob.  With ``schema`` there is no
    inference pass; without it Spark samples the files to infer one (whole
    numbers become bigint, times stay text).  Malformed lines are kept with
    their text in ``_corrupt_record`` when ``keep_corrupt``."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if keep_corrupt:
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    if schema is not None:
        reader = reader.schema(with_corrupt_column(schema) if keep_corrupt else schema)
    return reader.json(path)
