"""Producer jobs: fetch source rows by offset or seeded draw and publish them.

The source tables come from the operational database (see
``feedlens.sources.jdbc``) or any stored copy of them.  Draws use the same
offsets for all three tables, so a post's pin, location and user rows are
sent together.  Messages go out through a caller-given sender, at least once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import checkpoint_root, new_work_dir, use_utc
from feedlens.sources import jdbc, publish, sampling
from feedlens.sources.tables import read_table, write_table

SOURCES = (("pin", "pin_source", "index", "index"), ("geo", "geo_source", "ind", "geo_ind"),
           ("user", "user_source", "ind", "user_ind"))
DEFAULT_APP = "feedlens"


def source_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return {feed: read_table(spark, tables_dir, name) for feed, name, _, _ in SOURCES}


def database_sources(spark: SparkSession, url: str, properties: dict[str, str],
                     partitions: int = 16, tables: dict[str, str] | None = None
                     ) -> dict[str, DataFrame]:
    """The three source tables read from the operational database in parallel
    key ranges (``tables`` maps feed to table name; defaults pin, geo, user)."""
    use_utc(spark)
    names = tables or {"pin": "pin", "geo": "geo", "user": "user"}
    return {feed: jdbc.read_source_table(spark, url, names[feed], key, properties, partitions)
            for feed, _, key, _ in SOURCES}


def all_topic_messages(sources: dict[str, DataFrame], app: str) -> DataFrame:
    out = None
    for feed, _, key, _ in SOURCES:
        m = publish.topic_messages(sources[feed], feed, key, app)
        out = m if out is None else out.unionByName(m)
    return out


def all_stream_messages(sources: dict[str, DataFrame], app: str) -> DataFrame:
    out = None
    for feed, _, key, _ in SOURCES:
        m = publish.stream_messages(sources[feed], feed, key, app)
        out = m if out is None else out.unionByName(m)
    return out


def drawn_messages(sources: dict[str, DataFrame], app: str, kind: str,
                   draws: int = sampling.DEFAULT_DRAWS, seed: int = sampling.DEFAULT_SEED,
                   offsets: int = sampling.DEFAULT_OFFSETS) -> DataFrame:
    """``draw`` plus the message of each feed's row at each drawn offset
    (``kind`` is "topic" or "stream")."""
    drawn = sampling.sample_aligned(sources["pin"], sources["geo"], sources["user"],
                                    draws, seed, offsets)
    encode = (publish.topic_message_columns if kind == "topic"
              else publish.stream_message_columns)
    out = None
    for feed, _, key, key_column in SOURCES:
        rows = sampling.sampled_rows(drawn, sources[feed], key, key_column)
        m = rows.select("draw", *encode(rows, feed, key, app, exclude=("draw",)))
        out = m if out is None else out.unionByName(m)
    return out


def deliver_once(spark: SparkSession, messages: DataFrame, sender, purpose: str) -> DataFrame:
    """Materialise the messages once (cutting lineage, so a lost executor does
    not redraw them), send them, and return what was sent."""
    checkpoint_root(spark)
    sent = messages.checkpoint()
    _deliver(spark, sent, sender, purpose)
    return sent


def _deliver(spark: SparkSession, messages: DataFrame, sender, purpose: str) -> None:
    """Send the messages; without a sender, store them as JSON lines in a new
    folder under the checkpoint folder, on whatever filesystem that is."""
    if sender:
        publish.publish(messages, sender)
    else:
        messages.write.json(new_work_dir(spark, purpose))


def run_slice_by_offset(spark: SparkSession, tables_dir: str, offset: int = 10,
                        count: int = 3) -> DataFrame:
    """Rows at positions offset .. offset+count-1 of pin_source in key order."""
    return sampling.slice_by_offset(source_tables(spark, tables_dir)["pin"], "index",
                                    offset, count)


def deliver_sampled_rows(drawn: DataFrame, sources: dict[str, DataFrame],
                         output_root: str) -> dict[str, str]:
    """Store the full pin, geo and user row of every draw (``draw`` first) as
    three tables under ``output_root``; returns their paths."""
    paths = {}
    for feed, _, key, key_column in SOURCES:
        rows = sampling.sampled_rows(drawn, sources[feed], key, key_column)
        paths[feed] = write_table(rows, f"{output_root.rstrip('/')}/{feed}")
    return paths


def run_sample_aligned(spark: SparkSession, tables_dir: str,
                       draws: int = sampling.DEFAULT_DRAWS) -> DataFrame:
    """Draws with the key found at each offset of the three source tables;
    the full rows of every draw are delivered as three stored tables."""
    s = source_tables(spark, tables_dir)
    checkpoint_root(spark)
    # The draw table is bounded by the number of draws; materialising it once
    # lets the three deliveries and the result share the same positions.
    drawn = sampling.sample_aligned(s["pin"], s["geo"], s["user"], draws).checkpoint()
    deliver_sampled_rows(drawn, s, new_work_dir(spark, "sampled-rows"))
    return drawn


def run_publish_topic(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP,
                      sender=None) -> DataFrame:
    """Every source row to its feed's topic; returns the messages."""
    messages = all_topic_messages(source_tables(spark, tables_dir), app)
    _deliver(spark, messages, sender, "published-topics")
    return messages


def run_publish_stream(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP,
                       sender=None) -> DataFrame:
    """Every source row to its feed's stream, spread by post key; returns the messages."""
    messages = all_stream_messages(source_tables(spark, tables_dir), app)
    _deliver(spark, messages, sender, "published-streams")
    return messages


def produce_messages(sources: dict[str, DataFrame], kind: str, app: str = DEFAULT_APP,
                     draws: int = sampling.DEFAULT_DRAWS, sender=None) -> DataFrame:
    """Send the rows of seeded draws from the pin, geo and user tables of ``sources``
    (from ``database_sources``, for example) and return the messages; ``kind`` is
    "topic" or "stream"."""
    messages = drawn_messages(sources, app, kind, draws)
    return deliver_once(messages.sparkSession, messages, sender, f"produced-{kind}s")


def run_produce_topic_messages(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP,
                               draws: int = sampling.DEFAULT_DRAWS, sender=None) -> DataFrame:
    """The topic producer: seeded draws, rows at the drawn offsets, wrapped messages."""
    return produce_messages(source_tables(spark, tables_dir), "topic", app, draws, sender)


def run_produce_stream_records(spark: SparkSession, tables_dir: str, app: str = DEFAULT_APP,
                               draws: int = sampling.DEFAULT_DRAWS, sender=None) -> DataFrame:
    """The stream producer: seeded draws, rows at the drawn offsets, stream envelopes."""
    return produce_messages(source_tables(spark, tables_dir), "stream", app, draws, sender)
