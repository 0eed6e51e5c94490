"""Join the pin, location and user streams as they arrive.

The producer sends a post's three records together, but any of them may be read
late.  Records therefore wait in the query's state for their partners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions import user_name
from feedlens.operators.cleaning import clean_pin_columns
from feedlens.streaming.ingest import decode_payloads, feed_records
from feedlens.streaming.sinks import append_to_table

ARRIVAL = "approximate_arrival_timestamp"


def enriched_posts(records: DataFrame, streams: dict[str, str] | None = None, within: str = "10 minutes",
                   delay: str | None = None) -> DataFrame:
    """One row per pin, location and user record of a post that arrived together.

    Records belong together when their keys are equal and the location and the user
    record arrived at most ``within`` before or after the pin record.  Repeated records
    match like any others.  ``streams`` names the stream of each feed where it doesn't
    end with the feed's name.

    By default every record counts however late it is read, so all are kept in state;
    use the RocksDB state store.  With ``delay`` records older than that against the
    newest one are forgotten, which bounds the state, and those read later are lost.
    Works on batches of records as well.
    """
    def arrived(feed: str, name: str, key: str) -> DataFrame:
        rows = decode_payloads(feed_records(records, feed, (streams or {}).get(feed)), feed, keep=(ARRIVAL,))
        rows = rows.withColumnRenamed(ARRIVAL, name).where(F.col(key).isNotNull())
        return rows.withWatermark(name, delay) if delay else rows

    pins = arrived("pin", "arrived_at", "index")
    pins = pins.select("arrived_at", *clean_pin_columns(pins)).select("ind", "arrived_at", "poster_name", "follower_count", "category")
    places = arrived("geo", "place_at", "ind").select(F.col("ind").alias("place_ind"), "place_at", "country", "timestamp")
    people = arrived("user", "user_at", "ind").select(
        F.col("ind").alias("user_ind"), "user_at", user_name(F.col("first_name"), F.col("last_name")).alias("user_name"), "age")
    span = F.expr(f"INTERVAL {within}")

    def together(at: str):
        return F.col(at).between(F.col("arrived_at") - span, F.col("arrived_at") + span)

    return (pins.join(places, (F.col("ind") == F.col("place_ind")) & together("place_at"))
            .join(people, (F.col("ind") == F.col("user_ind")) & together("user_at"))
            .select("ind", "arrived_at", "poster_name", "follower_count", "category", "country", "timestamp", "user_name", "age"))


def start_enrich(records: DataFrame, table_path: str, checkpoint: str, table_name: str | None = None, available_now: bool = False,
                 state_partitions: int | None = None, **options) -> StreamingQuery:
    """Append enriched posts to a table; a restart continues from the checkpoint.  ``options`` are those of ``enriched_posts``."""
    return append_to_table(enriched_posts(records, **options), table_path, checkpoint, table_name=table_name,
                           available_now=available_now, state_partitions=state_partitions)
