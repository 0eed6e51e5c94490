"""Streams joined as they arrive, against all triples compared in Python."""

import datetime as dt
import json
import random
from collections import Counter

from feedlens.schemas import STREAM_RECORD
from feedlens.session import new_work_dir
from feedlens.streaming import ingest
from feedlens.streaming.enrich import enriched_posts, start_enrich
from feedlens.streaming.sinks import run_to_end

T0 = dt.datetime(2026, 3, 2)


def made_up_records():
    """Records of few posts within an hour, one of them sent very often, in random order."""
    rng = random.Random(9)
    rows = []
    for i in range(260):
        feed, key = rng.choice(["pin", "geo", "user"]), rng.choice([1, 1, 2, 3, 4, None])
        body = {"index" if feed == "pin" else "ind": key, "category": f"c{i}", "country": f"l{i}", "first_name": "A", "last_name": f"{i}", "age": i}
        seconds = rng.choice([0, 600, 1200, 1201, rng.randrange(3600)])
        rows.append((feed, key, T0 + dt.timedelta(seconds=seconds), body, i))
    return rows


def plain_join(rows):
    def of(name):
        return [r for r in rows if r[0] == name and r[1] is not None]

    near = dt.timedelta(minutes=10)
    return Counter((key, at, body["category"], place["country"], f"A {person['last_name']}", person["age"])
                   for _, key, at, body, _ in of("pin") for _, k, t, place, _ in of("geo") if k == key and abs(t - at) <= near
                   for _, j, u, person, _ in of("user") if j == key and abs(u - at) <= near)


def test_triples(spark):
    rows = made_up_records()
    records = [(f"streaming-a-{feed}", "s", str(i), "k", at, bytearray(json.dumps(body).encode())) for feed, _, at, body, i in rows]
    columns = ("ind", "arrived_at", "category", "country", "user_name", "age")
    want = plain_join(rows)
    assert sum(want.values()) > 500

    whole = enriched_posts(spark.createDataFrame(records, STREAM_RECORD)).select(*columns).collect()
    assert Counter(map(tuple, whole)) == want

    work = new_work_dir(spark, "enrich-test")
    for part in (records[:100], records[100:200], records[200:]):  # a run after each arrival, from the checkpoint
        spark.createDataFrame(part, STREAM_RECORD).coalesce(1).write.mode("append").parquet(f"{work}/records")
        stream = ingest.read_records(spark, "parquet", f"{work}/records")
        run_to_end(start_enrich(stream, f"{work}/table", f"{work}/checkpoint", available_now=True, state_partitions=2))
    assert Counter(map(tuple, spark.read.parquet(f"{work}/table").select(*columns).collect())) == want
