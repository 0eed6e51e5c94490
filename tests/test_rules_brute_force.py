"""Text rules compared with a plain-Python reading of the same rules, on many
generated strings evaluated in one Spark job."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from feedlens.functions import (is_sentinel, parse_feed_time, parse_followers_literal,
                                parse_followers_scaled)

ALPHABET = list("0123456789.kKmMbB+- ") + ["No", "N/A", "Error", "é", "\t"]


def _strings(n: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    out = ["", " ", "1.5k", "2.3M", "3000512k", "12K", "9" * 25 + "k", "-0.5", "+7", "1.", ".5"]
    for _ in range(n):
        out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(1, 8))))
    return out


def literal(text: str):
    t = text.replace("k", "000")
    m = re.fullmatch(r"\s*([+-]?[0-9]+)(\.[0-9]*)?\s*", t)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


def scaled(text: str):
    m = re.fullmatch(r"\s*([0-9]+)(?:\.([0-9]*))?([kKmMbB]?)\s*", text)
    if not m:
        return None
    scale = {"": 1, "k": 10**3, "m": 10**6, "b": 10**9}[m.group(3).lower()]
    v = int(Decimal(m.group(1) + "." + (m.group(2) or "0")) * scale)
    return v if -2**63 <= v < 2**63 else None


def sentinel(text: str) -> bool:
    return text == "" or "Error" in text or "No" in text or "N/A" in text


def test_follower_readings_and_sentinels(spark):
    texts = _strings(400, 5)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", parse_followers_literal(F.col("t")).alias("lit"),
                     parse_followers_scaled(F.col("t")).alias("sc"),
                     is_sentinel(F.col("t")).alias("sen")).orderBy("i").collect()
    for text, row in zip(texts, rows):
        assert row.lit == literal(text), text
        assert row.sc == scaled(text), text
        assert row.sen == sentinel(text), text


def test_time_texts(spark):
    rnd = random.Random(9)
    texts = []
    for _ in range(300):
        y, mo, d = rnd.randint(0, 2030), rnd.randint(0, 13), rnd.randint(0, 32)
        h, mi, s = rnd.randint(0, 25), rnd.randint(0, 60), rnd.randint(0, 60)
        sep = rnd.choice([" ", "T", "_"])
        frac = rnd.choice(["", ".5", ".123456", ".1234567"])
        zone = rnd.choice(["", "+00:00", "+02:30", "-05:00", "Z"])
        texts.append(f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.ts for r in df.select("i", parse_feed_time(F.col("t")).alias("ts"))
           .orderBy("i").collect()]
    for text, value in zip(texts, got):
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?([+-]\d{2}:\d{2}|Z)?", text)
        want = None
        if m:
            try:
                base = dt.datetime.fromisoformat(text.replace("Z", "+00:00").replace(" ", "T"))
                if base.tzinfo is None:
                    base = base.replace(tzinfo=dt.timezone.utc)
                want = base.astimezone(dt.timezone.utc).replace(tzinfo=None)
            except ValueError:
                want = None
        assert value == want, text
