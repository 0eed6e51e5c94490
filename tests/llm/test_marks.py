"""No row with a wanted key is lost, and few others pass."""

from feedlens.llm import marks


def test_possibly_among(spark, monkeypatch):
    monkeypatch.setattr(marks, "SLOTS", 1 << 17)
    rows = spark.createDataFrame([(i, "x") for i in range(20_000)] + [(None, "n")], "bits long, bucket string")
    keys = spark.createDataFrame([(i,) for i in range(0, 20_000, 50)] + [(-5,), (None,)], "k long")
    found = {r.bits for r in marks.possibly_among(rows, "bits", keys).collect()}
    assert found >= {None, *range(0, 20_000, 50)} and len(found) < 700
    assert marks.possibly_among(rows, "bits", keys.limit(0)).count() == 0
