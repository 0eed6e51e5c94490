"""Run by test_retries.py in its own process: publish with a sender whose
first attempt at every task fails, in a session that retries tasks."""

from __future__ import annotations

import json
import os
import sys
import tempfile

from pyspark import TaskContext

from feedlens.session import build_session
from feedlens.sources.publish import FileSender, publish


class FlakySender:
    """Fails the first attempt of every task, then delivers like FileSender."""

    def __init__(self, folder: str):
        self.files = FileSender(folder)

    def __call__(self, batch):
        if TaskContext.get().attemptNumber() == 0:
            raise IOError("simulated refusal on the first attempt")
        self.files(batch)


def main(out: str) -> None:
    work = tempfile.mkdtemp(prefix="retry-")
    spark = build_session("retry-check", master="local[2,3]",
                          conf={"spark.ui.enabled": "false", "spark.checkpoint.dir": work})
    spark.sparkContext.setLogLevel("OFF")
    messages = spark.range(1000).selectExpr("id AS post_key", "concat('m', id) AS message")
    publish(messages, FlakySender(out), partitions=4)
    delivered = []
    for name in os.listdir(out):
        with open(os.path.join(out, name), encoding="utf-8") as f:
            delivered += [json.loads(line)["post_key"] for line in f]
    print(json.dumps({"delivered": sorted(set(delivered)), "count": len(delivered)}))
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1])
