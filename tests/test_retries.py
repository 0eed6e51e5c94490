"""A refused delivery fails the task, Spark retries it, and every message
arrives at least once."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile


def test_refused_sends_are_retried():
    out = tempfile.mkdtemp(prefix="delivered-")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, os.path.join(root, "tests", "retry_job.py"), out],
                          capture_output=True, text=True, timeout=600, cwd=root,
                          env={**os.environ, "PYTHONPATH": root})
    assert done.returncode == 0, done.stderr[-2000:]
    result = json.loads(done.stdout.strip().splitlines()[-1])
    assert result["delivered"] == list(range(1000))
    assert result["count"] >= 1000
