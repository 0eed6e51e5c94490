"""The command line runs jobs in the current session."""

from __future__ import annotations

import tempfile

from feedlens.__main__ import main


def test_report_and_all_reports(spark, sf_small, capsys):
    out = tempfile.mkdtemp() + "/report"
    assert main(["report", "top_category_by_country", "--tables", sf_small, "--out", out]) == 0
    assert "rows written" in capsys.readouterr().out
    assert spark.read.parquet(out).columns == ["country", "category", "category_count"]
    assert main(["all-reports", "--tables", sf_small, "--out", tempfile.mkdtemp()]) == 0
    assert "median_followers_by_age_and_year" in capsys.readouterr().out


def test_quarantine_command(spark, capsys):
    from tests.test_landed import _landing
    table = tempfile.mkdtemp() + "/q"
    assert main(["quarantine", "--landing", _landing(), "--table", table]) == 0
    assert "5 malformed lines" in capsys.readouterr().out


def test_ingest_and_load_commands(spark, capsys):
    from tests.test_landed import _landing
    from tests.test_streaming import _records
    work = tempfile.mkdtemp()
    assert main(["ingest", "--format", "parquet", "--records", _records(spark),
                 "--option", "maxFilesPerTrigger=2", "--feed", "user", "--table", f"{work}/u",
                 "--checkpoint", f"{work}/uc", "--clean", "--until-done"]) == 0
    assert spark.read.parquet(f"{work}/u").columns == ["ind", "user_name", "age", "date_joined"]
    assert main(["load-landed", "--landing", _landing(), "--feed", "pin", "--table", f"{work}/p",
                 "--checkpoint", f"{work}/pc"]) == 0
    assert "micro-batches committed" in capsys.readouterr().out
    assert spark.read.parquet(f"{work}/p").count() == 9
