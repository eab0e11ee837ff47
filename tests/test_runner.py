"""The command-line runner and its job registry."""

from __future__ import annotations

from tabflow.__main__ import main
from tabflow.plans.registry import jobs


def test_registry_holds_the_jobs():
    names = jobs()
    assert "campaign_response_model" in names and "listing_price_model" in names
    assert "passenger_survival_model" in names and "export_file_validation" in names
    assert "contacts" not in names and "assembled_features" not in names


def test_runner_lists_and_runs(spark, sf0001, capsys, tmp_path):
    assert main(["--list"]) == 0
    assert "campaign_keyed_split" in capsys.readouterr().out
    out = str(tmp_path / "out")
    assert main(["passenger_null_counts", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1
