"""Test the CLI and the job list in the README."""

import re
from pathlib import Path

import pandas as pd
import pytest

from sirengrid import cli
from sirengrid.jobs import JOBS
from sirengrid.ml.model import TreeSettings
from sirengrid.ml.tuning import GridSearch
from sirengrid.operators.calls import CallColumnMapping
from sirengrid.plans.full_run import RunSettings
from sirengrid.plans.ingest import Agency


def test_every_job_is_listed_and_described(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    for name in JOBS:
        cli.main(["describe", name])
    assert "radius_m=500.0" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = Path(__file__).parent.with_name("README.md").read_text(encoding="utf-8")
    assert set(JOBS) <= set(re.findall(r"^\| `(\w+)` \|", readme, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "assignment", "expected"),
    [
        ("saved_model_scoring", "split=2020-03-01", "2020-03-01"),
        ("kmeans_k_sweep", "ks=[2, 4]", (2, 4)),
        ("train_response_model", 'trees={"max_depth": 7}', TreeSettings(max_depth=7)),
        (
            "train_response_model",
            'trees={"candidates": [{}]}',
            GridSearch((TreeSettings(),)),
        ),
        (
            "full_run_zone_report",
            'settings={"cap": 15, "trees": {"n_folds": 3}}',
            RunSettings(cap=15, trees=GridSearch(n_folds=3)),
        ),
        (
            "agency_calls_union",
            'agencies=[{"name": "a", "export": "zip_calls", "roles": '
            '{"event_type": 2, "dispatch": 10, "arrival": 11, "location": ["beat"]}}]',
            (Agency("a", "zip_calls", CallColumnMapping(2, 10, 11, ("beat",))),),
        ),
    ],
)
def test_options_are_parsed_as_text_or_json(job, assignment, expected):
    assert list(cli.parse_job_options(JOBS[job], [assignment]).values()) == [expected]


@pytest.mark.parametrize("assignment", ["depth=3", 'trees={"depth": 3}'])
def test_unknown_option_is_rejected_before_spark_starts(assignment, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "train_response_model", "data", "--set", assignment])
    assert "depth" in capsys.readouterr().err


def test_run_writes_and_prints_report(spark, small_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    cli.main(
        ["run", "crash_hotspots", small_dir, "--out", str(tmp_path), "--set", "top=2"]
    )
    assert set(pd.read_parquet(tmp_path / "crash_hotspots").hotspot_rank) == {1, 2}
    assert "hotspot_rank" in capsys.readouterr().out
