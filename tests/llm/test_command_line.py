"""Tests for the corpus jobs' command-line interface."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

from sirengrid import cli
from sirengrid.llm.queries import JOBS


def test_list_command_prints_corpus_jobs():
    command = [sys.executable, "-m", "sirengrid.llm", "list"]
    repo_root = Path(__file__).parents[2]
    lines = subprocess.check_output(command, cwd=repo_root, text=True).splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)


def test_run_command_writes_one_row_per_document(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        ["run", "license_scan", small_dir, "--out", str(tmp_path), "--show", "0"], JOBS
    )
    output_table = pq.read_table(tmp_path / "license_scan")
    input_table = pq.read_table(f"{small_dir}/documents.parquet")
    assert sorted(output_table["doc_id"].to_pylist()) == sorted(
        input_table["doc_id"].to_pylist()
    )
