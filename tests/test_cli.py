"""Tests for the command-line interface."""

import json

import pytest

from quayside import cli
from quayside.jobs.listing import discover_jobs
from tests.support.tables import values


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_batch_continues_after_failure_and_reports_each_load(
    spark, target, tmp_path, monkeypatch, capsys
):
    spark.range(3).write.parquet(f"{tmp_path}/numbers")
    monkeypatch.setenv("LANDING", str(tmp_path))
    loads = [
        {
            "name": "lost",
            "source": {"format": "parquet", "path": "${LANDING}/absent"},
            "target": f"{target.name}_lost",
        },
        {
            "name": "numbers",
            "source": {"format": "parquet", "path": "${LANDING}/numbers"},
            "target": target.name,
            "mode": "append",
            "mark_column": "id",
        },
    ]
    (tmp_path / "loads.json").write_text(json.dumps(loads))
    for n_new_rows in (3, 0):
        assert (
            cli.main(
                ["batch", f"{tmp_path}/loads.json", "--run-log", f"{target.name}_runs"]
            )
            == 1
        )
        failed_load, successful_load = map(
            json.loads, capsys.readouterr().out.splitlines()
        )
        assert (
            failed_load["status"] == "error"
            and "absent" in failed_load["error_message"]
        )
        assert (
            successful_load["status"] == "done"
            and successful_load["n_rows"] == n_new_rows
        )
    assert values(target.history()) == [0, 1, 2]
    assert values(spark.table(f"{target.name}_runs").select("status")) == [
        "done",
        "done",
        "error",
        "error",
    ]
    assert (
        sum(
            values(spark.sql(f"SELECT explode(batches.n_rows) FROM {target.name}_runs"))
        )
        == 3
    )


def test_batch_rerun_with_same_run_id_is_idempotent(spark, target, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/numbers")
    load = {
        "source": {"format": "parquet", "path": f"{tmp_path}/numbers"},
        "target": target.name,
        "mode": "append",
    }
    (tmp_path / "loads.json").write_text(
        json.dumps([{"name": name, **load} for name in ("north", "south")])
    )
    for run_id, n_copies in (
        ("monday", 2),
        ("monday", 2),
        ("tuesday", 4),
        ("monday", 4),
    ):
        assert cli.main(["batch", f"{tmp_path}/loads.json", "--run-id", run_id]) == 0
        assert values(target.history()) == [0] * n_copies + [1] * n_copies


def test_jobs_command_lists_every_job_with_description(capsys):
    assert cli.main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_jobs()) and all(
        len(line.split()) > 5 for line in lines
    )


def test_job_command_writes_output(spark, sample_dir, tmp_path):
    assert (
        cli.main(["job", "run_freshness", sample_dir, "--output", f"{tmp_path}/result"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() > 0
    with pytest.raises(SystemExit, match="takes no --database"):
        cli.main(["job", "run_freshness", sample_dir, "--database", "finance"])
