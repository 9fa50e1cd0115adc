"""End-to-end CLI tests, from CSV ingestion to reports."""

from pathlib import Path

import pytest

from coursepulse.cli import main, discover_queries
from coursepulse.schemas import UPDATE_SCHEMA
from tests.building import log, update, write_export, write_parquet
from tests.comparing import collect_rows


def test_load_merge_clean_and_report(spark, tmp_path, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    store_dir = tmp_path / "store"
    logs_dir = tmp_path / "logs"
    updates_path = tmp_path / "late.parquet"
    write_export(logs_dir / "1.csv", [log(1, 1, 6, 4, s_all_avg="4", depart=1)])
    write_export(tmp_path / "departments" / "1.csv", ["1,Физика"])
    write_parquet(
        updates_path,
        [update(1, 1, log(1, 1, 6, 1, s_all_avg="1,5", depart=1))],
        UPDATE_SCHEMA,
    )

    assert "user_logs" in run_cli(
        "bootstrap", store_dir, logs_dir, tmp_path / "departments"
    )
    write_export(logs_dir / "2.csv", [log(2, 1, 6, 2, s_all_avg="2,5", depart=1)])
    assert run_cli("watch", store_dir, logs_dir).count("loaded") == 2
    run_cli("merge", store_dir, updates_path)
    assert run_cli("unused", store_dir).count("user_logs/part-") == 1
    run_cli("clean", store_dir, "--strict")
    assert "2.5" in run_cli("show", store_dir, "typed_logs")
    assert "Физика" in run_cli("report", store_dir)

    run_cli(
        "query", "overall_average_activity", store_dir, "--output", tmp_path / "mean"
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "mean"))) == [(2.0, 0)]
    run_cli("query", "enrolment_summary", store_dir, "--target", store_dir)
    assert "total_events" in run_cli("show", store_dir, "enrolment_summary")


def test_help_and_readme_document_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__
        for name, query in discover_queries().items()
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_queries() if f"`{name}`" not in readme] == []
