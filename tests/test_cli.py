from __future__ import annotations

import re
from pathlib import Path

import pytest

from tallylake.cli import discover_jobs, main
from tallylake.feeds.crosscheck_sql import LANDED_FEEDS
from tallylake.functions.times import utc
from tallylake.plans.landing import FeedLanding
from tallylake.sinks.catalog import list_namespaces
from tests.support import assert_matches_sql, collect_sorted_rows


def test_all_jobs_are_listed_with_descriptions_and_documented_in_readme(capsys):
    assert main(["jobs"]) == 0
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        job_descriptions.keys() == discover_jobs().keys()
        and "daily mart" in job_descriptions["daily_sales_mart"]
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert job_descriptions.keys() - set(re.findall(r"`(\w+)`", readme)) == set()


def test_run_accepts_job_parameters_and_writes_output(spark, small_data, tmp_path):
    period_args = [
        "--set",
        "first=2025-07-01T02:00",
        "--set",
        "last=2025-07-01T06:00+02:00",
    ]
    main(
        [
            "run",
            "categories_source_freshness",
            "--data",
            small_data,
            *period_args,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    statuses = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out").select("checked_at", "status")
    )
    assert statuses == [
        (utc(2025, 7, 1, 2), "pass"),
        (utc(2025, 7, 1, 3), "pass"),
        (utc(2025, 7, 1, 4), "warn"),
    ]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["nothing"], "no job 'nothing'"),
        (["transactions_preview", "--set", "rows=3"], "it takes: count"),
        (["transactions_preview", "--set", "count=few"], "Unreadable parameter"),
    ],
)
def test_invalid_arguments_exit_with_error_message(tmp_path, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(["run", "--data", str(tmp_path), *arguments])


def test_run_drops_temporary_namespaces(spark, small_data):
    initial_namespaces = set(list_namespaces(spark))
    main(["run", "staging_orders_view", "--data", small_data])
    assert set(list_namespaces(spark)) <= initial_namespaces


def test_landed_feeds_persist_after_commands_exit(spark, small_data, tmp_path):
    for command in ("land-weather", "land-clients"):
        main([command, "--data", small_data, "--folder", str(tmp_path)])
    landed_df = FeedLanding(spark, str(tmp_path)).contents()
    assert_matches_sql(
        landed_df, f"SELECT * EXCLUDE (landed_run) FROM ({LANDED_FEEDS})", small_data
    )
