from pathlib import Path

import pytest

from shoptrail import cli
from shoptrail.plans.restate import EventDateTables
from shoptrail.schemas import SALES, USERS
from tests.days import DIRTY_DAY, DIRTY_GOLD, clean_day
from tests.support import DAY, day, write_raw_file, make_event, gold_rows, rows


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner for the test lake and warehouse that returns (exit code, stdout)."""
    monkeypatch.setenv("SHOPTRAIL_LAKE", str(tmp_path / "lake"))
    monkeypatch.setenv("SHOPTRAIL_WAREHOUSE", str(tmp_path / "warehouse"))
    return lambda *argv: (cli.main(list(map(str, argv))), capsys.readouterr().out)


@pytest.mark.parametrize(
    "argv", [[], ["--date", "2026-02-30"], ["--date", "../2026-06-19"]]
)
def test_date_is_required_and_validated(run, argv):
    with pytest.raises(SystemExit) as exc_info:
        run("transform", *argv)
    assert exc_info.value.code == 2


def test_help_lists_queries(run, capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    assert "stream_retention_monitor" in capsys.readouterr().out


def test_daily_pipeline_runs_end_to_end(run, lake, warehouse):
    write_raw_file(lake, DAY, [make_event("purchase") for _ in range(2_000)])
    assert run("run", "--date", DAY)[0] == 0
    assert rows(warehouse.read(USERS), "date", "total_events") == [(DAY, 2_000)]
    assert "published" in run("history")[1]
    assert "kettle" in run("dashboard")[1]
    assert "2000" in run("trend")[1]
    statement = "SELECT total_events + 1 FROM daily_active_users WHERE date = :day"
    assert "2001" in run("sql", statement, "--param", f"day={DAY}")[1]


def test_failed_checks_return_nonzero_exit_code(run, lake):
    assert run("status")[0] == 1
    write_raw_file(lake, DAY, DIRTY_DAY)
    exit_codes = [
        run(command, "--date", DAY)[0] for command in ("transform", "gate", "publish")
    ]
    exit_codes.append(run("run", "--date", DAY, "--retry-seconds", 0)[0])
    assert exit_codes == [0, 1, 1, 1] and gold_rows(lake) == DIRTY_GOLD


def test_quarantine_reports_reason_and_source_of_rejected_lines(run, lake):
    write_raw_file(lake, DAY, DIRTY_DAY)
    assert "no_record" in run("quarantine", "--date", DAY)[1]
    quarantined = rows(lake.quarantine.read(), "file", "line_id", "line")
    assert len(quarantined) == 3
    for file, line_number, text in quarantined:
        assert (
            Path(lake.bronze.path(DAY), file).read_text().split("\n")[line_number - 1]
            == text
        )


def test_backfill_reports_undelivered_dates_and_fails(spark, run, tmp_path):
    exit_code, _ = run(
        "backfill", "--first", DAY, "--last", day(4), "--output", tmp_path / "out"
    )
    statuses = rows(spark.read.parquet(str(tmp_path / "out")), "run_date", "status")
    assert exit_code == 1 and statuses == [
        (day(offset), "undelivered") for offset in range(5)
    ]


def test_rerun_preserves_late_purchases_without_double_counting(run, lake, warehouse):
    write_raw_file(lake, DAY, [make_event("purchase")])
    write_raw_file(
        lake, day(1), [make_event("purchase"), make_event("purchase", product_id="pan")]
    )
    expected = [(DAY, "kettle", "kitchen", 2, 20.0), (DAY, "pan", "kitchen", 1, 10.0)]
    run("run", "--date", DAY)
    for command, date in [("late-sales", day(1)), ("run", DAY), ("late-sales", day(1))]:
        run(command, "--date", date)
        assert rows(warehouse.read(SALES)) == expected


def test_late_purchase_is_applied_once_to_each_incremental_table(
    spark, run, lake, warehouse, tmp_path
):
    write_raw_file(lake, day(1), [make_event("purchase")])
    for _ in range(2):
        run("late-sales", "--date", day(1))
        for command in ("restate", "user-totals"):
            run(command, "--date", day(1), "--root", tmp_path)
    assert rows(warehouse.read(SALES)) == [(DAY, "kettle", "kitchen", 1, 10.0)]
    assert rows(EventDateTables(spark, str(tmp_path)).daily_users.read()) == [
        (DAY, 1, 1, 1)
    ]
    assert rows(spark.read.parquet(str(tmp_path / "user_totals")), "revenue") == [
        (10.0,)
    ]


def test_stream_processes_all_available_files(run, lake, tmp_path):
    for offset in range(2):
        write_raw_file(lake, day(offset), clean_day())
    assert (
        "39.96"
        in run("stream", "sales", "--root", tmp_path / "sales", "--batch-files", 1)[1]
    )
    assert len(list(tmp_path.glob("sales/checkpoint/commits/[0-9]*"))) == 2


def test_query_writes_full_result(spark, run, sample_dir, tmp_path):
    run("query", "hourly_traffic", "--tables", sample_dir, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 7 * 24
