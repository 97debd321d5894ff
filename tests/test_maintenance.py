"""Test user erasure, quarantine replay and compaction, including failures and retries."""

import pytest

from shoptrail.plans import compaction, queries, rewrite
from shoptrail.plans.erasure import erase_users
from shoptrail.plans.recovery import replay_quarantine
from shoptrail.plans.transform import transform
from shoptrail.quality import lines
from shoptrail.sources.lake import Lake
from tests.support import (
    DAY,
    list_data_files,
    day,
    write_raw_file,
    make_event,
    fail_once,
    make_dataframe,
    gold_rows,
    line,
    rows,
    write_tables,
)

REWRITE_FAILURE_POINTS = {
    "while staging": (rewrite.Rewrite, "stage", True),
    "before installing": (rewrite.Rewrite, "_install", False),
    "after installing": (rewrite.Rewrite, "_install", True),
}


@pytest.fixture(params=REWRITE_FAILURE_POINTS.values(), ids=REWRITE_FAILURE_POINTS)
def stop_and_repeat(request, monkeypatch):
    """Provide a runner that injects a failure into a job and returns the result of its retry."""
    target, method_name, fail_after = request.param

    def fail_then_retry(job):
        fail_once(monkeypatch, target, method_name, afterwards=fail_after)
        with pytest.raises(OSError, match="simulated outage"):
            job()
        return job()

    return fail_then_retry


def build_lake(lake, batches) -> None:
    for run_date, batch in batches.items():
        write_raw_file(lake, run_date, batch)
    transform(lake, list(batches))
    lines.quarantine(lake, lines.numbered_lines(lake, list(batches)))


def test_erasure_removes_user_from_all_layers(spark, lake, tmp_path, stop_and_repeat):
    to_erase = make_event("purchase", user_id="forget-me")
    multi_user_line = f"[{line(to_erase)}, {line(make_event())}]"
    batch = [
        to_erase,
        to_erase,
        multi_user_line,
        line(to_erase)[:-5],
        {**to_erase, "event_id": None},
        "",
    ]
    build_lake(
        lake,
        {DAY: batch, day(1): [to_erase], day(2): [make_event(user_id="Forget-me")]},
    )
    unaffected_files = list_data_files(tmp_path, "day=21")
    requests = make_dataframe(
        spark, zip(["forget-me", "forget-me", "", None]), {"user_id": "string"}
    )

    changes = stop_and_repeat(lambda: erase_users(lake, requests))
    assert rows(changes) == [(DAY, 4, 1, 3), (day(1), 1, 0, 1)]
    assert rows(lake.silver.read(), "run_date", "user_id") == [
        (DAY, "ann"),
        (day(2), "Forget-me"),
    ]
    assert [len(table) for table in gold_rows(lake)] == [2, 0, 2]
    all_files = [file for file in tmp_path.rglob("*") if file.is_file()]
    assert not [file for file in all_files if b"forget-me" in file.read_bytes()]

    files_after_erasure = list_data_files(tmp_path)
    assert erase_users(lake, requests).isEmpty()
    assert unaffected_files < files_after_erasure == list_data_files(tmp_path)


def test_replay_loads_recovered_lines_exactly_once(lake, tmp_path, stop_and_repeat):
    drifted = {**make_event("purchase", user_id=None), "userId": "bob"}
    build_lake(
        lake,
        {
            DAY: [make_event(), drifted, drifted, "broken"],
            day(1): [make_event(), "broken"],
        },
    )
    unaffected_files = list_data_files(tmp_path, "day=20")

    assert stop_and_repeat(lambda: replay_quarantine(lake)) == {DAY: 2}
    assert replay_quarantine(lake) == {}
    assert rows(lake.silver.read([DAY]), "user_id") == [("ann",), ("bob",), ("bob",)]
    assert gold_rows(lake)[1] == [(DAY, "kettle", "kitchen", 2, 20.0)]
    assert rows(lake.quarantine.read(), "line") == [("broken",)] * 2
    assert list_data_files(tmp_path, "day=20") == unaffected_files


def build_fragmented_silver(lake) -> list[tuple]:
    build_lake(lake, {DAY: [make_event(device=None)] * 25, day(1): [make_event()]})
    fragmented_df = lake.silver.read([DAY]).repartition(9)
    lake.silver.overwrite(fragmented_df, clustered=True)
    return rows(lake.silver.read())


def test_compaction_preserves_rows_and_minimizes_file_count(
    lake, tmp_path, stop_and_repeat
):
    rows_before = build_fragmented_silver(lake)
    unaffected_files = list_data_files(tmp_path, "day=20")
    stop_and_repeat(lambda: compaction.compact_silver(lake, max_file_rows=10))
    assert compaction.compact_silver(lake, max_file_rows=10) == []
    assert rows(compaction.file_counts(lake)) == [(DAY, 3, 10, 25), (day(1), 1, 1, 1)]
    assert (
        rows(lake.silver.read()) == rows_before
        and list_data_files(tmp_path, "day=20") == unaffected_files
    )


def test_compaction_keeps_original_files_on_row_count_mismatch(lake, monkeypatch):
    rows_before = build_fragmented_silver(lake)
    files_before = list_data_files(lake.silver.path(DAY))
    monkeypatch.setattr(
        compaction, "in_full_files", lambda silver, limit: silver.limit(24)
    )
    with pytest.raises(OSError, match="do not hold"):
        compaction.compact_silver(lake)
    assert (
        rows(lake.silver.read()) == rows_before
        and list_data_files(lake.silver.path(DAY)) == files_before
    )


def test_compaction_uses_one_task_per_output_file_without_shuffle(
    spark, tmp_path, capsys
):
    lake = Lake(spark, str(tmp_path / "50% full"))
    rows_before = build_fragmented_silver(lake)
    rewrite.in_full_files(lake.silver.read(), 10).explain()
    assert "Exchange" not in capsys.readouterr().out

    assert compaction.compact_silver(lake, max_file_rows=10) == [DAY]
    task_ids = {
        file.name.split("-")[1] for file in list_data_files(lake.silver.path(DAY))
    }
    assert len(task_ids) == 3 and rows(lake.silver.read()) == rows_before


def test_compaction_splits_oversized_file(lake):
    build_lake(lake, {DAY: [make_event() for _ in range(25)]})
    rows_before = rows(lake.silver.read())
    assert compaction.compact_silver(lake, max_file_rows=4) == [DAY]
    assert rows(compaction.file_counts(lake)) == [(DAY, 7, 4, 25)]
    assert rows(lake.silver.read()) == rows_before


def test_fragmentation_sorts_only_dates_with_few_users(spark, tmp_path, monkeypatch):
    num_fragments = max(8, spark.sparkContext.defaultParallelism)
    high_traffic = [make_event(user_id=f"u{n}") for n in range(40 * num_fragments)]
    low_traffic = [make_event(on=day(1))] * 3 + [make_event(on=day(2))] * (
        num_fragments + 1
    )
    sorted_row_counts = []
    original_with_position = queries.with_position

    def spy_with_position(events, *order):
        sorted_row_counts.append(events.count())
        return original_with_position(events, *order)

    monkeypatch.setattr(queries, "with_position", spy_with_position)
    result_df = queries.compact_silver(
        spark, write_tables(tmp_path, bronze_events=high_traffic + low_traffic)
    )
    assert rows(result_df, "files_before", "files_after", "silver_count") == [
        (3, 1, 3),
        (num_fragments, 1, num_fragments + 1),
        (num_fragments, 1, len(high_traffic)),
    ]
    assert sorted_row_counts == [len(low_traffic)]
