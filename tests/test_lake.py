"""Test ingestion, transformation and quality gates for the lake's daily partitions."""

import math
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from shoptrail.plans.gate import check_retention, retention_report
from shoptrail.plans.transform import build_gold, build_silver, transform
from shoptrail.quality.lines import quarantine
from shoptrail.schemas import LINE_COLUMNS
from shoptrail.sources import files
from tests.days import DIRTY_DAY, DIRTY_GOLD, clean_day, clean_gold
from tests.support import (
    DAY,
    assert_same_rows,
    bronze,
    list_data_files,
    day,
    write_raw_file,
    make_event,
    make_dataframe,
    gold_rows,
    line,
    rows,
)


def test_bare_uri_scheme_maps_each_layer_to_a_bucket():
    assert files.join("s3a://", "gold", "product_sales") == "s3a://gold/product_sales"
    assert files.join("/lake", "gold") == files.join("/lake/", "gold") == "/lake/gold"


def test_landed_events_round_trip_unchanged(spark, lake):
    edge_case = make_event(
        user_id=' a\n"b\\\u2028\x00 ', device="", price=math.nan, timestamp="soon"
    )
    events = bronze(
        spark,
        [edge_case, edge_case, {"run_date": day(-18)}, make_event(price=-math.inf)],
    )
    lake.land_events(events)
    lake.land_events(events)
    assert_same_rows(lake.bronze.read().collect(), events.collect())
    assert lake.bronze.days() == [day(-18), DAY]
    assert lake.bronze.path(day(-18)).endswith("bronze/year=2026/month=06/day=01")


def test_landed_lines_are_ordered_by_line_id(spark, lake):
    lake.land_lines(
        make_dataframe(
            spark, [(9, DAY, "c"), (1, DAY, "a"), (5, DAY, "")], LINE_COLUMNS
        )
    )
    [file] = list_data_files(lake.bronze.path(DAY))
    assert file.read_text() == "a\n\nc\n"


@pytest.mark.parametrize(
    "lines, gold", [(clean_day(), clean_gold()), (DIRTY_DAY, DIRTY_GOLD)]
)
def test_transform_builds_expected_gold_idempotently(lake, lines, gold):
    write_raw_file(lake, DAY, lines)
    for _ in range(2):
        transform(lake, [DAY])
        assert gold_rows(lake) == gold
    assert all(table.days() == [DAY] for table in lake.gold.values())


def test_missing_partition_raises(lake):
    write_raw_file(lake, DAY, clean_day())
    for step in (build_silver, build_gold):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            step(lake, [DAY, day(1)])


def test_rerun_overwrites_only_target_partition(lake, tmp_path):
    for run_date in (DAY, day(1)):
        write_raw_file(lake, run_date, clean_day(run_date))
    transform(lake, [DAY, day(1)])
    unaffected_files = list_data_files(tmp_path, "day=20")

    write_raw_file(lake, DAY, [make_event()])
    transform(lake, [DAY])
    users, sales, funnel = clean_gold(day(1))
    single_view_row = (DAY, "desktop", 1, 0, 0, 0, 0.0)
    assert gold_rows(lake) == [[(DAY, 1, 1), *users], sales, [single_view_row, *funnel]]
    assert list_data_files(tmp_path, "day=20") == unaffected_files


def test_empty_silver_never_clears_gold(lake):
    write_raw_file(lake, DAY, clean_day())
    transform(lake, [DAY])
    write_raw_file(lake, DAY, [make_event(user_id=None)])
    build_silver(lake, [DAY])
    assert build_gold(lake, [DAY]) == []
    assert lake.silver.read().isEmpty() and gold_rows(lake) == clean_gold()


def test_retention_check_reports_reason_per_run_date(spark, lake):
    batches = {
        0: [make_event()] * 95 + ["", "{", "null", " ", "[]"],
        1: [make_event()] * 94 + [""] * 6,
        2: [f"[{line(make_event())}, {line(make_event())}]"],
        3: [],
        4: ["{}"],
        5: [make_event()],
        6: [make_event()],
    }
    for offset, lines in batches.items():
        write_raw_file(lake, day(offset), lines)
    build_silver(lake, lake.bronze.days())
    write_raw_file(lake, day(7), [make_event()])
    # Both files are corrupted on purpose.
    Path(lake.bronze.path(day(5)), "more.json.gz").write_text("this is not gzip")
    Path(lake.silver.path(day(6)), "more.parquet").write_text("this is not Parquet")

    results = check_retention(lake, [day(offset) for offset in range(9)])
    assert [row[1:] for row in rows(retention_report(spark, results))] == [
        (100, 95, 95.0, True, "ok"),
        (100, 94, 94.0, False, "below_threshold"),
        (1, 2, 200.0, True, "ok"),
        (0, 0, None, False, "empty_bronze"),
        (1, 0, 0.0, False, "empty_silver"),
        (None, 1, None, False, "unreadable_bronze"),
        (1, None, None, False, "unreadable_silver"),
        (1, None, None, False, "missing_silver"),
        (None, None, None, False, "missing_bronze"),
    ]


def test_quarantine_overwrites_only_input_run_dates(spark, lake):
    quarantine(
        lake,
        make_dataframe(spark, [(n, day(n), "oops") for n in range(3)], LINE_COLUMNS),
    )
    quarantine(
        lake,
        make_dataframe(
            spark, [(7, DAY, line(make_event())), (8, day(1), "\t")], LINE_COLUMNS
        ),
    )
    actual = rows(lake.quarantine.read(), "run_date", "line_id", "reason")
    assert actual == [(day(1), 8, "blank"), (day(2), 2, "no_record")]
