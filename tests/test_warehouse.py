"""Test publishing to each warehouse backend and the reports that read from it."""

import uuid
from pathlib import Path

import pytest

from shoptrail.plans.publish import load_report, publish
from shoptrail.plans.transform import transform
from shoptrail.reports.dashboard import dashboard_page
from shoptrail.reports.status import preview_users, table_row_counts
from shoptrail.schemas import SALES, USERS
from shoptrail.sources.metastore import CatalogWarehouse
from shoptrail.sources.warehouse import SCHEMA_FILE, ParquetWarehouse
from tests.days import PAST_MIDNIGHT, SOCKS_WITHOUT_CATEGORY, clean_day, clean_gold
from tests.support import (
    DAY,
    bronze,
    day,
    write_raw_file,
    make_event,
    make_dataframe,
    rows,
    read_warehouse_rows,
)


@pytest.fixture
def metastore(spark, tmp_path) -> CatalogWarehouse:
    name = f"shop_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path / name}'")
    return CatalogWarehouse(spark, name)


@pytest.fixture(params=["warehouse", "database", "metastore"])
def target(request):
    return request.getfixturevalue(request.param)


def load(lake, target, lines, run_date=DAY) -> list[tuple]:
    write_raw_file(lake, run_date, lines)
    transform(lake, [run_date])
    return [
        row[1:] for row in rows(load_report(target, publish(lake, target, [run_date])))
    ]


def test_rows_outside_run_date_are_reported_but_not_loaded(lake, warehouse):
    report = load(lake, warehouse, [*clean_day(), PAST_MIDNIGHT])
    assert [row[1:4] for row in report] == [
        ("loaded", 2, 1),
        ("loaded", 4, 1),
        ("loaded", 3, 0),
    ]
    assert read_warehouse_rows(warehouse) == clean_gold()


def test_constraint_violation_leaves_all_tables_unchanged(lake, warehouse):
    load(lake, warehouse, clean_day())
    report = load(lake, warehouse, [*clean_day(), SOCKS_WITHOUT_CATEGORY])
    assert {row[1] for row in report} == {"rejected"}
    assert read_warehouse_rows(warehouse) == clean_gold()


def test_table_without_gold_data_is_skipped(lake, warehouse):
    assert {result.status for result in publish(lake, warehouse, [DAY])} == {"skipped"}
    load(lake, warehouse, clean_day())
    assert load(lake, warehouse, [make_event()])[2] == (
        "product_sales",
        "skipped",
        0,
        0,
        0,
        0,
        3,
    )


def test_create_tables_rejects_existing_table_with_different_schema(spark, tmp_path):
    (tmp_path / SALES.name).mkdir()
    (tmp_path / SALES.name / SCHEMA_FILE).write_text("`note` string")
    with pytest.raises(ValueError, match="other columns"):
        ParquetWarehouse(spark, str(tmp_path)).create_tables()


def test_corrupt_partition_does_not_block_status_report_or_other_dates(
    spark, warehouse
):
    warehouse.replace_dates(
        USERS, make_dataframe(spark, [(day(-n), 1, 1) for n in range(7)], USERS.columns)
    )
    corrupt_partition = Path(warehouse.path(SALES), "date=2026-01-01")
    corrupt_partition.mkdir()
    # This file is corrupted on purpose.
    (corrupt_partition / "rows.parquet").write_text("this is not Parquet")

    users, funnel, sales = rows(table_row_counts(warehouse))
    assert (users[1:], funnel[1:], sales[1]) == ((7, None), (0, None), None) and sales[
        2
    ]
    assert preview_users(warehouse).count() == 5
    assert dashboard_page(warehouse).count() == 4


def test_query_reads_only_referenced_tables_and_preserves_temp_views(spark, tmp_path):
    partial_warehouse = ParquetWarehouse(spark, str(tmp_path))
    partial_warehouse.replace_dates(
        USERS, make_dataframe(spark, [(DAY, 1, 2), (day(1), 3, 4)], USERS.columns)
    )
    spark.range(7).createTempView(USERS.name)
    sql = "WITH own AS (FROM Daily_Active_Users) SELECT '{}', date FROM own ORDER BY date DESC;"
    try:
        assert partial_warehouse.query(sql).collect() == [("{}", day(1)), ("{}", DAY)]
        assert spark.table(USERS.name).count() == 7
    finally:
        spark.catalog.dropTempView(USERS.name)
