"""Test physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import date_add, expr, lit

from shoptrail import registry
from shoptrail.analytics.carts import last_click_attribution
from shoptrail.mining.browsing import view_transitions
from shoptrail.models import propensity
from shoptrail.operators import cleaning
from shoptrail.operators.deliveries import partition_by_run_date
from shoptrail.schemas import EVENT_COLUMNS
from shoptrail.session import overriding
from shoptrail.sources.lake import Lake
from shoptrail.sources.tables import ShopTables
from tests.days import clean_day
from tests.support import DAY, day, write_raw_file, make_event, rows, make_timed_events

QUERIES = registry.queries()
JVM_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("reports", "quality", "analytics", "sketches")
]


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", JVM_ONLY_QUERIES)
def test_no_python_udf_cross_join_or_forced_broadcast(spark, data_root, plan, name):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = plan(QUERIES[name](spark, str(data_root / "sf0.001")))
    assert not re.search(
        r"^\(\d+\) \w*(Python|Pandas|Cartesian|Broadcast)", plan_text, re.MULTILINE
    )


def test_product_sales_pushes_down_filter_and_prunes_columns(spark, sample_dir, plan):
    plan_text = plan(QUERIES["product_sales"](spark, sample_dir))
    assert "EqualTo(event_type,purchase)" in plan_text
    assert "ip_address" not in plan_text and "device" not in plan_text


def test_dashboard_pushes_date_filter_into_every_scan(spark, sample_dir, plan):
    filters = re.findall(
        r"PushedFilters: .*", plan(QUERIES["dashboard_page"](spark, sample_dir))
    )
    assert filters and all("EqualTo(date," in pushed for pushed in filters)


def test_top_products_are_limited_before_shuffle(spark, sample_dir, plan):
    assert "row_number(), 10, Partial" in plan(
        QUERIES["top_products"](spark, sample_dir)
    )


def test_time_filters_do_not_reparse_timestamp(spark, sample_dir, plan):
    events = ShopTables(spark, sample_dir).timed_events()
    plan_text = plan(
        events.where(
            "date > '2026-07-01' AND hour(timestamp) > 3 AND device = 'tablet'"
        )
    )
    assert (
        plan_text.count("try_cast(timestamp") == 1
        and "EqualTo(device,tablet)" in plan_text
    )


def test_silver_is_built_without_shuffle(lake, plan):
    write_raw_file(lake, DAY, clean_day())
    assert "Exchange" not in plan(cleaning.to_silver(lake.records([DAY])))


@pytest.mark.parametrize(
    "day_number, shuffled", [("id DIV 100", False), ("id % 30", True)]
)
def test_partition_by_run_date_shuffles_only_unclustered_input(
    spark, plan, day_number, shuffled
):
    df = spark.range(0, 3_000, 1, 8 * spark.sparkContext.defaultParallelism)
    run_date = date_add(lit(DAY), expr(day_number).cast("int"))
    partitioned_df, run_dates = partition_by_run_date(
        df.withColumn("run_date", run_date)
    )
    assert len(run_dates) == 30 and ("Exchange" in plan(partitioned_df)) == shuffled


def test_unclustered_events_skip_shuffle_when_output_files_are_large(
    spark, lake, plan, monkeypatch
):
    num_tasks = max(4, spark.sparkContext.defaultParallelism)
    writes = []
    fields = (
        f"CAST(id AS {data_type}) AS {name}"
        for name, data_type in EVENT_COLUMNS.items()
    )
    run_date = f"date_add(DATE '{DAY}', int(id % 12)) AS run_date"
    events = spark.range(0, 12 * 30_000 * num_tasks, 1, num_tasks).selectExpr(
        *fields, run_date
    )

    def record_write(writer, *_):
        max_writers = int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        writes.append(("Exchange" in plan(writer._df), max_writers > 12))

    monkeypatch.setattr(DataFrameWriter, "save", record_write)
    lake.land_events(events)
    assert writes == [(False, True)]
    assert "Exchange" in plan(partition_by_run_date(events, open_files=8)[0])


def test_time_ordering_uses_one_shuffle_without_hot_keys(spark, sample_dir, plan):
    events = ShopTables(spark, sample_dir).timed_events()
    for result in (last_click_attribution(events), view_transitions(events)):
        assert len(re.findall(r"^\(\d+\) Exchange", plan(result), re.MULTILINE)) == 1


def test_single_day_transform_pushes_down_run_date_filter(
    spark, sample_dir, plan, monkeypatch
):
    landed_dfs, land_lines = [], Lake.land_lines
    monkeypatch.setattr(
        Lake,
        "land_lines",
        lambda *args: landed_dfs.append(args[1]) or land_lines(*args),
    )
    QUERIES["transform_run_date"](spark, sample_dir)
    assert "EqualTo(run_date,2026-06-19)" in plan(*landed_dfs)


def test_churn_features_filter_dates_before_shuffle_and_keep_full_history(spark, plan):
    events = make_timed_events(
        spark, [make_event(on=day(offset)) for offset in (-300, -1, 7)]
    )
    features = propensity._build_churn_features(events, [DAY])
    assert "< 2026-06-26" in re.split(r"\(\d+\) Exchange", plan(features))[0]
    assert rows(features, "days_known", "events", "churned") == [(300, 2, True)]


def test_top_ranked_products_use_broadcast_join(spark, sample_dir, plan):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = plan(QUERIES["product_recommendations"](spark, sample_dir))
    assert re.search(
        r"BroadcastHashJoin.*\nLeft keys \[1\]: \[in_shop_before", plan_text
    )
    assert re.search(r"in_shop_before#\w+ >= 100000", plan_text)


@pytest.mark.parametrize("name", ["check_unique_keys", "check_column_rules"])
def test_all_three_tables_are_checked_in_one_scan(spark, sample_dir, plan, name):
    assert plan(QUERIES[name](spark, sample_dir)).count("PushedFilters") == 1
