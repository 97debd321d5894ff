"""Report warehouse constraint violations in the gold layer to help fix a rejected daily load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_set, size

from shoptrail.operators.constraints import repeated_keys, stacked_violations
from shoptrail.operators.gold import gold_keys, stacked_gold
from shoptrail.schemas import WAREHOUSE_TABLES


def key_collisions(events: DataFrame) -> DataFrame:
    """Find primary keys that would be duplicated in gold, within or across run dates."""
    keys = gold_keys(events).withColumn("key_value", coalesce("product_id", "device"))
    # The set is bounded by the number of dates, and avoids the extra shuffle of a distinct count.
    run_date_count = size(collect_set("run_date")).cast("long").alias("run_dates")
    duplicates = repeated_keys(
        keys, ["table_name", "date", "key_value"], run_date_count
    )
    return duplicates.withColumnRenamed("rows", "gold_rows")


def column_rule_violations(events: DataFrame) -> DataFrame:
    """Report gold rows the warehouse would reject, per run date, table, column and rule."""
    return stacked_violations(stacked_gold(events), WAREHOUSE_TABLES, per=["run_date"])
