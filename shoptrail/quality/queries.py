"""Data quality check entry points that run against a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.quality import drift, impact, lines, profile, resends, rules
from shoptrail.sources.lake import Lake
from shoptrail.sources.scratch import create_scratch_folder
from shoptrail.sources.tables import ShopTables


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in gold that would violate the warehouse's unique constraints."""
    return rules.key_collisions(ShopTables(spark, data_dir).events())


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gold values that would violate the warehouse's column constraints."""
    return rules.column_rule_violations(ShopTables(spark, data_dir).events())


def quarantine_bronze_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw lines that produce no silver row and return them with a rejection reason."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    lines.quarantine(lake, ShopTables(spark, data_dir).bronze_lines())
    return lake.quarantine.read().select("line_id", "run_date", "reason", "line")


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the expected and unexpected JSON keys found in each delivery."""
    return lines.schema_drift(ShopTables(spark, data_dir).bronze_lines())


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nine event columns of each delivery before cleaning."""
    return profile.column_profile(ShopTables(spark, data_dir).bronze_events())


def first_delivery_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by event id across all deliveries."""
    return resends.deduplicate_events(ShopTables(spark, data_dir).events())


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag per delivery and the late revenue that the daily load excludes."""
    return profile.late_arrivals(ShopTables(spark, data_dir).events())


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events added, removed or changed by a day's redelivery."""
    tables = ShopTables(spark, data_dir)
    return resends.redelivery_diff(tables.bronze_events(), tables.bronze_redelivered())


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how publishing each redelivery would change the KPIs for its date."""
    tables = ShopTables(spark, data_dir)
    return impact.redelivery_impact(tables.bronze_events(), tables.bronze_redelivered())


def adjusted_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each date's reported KPIs with KPIs excluding duplicate events and burst users."""
    return impact.adjusted_kpis(ShopTables(spark, data_dir).timed_events())


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each delivery's event type, device and category drift from the preceding week."""
    return drift.delivery_drift(ShopTables(spark, data_dir).events())


def catalog_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery's products, categories and prices against the catalog."""
    tables = ShopTables(spark, data_dir)
    return profile.catalog_mismatches(tables.events(), tables.catalog())
