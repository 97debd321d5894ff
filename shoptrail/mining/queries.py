"""Graph and pattern mining jobs that read raw events from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.mining import baskets, browsing, households, sequences
from shoptrail.sources.tables import ShopTables


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids by shared IP addresses, to count households rather than accounts."""
    return households.linked_user_groups(ShopTables(spark, data_dir).events())


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the browsing graph."""
    return browsing.pagerank(ShopTables(spark, data_dir).timed_events())


def product_purchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that browsing from each product page ends in a purchase."""
    return browsing.purchase_chance(ShopTables(spark, data_dir).timed_events())


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-viewed products and return them with their catalogue categories."""
    tables = ShopTables(spark, data_dir)
    return browsing.product_communities(tables.timed_events(), tables.catalog())


def products_carted_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their lift."""
    return baskets.carted_together(ShopTables(spark, data_dir).timed_events())


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two to four products viewed in the same session."""
    return baskets.frequent_product_sets(ShopTables(spark, data_dir).timed_events())


def frequent_category_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequences of two to four categories viewed in the same session."""
    return sequences.frequent_category_sequences(
        ShopTables(spark, data_dir).timed_events()
    )
