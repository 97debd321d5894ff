"""Group users into households by shared IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from shoptrail.operators.components import connected_components
from shoptrail.sources.scratch import stored

MAX_NODE_DEGREE = 20


def linked_user_groups(
    events: DataFrame, max_degree: int = MAX_NODE_DEGREE
) -> DataFrame:
    """Group users into connected components by shared IP address.

    Returns one row per user with the group id (its smallest user id) and the group size.

    IP addresses with more than ``max_degree`` users (gateways) and users with more than that many
    addresses (shared accounts) do not indicate a household, so their edges are excluded.
    """
    user_ips = stored(events.select("user_id", "ip_address").distinct())
    links = user_ips.filter(col("ip_address") != "")
    filtered_links = links
    for node_col in ("user_id", "ip_address"):
        supernodes = stored(
            links.groupBy(node_col).count().filter(col("count") > max_degree)
        )
        filtered_links = filtered_links.join(supernodes, node_col, "left_anti")

    min_user_id = F.min("user_id").over(Window.partitionBy("ip_address"))
    edges = filtered_links.select(
        col("user_id").alias("source"), min_user_id.alias("target")
    )
    members = stored(connected_components(edges).withColumnRenamed("node", "user_id"))
    groups = stored(
        members.groupBy("label").agg(
            F.min("user_id").alias("first"), count("*").alias("size")
        )
    )
    users = user_ips.select("user_id").distinct()
    return users.join(members.join(groups, "label"), "user_id", "left").select(
        "user_id",
        coalesce("first", "user_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )
