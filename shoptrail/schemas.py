"""Schemas for each storage layer and constraints for the three warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

Columns = Mapping[str, str]

EVENT_COLUMNS = {
    "event_id": "string",
    "user_id": "string",
    "event_type": "string",
    "timestamp": "string",
    "product_id": "string",
    "category": "string",
    "price": "double",
    "device": "string",
    "ip_address": "string",
}
CLEAN_EVENT_COLUMNS = {**EVENT_COLUMNS, "timestamp": "timestamp"}
SILVER_COLUMNS = {**CLEAN_EVENT_COLUMNS, "hour": "int", "session_id": "string"}
DELIVERY_COLUMNS = {**EVENT_COLUMNS, "run_date": "date"}
LINE_COLUMNS = {"line_id": "bigint", "run_date": "date", "line": "string"}
ERASURE_COLUMNS = {"request_id": "bigint", "user_id": "string", "requested_on": "date"}
CATALOG_COLUMNS = {"product_id": "string", "category": "string", "price": "double"}
DAY_FOLDER_COLUMNS = {"year": "string", "month": "string", "day": "string"}

# Funnel event types mapped to their count columns, in stage order.
FUNNEL_STAGES = {
    "page_view": "page_views",
    "click": "clicks",
    "add_to_cart": "adds_to_cart",
    "purchase": "purchases",
}

# Sessions are keyed by user, IP address and UTC date. A null IP address is a valid key value.
SESSION_KEY = ("user_id", "ip_address", "date")


def ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class WarehouseTable:
    """Definition of a reporting table. All columns are required, and counts are 32-bit integers."""

    name: str
    columns: Columns
    key: tuple[str, ...]
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def counts(self) -> list[str]:
        return [name for name, data_type in self.columns.items() if data_type == "int"]

    @property
    def gold_columns(self) -> Columns:
        """The table's gold layer schema, with counts widened to 64 bits."""
        return {**self.columns, **dict.fromkeys(self.counts, "bigint")}


USERS = WarehouseTable(
    name="daily_active_users",
    columns={"date": "date", "unique_users": "int", "total_events": "int"},
    key=("date",),
)
SALES = WarehouseTable(
    name="product_sales",
    columns={
        "date": "date",
        "product_id": "string",
        "category": "string",
        "units_sold": "int",
        "revenue": "double",
    },
    key=("date", "product_id"),
    max_lengths={"product_id": 50, "category": 50},
)
FUNNEL = WarehouseTable(
    name="funnel_metrics",
    columns={
        "date": "date",
        "device": "string",
        **dict.fromkeys(FUNNEL_STAGES.values(), "int"),
        "conversion_rate": "double",
    },
    key=("date", "device"),
    max_lengths={"device": 20},
)
WAREHOUSE_TABLES = (USERS, SALES, FUNNEL)
