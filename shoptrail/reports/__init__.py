"""Warehouse reports: dashboard metrics, status checks and load audits."""
