"""Batch jobs: transform, quality gate, publish, daily run, backfills and incremental tables."""
