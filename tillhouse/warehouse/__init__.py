"""Warehouse layer: file ingestion, staging views, marts and the published star schema."""
