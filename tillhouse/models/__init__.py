"""Lightweight statistical models for sales data: forecasting, store clustering, categorization and outlier detection."""
