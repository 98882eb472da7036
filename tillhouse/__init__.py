"""Tillhouse: a retail sales lakehouse on PySpark, from point-of-sale (POS) events to reports."""

__version__ = "0.2.0"
