"""Audits that trace sales records through the pipeline, from the Kafka topic to the reports."""
