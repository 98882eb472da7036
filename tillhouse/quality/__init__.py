"""Data quality: declarative check suites, profiling, anomaly detection and the quality gate."""
