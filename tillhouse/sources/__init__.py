"""I/O for stored tables, the message topic, landed files and scratch storage."""
