"""Readers: trip files, drifting schemas, month ranges, API captures, JDBC."""
