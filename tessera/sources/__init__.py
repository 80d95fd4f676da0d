"""Readers and writers: table schemas, CSV exports and key-value text output."""
