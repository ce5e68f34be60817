"""Readers and writers: list tables, raw lines, saved text reports, text sinks."""
