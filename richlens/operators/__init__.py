"""Reusable DataFrame -> DataFrame building blocks.  Column names are parameters."""
