"""Spark jobs for rating matrices, graphs, keyed changelogs, operation histories and credentials."""

__version__ = "0.1.0"
