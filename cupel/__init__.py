"""Cupel loads directories of CSV and JSON files into bronze, silver and gold tables on Spark."""

__version__ = "0.1.0"
