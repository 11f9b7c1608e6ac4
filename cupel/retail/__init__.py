"""Prebuilt jobs for a retail dataset.

Each job takes a SparkSession and the dataset directory, runs in an isolated workspace and returns
a DataFrame. The ``*_sql`` modules contain the equivalent DuckDB SQL queries.
"""
