"""Replay stored rows as a stream, to backfill a streaming job or test it on historical data."""

from pyspark.sql import Column, DataFrame

from cupel import storage


class Replay:
    """A streaming source backed by a directory to which rows are appended in batches.

    A query that processes the backlog after each ``deliver`` call sees one micro-batch per call.
    """

    def __init__(self, rows: DataFrame, folder: str):
        self._rows = rows
        self._folder = storage.make_dir(rows.sparkSession, folder)

    def deliver(self, condition: Column) -> None:
        """Append the rows that match ``condition`` to the source directory."""
        self._rows.filter(condition).write.parquet(self._folder, mode="append")

    def stream(self) -> DataFrame:
        return self._rows.sparkSession.readStream.schema(self._rows.schema).parquet(
            self._folder
        )
