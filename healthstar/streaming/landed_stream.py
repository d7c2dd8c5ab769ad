"""Continuous loading of landed batches with Structured Streaming.

The landing zone is read as a file stream; each micro-batch goes through the same set-based
loader as ``load_pending_batches``. Two records make a restart safe: the stream checkpoint
remembers which files were read, and the store's ledger remembers which landing keys were
committed, so a micro-batch replayed after a crash skips keys already loaded and reloads
only the ones whose commit did not happen. Each landing key must arrive whole in one
micro-batch (one object or folder per key, as the landing zone writes them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from healthstar.plans.loading import load_pending_batches
from healthstar.plans.star_store import StarStore
from healthstar.schema import LANDED_SCHEMA


def landed_stream(
    spark: SparkSession, folder: str, fmt: str = "parquet", file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of landed rows (landing_key, line_no, landed_at, ten text columns) from files in ``folder``.

    ``file_glob`` restricts the files read (e.g. ``landed_rows*.parquet``); files are taken
    in order of modification time.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def start_loading(
    stream: DataFrame, store: StarStore, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start a query that loads every micro-batch of ``stream`` into ``store``.

    With ``available_now`` the query processes what has landed and stops; otherwise it
    polls every ``processing_time``.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        load_pending_batches(store, batch)

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def drain(stream: DataFrame, store: StarStore, checkpoint: str) -> None:
    """Load everything that has landed, then return."""
    q = start_loading(stream, store, checkpoint, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
