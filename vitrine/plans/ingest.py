"""Incremental landing of export files into bronze, each file exactly once.

The file stream source records in its checkpoint which files it has read,
and every batch appended to bronze records the stream's batch id in the
table history. A run stopped midway resumes from the checkpoint on restart:
a batch already appended is recognised and skipped, and files not yet read
are picked up. A file re-delivered under a new name is a new file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitrine.plans.medallion import tables
from vitrine.sources.csvfiles import stream_event_exports
from vitrine.sources.versioned import create_layers


def start_ingest(spark: SparkSession, source: str, landing_root: str, root: str, checkpoint: str,
                 name: str = "bronze_ingest", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every export file not ingested before to bronze.events (with its file name); runs until caught up."""
    create_layers(spark)
    bronze = tables(spark, root)["bronze.events"]
    files = stream_event_exports(spark, source, landing_root, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        key = f"{name}:{batch_id}"
        if key not in bronze.last_params("batch"):
            bronze.append(batch, params={"batch": key})

    return (files.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .queryName(name).trigger(availableNow=True).start())
