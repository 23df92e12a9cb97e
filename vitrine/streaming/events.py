"""Streams over the tracker's export files: silver, hourly counts, watermarked counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.calendar import utc_hour_start
from vitrine.functions.text import event_kind
from vitrine.plans import medallion
from vitrine.sources.csvfiles import stream_event_exports
from vitrine.sources.versioned import VersionedTable


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_silver_stream(spark: SparkSession, source: str, landing_root: str, root: str, checkpoint: str,
                        name: str = "silver_stream", max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's new records to silver.events.

    Repeats are removed across the whole stream: a batch's records are
    checked against the record keys stored with everything before (hidden
    columns of silver.events), not against a time-limited state. A batch
    replayed after a stop finds its id in history and writes nothing.
    """
    events = stream_event_exports(spark, source, landing_root, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        medallion.append_new_silver(spark, root, medallion.bronze_rows(batch), {"stream": name},
                                    idempotency_key=f"{name}:{batch_id}")

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).queryName(name)
    return _trigger(writer, available_now).start()


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Silver rows with a time counted per UTC hour and event kind."""
    return (
        rows.where(F.col("event_ts").isNotNull())
        .groupBy(utc_hour_start("event_ts").alias("window_start"), event_kind("event_type").alias("event_type"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def start_hourly_counts(spark: SparkSession, source: str, landing_root: str, root: str, checkpoint: str,
                        name: str = "hourly_counts", max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Silver events per UTC hour and event kind, late records counted in their hour.

    Each micro-batch adds its new records to silver (repeats of anything
    stored before are found by record key, as in `start_silver_stream`),
    and their counts are added to the stored counts, which are rewritten as
    a new version. The counts table records the batch id, so a replayed
    batch adds nothing; no streaming state grows with the number of records.
    """
    events = stream_event_exports(spark, source, landing_root, max_files_per_trigger)
    table = VersionedTable(spark, root, "gold", "hourly_counts")

    def write(batch: DataFrame, batch_id: int) -> None:
        key = f"{name}:{batch_id}"
        added = medallion.append_new_silver(spark, root, medallion.bronze_rows(batch), {"stream": name},
                                            idempotency_key=key)
        if key in table.last_params("batch"):
            return
        new_counts = hourly_counts(added)
        if table.exists():
            merged = (table.read().unionByName(new_counts).groupBy("window_start", "event_type")
                      .agg(F.sum("events").alias("events")))
        else:
            merged = new_counts
        table.replace(merged, {"batch": key})

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).queryName(name)
    return _trigger(writer, available_now).start()


def start_watermarked_counts(spark: SparkSession, source: str, landing_root: str, root: str, checkpoint: str,
                             name: str = "watermarked_counts", lateness: str = "2 hours",
                             max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Hourly event counts finalized once the watermark passes the hour's end.

    Records later than `lateness` behind the newest event time seen are
    dropped; repeats are removed within the same bound, so state stays
    bounded however long the stream runs. Each finalized hour is appended
    once to the table.
    """
    events = stream_event_exports(spark, source, landing_root, max_files_per_trigger)
    keyed = medallion.silver_with_keys(medallion.bronze_rows(events)).where(F.col("event_ts").isNotNull())
    deduped = keyed.withWatermark("event_ts", lateness).dropDuplicatesWithinWatermark([medallion.RECORD_KEY])
    counts = (
        deduped.groupBy(F.window("event_ts", "1 hour").alias("w"), event_kind("event_type").alias("event_type"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), "event_type", "events")
    )
    table = VersionedTable(spark, root, "gold", "hourly_counts_final")

    def write(batch: DataFrame, batch_id: int) -> None:
        key = f"{name}:{batch_id}"
        if key not in table.last_params("batch"):
            table.append(batch, params={"batch": key})

    writer = (counts.writeStream.outputMode("append").foreachBatch(write)
              .option("checkpointLocation", checkpoint).queryName(name))
    return _trigger(writer, available_now).start()
