"""Apply export deliveries to the panel store as they arrive.

A file stream over the delivery folder hands each micro-batch to
``foreachBatch``: rows with nulls go to ``quarantine/batch_id=<n>``
(overwritten on replay), and the batch's per-key winners are upserted into
the store by :func:`sharelens.operators.merge.upsert_store`. The
winner is a maximum under a total order, so applying batches in any order,
any number of times, converges to the merge of all deliveries; the stream's
checkpoint makes a restart resume without skipping a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sharelens.operators.merge import pick_winners, quarantined_rows, read_store, store_candidates, upsert_store


def start_export_ingest(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    store_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start the delivery stream; with ``available_now`` it stops once the folder is drained."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.load(inbox)
    out = store_dir.rstrip("/")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint(eager=True)
        quarantined_rows(batch).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        upsert_store(pick_winners(store_candidates(batch)), f"{out}/store")

    writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_panel_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current panel store, one row per (country, kpi, actor, quarter)."""
    return read_store(spark, f"{store_dir.rstrip('/')}/store")
