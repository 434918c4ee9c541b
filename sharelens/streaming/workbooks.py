"""Load export workbooks into the panel table as they land in an inbox folder.

A ``binaryFile`` file stream lists new workbooks in modification-time order;
its checkpoint records which files each micro-batch took, so a restart resumes
after the last loaded file and no file is loaded twice. Each micro-batch is
decoded, validated and written to ``<table>/panel/batch_id=<n>`` and
``<table>/quarantine/batch_id=<n>`` with overwrite: replaying a batch after a
failure rewrites the same folder instead of appending twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from sharelens.sources import workbooks


# The fixed layout of Spark's binary file source.
BINARY_FILE_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modificationTime", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)


def start_workbook_ingest(
    spark: SparkSession,
    inbox: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    pattern: str = "*.xlsx",
    recursive: bool = True,
    fmt: str = "binaryFile",
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the inbox is drained.

    With ``recursive`` (the default) workbooks in subfolders of the inbox, such
    as one folder per year, are found too. With ``fmt="parquet"`` the inbox
    holds tables in the layout of a binary file listing instead, each file
    packing many workbooks.
    """
    reader = spark.readStream.format(fmt).schema(BINARY_FILE_SCHEMA)
    if fmt == "binaryFile":
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(inbox)
    out = table_dir.rstrip("/")

    def apply(batch: DataFrame, batch_id: int) -> None:
        records = workbooks.decode_workbooks(batch).checkpoint(eager=True)
        panel, rejected = workbooks.load_workbooks_panel(records)
        panel.write.mode("overwrite").parquet(f"{out}/panel/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")

    writer = files.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_panel_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The loaded panel rows, across all micro-batches."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/panel").select(*workbooks.PANEL_COLUMNS)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rejected workbooks with their status."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/quarantine")
