"""Export workbooks (.xlsx) as a Spark source.

Input is a binary file listing, ``spark.read.format("binaryFile")`` over an
inbox folder (or a table in that layout): ``path, modificationTime, length,
content``. Each workbook is decoded on an executor by ``mapInPandas``
(:mod:`sharelens.functions.xlsx`) into one header record and one record per
data row of its ``Data`` sheet. Validation, quarantine and the panel rows are
then ordinary aggregates and joins keyed by ``path``.
"""

from __future__ import annotations

from math import ceil

from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sharelens.functions import quarter_label, truncated_count, xlsx

register_pickle_by_value(xlsx)

REQUIRED_COLUMNS = xlsx.REQUIRED_COLUMNS

#: Bytes of workbooks for one task: all of them may reach its Python worker in a single batch.
TASK_BYTES = 8 << 20

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sheet_row", T.LongType()),
        T.StructField("is_header", T.BooleanType()),
        T.StructField("has_sheet", T.BooleanType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("Actor_label", T.StringType()),
        T.StructField("Country_label", T.StringType()),
        T.StructField("Kpi_label_corporate", T.StringType()),
        T.StructField("Fact_date", T.TimestampNTZType()),
        T.StructField("Kpi_value", T.DoubleType()),
        T.StructField("value_kind", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def list_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """The workbooks of a folder as a binary file listing."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)


def decode_workbooks(files: DataFrame, sheet: str = "Data", partitions: int | None = None) -> DataFrame:
    """Header and data-row records of every workbook's ``sheet``, decoded on executors.

    A folder listing already spreads files over many partitions. A table
    that packs many workbooks into few files does not, so ``partitions``
    hashes the workbooks by path over that many tasks first: decoding XML
    costs far more than moving the bytes. There are more tasks if each would
    otherwise get more than about ``TASK_BYTES``.
    """

    def decode(batches):
        return xlsx.decode_batches(batches, sheet)

    selected = files.select("path", "content")
    if partitions:
        size = F.col("length") if "length" in files.columns else F.octet_length("content")
        total = files.agg(F.sum(size)).first()[0] or 0
        selected = selected.repartition(max(partitions, ceil(total / TASK_BYTES)), "path")
    return selected.mapInPandas(decode, RECORD_SCHEMA)


def read_workbooks(records: DataFrame) -> DataFrame:
    """Raw fact rows: one per data row of the sheet, unsorted and unchecked.

    A required column missing from the header reads as nulls; a blank or text
    ``Kpi_value`` reads as null.
    """
    return records.where(~F.col("is_header")).select("path", "sheet_row", *REQUIRED_COLUMNS)


def _missing(header):
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return F.array_sort(F.array_except(required, F.coalesce(header, F.array().cast("array<string>"))))


def require_columns(records: DataFrame) -> DataFrame:
    """Per workbook, the required names absent from the header, sorted (all five without a sheet)."""
    return records.where(F.col("is_header")).select("path", _missing(F.col("header")).alias("missing_columns"))


def rejection_message():
    """Why a workbook was rejected, from its validation columns, as a reader of the quarantine needs it."""
    return (
        F.when(
            F.col("status") == "missing_columns",
            F.concat(F.lit("Missing required columns: "), F.array_join("missing_columns", ", ")),
        )
        .when(F.col("status") == "null_values", F.format_string("%d rows with missing Kpi_value", "null_values"))
        .when(F.col("status") == "unreadable", F.lit("The file is damaged or no workbook"))
        .when(F.col("status") == "bad_values", F.format_string("%d rows with text in Kpi_value", "bad_values"))
    )


def workbook_validation(records: DataFrame) -> DataFrame:
    """One status per workbook, as the single-file loader would decide it.

    ``unreadable`` for a damaged file, ``missing_columns`` next, then ``null_values`` (blank value cells), then
    ``bad_values`` (text in value cells), else ``ok``.
    """
    heads = records.where(F.col("is_header")).select("path", _missing(F.col("header")).alias("missing_columns"), "error")
    kind = F.col("value_kind")
    counts = records.where(~F.col("is_header")).groupBy("path").agg(
        F.count("*").alias("data_rows"),
        F.count_if(kind == "blank").alias("null_values"),
        F.count_if(kind == "text").alias("bad_values"),
    )
    joined = heads.join(counts, "path", "left")
    zero = F.lit(0).cast("long")
    data_rows = F.coalesce(F.col("data_rows"), zero)
    nulls = F.coalesce(F.col("null_values"), zero)
    bad = F.coalesce(F.col("bad_values"), zero)
    status = (
        F.when(F.col("error").isNotNull(), "unreadable")
        .when(F.size("missing_columns") > 0, "missing_columns")
        .when(nulls > 0, "null_values")
        .when(bad > 0, "bad_values")
        .otherwise("ok")
    )
    return joined.select(
        "path",
        data_rows.alias("data_rows"),
        "missing_columns",
        nulls.alias("null_values"),
        bad.alias("bad_values"),
        status.alias("status"),
    )


PANEL_COLUMNS = ("path", "sheet_row", "country", "kpi", "actor", "quarter", "subscribers")


def workbook_panel_rows(records: DataFrame, validation: DataFrame) -> DataFrame:
    """Panel rows of the workbooks whose status is ``ok``; nothing deduplicated."""
    ok = validation.where(F.col("status") == "ok").select("path")
    rows = read_workbooks(records).join(ok, "path", "left_semi")
    return rows.select(
        "path",
        "sheet_row",
        F.col("Country_label").alias("country"),
        F.col("Kpi_label_corporate").alias("kpi"),
        F.col("Actor_label").alias("actor"),
        quarter_label("Fact_date").alias("quarter"),
        truncated_count("Kpi_value").alias("subscribers"),
    )


def quarantine(validation: DataFrame) -> DataFrame:
    """Rejected workbooks with their status, counts and error message."""
    return validation.where(F.col("status") != "ok").withColumn("message", rejection_message())


def load_workbooks_panel(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(panel rows, quarantine)`` for decoded workbook records."""
    validation = workbook_validation(records)
    return workbook_panel_rows(records, validation), quarantine(validation)


def save_workbooks_panel(records: DataFrame, panel_path: str, quarantine_path: str, mode: str = "append") -> None:
    """Write the panel rows and the quarantine of decoded workbooks as Parquet tables."""
    panel, rejected = load_workbooks_panel(records)
    panel.write.mode(mode).parquet(panel_path)
    rejected.write.mode(mode).parquet(quarantine_path)
