"""Keep every market's total and concentration current, and log each revision of a quarter.

Deliveries restate old values, so a quarter's figures change long after it
ended. Each micro-batch holds whole delivery files. For every panel key the
batch finds the files that changed its value; their differences (new value
less the old one) are summed per market, quarter and file and added to the
quarter's current figures. The panel is never summed again.

State lives in three tables below one folder, each with a folder per batch:

- ``winners``: the winning row of each panel key among the batch's rows
- ``figures``: the current figures of each market quarter that the batch revised
- ``revisions``: the log, one row per market, quarter and revising file

A batch reads only the folders of earlier batches and overwrites its own, so one
that failed half way and runs again neither loses nor repeats a revision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sharelens.functions import ratio
from sharelens.operators.merge import STORE_KEY, pick_winners, store_candidates

QUARTER = ("country", "kpi", "quarter")
#: Squares are whole numbers, exact whatever is added and taken away again; as doubles they would drift.
FIGURES = "total_subscribers long, active_actors long, squares decimal(38,0)"
REVISIONS = f"country string, kpi string, quarter string, revision int, export_file string, arrived_at timestamp_ntz, {FIGURES}"
CURRENT = f"country string, kpi string, quarter string, revision int, {FIGURES}"
WINNERS = (
    "country string, kpi string, actor string, quarter string, subscribers long, fact_date timestamp_ntz, "
    "export_file string, exported_at timestamp_ntz, sheet_row long"
)

_ROW = ("exported_at", "fact_date", "export_file", "sheet_row", "subscribers")
_ARRIVAL = (F.asc_nulls_last, "arrived_at"), (F.asc, "export_file")


def _in_order_of_arrival(by) -> Window:
    return Window.partitionBy(*by).orderBy(*[order(column) for order, column in _ARRIVAL])


def value_changes(rows: DataFrame, winners: DataFrame) -> DataFrame:
    """Every change of a panel value by a file of ``rows``, given the winning rows before them.

    ``old`` is null where the file brought a new key. A file whose winning row
    has the same value as before changes nothing.
    """
    best = store_candidates(rows, ["arrived_at"]).groupBy(*STORE_KEY, "arrived_at", "export_file").agg(
        F.max(F.struct(*_ROW)).alias("row")
    )
    held = winners.select(*STORE_KEY, F.struct(*_ROW).alias("held"))
    earlier = _in_order_of_arrival(STORE_KEY).rowsBetween(Window.unboundedPreceding, -1)
    steps = best.join(held, list(STORE_KEY), "left").withColumn("before", F.greatest("held", F.max("row").over(earlier)))
    wins = F.col("before").isNull() | (F.col("row") > F.col("before"))
    changed = steps.where(wins & ~F.col("row.subscribers").eqNullSafe(F.col("before.subscribers")))
    return changed.select(
        *STORE_KEY, "arrived_at", "export_file",
        F.col("before.subscribers").alias("old"), F.col("row.subscribers").alias("new"),
    )


def revise(changes: DataFrame, figures: DataFrame) -> DataFrame:
    """The revisions that ``changes`` make to the current ``figures`` of their quarters, in order of arrival."""

    def square(column: str):
        whole = F.coalesce(F.col(column), F.lit(0)).cast("decimal(19,0)")
        return whole * whole

    steps = changes.groupBy(*QUARTER, "arrived_at", "export_file").agg(
        F.sum(F.col("new") - F.coalesce("old", F.lit(0))).alias("total_subscribers"),
        F.count_if(F.col("old").isNull()).alias("active_actors"),
        F.sum(square("new") - square("old")).alias("squares"),
    )
    measures = ("total_subscribers", "active_actors", "squares")
    held = figures.select(*QUARTER, *[F.col(c).alias(f"held_{c}") for c in ("revision", *measures)])
    order = _in_order_of_arrival(QUARTER)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.join(held, list(QUARTER), "left").select(
        *QUARTER,
        (F.coalesce("held_revision", F.lit(0)) + F.row_number().over(order)).alias("revision"),
        "export_file",
        F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"),
        *[
            (F.coalesce(f"held_{c}", F.lit(0)) + F.sum(c).over(upto)).cast("decimal(38,0)" if c == "squares" else "long").alias(c)
            for c in measures
        ],
    )


def _latest(figures: DataFrame) -> DataFrame:
    rest = [c for c in figures.columns if c not in (*QUARTER, "batch_id")]
    latest = figures.groupBy(*QUARTER).agg(F.max_by(F.struct(*rest), "revision").alias("f"))
    return latest.select(*QUARTER, *[F.col(f"f.{c}").alias(c) for c in rest])


def start_market_revisions(deliveries: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Apply a stream of delivery rows to the market figures under ``out_dir``; stops once the input is drained.

    ``deliveries`` has the export columns and ``arrived_at`` (null if unknown).
    A batch must hold its files whole; it applies them in order of
    ``arrived_at``, unknown ones last, then of ``export_file``. Rows with nulls
    are left out as in the panel store. ``out_dir`` belongs to ``checkpoint_dir``:
    start both anew together.
    """
    out = out_dir.rstrip("/")

    def earlier(spark: SparkSession, name: str, schema: str, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{out}/{name}").where(F.col("batch_id") < batch_id).drop("batch_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"batch_id={batch_id}"
        winners = pick_winners(earlier(spark, "winners", WINNERS, batch_id))
        figures = _latest(earlier(spark, "figures", CURRENT, batch_id))
        revise(value_changes(batch, winners), figures).write.mode("overwrite").parquet(f"{out}/revisions/{folder}")
        written = spark.read.schema(REVISIONS).parquet(f"{out}/revisions/{folder}")
        _latest(written.drop("export_file", "arrived_at")).write.mode("overwrite").parquet(f"{out}/figures/{folder}")
        pick_winners(store_candidates(batch)).write.mode("overwrite").parquet(f"{out}/winners/{folder}")

    writer = deliveries.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True).start()


def _with_hhi(figures: DataFrame) -> DataFrame:
    total = F.col("total_subscribers").cast("double")
    return figures.withColumn("hhi", F.when(total > 0, 1e4 * ratio("squares", total * total))).drop("squares", "batch_id")


def read_revisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The log: figures of a market's quarter after each file that revised it, numbered from 1."""
    return _with_hhi(spark.read.schema(REVISIONS).parquet(f"{out_dir.rstrip('/')}/revisions"))


def read_figures(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current total, number of actors and concentration of every market quarter."""
    return _with_hhi(_latest(spark.read.schema(CURRENT).parquet(f"{out_dir.rstrip('/')}/figures")))
