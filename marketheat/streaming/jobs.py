"""Structured Streaming jobs over landed publications.

Each job reads a landing folder as a file stream and handles every
micro-batch in ``foreachBatch``. Writes are keyed by the batch id (each
batch replaces its own ``batch_id`` partition) or are idempotent merges, so
a batch replayed after a restart from the checkpoint is written exactly
once. ``trigger(availableNow=True)`` processes what has landed and stops,
which suits scheduled runs; a continuous deployment uses a processing-time
trigger instead.

The file source tracks files by path, so a publication must land as a new
file (for example one folder per publication), not overwrite an old one.
"""

from __future__ import annotations

import os
import re
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat import config
from marketheat.operators import changes, history
from marketheat.operators.merge_store import MergedTable
from marketheat.operators.tracker import current_rows
from marketheat.plans import inputs, mining
from marketheat.session import materialize
from marketheat.sources.panels import SALES_PANEL_COLUMNS, clean_sales_panel, clean_zip_panel
from marketheat.sources.sinks import read_table, replace_partitions, write_table

PANEL_SCHEMA = "_zip string, zip_name string, _period date, " + ", ".join(f"{m} double" for m in config.ZIP_METRICS)
QUARANTINE_SCHEMA = "postal_code string, zip_name string, month_date_yyyymm string, reason string"
SCORES_SCHEMA = (
    "_zip string, zip_name string, "
    + ", ".join(f"{m} double" for m in config.ZIP_METRICS)
    + ", data_months bigint, heat_score double, cluster_id int, cluster_label string"
)
SALES_SCHEMA = "_zip string, _period date, period_duration int, last_updated timestamp, " + ", ".join(f"{m} double" for m in config.SALES_METRICS)
WAIT_DAYS = 45  # after the end of a period, first reports are expected for so long
PARTITION_FOLDERS = "{,*=*/,*=*/*=*/,*=*/*=*/*=*/}"  # none, or up to three levels (year, month and day)


def file_stream(spark: SparkSession, landing: str, pattern: str | None = None, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream of ``landing``, schema taken from what is already there.

    With ``pattern``, only the publications with such names are read, each a
    file or a folder of part files. They lie in ``landing`` or in its
    partition folders, such as ``month=2026-01``.
    """
    path = os.path.join(landing, PARTITION_FOLDERS + pattern) if pattern else landing
    stream = spark.readStream.schema(spark.read.parquet(path).schema)
    if pattern:
        # Partition columns are found below this folder, which can't hold wildcards.
        stream = stream.option("basePath", re.split(r"[^/]*[*?\[{]", path)[0] or ".")
    if max_files:
        stream = stream.option("maxFilesPerTrigger", max_files)
    return stream.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    # A session refuses a second active query of the same name. With the checkpoint
    # in it, jobs over different folders run side by side, and one folder has one job.
    q = (
        stream.writeStream.queryName(f"{name} {checkpoint}")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _with_batch(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def ingest_panel_stream(spark: SparkSession, landing: str, out: str, pattern: str | None = None, max_files: int | None = None) -> tuple[str, str]:
    """Stream the raw ZIP panel into a clean table and a quarantine table.

    Returns the two table paths. Each batch is tagged once and written to
    both tables under its batch id, so a replayed batch replaces its own rows.
    """
    panel, quarantine = f"{out}/panel", f"{out}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = materialize(changes.tagged_panel(batch))
        good, bad = changes.split_tagged(tagged)
        replace_partitions(_with_batch(good, batch_id), panel, ["batch_id"])
        replace_partitions(_with_batch(bad, batch_id), quarantine, ["batch_id"])

    _run(file_stream(spark, landing, pattern, max_files), handle, f"{out}/_checkpoints/panel_ingest", "panel_ingest")
    return panel, quarantine


def merge_tracker_stream(spark: SparkSession, landing: str, target: str, checkpoint: str, pattern: str | None = None, max_files: int | None = None) -> MergedTable:
    """Merge tracker publications arriving as a stream into ``target`` by grain."""
    table = MergedTable(spark, target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    _run(file_stream(spark, landing, pattern, max_files), handle, checkpoint, "tracker_upsert")
    return table


def received_window(spark: SparkSession, received: str, lookback: int = config.LOOKBACK) -> tuple[DataFrame, date | None]:
    """Received panel rows of the trailing ``lookback`` months, and the latest month (None without rows).

    Rows are stored by month, so finding the latest reads no column and older months aren't opened.
    """
    rows = read_table(spark, received, f"{PANEL_SCHEMA}, batch_id bigint").drop("batch_id")
    latest = inputs.latest_period(rows)
    if latest is None:
        return rows, None
    return rows.where(F.col("_period") >= F.lit(inputs.month_start_minus(latest, lookback - 1))), latest


def refresh_scores_stream(spark: SparkSession, landing: str, out: str, pattern: str | None = None, max_files: int | None = None, keep: int = config.MAX_SNAPSHOTS) -> str:
    """Rescore all ZIP markets whenever new listing rows land.

    Every batch's keyed rows are stored under its batch id and their month,
    then the whole population is rescored from the trailing months: scores
    depend on every market, so there is no streaming state beyond the
    received table. The market scores are replaced and the latest month's
    snapshot is upserted after each rescore. Returns the market scores path.
    """
    received, scores_path, store = f"{out}/received", f"{out}/market_scores", f"{out}/score_history"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = clean_zip_panel(batch).where(F.col("_zip").isNotNull() & F.col("_period").isNotNull())
        replace_partitions(_with_batch(rows, batch_id), received, ["batch_id", "_period"])
        window, latest = received_window(spark, received)
        if latest is None:
            return
        scores = write_table(mining.zip_scores_with_clusters(window), scores_path)
        st = history.SnapshotStore(spark, store)
        st.record(history.snapshot_rows(scores, latest))
        st.retain(keep)

    _run(file_stream(spark, landing, pattern, max_files), handle, f"{out}/_checkpoints/refresh_scores", "refresh_scores")
    return scores_path


def close_months_stream(
    spark: SparkSession, landing: str, out: str, wait_days: int = WAIT_DAYS, whole_months: bool = False, pattern: str | None = None, max_files: int | None = None
) -> None:
    """Release each period's sales figures once its first reports are in, and keep later ones apart.

    A period's deadline is 00:00 UTC ``wait_days`` days after it. Reports
    published before it are kept in ``out/reports``; those published later, or
    at an unknown time, go to ``out/revisions`` and never change what is
    released. Publications land by calendar month, in any order within one.
    So a period is released, to ``out/released``, when its deadline is past
    at the start of the newest month that has landed. ``whole_months`` says
    that this month has landed in full too, and releases what it closes.

    Every batch replaces its own partition, and each release adds one, as a
    whole, for the periods whose deadlines passed since the last. So a restart
    neither loses nor repeats rows.
    """
    deadline = F.unix_date("_period") + wait_days

    def handle(batch: DataFrame, batch_id: int) -> None:
        day = F.floor(F.unix_seconds("last_updated") / 86400).cast("int")
        rows = materialize(_with_batch(clean_sales_panel(batch).distinct(), batch_id).withColumn("day", day))
        on_time = F.coalesce(F.col("day") < deadline, F.lit(False))
        replace_partitions(rows.where(on_time).drop("day"), f"{out}/reports", ["batch_id"])
        replace_partitions(rows.where(~on_time).drop("day"), f"{out}/revisions", ["batch_id"])
        replace_partitions(rows.groupBy("batch_id").agg(F.max("day").alias("day")), f"{out}/newest", ["batch_id"])
        release(whole=False)

    def release(whole: bool) -> None:
        newest = read_table(spark, f"{out}/newest", "day int, batch_id bigint").agg(F.max("day")).first()[0]
        if newest is None:
            return
        landed = date(1970, 1, 1) + timedelta(days=newest)
        through = (landed if whole else landed.replace(day=1)) - timedelta(days=wait_days)
        before = read_table(spark, f"{out}/released", f"{SALES_SCHEMA}, through date").agg(F.max("through")).first()[0]
        # Plain dates reach the scan, whose statistics skip the batches of periods released before.
        due = F.col("_period") <= F.lit(through)
        if before is not None:
            due &= F.col("_period") > F.lit(before)
        reports = read_table(spark, f"{out}/reports", f"{SALES_SCHEMA}, batch_id bigint").where(due)
        first = current_rows(reports.select(*SALES_PANEL_COLUMNS), ["_zip", "_period", "period_duration"], "last_updated")
        replace_partitions(first.withColumn("through", F.lit(through)), f"{out}/released", ["through"])

    _run(file_stream(spark, landing, pattern, max_files), handle, f"{out}/_checkpoints/month_close", "month_close")
    if whole_months:
        release(whole=True)


def released_months(spark: SparkSession, out: str) -> DataFrame:
    """One row for each ZIP, period and duration of the released periods."""
    return read_table(spark, f"{out}/released", f"{SALES_SCHEMA}, through date").select(*SALES_PANEL_COLUMNS)


def revisions(spark: SparkSession, out: str) -> DataFrame:
    """Reports that came after their period's deadline, identical ones once."""
    return read_table(spark, f"{out}/revisions", f"{SALES_SCHEMA}, batch_id bigint").select(*SALES_PANEL_COLUMNS).distinct()
