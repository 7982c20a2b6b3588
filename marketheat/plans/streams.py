"""Streaming jobs over a landing folder of Parquet publications.

Each job streams one source (matched by the names of files, or of folders of
part files, inside the landing folder), keeps its checkpoint and state in a
fresh run folder under the session's shared storage, and returns the
resulting table once everything that has landed is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketheat.session import run_folder
from marketheat.sources.sinks import read_table
from marketheat.streaming import jobs


def stream_panel_ingest(spark: SparkSession, landing: str, out: str | None = None) -> DataFrame:
    """The clean ZIP panel built by streaming ``zip_history`` publications."""
    out = out or run_folder(spark, "panel-ingest")
    panel, _ = jobs.ingest_panel_stream(spark, landing, out, pattern="zip_history*.parquet")
    return read_table(spark, panel, f"{jobs.PANEL_SCHEMA}, batch_id bigint").drop("batch_id")


def stream_panel_quarantine(spark: SparkSession, landing: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "panel-ingest")
    _, quarantine = jobs.ingest_panel_stream(spark, landing, out, pattern="zip_history*.parquet")
    return read_table(spark, quarantine, f"{jobs.QUARANTINE_SCHEMA}, batch_id bigint").drop("batch_id")


def stream_tracker_upsert(spark: SparkSession, landing: str, out: str | None = None) -> DataFrame:
    """The merged tracker after streaming every landed ``sales_tracker`` publication."""
    out = out or run_folder(spark, "tracker-upsert")
    pattern = "sales_tracker*.parquet"
    table = jobs.merge_tracker_stream(spark, landing, f"{out}/tracker", f"{out}/_checkpoint", pattern=pattern)
    return table.read(jobs.file_stream(spark, landing, pattern).schema)


def stream_refresh_scores(spark: SparkSession, landing: str, out: str | None = None) -> DataFrame:
    """Market scores kept current by rescoring whenever listing rows land."""
    out = out or run_folder(spark, "refresh-scores")
    path = jobs.refresh_scores_stream(spark, landing, out, pattern="zip_history*.parquet")
    return read_table(spark, path, jobs.SCORES_SCHEMA)


def stream_month_close(spark: SparkSession, landing: str, out: str | None = None, whole_months: bool = True) -> DataFrame:
    """Sales figures of every period whose first reports are in, as they stood at its deadline.

    ``landing`` holds the tracker's publications, by month. Later reports are
    kept in ``out/revisions``.
    """
    out = out or run_folder(spark, "month-close")
    jobs.close_months_stream(spark, landing, out, whole_months=whole_months)
    return jobs.released_months(spark, out)
