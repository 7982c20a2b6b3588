"""Incremental jobs: source checks, change detection, manifest, history, merges.

These jobs decide what to ingest and keep the stored state (manifest,
snapshot history, merged tracker) consistent across runs. Jobs that keep
state take the folder that holds it; rerunning them with the same input
leaves the state unchanged.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat import config
from marketheat.operators import changes, history
from marketheat.operators.merge_store import MergedTable
from marketheat.plans import inputs
from marketheat.session import materialize, run_folder
from marketheat.sources.files import missing_columns
from marketheat.sources.files import SchemaError
from marketheat.sources.sinks import write_table

REQUIRED = {
    "zip_history": config.ZIP_REQUIRED,
    "zip_current": config.ZIP_CURRENT_REQUIRED,
    "county_history": config.COUNTY_REQUIRED,
    "sales_tracker": config.SALES_REQUIRED,
}


def validate_source_columns(spark: SparkSession, data_dir: str, fail: bool = True) -> DataFrame:
    """One row per market source: missing required names (in order) and ``ok``.

    Only each source's schema is read. The county source may be absent. With
    ``fail``, an error names every missing column of every failing source.
    """
    rows = []
    for source, required in REQUIRED.items():
        try:
            miss = missing_columns(inputs.raw(spark, data_dir, source).columns, required)
        except AnalysisException as err:
            if source == "county_history" and "PATH_NOT_FOUND" in str(err):
                continue
            raise
        rows.append((source, miss, not miss))
    if fail:
        raise_missing({source: miss for source, miss, _ in rows})
    return spark.createDataFrame(rows, "source string, missing array<string>, ok boolean")


def raise_missing(missing: dict[str, list[str]]) -> None:
    """Fail naming every missing column, if there are any."""
    failing = {source: names for source, names in missing.items() if names}
    if failing:
        raise SchemaError(", ".join(failing), [f"{source}.{name}" for source, names in failing.items() for name in names])


def detect_source_changes(spark: SparkSession, data_dir: str, when_unverifiable: bool = True, force: bool = False, manifest: DataFrame | None = None) -> DataFrame:
    """Which objects changed since ``manifest``, by default the landed one."""
    probes = inputs.raw(spark, data_dir, "source_probes")
    manifest = manifest or inputs.raw(spark, data_dir, "fetch_manifest")
    return changes.detect_changes(probes, manifest, when_unverifiable, force)


def refresh_manifest(spark: SparkSession, data_dir: str, ingested: DataFrame, run_time: datetime, out: str | None = None, manifest: DataFrame | None = None) -> DataFrame:
    """The manifest after a run that ingested and validated ``ingested`` names.

    It is written last, to ``out`` or a new folder: only after every other output of the run is
    written, so a failed run is retried from the old state.
    """
    manifest = manifest or inputs.raw(spark, data_dir, "fetch_manifest")
    probes = inputs.raw(spark, data_dir, "source_probes")
    new = changes.update_manifest(manifest, probes, ingested, run_time)
    return write_table(materialize(new), out or run_folder(spark, "manifest"))


def source_freshness(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    return changes.freshness(inputs.raw(spark, data_dir, "fetch_manifest"), as_of)


def quarantine_panel_rows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Quarantined ZIP panel rows with reasons; both halves are stored under ``out`` or a new folder.

    The tagged rows are materialised once, so the clean table and the
    quarantine table are written from the same rows and each input row lands
    in exactly one of them.
    """
    out = out or run_folder(spark, "quarantine")
    tagged = materialize(changes.tagged_panel(inputs.raw(spark, data_dir, "zip_history")))
    good, bad = changes.split_tagged(tagged)
    write_table(good, f"{out}/panel")
    return write_table(bad, f"{out}/quarantine")


def upsert_sales_tracker(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the tracker export into one current row per grain.

    The rows are merged into the table at ``target`` (a new one by default),
    and the stored table is returned.
    """
    rows = inputs.raw(spark, data_dir, "sales_tracker")
    table = MergedTable(spark, target or run_folder(spark, "tracker"))
    table.merge(rows)
    return table.read(rows.schema)


def backfill_score_history(spark: SparkSession, data_dir: str, months: int = 12, store: str | None = None) -> DataFrame:
    """Snapshots of the panel as it stood at each of its latest months.

    Each month is written as its own partition of ``store`` (a new folder by
    default; a rerun replaces months), and the stored history is returned.
    """
    snaps = history.backfill_snapshots(inputs.zip_months(spark, data_dir, months), months)
    st = history.SnapshotStore(spark, store or run_folder(spark, "history"))
    st.record(snaps)
    return st.read()


def record_score_snapshot(spark: SparkSession, scores: DataFrame, data_through, store: str, keep: int = config.MAX_SNAPSHOTS) -> DataFrame:
    """Upsert one month's snapshot into the stored history, then apply retention."""
    st = history.SnapshotStore(spark, store)
    st.record(history.snapshot_rows(scores, data_through))
    st.retain(keep)
    return st.read()


def retain_snapshots(spark: SparkSession, data_dir: str, keep: int = 4, store: str | None = None) -> DataFrame:
    """The backfilled history kept to its ``keep`` latest months, stored under ``store``."""
    st = history.SnapshotStore(spark, store or run_folder(spark, "history"))
    st.record(history.backfill_snapshots(inputs.zip_months(spark, data_dir, 12)))
    st.retain(keep)
    return st.read()


def zip_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score change of every ZIP between the panel's two latest months, each as it stood then."""
    return history.momentum(history.backfill_snapshots(inputs.zip_months(spark, data_dir, 2), 2))


def county_momentum(spark: SparkSession, data_dir: str, store: str | None = None, keep: int = config.MAX_SNAPSHOTS) -> DataFrame | None:
    """Score change of every county between the two latest snapshots of its stored history.

    The panel's two latest months are recorded in ``store`` first (a new
    folder by default; a rerun replaces them), which is kept to ``keep``
    months. None when the county source is absent.
    """
    rows = inputs.county_months(spark, data_dir, 2)
    if rows is None:
        return None
    st = history.SnapshotStore(spark, store or run_folder(spark, "county-history"), market=history.COUNTY)
    st.record(history.backfill_snapshots(rows, 2, market=history.COUNTY))
    st.retain(keep)
    return history.momentum(st.read(), market=history.COUNTY)


def record_landed_files(spark: SparkSession, data_dir: str, out: str | None = None, manifest: DataFrame | None = None) -> DataFrame:
    """The ingest manifest after one run's downloads; failed sources keep their old state.

    Stores the objects that failed validation, with their missing columns,
    at ``out/failed_objects`` and only then the manifest at ``out/manifest``.
    ``manifest`` is the one before the run, by default the landed one.
    """
    out = out or run_folder(spark, "landed-files")
    tried = materialize(changes.validated_objects(inputs.raw(spark, data_dir, "landed_files"), REQUIRED))
    passed = F.size("missing") == 0
    write_table(tried.where(~passed), f"{out}/failed_objects")
    manifest = manifest if manifest is not None else inputs.raw(spark, data_dir, "fetch_manifest")
    new = changes.manifest_after(manifest, inputs.raw(spark, data_dir, "source_probes"), tried.where(passed))
    return write_table(materialize(new), f"{out}/manifest")
