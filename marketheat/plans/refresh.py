"""The refresh run: ingest what changed, write every output, then the manifest.

One run of the whole data flow over a folder of landed tables:

1. decide which listed objects changed since their last ingest;
2. check each market source for its required columns; a failing source is
   not ingested and its objects keep their old manifest rows;
3. write the outputs (ZIP scores and the month's snapshot, county and sales
   scores, side tables), each replacing its previous table;
4. only then write the new manifest, so a run that fails before the end is
   retried from the old state.

Objects are matched to sources by the folder after ``landing/`` in their
name (``landing/<source>/<date>/<file>``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat.plans import incremental, mining, side_tables
from marketheat.session import materialize
from marketheat.sources.sinks import read_table

# Landing folders of sources checked for required columns before ingest.
CHECKED_SOURCES = {"zip_history", "zip_current", "county_history", "sales_tracker"}


def source_of(name: F.Column) -> F.Column:
    """The source folder of a landed object name (``landing/<source>/...``)."""
    return F.regexp_extract(name, r"^landing/([^/]+)/", 1)


def refresh_all(spark: SparkSession, data_dir: str, out: str, run_time: datetime, force: bool = False) -> DataFrame:
    """Run the refresh and return the manifest it wrote.

    Changes are judged by the manifest that the last run left in ``out``, or
    the landed one at first. If a source lacks columns, the run fails naming
    them once all others are stored. Outputs are rebuilt only for sources with a changed object (or all of
    them with ``force``); an unchanged landing costs the change check only.
    """
    landed = spark.read.parquet(f"{data_dir}/fetch_manifest.parquet")
    manifest = read_table(spark, f"{out}/manifest", landed.schema)
    manifest = landed if manifest.isEmpty() else materialize(manifest)
    decided = incremental.detect_source_changes(spark, data_dir, force=force, manifest=manifest)
    probes = spark.read.parquet(f"{data_dir}/source_probes.parquet")
    candidates = decided.where(F.col("changed")).join(
        probes.where(F.col("probe_ok")).select("name"), on="name", how="left_semi"
    )
    changed = {r[0] for r in candidates.select(source_of(F.col("name"))).distinct().collect()}
    missing = {r["source"]: r["missing"] for r in incremental.validate_source_columns(spark, data_dir, fail=False).collect()}
    failed = sorted(s for s, names in missing.items() if names)

    def due(source: str) -> bool:
        return (force or source in changed) and source not in failed

    if due("zip_history"):
        mining.mine_zip_scores(spark, data_dir, out)
    if due("county_history"):
        mining.mine_county_scores(spark, data_dir, f"{out}/county_scores")
    if due("sales_tracker"):
        mining.mine_sales_scores(spark, data_dir, f"{out}/sales_scores")
    if due("macro"):
        side_tables.load_macro_series(spark, data_dir, out=f"{out}/macro_series")
    if due("price_index"):
        side_tables.load_price_index(spark, data_dir, out=f"{out}/price_index")
    if due("demographics"):
        side_tables.load_demographics(spark, data_dir, out=f"{out}/demographics")

    ingested = candidates.where(~source_of(F.col("name")).isin(failed)) if failed else candidates
    written = incremental.refresh_manifest(spark, data_dir, ingested, run_time, f"{out}/manifest", manifest)
    incremental.raise_missing(missing)
    return written


def refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh of a landing folder into a fresh run folder, stamped now; returns the manifest."""
    from datetime import timezone

    from marketheat.session import run_folder

    return refresh_all(spark, data_dir, run_folder(spark, "refresh"), datetime.now(timezone.utc))
