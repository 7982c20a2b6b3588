"""Change detection over landed objects, the ingest manifest, and row quarantine.

The manifest records the validators (ETag, Last-Modified, size) of every
object when it was last ingested. A storage listing is compared with it to
decide which objects changed; after a run, the validators of the objects
that were ingested and passed validation replace their manifest rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketheat import config
from marketheat.sources.files import require_columns
from marketheat.sources.panels import ZIP_PANEL_COLUMNS, zip_panel_columns

MANIFEST_COLUMNS = ["name", "etag", "last_modified", "content_length", "fetched_at"]


def _decision(changed, reason: str | Column) -> Column:
    r = F.lit(reason) if isinstance(reason, str) else reason
    return F.struct(F.lit(changed).cast("boolean").alias("changed"), r.alias("reason"))


def detect_changes(probes: DataFrame, manifest: DataFrame, when_unverifiable: bool = True, force: bool = False) -> DataFrame:
    """``name, changed, reason`` for every probed object, by the first rule that applies.

    Rules in order: forced; failed probe (keeps a local copy when there is
    one); no local copy; no recorded state; then the first validator present
    on both sides decides alone (ETag, then Last-Modified, then size);
    otherwise ``when_unverifiable``.
    """
    m = manifest.select("name", *[F.col(v).alias(f"_m_{v}") for v in config.VALIDATORS], F.lit(True).alias("_known"))
    j = probes.join(m, on="name", how="left")
    decision = None
    for v in reversed(config.VALIDATORS):
        both = F.col(v).isNotNull() & F.col(f"_m_{v}").isNotNull()
        differs = F.col(v) != F.col(f"_m_{v}")
        step = F.when(differs, _decision(True, f"{v} changed")).otherwise(_decision(False, f"{v} unchanged"))
        decision = F.when(both, step).otherwise(decision if decision is not None else _decision(when_unverifiable, "no comparable validators"))
    decision = (
        F.when(F.lit(force), _decision(True, "forced"))
        .when(
            ~F.col("probe_ok"),
            F.when(F.col("has_local_copy"), _decision(False, "probe failed, keeping local copy")).otherwise(
                _decision(None, "probe failed")
            ),
        )
        .when(~F.col("has_local_copy"), _decision(True, "no local copy"))
        .when(F.col("_known").isNull(), _decision(True, "no recorded state"))
        .otherwise(decision)
    )
    out = j.select("name", decision.alias("_d"))
    return out.select("name", F.col("_d.changed").alias("changed"), F.col("_d.reason").alias("reason"))


def update_manifest(manifest: DataFrame, probes: DataFrame, ingested: DataFrame, run_time: datetime | Column) -> DataFrame:
    """The manifest with the ingested objects' probe validators and load time.

    ``ingested`` lists the names that were ingested and validated; every other
    manifest row stays as it was, including objects no longer listed or without a probe.
    """
    t = run_time if isinstance(run_time, Column) else F.lit(run_time).cast("timestamp")
    names = ingested.select("name").distinct()
    fresh = probes.join(names, on="name", how="left_semi").select(
        "name", *config.VALIDATORS, t.alias("fetched_at")
    )
    kept = manifest.select(*MANIFEST_COLUMNS).join(fresh.select("name"), on="name", how="left_anti")
    return kept.unionByName(fresh)


def validated_objects(landed: DataFrame, required: dict[str, list[str]]) -> DataFrame:
    """Every completely downloaded object: ``name, source, finished_at, missing``.

    The download that finished last decides, ties to the greater id.
    ``missing`` lists the columns that its source requires and its header
    lacks; a source without an entry in ``required`` requires none.
    """
    attempt = F.struct("finished_at", "landing_id", "source", "header")
    last = landed.where(F.col("finished_at").isNotNull()).groupBy("name").agg(F.max(attempt).alias("_a"))
    last = last.select("name", "_a.source", "_a.finished_at", F.coalesce("_a.header", F.array().cast("array<string>")).alias("_header"))
    need = F.array().cast("array<string>")
    for source, names in required.items():
        need = F.when(F.col("source") == source, F.array(*map(F.lit, names))).otherwise(need)
    return last.select("name", "source", "finished_at", F.array_except(need, F.col("_header")).alias("missing"))


def manifest_after(manifest: DataFrame, probes: DataFrame, passed: DataFrame) -> DataFrame:
    """The manifest with a new row for each of the ``passed`` objects (``name``, ``finished_at``).

    Validators come from the object's successful probe and are NULL without
    one. Every other row stays as it was.
    """
    seen = probes.where(F.col("probe_ok")).select("name", *config.VALIDATORS)
    fresh = passed.select("name", F.col("finished_at").alias("fetched_at")).join(seen, "name", "left").select(*MANIFEST_COLUMNS)
    return manifest.select(*MANIFEST_COLUMNS).join(fresh.select("name"), "name", "left_anti").unionByName(fresh)


def freshness(manifest: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Whole days since each load (rounded down) and whether it is the newest load."""
    t = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    newest = manifest.agg(F.max("fetched_at").alias("_newest"))
    j = manifest.join(newest, on=F.col("fetched_at") == F.col("_newest"), how="left")
    age = F.floor((F.unix_micros(t) - F.unix_micros(F.col("fetched_at"))) / F.lit(86_400_000_000)).cast("bigint")
    return j.select("name", "fetched_at", age.alias("age_days"), F.col("_newest").isNotNull().alias("is_newest"))


def quarantine_reason(zip_key: Column, period: Column) -> Column:
    """Why a cleaned panel row cannot be used, or NULL for a clean row."""
    return (
        F.when(zip_key.isNull(), F.lit("missing key"))
        .when(~zip_key.rlike(r"^[0-9]{5}$"), F.lit("bad key"))
        .when(period.isNull(), F.lit("bad month"))
    )


def tagged_panel(raw: DataFrame) -> DataFrame:
    """Raw key and month text beside the cleaned columns and the quarantine reason."""
    require_columns(raw, config.ZIP_REQUIRED, "zip_history")
    tagged = raw.select(
        F.col("postal_code").cast("string").alias("postal_code"),
        F.col("month_date_yyyymm").cast("string").alias("month_date_yyyymm"),
        *zip_panel_columns(raw),
    )
    return tagged.withColumn("reason", quarantine_reason(F.col("_zip"), F.col("_period")))


def split_tagged(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)`` halves of tagged rows; together they hold every row once."""
    good = tagged.where(F.col("reason").isNull()).select(*ZIP_PANEL_COLUMNS)
    bad = tagged.where(F.col("reason").isNotNull()).select("postal_code", "zip_name", "month_date_yyyymm", "reason")
    return good, bad


def split_panel(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: every raw row lands in exactly one of them."""
    return split_tagged(tagged_panel(raw))
