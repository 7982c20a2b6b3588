"""Snapshot history of market scores, momentum and backfill.

The history holds, per data month, every market's raw score features and
its score. On storage it is a Parquet table partitioned by
``data_through``: recording a month replaces only that month's partition
(dynamic partition overwrite), so a rerun of the same month is idempotent.

Retention keeps the latest N months and deletes the partitions of older ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat import config
from marketheat.operators.scoring import cross_section, heat_score
from marketheat.session import materialize
from marketheat.sources.sinks import delete_folder, read_table, replace_partitions

ZIP = ("_zip", "zip_name")
COUNTY = ("county_fips", "county_name")


def snapshot_columns(market: tuple[str, str] = ZIP) -> list[str]:
    """Columns of a history whose markets have the given key and name columns."""
    return ["data_through", *market, *config.SNAPSHOT_FEATURES, "heat_score", "snapshot_at"]


def snapshot_rows(scores: DataFrame, data_through, market: tuple[str, str] = ZIP) -> DataFrame:
    """A month's snapshot rows: every market of ``scores``, scored or not."""
    if isinstance(data_through, Column):
        d = data_through
    elif isinstance(data_through, str):
        d = F.lit(data_through).cast("date")
    else:
        d = F.lit(data_through)
    return scores.select(
        d.cast("date").alias("data_through"),
        *market,
        *config.SNAPSHOT_FEATURES,
        "heat_score",
        F.current_timestamp().alias("snapshot_at"),
    )


def retain_rows(history: DataFrame, keep: int = config.MAX_SNAPSHOTS) -> DataFrame:
    """Rows of the ``keep`` latest distinct data months, unchanged.

    The distinct months are few (one per snapshot), so the kept list is a
    top-k over them, broadcast into a semi-join.
    """
    if keep < 1:
        raise ValueError("keep must be at least 1")
    latest = history.select("data_through").distinct().orderBy(F.col("data_through").desc()).limit(keep)
    return history.join(F.broadcast(latest), on="data_through", how="left_semi")


def momentum(history: DataFrame, weights: dict[str, float] = config.LISTING_WEIGHTS, scorer=None, market: tuple[str, str] = ZIP) -> DataFrame:
    """Score change of each market between the two latest snapshots.

    Stored scores are ignored: both snapshots form one population that is
    rescored together, so the two scores share a scale and unchanged
    features give a delta of exactly 0. Markets in only one snapshot are in
    the pool but not in the output.
    """
    key, name = market
    months = [r[0] for r in history.select("data_through").distinct().orderBy(F.col("data_through").desc()).limit(2).collect()]
    if len(months) < 2:
        return history.sparkSession.createDataFrame(
            [], f"{key} string, {name} string, heat_score_prev double, heat_score_latest double, delta double, "
            "prev_through date, latest_through date"
        )
    q, p = months
    pool = history.where(F.col("data_through").isin([p, q])).drop("heat_score")
    pool = materialize(pool)
    scored = (scorer or (lambda df: heat_score(df, weights)))(pool)
    prev = scored.where(F.col("data_through") == F.lit(p)).select(key, F.col("heat_score").alias("heat_score_prev"))
    latest = scored.where(F.col("data_through") == F.lit(q)).select(
        key, name, F.col("heat_score").alias("heat_score_latest")
    )
    pairs = latest.join(prev, on=key, how="inner")
    return pairs.select(
        key,
        name,
        "heat_score_prev",
        "heat_score_latest",
        (F.col("heat_score_latest") - F.col("heat_score_prev")).alias("delta"),
        F.lit(p).alias("prev_through"),
        F.lit(q).alias("latest_through"),
    )


def top_movers(moves: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` largest and ``n`` smallest deltas, each market once."""
    moved = moves.where(F.col("delta").isNotNull())
    gain = moved.orderBy(F.col("delta").desc(), F.col("_zip").asc()).limit(n).select("_zip", F.lit(True).alias("is_gainer"))
    lose = moved.orderBy(F.col("delta").asc(), F.col("_zip").asc()).limit(n).select("_zip", F.lit(False).alias("is_gainer"))
    flags = gain.unionByName(lose).groupBy("_zip").agg(F.max("is_gainer").alias("is_gainer"))
    return moved.join(flags, on="_zip", how="inner").select(
        "_zip", "zip_name", "heat_score_prev", "heat_score_latest", "delta", "is_gainer"
    )


def latest_months(rows: DataFrame, months: int | None) -> list:
    """The ``months`` latest periods that occur (all when None), latest first."""
    found = rows.select("_period").distinct().orderBy(F.col("_period").desc())
    return [r[0] for r in (found if months is None else found.limit(months)).collect()]


def backfill_snapshots(
    rows: DataFrame,
    months: int | None = 12,
    lookback: int = config.LOOKBACK,
    weights: dict[str, float] = config.LISTING_WEIGHTS,
    market: tuple[str, str] = ZIP,
) -> DataFrame:
    """Snapshots of the panel as it stood at each of its latest ``months`` periods.

    Each row is assigned to the snapshot months whose trailing window holds
    it (at most ``lookback`` of them), so every snapshot's cross-section is
    one grouped aggregation and all snapshots are scored in one pass,
    grouped by ``data_through``. The month list holds calendar months only.
    """
    ends = latest_months(rows, months)
    if not ends:
        return empty_history(rows.sparkSession, market)
    targets = F.array(*[F.lit(d) for d in ends])
    cand = F.transform(F.sequence(F.lit(0), F.lit(lookback - 1)), lambda i: F.add_months(F.col("_period"), i))
    member = F.filter(cand, lambda m: F.array_contains(targets, m))
    assigned = rows.select("*", F.explode(member).alias("data_through"))
    xs = cross_section(assigned, *market, config.SNAPSHOT_FEATURES, max(1, lookback - 1), by=["data_through"])
    scored = heat_score(materialize(xs), weights, by=["data_through"])
    return snapshot_rows(scored, F.col("data_through"), market)


def empty_history(spark: SparkSession, market: tuple[str, str] = ZIP) -> DataFrame:
    types = ["date", "string", "string"] + ["double"] * (len(config.SNAPSHOT_FEATURES) + 1) + ["timestamp"]
    return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(snapshot_columns(market), types)))


class SnapshotStore:
    """A month-partitioned snapshot history under ``root``: ``root/data_through=D/``.

    Recording a month replaces its partition alone. Readers see the ``keep``
    latest months. Older partitions are deleted if this store made them;
    those of earlier runs are hidden and left to the storage's lifecycle rule.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = config.MAX_SNAPSHOTS, market: tuple[str, str] = ZIP):
        self.market = market
        self.spark = spark
        self.root = root
        self.keep = keep
        self._made: set = set()

    def _months(self) -> list:
        """The stored months, latest first; one for each snapshot, so they are few."""
        found = self._stored().select("data_through").distinct().collect()
        return sorted((r[0] for r in found), reverse=True)

    def _stored(self) -> DataFrame:
        return read_table(self.spark, self.root, empty_history(self.spark, self.market).schema)

    def read(self) -> DataFrame:
        return retain_rows(self._stored(), self.keep).select(*snapshot_columns(self.market))

    def record(self, snapshot: DataFrame) -> None:
        """Replace the months of ``snapshot``."""
        before = set(self._months())
        replace_partitions(snapshot.select(*snapshot_columns(self.market)), self.root, ["data_through"])
        self._made |= set(self._months()) - before

    def retain(self, keep: int = config.MAX_SNAPSHOTS) -> None:
        """Keep only the ``keep`` latest months."""
        if keep < 1:
            raise ValueError("keep must be at least 1")
        self.keep = keep
        for month in self._made.intersection(self._months()[keep:]):
            delete_folder(self.spark, f"{self.root}/data_through={month}")
