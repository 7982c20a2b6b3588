"""Cross-sections and the outlier-resistant 0-100 heat score.

The heat score of a population of markets:

1. A row is valid when every weighted feature is present; only valid rows
   feed any statistic, invalid rows stay with a NULL score.
2. Each feature is clipped to its 1st and 99th percentiles (linear
   interpolation) and min-max scaled with those bounds; a constant feature
   scales to 0.
3. ``raw`` is the weighted sum of the scaled features (weights not
   normalised); ``score = 100 * (raw - min) / (max - min + 1e-9)``.

The two population statistics (clip bounds, then the range of ``raw``) are
global aggregates over one row per market. Without grouping they are fitted
like a scaler: a one-row aggregate collected and applied as literals, which
keeps the scoring projection inside whole-stage code generation. With
``by`` columns (several snapshots scored at once) each statistic is a
grouped aggregate joined back on the group key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketheat import config
from marketheat.operators.quantiles import exact_quantiles
from marketheat.session import materialize

SCORE_GUARD = 1e-9


def trailing_months(panel: DataFrame, lookback: int = config.LOOKBACK, period: str = "_period") -> DataFrame:
    """Rows on or after the table-wide latest period minus ``lookback - 1`` months."""
    latest = panel.agg(F.max(period)).first()[0]
    if latest is None:
        return panel.where(F.lit(False))
    return panel.where(F.col(period) >= F.add_months(F.lit(latest), -(lookback - 1)))


def latest_name(name: str, period: str = "_period") -> Column:
    """The greatest non-null name among the rows of the latest period having one."""
    return F.max(F.when(F.col(name).isNotNull(), F.struct(F.col(period), F.col(name)))).getField(name)


def cross_section(
    window_rows: DataFrame,
    key: str,
    name: str | None,
    metrics: list[str],
    min_periods: int = 1,
    period: str = "_period",
    count_name: str = "data_months",
    by: list[str] | None = None,
) -> DataFrame:
    """One row per market: latest name, mean of each metric, distinct periods.

    Means skip NULLs and count repeated rows. Markets with fewer than
    ``min_periods`` distinct periods are dropped. The aggregation is one
    hash-partitioned shuffle on the key with map-side partial aggregation.
    """
    by = list(by or [])
    aggs = ([latest_name(name, period).alias(name)] if name else []) + [F.avg(m).alias(m) for m in metrics]
    # Distinct periods per market are few (the trailing window), so a set
    # keeps this a single aggregation instead of the two-stage distinct plan.
    aggs.append(F.size(F.collect_set(period)).cast("bigint").alias(count_name))
    out = window_rows.groupBy(*by, key).agg(*aggs)
    if min_periods > 1:
        out = out.where(F.col(count_name) >= min_periods)
    return out


def valid_mask(features: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in features])


def _clip_bounds(valid: DataFrame, features: list[str], lo: float, hi: float, by: list[str], approx: bool, accuracy: int) -> DataFrame:
    """One row per group: for each feature an array of its two clip bounds."""
    if not approx:
        return exact_quantiles(valid, features, [lo, hi], by)
    qs = F.array(F.lit(lo), F.lit(hi))
    return valid.groupBy(*by).agg(*[F.percentile_approx(f, qs, accuracy).alias(f) for f in features])


def feature_bounds(
    df: DataFrame,
    features: list[str],
    lo: float = config.CLIP_LO,
    hi: float = config.CLIP_HI,
    by: list[str] | None = None,
    approx: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Clip bounds per feature over valid rows: one row per group and feature.

    ``approx`` uses ``percentile_approx`` (Greenwald-Khanna sketch, mergeable
    across partitions, rank error at most ``n / accuracy``), which reads the
    population once; exact bounds read it twice.
    """
    by = list(by or [])
    valid = df.where(valid_mask(features))
    counts = valid.groupBy(*by).agg(F.count(F.lit(1)).alias("valid"))
    bounds = _clip_bounds(valid, features, lo, hi, by, approx, accuracy)
    stacked = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f)[0].alias("lo"), F.col(f)[1].alias("hi")) for f in features]))
    if not by:
        return bounds.select(F.lit(counts.first()["valid"]).cast("bigint").alias("valid"), stacked).select("feature", "valid", "lo", "hi")
    return bounds.join(counts, by).select(*by, "valid", stacked).select(*by, "feature", "valid", "lo", "hi")


def winsorize(df: DataFrame, cols: list[str], lo: float = config.CLIP_LO, hi: float = config.CLIP_HI) -> DataFrame:
    """Clip each column to its own linearly interpolated quantiles; NULLs stay NULL.

    Unlike the heat score, each column uses all of its own non-null values.
    The bounds are one aggregate row, applied as literals; ``least`` and
    ``greatest`` skip NULLs, so the clip is guarded to keep missing values.
    """
    b = exact_quantiles(df, cols, [lo, hi]).first()
    out = df
    for c in cols:
        if b[c][0] is None:
            continue
        clipped = F.least(F.greatest(F.col(c), F.lit(b[c][0])), F.lit(b[c][1]))
        out = out.withColumn(c, F.when(F.col(c).isNotNull(), clipped))
    return out


def _scaled(x: Column, lo, hi) -> Column:
    lo, hi = F.lit(lo) if not isinstance(lo, Column) else lo, F.lit(hi) if not isinstance(hi, Column) else hi
    clipped = F.least(F.greatest(x, lo), hi)
    return F.when(hi > lo, (clipped - lo) / (hi - lo)).otherwise(F.lit(0.0))


def _raw_score(weights: dict[str, float], bound) -> Column:
    terms = [F.lit(w) * _scaled(F.col(f), *bound(f)) for f, w in weights.items()]
    return reduce(lambda a, c: a + c, terms)


def _rescaled(raw: Column, rmin, rmax) -> Column:
    return F.lit(100.0) * (raw - rmin) / (rmax - rmin + F.lit(SCORE_GUARD))


def heat_score(
    df: DataFrame,
    weights: dict[str, float] = config.LISTING_WEIGHTS,
    by: list[str] | None = None,
    out: str = "heat_score",
    lo: float = config.CLIP_LO,
    hi: float = config.CLIP_HI,
    approx: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Add the heat score of each row within its population (all rows, or ``by`` groups).

    ``df`` holds one row per market (a cross-section); callers materialise it
    first, since it is read once per statistic. Without ``by``, the clip bounds
    and the score range are fitted like a scaler: each is one aggregate whose
    single row (two numbers per feature) is collected and applied as literals.
    With ``by``, each statistic is a grouped aggregate joined back on the group
    key; the groups are snapshots, so those tables hold one row per snapshot
    and are broadcast.
    """
    features = list(weights)
    valid = valid_mask(features)
    by = list(by or [])
    if not by:
        b = _clip_bounds(df.where(valid), features, lo, hi, by, approx, accuracy).first()

        def bound(f):
            q = b[f]
            return (q[0], q[1]) if q is not None else (None, None)

        raw = F.when(valid, _raw_score(weights, bound))
        r = df.select(F.min(raw).alias("mn"), F.max(raw).alias("mx")).first()
        if r["mn"] is None:
            return df.withColumn(out, F.lit(None).cast("double"))
        return df.withColumn(out, _rescaled(raw, F.lit(r["mn"]), F.lit(r["mx"])))
    bounds = _clip_bounds(df.where(valid), features, lo, hi, by, approx, accuracy)
    scored = df.join(F.broadcast(bounds.select(*by, F.struct(*features).alias("_hb"))), on=by, how="left")
    hb = F.col("_hb")
    raw = F.when(valid, _raw_score(weights, lambda f: (hb.getField(f)[0], hb.getField(f)[1])))
    scored = scored.withColumn("_raw", raw).drop("_hb")
    rng = scored.groupBy(*by).agg(F.min("_raw").alias("_rmin"), F.max("_raw").alias("_rmax"))
    scored = scored.join(F.broadcast(rng), on=by, how="left")
    return scored.withColumn(out, _rescaled(F.col("_raw"), F.col("_rmin"), F.col("_rmax"))).drop(
        "_raw", "_rmin", "_rmax"
    )


def score_markets(
    panel: DataFrame,
    key: str = "_zip",
    name: str | None = "zip_name",
    metrics: list[str] = config.ZIP_METRICS,
    weights: dict[str, float] = config.LISTING_WEIGHTS,
    lookback: int = config.LOOKBACK,
    min_periods: int | None = None,
    count_name: str = "data_months",
    period: str = "_period",
    approx: bool = False,
) -> DataFrame:
    """Trailing-window cross-section of a panel, then its heat score.

    ``min_periods`` defaults to ``max(1, lookback - 1)``; pass 1 to keep every
    market (no coverage filter).
    """
    rows = panel.where(F.col(key).isNotNull() & F.col(period).isNotNull())
    need = max(1, lookback - 1) if min_periods is None else min_periods
    xs = cross_section(trailing_months(rows, lookback, period), key, name, metrics, need, period, count_name)
    return heat_score(materialize(xs), weights, approx=approx)
