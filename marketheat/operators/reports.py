"""Report queries over scored cross-sections: rankings, rollups and lookups.

All inputs hold one row per market, so these are light. Rankings order
totally (score, then key) before a limit, so ties never depend on
partitioning; ``orderBy(...).limit(n)`` plans as a per-partition top-k
(``TakeOrderedAndProject``) and the rank is numbered over those n rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketheat.functions.columns import state_of
from marketheat.operators.quantiles import exact_quantiles


def ranked(df: DataFrame, order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a consecutive 1-based rank."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def display_label(key: str, name: str) -> Column:
    """``key``, two spaces, then the name (empty when NULL)."""
    return F.concat(F.col(key), F.lit("  "), F.coalesce(F.col(name), F.lit("")))


def top_markets(scores: DataFrame, n: int = 25, key: str = "_zip", name: str = "zip_name") -> DataFrame:
    """The ``n`` highest non-null scores, ties to the smaller key, labelled for display."""
    if not 1 <= n <= 500:
        raise ValueError("n must be between 1 and 500")
    scored = scores.where(F.col("heat_score").isNotNull()).select(key, name, "heat_score")
    top = ranked(scored, [F.col("heat_score").desc(), F.col(key).asc()], n)
    return top.select("rank", key, name, display_label(key, name).alias("label"), "heat_score")


def top_counties(scores: DataFrame, n: int = 15) -> DataFrame:
    """Hottest counties, labelled by name or, when it is NULL or empty, by code."""
    scored = scores.where(F.col("heat_score").isNotNull()).select("county_fips", "county_name", "heat_score")
    top = ranked(scored, [F.col("heat_score").desc(), F.col("county_fips").asc()], n)
    label = F.when(F.coalesce(F.col("county_name"), F.lit("")) == "", F.col("county_fips")).otherwise(
        F.col("county_name")
    )
    return top.select("rank", "county_fips", label.alias("label"), "heat_score")


def with_state(scores: DataFrame, name: str = "zip_name") -> DataFrame:
    return scores.withColumn("state", state_of(name))


def state_heat(scores: DataFrame, name: str = "zip_name") -> DataFrame:
    """Markets and mean score per state, hottest state first."""
    scored = with_state(scores.where(F.col("heat_score").isNotNull()), name).where(F.col("state").isNotNull())
    out = scored.groupBy("state").agg(
        F.count(F.lit(1)).alias("markets"), F.avg("heat_score").alias("mean_heat_score")
    )
    return out.orderBy(F.col("mean_heat_score").desc(), F.col("state").asc())


def filter_by_state(scores: DataFrame, states: list[str] | None = None, name: str = "zip_name") -> DataFrame:
    """Scored markets whose state is one of ``states``; an empty choice keeps all."""
    scored = with_state(scores.where(F.col("heat_score").isNotNull()), name)
    wanted = sorted({s.strip().lower() for s in (states or [])})
    if wanted:
        scored = scored.where(F.col("state").isin(wanted))
    return scored.select("_zip", name, "state", "heat_score")


def top_markets_by_state(scores: DataFrame, n: int = 10, name: str = "zip_name") -> DataFrame:
    """The ``n`` hottest markets within each state.

    ``row_number`` over ``partitionBy(state)`` with a rank filter plans as a
    window group limit: each partition keeps its top n per state before the
    shuffle, so a populous state never sends all its markets to one task.
    """
    scored = with_state(scores.where(F.col("heat_score").isNotNull()), name).where(F.col("state").isNotNull())
    w = Window.partitionBy("state").orderBy(F.col("heat_score").desc(), F.col("_zip").asc())
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("state", "rank", "_zip", name, "heat_score")
    )


def search_markets(scores: DataFrame, text: str = "", name: str = "zip_name") -> DataFrame:
    """Markets whose ``key + ' ' + name`` contains ``text``, ignoring case (not accents)."""
    needle = (text or "").strip().lower()
    out = scores.select("_zip", name, "heat_score")
    if needle:
        hay = F.lower(F.concat(F.col("_zip"), F.lit(" "), F.coalesce(F.col(name), F.lit(""))))
        out = out.where(hay.contains(F.lit(needle)))
    return out


def sample_markets(scores: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    """A seeded sample of at most ``n`` complete markets for a scatter plot.

    Each candidate gets a 64-bit hash of (seed, key); the ``n`` smallest are
    kept. The choice is pseudo-random, exact in size and the same for the same
    seed and input, whatever the partitioning.
    """
    cand = scores.where(
        F.col("median_listing_price").isNotNull() & F.col("pending_ratio").isNotNull() & F.col("heat_score").isNotNull()
    )
    pick = cand.withColumn("_h", F.xxhash64(F.lit(seed), F.col("_zip")))
    chosen = pick.orderBy("_h", "_zip").limit(n)
    return chosen.select(
        "_zip",
        "median_listing_price",
        "pending_ratio",
        "heat_score",
        (F.col("median_listing_price") / 1000.0).alias("price_k"),
    )


def cluster_summary(scores: DataFrame, scored_only: bool = True) -> DataFrame:
    """Per cluster label, Hot to Soft: members and their mean score and metrics."""
    members = scores.where(F.col("cluster_label").isNotNull())
    if scored_only:
        members = members.where(F.col("heat_score").isNotNull())
    out = members.groupBy("cluster_label", "cluster_id").agg(
        F.count(F.lit(1)).alias("markets"),
        F.avg("heat_score").alias("mean_heat_score"),
        F.avg("median_listing_price").alias("mean_price"),
        F.avg("median_listing_price_yy").alias("mean_price_yy"),
        F.avg("pending_ratio").alias("mean_pending_ratio"),
        F.avg("median_days_on_market").alias("mean_days_on_market"),
    )
    return out.orderBy("cluster_id")


def cluster_distribution(scores: DataFrame) -> DataFrame:
    """Box-plot statistics of scores per cluster: quartiles, 1.5 IQR whiskers, outliers."""
    members = scores.where(F.col("cluster_label").isNotNull() & F.col("heat_score").isNotNull())
    cluster = ["cluster_label", "cluster_id"]
    q = members.groupBy(*cluster).agg(F.count(F.lit(1)).alias("members"))
    q = q.join(exact_quantiles(members, ["heat_score"], [0.25, 0.5, 0.75], cluster), cluster)
    q = q.select(*cluster, "members", *[F.col("heat_score")[i].alias(c) for i, c in enumerate(["q1", "median", "q3"])])
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    joined = members.select("cluster_label", "heat_score").join(F.broadcast(q), on="cluster_label")
    s = F.col("heat_score")
    out = joined.groupBy("cluster_label", "cluster_id", "members", "q1", "median", "q3").agg(
        F.min(F.when(s >= F.col("_lo"), s)).alias("whisker_low"),
        F.max(F.when(s <= F.col("_hi"), s)).alias("whisker_high"),
        F.count(F.when((s < F.col("_lo")) | (s > F.col("_hi")), 1)).alias("outliers"),
    )
    return out.orderBy("cluster_id")


def compare_providers(listing: DataFrame, sales: DataFrame) -> DataFrame:
    """Markets scored by both providers, with sales minus listing score."""
    left = listing.where(F.col("heat_score").isNotNull()).select(
        "_zip", "zip_name", F.col("heat_score").alias("listing_score")
    )
    right = sales.where(F.col("heat_score").isNotNull()).select("_zip", F.col("heat_score").alias("sales_score"))
    pairs = left.join(right, on="_zip", how="inner")
    return pairs.withColumn("score_diff", F.col("sales_score") - F.col("listing_score"))


def pearson(a: str, b: str) -> Column:
    """Pearson correlation, NULL below two rows or when either side is constant."""
    den = F.stddev_samp(a) * F.stddev_samp(b)
    return F.when(F.count(F.lit(1)) >= 2, F.try_divide(F.covar_samp(a, b), F.when(den != 0, den)))


def provider_agreement(pairs: DataFrame) -> DataFrame:
    return pairs.agg(
        F.count(F.lit(1)).alias("overlap"), pearson("listing_score", "sales_score").alias("correlation")
    )


def provider_disagreements(pairs: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` largest absolute score gaps, sign kept."""
    top = ranked(pairs, [F.abs(F.col("score_diff")).desc(), F.col("_zip").asc()], n)
    return top.select("rank", "_zip", "zip_name", "listing_score", "sales_score", "score_diff")


def market_directory(df: DataFrame, cols: list[str], order: list[str] | None = None) -> DataFrame:
    """Sorted distinct non-null values (or value tuples) for pickers."""
    present = df.select(*cols).dropna(subset=cols).distinct()
    return present.orderBy(*(order or cols))


def state_directory(scores: DataFrame, name: str = "zip_name") -> DataFrame:
    states = scores.select(state_of(name).alias("state"))
    return market_directory(states, ["state"])


def panel_profile(rows: DataFrame, metrics: list[str], key: str = "_zip", period: str = "_period") -> DataFrame:
    """Rows, distinct markets, period range and the metrics holding any value."""
    present = F.filter(
        F.array(*[F.when(F.count(m) > 0, F.lit(m)) for m in metrics]), lambda x: x.isNotNull()
    )
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("markets"),
        F.min(period).alias("first_period"),
        F.max(period).alias("last_period"),
        present.alias("metrics_with_values"),
    )


def approx_panel_profile(rows: DataFrame, key: str = "_zip", period: str = "_period", price: str = "median_listing_price") -> DataFrame:
    """Per period: exact rows, sketched distinct markets and sketched median price.

    ``approx_count_distinct`` (HyperLogLog++, 1% target error) and
    ``percentile_approx`` are mergeable sketches, so each month's statistics
    are combined map-side and no task holds a month's values.
    """
    return (
        rows.groupBy(period)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(key, 0.01).alias("markets"),
            F.percentile_approx(price, 0.5, 10000).alias("median_price"),
        )
        .orderBy(period)
    )


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row frames with disjoint columns into one row, without a join.

    Each part is padded with NULL columns, stacked, and folded with ``max``
    (which skips NULLs): a single tiny aggregation instead of a cross join.
    """
    cols: list[tuple[str, str]] = []
    for p in parts:
        cols += [(c, t) for c, t in p.dtypes]
    padded = []
    for p in parts:
        have = set(p.columns)
        padded.append(p.select(*[F.col(c) if c in have else F.lit(None).cast(t).alias(c) for c, t in cols]))
    stacked = padded[0]
    for p in padded[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[F.max(c).alias(c) for c, _ in cols])
