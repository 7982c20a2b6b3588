"""Column contracts, score weights and labels used across the engine.

These are the published housing-feed layouts and the scoring parameters of
the heat score. Operators take them as keyword arguments, so any other
``(key, period, metrics)`` panel can be scored with its own names.
"""

from __future__ import annotations

# Metric columns of the monthly ZIP listing panel, in source order.
ZIP_METRICS = [
    "median_listing_price",
    "median_listing_price_yy",
    "active_listing_count",
    "active_listing_count_yy",
    "median_days_on_market",
    "median_days_on_market_yy",
    "pending_ratio",
    "price_reduced_share",
    "price_increased_share",
]

# The county panel carries the same metrics except the increased share.
COUNTY_METRICS = ZIP_METRICS[:-1]

# Required columns of each landed market source (names match exactly).
ZIP_REQUIRED = ["postal_code", "zip_name", "month_date_yyyymm"] + ZIP_METRICS
COUNTY_REQUIRED = ["county_fips", "county_name", "month_date_yyyymm"] + COUNTY_METRICS
ZIP_CURRENT_REQUIRED = ["postal_code", "zip_name", "median_listing_price"]
SALES_REQUIRED = [
    "PERIOD_END",
    "PERIOD_DURATION",
    "REGION_TYPE",
    "REGION",
    "PROPERTY_TYPE",
    "MEDIAN_SALE_PRICE",
    "MEDIAN_SALE_PRICE_YOY",
    "MEDIAN_DOM",
    "MEDIAN_DOM_YOY",
    "INVENTORY",
    "INVENTORY_YOY",
    "SOLD_ABOVE_LIST",
    "AVG_SALE_TO_LIST",
]
SALES_METRICS = [c.lower() for c in SALES_REQUIRED[5:]]

# Sales tracker filter: only all-residential rows of ZIP regions are scored.
SALES_REGION_TYPE = "zip code"
SALES_PROPERTY_TYPE = "All Residential"

# Grain of a tracker row; later publications restate a grain.
TRACKER_GRAIN = ["REGION_TYPE", "REGION", "PERIOD_END", "PERIOD_DURATION", "PROPERTY_TYPE"]

# Heat-score weights of the listing panel (sign gives the direction).
LISTING_WEIGHTS = {
    "median_listing_price_yy": 1.5,
    "median_days_on_market_yy": -1.0,
    "pending_ratio": 1.2,
    "price_reduced_share": -1.0,
    "active_listing_count_yy": -0.5,
}

# Heat-score weights of the sales tracker.
SALES_WEIGHTS = {
    "median_sale_price_yoy": 1.5,
    "median_dom_yoy": -1.0,
    "sold_above_list": 1.2,
    "avg_sale_to_list": 1.0,
    "inventory_yoy": -0.5,
}

# Winsorizing quantiles of the heat score.
CLIP_LO = 0.01
CLIP_HI = 0.99

# Trailing months averaged per market.
LOOKBACK = 3

# K-means clustering of ZIP markets.
CLUSTER_FEATURES = ["median_listing_price_yy", "pending_ratio", "price_reduced_share"]
CLUSTER_K = 5
CLUSTER_SEED = 42
CLUSTER_STARTS = 10
# Cluster names by heat-ordered id, hottest first.
CLUSTER_LABELS = ["Hot", "Rising", "Balanced", "Cooling", "Soft"]

# Snapshot history.
SNAPSHOT_FEATURES = ZIP_METRICS[:-1]
MAX_SNAPSHOTS = 120

# Forecasting and backtesting.
FORECAST_MARKETS = 30
FORECAST_PERIODS = 12
FORECAST_MIN_HISTORY = 12
INTERVAL_Z = 1.645  # two-sided 90% normal interval
BACKTEST_HORIZON = 6
BACKTEST_MIN_HISTORY = 30
MIN_PLAUSIBLE_PRICE = 10000.0

# Demographic variable codes and the names they load under.
ACS_VARIABLES = {
    "B01003_001E": "population",
    "B19013_001E": "median_household_income",
    "B25064_001E": "median_gross_rent",
    "B25071_001E": "rent_burden_pct",
    "B25003_001E": "occupied_housing_units",
    "B25003_002E": "owner_occupied_units",
}
ACS_ZIP_FIELD = "zip code tabulation area"
ACS_SENTINEL_FLOOR = -1_000_000.0

# Validators compared by change detection, in precedence order.
VALIDATORS = ["etag", "last_modified", "content_length"]
