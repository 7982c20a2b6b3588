"""Reference SQL (DuckDB dialect) stating exactly what many jobs return.

The statements run over the landed tables registered as views under their
own names (``zip_history``, ``sales_tracker`` ...). They are written
independently of the Spark jobs, from the definitions of each result, and
tests compare the jobs with them. Shared pieces (the cleaned panels, the
heat score) are composed from the fragments below.
"""

from __future__ import annotations

from marketheat import config

_LIST_W = config.LISTING_WEIGHTS
_SALE_W = config.SALES_WEIGHTS


def _nan(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END AS {col.lower()}"


def _period(col: str) -> str:
    s = f"regexp_replace({col}, '\\.0$', '')"
    return (
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}(0[1-9]|1[0-2])') "
        f"THEN make_date(CAST(substr({s}, 1, 4) AS INTEGER), CAST(substr({s}, 5, 2) AS INTEGER), 1) END"
    )


ZIP_KEY = (
    "CASE WHEN regexp_full_match(trim(postal_code), '[0-9]{1,4}') "
    "THEN lpad(trim(postal_code), 5, '0') ELSE trim(postal_code) END"
)

# The cleaned ZIP panel: one row per landed row.
ZIP_PANEL = f"""zip_panel AS (
  SELECT {ZIP_KEY} AS _zip, zip_name, {_period('month_date_yyyymm')} AS _period,
         {', '.join(_nan(m) for m in config.ZIP_METRICS)}
  FROM zip_history
), zip_rows AS (
  SELECT * FROM zip_panel WHERE _zip IS NOT NULL AND _period IS NOT NULL
)"""

# The cleaned county panel.
COUNTY_PANEL = f"""county_panel AS (
  SELECT county_fips, county_name, {_period('month_date_yyyymm')} AS _period,
         {', '.join(_nan(m) for m in config.COUNTY_METRICS)}
  FROM county_history
), county_rows AS (
  SELECT * FROM county_panel WHERE county_fips IS NOT NULL AND _period IS NOT NULL
)"""

# The all-residential ZIP rows of the sales tracker.
SALES_PANEL = f"""sales_panel AS (
  SELECT * FROM (
    SELECT NULLIF(regexp_extract(REGION, '[0-9]{{5}}'), '') AS _zip,
           CASE WHEN regexp_full_match(trim(PERIOD_END), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN CAST(try_strptime(trim(PERIOD_END), '%Y-%m-%d') AS DATE) END AS _period,
           PERIOD_DURATION AS period_duration, LAST_UPDATED AS last_updated,
           {', '.join(_nan(m.upper()) for m in config.SALES_METRICS)}
    FROM sales_tracker
    WHERE REGION_TYPE = 'zip code' AND PROPERTY_TYPE = 'All Residential'
  ) WHERE _zip IS NOT NULL AND _period IS NOT NULL
)"""


def _cross_section(src: str, name: str, key: str, name_col: str | None, metrics: list[str], count: str, min_periods: int) -> str:
    nm = (
        f"arg_max({name_col}, strftime(_period, '%Y%m%d') || {name_col}) FILTER (WHERE {name_col} IS NOT NULL) AS {name_col}, "
        if name_col
        else ""
    )
    having = f"HAVING count(DISTINCT _period) >= {min_periods}" if min_periods > 1 else ""
    return f"""{name}_window AS (
  SELECT * FROM {src} WHERE _period >= CAST((SELECT max(_period) FROM {src}) - INTERVAL 2 MONTH AS DATE)
), {name} AS (
  SELECT {key}, {nm}{', '.join(f'avg({m}) AS {m}' for m in metrics)}, count(DISTINCT _period) AS {count}
  FROM {name}_window GROUP BY {key} {having}
)"""


def _heat(src: str, name: str, weights: dict[str, float]) -> str:
    fs = list(weights)
    valid = " AND ".join(f"{f} IS NOT NULL" for f in fs)
    bounds = ", ".join(f"quantile_cont({f}, {config.CLIP_LO}) AS {f}_lo, quantile_cont({f}, {config.CLIP_HI}) AS {f}_hi" for f in fs)
    terms = " + ".join(
        f"({w!r}) * (CASE WHEN {f}_hi > {f}_lo THEN (least(greatest({f}, {f}_lo), {f}_hi) - {f}_lo) / ({f}_hi - {f}_lo) ELSE 0.0 END)"
        for f, w in weights.items()
    )
    return f"""{name}_bounds AS (
  SELECT {bounds} FROM {src} WHERE {valid}
), {name}_raw AS (
  SELECT s.*, CASE WHEN {valid} THEN {terms} END AS _raw FROM {src} s CROSS JOIN {name}_bounds
), {name} AS (
  SELECT r.* EXCLUDE (_raw), 100.0 * (_raw - mn) / (mx - mn + 1e-9) AS heat_score
  FROM {name}_raw r CROSS JOIN (SELECT min(_raw) AS mn, max(_raw) AS mx FROM {name}_raw)
)"""


_ZIP_SCORE_COLS = ", ".join(["_zip", "zip_name"] + config.ZIP_METRICS + ["data_months", "heat_score"])

# Heat-scored ZIP cross-section (no clusters).
ZIP_SCORES = (
    ZIP_PANEL
    + ",\n"
    + _cross_section("zip_rows", "zip_xs", "_zip", "zip_name", config.ZIP_METRICS, "data_months", 2)
    + ",\n"
    + _heat("zip_xs", "zip_scored", _LIST_W)
    + f",\nzip_scores AS (SELECT {_ZIP_SCORE_COLS} FROM zip_scored)"
)

COUNTY_SCORES = (
    COUNTY_PANEL
    + ",\n"
    + _cross_section("county_rows", "county_xs", "county_fips", "county_name", config.COUNTY_METRICS, "data_months", 2)
    + ",\n"
    + _heat("county_xs", "county_scored", _LIST_W)
    + ",\ncounty_scores AS (SELECT "
    + ", ".join(["county_fips", "county_name"] + config.COUNTY_METRICS + ["data_months", "heat_score"])
    + " FROM county_scored)"
)

SALES_SCORES = (
    SALES_PANEL
    + """,
sales_current AS (
  SELECT DISTINCT p.* FROM sales_panel p
  JOIN (SELECT _zip, _period, period_duration, max(last_updated) AS mx FROM sales_panel GROUP BY ALL) m
    ON p._zip = m._zip AND p._period = m._period AND p.period_duration IS NOT DISTINCT FROM m.period_duration
   AND p.last_updated = m.mx
),\n"""
    + _cross_section("sales_current", "sales_xs", "_zip", None, config.SALES_METRICS, "data_periods", 1)
    + ",\n"
    + _heat("sales_xs", "sales_scored", _SALE_W)
    + ",\nsales_scores AS (SELECT "
    + ", ".join(["_zip"] + config.SALES_METRICS + ["data_periods", "heat_score"])
    + " FROM sales_scored)"
)

STATE = "CASE WHEN contains(zip_name, ', ') THEN lower(trim(string_split(zip_name, ', ')[-1])) END"

READ_ZIP_PANEL = f"WITH {ZIP_PANEL} SELECT * FROM zip_panel"
READ_COUNTY_PANEL = f"WITH {COUNTY_PANEL} SELECT * FROM county_panel"
READ_SALES_PANEL = f"WITH {SALES_PANEL} SELECT * FROM sales_panel"
ZIP_HEAT_SCORES = f"WITH {ZIP_SCORES} SELECT * FROM zip_scores"
COUNTY_HEAT_SCORES = f"WITH {COUNTY_SCORES} SELECT * FROM county_scores"
SALES_HEAT_SCORES = f"WITH {SALES_SCORES} SELECT * FROM sales_scores"

TOP_ZIP_MARKETS = f"""WITH {ZIP_SCORES}
SELECT CAST(row_number() OVER (ORDER BY heat_score DESC, _zip) AS INTEGER) AS rank, _zip, zip_name,
       _zip || '  ' || coalesce(zip_name, '') AS label, heat_score
FROM zip_scores WHERE heat_score IS NOT NULL ORDER BY heat_score DESC, _zip LIMIT 25"""

TOP_COUNTY_MARKETS = f"""WITH {COUNTY_SCORES}
SELECT CAST(row_number() OVER (ORDER BY heat_score DESC, county_fips) AS INTEGER) AS rank, county_fips,
       CASE WHEN coalesce(county_name, '') = '' THEN county_fips ELSE county_name END AS label, heat_score
FROM county_scores WHERE heat_score IS NOT NULL ORDER BY heat_score DESC, county_fips LIMIT 15"""

HEAT_BY_STATE = f"""WITH {ZIP_SCORES}
SELECT state, count(*) AS markets, avg(heat_score) AS mean_heat_score
FROM (SELECT {STATE} AS state, heat_score FROM zip_scores WHERE heat_score IS NOT NULL)
WHERE state IS NOT NULL GROUP BY state ORDER BY mean_heat_score DESC, state"""

MARKETS_IN_CA_TX = f"""WITH {ZIP_SCORES}
SELECT _zip, zip_name, {STATE} AS state, heat_score FROM zip_scores
WHERE heat_score IS NOT NULL AND {STATE} IN ('ca', 'tx')"""

MARKETS_MATCHING_RIDGE = f"""WITH {ZIP_SCORES}
SELECT _zip, zip_name, heat_score FROM zip_scores
WHERE contains(lower(_zip || ' ' || coalesce(zip_name, '')), 'ridge')"""

TOP_MARKETS_PER_STATE = f"""WITH {ZIP_SCORES}
SELECT * FROM (
  SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY heat_score DESC, _zip) AS INTEGER) AS rank,
         _zip, zip_name, heat_score
  FROM (SELECT *, {STATE} AS state FROM zip_scores WHERE heat_score IS NOT NULL)
  WHERE state IS NOT NULL
) WHERE rank <= 10"""

_PAIRS = f"""{ZIP_SCORES}, {SALES_SCORES.replace('sales_panel AS', 'sales_panel AS', 1)},
pairs AS (
  SELECT l._zip, l.zip_name, l.heat_score AS listing_score, s.heat_score AS sales_score,
         s.heat_score - l.heat_score AS score_diff
  FROM zip_scores l JOIN sales_scores s ON l._zip = s._zip
  WHERE l.heat_score IS NOT NULL AND s.heat_score IS NOT NULL
)"""

PROVIDER_PAIRS = f"WITH {_PAIRS} SELECT * FROM pairs"

PROVIDER_CORRELATION = f"""WITH {_PAIRS}
SELECT count(*) AS overlap,
       CASE WHEN count(*) >= 2 AND stddev_samp(listing_score) > 0 AND stddev_samp(sales_score) > 0
            THEN covar_samp(listing_score, sales_score) / (stddev_samp(listing_score) * stddev_samp(sales_score)) END AS correlation
FROM pairs"""

LARGEST_PROVIDER_GAPS = f"""WITH {_PAIRS}
SELECT CAST(row_number() OVER (ORDER BY abs(score_diff) DESC, _zip) AS INTEGER) AS rank, _zip, zip_name,
       listing_score, sales_score, score_diff
FROM pairs ORDER BY abs(score_diff) DESC, _zip LIMIT 25"""

ZIP_PANEL_PROFILE = f"""WITH {ZIP_PANEL}
SELECT count(*) AS rows, count(DISTINCT _zip) AS markets, min(_period) AS first_period, max(_period) AS last_period,
       list_filter([{', '.join(f"CASE WHEN count({m}) > 0 THEN '{m}' END" for m in config.ZIP_METRICS)}], lambda x: x IS NOT NULL)
         AS metrics_with_values
FROM zip_rows"""

DISTINCT_ZIPS = f"WITH {ZIP_PANEL} SELECT DISTINCT _zip FROM zip_rows ORDER BY _zip"

DISTINCT_STATES = f"""WITH {ZIP_SCORES}
SELECT DISTINCT {STATE} AS state FROM zip_scores WHERE {STATE} IS NOT NULL ORDER BY state"""

DISTINCT_COUNTIES = f"""WITH {COUNTY_SCORES}
SELECT DISTINCT county_fips, county_name FROM county_scores WHERE county_name IS NOT NULL
ORDER BY county_name, county_fips"""

PRICE_POINTS = f"""WITH {ZIP_PANEL}
SELECT _zip, _period AS ds, median_listing_price AS value FROM zip_rows WHERE median_listing_price IS NOT NULL"""

COUNTY_PRICE_POINTS = f"""WITH {COUNTY_PANEL}
SELECT county_fips, county_name, _period AS ds, median_listing_price AS value FROM county_rows
WHERE median_listing_price IS NOT NULL"""

PRICE_POINTS_BY_MONTH = f"""WITH {ZIP_PANEL}
SELECT _zip, _period AS ds, median_listing_price AS value, CAST(year(_period) AS INTEGER) AS year,
       CAST(month(_period) AS INTEGER) AS month, strftime(_period, '%b') AS month_name
FROM zip_rows WHERE median_listing_price IS NOT NULL"""

_PRICE_SERIES = f"""{ZIP_PANEL}, price_series AS (
  SELECT _zip, _period AS ds, avg(median_listing_price) AS y FROM zip_rows
  WHERE median_listing_price IS NOT NULL GROUP BY _zip, _period
)"""

PRICE_YEAR_OVER_YEAR = f"""WITH {_PRICE_SERIES}
SELECT _zip, ds, y AS value, prev AS prev_year, y - prev AS yoy_delta,
       CASE WHEN prev <> 0 THEN (y - prev) / prev END AS yoy_pct
FROM (SELECT *, lag(y, 12) OVER (PARTITION BY _zip ORDER BY ds) AS prev FROM price_series)"""

PRICE_HOLDOUT = f"""WITH {_PRICE_SERIES}
SELECT _zip, ds, y, back <= 6 AS is_test FROM (
  SELECT *, count(*) OVER (PARTITION BY _zip) AS n, row_number() OVER (PARTITION BY _zip ORDER BY ds DESC) AS back
  FROM price_series) WHERE n >= 36"""

_TOP30 = """top30 AS (
  SELECT _zip FROM zip_scores WHERE heat_score IS NOT NULL ORDER BY heat_score DESC, _zip LIMIT 30
)"""

HOT_MARKET_HISTORY = f"""WITH {ZIP_SCORES}, {_TOP30}
SELECT * FROM zip_rows WHERE _zip IN (SELECT _zip FROM top30)"""


def _trend_season(series: str, name: str, min_points: int) -> str:
    """Fitted points and per-market coefficients of the trend and month-effect model."""
    return f"""{name}_t AS (
  SELECT *, count(*) OVER w AS n,
         (year(ds) - year(min(ds) OVER w)) * 12 + (month(ds) - month(min(ds) OVER w)) AS t
  FROM {series} WINDOW w AS (PARTITION BY _zip)
), {name}_ab AS (
  SELECT *, regr_intercept(y, t) OVER (PARTITION BY _zip) AS a, regr_slope(y, t) OVER (PARTITION BY _zip) AS b
  FROM {name}_t WHERE n >= {min_points}
), {name}_s AS (
  SELECT *, avg(y - a - b * t) OVER (PARTITION BY _zip, month(ds)) AS s FROM {name}_ab
), {name}_fit AS (
  SELECT *, a + b * t + s AS fit FROM {name}_s
), {name}_pts AS (
  SELECT *, stddev_samp(y - fit) OVER (PARTITION BY _zip) AS sd FROM {name}_fit
), {name}_model AS (
  SELECT _zip, any_value(a) AS a, any_value(b) AS b, any_value(sd) AS sd, max(ds) AS last, max(t) AS tlast
  FROM {name}_pts GROUP BY _zip
), {name}_effects AS (
  SELECT DISTINCT _zip, month(ds) AS m, s FROM {name}_pts
)"""


def _future(name: str, periods: int) -> str:
    return f"""{name}_future AS (
  SELECT f._zip, f.ds, f.h, f.a + f.b * (f.tlast + f.h) + coalesce(e.s, 0.0) AS yhat,
         1.645 * f.sd * sqrt(1.0 + f.h / 12.0) AS half
  FROM (SELECT m.*, h, CAST(m.last + to_months(CAST(h AS INTEGER)) AS DATE) AS ds
        FROM {name}_model m, range(1, {periods + 1}) r(h)) f
  LEFT JOIN {name}_effects e ON e._zip = f._zip AND e.m = month(f.ds)
)"""


_TOP_SERIES = f"""{ZIP_SCORES}, {_TOP30},
price_series AS (
  SELECT _zip, _period AS ds, avg(median_listing_price) AS y FROM zip_rows
  WHERE median_listing_price IS NOT NULL AND _zip IN (SELECT _zip FROM top30) GROUP BY _zip, _period
)"""

_FORECAST = f"""{_TOP_SERIES}, {_trend_season('price_series', 'ts', 12)}, {_future('ts', 12)},
forecast AS (
  SELECT _zip, ds, fit AS yhat, fit - 1.645 * sd AS yhat_lower, fit + 1.645 * sd AS yhat_upper, false AS is_forecast FROM ts_pts
  UNION ALL
  SELECT _zip, ds, yhat, yhat - half, yhat + half, true FROM ts_future
)"""

TREND_SEASON_PRICE_FORECAST = f"WITH {_FORECAST} SELECT * FROM forecast"


def _backtest(series_cte: str) -> str:
    return f"""{series_cte},
split AS (
  SELECT *, row_number() OVER (PARTITION BY _zip ORDER BY ds DESC) <= 6 AS is_test FROM (
    SELECT *, count(*) OVER (PARTITION BY _zip) AS n FROM price_series) WHERE n >= 36
), train AS (SELECT _zip, ds, y FROM split WHERE NOT is_test),
test AS (SELECT _zip, ds, y FROM split WHERE is_test),
{_trend_season('train', 'bt', 1)}, {_future('bt', 6)},
backtest AS (
  SELECT t._zip, t.ds, t.y AS actual, f.yhat, f.yhat - f.half AS yhat_lower, f.yhat + f.half AS yhat_upper,
         abs(t.y - f.yhat) / t.y AS abs_pct_error
  FROM test t JOIN bt_future f ON t._zip = f._zip AND t.ds = f.ds WHERE t.y >= 10000
)"""


TREND_SEASON_PRICE_BACKTEST = f"WITH {_backtest(_TOP_SERIES)} SELECT * FROM backtest"

_ALL_BACKTEST = _backtest(_PRICE_SERIES)

BACKTEST_ERROR_BY_MARKET = f"""WITH {_ALL_BACKTEST}
SELECT _zip, avg(abs_pct_error) AS mape, count(abs_pct_error) AS months_tested, 100.0 * avg(abs_pct_error) AS mape_pct
FROM backtest GROUP BY _zip ORDER BY mape_pct, _zip"""

BACKTEST_VERDICT = f"""WITH {_ALL_BACKTEST},
summary AS (SELECT _zip, 100.0 * avg(abs_pct_error) AS mape_pct FROM backtest GROUP BY _zip)
SELECT count(*) AS markets_tested, median(mape_pct) AS median_mape_pct,
       arg_max(_zip, (mape_pct, -row_n)) AS worst_zip, max(mape_pct) AS worst_mape_pct
FROM (SELECT *, row_number() OVER (ORDER BY _zip) AS row_n FROM summary)"""

SKIPPED_BACKTEST_MARKETS = f"""WITH {_backtest(_TOP_SERIES)},
counts AS (SELECT _zip, count(*) AS points FROM price_series GROUP BY _zip)
SELECT t._zip, CASE WHEN coalesce(c.points, 0) < 36 THEN 'short history' ELSE 'no plausible actual' END AS reason
FROM top30 t LEFT JOIN counts c ON c._zip = t._zip
WHERE t._zip NOT IN (SELECT _zip FROM backtest)"""

PROJECTED_PRICE_CHANGE = f"""WITH {_FORECAST},
per AS (
  SELECT _zip, arg_max(yhat, ds) FILTER (WHERE NOT is_forecast) AS current_price,
         arg_max(yhat, ds) FILTER (WHERE is_forecast) AS projected_price
  FROM forecast GROUP BY _zip
)
SELECT _zip, current_price, projected_price, projected_price - current_price AS change,
       CASE WHEN current_price <> 0 THEN (projected_price - current_price) / current_price END AS change_pct
FROM per WHERE current_price IS NOT NULL AND projected_price IS NOT NULL"""

LABELLED_FORECASTS = f"""WITH {_FORECAST}
SELECT f.*, CASE WHEN coalesce(s.zip_name, '') = '' THEN f._zip ELSE f._zip || '  ' || s.zip_name END AS label,
       CASE WHEN f.is_forecast THEN 'Forecast' ELSE 'Historical' END AS kind
FROM forecast f LEFT JOIN (SELECT * FROM zip_scores WHERE heat_score IS NOT NULL) s ON s._zip = f._zip"""

HOT_MARKETS_WITH_OUTLOOK = f"""WITH {_FORECAST},
per AS (
  SELECT _zip, arg_max(yhat, ds) FILTER (WHERE NOT is_forecast) AS current_price,
         arg_max(yhat, ds) FILTER (WHERE is_forecast) AS projected_price
  FROM forecast GROUP BY _zip
), change AS (
  SELECT _zip, current_price, projected_price,
         CASE WHEN current_price <> 0 THEN (projected_price - current_price) / current_price END AS change_pct
  FROM per WHERE current_price IS NOT NULL AND projected_price IS NOT NULL
), top AS (
  SELECT CAST(row_number() OVER (ORDER BY heat_score DESC, _zip) AS INTEGER) AS rank, _zip,
         _zip || '  ' || coalesce(zip_name, '') AS label, heat_score
  FROM zip_scores WHERE heat_score IS NOT NULL ORDER BY heat_score DESC, _zip LIMIT 25
)
SELECT t.rank, t._zip, t.label, t.heat_score, c.current_price, c.projected_price, c.change_pct
FROM top t LEFT JOIN change c ON c._zip = t._zip ORDER BY t.rank"""

HEADLINE_FIGURES = f"""WITH {_FORECAST},
states AS (
  SELECT state, avg(heat_score) AS m FROM (SELECT {STATE} AS state, heat_score FROM zip_scores WHERE heat_score IS NOT NULL)
  WHERE state IS NOT NULL GROUP BY state
)
SELECT (SELECT count(*) FROM zip_scores WHERE heat_score IS NOT NULL) AS scored_markets,
       (SELECT avg(heat_score) FROM zip_scores WHERE heat_score IS NOT NULL) AS mean_heat_score,
       (SELECT state FROM states ORDER BY m DESC, state LIMIT 1) AS hottest_state,
       (SELECT count(DISTINCT _zip) FROM forecast) AS markets_forecast,
       (SELECT max(ds) FROM forecast WHERE NOT is_forecast) AS last_fitted_month"""

PRICE_INDEX = """SELECT 'state' AS level, place, place AS place_id, year, quarter,
       make_date(year, 3 * quarter - 2, 1) AS period, hpi, CAST(NULL AS DOUBLE) AS yoy_pct FROM hpi_state
UNION ALL
SELECT 'metro', place, CAST(place_id AS VARCHAR), year, quarter, make_date(year, 3 * quarter - 2, 1), hpi,
       TRY_CAST(NULLIF(replace(replace(replace(yoy_pct_raw, ' ', ''), '(', ''), ')', ''), '') AS DOUBLE) FROM hpi_metro"""

TOP_METRO_PRICE_GROWTH = f"""WITH idx AS ({PRICE_INDEX}),
metro AS (SELECT * FROM idx WHERE level = 'metro' AND yoy_pct IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY yoy_pct DESC, place_id) AS INTEGER) AS rank, place, place_id, period, hpi, yoy_pct
FROM metro WHERE period = (SELECT max(period) FROM metro) ORDER BY yoy_pct DESC, place_id LIMIT 15"""

_MACRO = """macro AS (
  SELECT c.series_id, CAST(try_strptime(trim(split_part(f.line, ',', 1)), '%Y-%m-%d') AS DATE) AS date,
         TRY_CAST(NULLIF(trim(string_split(f.line, ',')[-1]), '.') AS DOUBLE) AS value,
         coalesce(c.label, c.series_id) AS label, c.freq, coalesce(c.units, '') AS units
  FROM macro_files f JOIN macro_catalog c ON f.file_name = c.series_id || '.csv'
  WHERE f.line_no <> 0
    AND regexp_full_match(trim(split_part(f.line, ',', 1)), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(trim(split_part(f.line, ',', 1)), '%Y-%m-%d') IS NOT NULL
)"""

LATEST_MACRO = f"""WITH {_MACRO},
obs AS (SELECT series_id, date, max(value) AS value FROM macro WHERE value IS NOT NULL GROUP BY ALL),
meta AS (SELECT series_id, any_value(label) AS label, any_value(freq) AS freq, any_value(units) AS units FROM macro GROUP BY ALL),
last AS (SELECT series_id, max(date) AS last FROM obs GROUP BY ALL),
per AS (
  SELECT o.series_id,
         arg_max(o.value, o.date) FILTER (WHERE o.date = l.last) AS value,
         arg_max(o.value, o.date) FILTER (WHERE o.date < l.last) AS prev,
         arg_max(o.value, o.date) FILTER (WHERE o.date <= CAST(l.last - INTERVAL 1 YEAR AS DATE)) AS ago,
         any_value(l.last) AS date
  FROM obs o JOIN last l USING (series_id) GROUP BY o.series_id
)
SELECT p.series_id, m.label, m.freq, m.units, p.date, p.value, p.value - p.prev AS change, p.value - p.ago AS change_1y
FROM per p JOIN meta m USING (series_id) ORDER BY p.series_id"""

SERIES_AND_INDEX_COVERAGE = f"""WITH {_MACRO}, idx AS ({PRICE_INDEX})
SELECT 'macro' AS source, series_id AS id, count(*) AS rows, count(value) AS non_null,
       min(date) FILTER (WHERE value IS NOT NULL) AS first_date, max(date) FILTER (WHERE value IS NOT NULL) AS last_date
FROM macro GROUP BY series_id
UNION ALL
SELECT 'price_index', level, count(*), count(hpi), min(period) FILTER (WHERE hpi IS NOT NULL),
       max(period) FILTER (WHERE hpi IS NOT NULL)
FROM idx GROUP BY level"""

_ACS_CODES = list(config.ACS_VARIABLES.items())

DEMOGRAPHICS_BY_ZIP = f"""WITH parsed AS (
  SELECT batch_id, CAST(response AS JSON) AS j FROM acs_responses
), recs AS (
  SELECT batch_id, CAST(j -> 0 AS VARCHAR[]) AS h, CAST(unnest(CAST(j AS JSON[])[2:]) AS VARCHAR[]) AS r FROM parsed
), kv AS (
  SELECT batch_id, map_from_entries(list_transform(range(1, len(h) + 1), lambda i: {{'k': h[i], 'v': r[i]}})) AS m
  FROM recs WHERE len(h) = len(r)
), vals AS (
  SELECT batch_id, m['{config.ACS_ZIP_FIELD}'] AS _zip,
         {', '.join(f"CASE WHEN TRY_CAST(m['{code}'] AS DOUBLE) >= -1000000 THEN TRY_CAST(m['{code}'] AS DOUBLE) END AS {name}" for code, name in _ACS_CODES)}
  FROM kv
), best AS (
  SELECT * FROM vals WHERE _zip IS NOT NULL QUALIFY row_number() OVER (PARTITION BY _zip ORDER BY batch_id DESC) = 1
)
SELECT _zip, {', '.join(name for _, name in _ACS_CODES)},
       CASE WHEN occupied_housing_units <> 0 THEN owner_occupied_units / occupied_housing_units END AS homeownership_rate
FROM best"""

_V = config.VALIDATORS


def _validator_rule() -> str:
    expr = "CASE WHEN true THEN {'c': true, 'r': 'no comparable validators'} END"
    for v in reversed(_V):
        expr = (
            f"CASE WHEN p.{v} IS NOT NULL AND m.{v} IS NOT NULL THEN "
            f"(CASE WHEN p.{v} <> m.{v} THEN {{'c': true, 'r': '{v} changed'}} ELSE {{'c': false, 'r': '{v} unchanged'}} END) "
            f"ELSE {expr} END"
        )
    return expr


SOURCE_CHANGES = f"""WITH d AS (
  SELECT p.name,
    CASE WHEN NOT p.probe_ok THEN
           CASE WHEN p.has_local_copy THEN {{'c': false, 'r': 'probe failed, keeping local copy'}}
                ELSE {{'c': CAST(NULL AS BOOLEAN), 'r': 'probe failed'}} END
         WHEN NOT p.has_local_copy THEN {{'c': true, 'r': 'no local copy'}}
         WHEN m.name IS NULL THEN {{'c': true, 'r': 'no recorded state'}}
         ELSE {_validator_rule()} END AS x
  FROM source_probes p LEFT JOIN fetch_manifest m ON m.name = p.name
)
SELECT name, x.c AS changed, x.r AS reason FROM d"""

LOAD_AGE = """SELECT name, fetched_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-11-01 00:00:00+00') - epoch_us(fetched_at)) / 86400000000.0) AS BIGINT) AS age_days,
       fetched_at = (SELECT max(fetched_at) FROM fetch_manifest) AS is_newest
FROM fetch_manifest"""

QUARANTINED_ROWS = f"""SELECT postal_code, zip_name, month_date_yyyymm, reason FROM (
  SELECT postal_code, zip_name, month_date_yyyymm,
         CASE WHEN k IS NULL THEN 'missing key' WHEN NOT regexp_full_match(k, '[0-9]{{5}}') THEN 'bad key'
              WHEN p IS NULL THEN 'bad month' END AS reason
  FROM (SELECT *, {ZIP_KEY} AS k, {_period('month_date_yyyymm')} AS p FROM zip_history)
) WHERE reason IS NOT NULL"""

def _grouped_heat(src: str, weights: dict[str, float], group: str) -> str:
    fs = list(weights)
    valid = " AND ".join(f"{f} IS NOT NULL" for f in fs)
    bounds = ", ".join(f"quantile_cont({f}, {config.CLIP_LO}) AS {f}_lo, quantile_cont({f}, {config.CLIP_HI}) AS {f}_hi" for f in fs)
    terms = " + ".join(
        f"({w!r}) * (CASE WHEN {f}_hi > {f}_lo THEN (least(greatest({f}, {f}_lo), {f}_hi) - {f}_lo) / ({f}_hi - {f}_lo) ELSE 0.0 END)"
        for f, w in weights.items()
    )
    return f"""g_bounds AS (SELECT {group}, {bounds} FROM {src} WHERE {valid} GROUP BY {group}),
g_raw AS (
  SELECT s.*, CASE WHEN {valid} THEN {terms} END AS _raw
  FROM {src} s LEFT JOIN g_bounds b USING ({group})
),
g_scored AS (
  SELECT r.* EXCLUDE (_raw), 100.0 * (_raw - mn) / (mx - mn + 1e-9) AS heat_score
  FROM g_raw r LEFT JOIN (SELECT {group}, min(_raw) AS mn, max(_raw) AS mx FROM g_raw GROUP BY {group}) USING ({group})
)"""


# The snapshot of every one of the twelve latest months, each scored on the
# panel as it stood then (run-time column left out).
BACKFILLED_SNAPSHOTS = f"""WITH {ZIP_PANEL},
ends AS (SELECT DISTINCT _period AS data_through FROM zip_rows ORDER BY data_through DESC LIMIT 12),
assigned AS (
  SELECT e.data_through, r.* FROM zip_rows r JOIN ends e
    ON r._period <= e.data_through AND r._period >= CAST(e.data_through - INTERVAL 2 MONTH AS DATE)
),
xs AS (
  SELECT data_through, _zip,
         arg_max(zip_name, strftime(_period, '%Y%m%d') || zip_name) FILTER (WHERE zip_name IS NOT NULL) AS zip_name,
         {', '.join(f'avg({m}) AS {m}' for m in config.ZIP_METRICS)}
  FROM assigned GROUP BY data_through, _zip HAVING count(DISTINCT _period) >= 2
),
{_grouped_heat("xs", _LIST_W, "data_through")}
SELECT data_through, _zip, zip_name, {', '.join(config.SNAPSHOT_FEATURES)}, heat_score FROM g_scored"""


def _snapshots(rows: str, key: str, name: str, months: int | None) -> str:
    """The cross-sections ``xs`` of the latest months that occur, each on the panel as it stood then."""
    limit = f"ORDER BY data_through DESC LIMIT {months}" if months else ""
    return f"""ends AS (SELECT DISTINCT _period AS data_through FROM {rows} {limit}),
xs AS (
  SELECT data_through, {key}, arg_max({name}, strftime(_period, '%Y%m%d') || {name}) FILTER (WHERE {name} IS NOT NULL) AS {name},
         {', '.join(f'avg({m}) AS {m}' for m in config.SNAPSHOT_FEATURES)}
  FROM {rows} JOIN ends ON _period <= data_through AND _period >= CAST(data_through - INTERVAL 2 MONTH AS DATE)
  GROUP BY data_through, {key} HAVING count(DISTINCT _period) >= 2
)"""


def _momentum(panel: str, rows: str, key: str, name: str) -> str:
    return f"""WITH {panel},
{_snapshots(rows, key, name, 2)},
{_heat("xs", "pooled", _LIST_W)}
SELECT {key}, q.{name}, p.heat_score AS heat_score_prev, q.heat_score AS heat_score_latest,
       q.heat_score - p.heat_score AS delta, p.data_through AS prev_through, q.data_through AS latest_through
FROM pooled q JOIN pooled p USING ({key}) WHERE q.data_through > p.data_through"""


# Score change between the two latest months, both scored as one population.
ZIP_SCORE_CHANGE = _momentum(ZIP_PANEL, "zip_rows", "_zip", "zip_name")
COUNTY_SCORE_CHANGE = _momentum(COUNTY_PANEL, "county_rows", "county_fips", "county_name")

# Scores of every month against the price growth of the following year.
SCORES_AGAINST_GROWTH = f"""WITH {ZIP_PANEL},
{_snapshots("zip_rows", "_zip", "zip_name", None)},
{_grouped_heat("xs", _LIST_W, "data_through")},
price AS (SELECT _zip, _period, avg(median_listing_price) AS price FROM zip_rows GROUP BY ALL HAVING avg(median_listing_price) >= 10000),
counted AS (
  SELECT s.data_through, s.heat_score, b.price / a.price - 1 AS growth
  FROM g_scored s JOIN price a ON a._zip = s._zip AND a._period = s.data_through
  JOIN price b ON b._zip = s._zip AND b._period = CAST(s.data_through + INTERVAL 12 MONTH AS DATE)
  WHERE s.heat_score IS NOT NULL
),
middle AS (SELECT data_through, median(heat_score) AS middle FROM counted GROUP BY data_through)
SELECT data_through, count(*) AS markets,
       CASE WHEN min(heat_score) < max(heat_score) AND min(growth) < max(growth) THEN corr(heat_score, growth) END AS correlation,
       avg(growth) FILTER (WHERE heat_score >= middle) AS hot_growth, avg(growth) FILTER (WHERE heat_score < middle) AS cool_growth
FROM counted JOIN middle USING (data_through) GROUP BY data_through"""

# Everything known about each ZIP.
ZIP_PROFILES = f"""WITH listing AS ({ZIP_HEAT_SCORES}), change AS ({ZIP_SCORE_CHANGE}), sales AS ({SALES_HEAT_SCORES}), people AS ({DEMOGRAPHICS_BY_ZIP}),
zips AS (SELECT _zip FROM listing UNION SELECT _zip FROM sales UNION SELECT _zip FROM people)
SELECT _zip, l.zip_name, l.heat_score, c.delta, s.heat_score, l.median_listing_price, s.median_sale_price,
       population, median_household_income, median_gross_rent, rent_burden_pct, homeownership_rate,
       CASE WHEN median_household_income <> 0 THEN l.median_listing_price / median_household_income END
FROM zips LEFT JOIN listing l USING (_zip) LEFT JOIN change c USING (_zip) LEFT JOIN sales s USING (_zip) LEFT JOIN people USING (_zip)"""

# Yearly price growth per state by three sources.
STATE_PRICE_SIGNALS = f"""WITH listing AS ({ZIP_HEAT_SCORES}), sales AS ({SALES_HEAT_SCORES}), idx AS ({PRICE_INDEX}),
markets AS (SELECT _zip, {STATE} AS state, median_listing_price_yy FROM listing),
growths AS (
  SELECT state, count(*) AS markets, median(median_listing_price_yy) AS listing_growth, median(median_sale_price_yoy) AS sales_growth
  FROM markets LEFT JOIN sales USING (_zip) WHERE state IS NOT NULL GROUP BY state
),
latest AS (SELECT max(period) AS latest FROM idx WHERE level = 'state'),
three AS (
  SELECT g.*, now.hpi / NULLIF(ago.hpi, 0) - 1 AS index_growth FROM growths g
  LEFT JOIN idx now ON now.level = 'state' AND now.place = upper(g.state) AND now.period = (SELECT latest FROM latest)
  LEFT JOIN idx ago ON ago.level = 'state' AND ago.place = upper(g.state) AND ago.period = (SELECT CAST(latest - INTERVAL 1 YEAR AS DATE) FROM latest)
)
SELECT state, markets, listing_growth, sales_growth, index_growth,
       CASE WHEN (listing_growth IS NOT NULL)::INT + (sales_growth IS NOT NULL)::INT + (index_growth IS NOT NULL)::INT >= 2
            THEN greatest(listing_growth, sales_growth, index_growth) - least(listing_growth, sales_growth, index_growth) END AS spread
FROM three"""

# Sales scores as they were known at the end of each publication month.
SALES_SCORES_AS_PUBLISHED = f"""WITH {SALES_PANEL},
months AS (SELECT DISTINCT CAST(date_trunc('month', last_updated) AS DATE) AS published_month FROM sales_panel),
seen AS (
  SELECT *, max(_period) OVER (PARTITION BY published_month) AS data_through
  FROM sales_panel JOIN months ON last_updated < published_month + INTERVAL 1 MONTH
),
current AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM seen WHERE _period >= CAST(data_through - INTERVAL 2 MONTH AS DATE)
    QUALIFY last_updated = max(last_updated) OVER (PARTITION BY published_month, _zip, _period, period_duration)
  )
),
xs AS (
  SELECT published_month, _zip, data_through, {', '.join(f'avg({m}) AS {m}' for m in config.SALES_METRICS)}, count(DISTINCT _period) AS data_periods
  FROM current GROUP BY published_month, _zip, data_through
),
{_grouped_heat("xs", _SALE_W, "published_month")}
SELECT published_month, _zip, data_through, {', '.join(config.SALES_METRICS)}, data_periods, heat_score FROM g_scored"""


def _required(source: str, names: list[str]) -> str:
    return f"WHEN source = '{source}' THEN coalesce(list_has_all(header, {names!r}), false)"


# The manifest after one run's downloads.
MANIFEST_AFTER_RUN = f"""WITH last AS (
  SELECT * FROM landed_files WHERE finished_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY finished_at DESC, landing_id DESC) = 1
),
passed AS (
  SELECT name, finished_at FROM last WHERE CASE {_required("zip_history", config.ZIP_REQUIRED)} {_required("zip_current", config.ZIP_CURRENT_REQUIRED)}
    {_required("county_history", config.COUNTY_REQUIRED)} {_required("sales_tracker", config.SALES_REQUIRED)} ELSE true END
)
SELECT name, etag, last_modified, content_length, fetched_at FROM fetch_manifest WHERE name NOT IN (SELECT name FROM passed)
UNION ALL
SELECT p.name, s.etag, s.last_modified, s.content_length, p.finished_at FROM passed p LEFT JOIN source_probes s ON s.name = p.name AND s.probe_ok"""

# Query name -> reference SQL of its exact result.
ORACLES: dict[str, str] = {
    "read_zip_panel": READ_ZIP_PANEL,
    "read_county_panel": READ_COUNTY_PANEL,
    "read_sales_panel": READ_SALES_PANEL,
    "mine_county_scores": COUNTY_HEAT_SCORES,
    "mine_sales_scores": SALES_HEAT_SCORES,
    "top_markets": TOP_ZIP_MARKETS,
    "top_counties": TOP_COUNTY_MARKETS,
    "state_heat": HEAT_BY_STATE,
    "filter_by_state": MARKETS_IN_CA_TX,
    "search_markets": MARKETS_MATCHING_RIDGE,
    "top_markets_by_state": TOP_MARKETS_PER_STATE,
    "compare_providers": PROVIDER_PAIRS,
    "provider_agreement": PROVIDER_CORRELATION,
    "provider_disagreements": LARGEST_PROVIDER_GAPS,
    "panel_profile": ZIP_PANEL_PROFILE,
    "zip_directory": DISTINCT_ZIPS,
    "state_directory": DISTINCT_STATES,
    "county_directory": DISTINCT_COUNTIES,
    "market_series_slice": PRICE_POINTS,
    "county_trend": COUNTY_PRICE_POINTS,
    "seasonal_profile": PRICE_POINTS_BY_MONTH,
    "yoy_change": PRICE_YEAR_OVER_YEAR,
    "holdout_split": PRICE_HOLDOUT,
    "history_of_top": HOT_MARKET_HISTORY,
    "trend_season_forecast": TREND_SEASON_PRICE_FORECAST,
    "trend_season_backtest": TREND_SEASON_PRICE_BACKTEST,
    "skipped_markets": SKIPPED_BACKTEST_MARKETS,
    "mape_summary": BACKTEST_ERROR_BY_MARKET,
    "backtest_overview": BACKTEST_VERDICT,
    "projected_change": PROJECTED_PRICE_CHANGE,
    "label_forecasts": LABELLED_FORECASTS,
    "hot_markets_outlook": HOT_MARKETS_WITH_OUTLOOK,
    "market_overview": HEADLINE_FIGURES,
    "load_price_index": PRICE_INDEX,
    "metro_movers": TOP_METRO_PRICE_GROWTH,
    "latest_macro_values": LATEST_MACRO,
    "series_coverage": SERIES_AND_INDEX_COVERAGE,
    "load_demographics": DEMOGRAPHICS_BY_ZIP,
    "detect_source_changes": SOURCE_CHANGES,
    "source_freshness": LOAD_AGE,
    "quarantine_panel_rows": QUARANTINED_ROWS,
    "county_momentum": COUNTY_SCORE_CHANGE,
    "heat_score_backtest": SCORES_AGAINST_GROWTH,
    "market_profile": ZIP_PROFILES,
    "price_signals_by_state": STATE_PRICE_SIGNALS,
    "sales_score_vintages": SALES_SCORES_AS_PUBLISHED,
    "update_fetch_manifest_run": MANIFEST_AFTER_RUN,
}


def oracle_queries() -> dict[str, str]:
    return dict(ORACLES)
