"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is one query over the raw tables registered as views under their own names
(``price_bars``, ``symbols``, ...). Tests run both engines on the same files and compare
the results. The SQL is written independently of the Spark plans: it builds full grids with
``generate_series`` and fills them with frame-based window functions.
"""

from __future__ import annotations

FX = "('CAD=', 'CNY=', 'EUR=', 'GBP=', 'INR=', 'JPY=', 'KRW=', 'MYR=')"


def parsed(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( 00:00:00)?') "
        f"THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END)"
    )


def canon(c: str) -> str:
    return f"(CASE WHEN {c} IN {FX} THEN substr({c}, 1, length({c}) - 1) ELSE {c} END)"


def isnan(c: str) -> str:
    """NaN test by text: DuckDB may fold ``isnan`` to false from Parquet column statistics."""
    return f"(CAST({c} AS VARCHAR) IN ('nan', '-nan'))"


def nn(c: str) -> str:
    return f"(CASE WHEN {isnan(c)} THEN NULL ELSE {c} END)"


FIRST_ORDER = ", ".join(
    ["landed_at", "extract_id"]
    + [f"({c} IS NULL OR {isnan(c)}), {c} DESC" for c in ("close_px", "open_px", "high_px", "low_px")]
)

BUSINESS_BARS_CTE = f"""
bb AS (
  SELECT item_id, bar_date, open, high, low, close FROM (
    SELECT {canon('ric')} AS item_id, {parsed('zdate')} AS bar_date,
           {nn('open_px')} AS open, {nn('high_px')} AS high, {nn('low_px')} AS low, {nn('close_px')} AS close,
           row_number() OVER (PARTITION BY {canon('ric')}, {parsed('zdate')} ORDER BY {FIRST_ORDER}) AS rn
    FROM price_bars WHERE ric IS NOT NULL) t
  WHERE bar_date IS NOT NULL AND rn = 1),
bspan AS (SELECT item_id, min(bar_date) AS f, max(bar_date) AS l FROM bb GROUP BY item_id),
bdays AS (SELECT item_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS ds FROM bspan),
bgrid AS (
  SELECT d.item_id, d.ds, b.open, b.high, b.low, b.close, b.bar_date IS NOT NULL AS observed,
         row_number() OVER (PARTITION BY d.item_id ORDER BY d.ds) AS i
  FROM bdays d LEFT JOIN bb b ON d.item_id = b.item_id AND d.ds = b.bar_date
  WHERE isodow(d.ds) < 6)"""


def _interp_cols(c: str, reach: int) -> tuple[str, str]:
    wins = (
        f"last_value(CASE WHEN {c} IS NOT NULL THEN i END IGNORE NULLS) OVER wp AS {c}_pi, "
        f"last_value({c} IGNORE NULLS) OVER wp AS {c}_pv, "
        f"first_value(CASE WHEN {c} IS NOT NULL THEN i END IGNORE NULLS) OVER wn AS {c}_ni, "
        f"first_value({c} IGNORE NULLS) OVER wn AS {c}_nv"
    )
    value = (
        f"CASE WHEN {c} IS NOT NULL THEN {c} "
        f"WHEN {c}_pi IS NOT NULL AND {c}_ni IS NOT NULL AND (i - {c}_pi <= {reach} OR {c}_ni - i <= {reach}) "
        f"THEN {c}_pv + ({c}_nv - {c}_pv) * (i - {c}_pi) / ({c}_ni - {c}_pi) "
        f"WHEN {c}_pi IS NOT NULL AND {c}_ni IS NULL AND i - {c}_pi <= {reach} THEN {c}_pv "
        f"WHEN {c}_pi IS NULL AND {c}_ni IS NOT NULL AND {c}_ni - i <= {reach} THEN {c}_nv END"
    )
    return wins, value


def _clip(v: str) -> str:
    return f"(CASE WHEN ({v}) < 0 THEN 0.0 ELSE ({v}) END)"


_WINDOWS = """WINDOW wp AS (PARTITION BY item_id ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       wn AS (PARTITION BY item_id ORDER BY ds ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""


def _filled_business_cte(reach: int = 20) -> str:
    parts = {c: _interp_cols(c, reach) for c in ("close", "open", "high", "low")}
    wins = ",\n         ".join(w for w, _ in parts.values())
    close = _clip(parts["close"][1])
    others = ",\n         ".join(
        f"coalesce({_clip(parts[c][1])}, {close}) AS {c}_f" for c in ("open", "high", "low")
    )
    return f"""{BUSINESS_BARS_CTE},
bw AS (SELECT item_id, ds, i, observed, close, open, high, low,
         {wins}
  FROM bgrid {_WINDOWS}),
bfill AS (
  SELECT item_id, ds, i, observed, close AS close_raw,
         {parts['close'][1]} AS close_interp,
         {close} AS close_f,
         {others}
  FROM bw)"""


FILLED_BUSINESS_CTE = _filled_business_cte()

DAILY_CTE = f"""
db AS (
  SELECT item_id, bar_date, target FROM (
    SELECT ric AS item_id, {parsed('zdate')} AS bar_date, {nn('close_px')} AS target,
           row_number() OVER (PARTITION BY ric, {parsed('zdate')} ORDER BY {FIRST_ORDER}) AS rn
    FROM price_bars
    WHERE ric IS NOT NULL AND ric NOT IN (SELECT ric FROM symbols WHERE on_deny_list)) t
  WHERE rn = 1 AND bar_date BETWEEN DATE '2011-01-17' AND DATE '2026-12-31'),
dspan AS (SELECT item_id, min(bar_date) AS f, max(bar_date) AS l FROM db GROUP BY item_id),
ddays AS (SELECT item_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS ds FROM dspan),
dgrid AS (
  SELECT d.item_id, d.ds, b.target AS kept, b.bar_date IS NOT NULL AS observed
  FROM ddays d LEFT JOIN db b ON d.item_id = b.item_id AND d.ds = b.bar_date),
panel AS (
  SELECT item_id, ds AS timestamp, kept, observed,
         coalesce(last_value(kept IGNORE NULLS) OVER wp, first_value(kept IGNORE NULLS) OVER wn) AS target,
         row_number() OVER (PARTITION BY item_id ORDER BY ds DESC) AS r,
         row_number() OVER (PARTITION BY item_id ORDER BY ds) AS t
  FROM dgrid {_WINDOWS}),
folds AS (
  SELECT k AS fold, 'train' AS role, item_id, timestamp, target, false AS is_horizon, r, t
  FROM panel, range(1, 6) g(k) WHERE r > k * 30
  UNION ALL
  SELECT k, 'test', item_id, timestamp, target, r <= k * 30, r, t
  FROM panel, range(1, 6) g(k) WHERE r > (k - 1) * 30)"""


# ---- bars ------------------------------------------------------------------------------------

NORMALIZE_FX_SYMBOLS = f"SELECT DISTINCT ric, {canon('ric')} AS symbol FROM price_bars WHERE ric IS NOT NULL"

KEEP_ALLOWED_SYMBOLS = f"""
SELECT {canon('ric')} AS symbol, zdate, open_px, high_px, low_px, close_px, extract_id, landed_at
FROM price_bars
WHERE ric IS NOT NULL AND {canon('ric')} IN (SELECT ric FROM symbols WHERE on_allow_list)"""

DROP_DENIED_SYMBOLS = """
SELECT ric, zdate, close_px, extract_id, landed_at FROM price_bars
WHERE ric IS NULL OR ric NOT IN (SELECT ric FROM symbols WHERE on_deny_list)"""

PARSE_BAR_DATES = f"""
SELECT zdate, {parsed('zdate')} AS bar_date, count(*) AS rows
FROM price_bars WHERE zdate IS NOT NULL GROUP BY zdate"""

PROJECT_CLOSE_SERIES = f"""
SELECT item_id, timestamp, target FROM (
  SELECT ric AS item_id, {parsed('zdate')} AS timestamp,
         CAST(CASE WHEN CAST(CAST(close_px AS FLOAT) AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST(close_px AS FLOAT) END AS DOUBLE) AS target
  FROM price_bars) t
WHERE timestamp BETWEEN DATE '2011-01-17' AND DATE '2026-12-31'"""

SELECT_ITEM_FAMILY = """
SELECT r.ric AS request, s.ric AS item_id FROM symbols r JOIN symbols s
  ON upper(r.ric) LIKE 'PO-%' AND s.family = 'PO-RBDX'
UNION ALL
SELECT ric, ric FROM symbols WHERE NOT upper(ric) LIKE 'PO-%'"""

PANEL_KEY_CHECK = f"""
WITH d AS (SELECT ric, {parsed('zdate')} AS bar_date FROM price_bars),
c AS (SELECT ric, bar_date, count(*) AS n FROM d GROUP BY ric, bar_date)
SELECT ric, sum(n) AS rows,
       coalesce(sum(n) FILTER (WHERE bar_date IS NULL), 0) AS bad_dates,
       coalesce(sum(n) FILTER (WHERE bar_date IS NOT NULL), 0) - count(*) FILTER (WHERE bar_date IS NOT NULL) AS repeated_keys,
       coalesce(max(n) FILTER (WHERE bar_date IS NOT NULL), 0) AS max_copies
FROM c GROUP BY ric"""

DEDUPE_FIRST_BARS = f"""
SELECT ric, bar_date, open_px, high_px, low_px, close_px, extract_id, landed_at FROM (
  SELECT *, {parsed('zdate')} AS bar_date,
         row_number() OVER (PARTITION BY ric, {parsed('zdate')} ORDER BY {FIRST_ORDER}) AS rn
  FROM price_bars WHERE ric IS NOT NULL) t
WHERE bar_date IS NOT NULL AND rn = 1"""

SORT_PREVIEW = f"""
WITH d AS (SELECT {parsed('zdate')} AS bar_date, ric, close_px, extract_id, landed_at FROM price_bars),
o AS (SELECT *, row_number() OVER (ORDER BY bar_date, ric NULLS LAST, landed_at, extract_id, close_px NULLS LAST) AS a,
             row_number() OVER (ORDER BY bar_date DESC, ric DESC NULLS FIRST, landed_at DESC, extract_id DESC, close_px DESC NULLS FIRST) AS z
      FROM d WHERE bar_date IS NOT NULL)
SELECT 'head' AS "end", CAST(a AS INTEGER) AS position, bar_date, ric, close_px, extract_id, landed_at FROM o WHERE a <= 5
UNION ALL
SELECT 'tail', CAST(z AS INTEGER), bar_date, ric, close_px, extract_id, landed_at FROM o WHERE z <= 5"""

RUN_CALENDAR = """
SELECT extract_id, CAST(l AS DATE) AS run_date, CAST(l AS DATE) - 1 AS previous_day,
       CAST(CAST(l AS DATE) - INTERVAL 1 MONTH AS DATE) AS month_ago,
       strftime(CAST(l AS DATE), '%Y/%m/%d') AS date_path,
       CAST(floor(epoch(l)) AS BIGINT) AS run_id
FROM (SELECT extract_id, CAST(started_at AT TIME ZONE 'UTC' AS TIMESTAMP) + INTERVAL 9 HOUR AS l FROM extract_runs) t"""

FIND_DUPLICATE_BARS = f"""
WITH d AS (SELECT ric, {parsed('zdate')} AS bar_date, open_px, high_px, low_px, close_px FROM price_bars WHERE ric IS NOT NULL)
SELECT ric, bar_date, count(*) AS copies, count(*) - 1 AS extra_rows,
       count(DISTINCT struct_pack(o := open_px, h := high_px, l := low_px, c := close_px)) AS distinct_values,
       count(DISTINCT struct_pack(o := open_px, h := high_px, l := low_px, c := close_px)) > 1 AS revised
FROM d WHERE bar_date IS NOT NULL GROUP BY ric, bar_date HAVING count(*) >= 2"""

SYMBOLS_WITH_MISSING_PRICES = """
SELECT ric, count(*) AS rows_missing FROM price_bars
WHERE ric IS NOT NULL AND (open_px IS NULL OR (CAST(open_px AS VARCHAR) IN ('nan', '-nan')) OR high_px IS NULL OR (CAST(high_px AS VARCHAR) IN ('nan', '-nan')) OR low_px IS NULL OR (CAST(low_px AS VARCHAR) IN ('nan', '-nan')))
GROUP BY ric"""

PROFILE_PRICE_BARS = """
WITH c AS (SELECT count(*) AS n, count(ric) AS c1, count(zdate) AS c2, count(open_px) AS c3, count(high_px) AS c4,
                  count(low_px) AS c5, count(close_px) AS c6, count(volume) AS c7, count(extract_id) AS c8, count(landed_at) AS c9
           FROM price_bars)
SELECT * FROM (
  SELECT 1 AS position, 'ric' AS column_name, 'string' AS data_type, c1 AS non_null, n AS row_count FROM c UNION ALL
  SELECT 2, 'zdate', 'string', c2, n FROM c UNION ALL
  SELECT 3, 'open_px', 'double', c3, n FROM c UNION ALL
  SELECT 4, 'high_px', 'double', c4, n FROM c UNION ALL
  SELECT 5, 'low_px', 'double', c5, n FROM c UNION ALL
  SELECT 6, 'close_px', 'double', c6, n FROM c UNION ALL
  SELECT 7, 'volume', 'bigint', c7, n FROM c UNION ALL
  SELECT 8, 'extract_id', 'bigint', c8, n FROM c UNION ALL
  SELECT 9, 'landed_at', 'timestamp', c9, n FROM c)"""

BAR_QUALITY_BY_SYMBOL = f"""
WITH d AS (SELECT *, {parsed('zdate')} AS bd FROM price_bars)
SELECT ric, count(*) AS rows, count(*) FILTER (WHERE bd IS NULL) AS bad_dates, min(bd) AS first_date, max(bd) AS last_date,
       count(*) FILTER (WHERE isodow(bd) >= 6) AS weekend_rows,
       count(*) FILTER (WHERE close_px IS NULL OR (CAST(close_px AS VARCHAR) IN ('nan', '-nan'))) AS missing_close,
       count(*) FILTER (WHERE close_px <= 0) AS nonpositive_close,
       count(DISTINCT extract_id) AS extracts
FROM d GROUP BY ric"""

SYMBOL_COVERAGE = f"""
WITH b AS (SELECT {canon('ric')} AS symbol, count(*) AS n FROM price_bars WHERE ric IS NOT NULL GROUP BY 1)
SELECT coalesce(b.symbol, s.ric) AS symbol, coalesce(b.n, 0) AS bar_rows, s.ric IS NOT NULL AS listed,
       s.on_allow_list, s.on_deny_list
FROM b FULL OUTER JOIN symbols s ON b.symbol = s.ric"""

# ---- business grid ---------------------------------------------------------------------------

BUSINESS_DAY_GRID = f"WITH {BUSINESS_BARS_CTE} SELECT item_id, ds, close, observed FROM bgrid"

INTERPOLATE_LINEAR = f"WITH {FILLED_BUSINESS_CTE} SELECT item_id, ds, close_interp AS close FROM bfill"

FILL_BUSINESS_BARS = f"""WITH {FILLED_BUSINESS_CTE}
SELECT item_id, ds, open_f AS open, high_f AS high, low_f AS low, close_f AS close FROM bfill"""

GAP_REPORT = f"""WITH {FILLED_BUSINESS_CTE},
nb AS (SELECT item_id, count(*) AS bars FROM bb GROUP BY item_id),
ng AS (SELECT item_id, count(*) AS grid_rows, count(*) FILTER (WHERE close_raw IS NULL) AS missing_close,
              count(*) FILTER (WHERE close_interp IS NULL) AS still_missing FROM bfill GROUP BY item_id)
SELECT nb.item_id, nb.bars, coalesce(grid_rows, 0) AS grid_rows, coalesce(grid_rows, 0) - nb.bars AS net_added,
       coalesce(missing_close, 0) AS missing_close, coalesce(still_missing, 0) AS still_missing
FROM nb LEFT JOIN ng USING (item_id)"""

HOLDOUT_SPLIT = f"""WITH {BUSINESS_BARS_CTE}
SELECT item_id, ds, CASE WHEN ds < DATE '2026-11-30' THEN 'train' ELSE 'test' END AS role FROM bgrid"""

CALENDAR_FOLDS = f"""WITH {BUSINESS_BARS_CTE}
SELECT CAST(k AS INTEGER) AS fold, 'train' AS role, item_id, ds FROM bgrid, range(1, 6) g(k)
WHERE ds < DATE '2026-12-01' - CAST(30 * k AS INTEGER)
UNION ALL
SELECT CAST(k AS INTEGER), 'test', item_id, ds FROM bgrid, range(1, 6) g(k)
WHERE ds >= DATE '2026-12-01' - CAST(30 * k AS INTEGER) AND ds < DATE '2026-12-01' - CAST(30 * (k - 1) AS INTEGER)"""

# ---- daily panel -----------------------------------------------------------------------------

DAILY_GRID = f"WITH {DAILY_CTE} SELECT item_id, ds AS timestamp, kept AS target, observed FROM dgrid"

DAILY_PANEL = f"WITH {DAILY_CTE} SELECT item_id, timestamp, target FROM panel"

MINMAX_FIT = f"""WITH {DAILY_CTE}
SELECT item_id, 'target' AS "column", min(target) AS data_min, max(target) AS data_max FROM panel GROUP BY item_id"""

_SCALED = f"""{DAILY_CTE},
ext AS (SELECT item_id, min(target) AS lo, max(target) AS hi FROM panel GROUP BY item_id),
scaled AS (SELECT p.item_id, p.timestamp, p.target,
                  (p.target - e.lo) / CASE WHEN e.hi - e.lo = 0 THEN 1.0 ELSE e.hi - e.lo END AS scaled,
                  e.lo, CASE WHEN e.hi - e.lo = 0 THEN 1.0 ELSE e.hi - e.lo END AS rng
           FROM panel p JOIN ext e USING (item_id))"""

MINMAX_SCALE = f"WITH {_SCALED} SELECT item_id, timestamp, scaled FROM scaled"

MINMAX_INVERSE = f"WITH {_SCALED} SELECT item_id, timestamp, scaled, scaled * rng + lo AS restored FROM scaled"

STEP_FOLDS = f"""WITH {DAILY_CTE}
SELECT CAST(fold AS INTEGER) AS fold, role, item_id, timestamp, target, is_horizon FROM folds"""

SERIES_EXTENT = f"""WITH {DAILY_CTE}
SELECT CAST(fold AS INTEGER) AS fold, role, item_id, min(timestamp) AS first_date, max(timestamp) AS last_date,
       count(*) AS rows, count(*) FILTER (WHERE is_horizon) AS horizon_rows
FROM folds GROUP BY fold, role, item_id"""

TAIL_PER_ITEM = f"""WITH {DAILY_CTE}
SELECT item_id, timestamp, target, CAST(r AS INTEGER) AS position FROM panel WHERE r <= 30"""

FOLD_ROW_COUNTS = f"""WITH {DAILY_CTE}
SELECT 'stage' AS dataset, CAST(NULL AS INTEGER) AS fold, ric AS item_id, count(*) AS rows FROM price_bars GROUP BY ric
UNION ALL
SELECT role, CAST(fold AS INTEGER), item_id, count(*) FROM folds GROUP BY role, fold, item_id"""

INFERENCE_HISTORY = f"""WITH {FILLED_BUSINESS_CTE}, {DAILY_CTE.strip()}
SELECT 'business' AS recipe, item_id, ds, close_f AS value FROM bfill WHERE ds < DATE '2026-12-01'
UNION ALL
SELECT 'daily', item_id, timestamp, target FROM panel"""

# ---- forecasts on step folds -----------------------------------------------------------------

_TRAIN = f"""{DAILY_CTE},
lagged AS (SELECT item_id, timestamp, target - lag(target) OVER (PARTITION BY item_id ORDER BY timestamp) AS d FROM panel),
tr AS (SELECT f.*, f.r - f.fold * 30 AS q, l.d FROM folds f JOIN lagged l USING (item_id, timestamp) WHERE f.role = 'train'),
o AS (SELECT fold, item_id, count(*) AS n, max(timestamp) AS last_ts,
             sum(target * CASE WHEN q = count_t THEN pow(0.5, q - 1) ELSE 0.5 * pow(0.5, q - 1) END) AS level,
             coalesce(regr_slope(target, t), 0) AS slope,
             sqrt(avg(d * d)) AS sigma
      FROM (SELECT *, count(*) OVER (PARTITION BY fold, item_id) AS count_t FROM tr) x
      GROUP BY fold, item_id),
lastv AS (SELECT fold, item_id, target AS last_v FROM tr WHERE q = 1),
steps AS (SELECT o.*, lastv.last_v, CAST(s AS INTEGER) AS step, o.last_ts + CAST(s AS INTEGER) AS ts
          FROM o JOIN lastv USING (fold, item_id), range(1, 31) g(s)),
act AS (SELECT fold, item_id, timestamp, target FROM folds WHERE role = 'test' AND is_horizon),
pairs AS (SELECT a.fold, a.item_id, a.timestamp, a.target, s.last_v AS mean
          FROM act a LEFT JOIN steps s ON a.fold = s.fold AND a.item_id = s.item_id AND a.timestamp = s.ts),
per_item AS (SELECT fold, item_id,
                    -avg(abs(target - mean) / abs(target)) FILTER (WHERE target IS NOT NULL AND target <> 0 AND mean IS NOT NULL) AS score,
                    count(*) FILTER (WHERE target IS NOT NULL AND target <> 0 AND mean IS NOT NULL) AS scored,
                    count(*) FILTER (WHERE NOT (target IS NOT NULL AND target <> 0 AND mean IS NOT NULL)) AS excluded
             FROM pairs GROUP BY fold, item_id)"""

FORECAST_NAIVE = f"""WITH {_TRAIN}
SELECT CAST(fold AS INTEGER) AS fold, item_id, step, ts AS timestamp, last_v AS mean FROM steps"""

FORECAST_SEASONAL_NAIVE = f"""WITH {_TRAIN},
sv AS (SELECT fold, item_id, q, target FROM tr WHERE q <= 7)
SELECT CAST(s.fold AS INTEGER) AS fold, s.item_id, s.step, s.ts AS timestamp,
       CASE WHEN s.n < 7 THEN s.last_v ELSE sv.target END AS mean
FROM steps s LEFT JOIN sv ON s.fold = sv.fold AND s.item_id = sv.item_id
  AND sv.q = 7 * (floor((s.step - 1) / 7) + 1) - s.step + 1"""

FORECAST_SES = f"""WITH {_TRAIN}
SELECT CAST(fold AS INTEGER) AS fold, item_id, step, ts AS timestamp, level AS mean FROM steps"""

FORECAST_THETA = f"""WITH {_TRAIN}
SELECT CAST(fold AS INTEGER) AS fold, item_id, step, ts AS timestamp,
       level + slope / 2 * (step - 1 + (1 - pow(0.5, n)) / 0.5) AS mean FROM steps"""

FORECAST_QUANTILE_BANDS = f"""WITH {_TRAIN}
SELECT CAST(fold AS INTEGER) AS fold, item_id, step, ts AS timestamp, last_v AS mean,
       last_v - 1.2815515655446004 * sigma * sqrt(step) AS q10,
       last_v - 0.8416212335729143 * sigma * sqrt(step) AS q20,
       last_v - 0.5244005127080407 * sigma * sqrt(step) AS q30,
       last_v - 0.2533471031357997 * sigma * sqrt(step) AS q40,
       last_v + 0.0 * sigma * sqrt(step) AS q50,
       last_v + 0.2533471031357997 * sigma * sqrt(step) AS q60,
       last_v + 0.5244005127080407 * sigma * sqrt(step) AS q70,
       last_v + 0.8416212335729143 * sigma * sqrt(step) AS q80,
       last_v + 1.2815515655446004 * sigma * sqrt(step) AS q90
FROM steps"""

JOIN_ACTUALS_FORECASTS = f"""WITH {_TRAIN}
SELECT CAST(fold AS INTEGER) AS fold, item_id, timestamp, target, mean FROM pairs"""

NAIVE_BACKTEST_MAPE_BY_ITEM = f"""WITH {_TRAIN}
SELECT CAST(fold AS INTEGER) AS fold, item_id, score, scored, excluded FROM per_item"""

SCORE_MAPE = f"""WITH {_TRAIN}
SELECT CAST(fold AS INTEGER) AS fold, avg(score) AS score, count(*) FILTER (WHERE scored > 0) AS items,
       sum(excluded) AS excluded
FROM per_item GROUP BY fold"""

NAIVE_FORECAST_NEXT_30 = f"""WITH {DAILY_CTE},
o AS (SELECT item_id, timestamp AS last_ts, target AS last_v FROM panel WHERE r = 1)
SELECT item_id, CAST(s AS INTEGER) AS step, last_ts + CAST(s AS INTEGER) AS timestamp, last_v AS mean
FROM o, range(1, 31) g(s)"""

FAMILY_BACKTEST_VIEW = f"""WITH {_TRAIN}
SELECT CAST(fold AS INTEGER) AS fold, item_id AS item, timestamp, target, mean FROM pairs
WHERE item_id IN (SELECT ric FROM symbols WHERE family = 'PO-RBDX')"""

NAIVE_LEADERBOARD = f"""WITH {DAILY_CTE},
tr AS (SELECT *, r - fold * 30 AS q, count(*) OVER (PARTITION BY fold, item_id) AS n FROM folds WHERE role = 'train'),
test_pairs AS (
  SELECT f.fold, f.item_id, f.target, f.r - f.fold * 30 AS back, l.last_v, sv.season
  FROM folds f
  JOIN (SELECT fold, item_id, any_value(n) AS n, max(CASE WHEN q = 1 THEN target END) AS last_v,
               list(target ORDER BY q DESC) FILTER (WHERE q <= 7) AS season
        FROM tr GROUP BY fold, item_id) l USING (fold, item_id)
  LEFT JOIN (SELECT fold, item_id, list(target ORDER BY q DESC) AS season FROM tr WHERE q <= 7 GROUP BY fold, item_id) sv
    USING (fold, item_id)
  WHERE f.role = 'test' AND f.is_horizon),
val_fit AS (SELECT fold, item_id, q - 30 AS q, target, n - 30 AS n FROM tr WHERE n > 30 AND q > 30),
val_pairs AS (
  SELECT t.fold, t.item_id, t.target, 31 - t.q AS step, v.last_v, v.season, v.n
  FROM tr t JOIN (SELECT fold, item_id, any_value(n) AS n, max(CASE WHEN q = 1 THEN target END) AS last_v,
                         list(target ORDER BY q DESC) FILTER (WHERE q <= 7) AS season
                  FROM val_fit GROUP BY fold, item_id) v USING (fold, item_id)
  WHERE t.n > 30 AND t.q <= 30),
tp AS (SELECT fold, item_id, target, 1 - back AS step, last_v, season, NULL::BIGINT AS n FROM test_pairs),
tp2 AS (SELECT tp.fold, tp.item_id, tp.target, tp.step, tp.last_v, tp.season, l.n FROM tp
        JOIN (SELECT fold, item_id, count(*) AS n FROM tr GROUP BY fold, item_id) l USING (fold, item_id)),
scored AS (
  SELECT 'test' AS part, fold, item_id, target, step, last_v AS naive,
         CASE WHEN n < 7 THEN last_v ELSE season[CAST(7 - (7 * (floor((step - 1) / 7) + 1) - step) AS BIGINT)] END AS snaive
  FROM tp2
  UNION ALL
  SELECT 'val', fold, item_id, target, step, last_v,
         CASE WHEN n < 7 THEN last_v ELSE season[CAST(7 - (7 * (floor((step - 1) / 7) + 1) - step) AS BIGINT)] END
  FROM val_pairs),
long AS (SELECT part, fold, item_id, target, 'Naive' AS model, naive AS mean FROM scored
         UNION ALL SELECT part, fold, item_id, target, 'SeasonalNaive', snaive FROM scored),
per_item AS (SELECT part, fold, model, item_id,
                    -avg(abs(target - mean) / abs(target)) FILTER (WHERE target IS NOT NULL AND target <> 0 AND mean IS NOT NULL) AS score
             FROM long GROUP BY part, fold, model, item_id),
per_fold AS (SELECT part, fold, model, avg(score) AS score FROM per_item GROUP BY part, fold, model)
SELECT CAST(coalesce(v.fold, t.fold) AS INTEGER) AS fold, coalesce(v.model, t.model) AS model,
       v.score AS score_val, t.score AS score_test
FROM (SELECT * FROM per_fold WHERE part = 'val') v
FULL OUTER JOIN (SELECT * FROM per_fold WHERE part = 'test') t ON v.fold = t.fold AND v.model = t.model"""

# ---- preparation recipes ---------------------------------------------------------------------

_ALLOWED_BUSINESS = FILLED_BUSINESS_CTE.replace(
    "WHERE bar_date IS NOT NULL AND rn = 1)",
    "WHERE bar_date IS NOT NULL AND rn = 1 AND bar_date >= DATE '2014-07-02'"
    " AND item_id IN (SELECT ric FROM symbols WHERE on_allow_list))",
)


def _scaled(c: str, lo: str, hi: str) -> str:
    return f"({c} - {lo}) / CASE WHEN {hi} - {lo} = 0 THEN 1.0 ELSE {hi} - {lo} END"


PREPARE_BUSINESS_FOLDS = f"""WITH {_ALLOWED_BUSINESS},
ext AS (SELECT item_id, min(open_f) AS o0, max(open_f) AS o1, min(high_f) AS h0, max(high_f) AS h1,
               min(low_f) AS l0, max(low_f) AS l1, min(close_f) AS c0, max(close_f) AS c1 FROM bfill GROUP BY item_id),
sc AS (SELECT b.item_id, b.ds, {_scaled('open_f', 'o0', 'o1')} AS open, {_scaled('high_f', 'h0', 'h1')} AS high,
              {_scaled('low_f', 'l0', 'l1')} AS low, {_scaled('close_f', 'c0', 'c1')} AS y
       FROM bfill b JOIN ext USING (item_id))
SELECT CAST(k AS INTEGER) AS fold, 'train' AS role, item_id, ds, open, high, low, y FROM sc, range(1, 6) g(k)
WHERE ds < DATE '2026-12-01' - CAST(30 * k AS INTEGER)
UNION ALL
SELECT CAST(k AS INTEGER), 'test', item_id, ds, open, high, low, y FROM sc, range(1, 6) g(k)
WHERE ds >= DATE '2026-12-01' - CAST(30 * k AS INTEGER) AND ds < DATE '2026-12-01' - CAST(30 * (k - 1) AS INTEGER)"""

PREPARE_DAILY_FOLDS = f"""WITH {DAILY_CTE},
ext AS (SELECT item_id, min(target) AS lo, max(target) AS hi FROM panel GROUP BY item_id)
SELECT CAST(fold AS INTEGER) AS fold, role, item_id, timestamp, {_scaled('target', 'lo', 'hi')} AS target, is_horizon
FROM folds JOIN ext USING (item_id)"""

# Each fold part is filled from its own rows only; each fold is scaled with its training extremes.
LEAK_FREE_DAILY_FOLDS = f"""WITH {DAILY_CTE},
parts AS (
  SELECT k AS fold, 'train' AS role, item_id, timestamp, kept, false AS is_horizon
  FROM panel, range(1, 6) g(k) WHERE r > k * 30
  UNION ALL
  SELECT k, 'test', item_id, timestamp, kept, r <= k * 30
  FROM panel, range(1, 6) g(k) WHERE r > (k - 1) * 30),
filled AS (
  SELECT *, coalesce(
      last_value(kept IGNORE NULLS) OVER (PARTITION BY fold, role, item_id ORDER BY timestamp
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(kept IGNORE NULLS) OVER (PARTITION BY fold, role, item_id ORDER BY timestamp
                                           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS target
  FROM parts),
ext AS (SELECT fold, item_id, min(target) AS lo, max(target) AS hi FROM filled WHERE role = 'train'
        GROUP BY fold, item_id)
SELECT CAST(fold AS INTEGER) AS fold, role, item_id, timestamp, {_scaled('target', 'lo', 'hi')} AS target, is_horizon
FROM filled LEFT JOIN ext USING (fold, item_id)"""

# ---- leaderboards, selection and registry ----------------------------------------------------

_RANKED = """
lb AS (SELECT DISTINCT * FROM leaderboard_rows),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY train_run_id, fold ORDER BY
      (score_val IS NULL OR (CAST(score_val AS VARCHAR) IN ('nan', '-nan'))), score_val DESC,
      (score_test IS NULL OR (CAST(score_test AS VARCHAR) IN ('nan', '-nan'))), score_test DESC, model) AS INTEGER) AS rank
  FROM lb)"""

RANK_LEADERBOARD = f"WITH {_RANKED} SELECT train_run_id, fold, model, score_val, score_test, rank FROM ranked"

TOP_MODEL_PER_FOLD = f"""WITH {_RANKED}
SELECT train_run_id, fold, model, score_val, score_test FROM ranked WHERE rank = 1"""

GATE_ANY_MODEL = f"""WITH {_RANKED}
SELECT train_run_id,
       max(CASE WHEN rank = 1 THEN model END) AS leader,
       max(CASE WHEN rank = 1 THEN score_val END) AS leader_score_val,
       bool_or(coalesce(NOT (CAST(score_val AS VARCHAR) IN ('nan', '-nan')) AND score_val > -0.13, false)) AS passed,
       CASE WHEN bool_or(coalesce(NOT (CAST(score_val AS VARCHAR) IN ('nan', '-nan')) AND score_val > -0.13, false))
            THEN 'PendingManualApproval' ELSE 'Rejected' END AS status
FROM ranked WHERE fold = 1 GROUP BY train_run_id"""


def _text(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {isnan(c)} THEN 'NaN' ELSE CAST({c} AS VARCHAR) END"


DESCRIBE_LEADER = f"""WITH {_RANKED}
SELECT train_run_id, model AS leader,
       'model,' || model || ',score_test,' || {_text('score_test')} || ',score_val,' || {_text('score_val')} AS description,
       split_part('model,' || model || ',score_test,' || {_text('score_test')} || ',score_val,' || {_text('score_val')}, ',', 2) AS model_read
FROM ranked WHERE fold = 1 AND rank = 1"""


def _decisions(threshold: str, board: str = "lb") -> str:
    return f"""
passing AS (SELECT * FROM ranked WHERE NOT (CAST(score_val AS VARCHAR) IN ('nan', '-nan')) AND score_val > {threshold}),
report AS (SELECT train_run_id, model, count(DISTINCT fold) AS folds_passed, avg(score_val) AS mean_score,
                  stddev_pop(score_val) AS std_score, min(fold * 1000000 + rank) AS first_met
           FROM passing GROUP BY train_run_id, model),
champ AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY train_run_id
              ORDER BY folds_passed DESC, round(std_score, 12), first_met) AS pick FROM report) x WHERE pick = 1),
runs AS (SELECT train_run_id, max(model_group) AS model_group, count(DISTINCT fold) AS n_folds
         FROM {board} GROUP BY train_run_id),
decisions AS (
  SELECT r.train_run_id, r.model_group, r.n_folds, c.model AS champion, c.folds_passed, c.mean_score, c.std_score,
         CASE WHEN c.folds_passed = r.n_folds THEN 'PendingManualApproval' ELSE 'Rejected' END AS status
  FROM runs r LEFT JOIN champ c USING (train_run_id))"""


VALIDATE_AND_REGISTER = f"""WITH {_RANKED}, {_decisions('-100')}
SELECT train_run_id, model_group, n_folds, champion, folds_passed, mean_score, std_score, status FROM decisions"""

CURRENT_DECISION_PER_GROUP = f"""WITH
latest AS (SELECT model_group, train_run_id FROM (
             SELECT model_group, train_run_id,
                    row_number() OVER (PARTITION BY model_group ORDER BY max(written_at) DESC, train_run_id DESC) AS rn
             FROM leaderboard_rows GROUP BY model_group, train_run_id) t WHERE rn = 1),
lb0 AS (SELECT DISTINCT l.* FROM leaderboard_rows l JOIN latest USING (model_group, train_run_id)),
lb AS (SELECT * FROM lb0),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY train_run_id, fold ORDER BY
      (score_val IS NULL OR (CAST(score_val AS VARCHAR) IN ('nan', '-nan'))), score_val DESC,
      (score_test IS NULL OR (CAST(score_test AS VARCHAR) IN ('nan', '-nan'))), score_test DESC, model) AS INTEGER) AS rank
  FROM lb), {_decisions('-100')}
SELECT l.model_group, l.train_run_id, d.champion, d.folds_passed, d.n_folds, d.status
FROM latest l JOIN decisions d USING (train_run_id)"""

LATEST_APPROVED_MODEL = """
WITH cur AS (SELECT model_group, version, arg_max(status, recorded_at) AS status FROM model_registry GROUP BY ALL),
best AS (SELECT model_group, max(version) AS version FROM cur WHERE status = 'Approved' GROUP BY model_group),
row_ AS (SELECT r.*, row_number() OVER (PARTITION BY r.model_group, r.version ORDER BY r.recorded_at DESC) AS rn
         FROM model_registry r JOIN best USING (model_group, version))
SELECT model_group, version, model_uri, algorithm, tags['champion_model'] AS champion_model, recorded_at AS approved_at
FROM row_ WHERE rn = 1"""

ARTIFACT_LINEAGE = """
WITH r AS (SELECT *, regexp_extract(model_uri, '^[^:/]*://(.*)$', 1) AS rest FROM model_registry)
SELECT model_group, version, recorded_at,
       CASE WHEN strpos(rest, '/') > 0 THEN split_part(rest, '/', 1) ELSE rest END AS bucket,
       CASE WHEN strpos(rest, '/') > 0 THEN substr(rest, strpos(rest, '/') + 1) END AS object_key,
       tags['champion_model'] AS champion_model, replace(tags['champion_model'], '/', ' trial') AS champion_path_name,
       tags['train_data'] AS train_data, tags['test_data'] AS test_data
FROM r"""

# ---- weather ---------------------------------------------------------------------------------

_FLAT = """
usable AS (SELECT * FROM weather_responses
           WHERE http_status = 200 AND body IS NOT NULL AND body <> '' AND json_valid(body)
             AND json_type(body, '$.data.weather') = 'ARRAY'),
days AS (SELECT response_id, place, fetched_at, body, unnest(json_extract(body, '$.data.weather[*]')) AS d FROM usable),
flat AS (
  SELECT response_id, place, fetched_at,
         TRY_CAST(json_extract_string(d, '$.date') AS DATE) AS obs_date,
         json_extract_string(body, '$.data.nearest_area[0].region[0].value') AS location,
         TRY_CAST(json_extract_string(body, '$.data.nearest_area[0].latitude') AS DOUBLE) AS latitude,
         TRY_CAST(json_extract_string(body, '$.data.nearest_area[0].longitude') AS DOUBLE) AS longitude,
         TRY_CAST(json_extract_string(d, '$.maxtempC') AS DOUBLE) AS max_temp_c,
         TRY_CAST(json_extract_string(d, '$.mintempC') AS DOUBLE) AS min_temp_c,
         TRY_CAST(json_extract_string(d, '$.avgtempC') AS DOUBLE) AS avg_temp_c,
         TRY_CAST(json_extract_string(d, '$.sunHour') AS DOUBLE) AS sun_hour,
         TRY_CAST(json_extract_string(d, '$.hourly[0].precipMM') AS DOUBLE) AS precip_mm,
         TRY_CAST(json_extract_string(d, '$.hourly[0].humidity') AS DOUBLE) AS humidity,
         json_extract_string(d, '$.hourly[0].lang_ko[0].value') AS summary,
         json_extract_string(d, '$.hourly[0].weatherIconUrl[0].value') AS icon_url,
         json_extract_string(d, '$.astronomy[0].sunrise') AS sunrise,
         json_extract_string(d, '$.astronomy[0].sunset') AS sunset
  FROM days)"""

_HISTORY_COLS = (
    "place, obs_date, location, latitude, longitude, max_temp_c, min_temp_c, avg_temp_c, sun_hour, "
    "precip_mm, humidity, summary, icon_url, sunrise, sunset"
)

FLATTEN_WEATHER = f"WITH {_FLAT} SELECT response_id, place, fetched_at, {_HISTORY_COLS.replace('place, ', '')} FROM flat"

WEATHER_BAD_RESPONSES = """
SELECT response_id, place, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN body IS NULL OR body = '' THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'malformed'
            ELSE 'api_error' END AS reason
FROM weather_responses
WHERE NOT (http_status = 200 AND body IS NOT NULL AND body <> '' AND json_valid(body)
           AND coalesce(json_type(body, '$.data.weather') = 'ARRAY', false))"""

WEATHER_RESUME_POINTS = """
SELECT place, max(obs_date) AS last_date, CAST(max(obs_date) + 1 AS DATE) AS next_date FROM weather_history GROUP BY place"""

WEATHER_BACKFILL_WINDOWS = """
WITH r AS (SELECT place, CAST(max(obs_date) + 1 AS DATE) AS nd FROM weather_history GROUP BY place),
m AS (SELECT place, nd, CAST(unnest(generate_series(date_trunc('month', nd), DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS ms
      FROM r WHERE nd <= DATE '2026-12-31')
SELECT place, CAST(row_number() OVER (PARTITION BY place ORDER BY ms) AS INTEGER) AS window_no,
       greatest(ms, nd) AS window_start, least(CAST(last_day(ms) AS DATE), DATE '2026-12-31') AS window_end
FROM m"""

WEATHER_REPEATED_DATES = """
WITH d AS (SELECT place, obs_date, count(*) AS n,
                  count(DISTINCT struct_pack(a := location, b := latitude, c := longitude, d := max_temp_c, e := min_temp_c,
                        f := avg_temp_c, g := sun_hour, h := precip_mm, i := humidity, j := summary, k := icon_url,
                        l := sunrise, m := sunset)) AS v
           FROM weather_history GROUP BY place, obs_date)
SELECT place, sum(n) AS rows, count(*) AS distinct_dates, sum(n) - count(*) AS repeated,
       count(*) FILTER (WHERE v > 1) AS conflicting
FROM d GROUP BY place"""

REFRESH_WEATHER_HISTORY = f"""WITH {_FLAT},
r AS (SELECT place, CAST(max(obs_date) + 1 AS DATE) AS nd FROM weather_history GROUP BY place),
c AS (SELECT f.*, row_number() OVER (PARTITION BY f.place, f.obs_date ORDER BY fetched_at, response_id) AS rn
      FROM flat f JOIN r USING (place) WHERE f.obs_date >= r.nd)
SELECT {_HISTORY_COLS} FROM c WHERE rn = 1"""

INGEST_WEATHER_INCREMENTAL = f"""WITH {_FLAT},
c AS (SELECT f.*, row_number() OVER (PARTITION BY f.place, f.obs_date ORDER BY fetched_at, response_id) AS rn
      FROM flat f WHERE f.obs_date IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM weather_history h WHERE h.place = f.place AND h.obs_date = f.obs_date))
SELECT {_HISTORY_COLS} FROM weather_history
UNION ALL
SELECT {_HISTORY_COLS} FROM c WHERE rn = 1"""

# Merging the logged days changes nothing in the table.
COMPACT_WEATHER_HISTORY = INGEST_WEATHER_INCREMENTAL

# ---- staging ---------------------------------------------------------------------------------

STAGE_PRICE_EXTRACTS = """
SELECT b.ric, b.zdate, b.open_px, b.high_px, b.low_px, b.close_px, b.volume, b.extract_id, r.object_key,
       DATE '2027-01-01' AS run_date, CAST(epoch(TIMESTAMP '2027-01-01 00:30:00') AS BIGINT) AS run_id
FROM price_bars b JOIN extract_runs r USING (extract_id)"""

STREAM_STAGE_PRICE_EXTRACTS = """
SELECT b.ric, b.zdate, b.open_px, b.high_px, b.low_px, b.close_px, b.volume, b.extract_id, b.landed_at, r.object_key
FROM price_bars b JOIN extract_runs r USING (extract_id)"""

EXTRACT_FILE_AUDIT = """
WITH f AS (SELECT extract_id, count(*) AS n, count(ric) AS with_symbol FROM price_bars GROUP BY extract_id)
SELECT r.extract_id, r.object_key, r.status, coalesce(f.n, 0) AS rows_found, r.declared_rows,
       r.declared_rows - coalesce(f.n, 0) AS shortfall,
       CASE WHEN NOT suffix(r.object_key, '.csv') THEN 'ignored_extension'
            WHEN coalesce(f.n, 0) = 0 THEN 'empty'
            WHEN f.with_symbol = 0 THEN 'no_symbol'
            ELSE 'loaded' END AS outcome
FROM extract_runs r LEFT JOIN f USING (extract_id)"""

FORECAST_BAND_COVERAGE = f"""WITH {_TRAIN},
band_pairs AS (SELECT a.fold, a.target, s.last_v AS mean, s.sigma, s.step
          FROM act a JOIN steps s ON a.fold = s.fold AND a.item_id = s.item_id AND a.timestamp = s.ts
          WHERE a.target IS NOT NULL AND s.sigma IS NOT NULL AND s.last_v IS NOT NULL),
z AS (SELECT * FROM (VALUES (10, -1.2815515655446004), (20, -0.8416212335729143), (30, -0.5244005127080407),
                            (40, -0.2533471031357997), (50, 0.0), (60, 0.2533471031357997), (70, 0.5244005127080407),
                            (80, 0.8416212335729143), (90, 1.2815515655446004)) v(level, z))
SELECT CAST(fold AS INTEGER) AS fold, level,
       avg(CASE WHEN target <= mean + z * sigma * sqrt(step) THEN 1.0 ELSE 0.0 END) AS share_below,
       avg(CASE WHEN target >= mean - 1.2815515655446004 * sigma * sqrt(step)
                 AND target <= mean + 1.2815515655446004 * sigma * sqrt(step) THEN 1.0 ELSE 0.0 END) AS share_inside_10_90,
       count(*) AS rows
FROM band_pairs, z GROUP BY fold, level"""

BUSINESS_GRID_HOLIDAYS = f"""
WITH grid AS ({BUSINESS_DAY_GRID})
SELECT g.item_id, g.ds, g.close, g.observed
FROM grid g LEFT JOIN symbols s ON s.ric = g.item_id
WHERE NOT EXISTS (SELECT 1 FROM exchange_holidays h WHERE h.exchange = s.exchange AND h.holiday_date = g.ds)
"""

_WEATHER_MEASURES = ("max_temp_c", "min_temp_c", "avg_temp_c", "sun_hour", "precip_mm", "humidity")

PRICE_WEATHER_PANEL = f"""
WITH panel AS ({DAILY_PANEL}),
per_place AS (
    SELECT obs_date, place,
           {", ".join(f"avg(DISTINCT {c}) FILTER (CAST({c} AS VARCHAR) <> 'nan') AS {c}" for c in _WEATHER_MEASURES)}
    FROM weather_history GROUP BY ALL
),
per_day AS (
    SELECT obs_date, count(*) AS places, {", ".join(f"avg({c}) AS {c}" for c in _WEATHER_MEASURES)}
    FROM per_place GROUP BY ALL
)
SELECT p.item_id, p."timestamp", p.target, coalesce(places, 0) AS places, {", ".join(_WEATHER_MEASURES)}
FROM panel p LEFT JOIN per_day d ON d.obs_date = p."timestamp"
"""
