"""Reference SQL (DuckDB dialect) for the weekly-series and feature jobs."""

from ordercast.jobs.cleaning_sql import DISTINCT_LINES_CTE, PARSE_MONTH_YEAR_SQL, PARSED_MONTH_YEAR_EXPR, QUALIFYING_CTES

WEEK = "date_trunc('week', created_at)::DATE"

WEEKLY_LINE_COUNT_SQL = f"""
SELECT category_name, {WEEK} AS week, COUNT(qty_ordered) AS lines
FROM order_lines WHERE category_name IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2"""

WEEKLY_QUANTITY_SQL = f"""
SELECT category_name, {WEEK} AS week, COALESCE(SUM(qty_ordered), 0)::BIGINT AS units
FROM order_lines WHERE category_name IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2"""

DENSIFY_CALENDAR_SQL = f"""WITH wl AS ({WEEKLY_LINE_COUNT_SQL}),
cal AS (SELECT unnest(generate_series(MIN(week), MAX(week), INTERVAL 7 DAY))::DATE AS week FROM wl),
cats AS (SELECT DISTINCT category_name FROM wl)
SELECT c.category_name, cal.week, COALESCE(wl.lines, 0) AS lines, wl.lines IS NOT NULL AS observed
FROM cats c CROSS JOIN cal LEFT JOIN wl ON wl.category_name = c.category_name AND wl.week = cal.week"""

_QUALIFYING_SKU_LINES = f"""{DISTINCT_LINES_CTE},
ql AS (SELECT * FROM lines WHERE status IN ('complete', 'received') AND qty_ordered IS NOT NULL
       AND qty_ordered < 100 AND sku IS NOT NULL AND created_at IS NOT NULL)"""

SKU_WEEKLY_DEMAND_SQL = f"""WITH {_QUALIFYING_SKU_LINES}
SELECT sku, {WEEK} AS week, COUNT(*) AS lines, SUM(qty_ordered)::BIGINT AS units FROM ql GROUP BY 1, 2"""

CLEAN_CATEGORY_WEEKLY_DEMAND_SQL = f"""WITH {_QUALIFYING_SKU_LINES}
SELECT p.category_name, {WEEK} AS week, COUNT(*) AS lines, SUM(qty_ordered)::BIGINT AS units
FROM ql JOIN product_catalog p ON p.sku = ql.sku GROUP BY 1, 2"""

BRAND_CATEGORY_WEEKLY_DEMAND_SQL = f"""WITH {_QUALIFYING_SKU_LINES}
SELECT p.brand, p.category_name, {WEEK} AS week, COUNT(*) AS lines, SUM(qty_ordered)::BIGINT AS units
FROM ql JOIN product_catalog p ON p.sku = ql.sku GROUP BY 1, 2, 3"""

HOLDOUT_SPLIT_SQL = f"""WITH wq AS ({WEEKLY_QUANTITY_SQL})
SELECT category_name, week, units,
       CASE WHEN row_number() OVER (PARTITION BY category_name ORDER BY week DESC) <= 6 THEN 'test' ELSE 'train' END AS split
FROM wq"""

INDEX_SERIES_SQL = f"""WITH wq AS ({WEEKLY_QUANTITY_SQL})
SELECT category_name, week, (row_number() OVER (PARTITION BY category_name ORDER BY week) - 1)::INT AS idx FROM wq"""

SMOOTH_INTERLEAVED_SQL = f"""WITH wq AS ({WEEKLY_QUANTITY_SQL})
SELECT category_name, week, units,
       AVG(units) OVER (ORDER BY week, category_name ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS smooth FROM wq"""

SMOOTH_PER_SERIES_SQL = f"""WITH wq AS ({WEEKLY_QUANTITY_SQL})
SELECT category_name, week, units,
       AVG(units) OVER (PARTITION BY category_name ORDER BY week ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS smooth
FROM wq"""

TRIM_UPPER_QUANTILE_SQL = f"""WITH wq AS ({WEEKLY_QUANTITY_SQL}),
c AS (SELECT quantile_cont(units, 0.85) AS cut FROM wq)
SELECT category_name, week, units, cut FROM wq, c WHERE units < cut"""

MINMAX_GLOBAL_SQL = f"""WITH wq AS ({WEEKLY_QUANTITY_SQL}),
l AS (SELECT *, CASE WHEN units > -1 THEN ln(1 + units) END AS y FROM wq),
b AS (SELECT MIN(y) AS lo, MAX(y) AS hi FROM l)
SELECT category_name, week, y,
       CASE WHEN y IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (y - lo) / (hi - lo) END AS y_scaled
FROM l, b"""

CLIP_OUTLIERS_SQL = f"""WITH wl AS ({WEEKLY_LINE_COUNT_SQL}),
l AS (SELECT *, ln(1 + lines) AS y FROM wl),
f AS (SELECT category_name, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3 FROM l GROUP BY 1)
SELECT category_name, week, y, LEAST(GREATEST(y, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) AS y_clip
FROM l JOIN f USING (category_name)"""

# The count path: dense, logged, clipped and split line counts of the top three categories.
PREPARED_COUNT_CTES = f"""{QUALIFYING_CTES},
counts AS (SELECT category_name AS category, {WEEK} AS week, COUNT(*) AS line_count
           FROM clean WHERE created_at IS NOT NULL GROUP BY 1, 2),
spine AS (SELECT DISTINCT week FROM counts),
cats AS (SELECT DISTINCT category FROM counts),
dense AS (SELECT c.category, s.week, COALESCE(n.line_count, 0) AS line_count
          FROM cats c CROSS JOIN spine s LEFT JOIN counts n ON n.category = c.category AND n.week = s.week),
logged AS (SELECT *, ln(1 + line_count) AS y_log FROM dense),
fences AS (SELECT category, quantile_cont(y_log, 0.25) AS q1, quantile_cont(y_log, 0.75) AS q3 FROM logged GROUP BY 1),
prepared AS (
  SELECT category, week, line_count, y_log,
         LEAST(GREATEST(y_log, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) AS y_clip,
         CASE WHEN row_number() OVER (PARTITION BY category ORDER BY week DESC) <= 6 THEN 'test' ELSE 'train' END AS split
  FROM logged JOIN fences USING (category))"""

PREPARE_COUNT_SERIES_SQL = f"WITH {PREPARED_COUNT_CTES} SELECT * FROM prepared"

SERIES_IQR_FENCES_SQL = f"""WITH {PREPARED_COUNT_CTES},
f AS (SELECT category, quantile_cont(y_log, 0.25) AS q1, quantile_cont(y_log, 0.75) AS q3 FROM prepared GROUP BY 1),
g AS (SELECT category, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM f)
SELECT g.*, (SELECT COUNT(*) FROM prepared p WHERE p.category = g.category AND (p.y_log < g.lower OR p.y_log > g.upper)) AS clipped
FROM g"""

PANEL_SHAPE_SQL = f"""WITH {PREPARED_COUNT_CTES}
SELECT COUNT(DISTINCT category) AS series, COUNT(DISTINCT week) AS weeks, COUNT(*) AS points,
       COUNT(*) FILTER (WHERE split = 'train') AS train_points, COUNT(*) FILTER (WHERE split = 'test') AS test_points
FROM prepared"""

SPLIT_BOUNDARY_SQL = f"""WITH {PREPARED_COUNT_CTES}
SELECT category, MAX(week) FILTER (WHERE split = 'train') AS last_train_week,
       MIN(week) FILTER (WHERE split = 'test') AS first_test_week,
       COUNT(*) FILTER (WHERE split = 'train') AS train_rows, COUNT(*) FILTER (WHERE split = 'test') AS test_rows
FROM prepared GROUP BY category"""

FUTURE_WEEKS_SQL = f"""WITH b AS ({SPLIT_BOUNDARY_SQL})
SELECT category, step::INT AS step, (last_train_week + to_days((7 * step)::INT))::DATE AS week
FROM b, range(1, 7) t(step) WHERE last_train_week IS NOT NULL"""

TRAINING_WINDOW_SQL = f"""WITH {PREPARED_COUNT_CTES}
SELECT category, week, line_count, y_clip, split FROM prepared
QUALIFY split = 'test' OR row_number() OVER (PARTITION BY category, split ORDER BY week DESC) <= 120"""

MINMAX_PER_SERIES_SQL = f"""WITH {PREPARED_COUNT_CTES},
p AS (SELECT category, MIN(y_clip) AS lo, MAX(y_clip) AS hi FROM prepared WHERE split = 'train' GROUP BY 1)
SELECT category, week, split, (y_clip - lo) / CASE WHEN hi - lo = 0 THEN 1 ELSE hi - lo END AS y_scaled, lo,
       CASE WHEN hi - lo = 0 THEN 1.0 ELSE hi - lo END AS range
FROM prepared LEFT JOIN p USING (category)"""

ROBUST_CTES = f"""{PREPARED_COUNT_CTES},
rp AS (SELECT category, quantile_cont(y_clip, 0.5) AS center,
              quantile_cont(y_clip, 0.75) - quantile_cont(y_clip, 0.25) AS iqr
       FROM prepared WHERE split = 'train' GROUP BY 1),
robust AS (SELECT category, week, split, (y_clip - center) / CASE WHEN iqr = 0 THEN 1 ELSE iqr END AS y_scaled, center,
                  CASE WHEN iqr = 0 THEN 1.0 ELSE iqr END AS scale
           FROM prepared LEFT JOIN rp USING (category))"""

ROBUST_PER_SERIES_SQL = f"WITH {ROBUST_CTES} SELECT * FROM robust"

LAG_WINDOWS_SQL = f"""WITH {ROBUST_CTES},
t AS (SELECT category, week, y_scaled,
             list(y_scaled) OVER (PARTITION BY category ORDER BY week ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS inputs
      FROM robust WHERE split = 'train')
SELECT category, week, inputs, y_scaled AS target FROM t WHERE len(inputs) = 12"""

SEED_WINDOW_SQL = f"""WITH {ROBUST_CTES},
t AS (SELECT * FROM robust WHERE split = 'train'
      QUALIFY row_number() OVER (PARTITION BY category ORDER BY week DESC) <= 12)
SELECT category, list(y_scaled ORDER BY week) AS seed, MAX(week) AS last_train_week
FROM t GROUP BY category HAVING COUNT(*) = 12"""

PANEL_LAG_WINDOWS_SQL = f"""WITH {ROBUST_CTES},
v AS (SELECT week, list(y_scaled ORDER BY category) AS vector, list(category ORDER BY category) AS categories
      FROM robust WHERE split = 'train' GROUP BY week),
t AS (SELECT week, vector, categories,
             list(vector) OVER (ORDER BY week ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS inputs FROM v)
SELECT week, inputs, vector AS target, categories FROM t WHERE len(inputs) = 12"""

# Straight-line trend of y_clip on the date (in days), fitted on train rows.
TREND_CTES = f"""{PREPARED_COUNT_CTES},
x AS (SELECT *, (week - DATE '1970-01-01')::DOUBLE AS xd FROM prepared),
fit AS (SELECT category, COUNT(*) AS train_rows, AVG(xd) AS mx, AVG(y_clip) AS my,
               CASE WHEN var_pop(xd) > 0 THEN covar_pop(xd, y_clip) / var_pop(xd) ELSE 0 END AS slope
        FROM x WHERE split = 'train' GROUP BY 1),
trend AS (SELECT category, week, train_rows, my + slope * (xd - mx) AS yhat_log, exp(my + slope * (xd - mx)) - 1 AS yhat,
                 exp(y_clip) - 1 AS actual
          FROM x JOIN fit USING (category) WHERE split = 'test')"""

METRICS = """AVG(abs(a - f)) AS mae, sqrt(AVG((a - f) * (a - f))) AS rmse,
       100 * AVG(CASE WHEN a <> 0 THEN abs(a - f) / abs(a) END) AS mape,
       100 * AVG(CASE WHEN abs(a) + abs(f) <> 0 THEN 2 * abs(a - f) / (abs(a) + abs(f)) END) AS smape"""

LINEAR_TREND_FORECAST_SQL = f"WITH {TREND_CTES} SELECT category, week, yhat_log, yhat, actual FROM trend"

TREND_BACKTEST_TOP_CATEGORIES_SQL = f"""WITH {TREND_CTES},
af AS (SELECT category, train_rows, actual AS a, yhat AS f FROM trend)
SELECT category, MAX(train_rows) AS train_rows, {METRICS} FROM af GROUP BY category"""

LAST_VALUE_CTES = f"""{PREPARED_COUNT_CTES},
lastv AS (SELECT category, arg_max(y_clip, week) AS last_train FROM prepared WHERE split = 'train' GROUP BY 1),
naive AS (SELECT category, week, exp(last_train) - 1 AS yhat, exp(y_clip) - 1 AS actual
          FROM prepared JOIN lastv USING (category) WHERE split = 'test')"""

LAST_VALUE_BACKTEST_SQL = f"""WITH {LAST_VALUE_CTES},
af AS (SELECT category, actual AS a, yhat AS f FROM naive)
SELECT category, COUNT(*) AS test_rows, {METRICS} FROM af GROUP BY category"""

COMPARISON_SERIES_SQL = f"""WITH {TREND_CTES},
lastv AS (SELECT category, arg_max(y_clip, week) AS last_train FROM prepared WHERE split = 'train' GROUP BY 1)
SELECT category, week, split AS trace, exp(y_clip) - 1 AS value FROM prepared
UNION ALL SELECT category, week, 'trend', yhat FROM trend
UNION ALL SELECT p.category, p.week, 'last_value', exp(l.last_train) - 1
          FROM prepared p JOIN lastv l USING (category) WHERE p.split = 'test'"""

# The quantity path up to the smoothed value.
SMOOTHED_QUANTITY_CTES = f"""{QUALIFYING_CTES},
dated AS (SELECT *, {PARSED_MONTH_YEAR_EXPR} AS d FROM clean),
wq AS (SELECT category_name AS category, date_trunc('week', d)::DATE AS week, SUM(qty_ordered)::DOUBLE AS quantity
       FROM dated WHERE d IS NOT NULL GROUP BY 1, 2),
cut AS (SELECT quantile_cont(quantity, 0.85) AS c FROM wq),
kept AS (SELECT wq.*, CASE WHEN quantity > -1 THEN ln(1 + quantity) END AS y_log FROM wq, cut WHERE quantity < c),
b AS (SELECT MIN(y_log) AS lo, MAX(y_log) AS hi FROM kept),
scaled AS (SELECT kept.*, CASE WHEN hi = lo THEN 0.0 ELSE (y_log - lo) / (hi - lo) END AS y_scaled FROM kept, b),
smoothed AS (SELECT *, AVG(y_scaled) OVER (ORDER BY week, category ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS y_smooth
             FROM scaled),
scores AS (SELECT category, SUM(y_smooth) AS score FROM smoothed GROUP BY 1)"""

TOP_SERIES_SQL = f"""WITH {SMOOTHED_QUANTITY_CTES}
SELECT (row_number() OVER (ORDER BY score DESC, category))::INT AS rank, category, score FROM scores QUALIFY rank <= 3"""

PREPARE_QUANTITY_SERIES_SQL = f"""WITH {SMOOTHED_QUANTITY_CTES},
top AS (SELECT category FROM scores ORDER BY score DESC, category LIMIT 3)
SELECT category, week, quantity, y_log, y_scaled, y_smooth,
       CASE WHEN row_number() OVER (PARTITION BY category ORDER BY week DESC) <= 6 THEN 'test' ELSE 'train' END AS split
FROM smoothed WHERE category IN (SELECT category FROM top)"""

BRAND_CATEGORY_TREND_BACKTEST_SQL = f"""WITH {_QUALIFYING_SKU_LINES},
wl AS (SELECT p.brand, p.category_name, {WEEK} AS week, COUNT(*) AS lines
       FROM ql JOIN product_catalog p ON p.sku = ql.sku GROUP BY 1, 2, 3),
keys AS (SELECT brand, category_name, unnest(generate_series(MIN(week), (SELECT MAX(week) FROM wl), INTERVAL 7 DAY))::DATE AS week FROM wl GROUP BY brand, category_name),
dense AS (SELECT k.brand, k.category_name, k.week, COALESCE(wl.lines, 0) AS lines FROM keys k LEFT JOIN wl ON wl.brand = k.brand AND wl.category_name = k.category_name AND wl.week = k.week),
logged AS (SELECT *, ln(1 + lines) AS y_log,
                  CASE WHEN row_number() OVER (PARTITION BY brand, category_name ORDER BY week DESC) <= 6 THEN 'test' ELSE 'train' END AS split FROM dense),
f AS (SELECT brand, category_name, quantile_cont(y_log, 0.25) AS q1, quantile_cont(y_log, 0.75) AS q3 FROM logged WHERE split = 'train' GROUP BY brand, category_name),
prepared AS (
  SELECT brand, category_name, week, split, CASE WHEN split = 'train' AND q3 > q1
         THEN LEAST(GREATEST(y_log, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) ELSE y_log END AS y_clip
  FROM logged JOIN f USING (brand, category_name)),
x AS (SELECT *, (week - DATE '1970-01-01')::DOUBLE AS xd FROM prepared),
fit AS (SELECT brand, category_name, COUNT(*) AS train_rows, AVG(xd) AS mx, AVG(y_clip) AS my,
               CASE WHEN var_pop(xd) > 0 THEN covar_pop(xd, y_clip) / var_pop(xd) ELSE 0 END AS slope
        FROM x WHERE split = 'train' GROUP BY 1, 2),
af AS (SELECT brand, category_name, train_rows, exp(y_clip) - 1 AS a, exp(my + slope * (xd - mx)) - 1 AS f
       FROM x JOIN fit USING (brand, category_name) WHERE split = 'test')
SELECT brand, category_name, MAX(train_rows) AS train_rows, {METRICS} FROM af GROUP BY 1, 2"""

# The same backtest keyed by product code: every sku's weekly count of distinct qualifying
# lines, with a row for every calendar week from its first sale on.
SKU_TREND_BACKTEST_SQL = f"""WITH {_QUALIFYING_SKU_LINES},
wl AS (SELECT sku, {WEEK} AS week, COUNT(*) AS lines FROM ql GROUP BY 1, 2),
keys AS (SELECT sku, unnest(generate_series(MIN(week), (SELECT MAX(week) FROM wl), INTERVAL 7 DAY))::DATE AS week FROM wl GROUP BY sku),
dense AS (SELECT k.sku, k.week, COALESCE(wl.lines, 0) AS lines FROM keys k LEFT JOIN wl ON wl.sku = k.sku AND wl.week = k.week),
logged AS (SELECT *, ln(1 + lines) AS y_log,
                  CASE WHEN row_number() OVER (PARTITION BY sku ORDER BY week DESC) <= 6 THEN 'test' ELSE 'train' END AS split FROM dense),
f AS (SELECT sku, quantile_cont(y_log, 0.25) AS q1, quantile_cont(y_log, 0.75) AS q3 FROM logged WHERE split = 'train' GROUP BY sku),
prepared AS (
  SELECT sku, week, split, CASE WHEN split = 'train' AND q3 > q1
         THEN LEAST(GREATEST(y_log, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) ELSE y_log END AS y_clip
  FROM logged JOIN f USING (sku)),
x AS (SELECT *, (week - DATE '1970-01-01')::DOUBLE AS xd FROM prepared),
fit AS (SELECT sku, COUNT(*) AS train_rows, AVG(xd) AS mx, AVG(y_clip) AS my,
               CASE WHEN var_pop(xd) > 0 THEN covar_pop(xd, y_clip) / var_pop(xd) ELSE 0 END AS slope
        FROM x WHERE split = 'train' GROUP BY 1),
af AS (SELECT sku, train_rows, exp(y_clip) - 1 AS a, exp(my + slope * (xd - mx)) - 1 AS f
       FROM x JOIN fit USING (sku) WHERE split = 'test')
SELECT sku, MAX(train_rows) AS train_rows, {METRICS} FROM af GROUP BY 1"""

LOAD_MODEL_FRAMES_SQL = f"""WITH m AS ({PARSE_MONTH_YEAR_SQL}), d AS (SELECT DISTINCT month_year, week FROM m WHERE week IS NOT NULL)
SELECT category_name AS category, week AS ds, SUM(qty_ordered)::BIGINT AS y FROM order_lines JOIN d USING (month_year)
WHERE category_name IS NOT NULL AND qty_ordered IS NOT NULL GROUP BY ALL"""
