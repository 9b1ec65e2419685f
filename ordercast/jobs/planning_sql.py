"""Reference SQL (DuckDB dialect) for the planning jobs."""

from ordercast.jobs.series_sql import METRICS, SKU_WEEKLY_DEMAND_SQL

# All simple forecasts of every category: fold 0 is the future, fold 1 the latest six weeks, and so on.
ROLLING_CTES = """q AS (SELECT DISTINCT line_id, category_name AS category, date_trunc('week', created_at)::DATE AS week FROM order_lines
      WHERE status IN ('complete', 'received') AND qty_ordered < 100 AND category_name IS NOT NULL AND created_at IS NOT NULL),
span AS (SELECT MIN(week) AS lo, MAX(week) AS hi FROM q),
weeks AS (SELECT unnest(generate_series(lo, hi + 42, INTERVAL 7 DAY))::DATE AS week FROM span),
folds AS (SELECT fold, hi + (42 - 42 * fold)::INT AS last_test FROM span, range(0, 1 + GREATEST(0, ((hi - lo) // 7 + 1 - 52) // 6)) t(fold)),
counts AS (SELECT c.category, w.week, COUNT(q.line_id) AS n FROM (SELECT DISTINCT category FROM q) c CROSS JOIN weeks w
           LEFT JOIN q ON q.category = c.category AND q.week = w.week GROUP BY ALL),
train AS (SELECT category, fold, week, ln(1 + n) AS y FROM counts JOIN folds ON week <= last_test - 42),
fence AS (SELECT category, fold, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3 FROM train GROUP BY ALL),
clipped AS (SELECT category, fold, week, LEAST(GREATEST(y, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) AS y FROM train JOIN fence USING (category, fold)),
line AS (SELECT category, fold, COUNT(*) AS train_weeks, AVG(y) AS my, AVG(week - DATE '2000-01-01') AS mx, arg_max(y, week) AS latest,
                COALESCE(covar_pop(y, week - DATE '2000-01-01') / NULLIF(var_pop(week - DATE '2000-01-01'), 0), 0) AS slope FROM clipped GROUP BY ALL),
tests AS (SELECT c.category, fold, c.week, c.n, ((c.week - last_test) // 7 + 6)::INT AS step FROM counts c JOIN folds ON c.week > last_test - 42 AND c.week <= last_test),
logs AS (SELECT t.*, train_weeks, my + slope * ((t.week - DATE '2000-01-01') - mx) AS trend, latest, p.y AS year_ago
         FROM tests t JOIN line USING (category, fold) LEFT JOIN clipped p ON p.category = t.category AND p.fold = t.fold AND p.week = t.week - 364),
forecasts AS (SELECT category, fold, week, step, train_weeks, n::DOUBLE AS a, unnest(['trend', 'last_value', 'last_year']) AS method,
                     exp(unnest([trend, latest, year_ago])) - 1 AS f FROM logs)"""

_ERRORS = f"""errors AS (SELECT category, fold::INT AS fold, method, MIN(week) AS first_test_week, MAX(train_weeks) AS train_weeks, {METRICS}
FROM forecasts WHERE fold > 0 GROUP BY category, fold, method),
rounded AS (SELECT * REPLACE (round(mae, 6) AS mae, round(rmse, 6) AS rmse, round(mape, 6) AS mape, round(smape, 6) AS smape) FROM errors)"""

CROSS_VALIDATE_FORECASTS_SQL = f"WITH {ROLLING_CTES}, {_ERRORS} SELECT * FROM rounded"

FORECAST_NEXT_WEEKS_SQL = f"""WITH {ROLLING_CTES}, {_ERRORS},
means AS (SELECT category, method, round(AVG(mae), 6) AS mae FROM rounded GROUP BY ALL),
best AS (SELECT category, method FROM means QUALIFY row_number() OVER (
         PARTITION BY category ORDER BY mae, list_position(['trend', 'last_value', 'last_year'], method)) = 1),
reach AS (SELECT category, method, step, quantile_cont(a - f, 0.1) AS lo, quantile_cont(a - f, 0.9) AS hi FROM forecasts WHERE fold > 0 GROUP BY ALL)
SELECT f.category, f.step, f.week, f.method, f.f AS yhat, f.f + lo AS low, f.f + hi AS high
FROM forecasts f LEFT JOIN best b USING (category) LEFT JOIN reach r ON r.category = f.category AND r.method = f.method AND r.step = f.step
WHERE f.fold = 0 AND f.method = COALESCE(b.method, 'last_value')"""

ALLOCATE_CATEGORY_FORECASTS_SQL = f"""WITH s AS ({SKU_WEEKLY_DEMAND_SQL}),
p AS (SELECT s.sku, c.category_name, s.week, s.lines FROM s JOIN product_catalog c USING (sku)),
weeks AS (SELECT week, row_number() OVER (ORDER BY week DESC) <= 6 AS test FROM (SELECT DISTINCT week FROM p)),
d AS (SELECT c.category_name, w.week, w.test, ln(1 + COALESCE(SUM(p.lines), 0)) AS y FROM (SELECT DISTINCT category_name FROM p) c CROSS JOIN weeks w
      LEFT JOIN p ON p.category_name = c.category_name AND p.week = w.week GROUP BY ALL),
fence AS (SELECT category_name, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3 FROM d GROUP BY ALL),
t AS (SELECT category_name, week - DATE '2000-01-01' AS x, LEAST(GREATEST(y, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) AS y
      FROM d JOIN fence USING (category_name) WHERE NOT test),
line AS (SELECT category_name, AVG(x) AS mx, AVG(y) AS my, COALESCE(covar_pop(y, x) / NULLIF(var_pop(x), 0), 0) AS slope FROM t GROUP BY ALL),
own AS (SELECT sku, category_name, COALESCE(SUM(lines) FILTER (WHERE NOT test), 0) AS n FROM p JOIN weeks USING (week) GROUP BY ALL),
f AS (SELECT own.sku, own.category_name, w.week, n / NULLIF(SUM(n) OVER (PARTITION BY own.category_name, w.week), 0) AS share,
             exp(my + slope * ((w.week - DATE '2000-01-01') - mx)) - 1 AS category_yhat
      FROM own JOIN line USING (category_name) CROSS JOIN weeks w WHERE w.test)
SELECT f.sku, f.category_name, f.week, share, category_yhat, share * category_yhat AS yhat, COALESCE(p.lines, 0) AS actual
FROM f LEFT JOIN p ON p.sku = f.sku AND p.week = f.week"""

DISCOUNT_EFFECT_ON_DEMAND_SQL = """WITH l AS (SELECT c.category_name, date_trunc('week', created_at)::DATE AS week, price * qty_ordered AS gross, discount_amount AS off
           FROM (SELECT DISTINCT * FROM order_lines WHERE status IN ('complete', 'received') AND qty_ordered < 100 AND created_at IS NOT NULL) o
           JOIN product_catalog c USING (sku)),
weeks AS (SELECT week, row_number() OVER (ORDER BY week DESC) <= 6 AS test FROM (SELECT DISTINCT week FROM l)),
d AS (SELECT k.category_name, w.week - DATE '2000-01-01' AS x, w.test, ln(1 + COUNT(l.week)) AS y,
             CASE WHEN SUM(gross) > 0 THEN SUM(off) / SUM(gross) ELSE 0 END AS z
      FROM (SELECT DISTINCT category_name FROM l) k CROSS JOIN weeks w LEFT JOIN l ON l.category_name = k.category_name AND l.week = w.week GROUP BY ALL),
q AS (SELECT category_name, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3 FROM d GROUP BY ALL),
r AS (SELECT category_name, x, z, test, LEAST(GREATEST(y, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) AS y FROM d JOIN q USING (category_name)),
t AS (SELECT * FROM r WHERE NOT test),
line AS (SELECT category_name, AVG(x) AS mx, AVG(y) AS my, AVG(z) AS mz, COUNT(*) AS n, COALESCE(covar_pop(y, x) / NULLIF(var_pop(x), 0), 0) AS b,
                COALESCE(covar_pop(z, x) / NULLIF(var_pop(x), 0), 0) AS bz FROM t GROUP BY ALL),
-- What time does not explain of depth and demand gives the effect of depth alone.
rest AS (SELECT category_name, SUM(uz * uy) / NULLIF(SUM(uz * uz), 0) AS effect, SUM(uz * uz) > 1e-9 AND any_value(n) >= 3 AS fine FROM (
         SELECT t.category_name, n, z - mz - bz * (x - mx) AS uz, y - my - b * (x - mx) AS uy FROM t JOIN line USING (category_name)) GROUP BY ALL)
SELECT r.category_name, any_value(CASE WHEN fine THEN round(effect, 6) END) AS effect,
       round(AVG(abs(exp(my + b * (x - mx)) - exp(y))), 6) AS trend_mae,
       round(AVG(CASE WHEN fine THEN abs(exp(my + b * (x - mx) + effect * (z - mz - bz * (x - mx))) - exp(y)) END), 6) AS discount_mae
FROM r JOIN line USING (category_name) JOIN rest USING (category_name) WHERE test GROUP BY ALL"""

PLAN_PRODUCT_STOCK_SQL = f"""WITH f AS ({FORECAST_NEXT_WEEKS_SQL}),
c AS (SELECT category, GREATEST(SUM(yhat), 0) AS expected, GREATEST(SUM(COALESCE(high, yhat)), 0) AS cover FROM f GROUP BY ALL),
l AS (SELECT category_name, sku, qty_ordered, date_trunc('week', created_at)::DATE AS week FROM (SELECT DISTINCT * FROM order_lines)
      WHERE status IN ('complete', 'received') AND qty_ordered < 100 AND created_at IS NOT NULL AND category_name IS NOT NULL),
r AS (SELECT * FROM l WHERE week > (SELECT MAX(week) FROM l) - 364),
n AS (SELECT category_name, COUNT(*) AS n FROM r GROUP BY ALL),
s AS (SELECT category_name, sku, SUM(qty_ordered) AS units FROM r GROUP BY ALL)
SELECT sku, SUM(units / n * expected) AS expected_units, SUM(units / n * cover) AS cover_units
FROM s JOIN n USING (category_name) JOIN c ON c.category = s.category_name JOIN product_catalog p USING (sku) WHERE p.is_active GROUP BY sku"""
