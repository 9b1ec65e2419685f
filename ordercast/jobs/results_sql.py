"""Reference SQL (DuckDB dialect) for the stored-result and scoring jobs."""

from ordercast.jobs.series_sql import METRICS

# NaN tests are written as text comparisons: they must not depend on Parquet statistics.

# Current result rows: per (run, category, model) the latest finished_at, then larger result_id.
CURRENT_CTE = """cur AS (
  SELECT *, COUNT(*) OVER (PARTITION BY run_id, category, model) AS versions FROM model_results
  QUALIFY row_number() OVER (PARTITION BY run_id, category, model ORDER BY finished_at DESC, result_id DESC) = 1),
ok AS (SELECT * FROM cur WHERE fit_status = 'ok')"""

MODEL_ORDER = "CASE model WHEN 'CNN' THEN 1 WHEN 'Prophet' THEN 2 WHEN 'LSTM' THEN 3 ELSE 4 END"

LATEST_MODEL_RESULTS_SQL = f"""WITH {CURRENT_CTE}
SELECT run_id, category, model, result_id, source_file, source_md5, mae, rmse, mape, smape, train_weeks,
       finished_at, fit_status, versions FROM cur"""

BEST_MODEL_PER_CATEGORY_SQL = f"""WITH {CURRENT_CTE},
r AS (SELECT *, round_even(mae * 100, 0) / 100 AS mae_2 FROM ok WHERE mae IS NOT NULL)
SELECT run_id, category, model, mae_2 FROM r
QUALIFY row_number() OVER (PARTITION BY run_id, category ORDER BY mae_2, {MODEL_ORDER}, model) = 1"""

# Per model over all runs: categories of a run it was scored in, how many it won, and the share.
MODEL_WIN_RATE_SQL = f"""WITH {CURRENT_CTE},
r AS (SELECT *, round_even(mae * 100, 0) / 100 AS mae_2 FROM ok WHERE mae IS NOT NULL),
w AS (SELECT run_id, category, model AS winner FROM r
      QUALIFY row_number() OVER (PARTITION BY run_id, category ORDER BY mae_2, {MODEL_ORDER}, model) = 1)
SELECT r.model, COUNT(*) AS contests, COUNT(*) FILTER (WHERE r.model = w.winner) AS wins,
       (COUNT(*) FILTER (WHERE r.model = w.winner))::DOUBLE / COUNT(*) AS win_share
FROM r JOIN w USING (run_id, category) GROUP BY r.model"""

BEST_MODEL_OVERALL_SQL = f"""WITH {CURRENT_CTE},
r AS (SELECT *, round_even(mae * 100, 0) / 100 AS mae_2 FROM ok WHERE mae IS NOT NULL)
SELECT run_id, model, category, mae_2 FROM r
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY mae_2, category, {MODEL_ORDER}, model) = 1"""

BEST_CATEGORY_SQL = f"""WITH {CURRENT_CTE}
SELECT run_id, category, mape FROM ok WHERE model = 'Prophet'
QUALIFY row_number() OVER (PARTITION BY run_id
  ORDER BY CASE WHEN mape IS NULL OR lower(mape::VARCHAR) = 'nan' THEN 1 ELSE 0 END,
           CASE WHEN mape IS NULL OR lower(mape::VARCHAR) = 'nan' THEN NULL ELSE mape END, category) = 1"""

ACCURACY_BAND_SQL = f"""WITH {CURRENT_CTE}
SELECT result_id, mape, CASE
  WHEN mape IS NULL OR lower(mape::VARCHAR) = 'nan' OR isinf(mape) THEN 'Unrated'
  WHEN mape < 10 THEN 'Excellent' WHEN mape < 20 THEN 'Good' WHEN mape < 50 THEN 'Fair' ELSE 'Unrated' END AS band
FROM cur"""


def _fmt(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL OR isnan({col}) OR isinf({col}) THEN 'N/A' "
            f"ELSE printf('%.2f', round_even({col} * 100, 0) / 100) END AS \"{col.upper()}\"")


EXPORT_LEADERBOARD_SQL = f"""WITH {CURRENT_CTE}
SELECT run_id, model AS "Model", category AS "Category", {_fmt('mae')}, {_fmt('rmse')}, {_fmt('mape')}, {_fmt('smape')}
FROM ok"""

RUN_SUMMARY_SQL = f"""WITH {CURRENT_CTE}
SELECT run_id, COUNT(DISTINCT category) AS categories, COUNT(DISTINCT model) AS models,
       AVG(round_even(smape * 100, 0) / 100) AS mean_smape
FROM ok GROUP BY run_id"""

OVERALL_MACRO_METRICS_SQL = f"""WITH {CURRENT_CTE}
SELECT run_id, model, COUNT(*) AS categories,
       AVG(CASE WHEN NOT lower(mae::VARCHAR) = 'nan' THEN mae END) AS mae, AVG(CASE WHEN NOT lower(rmse::VARCHAR) = 'nan' THEN rmse END) AS rmse,
       AVG(CASE WHEN NOT lower(mape::VARCHAR) = 'nan' THEN mape END) AS mape, AVG(CASE WHEN NOT lower(smape::VARCHAR) = 'nan' THEN smape END) AS smape
FROM ok GROUP BY run_id, model"""

# Actual units per exact category label and Monday week, over distinct lines of any status.
ACTUALS_CTE = """lines AS (SELECT DISTINCT * FROM order_lines),
actuals AS (SELECT category_name, date_trunc('week', created_at)::DATE AS week, COALESCE(SUM(qty_ordered), 0) AS units
            FROM lines WHERE category_name IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2),
paired AS (SELECT fp.*, COALESCE(a.units, 0)::DOUBLE AS a, CASE WHEN NOT lower(yhat::VARCHAR) = 'nan' THEN yhat END AS f
           FROM forecast_points fp LEFT JOIN actuals a
             ON a.category_name = fp.category AND a.week = date_trunc('week', fp.week + 6)::DATE)"""

SCORE_STORED_FORECASTS_SQL = f"""WITH {ACTUALS_CTE}
SELECT result_id, run_id, model, category, COUNT(f) AS points, {METRICS}
FROM paired GROUP BY result_id, run_id, model, category"""

OVERALL_POOLED_METRICS_SQL = f"""WITH {ACTUALS_CTE}
SELECT run_id, model, COUNT(f) AS points, {METRICS}
FROM paired WHERE f IS NOT NULL GROUP BY run_id, model"""

ALIGN_FORECASTS_BY_DATE_SQL = f"""WITH {ACTUALS_CTE}
SELECT fp.result_id, fp.step, fp.week, fp.yhat, a.units::BIGINT AS actual
FROM forecast_points fp JOIN actuals a ON a.category_name = fp.category AND a.week = fp.week"""

PEAK_FORECAST_WEEK_SQL = """
SELECT result_id, category, week, yhat FROM forecast_points WHERE NOT lower(yhat::VARCHAR) = 'nan'
QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY yhat DESC, week) = 1"""

SCORE_CUSTOM_METRICS_SQL = f"""WITH {ACTUALS_CTE},
m AS (SELECT result_id, run_id, model, category, AVG(f - a) AS bias, 100 * SUM(abs(a - f)) / NULLIF(SUM(CASE WHEN f IS NOT NULL THEN abs(a) END), 0) AS wape,
             median(abs(a - f)) AS median_ae FROM paired GROUP BY ALL)
SELECT result_id, run_id, model, category, unnest(['bias', 'wape', 'median_ae']) AS metric, unnest([bias, wape, median_ae]) AS value FROM m"""

ENSEMBLE_STORED_FORECASTS_SQL = f"""WITH {ACTUALS_CTE},
cur AS (SELECT *, date_trunc('week', week + 6)::DATE AS monday FROM paired
        QUALIFY result_id = MAX(result_id) OVER (PARTITION BY run_id, category, model)),
members AS (SELECT run_id, category, COUNT(DISTINCT model) AS members FROM cur GROUP BY ALL HAVING COUNT(DISTINCT model) > 1),
common AS (SELECT run_id, category, step, monday, AVG(f) AS mean, ANY_VALUE(a) AS a, COUNT(f) AS n FROM cur GROUP BY ALL),
used AS (SELECT c.* FROM common c JOIN members USING (run_id, category) WHERE n = members),
combined AS (SELECT run_id, category, COUNT(*) AS points, AVG(abs(mean - a)) AS mae FROM used GROUP BY ALL),
alone AS (SELECT run_id, category, model, AVG(abs(cur.f - cur.a)) AS mae FROM cur JOIN used USING (run_id, category, step, monday) GROUP BY ALL),
best AS (SELECT * FROM alone QUALIFY row_number() OVER (PARTITION BY run_id, category ORDER BY mae, {MODEL_ORDER}, model) = 1)
SELECT m.run_id, m.category, m.members, COALESCE(points, 0) AS points, c.mae, b.model AS best_model, b.mae AS best_mae
FROM members m LEFT JOIN combined c USING (run_id, category) LEFT JOIN best b USING (run_id, category)"""

TRACE_LINES_TO_RESULTS_SQL = """WITH l AS (SELECT DISTINCT line_id, category_name, created_at FROM order_lines),
f AS (SELECT l.line_id, arg_max(r, (r.finished_at, r.result_id)) AS r FROM l JOIN model_results r
      ON r.category = l.category_name AND r.finished_at <= l.created_at AND r.fit_status = 'ok' GROUP BY 1)
SELECT l.*, f.r.result_id AS result_id, f.r.model AS model, f.r.finished_at AS finished_at FROM l LEFT JOIN f USING (line_id)"""

FIND_STALE_RESULTS_SQL = """WITH p AS (SELECT result_id, MIN(date_trunc('week', week + 6))::DATE AS first, MAX(date_trunc('week', week + 6))::DATE AS to_week
           FROM forecast_points GROUP BY 1),
s AS (SELECT r.*, first - 7 * train_weeks AS from_week, to_week FROM model_results r JOIN p USING (result_id)),
l AS (SELECT DISTINCT line_id, category_name, date_trunc('week', created_at)::DATE AS week, loaded_at FROM order_lines)
SELECT s.result_id, s.category, s.model, s.finished_at, s.from_week::DATE AS from_week, s.to_week, COUNT(line_id) AS lines,
       COUNT(CASE WHEN loaded_at > finished_at THEN 1 END) AS late_lines
FROM s LEFT JOIN l ON l.category_name = s.category AND l.week BETWEEN s.from_week AND s.to_week GROUP BY ALL"""

FORECAST_ERROR_ALERTS_SQL = """WITH u AS (SELECT category_name AS category, date_trunc('week', created_at)::DATE AS week, SUM(qty_ordered) AS n
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY ALL),
p AS (SELECT f.* REPLACE (date_trunc('week', f.week + 6)::DATE AS week) FROM forecast_points f
      WHERE yhat::VARCHAR NOT IN ('nan', 'inf', '-inf', 'NaN', 'Infinity', '-Infinity')),
e AS (SELECT p.*, COALESCE(n, 0)::BIGINT AS actual, COALESCE(n, 0) - yhat AS error FROM p LEFT JOIN u USING (category, week)),
q AS (SELECT category, model, quantile_cont(error, 0.25) AS q1, quantile_cont(error, 0.75) AS q3 FROM e GROUP BY ALL),
b AS (SELECT category, model, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT result_id, step, run_id, model, category, week, yhat, actual, error, lower, upper, CASE WHEN error > upper THEN 'above' ELSE 'below' END AS direction
FROM e JOIN b USING (category, model) WHERE error < lower OR error > upper"""
