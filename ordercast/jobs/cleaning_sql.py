"""Reference SQL (DuckDB dialect) for the cleaning and profile jobs.

Each constant states, in plain SQL over the raw tables, what the job of the same name
returns.  The tests run it on DuckDB and compare with the Spark job.
"""

# Distinct lines: copies of a line are identical rows.
DISTINCT_LINES_CTE = "lines AS (SELECT DISTINCT * FROM order_lines)"

# Distinct qualifying lines with a category, their category totals and the top three.
QUALIFYING_CTES = f"""{DISTINCT_LINES_CTE},
q AS (SELECT * FROM lines
      WHERE status IN ('complete', 'received') AND qty_ordered IS NOT NULL AND qty_ordered < 100
        AND category_name IS NOT NULL),
totals AS (SELECT category_name, SUM(qty_ordered)::BIGINT AS units, COUNT(*) AS lines FROM q GROUP BY category_name),
top3 AS (SELECT category_name FROM totals ORDER BY units DESC, category_name LIMIT 3),
clean AS (SELECT * FROM q WHERE category_name IN (SELECT category_name FROM top3))"""

CATEGORY_TOTALS_SQL = f"WITH {QUALIFYING_CTES} SELECT category_name, units, lines FROM totals"

TOP_CATEGORIES_SQL = f"""WITH {QUALIFYING_CTES}
SELECT (row_number() OVER (ORDER BY units DESC, category_name))::INT AS rank, category_name, units
FROM totals QUALIFY rank <= 3"""

SCRUB_ORDERS_SQL = f"WITH {QUALIFYING_CTES} SELECT * FROM clean"

FIRST_CATEGORIES_SQL = """
SELECT (row_number() OVER (ORDER BY category_name))::INT AS position, category_name
FROM (SELECT DISTINCT category_name FROM order_lines WHERE category_name IS NOT NULL)
QUALIFY position <= 3"""

RUN_GRID_SQL = f"""WITH firsts AS ({FIRST_CATEGORIES_SQL}),
models AS (SELECT * FROM (VALUES ('CNN', 1), ('Prophet', 2), ('LSTM', 3)) t(model, model_order))
SELECT category_name, model, model_order::INT AS model_order FROM firsts, models"""

DATASET_COUNTS_SQL = """
SELECT COUNT(*) AS rows, COUNT(DISTINCT line_id) AS distinct_lines, COUNT(DISTINCT category_name) AS categories
FROM order_lines"""

STATUS_DISTRIBUTION_SQL = "SELECT status, COUNT(*) AS lines FROM order_lines GROUP BY status"

QUANTITY_SUMMARY_SQL = """
SELECT COUNT(qty_ordered) AS n, AVG(qty_ordered) AS mean, STDDEV_SAMP(qty_ordered) AS std,
       MIN(qty_ordered)::DOUBLE AS min,
       quantile_cont(qty_ordered, 0.25) AS p25, quantile_cont(qty_ordered, 0.5) AS p50,
       quantile_cont(qty_ordered, 0.75) AS p75, MAX(qty_ordered)::DOUBLE AS max
FROM order_lines"""

DEDUPE_ORDER_LINES_SQL = """
SELECT line_id, any_value(order_no) AS order_no, any_value(created_at) AS created_at,
       any_value(category_name) AS category_name, any_value(qty_ordered) AS qty_ordered, COUNT(*) AS copies
FROM order_lines GROUP BY line_id"""

# Month-year text: M-yyyy / MM-yyyy with month 1..12, or a valid yyyy-MM-dd date.
PARSED_MONTH_YEAR_EXPR = """CASE
  WHEN regexp_full_match(month_year, '[0-9]{1,2}-[0-9]{4}')
       AND TRY_CAST(split_part(month_year, '-', 1) AS INT) BETWEEN 1 AND 12
    THEN make_date(TRY_CAST(split_part(month_year, '-', 2) AS INT), TRY_CAST(split_part(month_year, '-', 1) AS INT), 1)
  WHEN regexp_full_match(month_year, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(month_year AS DATE)
END"""

PARSE_MONTH_YEAR_SQL = f"""
SELECT line_id, month_year, parsed, date_trunc('week', parsed)::DATE AS week
FROM (SELECT line_id, month_year, {PARSED_MONTH_YEAR_EXPR} AS parsed FROM order_lines)"""

QUARANTINE_INCOMPLETE_LINES_SQL = f"""
SELECT DISTINCT line_id, CASE
    WHEN category_name IS NULL THEN 'no_category'
    WHEN qty_ordered IS NULL THEN 'no_quantity'
    WHEN created_at IS NULL THEN 'no_date'
    WHEN ({PARSED_MONTH_YEAR_EXPR}) IS NULL THEN 'bad_month_year' END AS reason
FROM order_lines WHERE reason IS NOT NULL"""

ORPHAN_SKU_LINES_SQL = f"""WITH {DISTINCT_LINES_CTE}
SELECT sku, COUNT(*) AS lines, COALESCE(SUM(qty_ordered), 0)::BIGINT AS units
FROM lines WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM product_catalog)
GROUP BY sku"""

CATEGORY_LABEL_AUDIT_SQL = f"""WITH {DISTINCT_LINES_CTE},
labels AS (SELECT category_name AS label, trim(lower(nfc_normalize(category_name))) AS norm_key, COUNT(*) AS lines
           FROM lines WHERE category_name IS NOT NULL GROUP BY 1, 2)
SELECT label, norm_key, lines, COUNT(*) OVER (PARTITION BY norm_key) AS variants FROM labels"""

LATE_LINE_REPORT_SQL = f"""WITH {DISTINCT_LINES_CTE},
w AS (SELECT *, date_trunc('week', created_at)::DATE AS week FROM lines WHERE created_at IS NOT NULL)
SELECT week, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE loaded_at > week + INTERVAL 14 DAY) AS late_lines,
       MAX(date_diff('second', created_at, loaded_at))::BIGINT AS max_delay_seconds
FROM w GROUP BY week"""

MIN_HISTORY_SERIES_SQL = """
SELECT category_name, COUNT(DISTINCT date_trunc('week', created_at)) AS points,
       COUNT(DISTINCT date_trunc('week', created_at)) >= 126 AS enough
FROM order_lines WHERE category_name IS NOT NULL AND created_at IS NOT NULL GROUP BY category_name"""

# One row per column: DuckDB's storage type named as Spark names it, non-null count, all rows.
COLUMN_PROFILE_SQL = """
WITH c AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM order_lines)
           ON COLUMNS(*) INTO NAME column_name VALUE v),
types AS (SELECT column_name,
                 CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      ELSE lower(data_type) END AS spark_type
          FROM (DESCRIBE order_lines) d(column_name, data_type))
SELECT t.column_name, t.spark_type,
       (SELECT COUNT(*) FROM c WHERE c.column_name = t.column_name)::BIGINT AS non_null,
       (SELECT COUNT(*) FROM order_lines)::BIGINT AS rows
FROM types t"""
