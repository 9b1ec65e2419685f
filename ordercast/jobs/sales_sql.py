"""Reference SQL (DuckDB dialect) for the jobs on sales and customers."""

_SOLD = """SELECT DISTINCT * FROM order_lines WHERE status IN ('complete', 'received') AND qty_ordered < 100"""

WEEKLY_SALES_REPORT_SQL = f"""WITH s AS (SELECT c.brand, c.category_name, date_trunc('week', l.created_at)::DATE AS week, l.qty_ordered, l.customer_id
           FROM ({_SOLD}) l LEFT JOIN product_catalog c ON c.sku = l.sku)
SELECT brand, category_name, week, GROUPING(brand) = 1 AS all_brands, GROUPING(category_name) = 1 AS all_categories, GROUPING(week) = 1 AS all_weeks,
       COUNT(*) AS lines, SUM(qty_ordered)::BIGINT AS units, COUNT(DISTINCT customer_id) AS customers
FROM s GROUP BY CUBE (brand, category_name, week)"""

CUSTOMER_RECENT_SPENDING_SQL = f"""WITH o AS (SELECT order_no, customer_id, MIN(created_at) AS ordered_at, SUM(price * qty_ordered - discount_amount) AS amount
           FROM ({_SOLD}) WHERE created_at IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL)
SELECT o.order_no, o.customer_id, o.ordered_at, o.amount, COUNT(p.order_no) AS orders_28d, COALESCE(SUM(p.amount), 0) AS spent_28d
FROM o LEFT JOIN o p ON p.customer_id = o.customer_id AND p.ordered_at < o.ordered_at AND p.ordered_at >= o.ordered_at - INTERVAL 28 DAY
GROUP BY ALL"""

CATEGORIES_BOUGHT_TOGETHER_SQL = f"""WITH b AS (SELECT DISTINCT customer_id, c.category_name, created_at FROM ({_SOLD}) l JOIN product_catalog c USING (sku)
           WHERE created_at IS NOT NULL AND customer_id IS NOT NULL),
n AS (SELECT category_name, COUNT(DISTINCT customer_id) AS n FROM b GROUP BY ALL),
p AS (SELECT x.category_name AS category_a, y.category_name AS category_b, COUNT(DISTINCT x.customer_id) AS customers
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.category_name < y.category_name
           AND x.created_at <= y.created_at + INTERVAL 7 DAY AND y.created_at <= x.created_at + INTERVAL 7 DAY GROUP BY ALL)
SELECT p.*, a.n AS customers_a, b.n AS customers_b FROM p JOIN n a ON a.category_name = category_a JOIN n b ON b.category_name = category_b"""

# The exact numbers that the sketches estimate.
CATEGORY_CUSTOMER_REACH_SQL = f"""WITH b AS (SELECT DISTINCT category_name, customer_id, date_trunc('week', created_at)::DATE AS week FROM ({_SOLD})
           WHERE category_name IS NOT NULL AND created_at IS NOT NULL AND customer_id IS NOT NULL),
w AS (SELECT unnest(generate_series(MIN(week), MAX(week), INTERVAL 7 DAY))::DATE AS week FROM b),
g AS (SELECT * FROM (SELECT DISTINCT category_name FROM b), w, (SELECT unnest([1, 4, 13, 52])::INT AS span_weeks))
SELECT g.category_name, g.week, span_weeks, COUNT(DISTINCT customer_id) AS customers
FROM g LEFT JOIN b ON b.category_name = g.category_name AND b.week <= g.week AND b.week > g.week - 7 * span_weeks GROUP BY ALL"""
