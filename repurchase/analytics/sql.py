"""DuckDB reference queries for the reports. Tests compare the Spark jobs' output against them."""

from repurchase.mart.sql import CLEAN_LINES, CUSTOMER_MART, DATED_LINES

RFM_SCORES = f"""
SELECT customer_id,
       (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY round(monetary, 2)) - 1) // count(*) OVER ())::INTEGER AS m_score,
       concat(r_score, f_score, m_score) AS rfm_cell
FROM ({CUSTOMER_MART})"""

COHORT_RETENTION = f"""
WITH dated AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM ({DATED_LINES})),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(total_amount) AS revenue
FROM dated JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3"""

PURCHASE_DAYS = f"""
SELECT *, (day - lag(day) OVER w)::INTEGER AS gap, (lead(day) OVER w - day)::INTEGER AS next_gap
FROM (SELECT DISTINCT customer_id, day, age FROM ({DATED_LINES}))
WINDOW w AS (PARTITION BY customer_id ORDER BY day)"""

PURCHASE_INTERVALS = f"""
SELECT customer_id, count(*) AS purchase_days, min(day) AS first_day, max(day) AS last_day, avg(gap) AS avg_gap,
       median(gap) AS median_gap, max(gap) AS max_gap, last(gap ORDER BY day) AS last_gap
FROM ({PURCHASE_DAYS}) GROUP BY customer_id"""

SURVIVAL_CURVES = f"""
WITH waits AS (
    SELECT if(gap IS NULL, 'first', 'later') AS after_purchase, coalesce(next_gap, age) AS days, next_gap
    FROM ({PURCHASE_DAYS})),
steps AS (
    SELECT after_purchase, next_gap AS wait_days,
           (SELECT count(*) FROM waits o WHERE o.after_purchase = w.after_purchase AND o.days >= w.next_gap) AS at_risk,
           count(*) AS returned
    FROM waits w WHERE next_gap IS NOT NULL GROUP BY after_purchase, next_gap)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY after_purchase ORDER BY wait_days) AS survival
FROM steps"""

REVENUE_CUBE = f"""
SELECT ['country_month', 'country', 'month', 'total'][grouping(country, month) + 1] AS level,
       country, month AS invoice_month, count(DISTINCT (customer_id, invoice_no)) AS orders,
       count(DISTINCT customer_id) AS customers, sum(total_amount) AS revenue,
       sum(if(day > first_day, total_amount, 0)) AS returning_revenue
FROM (SELECT *, min(day) OVER (PARTITION BY customer_id) AS first_day FROM ({DATED_LINES}))
GROUP BY CUBE (country, month) HAVING count(*) > 0"""

CANCELLED_LINES = r"""
SELECT * REPLACE (try_cast(regexp_extract(customer_id, '^ *([0-9]{1,18})(\.0)? *$', 1) AS BIGINT) AS customer_id)
FROM (SELECT DISTINCT * FROM retail_transactions) WHERE starts_with(invoice_no, 'C')"""

NET_REVENUE = f"""
WITH lines AS (
    SELECT customer_id, invoice_no, total_amount AS sold, 0 AS credited FROM ({CLEAN_LINES})
    UNION ALL
    SELECT customer_id, invoice_no, 0, abs(quantity * unit_price) FROM ({CANCELLED_LINES})
    WHERE quantity <> 0 AND unit_price > 0 AND isfinite(unit_price) AND customer_id IS NOT NULL)
SELECT customer_id, count(DISTINCT invoice_no) FILTER (sold > 0) AS orders,
       count(DISTINCT invoice_no) FILTER (credited > 0) AS cancellations, round(sum(sold), 2) AS gross,
       round(sum(credited), 2) AS cancelled, round(sum(sold) - sum(credited), 2) AS net
FROM lines GROUP BY customer_id"""

CANCELLATION_RATES = f"""
WITH lines AS (
    SELECT stock_code, unit_price, quantity::BIGINT AS sold, 0 AS cancelled FROM ({CLEAN_LINES})
    UNION ALL
    SELECT stock_code, unit_price, 0, abs(quantity::BIGINT) FROM ({CANCELLED_LINES})
    WHERE quantity <> 0 AND unit_price > 0 AND isfinite(unit_price) AND customer_id IS NOT NULL)
SELECT stock_code, sum(sold)::BIGINT AS units_sold, sum(cancelled)::BIGINT AS units_cancelled,
       sum(sold * unit_price) AS amount_sold, sum(cancelled * unit_price) AS amount_cancelled,
       units_cancelled / nullif(units_sold, 0) AS cancellation_rate
FROM lines WHERE stock_code IS NOT NULL GROUP BY stock_code"""

CANCELLED_PURCHASES = f"""
SELECT c.invoice_no, c.stock_code, c.customer_id, c.invoice_date, c.quantity, p.invoice_no AS purchase_invoice_no,
       p.invoice_date AS purchase_date, (c.invoice_date::DATE - p.invoice_date::DATE)::INTEGER AS days_to_cancel
FROM (SELECT *, row_number() OVER () AS line FROM ({CANCELLED_LINES})) c
LEFT JOIN ({CLEAN_LINES}) p
  ON p.customer_id = c.customer_id AND p.stock_code = c.stock_code AND p.invoice_date <= c.invoice_date
QUALIFY row_number() OVER (PARTITION BY line ORDER BY p.invoice_date DESC, p.invoice_no DESC) = 1"""

PRODUCT_CYCLES = f"""
WITH coded AS (FROM ({DATED_LINES}) WHERE stock_code IS NOT NULL),
usual AS (
    SELECT stock_code, first(description ORDER BY uses DESC, description) AS description
    FROM (SELECT stock_code, description, count(*) AS uses FROM coded WHERE description <> 'nan' GROUP BY ALL)
    GROUP BY stock_code),
gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY stock_code, customer_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT stock_code, customer_id, day FROM coded))
SELECT stock_code, description, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) FILTER (gap > 0) AS repeat_buyers, count(gap) AS gap_count, avg(gap) AS avg_gap,
       median(gap) AS median_gap
FROM gaps LEFT JOIN usual USING (stock_code) GROUP BY 1, 2"""

DUE_REPLENISHMENTS = f"""
WITH dated AS ({DATED_LINES}),
habits AS (
    SELECT customer_id, stock_code, count(DISTINCT day) AS purchase_days, max(day) AS last_day,
           (max(day) - min(day)) / (purchase_days - 1) AS avg_gap
    FROM dated WHERE stock_code IS NOT NULL GROUP BY 1, 2 HAVING purchase_days >= 3)
SELECT habits.*, last_day + try_cast(ceil(avg_gap) AS INTEGER) AS due_day, (due_day - today)::INTEGER AS days_left
FROM habits JOIN (SELECT max(day) AS today FROM dated) ON true
WHERE days_left BETWEEN 0 AND 3"""

OUTLIER_LINES = f"""
WITH lines AS ({CLEAN_LINES}),
medians AS (
    SELECT stock_code, list_sort(list(quantity))[(count(*) + 1) // 2] AS median_quantity,
           list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM lines GROUP BY stock_code)
SELECT invoice_no, stock_code, customer_id, invoice_date, quantity, unit_price, median_quantity, median_price,
       quantity > 50 * median_quantity::BIGINT AS quantity_outlier, unit_price > 50 * median_price AS price_outlier
FROM lines JOIN medians USING (stock_code) WHERE quantity_outlier OR price_outlier"""

# Shared CTEs: `items`, `products`, `pairs` and the single-row `totals`.
BASKET_TABLES = f"""
items AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, invoice_no) AS basket, stock_code
    FROM ({CLEAN_LINES}) WHERE stock_code IS NOT NULL),
totals AS (SELECT max(basket) AS all_baskets FROM items),
products AS (SELECT stock_code, count(*) AS baskets FROM items GROUP BY stock_code),
pairs AS MATERIALIZED (
    SELECT a.stock_code, b.stock_code AS partner_code, p.baskets, q.baskets AS partner_baskets,
           count(*) AS shared_baskets
    FROM items a JOIN items b ON a.basket = b.basket AND a.stock_code <> b.stock_code
    JOIN products p ON p.stock_code = a.stock_code JOIN products q ON q.stock_code = b.stock_code
    GROUP BY ALL HAVING count(*) >= 3)"""

TOP_COPURCHASES = f"""
WITH {BASKET_TABLES}
SELECT stock_code, partner_code,
       row_number() OVER (PARTITION BY stock_code ORDER BY shared_baskets DESC, partner_code)::INTEGER AS partner_rank,
       shared_baskets, shared_baskets / baskets AS confidence, confidence / (partner_baskets / (FROM totals)) AS lift
FROM pairs QUALIFY partner_rank <= 5"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE {BASKET_TABLES},
reach AS (
    SELECT stock_code, stock_code AS reached FROM products
    UNION
    SELECT reach.stock_code, partner_code FROM reach JOIN pairs ON pairs.stock_code = reached
    WHERE 10 * shared_baskets >= baskets + partner_baskets - shared_baskets)
SELECT stock_code, min(reached) AS family_code, count(*) OVER (PARTITION BY min(reached)) AS family_size
FROM reach GROUP BY stock_code"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {BASKET_TABLES},
found AS (
    SELECT basket, [stock_code] AS stock_codes FROM items
    UNION ALL
    SELECT basket, list_append(stock_codes, stock_code) FROM found JOIN items USING (basket)
    WHERE stock_code > stock_codes[-1] AND len(stock_codes) < 4
    QUALIFY count(*) OVER (PARTITION BY stock_codes, stock_code) >= greatest(5, (FROM totals) / 500))
SELECT stock_codes, len(stock_codes)::INTEGER AS set_size, count(*) AS baskets, count(*) / (FROM totals) AS support
FROM found WHERE len(stock_codes) > 1 GROUP BY stock_codes"""
