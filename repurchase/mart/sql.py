"""DuckDB SQL reference implementations of the mart queries, used in tests to verify the Spark jobs."""

from repurchase.ingest.sql import TOPIC_ROWS
from repurchase.schemas import CYCLE_FEATURES

# Deduplicate the transactions from the {rows} query and keep only valid line items.
CLEAN_LINES_TEMPLATE = r"""
SELECT * REPLACE (split_part(trim(customer_id), '.', 1)::BIGINT AS customer_id), quantity * unit_price AS total_amount
FROM (SELECT DISTINCT * FROM ({rows}))
WHERE NOT starts_with(invoice_no, 'C') AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
  AND regexp_full_match(customer_id, ' *[0-9]{{1,18}}(\.0)? *')"""

# Build one mart version per `edition` from the clean line items in the {lines} query.
VERSIONED_MARTS_TEMPLATE = """
WITH mart_lines AS ({lines}),
steps AS (
    SELECT *, invoice_date::DATE - lag(invoice_date::DATE)
                  OVER (PARTITION BY edition, customer_id ORDER BY invoice_date, invoice_no) AS days
    FROM (SELECT DISTINCT edition, customer_id, invoice_no, invoice_date FROM mart_lines)
    WHERE invoice_date IS NOT NULL),
intervals AS (
    SELECT edition, customer_id, coalesce(avg(days), 0) AS avg_purchase_interval,
           coalesce(stddev_samp(days), 0) AS std_purchase_interval,
           coalesce(last(days ORDER BY invoice_date, invoice_no), 0)::INTEGER AS last_purchase_interval
    FROM steps GROUP BY ALL),
totals AS (
    SELECT edition, customer_id,
           (max(max(invoice_date::DATE)) OVER (PARTITION BY edition) - max(invoice_date::DATE))::INTEGER AS recency,
           count(DISTINCT invoice_no) AS frequency, sum(total_amount) AS monetary,
           avg(hour(invoice_date)) AS avg_shopping_hour,
           count(*) FILTER (isodow(invoice_date) >= 6) / count(*) AS weekend_purchase_ratio,
           count(DISTINCT stock_code) AS distinct_item_count
    FROM mart_lines GROUP BY edition, customer_id)
SELECT edition, customer_id, recency, frequency, monetary, monetary / frequency AS avg_order_value,
       avg_purchase_interval, std_purchase_interval, last_purchase_interval,
       avg_shopping_hour, weekend_purchase_ratio, distinct_item_count
FROM totals JOIN intervals USING (edition, customer_id)"""

# Build a single mart from the clean line items in the {lines} query.
MART_TEMPLATE = f"SELECT * EXCLUDE (edition) FROM ({VERSIONED_MARTS_TEMPLATE.format(lines='SELECT 0 AS edition, * FROM ({lines})')})"

CLEAN_LINES = CLEAN_LINES_TEMPLATE.format(rows="FROM retail_transactions")

DATED_LINES = f"""
SELECT *, invoice_date::DATE AS day, date_trunc('month', invoice_date)::DATE AS month,
       max(invoice_date::DATE) OVER () - invoice_date::DATE AS age
FROM ({CLEAN_LINES}) WHERE invoice_date IS NOT NULL"""

CUSTOMER_MART = MART_TEMPLATE.format(lines=CLEAN_LINES)

MART_90_DAYS_AGO = MART_TEMPLATE.format(lines=f"FROM ({DATED_LINES}) WHERE age >= 90")

PURCHASES = f"""
SELECT *, lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date NULLS FIRST, invoice_no)
              AS prev_invoice_date,
       (invoice_date::DATE - prev_invoice_date::DATE)::INTEGER AS days_since_last_purchase
FROM (SELECT DISTINCT customer_id, invoice_no, invoice_date FROM ({CLEAN_LINES}))"""

REJECTS_PER_MONTH = r"""
WITH distinct_rows AS (SELECT *, count(*) AS copies FROM retail_transactions GROUP BY ALL),
judged AS (
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month,
           CASE WHEN nth > 0 THEN 'repeat'
                WHEN invoice_no IS NULL THEN 'no_invoice'
                WHEN starts_with(invoice_no, 'C') THEN 'cancellation'
                WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
                WHEN coalesce(unit_price, 0) <= 0 OR NOT isfinite(unit_price) THEN 'bad_price'
                WHEN regexp_full_match(customer_id, ' *[0-9]{1,18}(\.0)? *') THEN 'clean'
                ELSE 'no_customer' END AS verdict
    FROM (SELECT *, unnest(range(copies)) AS nth FROM distinct_rows))
SELECT invoice_month, verdict, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY invoice_month) AS share
FROM judged GROUP BY 1, 2"""

CUSTOMER_RFM = f"""
SELECT customer_id, (max(max(invoice_date::DATE)) OVER () - max(invoice_date::DATE))::INTEGER AS recency,
       count(DISTINCT invoice_no) AS frequency, sum(total_amount) AS monetary, monetary / frequency AS avg_order_value
FROM ({CLEAN_LINES}) GROUP BY customer_id"""

INTERVAL_STATISTICS = f"""
SELECT customer_id, count(days) AS interval_count, avg(days) AS avg_purchase_interval,
       stddev_samp(days) AS std_purchase_interval,
       last(days ORDER BY invoice_date NULLS FIRST, invoice_no) AS last_purchase_interval
FROM (SELECT *, days_since_last_purchase AS days FROM ({PURCHASES})) GROUP BY customer_id"""

SHOPPING_TIMES = f"""
SELECT customer_id, count(*) AS line_count, avg(hour(invoice_date)) AS avg_shopping_hour,
       count(*) FILTER (isodow(invoice_date) >= 6) / count(*) AS weekend_purchase_ratio,
       count(DISTINCT stock_code) AS distinct_item_count
FROM ({CLEAN_LINES}) GROUP BY customer_id"""

LATEST_COUNTRIES = f"""
SELECT customer_id, first(country ORDER BY invoice_date DESC NULLS LAST, country) AS country
FROM ({CLEAN_LINES}) WHERE country <> 'nan' GROUP BY customer_id"""

MART_WITH_COUNTRY = f"SELECT * FROM ({CUSTOMER_MART}) LEFT JOIN ({LATEST_COUNTRIES}) USING (customer_id)"

INTERVAL_HEALTH = f"""
SELECT column_name, if(column_name = 'last_purchase_interval', 'int', 'double') AS data_type,
       count(cell) AS value_count, count(*) - count(cell) AS null_count, avg(cell) AS mean_value,
       stddev_samp(cell) AS stddev_value, min(cell) AS min_value, max(cell) AS max_value, count(*) AS total_customers
FROM ({CUSTOMER_MART})
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (avg_purchase_interval, std_purchase_interval, last_purchase_interval))
GROUP BY column_name"""

LINES_PER_SNAPSHOT = f"""
WITH dated AS ({DATED_LINES})
FROM (SELECT DISTINCT month AS edition FROM dated) JOIN dated ON month <= edition"""

MONTHLY_SNAPSHOTS = f"SELECT * RENAME (edition AS snapshot_month) FROM ({VERSIONED_MARTS_TEMPLATE.format(lines=LINES_PER_SNAPSHOT)})"

FEATURE_LIST = ", ".join(CYCLE_FEATURES)

# Round twice so that floating-point summation order does not affect ties.
FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT is_old, feature, cell, round(round(cell, 9), 6) AS rounded
    FROM (SELECT true AS is_old, * FROM ({MART_90_DAYS_AGO}) UNION ALL SELECT false, * FROM ({CUSTOMER_MART}))
    UNPIVOT (cell FOR feature IN ({FEATURE_LIST}))),
marts AS (
    SELECT feature, count(*) FILTER (is_old) AS old_customers, count(*) FILTER (NOT is_old) AS new_customers,
           avg(cell) FILTER (is_old) AS old_mean, avg(cell) FILTER (NOT is_old) AS new_mean
    FROM cells GROUP BY feature),
edges AS (
    SELECT feature, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS edges
    FROM (SELECT feature, list(rounded ORDER BY rounded) AS sorted FROM cells WHERE is_old GROUP BY feature)),
binned AS (
    SELECT feature, is_old, len(list_filter(edges, lambda edge: edge < rounded)) AS bin
    FROM cells JOIN edges USING (feature)
    UNION ALL
    SELECT feature, NULL, unnest(range(10)) FROM edges),
shares AS (
    SELECT feature, (count(*) FILTER (is_old) + 0.5) / (any_value(old_customers) + 5) AS was,
           (count(*) FILTER (NOT is_old) + 0.5) / (any_value(new_customers) + 5) AS is_now
    FROM binned JOIN marts USING (feature) GROUP BY feature, bin)
SELECT * FROM marts
JOIN (SELECT feature, sum((is_now - was) * ln(is_now / was)) AS psi FROM shares GROUP BY feature) USING (feature)"""

FEATURE_CORRELATIONS = f"""
WITH cells AS (
    FROM (FROM ({CUSTOMER_MART}) WHERE avg_purchase_interval > 0)
    UNPIVOT (cell FOR feature IN (avg_purchase_interval, {FEATURE_LIST})))
SELECT a.feature AS column_a, b.feature AS column_b, count(*) AS customers,
       nullif(corr(a.cell, b.cell), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b ON a.customer_id = b.customer_id AND a.feature < b.feature
GROUP BY 1, 2"""

LINES_WITH_TOPIC = CLEAN_LINES_TEMPLATE.format(
    rows=f"FROM retail_transactions UNION ALL FROM ({TOPIC_ROWS})"
)

MART_WITH_TOPIC = f"""
WITH stored AS ({CLEAN_LINES}), merged AS ({LINES_WITH_TOPIC})
SELECT *, CASE WHEN customer_id NOT IN (SELECT customer_id FROM stored WHERE invoice_date IS NOT NULL) THEN 'inserted'
               WHEN customer_id IN (SELECT customer_id FROM (FROM merged EXCEPT ALL FROM stored)) THEN 'updated'
               ELSE 'aged' END AS change_kind
FROM ({MART_TEMPLATE.format(lines="FROM merged")})"""

INVOICES = r"""
SELECT invoice_no, starts_with(invoice_no, 'C') AS is_cancellation, min(invoice_date) AS invoiced_at,
       count(*) AS line_count, count(DISTINCT customer) AS customers,
       CASE WHEN customers = 1 THEN min(customer) END AS customer_id,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS charged,
       coalesce(sum(-amount) FILTER (amount < 0), 0) AS credited,
       coalesce(sum(amount) FILTER (invoice_no NOT LIKE 'C%' AND quantity > 0 AND amount > 0 AND customer >= 0), 0)
           AS clean_amount
FROM (SELECT DISTINCT *, CASE WHEN isfinite(unit_price) THEN quantity * unit_price END AS amount,
             try_cast(regexp_extract(customer_id, '^ *([0-9]{1,18})(\.0)? *$', 1) AS BIGINT) AS customer
      FROM retail_transactions)
WHERE invoice_no IS NOT NULL GROUP BY invoice_no"""
