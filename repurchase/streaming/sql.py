"""DuckDB reference queries for the final state of the streaming tables. Tests compare the Spark jobs against them."""

from repurchase.ingest.sql import PARSED_MESSAGES, TOPIC_ROWS
from repurchase.marketing.sql import REQUESTS, SCORES
from repurchase.mart.sql import CLEAN_LINES, CLEAN_LINES_TEMPLATE, MART_TEMPLATE

QUARANTINED_MESSAGES = f"""
SELECT topic_partition, topic_offset,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
            WHEN malformed THEN 'malformed'
            WHEN invoice_no IS NULL THEN 'no_invoice'
            WHEN quantity IS NULL THEN 'bad_quantity'
            WHEN unit_price IS NULL OR NOT isfinite(unit_price) THEN 'bad_price'
            WHEN invoice_date IS NULL THEN 'bad_date' END AS reason,
       payload
FROM ({PARSED_MESSAGES}) WHERE reason IS NOT NULL"""

STREAMED_LINES = CLEAN_LINES_TEMPLATE.format(rows=TOPIC_ROWS)

STREAMED_MART = MART_TEMPLATE.format(lines=STREAMED_LINES)

SHOPPING_SESSIONS = f"""
WITH lines AS ({STREAMED_LINES}),
times AS (
    SELECT *, invoice_date - lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS pause
    FROM (SELECT DISTINCT customer_id, invoice_date FROM lines WHERE invoice_date IS NOT NULL)),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY customer_id ORDER BY invoice_date) AS visit
    FROM times)
SELECT customer_id, min(invoice_date) AS session_start, max(invoice_date) AS session_end,
       count(DISTINCT invoice_no) AS invoices, count(*) AS line_count, sum(total_amount) AS revenue
FROM lines JOIN numbered USING (customer_id, invoice_date) GROUP BY customer_id, visit"""

TOP_PRODUCTS = f"""
SELECT period_start, stock_code,
       row_number() OVER (PARTITION BY period_start ORDER BY sum(quantity) DESC, stock_code)::INTEGER AS sales_rank,
       sum(quantity)::BIGINT AS units, sum(total_amount) AS revenue
FROM (SELECT *, invoice_date::DATE - unnest(range(7))::INTEGER AS period_start FROM ({STREAMED_LINES}))
WHERE period_start IS NOT NULL AND stock_code IS NOT NULL
GROUP BY period_start, stock_code QUALIFY sales_rank <= 10"""

CUSTOMER_REACTIVATIONS = f"""
SELECT customer_id, -remaining_days AS days_overdue, min(invoice_date) AS comeback_at,
       first(invoice_no ORDER BY invoice_date, invoice_no) AS invoice_no, sum(total_amount) AS revenue_since
FROM ({STREAMED_LINES}) JOIN ({SCORES}) USING (customer_id)
WHERE remaining_days < 0 AND invoice_date > (SELECT max(invoice_date) FROM ({CLEAN_LINES}))
GROUP BY 1, 2"""

REQUEST_CONVERSIONS = f"""
SELECT request_id, r.customer_id, requested_at, invoice_date IS NOT NULL AS converted, invoice_date AS purchased_at,
       invoice_no
FROM ({REQUESTS}) r
LEFT JOIN ({STREAMED_LINES}) l
  ON l.customer_id = r.customer_id AND invoice_date > requested_at AND invoice_date <= requested_at + INTERVAL 72 HOUR
WHERE r.customer_id IS NOT NULL AND requested_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY invoice_date, invoice_no) = 1"""

INACTIVITY_ALERTS = f"""
SELECT customer_id, day AS last_purchase_day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS returned_day,
       (coalesce(returned_day, max(day) OVER ()) - day)::INTEGER AS silent_days
FROM (SELECT DISTINCT customer_id, invoice_date::DATE AS day FROM ({STREAMED_LINES}) WHERE invoice_date IS NOT NULL)
QUALIFY silent_days > 30"""
