"""DuckDB SQL reference implementations of the ingestion queries. Tests compare the Spark results against them."""

EXPORT_VERDICTS = r"""
WITH split AS (
    SELECT file_name, line_text,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){8}') AS well_shaped,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
               lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS f
    FROM retail_export)
SELECT file_name, f,
       CASE WHEN line_text IN ('', 'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country')
                THEN 'skipped'
            WHEN NOT well_shaped THEN 'bad_shape'
            WHEN try_cast(f[4] AS INTEGER) IS NULL OR NOT regexp_full_match(f[4], ' *[+-]?\d+ *') THEN 'bad_quantity'
            WHEN NOT regexp_full_match(f[6], ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN 'bad_price'
            ELSE 'sent' END AS verdict
FROM split"""

PUBLISHED_MESSAGES = f"""
SELECT f[1] AS invoice_no, f[2] AS stock_code, f[3] AS description, f[4]::INTEGER AS quantity, f[5] AS invoice_date,
       f[6]::DOUBLE AS unit_price, f[7] AS customer_id, f[8] AS country
FROM ({EXPORT_VERDICTS}) WHERE verdict = 'sent'"""

LINES_PER_EXPORT_FILE = f"""
SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (verdict = 'skipped') AS skipped_lines,
       count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
       count(*) FILTER (verdict = 'bad_quantity') AS bad_quantity,
       count(*) FILTER (verdict = 'bad_price') AS bad_price,
       count(*) FILTER (verdict = 'sent') AS sent_messages
FROM ({EXPORT_VERDICTS}) GROUP BY file_name"""

PARSED_MESSAGES = r"""
WITH texts AS (SELECT *, try(decode(payload)) AS body FROM retail_messages),
objects AS (SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS j FROM texts),
dated AS (
    SELECT *, CASE WHEN regexp_full_match(j ->> 'invoice_date', '\d{4}-\d\d-\d\d \d\d?:\d\d')
                   THEN try_strptime(j ->> 'invoice_date', '%Y-%m-%d %-H:%M') END AS sold_at
    FROM objects)
SELECT topic_partition, topic_offset, received_at, payload, j IS NULL AS malformed,
       j ->> 'invoice_no' AS invoice_no, j ->> 'stock_code' AS stock_code, j ->> 'description' AS description,
       CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(j ->> 'quantity' AS INTEGER) END AS quantity,
       sold_at AS invoice_date,
       CASE WHEN json_type(j, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND NOT contains(j ->> 'unit_price', 'Infinity')
            THEN try_cast(j ->> 'unit_price' AS DOUBLE) END AS unit_price,
       j ->> 'customer_id' AS customer_id, j ->> 'country' AS country, sold_at AS invoice_ts
FROM dated"""

POSITIONED_TOPIC_ROWS = (
    f"SELECT * EXCLUDE (received_at, payload, malformed) FROM ({PARSED_MESSAGES})"
)

TOPIC_ROWS = (
    f"SELECT * EXCLUDE (topic_partition, topic_offset) FROM ({POSITIONED_TOPIC_ROWS})"
)

HOURLY_TRAFFIC = """
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS messages, sum(size)::BIGINT AS payload_bytes,
       max(size)::INTEGER AS max_payload_bytes, max(in_minute) AS peak_per_minute
FROM (SELECT received_at, coalesce(octet_length(payload), 0) AS size,
             count(*) OVER (PARTITION BY date_trunc('minute', received_at)) AS in_minute
      FROM retail_messages)
GROUP BY 1"""

OFFSET_GAPS = """
SELECT topic_partition, lag(topic_offset) OVER w + 1 AS first_missing, topic_offset - 1 AS last_missing,
       topic_offset - lag(topic_offset) OVER w - 1 AS missing_count,
       lag(received_at) OVER w AS received_before, received_at AS received_after
FROM retail_messages
WINDOW w AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY missing_count > 0"""

LATENESS_BANDS = f"""
WITH late AS (
    SELECT topic_partition,
           date_diff('minute', invoice_date,
                     max(invoice_date) OVER (PARTITION BY topic_partition ORDER BY topic_offset)) AS minutes
    FROM ({PARSED_MESSAGES}))
SELECT topic_partition,
       CASE WHEN minutes IS NULL THEN 'undated' WHEN minutes = 0 THEN 'in_order' WHEN minutes <= 60 THEN 'hour'
            WHEN minutes <= 1440 THEN 'day' WHEN minutes <= 10080 THEN 'week' ELSE 'longer' END AS band,
       count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY topic_partition) AS share,
       max(minutes) AS max_minutes_late
FROM late GROUP BY 1, 2"""

TOPIC_TABLE_RECONCILIATION = f"""
WITH sides AS (SELECT *, true AS on_topic FROM ({TOPIC_ROWS}) UNION ALL SELECT *, false FROM retail_transactions),
lines AS (
    SELECT * EXCLUDE (on_topic), count(*) FILTER (on_topic) AS sent, count(*) FILTER (NOT on_topic) AS kept
    FROM sides GROUP BY ALL)
SELECT invoice_date::DATE AS invoice_day, sum(sent)::BIGINT AS topic_rows, sum(kept)::BIGINT AS stored_rows,
       count(*) FILTER (sent > 0 AND kept > 0) AS matched_lines, count(*) FILTER (kept = 0) AS topic_only_lines,
       count(*) FILTER (sent = 0) AS stored_only_lines
FROM lines GROUP BY 1 HAVING sum(sent) > 0"""

MERGED_TABLE = f"""
SELECT *, false AS inserted FROM retail_transactions
UNION ALL
SELECT *, true FROM (FROM ({TOPIC_ROWS}) EXCEPT FROM retail_transactions)
WHERE coalesce(invoice_no, stock_code, description, customer_id, country) IS NOT NULL
   OR coalesce(quantity, unit_price) IS NOT NULL OR invoice_date IS NOT NULL"""

COMPACTED_MONTHS = """
SELECT coalesce(strftime(invoice_date, '%Y-%m'), 'undated') AS invoice_month, sum(copies)::BIGINT AS source_rows,
       count(*) AS kept_rows, sum(copies - 1)::BIGINT AS removed_rows,
       coalesce(sum(quantity), 0)::BIGINT AS kept_quantity
FROM (SELECT *, count(*) AS copies FROM retail_transactions GROUP BY ALL) GROUP BY 1"""

COLUMN_PROFILE = """
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM retail_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))),
numbers AS (
    SELECT *, CASE WHEN column_name IN ('quantity', 'unit_price') THEN cell::DOUBLE END AS number,
           CASE WHEN isfinite(number) THEN number END AS finite
    FROM cells)
SELECT column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (lower(trim(cell, ' ')) IN ('', 'nan', 'none', 'null') OR isinf(number)) AS placeholder_count,
       count(DISTINCT cell) AS distinct_count, min(finite) AS min_value, max(finite) AS max_value,
       avg(finite) AS mean_value, stddev_samp(finite) AS stddev_value
FROM numbers GROUP BY column_name"""

DATABASE_TOPIC_ROWS = f"""
SELECT * REPLACE (CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price) FROM ({POSITIONED_TOPIC_ROWS})"""
