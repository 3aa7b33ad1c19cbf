"""DuckDB reference SQL for the marketing queries. The tests validate the Spark jobs against it."""

from repurchase.mart.sql import (
    CUSTOMER_MART,
    DATED_LINES,
    FEATURE_LIST,
    LATEST_COUNTRIES,
    LINES_WITH_TOPIC,
    MART_90_DAYS_AGO,
    MART_TEMPLATE,
    MONTHLY_SNAPSHOTS,
)
from repurchase.schemas import CYCLE_FEATURES

# Defines the CTEs `mart`, `cells` and `walk`. `walk` lists every tree node visited for each customer in {mart}.
TREE_TRAVERSAL_TEMPLATE = f"""
WITH RECURSIVE mart AS MATERIALIZED ({{mart}}),
cells AS MATERIALIZED (
    SELECT customer_id, feature, feature_value FROM mart UNPIVOT (feature_value FOR feature IN ({FEATURE_LIST}))),
tree_nodes AS MATERIALIZED (
    SELECT tree_id, unnest(range(len(nodes))) AS place, unnest(nodes) AS node FROM cycle_model_trees),
walk AS (
    SELECT customer_id, tree_id, node, NULL::VARCHAR AS credited, 0::DOUBLE AS credit
    FROM mart JOIN tree_nodes ON place = 0
    UNION ALL
    SELECT w.customer_id, w.tree_id, n.node, w.node.feature, n.node.node_value - w.node.node_value
    FROM walk w
    JOIN cells c ON c.customer_id = w.customer_id AND c.feature = w.node.feature
    JOIN tree_nodes n ON n.tree_id = w.tree_id
     AND n.place = if(c.feature_value < w.node.threshold, w.node.left_child, w.node.right_child))"""

# Adds each customer's score columns to the {mart} query.
SCORING_TEMPLATE = f"""
{TREE_TRAVERSAL_TEMPLATE}
SELECT *, round_even(predicted_cycle - recency, 1) + 0 AS remaining_days,
       CASE WHEN remaining_days < 0 THEN 'Immediate Action Needed (Overdue)'
            WHEN remaining_days <= 3 THEN 'High Probability to Buy Soon' ELSE 'Stable' END AS marketing_status
FROM mart
JOIN (SELECT customer_id, sum(node.node_value) AS predicted_cycle FROM walk WHERE node.feature IS NULL GROUP BY 1)
USING (customer_id)"""

SCORED_MART = SCORING_TEMPLATE.format(mart=CUSTOMER_MART)

SCORES = f"SELECT customer_id, recency, predicted_cycle, remaining_days, marketing_status FROM ({SCORED_MART})"

CONTRIBUTIONS = f"""
{TREE_TRAVERSAL_TEMPLATE.format(mart=CUSTOMER_MART)}
SELECT customer_id, feature, feature_value, coalesce(credit, 0) AS contribution,
       (SELECT sum(nodes[1].node_value) FROM cycle_model_trees) AS base_value
FROM cells
LEFT JOIN (SELECT customer_id, credited AS feature, sum(credit) AS credit FROM walk GROUP BY ALL)
USING (customer_id, feature)"""

REQUESTS = r"""
SELECT DISTINCT request_id, requested_at,
       try_cast(regexp_extract(customer_id, '^ *([0-9]{1,18})(\.0)? *$', 1) AS BIGINT) AS customer_id
FROM prediction_requests"""

RESPONSES = f"""
SELECT request_id, customer_id,
       CASE WHEN customer_id IS NULL THEN 'invalid' WHEN recency IS NULL THEN 'not_found' ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN struct_pack(average_cycle_predicted := round_even(predicted_cycle, 1),
                                                 days_since_last_purchase := recency::DOUBLE,
                                                 expected_remaining_days := remaining_days) END AS prediction_results,
       marketing_status,
       printf(CASE WHEN remaining_days < 0 THEN 'This customer is %.1f days overdue for expected repurchase!'
                   WHEN remaining_days > 3 THEN 'Approximately %.1f days remaining until next purchase.'
                   ELSE 'This customer is expected to repurchase within approximately %.1f days.' END,
              abs(remaining_days)) AS message
FROM ({REQUESTS}) LEFT JOIN ({SCORES}) USING (customer_id)"""

DAILY_OUTCOMES = f"""
SELECT requested_at::DATE AS request_day, count(*) AS requests, count(recency) AS ok,
       count(customer_id) - count(recency) AS not_found, count(*) - count(customer_id) AS invalid,
       count(DISTINCT customer_id) AS customers
FROM ({REQUESTS}) LEFT JOIN ({CUSTOMER_MART}) USING (customer_id) GROUP BY 1"""

ACCURACY_BY_SEGMENT = f"""
WITH scored AS (SELECT frequency, avg_purchase_interval AS y, predicted_cycle AS p FROM ({SCORED_MART})),
segments AS (
    SELECT 'all' AS segment, y, p FROM scored
    UNION ALL
    SELECT 'positive', y, p FROM scored WHERE y > 0
    UNION ALL
    SELECT CASE WHEN frequency < 3 THEN 'up_to_2' WHEN frequency < 10 THEN '3_to_9' ELSE '10_or_more' END, y, p
    FROM scored WHERE y > 0)
SELECT segment, count(*) AS customers, avg(abs(y - p)) AS mae,
       1 - sum((y - p) ^ 2) / nullif(count(*) * var_pop(y), 0) AS r2, avg(y) AS mean_actual, avg(p) AS mean_predicted
FROM segments GROUP BY segment"""

BACKTEST = f"""
WITH dated AS ({DATED_LINES}),
waits AS (
    SELECT customer_id, min(day) - (SELECT max(day) FROM dated WHERE age >= 90) AS wait
    FROM dated WHERE age < 90 GROUP BY customer_id)
SELECT marketing_status, count(*) AS customers, count(wait) AS bought, count(*) FILTER (wait <= 3) AS bought_in_3,
       count(*) FILTER (wait <= 30) AS bought_in_30, avg(abs(wait - remaining_days)) AS mae_days
FROM ({SCORING_TEMPLATE.format(mart=MART_90_DAYS_AGO)}) LEFT JOIN waits USING (customer_id)
GROUP BY marketing_status"""

STATUS_CHANGES = f"""
SELECT customer_id, o.marketing_status AS old_status, n.marketing_status AS new_status,
       o.remaining_days AS old_remaining_days, n.remaining_days AS new_remaining_days
FROM ({SCORING_TEMPLATE.format(mart=MART_TEMPLATE.format(lines=LINES_WITH_TOPIC))}) n
LEFT JOIN ({SCORES}) o USING (customer_id)
WHERE o.marketing_status IS DISTINCT FROM n.marketing_status"""

# Scoring requires one row per customer_id, so each snapshot row gets a surrogate key.
NUMBERED_SNAPSHOTS = f"""
SELECT * RENAME (customer_id AS customer), row_number() OVER () AS customer_id FROM ({MONTHLY_SNAPSHOTS})"""

STATUS_TRANSITIONS = f"""
SELECT snapshot_month, from_status, marketing_status AS to_status, count(*) AS customers, sum(monetary) AS monetary
FROM (SELECT *, lag(marketing_status) OVER (PARTITION BY customer ORDER BY snapshot_month) AS from_status
      FROM ({SCORING_TEMPLATE.format(mart=NUMBERED_SNAPSHOTS)}))
GROUP BY 1, 2, 3"""

CAMPAIGN_LIST = f"""
SELECT customer_id, country,
       row_number() OVER (PARTITION BY country ORDER BY round(s.monetary, 2) DESC, customer_id)::INTEGER AS list_rank,
       round(s.monetary, 2) AS monetary, -remaining_days AS days_overdue
FROM ({SCORED_MART}) s LEFT JOIN ({LATEST_COUNTRIES}) USING (customer_id)
WHERE remaining_days < 0 QUALIFY list_rank <= 100"""

STATUS_SUMMARY = f"""
SELECT ['country_status', 'country', 'status', 'total'][grouping(country, marketing_status) + 1] AS level,
       country, marketing_status, count(*) AS customers, sum(monetary) AS monetary, avg(recency) AS avg_recency,
       avg(predicted_cycle) AS avg_predicted_cycle
FROM ({SCORED_MART}) LEFT JOIN ({LATEST_COUNTRIES}) USING (customer_id)
GROUP BY CUBE (country, marketing_status) HAVING count(*) > 0"""

REQUESTED_FEATURES = f"""
SELECT DISTINCT customer_id, recency IS NOT NULL AS found, {", ".join(CYCLE_FEATURES)}
FROM ({REQUESTS}) LEFT JOIN ({CUSTOMER_MART}) USING (customer_id) WHERE customer_id IS NOT NULL"""
