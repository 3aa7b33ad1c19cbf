"""DuckDB SQL reference implementation of the model export, used in tests to verify the Spark job."""

from repurchase.marketing.sql import TREE_TRAVERSAL_TEMPLATE
from repurchase.mart.sql import CUSTOMER_MART
from repurchase.schemas import CYCLE_FEATURES

EXPORTED_TREES = f"""
{TREE_TRAVERSAL_TEMPLATE.format(mart=CUSTOMER_MART)}
SELECT (row_number() OVER (ORDER BY tree_id) - 1)::INTEGER AS tree_no,
       list_transform(nodes, lambda n: if(n.feature IS NULL, -1, n.left_child)) AS left_children,
       list_transform(nodes, lambda n: if(n.feature IS NULL, -1, n.right_child)) AS right_children,
       list_transform(nodes, lambda n: coalesce(list_position({list(CYCLE_FEATURES)}, n.feature) - 1, 0))
           AS split_indices,
       list_transform(nodes, lambda n: if(n.feature IS NULL, n.node_value, n.threshold)) AS split_conditions,
       mean_output
FROM cycle_model_trees
LEFT JOIN (SELECT tree_id, avg(node.node_value) AS mean_output FROM walk WHERE node.feature IS NULL GROUP BY 1)
USING (tree_id)"""
