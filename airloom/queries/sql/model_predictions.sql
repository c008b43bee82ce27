-- Every feature row under each model of its series, and the history's target rows under the shared model.
WITH RECURSIVE nodes AS (
    SELECT model_id, tree_no, generate_subscripts(tree, 1) - 1 AS node_no, unnest(tree, recursive := true)
    FROM (SELECT model_id, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree FROM station_models)
), cases AS MATERIALIZED (
    SELECT row_number() OVER () AS case_no, * FROM (
        SELECT v.*, model_id FROM input_vectors v JOIN station_models USING (estacion, magnitud)
        UNION
        SELECT v.*, model_id FROM input_vectors v JOIN shared_model ON snapshot_ts IS NULL AND magnitud = 12
    )
), walk AS (
    SELECT case_no, nodes.* FROM cases JOIN nodes USING (model_id) WHERE node_no = 0
    UNION ALL
    SELECT case_no, nodes.*
    FROM (
        SELECT case_no, walk.model_id, tree_no,
               CASE WHEN features[list_position(
                        ['vv', 'dv', 't', 'hr', 'pb', 'p', 'hour_sin', 'hour_cos', 'month_sin', 'month_cos',
                         'weekend', 'valor_lag1', 'valor_lag3', 'valor_lag12', 'valor_lag24', 'valor_roll3',
                         'valor_roll12', 'valor_roll24', 'valor_std3', 'valor_std6', 'valor_std12',
                         'valor_std24', 'valor_diff1', 'valor_diff24', 'vv_lag1', 'dv_lag1', 'dow_sin',
                         'dow_cos'], feature)] <= threshold
                    THEN left_node ELSE right_node END AS node_no
        FROM walk JOIN cases USING (case_no)
        WHERE feature IS NOT NULL
    )
    JOIN nodes USING (model_id, tree_no, node_no)
)
SELECT snapshot_ts, estacion, magnitud, ts, model_id, valor AS y_real, y_pred
FROM cases
JOIN (SELECT case_no, avg(leaf_value) AS y_pred FROM walk WHERE feature IS NULL GROUP BY ALL) USING (case_no)
