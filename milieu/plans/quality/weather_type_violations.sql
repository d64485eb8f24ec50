-- uses: weather_nodes
SELECT batch_id, pos, column_name,
    replace(lower(json_type(node)), 'varchar', 'string') AS json_type, node::VARCHAR AS bad_value
FROM (
    UNPIVOT weather_nodes ON COLUMNS(* EXCLUDE (batch_id, pos, payload))
    INTO NAME column_name VALUE node
)
WHERE json_type(node) IN ('VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT')
    AND NOT regexp_full_match(node->>'$', '-?[0-9]+([.][0-9]+)?')
