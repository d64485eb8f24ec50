SELECT table_name, loaded_at, load_id, row_count, count(*) OVER entries AS loads,
    coalesce(sum(row_count) OVER entries, 0)::BIGINT AS total_rows
FROM load_log
WINDOW entries AS (PARTITION BY table_name)
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY loaded_at DESC, load_id DESC) = 1
