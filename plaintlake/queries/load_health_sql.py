"""DuckDB SQL equivalents of the load health queries."""

from plaintlake.queries.shared_sql import parse_timestamp_sql, date_trunc_utc

_LOAD_ROW_COUNTS = """
    SELECT *, (SELECT count(*) FROM bronze_feedback b WHERE b.load_id = l.load_id) AS bronze_rows,
              (SELECT count(*) FROM bronze_rejects r WHERE r.load_id = l.load_id) AS reject_rows
    FROM (SELECT load_id FROM load_audit UNION SELECT load_id FROM bronze_feedback
          UNION SELECT load_id FROM bronze_rejects) l
    LEFT JOIN load_audit USING (load_id)
"""

LAYER_ROW_COUNTS = """
    SELECT 'staged_complaints' AS table_name, count(*) AS row_count FROM staged_complaints
    UNION ALL SELECT 'bronze_feedback', count(*) FROM bronze_feedback
    UNION ALL SELECT 'bronze_rejects', count(*) FROM bronze_rejects
    UNION ALL SELECT 'feedback_textual', count(*) FROM feedback_textual
    UNION ALL SELECT 'feedback_nontextual', count(*) FROM feedback_nontextual
    UNION ALL SELECT 'chunk_vectors', count(*) FROM chunk_vectors
"""

RECONCILED_LOADS = f"""
    SELECT load_id, status, bronze_rows, reject_rows, rowcount_in - bronze_rows - reject_rows AS unexplained_rows,
           CASE WHEN status IS NULL THEN 'unaudited'
                WHEN status <> 'success' THEN 'unfinished'
                WHEN rowcount_in IS NULL OR rowcount_bronze IS NULL THEN 'uncounted'
                WHEN rowcount_bronze = bronze_rows AND unexplained_rows = 0 THEN 'balanced'
                WHEN bronze_rows = 0 AND reject_rows = 0 THEN 'gone'
                ELSE 'mismatch' END AS verdict
    FROM ({_LOAD_ROW_COUNTS})
"""

CLEANED_LOADS = f"""
    SELECT load_id, if(abandoned, 'error', status) AS status, if(abandoned, 'abandoned', error) AS error,
           if(abandoned, TIMESTAMPTZ '2025-01-01 00:00:00+00', finished_at) AS finished_at,
           if(failed, bronze_rows, 0) AS bronze_removed, if(failed, 0, bronze_rows) AS bronze_kept,
           if(failed, reject_rows, 0) AS rejects_removed, if(failed, 0, reject_rows) AS rejects_kept
    FROM (SELECT *, status = 'started' AND started_at < TIMESTAMPTZ '2024-12-31 00:00:00+00' AS abandoned,
                 abandoned OR status = 'error' AS failed
          FROM ({_LOAD_ROW_COUNTS}))
"""

REJECT_REASONS = f"""
    SELECT load_id, error_code, count(*) AS rejected_rows, any_value(bronze_rows + reject_rows) AS load_rows,
           rejected_rows / load_rows AS rejected_share
    FROM (SELECT load_id, unnest(list_distinct(string_split(reason, ','))) AS error_code FROM bronze_rejects)
    JOIN ({_LOAD_ROW_COUNTS}) USING (load_id)
    WHERE error_code <> '' GROUP BY load_id, error_code
"""

REPLAYED_REJECTS = f"""
    SELECT load_id, nullif(raw_record ->> '/Complaint ID', '') AS feedback_id, {parse_timestamp_sql("received")} AS created_at,
           nullif(raw_record ->> '/ZIP code', '') AS user_id, nullif(raw_record ->> '/Submitted via', '') AS channel,
           nullif(raw_record ->> '/Consumer complaint narrative', '') AS text,
           nullif(raw_record ->> '/_synthetic_text', '') AS synthetic_summary, created_at IS NOT NULL AS recovered
    FROM (SELECT *, raw_record ->> '/Date received' AS received FROM bronze_rejects)
"""

FIELD_DRIFT = """
    WITH loads AS (
        SELECT load_id, lag(load_id) OVER (ORDER BY min(ingested_at), load_id) AS earlier
        FROM bronze_feedback GROUP BY load_id
    ), fields AS (
        SELECT load_id, entry.key AS field_name, count(*) AS present_rows, count(nullif(entry.value, '')) AS filled_rows
        FROM (SELECT load_id, unnest(map_entries(payload::JSON::MAP(VARCHAR, VARCHAR))) AS entry FROM bronze_feedback)
        GROUP BY ALL
    ), inherited AS (
        SELECT l.load_id, field_name, true AS had FROM loads l JOIN fields f ON f.load_id = l.earlier
    )
    SELECT load_id, field_name, coalesce(present_rows, 0) AS present_rows, coalesce(filled_rows, 0) AS filled_rows,
           CASE WHEN had AND present_rows > 0 THEN 'kept' WHEN had THEN 'dropped' ELSE 'added' END AS drift
    FROM fields FULL JOIN inherited USING (load_id, field_name)
"""

LATE_ARRIVALS = f"""
    SELECT ingest_day, count(*) AS row_count, count(*) - count(lag) AS undated_rows,
           count(*) FILTER (lag > 30) AS late_rows, median(lag::DOUBLE) AS median_lag_days, max(lag) AS max_lag_days,
           count(DISTINCT created_day) AS days_touched
    FROM (SELECT {date_trunc_utc("day", "ingested_at")} AS ingest_day, {date_trunc_utc("day", "created_at")} AS created_day,
                 (epoch_ms(ingest_day) - epoch_ms(created_day)) // 86400000 AS lag
          FROM bronze_feedback)
    GROUP BY ingest_day
"""

REDELIVERY_CHANGES = """
    SELECT feedback_id, row_number() OVER deliveries AS delivery_no, load_id, row_num,
           lag(load_id) OVER deliveries AS previous_load_id,
           created_at IS DISTINCT FROM lag(created_at) OVER deliveries AS created_at_changed,
           user_id IS DISTINCT FROM lag(user_id) OVER deliveries AS user_id_changed,
           channel IS DISTINCT FROM lag(channel) OVER deliveries AS channel_changed,
           rating IS DISTINCT FROM lag(rating) OVER deliveries AS rating_changed,
           text IS DISTINCT FROM lag(text) OVER deliveries AS text_changed
    FROM bronze_feedback JOIN load_audit USING (load_id)
    WHERE feedback_id IS NOT NULL AND status = 'success'
    WINDOW deliveries AS (PARTITION BY feedback_id ORDER BY ingested_at, load_id, row_num)
    QUALIFY delivery_no > 1
"""
