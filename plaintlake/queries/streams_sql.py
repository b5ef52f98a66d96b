"""DuckDB reference SQL for the expected output of the streaming jobs once all input has been processed."""

from plaintlake.queries.shared_sql import (
    KEYED_BRONZE,
    SIMILARITY_SCORES,
    parse_timestamp_sql,
    ordered_merge_sql,
    date_trunc_utc,
)

STREAMED_SILVER = ordered_merge_sql(
    f"""
    SELECT *, ingested_at AS first_seen_at, ingested_at AS last_seen_at FROM ({KEYED_BRONZE})
    WHERE created_at IS NOT NULL AND load_id IN (SELECT load_id FROM load_audit WHERE status = 'success')
    """,
    "ingested_at, load_id, row_num",
)

STAGED_DAILY_COUNTS = f"""
    SELECT {date_trunc_utc("day", "created_at")} AS "day", product, count(*) AS row_count,
           count(DISTINCT number) + count(*) - count(number) AS complaint_count
    FROM (SELECT {parse_timestamp_sql("date_received")} AS created_at, product, nullif(complaint_id, '') AS number
          FROM staged_complaints)
    WHERE created_at IS NOT NULL GROUP BY ALL
"""

COMPLAINT_STATUS = """
    SELECT feedback_id, count(*) AS deliveries,
           min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
           arg_max(load_id, turn) AS last_load_id, arg_max(channel, turn) AS channel, arg_max(rating, turn) AS rating,
           min(ingested_at) FILTER (trim(text, ' ') <> '') AS narrative_since
    FROM (SELECT *, row_number() OVER (ORDER BY ingested_at, load_id, row_num) AS turn FROM bronze_feedback)
    WHERE feedback_id IS NOT NULL GROUP BY feedback_id
"""

REJECT_RATES = """
    WITH records AS (
        SELECT ingested_at AS moment, false AS rejected FROM bronze_feedback
        UNION ALL SELECT rejected_at, true FROM bronze_rejects
    )
    SELECT to_timestamp(quarter_day * 21600) AS window_start, count(*) FILTER (NOT rejected) AS accepted_rows,
           count(*) FILTER (rejected) AS rejected_rows,
           rejected_rows / count(*) AS reject_rate, reject_rate > 0.3 AS is_alert
    FROM (SELECT floor(epoch(moment) / 21600) - unnest([0, 1, 2, 3]) AS quarter_day, rejected FROM records)
    GROUP BY quarter_day
"""

SAVED_SEARCH_ALERTS = f"""
    SELECT request_id, doc_id, count(*) AS matching_chunks, max(score) AS best_score,
           first(chunk_id ORDER BY score DESC, chunk_id) AS best_chunk_id
    FROM ({SIMILARITY_SCORES}) WHERE score >= 0.8 GROUP BY request_id, doc_id
"""
