"""DuckDB reference SQL for the bronze-to-silver promotion queries."""

from plaintlake.queries.shared_sql import (
    ALL_FEEDBACK,
    KEYED_BRONZE,
    LATEST_LOAD,
    UNDATED_LOADS,
    ordered_merge_sql,
)

LATEST_LOAD_ROWS = f"SELECT * FROM bronze_feedback WHERE load_id IN ({LATEST_LOAD})"

KEYED_ROWS = f"""
    SELECT load_id, row_num, kind, feedback_key, company, product, issue, synthetic_summary FROM ({KEYED_BRONZE})
"""

CHECKED_LOADS = f"""
    SELECT load_id, count(*) FILTER (kind = 'textual') AS textual_rows,
           count(*) FILTER (kind = 'nontextual') AS nontextual_rows, count(*) - count(created_at) AS undated_rows,
           count(*) FILTER (copy_no = 2) AS repeated_keys, count(*) FILTER (copy_no > 1) AS surplus_rows,
           undated_rows = 0 AND load_id IN (SELECT load_id FROM load_audit WHERE status = 'success') AS promotable
    FROM (SELECT *, row_number() OVER (PARTITION BY load_id, kind, feedback_key) AS copy_no FROM ({KEYED_BRONZE}))
    GROUP BY load_id
"""


def _silver_after_loads_sql(load_ids_sql: str, seen_at: str) -> str:
    source_sql = f"""
        SELECT *, 0 AS phase FROM ({ALL_FEEDBACK})
        UNION ALL BY NAME
        SELECT k.*, 1 AS phase, started_at, {seen_at} AS first_seen_at, {seen_at} AS last_seen_at
        FROM ({KEYED_BRONZE}) k JOIN load_audit USING (load_id) WHERE load_id IN ({load_ids_sql})
    """
    return ordered_merge_sql(source_sql, "phase, started_at, load_id, row_num")


SILVER_AFTER_LATEST_LOAD = _silver_after_loads_sql(
    LATEST_LOAD, "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
)

SILVER_AFTER_BACKLOG = _silver_after_loads_sql(
    f"SELECT load_id FROM load_audit WHERE status = 'success' EXCEPT {UNDATED_LOADS}",
    "started_at",
)

CHANGE_FEED = f"""
    WITH incoming AS (
        SELECT kind, feedback_key, count(*) AS source_rows, arg_max(channel, row_num) AS channel,
               arg_max(rating, row_num) AS rating, arg_max(synthetic_summary, row_num) AS summary
        FROM ({KEYED_BRONZE}) WHERE load_id IN ({LATEST_LOAD}) GROUP BY kind, feedback_key
    ), compared AS (
        SELECT kind, feedback_key, s.load_id IS NULL AS is_new, source_rows,
               s.channel AS old_channel, coalesce(i.channel, s.channel) AS new_channel,
               s.rating AS old_rating, coalesce(i.rating, s.rating) AS new_rating,
               s.synthetic_summary AS old_summary, coalesce(i.summary, s.synthetic_summary) AS new_summary
        FROM incoming i LEFT JOIN ({ALL_FEEDBACK}) s USING (kind, feedback_key)
    )
    SELECT kind, feedback_key,
           CASE WHEN is_new THEN 'inserted'
                WHEN old_channel IS DISTINCT FROM new_channel OR old_rating IS DISTINCT FROM new_rating
                  OR old_summary IS DISTINCT FROM new_summary THEN 'updated'
                ELSE 'seen' END AS change_type,
           * EXCLUDE (kind, feedback_key, is_new)
    FROM compared
"""

VERSION_HISTORY = f"""
    SELECT kind, feedback_key, feedback_id, row_number() OVER versions AS version_no, first_seen_at AS valid_from,
           lead(first_seen_at) OVER versions AS valid_to, valid_to IS NULL AS is_current
    FROM ({ALL_FEEDBACK})
    WINDOW versions AS (PARTITION BY feedback_id, CASE WHEN feedback_id IS NULL THEN [kind, feedback_key] END
                        ORDER BY first_seen_at, kind = 'textual', feedback_key)
"""

LINKED_CASES = """
    WITH RECURSIVE links AS (
        SELECT a.feedback_key AS here, b.feedback_key AS there
        FROM feedback_textual a JOIN feedback_textual b USING (feedback_id)
        UNION
        SELECT a.feedback_key, b.feedback_key
        FROM feedback_textual a JOIN feedback_textual b USING (text, user_id, company)
    ), reach AS (
        SELECT feedback_key, feedback_key AS reached FROM feedback_textual
        UNION
        SELECT feedback_key, there FROM reach JOIN links ON here = reached
    )
    SELECT feedback_key, case_key, count(*) OVER one_case AS case_rows, min(created_at) OVER one_case AS case_opened_at
    FROM (SELECT feedback_key, min(reached) AS case_key FROM reach GROUP BY feedback_key)
    JOIN feedback_textual USING (feedback_key)
    WINDOW one_case AS (PARTITION BY case_key)
"""
