"""DuckDB reference SQL for the reporting queries."""

from plaintlake.queries.shared_sql import (
    ALL_FEEDBACK,
    KEYED_BRONZE,
    LATEST_LOAD,
    date_trunc_utc,
)

_DAY = date_trunc_utc("day", "created_at")

SILVER_FEEDBACK = "SELECT * EXCLUDE (company, product, issue) FROM feedback_textual"

RETRIEVAL_SOURCE = """
    SELECT feedback_key, feedback_id, created_at, company, product, issue, text AS body FROM feedback_textual
"""

DAILY_COUNTS = f'SELECT {_DAY} AS "day", count(*) AS feedback_count FROM feedback_textual GROUP BY ALL ORDER BY ALL'

RATING_DISTRIBUTION = "SELECT rating, count(*) AS n FROM feedback_textual GROUP BY ALL ORDER BY rating NULLS LAST"

DAILY_PRODUCT_COUNTS = f'SELECT {_DAY} AS "day", product, count(*) AS feedback_count FROM ({ALL_FEEDBACK}) GROUP BY ALL'

RECENT_PRODUCT_COUNTS = f"""
    SELECT row_number() OVER (ORDER BY day DESC, product NULLS LAST) AS place, *
    FROM ({DAILY_PRODUCT_COUNTS}) QUALIFY place <= 10
"""

VIEW_SIZES = " UNION ALL ".join(
    f"""SELECT '{view}' AS view_name, count(*) AS row_count, coalesce(sum({weight}), 0)::BIGINT AS feedback_total
        FROM ({view_sql})"""
    for view, weight, view_sql in [
        ("feedback", "1", SILVER_FEEDBACK),
        ("feedback_daily_counts", "feedback_count", DAILY_COUNTS),
        ("rating_distribution", "n", RATING_DISTRIBUTION),
        ("daily_product_counts", "feedback_count", DAILY_PRODUCT_COUNTS),
        ("rag_source_textual", "1", RETRIEVAL_SOURCE),
    ]
)

REFRESHED_COUNTS = f"""
    WITH inserted AS (
        SELECT created_at, product FROM ({KEYED_BRONZE}) ANTI JOIN ({ALL_FEEDBACK}) USING (kind, feedback_key)
        WHERE load_id IN ({LATEST_LOAD})
        QUALIFY row_number() OVER (PARTITION BY kind, feedback_key ORDER BY row_num) = 1
    )
    SELECT {_DAY} AS "day", product, count(*) FILTER (NOT added) AS count_before,
           count(*) FILTER (added) AS added_count, count(*) AS feedback_count
    FROM (SELECT created_at, product, false AS added FROM ({ALL_FEEDBACK}) UNION ALL SELECT *, true FROM inserted)
    GROUP BY ALL
"""

COMPANY_SCORECARD = """
    SELECT company, count(*) AS complaint_count,
           count(*) FILTER (trim(consumer_complaint_narrative, ' ') <> '') / count(*) AS narrative_share,
           count(*) FILTER (timely_response = 'Yes') / nullif(count(*) FILTER (timely_response IN ('Yes', 'No')), 0)
               AS timely_rate,
           count(*) FILTER (consumer_disputed = 'Yes') / nullif(count(*) FILTER (consumer_disputed IN ('Yes', 'No')), 0)
               AS dispute_rate,
           rank() OVER (ORDER BY count(*) DESC) AS volume_rank
    FROM (SELECT DISTINCT * FROM staged_complaints) GROUP BY company
"""

PRODUCT_ISSUE_ROLLUP = f"""
    SELECT (3 - grouping(month_start) - grouping(product) - grouping(issue))::BIGINT AS depth,
           month_start, product, issue, count(*) AS feedback_count, count(*) FILTER (kind = 'textual') AS textual_count,
           count(DISTINCT feedback_id) AS complaint_count
    FROM (SELECT *, {date_trunc_utc("month", "created_at")} AS month_start FROM ({ALL_FEEDBACK}))
    GROUP BY ROLLUP (month_start, product, issue) HAVING count(*) > 0
"""

TOP_ISSUES = f"""
    SELECT company, row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, issue) AS issue_rank, issue,
           count(*) AS feedback_count, count(*) / sum(count(*)) OVER (PARTITION BY company) AS company_share
    FROM ({ALL_FEEDBACK}) WHERE company <> '' AND issue <> '' GROUP BY company, issue QUALIFY issue_rank <= 3
"""

VOLUME_SPIKES = f"""
    WITH counts AS (SELECT *, epoch(day) / 86400 AS day_no FROM ({DAILY_PRODUCT_COUNTS})), looking_back AS (
        SELECT *, (SELECT coalesce(sum(b.feedback_count), 0) FROM counts b
                   WHERE b.product IS NOT DISTINCT FROM c.product AND c.day_no - b.day_no BETWEEN 1 AND 28) AS recent
        FROM counts c
    )
    SELECT product, day, feedback_count, recent / 28 AS trailing_mean,
           feedback_count >= 5 AND 28 * feedback_count > 3 * recent AND day_no - min(day_no) OVER () >= 28 AS is_spike
    FROM looking_back
"""
