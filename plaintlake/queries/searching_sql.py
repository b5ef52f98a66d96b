"""DuckDB reference SQL for the exact searches over stored vectors."""

from plaintlake.queries.shared_sql import SIMILARITY_SCORES, date_trunc_utc

_HIT_RANK = "row_number() OVER (PARTITION BY request_id ORDER BY score DESC, doc_id, chunk_id) AS hit_rank"

NEAREST_CHUNKS = f"""
    SELECT request_id, {_HIT_RANK}, doc_id, chunk_id, score, feedback_id, created_at, company, product, issue
    FROM ({SIMILARITY_SCORES}) LEFT JOIN feedback_textual ON feedback_key = doc_id QUALIFY hit_rank <= 10
"""

NEAREST_FILTERED_CHUNKS = f"""
    SELECT request_id, {_HIT_RANK}, doc_id, chunk_id, score, created_at, t.company, t.product
    FROM ({SIMILARITY_SCORES}) JOIN feedback_textual t ON feedback_key = doc_id JOIN search_requests r USING (request_id)
    WHERE (r.company IS NULL OR r.company = t.company) AND (r.product IS NULL OR r.product = t.product)
      AND (created_from IS NULL OR created_at >= created_from)
      AND (created_before IS NULL OR created_at < created_before)
    QUALIFY hit_rank <= 10
"""

BEST_COMPLAINTS = f"""
    SELECT request_id, {_HIT_RANK}, doc_id, chunk_id, score
    FROM (FROM ({SIMILARITY_SCORES}) QUALIFY row_number() OVER (PARTITION BY request_id, doc_id ORDER BY score DESC, chunk_id) = 1)
    QUALIFY hit_rank <= 10
"""

CONTEXT_PASSAGES = f"""
    SELECT request_id, doc_id, min(chunk_id) AS first_chunk_id, max(chunk_id) AS last_chunk_id,
           max(score) AS best_score, feedback_id,
           substr(text, 680 * first_chunk_id + 1, 680 * (last_chunk_id - first_chunk_id) + 800) AS passage
    FROM (SELECT h.*, text, chunk_id - row_number() OVER (PARTITION BY request_id, doc_id ORDER BY chunk_id) AS run
          FROM ({NEAREST_CHUNKS}) h JOIN feedback_textual ON feedback_key = doc_id
          WHERE (chunk_id = 0 AND text <> '') OR (chunk_id > 0 AND length(text) > 680 * chunk_id + 120))
    GROUP BY request_id, doc_id, run, feedback_id, text
"""

MATCH_TRENDS = f"""
    SELECT request_id, {date_trunc_utc("month", "created_at")} AS month_start, product, count(DISTINCT doc_id) AS match_count,
           max(score) AS best_score
    FROM ({SIMILARITY_SCORES}) JOIN feedback_textual ON feedback_key = doc_id WHERE score >= 0.7 GROUP BY ALL
"""
