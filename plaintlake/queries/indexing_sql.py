"""DuckDB SQL equivalents of the indexing queries that do not return vectors."""

from plaintlake.queries.shared_sql import chunks_of

NARRATIVE_CHUNKS = f"""
    SELECT doc_id, chunk_id, start_offset, chunk_chars, chunk_text
    FROM ({chunks_of("SELECT feedback_key AS doc_id, text AS body FROM feedback_textual")})
"""

VECTOR_INDEX_COVERAGE = f"""
    WITH slots AS (FROM ({NARRATIVE_CHUNKS}) FULL JOIN chunk_vectors USING (doc_id, chunk_id))
    SELECT doc_id, count(chunk_text) AS expected_chunks, count(embedding) AS stored_chunks,
           count(chunk_text) FILTER (embedding IS NULL) AS missing_chunks,
           count(embedding) FILTER (chunk_text IS NULL) AS surplus_chunks,
           count(*) FILTER (list_min(embedding) = 0 AND list_max(embedding) = 0) AS zero_vectors,
           CASE WHEN count(in_silver) = 0 THEN 'orphan'
                WHEN missing_chunks = 0 AND surplus_chunks = 0 THEN 'complete'
                WHEN stored_chunks = 0 THEN 'unindexed'
                ELSE 'stale' END AS verdict
    FROM slots FULL JOIN (SELECT feedback_key AS doc_id, true AS in_silver FROM feedback_textual) USING (doc_id)
    GROUP BY doc_id
"""
