"""DuckDB SQL equivalents of the loading queries that read tables rather than files."""

from plaintlake.queries.shared_sql import parse_timestamp_sql

NORMALIZED_TIMESTAMPS = f"""
    SELECT complaint_id, date_received, {parse_timestamp_sql("date_received")} AS created_at FROM staged_complaints
"""

VALIDATED_STAGING = rf"""
    SELECT complaint_id,
           coalesce(regexp_matches(consumer_complaint_narrative, '[^\s\pZ\x0b\x1c-\x1f\x85]'), false) AS has_text,
           CASE WHEN NOT has_text THEN nullif(concat_ws(', ',
               'Product=' || nullif(product, ''), 'Sub-product=' || nullif(sub_product, ''),
               'Issue=' || nullif(issue, ''), 'Sub-issue=' || nullif(sub_issue, ''), 'Company=' || nullif(company, ''),
               'State=' || nullif(state, ''), 'Submitted via=' || nullif(submitted_via, '')
           ), '') END AS synthetic_summary,
           nullif(concat_ws(',',
               CASE WHEN undated AND date_received IS NOT NULL THEN 'created_at_parse_fail' END,
               CASE WHEN undated THEN 'required_missing:created_at' END,
               CASE WHEN coalesce(consumer_complaint_narrative, '') = '' THEN 'required_missing:text' END
           ), '') AS reason
    FROM (SELECT *, {parse_timestamp_sql("date_received")} IS NULL AS undated FROM staged_complaints)
"""

EXPORTED_STAGING = "SELECT * FROM staged_complaints"

STORED_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, table_name, column_name, ordinal_position::BIGINT AS column_position,
           replace(lower(split_part(data_type, ' ', 1)), 'varchar', 'string') AS data_type, filled_rows
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows)
    JOIN information_schema.columns USING (column_name) WHERE table_name = '{table}'
    """
    for layer, tables in {
        "util": ["load_audit"],
        "bronze": ["staged_complaints", "bronze_feedback", "bronze_rejects"],
        "silver": ["feedback_textual", "feedback_nontextual"],
    }.items()
    for table in tables
)
