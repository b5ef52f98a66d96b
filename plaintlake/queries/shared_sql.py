"""Shared SQL fragments for the ``*_sql`` modules, which reimplement the queries in DuckDB as a cross-check.

The statements expect each table to be registered as a view of the same name. They favour readability over performance.
"""


def date_trunc_utc(unit: str, column: str) -> str:
    return f"(date_trunc('{unit}', {column} AT TIME ZONE 'UTC')::TIMESTAMP AT TIME ZONE 'UTC')"


def strip_whitespace_sql(column: str) -> str:
    return rf"regexp_replace({column}, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')"


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses a string column as a timestamp, yielding null for invalid values."""
    trimmed = strip_whitespace_sql(column)
    without_z = f"replace({trimmed}, 'Z', '')"
    hour_minute_pattern = r"([01]?\d|2[0-3]):[0-5]?\d"
    second_pattern = r":[0-5]?\d"
    year_first_pattern = rf"\d{{4}}-\d\d?-\d\d?( {hour_minute_pattern}{second_pattern}|T{hour_minute_pattern}{second_pattern}(\.\d{{1,6}})?)?"
    month_first_pattern = rf"\d\d?/\d\d?/\d{{4}}( {hour_minute_pattern})?"
    iso_pattern = (
        r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?"
    )
    return rf"""CASE
        WHEN regexp_matches({without_z}, '^0000|/0000') THEN NULL
        WHEN regexp_full_match({without_z}, '{year_first_pattern}|{month_first_pattern}')
        THEN try_strptime(replace({without_z}, 'T', ' '),
            ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f', '%m/%d/%Y', '%m/%d/%Y %H:%M']) AT TIME ZONE 'UTC'
        WHEN regexp_full_match({trimmed}, '{iso_pattern}')
        THEN try_cast(left({trimmed}, 16)
            || coalesce(nullif(regexp_extract({trimmed}, '^.{{16}}(:[\d.]+)', 1), ''), ':00')
            || coalesce(nullif(regexp_extract({trimmed}, '[+-]\d\d:\d\d$'), ''), '+00') AS TIMESTAMPTZ)
    END"""


def chunks_of(documents_sql: str) -> str:
    """Return SQL that explodes each document into one row per chunk of its ``body``."""
    return f"""
        SELECT * EXCLUDE (body), start_offset // 680 AS chunk_id, substr(body, start_offset + 1, 800) AS chunk_text,
               length(chunk_text) AS chunk_chars
        FROM (SELECT *, unnest(range(0, length(body), 680)) AS start_offset FROM ({documents_sql}))
        WHERE start_offset = 0 OR start_offset + 120 < length(body)
    """


def cosine_similarity_sql(left: str, right: str) -> str:
    def dot(a: str, b: str) -> str:
        return f"list_dot_product({a}::DOUBLE[], {b}::DOUBLE[])"

    return f"coalesce(round({dot(left, right)} / nullif(sqrt({dot(left, left)} * {dot(right, right)}), 0), 6), 0)"


ALL_FEEDBACK = """
    SELECT 'textual' AS kind, * FROM feedback_textual
    UNION ALL BY NAME
    SELECT 'nontextual' AS kind, * FROM feedback_nontextual
"""

KEYED_BRONZE = """
    SELECT load_id, row_num, ingested_at, feedback_id, created_at, user_id, channel, firm AS company,
           if(narrated, 'textual', 'nontextual') AS kind,
           sha256(if(narrated, concat(text, '|', moment, '|', user_id, '|', feedback_id, '|', firm),
                               concat(moment, '|', user_id, '|', feedback_id, '|', firm, '|', line))) AS feedback_key,
           coalesce(line, payload ->> '/Sub-product', payload ->> '/sub_product') AS product,
           coalesce(payload ->> '/Issue', payload ->> '/issue',
                    payload ->> '/Sub-issue', payload ->> '/sub_issue') AS issue,
           if(narrated, rating, NULL) AS rating,
           if(narrated, text, NULL) AS text,
           if(narrated, NULL, payload ->> '/_synthetic_text') AS synthetic_summary
    FROM (
        SELECT *, coalesce(trim(text, ' ') <> '', false) AS narrated,
               (created_at AT TIME ZONE 'UTC')::VARCHAR || '+00' AS moment,
               coalesce(payload ->> '/Company', payload ->> '/company') AS firm,
               coalesce(payload ->> '/Product', payload ->> '/product') AS line
        FROM bronze_feedback
    )
"""

UNDATED_LOADS = "SELECT load_id FROM bronze_feedback WHERE created_at IS NULL"

LATEST_LOAD = f"""
    (SELECT load_id FROM load_audit WHERE status = 'success' ORDER BY started_at DESC, load_id DESC LIMIT 1)
    EXCEPT {UNDATED_LOADS}
"""

SIMILARITY_SCORES = f"""
    SELECT request_id, doc_id, chunk_id, {cosine_similarity_sql("r.embedding", "v.embedding")} AS score
    FROM search_requests r JOIN chunk_vectors v ON r.embedding IS NOT NULL
"""


def ordered_merge_sql(source_sql: str, order_by: str) -> str:
    """Return SQL that merges the rows of ``source_sql`` into one silver row per key, in ``order_by`` order."""

    def first(*columns: str) -> str:
        return ", ".join(
            f"first({column} ORDER BY {order_by}) AS {column}" for column in columns
        )

    def last_non_null(*columns: str) -> str:
        return ", ".join(
            f"last({column} ORDER BY {order_by}) FILTER ({column} IS NOT NULL) AS {column}"
            for column in columns
        )

    return f"""
        SELECT kind, feedback_key, {first("feedback_id", "created_at", "user_id")},
               {last_non_null("channel", "rating", "text")}, {first("company", "product", "issue")},
               {last_non_null("synthetic_summary")}, {first("first_seen_at")}, {last_non_null("last_seen_at")}, {first("load_id")}
        FROM ({source_sql}) GROUP BY kind, feedback_key
    """
