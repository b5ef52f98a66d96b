"""Check the queries over source files against a character-by-character reference parser."""

import hashlib
import json
import re
import uuid
from collections import Counter, defaultdict
from datetime import datetime, time, timezone

import pytest

from plaintlake import ColumnContract
from plaintlake.queries import loading, promotion_sql, reporting, searching, streams
from plaintlake.queries.inputs import AS_OF
from plaintlake.schemas import STAGING_COLUMNS
from tests import brute_force
from tests.brute_force import parse_csv, parse_timestamp, select_columns
from tests.helpers import assert_same_rows, collect_rows, run_sql, read_parquet_rows

STRICT_CONTRACT = ColumnContract.bundled("strict")
VALUES = "feedback_id created_at user_id channel text"


@pytest.fixture(scope="session")
def files(data_dir):
    return sorted(
        read_parquet_rows(data_dir, "complaint_files"),
        key=lambda file: (file["arrived_at"], file["file_name"]),
    )


def accepted(files, contract=STRICT_CONTRACT, now=None):
    return [
        record
        for record in brute_force.load(files, contract, now)
        if not record["reason"]
    ]


def checksum(file):
    return hashlib.sha256(file["content"].encode()).hexdigest()


def expected_staged_rows(file):
    parsed = parse_csv(file["content"])
    return [
        {
            "file_name": file["file_name"],
            "row_num": row_num,
            **dict(zip(STAGING_COLUMNS, cells)),
        }
        for row_num, cells in enumerate(
            parsed.records[1:] if parsed.fits(18) else [], 1
        )
    ]


def bulk_values(row):
    received_at = parse_timestamp(row["date_received"])
    return {
        **row,
        "feedback_id": row["complaint_id"] or None,
        "created_at": received_at
        and datetime.combine(received_at.date(), time(), timezone.utc),
        "user_id": row["zip_code"] or None,
        "channel": row["submitted_via"] or None,
        "text": row["consumer_complaint_narrative"] or None,
        "fails_load": bool(row["date_received"]) and not received_at,
    }


def expected_bulk_rows(file):
    """Return the expected bronze rows for a file, or None if its load should fail."""
    rows = [bulk_values(row) for row in expected_staged_rows(file)]
    return (
        rows
        if parse_csv(file["content"]).fits(18)
        and not any(row["fails_load"] for row in rows)
        else None
    )


def expected_column_types(parsed):
    records = [fields for _, fields, _ in parsed.named()]
    for name in records[0] if records else []:
        values = [fields[name].strip(" ") for fields in records if fields[name]]
        patterns = {
            "bigint": r"[+-]?\d{1,18}",
            "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
        }
        candidates = [
            dtype
            for dtype, regex in patterns.items()
            if all(re.fullmatch(regex, v, re.ASCII) for v in values)
        ]
        yield name, candidates[0] if values and candidates else "string", len(
            values
        ), len(records) - len(values)


def deduplicate_by_key(records):
    first_by_key = {}
    for record in records:
        kind, key = brute_force.silver_key(record, record["fields"])
        first_by_key.setdefault(
            (kind, key), {**record, "kind": kind, "feedback_key": key}
        )
    return list(first_by_key.values())


def test_read_csv_cells(spark, data_dir, files):
    expected = [
        {
            "file_name": file["file_name"],
            "row_num": row_num,
            "header": name,
            "cell": cell,
            "cell_count": count,
        }
        for file in files
        for row_num, fields, count in parse_csv(file["content"]).named()
        for name, cell in fields.items()
    ]
    assert_same_rows(loading.read_csv_cells(spark, data_dir), expected)


def test_describe_deliveries(spark, data_dir, files):
    expected = [
        {
            "file_name": file["file_name"],
            "file_bytes": len(file["content"].encode()),
            "checksum": checksum(file),
            "column_count": len(parse_csv(file["content"]).header or []) or None,
        }
        for file in files
    ]
    assert_same_rows(loading.describe_deliveries(spark, data_dir), expected)


def test_resolve_header_mapping(spark, data_dir, files):
    expected = []
    for file in files:
        header = parse_csv(file["content"]).header
        for column, aliases in STRICT_CONTRACT.aliases.items():
            names = brute_force.match_header_aliases(header, aliases)
            mapping = (
                {"header": names[0], "header_position": header.index(names[0]) + 1}
                if names
                else {}
            )
            blocks_load = not names and column in ("created_at", "text")
            expected.append(
                {
                    **file,
                    **mapping,
                    "canonical": column,
                    "match_count": len(names),
                    "blocks_load": blocks_load,
                }
            )
    columns = "file_name canonical header header_position match_count blocks_load"
    assert_same_rows(
        loading.resolve_header_mapping(spark, data_dir),
        select_columns(expected, columns),
    )


def test_infer_csv_column_types(spark, data_dir, files):
    expected = [
        dict(
            zip(
                ["file_name", "header", "inferred_type", "value_count", "absent_count"],
                [file["file_name"], *column],
            )
        )
        for file in files
        for column in expected_column_types(parse_csv(file["content"]))
    ]
    assert_same_rows(loading.infer_csv_column_types(spark, data_dir), expected)


def test_load_typed_tables(spark, data_dir, files):
    expected = []
    converters = {"bigint": int, "double": float, "string": str}
    for file in files:
        parsed = parse_csv(file["content"])
        dtypes = {name: dtype for name, dtype, _, _ in expected_column_types(parsed)}
        for row_num, fields, _ in parsed.named():
            for name, cell in fields.items():
                value = {
                    f"{dtypes[name]}_value": (
                        converters[dtypes[name]](cell) if cell else None
                    )
                }
                expected.append(
                    {
                        **file,
                        "row_num": row_num,
                        "header": name,
                        "column_type": dtypes[name],
                        **value,
                    }
                )
    columns = (
        "file_name row_num header column_type bigint_value double_value string_value"
    )
    assert_same_rows(
        loading.load_typed_tables(spark, data_dir), select_columns(expected, columns)
    )


def test_preview_files_as_json(spark, data_dir, files):
    expected = {}
    converters = {"bigint": int, "double": float, "string": str}
    for file in files:
        parsed = parse_csv(file["content"])
        column_converters = {
            name: converters[dtype]
            for name, dtype, _, _ in expected_column_types(parsed)
        }
        for row_num, fields, _ in list(parsed.named())[:20]:
            typed_record = {
                name: column_converters[name](cell) if cell else None
                for name, cell in fields.items()
            }
            expected[file["file_name"], row_num] = typed_record
    rows = collect_rows(loading.preview_files_as_json(spark, data_dir))
    assert sorted((row["file_name"], row["row_num"]) for row in rows) == sorted(
        expected
    )
    for row in rows:
        record = expected[row["file_name"], row["row_num"]]
        assert_same_rows(
            [dict(sorted(json.loads(row["record_json"]).items()))],
            [dict(sorted(record.items()))],
        )
        assert row["field_count"] == len(record)
        assert row["number_count"] == sum(
            isinstance(value, (int, float)) for value in record.values()
        )
        assert row["null_count"] == sum(value is None for value in record.values())


def test_ingest_with_contract(spark, data_dir, files):
    records = list(brute_force.load(files, STRICT_CONTRACT))
    rejected = select_columns(
        [record for record in records if record["reason"]], "file_name row_num reason"
    )
    expected = select_columns(
        accepted(files) + rejected, f"file_name row_num reason {VALUES}"
    )
    assert_same_rows(loading.ingest_with_contract(spark, data_dir), expected)


def test_ingest_with_custom_contract(spark, data_dir, files):
    records = accepted(files, ColumnContract.bundled("mixed_layouts"), AS_OF)
    expected = select_columns(
        records, "file_name row_num feedback_id created_at user_id channel rating text"
    )
    assert_same_rows(loading.ingest_with_custom_contract(spark, data_dir), expected)


def test_stream_ingest_files(spark, data_dir, files):
    assert_same_rows(
        streams.stream_ingest_files(spark, data_dir),
        select_columns(accepted(files), f"file_name row_num {VALUES}"),
    )


def test_audit_file_loads(spark, data_dir, files):
    expected = []
    for file in files:
        rows_in = len(list(brute_force.load([file], STRICT_CONTRACT)))
        rows_loaded = len(accepted([file]))
        counts = {
            "rowcount_in": rows_in,
            "rowcount_bronze": rows_loaded,
            "rowcount_rejected": rows_in - rows_loaded,
        }
        outcome = (
            {"status": "success", **counts}
            if parse_csv(file["content"]).header
            else {"status": "error"}
        )
        expected.append({**file, "checksum": checksum(file), **outcome})
    rows = collect_rows(loading.audit_file_loads(spark, data_dir))
    columns = "file_name checksum status rowcount_in rowcount_bronze rowcount_rejected"
    assert_same_rows(select_columns(rows, columns), select_columns(expected, columns))
    assert len({uuid.UUID(row["load_id"]) for row in rows}) == len(files)
    assert all(row["started_at"] <= row["finished_at"] for row in rows)


def test_ingest_new_files_only(spark, data_dir, files):
    audit = read_parquet_rows(data_dir, "load_audit")
    decisions = {
        row["checksum"]: "already_loaded" for row in audit if row["status"] == "success"
    }
    expected = []
    for file in files:
        decision = decisions.get(checksum(file), "new")
        decisions.setdefault(checksum(file), "duplicate")
        rows_loaded = len(accepted([file])) if decision == "new" else 0
        expected.append(
            {
                **file,
                "checksum": checksum(file),
                "decision": decision,
                "bronze_rows": rows_loaded,
            }
        )
    columns = "file_name checksum decision bronze_rows"
    assert_same_rows(
        loading.ingest_new_files_only(spark, data_dir),
        select_columns(expected, columns),
    )


def test_stage_csv_files(spark, data_dir, files):
    assert_same_rows(
        loading.stage_csv_files(spark, data_dir),
        [row for file in files for row in expected_staged_rows(file)],
    )


def test_ingest_bulk(spark, data_dir, files):
    expected = select_columns(
        [row for file in files for row in expected_bulk_rows(file) or []],
        f"file_name row_num {VALUES}",
    )
    assert_same_rows(loading.ingest_bulk(spark, data_dir), expected)


def test_audit_bulk_loads(spark, data_dir, files):
    loads = {
        row["file_name"]: row
        for row in collect_rows(loading.audit_bulk_loads(spark, data_dir))
    }
    assert len(loads) == len(files)
    for file in files:
        load = loads[file["file_name"]]
        rows = expected_bulk_rows(file)
        outcome = (
            load["status"],
            load["error"] is None,
            load["rowcount_in"],
            load["rowcount_bronze"],
        )
        assert outcome == (
            ("error", False, None, None)
            if rows is None
            else ("success", True, len(rows), len(rows))
        )
        assert load["checksum"] == checksum(file)


def test_project_staged_complaints(spark, data_dir):
    staged = read_parquet_rows(data_dir, "staged_complaints")
    rows = collect_rows(loading.project_staged_complaints(spark, data_dir))
    unpacked = [{**json.loads(row["payload"]), **row} for row in rows]
    columns = f"{' '.join(STAGING_COLUMNS)} {VALUES} rating fails_load"
    assert_same_rows(
        select_columns(unpacked, columns),
        select_columns(map(bulk_values, staged), columns),
    )
    assert all(
        row["_has_text"] is bool((row["text"] or "").strip()) for row in unpacked
    )


def test_run_files_to_gold(spark, data_dir, files):
    counts = {}
    for record in deduplicate_by_key(
        accepted(files, ColumnContract.bundled("lenient"))
    ):
        day = datetime.combine(
            record["created_at"].astimezone(timezone.utc), time(), timezone.utc
        )
        product = brute_force.first_non_null(
            record["fields"], "Product", "product", "Sub-product", "sub_product"
        )
        counts.setdefault((day, product), Counter(textual_count=0, nontextual_count=0))[
            f"{record['kind']}_count"
        ] += 1
    expected = [
        {
            "day": day,
            "product": product,
            **kind_counts,
            "feedback_count": kind_counts.total(),
        }
        for (day, product), kind_counts in counts.items()
    ]
    assert_same_rows(reporting.run_files_to_gold(spark, data_dir), expected)


def test_run_files_to_search(spark, data_dir, files):
    documents = [
        record
        for record in deduplicate_by_key(accepted(files))
        if record["kind"] == "textual"
    ]
    hits = brute_force.search_top_chunks(
        read_parquet_rows(data_dir, "search_requests"),
        brute_force.chunk_and_encode(documents),
        10,
    )
    expected = select_columns(
        hits, "request_id hit_rank doc_id chunk_id score feedback_id created_at"
    )
    assert_same_rows(searching.run_files_to_search(spark, data_dir), expected)


def test_stream_files_to_index(spark, data_dir, files):
    documents = [
        record
        for record in deduplicate_by_key(accepted(files))
        if record["kind"] == "textual"
    ]
    columns = "doc_id chunk_id chunk_chars feedback_id created_at embedding"
    expected = select_columns(brute_force.chunk_and_encode(documents), columns)
    assert_same_rows(streams.stream_files_to_index(spark, data_dir), expected)


def test_run_incremental_update(spark, data_dir, files):
    loaded = {
        row["checksum"]
        for row in read_parquet_rows(data_dir, "load_audit")
        if row["status"] == "success"
    }
    promoted = run_sql(data_dir, promotion_sql.SILVER_AFTER_BACKLOG).to_pylist()
    after = {(row["kind"], row["feedback_key"]): row for row in promoted}
    for record in deduplicate_by_key(
        accepted([file for file in files if checksum(file) not in loaded])
    ):
        product = brute_force.first_non_null(
            record["fields"], "Product", "product", "Sub-product", "sub_product"
        )
        text = record["text"] if record["kind"] == "textual" else None
        after.setdefault(
            (record["kind"], record["feedback_key"]),
            {**record, "product": product, "text": text},
        )
    before = read_parquet_rows(data_dir, "feedback_textual") + read_parquet_rows(
        data_dir, "feedback_nontextual"
    )
    totals = defaultdict(
        lambda: Counter(
            count_before=0, feedback_count=0, chunks_before=0, chunk_count=0
        )
    )
    for rows, *names in [
        (before, "count_before", "chunks_before"),
        (after.values(), "feedback_count", "chunk_count"),
    ]:
        for row in rows:
            day = datetime.combine(
                row["created_at"].astimezone(timezone.utc), time(), timezone.utc
            )
            totals[day, row["product"]].update(
                dict(zip(names, [1, len(brute_force.chunks(row.get("text")))]))
            )
    expected = [
        {"day": day, "product": product, **counts}
        for (day, product), counts in totals.items()
    ]
    assert_same_rows(reporting.run_incremental_update(spark, data_dir), expected)
