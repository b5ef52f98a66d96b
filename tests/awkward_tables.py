"""Generate small test tables by sampling edge-case values. All data, including the malformed files, is synthetic."""

import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from plaintlake.queries.inputs import TABLES
from plaintlake.schemas import STAGING_COLUMNS
from tests import brute_force
from tests.helpers import at

DATES = [
    *[
        "2024-03-05",
        "2024-3-5",
        " 2024-11-03\u00a0",
        "3/10/2024 2:30",
        "12/31/1969",
        "2024-03-05Z",
        "2024-10-02",
    ]
    * 3,
    *[
        "2024-03-05T07:08:09.25Z",
        "2024-03-05 23:30-05:00",
        "2024-03-01T00:10:00.1234567+02:00",
        "2024-11-03 4:0:0",
    ],
]
BAD_DATES = [
    "",
    " ",
    "2024-02-30",
    "3/5/24",
    "2024",
    "07:08:09",
    "2024-03-05 junk",
    "2024-03-05 24:00:00",
    "0000-1-1",
]
TEXTS = [
    *[
        "",
        "   ",
        "\t",
        "\u00a0\x1c",
        "\n",
        "?!",
        "Charged twice",
        "charged TWICE",
        'He said "no", twice\r\nand left\\',
    ],
    *[
        "a|b",
        "Straße İstanbul ΟΔΟΣ x² snake_case",
        "fee " * 200,
        "fee " * 200 + "!",
        "😀 late fee é" * 190,
    ],
]
NAMES = [
    None,
    "",
    " ",
    "Card",
    "card",
    "Loan",
    "Loan",
    "Loan",
    'Crédit, "S.A."',
    "\uffff",
    "😀",
]
COMPLAINT_IDS = [None, "", "1", "1", "1", "2", "3", "04", "5", "6", "7", "8"]
RATINGS = [None, None, 0.0, -0.0, 1.0, 4.5, float("nan"), float("inf")]
RAW_RATINGS = [
    "",
    "4.5",
    " 3 ",
    "1e2",
    "-NaN",
    "+Inf",
    "1_0",
    "1__0",
    "5f",
    "3,5",
    "+007.",
    "-.5",
    "1e999",
]
TIMES = [
    at(text)
    for text in (
        *[
            "1969-12-31 23:59:59.5",
            "2024-01-31 23:59:59.999999",
            "2024-02-01",
            "2024-02-29 12:00",
            "2024-03-10 05:45",
        ],
        *[
            "2024-05-01",
            "2024-09-01",
            "2024-11-03 03:45",
            "2024-11-03 04:45",
            "2024-12-31",
            "2024-12-30 23:59:59",
        ],
    )
]
EXPORT_HEADER = [
    *[
        "Date received",
        "Product",
        "Sub-product",
        "Issue",
        "Sub-issue",
        "Consumer complaint narrative",
        "response",
    ],
    *[
        "Company",
        "State",
        "ZIP code",
        "tags",
        "consent",
        "Submitted via",
        "sent",
        "outcome",
        "timely",
        "disputed",
    ],
    "Complaint ID",
]
HEADERS = [
    EXPORT_HEADER,
    EXPORT_HEADER,
    list(STAGING_COLUMNS),
    [
        " DATE RECEIVED\t",
        "Date received",
        "Stars",
        "consumer complaint narrative",
        " DATE RECEIVED\t",
        "Product",
    ],
    [
        "Consumer complaint narrative",
        "stars",
        "",
        "a.b`c",
        "two\nlines",
        '"quoted"',
        "company",
        "Company",
        "[x]",
    ],
    [
        "Stars",
        "date_received",
        "ZIP code",
        "Date received",
        "Consumer complaint narrative",
        "Sub-product",
    ],
]
BROKEN_FILES = {
    "empty.csv": "",
    "also empty.csv": "",
    "": "\ufeff",
    "_hidden.csv": "\n\r\n",
    "a/b:c%20+[1].csv.gz": "Date received,Consumer complaint narrative",
    "é.CSV": '\ufeff\n\nDate received,Consumer complaint narrative\n\n2024-03-05,"ab"c"d\n""\n,\n2024-03-06,"open\n\n',
    "numbers.csv": "whole,real,huge,gap\n+007, -.5e3 ,1234567890123456789,\n-0,5.,1, \n 12 ,+00.10,2\n",
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def write(folder, tables):
    for name, ddl in TABLES.items():
        schema = pa.schema(
            [
                (col.strip("`"), ARROW_TYPES[dtype])
                for col, dtype in map(str.split, ddl.split(","))
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_tables(seed):
    rng = random.Random(seed)
    files = _files(rng)
    audit = _audit(rng, files)
    bronze = _generate_bronze(rng)
    textual, nontextual = _generate_silver(rng, bronze)
    vectors, requests = _generate_vectors(rng, [row["feedback_key"] for row in textual])
    rejects = [
        {
            "load_id": f"load-{rng.randrange(12)}",
            "raw_record": json.dumps(_generate_payload(rng)),
            "reason": rng.choice(["", "a", "a,b", "a,,a", " a,b,"]),
            "rejected_at": rng.choice(TIMES),
        }
        for _ in range(40)
    ]
    staged = [
        {
            name: rng.choice([_generate_cell(rng, name)] * 9 + [None])
            for name in STAGING_COLUMNS
        }
        for _ in range(150)
    ]
    return {
        "complaint_files": files,
        "staged_complaints": [*staged, *staged[:20], {}, {}],
        "load_audit": audit,
        "bronze_feedback": bronze,
        "bronze_rejects": rejects + rejects[:5],
        "feedback_textual": textual,
        "feedback_nontextual": nontextual,
        "chunk_vectors": vectors,
        "search_requests": requests,
    }


def _generate_cell(rng, column, dates=DATES + BAD_DATES):
    pools = {
        "received": dates,
        "narrative": TEXTS,
        "stars": RAW_RATINGS,
        "id": COMPLAINT_IDS,
    }
    pools.update(dict.fromkeys(["timely", "disputed"], ["Yes", "No", "yes", "N/A"]))
    return (
        rng.choice(
            next(
                (pool for keyword, pool in pools.items() if keyword in column.lower()),
                NAMES,
            )
        )
        or ""
    )


def _files(rng):
    def format_cell(cell):
        return (
            '"' + cell.replace('"', '""') + '"'
            if set(cell) & set(',"\n') or rng.random() < 0.2
            else cell
        )

    def format_row(cells):
        return ",".join(map(format_cell, cells))

    contents = dict(BROKEN_FILES)
    for i in range(18):
        header, line_ending, is_well_formed = (
            HEADERS[i % len(HEADERS)],
            rng.choice(["\n", "\r\n"]),
            i < 9,
        )
        dates = DATES + [""] if i < 6 else DATES + BAD_DATES
        records = [
            [_generate_cell(rng, name, dates) for name in header]
            for _ in range(rng.randrange(3, 28))
        ]
        if not is_well_formed:
            records = [
                rng.choice([cells, cells, cells, cells[:2], cells + ["x"], []])
                for cells in records
            ]
        body = line_ending.join(map(format_row, [header, *records, records[0]]))
        contents[f"file-{i}.csv"] = (
            rng.choice(["", "\ufeff"]) + body + rng.choice(["", line_ending])
        )
    contents["copy.csv"] = contents["file-1.csv"]
    contents["cut.csv"] = (
        contents["file-0.csv"].rstrip() + "\n2024-03-05" + "," * 17 + '"cut off'
    )
    contents["gap.csv"] = contents["file-0.csv"] + "\n\n"
    return [
        {"file_name": name, "arrived_at": rng.choice(TIMES), "content": text}
        for name, text in contents.items()
    ]


def _audit(rng, files):
    statuses = ["success"] * 5 + ["started", "started", "error", "error", "success"]
    return [
        {
            "load_id": f"load-{load_num}",
            "source_path": "/old/export.csv",
            "started_at": (
                at("2024-12-31") if load_num in (1, 2, 5) else rng.choice(TIMES[:7])
            ),
            "rowcount_in": rng.choice([None, 0, 20]),
            "rowcount_bronze": rng.choice([None, 0, 20]),
            "checksum": rng.choice(
                [
                    None,
                    hashlib.sha256(rng.choice(files)["content"].encode()).hexdigest(),
                ]
            ),
            "status": status,
        }
        for load_num, status in enumerate(statuses)
    ]


def _generate_payload(rng):
    names = [
        *EXPORT_HEADER,
        "company",
        "product",
        "sub_product",
        "issue",
        "sub_issue",
        "_synthetic_text",
        "COMPANY",
    ]
    fields = {
        name: rng.choice([_generate_cell(rng, name)] * 3 + [None])
        for name in names
        if rng.random() < 0.6
    }
    return rng.choice([{}, *[{**fields, "_has_text": rng.random() < 0.5}] * 9])


def _generate_bronze(rng):
    complaints = [
        {
            "payload": json.dumps(
                _generate_payload(rng), ensure_ascii=rng.random() < 0.5
            ),
            "feedback_id": rng.choice(COMPLAINT_IDS),
            "created_at": rng.choice(TIMES),
            "user_id": rng.choice(COMPLAINT_IDS),
            "text": rng.choice([None, None, "  ", *TEXTS]),
        }
        for _ in range(45)
    ]
    rows = []
    for i in range(220):
        load_num = rng.choice([0, 1, 2, 2, 2, 3, 4, 5, 6, 7, 11])
        lineage = {
            "load_id": f"load-{load_num}",
            "row_num": i,
            "source_file": "",
            "ingested_at": rng.choice(TIMES),
        }
        row = {
            **rng.choice(complaints),
            **lineage,
            "channel": rng.choice(NAMES[:5]),
            "rating": rng.choice(RATINGS),
        }
        rows.append(
            {**row, "created_at": None} if load_num == 3 and i % 3 == 0 else row
        )
    rng.shuffle(rows)
    return rows


def _generate_silver(rng, bronze):
    """Generate silver rows. Some share a key with a bronze row, but their other values are unrelated."""
    keys = {
        brute_force.silver_key(row, json.loads(row["payload"]))
        for row in bronze[:30]
        if row["created_at"]
    }
    keys |= {
        (kind, f"key-{i}") for kind in ("textual", "nontextual") for i in range(45)
    }
    tables = {"textual": [], "nontextual": []}
    for kind, key in sorted(keys):
        row = {
            name: rng.choice(NAMES)
            for name in ("channel", "product", "issue", "synthetic_summary")
        }
        row.update(
            {
                name: rng.choice(TIMES)
                for name in ("created_at", "first_seen_at", "last_seen_at")
            }
        )
        row.update(
            feedback_key=key,
            load_id="old",
            text=rng.choice(TEXTS),
            rating=rng.choice(RATINGS),
        )
        row.update(
            user_id=rng.choice(COMPLAINT_IDS[:5]),
            company=rng.choice([None, "", "Card", "Card", "Card"]),
        )
        tables[kind].append(
            {
                **row,
                "feedback_id": rng.choice([*COMPLAINT_IDS, *map(str, range(10, 50))]),
            }
        )
    return tables["textual"], tables["nontextual"]


def _generate_vectors(rng, doc_ids):
    np_rng = np.random.default_rng(rng.randrange(1 << 30))
    centroids = np_rng.integers(-8, 9, (4, 384))

    def sample_vector():
        spread = rng.choice([0, 0, 1, 2, 4, 9])
        scale = rng.choice([0, 1, 1, 1, 1, 2, 3, -1])
        return (
            (centroids[rng.randrange(4)] + np_rng.integers(-spread, spread + 1, 384))
            * scale
            / 16
        ).tolist()

    vectors = [
        {"doc_id": doc_id, "chunk_id": chunk_id, "embedding": sample_vector()}
        for doc_id in [*rng.sample(doc_ids, 45), "", "orphan", "\uffff", "😀"]
        for chunk_id in rng.choice(
            [[0], [0], [0, 1], [0, 1, 2, 3], [1, 3], [-1, 0, 1 << 40]]
        )
    ]
    requests = [
        {
            "request_id": request_id,
            "asked_at": TIMES[0],
            "query_text": rng.choice([None, "LOAN card", *TEXTS]),
            "embedding": rng.choice([None, *[sample_vector()] * 8]),
            **{name: rng.choice([None] * 9 + NAMES) for name in ("company", "product")},
            **{
                name: rng.choice([None] * 20 + TIMES)
                for name in ("created_from", "created_before")
            },
        }
        for request_id in range(40)
    ]
    return vectors, requests
