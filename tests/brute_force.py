"""Brute-force Python reference implementations for results that are hard to express in SQL."""

import hashlib
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

import numpy as np
import regex


@dataclass
class ParsedFile:
    """A parsed CSV file. Each record, including the header, is a list of cells. Unquoted empty cells are None."""

    records: list = field(default_factory=list)
    has_empty_line: bool = False
    has_open_quote: bool = False

    @property
    def header(self):
        return [name or "" for name in self.records[0]] if self.records else None

    def named(self):
        """Yield ``row_num``, the cells keyed by header name, and the cell count for each data record."""
        for row_num, cells in enumerate(self.records[1:], 1):
            padded = [cell or "" for cell in cells] + [None] * len(self.header)
            yield row_num, dict(zip(self.header, padded)), len(cells)

    def fits(self, width):
        return not (self.has_empty_line or self.has_open_quote) and all(
            len(row) == width for row in self.records[1:]
        )


def parse_csv(content):
    """Parse CSV content one character at a time."""
    text = content.removeprefix("\ufeff")
    parsed = ParsedFile()
    cells, cell, pos = [], None, 0
    while pos < len(text):
        char = text[pos]
        next_char = text[pos + 1 : pos + 2]
        pos += 1
        if parsed.has_open_quote:
            if char == next_char == '"':
                pos += 1
            elif char == '"':
                parsed.has_open_quote, char = False, ""
            cell += char
        elif char == '"' and cell is None:
            parsed.has_open_quote, cell = True, ""
        elif char == ",":
            cells, cell = [*cells, cell], None
        elif char == "\n" and not cells and cell is None:
            parsed.has_empty_line = True
        elif char == "\n":
            parsed.records.append([*cells, cell])
            cells, cell = [], None
        elif not (char == "\r" and next_char in ("\n", "")):
            cell = (cell or "") + char
    if cells or cell is not None:
        parsed.records.append([*cells, cell])
    return parsed


_DATE = r"(?P<Y>\d{4})-(?P<M>\d\d?)-(?P<D>\d\d?)"
_CLOCK = r"(?P<h>\d\d?):(?P<m>\d\d?)"
_COMMON_TIMESTAMP_PATTERNS = [
    rf"{_DATE}( {_CLOCK}:(?P<s>\d\d?))?",
    rf"{_DATE}T{_CLOCK}:(?P<s>\d\d?)(\.(?P<f>\d{{1,6}}))?",
    rf"(?P<M>\d\d?)/(?P<D>\d\d?)/(?P<Y>\d{{4}})( {_CLOCK})?",
]
_ISO_TIMESTAMP_PATTERN = (
    r"(?P<Y>\d{4})-(?P<M>\d\d)-(?P<D>\d\d)[ T](?P<h>\d\d):(?P<m>\d\d)(:(?P<s>\d\d)(\.(?P<f>\d+))?)?"
    r"(Z|(?P<sign>[+-])(?P<oh>\d\d):(?P<om>[0-5]\d))?"
)


def parse_timestamp(cell):
    """Parse a cell into a datetime that keeps its original UTC offset, or return None if it is invalid."""
    value = (cell or "").strip()
    attempts = [
        (pattern, value.replace("Z", "")) for pattern in _COMMON_TIMESTAMP_PATTERNS
    ] + [(_ISO_TIMESTAMP_PATTERN, value)]
    for match in filter(
        None, (re.fullmatch(pattern, text, re.ASCII) for pattern, text in attempts)
    ):
        parts = defaultdict(lambda: "0", match.groupdict("0"))
        offset = timedelta(hours=int(parts["oh"]), minutes=int(parts["om"])) * (
            -1 if parts["sign"] == "-" else 1
        )
        try:
            return datetime(
                *[int(parts[key]) for key in "YMDhms"],
                int(parts["f"].ljust(6, "0")[:6]),
                timezone(offset),
            )
        except ValueError:
            return None
    return None


def parse_rating(cell):
    try:
        return float(cell)
    except (TypeError, ValueError):
        return None


def match_header_aliases(header, aliases):
    return [
        name
        for alias in aliases
        for name in header or []
        if name.strip().lower() == alias.lower()
    ]


def load(files, contract, now=None):
    """Yield each record of each file with its bronze values, reject ``reason`` and raw ``fields``."""
    for file in files:
        parsed = parse_csv(file["content"])
        mapping = {
            column: match_header_aliases(parsed.header, names)[:1]
            for column, names in contract.aliases.items()
        }
        for row_num, fields, _ in parsed.named():
            cells = {
                column: fields[names[0]] if names else None
                for column, names in mapping.items()
            }
            values = {column: cell or None for column, cell in cells.items()}
            values.update(
                created_at=parse_timestamp(cells["created_at"]),
                rating=parse_rating(cells["rating"]),
            )
            checks = {
                "created_at_parse_fail": cells["created_at"] is not None
                and values["created_at"] is None
            }
            checks.update(
                {
                    f"required_missing:{column}": values[column] is None
                    for column in contract.required
                }
            )
            reason = ",".join(code for code, failed in checks.items() if failed) or None
            values["created_at"] = values["created_at"] or now
            yield {
                "file_name": file["file_name"],
                "row_num": row_num,
                "reason": reason,
                **values,
                "fields": fields,
            }


def first_non_null(fields, *names):
    return next((fields[name] for name in names if fields.get(name) is not None), None)


def silver_key(row, fields):
    """Return a bronze row's kind (textual or nontextual) and content hash key."""
    created_at_utc = row["created_at"].astimezone(timezone.utc)
    timestamp = f"{created_at_utc:%Y-%m-%d %H:%M:%S.%f}".rstrip("0").rstrip(".") + "+00"
    common_parts = [
        timestamp,
        row["user_id"],
        row["feedback_id"],
        first_non_null(fields, "Company", "company"),
    ]
    if (row["text"] or "").strip(" "):
        kind, parts = "textual", [row["text"], *common_parts]
    else:
        kind, parts = "nontextual", [
            *common_parts,
            first_non_null(fields, "Product", "product"),
        ]
    return (
        kind,
        hashlib.sha256("|".join(part or "" for part in parts).encode()).hexdigest(),
    )


def chunks(text, size=800, overlap=120):
    starts = range(0, len(text or ""), size - overlap)
    return [
        text[start : start + size]
        for start in starts
        if start == 0 or start + overlap < len(text)
    ]


def l2_normalize(vector):
    vector = np.asarray(vector, float)
    return vector / (np.linalg.norm(vector) or 1)


def to_normalized_matrix(rows, column="embedding", width=384):
    return np.array([l2_normalize(row[column]) for row in rows]).reshape(-1, width)


def hash_encode(text):
    vector = np.zeros(384)
    for token in regex.findall(r"[\p{L}\p{N}]+", text.lower()):
        token_hash = int(hashlib.md5(token.encode()).hexdigest()[:8], 16)
        vector[token_hash % 384] += -1 if token_hash >= 2**31 else 1
    return l2_normalize(vector).astype(np.float32).astype(float)


def chunk_and_encode(documents, text_column="text"):
    """Explode documents, newest first, into chunks with ``doc_id``, ``chunk_id``, ``chunk_chars`` and ``embedding``."""
    return [
        {
            **row,
            "doc_id": row["feedback_key"],
            "chunk_id": i,
            "chunk_chars": len(text),
            "embedding": hash_encode(text),
        }
        for row in sorted(
            documents,
            key=lambda row: (-row["created_at"].timestamp(), row["feedback_key"]),
        )
        for i, text in enumerate(chunks(row[text_column]))
    ]


def search_top_chunks(requests, indexed_chunks, k):
    """Yield the top ``k`` chunks by cosine similarity to each request's ``query_text``."""
    matrix = np.array([row["embedding"] for row in indexed_chunks]).reshape(-1, 384)
    for request in requests:
        query_vector = hash_encode(request["query_text"] or "")
        scored = (
            zip((matrix @ query_vector).round(6).tolist(), indexed_chunks)
            if query_vector.any()
            else []
        )
        top_k = sorted(
            scored, key=lambda pair: (-pair[0], pair[1]["doc_id"], pair[1]["chunk_id"])
        )[:k]
        for rank, (score, row) in enumerate(top_k, 1):
            yield {
                **row,
                "request_id": request["request_id"],
                "hit_rank": rank,
                "score": score,
            }


def compute_document_vectors(vectors):
    sums = defaultdict(float)
    for row in vectors:
        sums[row["doc_id"]] += l2_normalize(row["embedding"])
    return {doc_id: l2_normalize(total) for doc_id, total in sorted(sums.items())}


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((components[a], components[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def select_columns(rows, columns):
    return [{column: row.get(column) for column in columns.split()} for row in rows]
