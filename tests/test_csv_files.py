"""Tests for reading CSV files whole and in splits. The malformed files are synthetic."""

import csv
import hashlib
import io
import random

import pytest

from plaintlake.operators.profiling import as_table, preview_as_json
from plaintlake.sources import csv_files
from plaintlake.sources.archive import file_name
from plaintlake.sources.csv_files import CsvFiles
from plaintlake.sources.typed_tables import TypedTables
from tests.brute_force import parse_csv
from tests.helpers import assert_same_rows, collect_rows


def generate_fuzz_text(
    rng,
    tokens=(
        '"',
        '"',
        '""',
        ",",
        ",",
        ',"',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é",
        "\\",
        " ",
    ),
):
    return "".join(rng.choices(tokens, k=rng.choice([0, 1, 3, 8, 40, 150])))


@pytest.fixture(scope="module")
def garbled(tmp_path_factory):
    rng = random.Random(7)
    folder = tmp_path_factory.mktemp("garbled")
    contents = {
        f"{i} %41+[x].csv": rng.choice(["", "\ufeff"]) + generate_fuzz_text(rng)
        for i in range(150)
    }
    contents["marks.csv"] = "\ufeffa,b\n" * 30
    contents["no quotes.csv"] = "a,b\n" + "1,2\n" * 100
    contents["one long cell.csv"] = 'a,b\n1,"' + "x,y\n\n" * 100 + '"\n3,4'
    for name, content in contents.items():
        (folder / name).write_bytes(content.encode())
    return str(folder), contents


@pytest.fixture(params=[1 << 20, 37, 2], ids=["whole", "in pieces", "in crumbs"])
def files(spark, garbled, request):
    return CsvFiles(spark, garbled[0], piece_bytes=request.param)


def test_reference_parser_matches_standard_library():
    rng = random.Random(1)
    for content in (
        generate_fuzz_text(rng, ['"', '""', ",", "\n", "\r\n", "a"])
        for _ in range(2000)
    ):
        expected = [row for row in csv.reader(io.StringIO(content, newline="")) if row]
        assert [
            [cell or "" for cell in row] for row in parse_csv(content).records
        ] == expected


def test_records_and_cells(files, garbled):
    rows = collect_rows(files.named_records().select(file_name(), "*"))
    actual = {
        (r["file_name"], r["row_num"]): (
            dict(zip(r["names"], r["cells"])),
            r["cell_count"],
        )
        for r in rows
    }
    assert len(actual) == len(rows)
    assert actual == {
        (name, row_num): (fields, count)
        for name, content in garbled[1].items()
        for row_num, fields, count in parse_csv(content).named()
    }


def test_checksums_and_headers(files, garbled):
    rows = collect_rows(files.describe().select(file_name(), "checksum", "header"))
    assert {row["file_name"]: (row["checksum"], row["header"]) for row in rows} == {
        name: (hashlib.sha256(content.encode()).hexdigest(), parse_csv(content).header)
        for name, content in garbled[1].items()
    }


def test_positional_read_flags_malformed_files(files, garbled):
    invalid_df = (
        files.positional_records("ab")
        .filter("defect IS NOT NULL")
        .select(file_name())
        .distinct()
    )
    assert_same_rows(
        invalid_df,
        [
            {"file_name": name}
            for name, text in garbled[1].items()
            if not parse_csv(text).fits(2)
        ],
    )


def test_reopens_file_subset_with_special_characters_in_names(
    spark, garbled, monkeypatch
):
    monkeypatch.setattr(csv_files, "FILES_PER_RUN", 25)
    files = CsvFiles(spark, garbled[0])
    selected_df = files.paths().filter(file_name().startswith("1"))
    batches = [collect_rows(batch.paths()) for batch in files.in_runs(selected_df)]
    assert [len(batch) for batch in batches] == [25, 25, 11]
    assert_same_rows(sum(batches, []), selected_df)


def test_large_cell_with_many_quotes_does_not_overflow_stack(spark, inbox):
    (inbox / "long.csv").write_text('text\n"' + 'say ""no""\n' * 200_000 + '"\n')
    assert CsvFiles(spark, str(inbox)).named_records().first().cells == [
        'say "no"\n' * 200_000
    ]


def test_merges_files_with_different_schemas_into_one_table(spark, inbox):
    (inbox / "a.csv").write_text("n,x.y,word\n+01, 2 ,\n")
    (inbox / "b.csv").write_text("x.y,n\n.5,\n")
    records = CsvFiles(spark, str(inbox)).named_records()
    string_df, typed_df = (
        as_table(records, infer).orderBy("source_path").drop("source_path")
        for infer in (False, True)
    )
    assert string_df.collect() == [(1, "+01", "", " 2 "), (1, "", None, ".5")]
    assert typed_df.collect() == [(1, 1, None, 2.0), (1, None, None, 0.5)]
    assert typed_df.dtypes[1:] == [
        ("n", "bigint"),
        ("word", "string"),
        ("x.y", "double"),
    ]


def test_typed_tables_keep_per_file_schemas_and_overwrite_on_rerun(lake, inbox):
    (inbox / "a.csv").write_text("n,N,x.y\n+01, 2.5 ,\n 7,1e3, N/A\n")
    (inbox / "b.csv").write_text("n\nseven\n")
    tables = TypedTables(lake)
    tables.load(str(inbox))
    assert tables.read_file("a.csv").dtypes[1:] == [
        ("N", "double"),
        ("n", "bigint"),
        ("x.y", "string"),
    ]
    assert sorted(tables.read_file("a.csv").collect()) == [
        (1, 2.5, 1, None),
        (2, 1000.0, 7, " N/A"),
    ]
    assert tables.read_file("b.csv").collect() == [(1, "seven")]
    tables.load(f"{inbox}/gone")
    assert tables.values().isEmpty()


def test_missing_path_previews_as_empty_only_with_missing_ok(spark, inbox):
    assert preview_as_json(
        CsvFiles(spark, f"{inbox}/gone", missing_ok=True).named_records()
    ).isEmpty()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        CsvFiles(spark, f"{inbox}/gone")
