"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()})
EMBEDDINGS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id_key text_key score label draw node size count ranges cut found ids start length item block a.b".split()

_SYLLABLES = "ba ce di fo gu ha jé ki lo mu na pö qui re sa ti vu wa xe zo".split()


def word(rng, syllables=_SYLLABLES):
    return "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 4])))


def generate_prose(rng, n_words, syllables=_SYLLABLES):
    return " ".join(
        word(rng, syllables) + rng.choice([""] * 8 + [",", "."]) for _ in range(n_words)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = word(rng) + "x"
    return " ".join(words)


def generate_edge_case_rows(seed=0):
    """Return (id, text) pairs covering regular prose, nulls, blanks, a very long text, and duplicate texts and ids."""
    rng = random.Random(seed)
    regular_texts = [
        generate_prose(rng, rng.choice([3, 40, 120, 300])) for _ in range(30)
    ]
    duplicate = generate_prose(rng, 90)
    passage = generate_prose(rng, 70)
    edge_cases = [
        None,
        None,
        "",
        " \t\n\v\f\r ",
        "One",
        "oNE",
        "two words",
        "É é\x1cx\x85y \x00  z",
        "😀 " * 120,
    ]
    long_texts = [
        generate_prose(rng, 40_000),
        "a" * 3000,
        f"{generate_prose(rng, 50)} {passage}",
        f"{passage}\n{generate_prose(rng, 50)}",
        duplicate,
    ]
    rows = list(
        enumerate(
            regular_texts
            + edge_cases
            + long_texts
            + [apply_random_edits(rng, duplicate, 1)]
        )
    )
    null_id_text = generate_prose(rng, 60)
    return [
        *rows,
        (-7, duplicate),
        (-7, duplicate),
        (None, duplicate),
        (None, null_id_text),
        (None, null_id_text),
        (3, generate_prose(rng, 80)),
    ]


def create_documents_df(spark, rows):
    """Create a documents DataFrame from (id, text) pairs, with extra columns to expose name collisions."""
    return spark.createDataFrame(create_documents_table(rows)).repartition(3)


def create_documents_table(rows):
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], DOCUMENTS
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return table


def write(data_dir, rows, labels=(), vectors=()):
    pq.write_table(create_documents_table(rows), data_dir / "documents.parquet")
    for name, schema, values in [
        ("labels", LABELS, labels),
        ("embeddings", EMBEDDINGS, vectors),
    ]:
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in values], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read(data_dir):
    """Read (id, text) pairs from the documents table, replacing null texts with empty strings."""
    rows = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    return [(row["doc_id"], row["text"] or "") for row in rows]


def generate_tokenizer_edge_cases(count):
    """Generate short texts that exercise token boundaries: assorted whitespace, marks and contractions."""
    rng = random.Random(count)
    parts = [
        *"   \n\n\t\r\x1c\x85\xa0 　.,!?'|<s1",
        "'ll",
        "the",
        "Σ",
        "é",
        "́",
        "İ",
        "語",
        "😀",
    ]
    texts = [
        "".join(rng.choices([*parts, "<|endoftext|>"], k=rng.randint(0, 14)))
        for _ in range(count)
    ]
    return [*texts, "a non\uffffcharacter"]
