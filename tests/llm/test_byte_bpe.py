"""Test byte-level BPE against tiktoken, including the encode/decode round trip."""

import base64
import hashlib
import random
import unicodedata

import pytest
import tiktoken
from tokenizers import Tokenizer

from plaintlake.llm import queries, tokenizing
from plaintlake.llm.byte_bpe import ByteLevelBpe
from plaintlake.llm.tokenizing import vocabulary_file
from tests.helpers import assert_same_rows, collect_rows, many_small_tasks
from tests.llm import corpora

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def plain():
    lines = map(
        bytes.split,
        vocabulary_file(MULTILINGUAL_TOKENIZER_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def bpe(spark):
    return ByteLevelBpe.from_rank_file(
        spark, vocabulary_file(MULTILINGUAL_TOKENIZER_FILE)
    )


def create_text_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "text string").coalesce(2)


def test_token_round_trip_matches_tiktoken(spark, corpus_dir, plain):
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids := plain.encode_ordinary(text)),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for doc_id, text in corpora.read(corpus_dir)
    ]
    assert_same_rows(queries.token_round_trip(spark, corpus_dir), expected)


def test_per_word_encoding_matches_tiktoken_under_cache_eviction(
    spark, bpe, plain, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    assigned_chars = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cs", "Cn")
    ]
    texts = corpora.generate_tokenizer_edge_cases(3000) + [
        "".join(f"a{char}1 {char}" for char in assigned_chars[i::97]) for i in range(97)
    ]
    with many_small_tasks(spark, batch_rows=100):
        encoded_df = create_text_df(spark, texts).withColumn("ids", bpe.encode("text"))
        rows = collect_rows(encoded_df.withColumn("back", bpe.decode("ids")))
    assert all(
        row["ids"] == plain.encode_ordinary(row["text"]) and row["back"] == row["text"]
        for row in rows
    )


def test_offsets_match_reference_tokenizer_on_full_texts(spark):
    reference = Tokenizer.from_file(str(vocabulary_file("byte_bpe_50k.json")))
    reference.encode_special_tokens = True
    bpe = ByteLevelBpe.from_rank_file(spark, vocabulary_file("byte_bpe_50k.tiktoken"))
    texts = [
        None,
        "",
        corpora.generate_prose(random.Random(1), 50),
        *corpora.generate_tokenizer_edge_cases(200),
    ]
    for text, actual in (
        create_text_df(spark, texts)
        .select("text", bpe.encode_with_offsets("text"))
        .collect()
    ):
        expected = reference.encode(text or "", add_special_tokens=False)
        assert (actual.ids, list(zip(actual.starts, actual.ends))) == (
            expected.ids,
            expected.offsets,
        )


def test_decode_handles_partial_characters_and_unknown_ids(spark, bpe, plain):
    ids = plain.encode_ordinary("a𓀀")
    ids_df = spark.createDataFrame(
        [(ids,), (ids[:-1],), ([ids[0], None, -1, 10**6],), ([],), (None,)],
        "ids array<int>",
    )
    raw_bytes, texts = zip(
        *ids_df.coalesce(1).select(bpe.decode_bytes("ids"), bpe.decode("ids")).collect()
    )
    assert len(ids) > 2 and raw_bytes[1] == plain.decode_bytes(ids[:-1])
    assert texts == ("a𓀀", "a�", "a���", "", "")
