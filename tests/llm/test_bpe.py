"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import base64
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import bpe, jobs
from tests.builders import table, values
from tests.llm.corpus import documents, generate_text, with_extra_columns

# GPT-2's split pattern.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000«…é漢🌿a1!'",
    "  ",
    "'s",
    "aaa",
    "<|endoftext|>",
]
_TEXTS = st.lists(
    st.sampled_from(_TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return bpe.read_rank_file(jobs.tokenizer_path(jobs.RANK_FILE, tokenizer_dir))


@pytest.fixture(scope="module")
def expected_ids(tokenizer_dir):
    lines = Path(tokenizer_dir, jobs.RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer):
    return bpe.BatchEncoder(tokenizer, max_tokens=500)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(_TEXTS, min_size=1, max_size=4))
def test_chunked_encoding_preserves_ids_and_offsets(
    tokenizer, forgetful_encoder, expected_ids, texts
):
    encoded = forgetful_encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
    for text, tokens in zip(texts, encoded, strict=True):
        assert tokens["token_ids"] == expected_ids(text)
        offsets = list(zip(tokens["token_starts"], tokens["token_ends"], strict=True))
        assert offsets == tokenizer.encode(text).offsets


def test_edge_case_rows_round_trip(spark, tokenizer, expected_ids):
    rows = [
        (1, None),
        (2, ""),
        (3, "Ünï 軽量 🌿\x00"),
        (3, "Ünï 軽量 🌿\x00"),
        (None, " \n "),
    ]
    rows += [(4, generate_text(1, 500_000)), (5, "xyz" * 20_000)]
    docs = with_extra_columns(documents(spark, rows), "token_ids", "decoded_text")
    decoded = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).toArrow().to_pylist()
    assert len(decoded) == len(rows)
    for row in decoded:
        assert row["token_ids"] == expected_ids(row["text"] or "")
        assert (
            row["decoded_text"] == row["decoded_bytes"].decode() == (row["text"] or "")
        )
    assert (
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_decode_preserves_bytes_of_truncated_character(spark, tokenizer, expected_ids):
    ids = expected_ids("a𐐀")
    id_lists = [ids, ids[:2], None, [None], [-1], [10**6], []]
    df = table(spark, "n int, token_ids array<int>", list(enumerate(id_lists)))
    decoded = values(bpe.decode(df, tokenizer), "n", "decoded_text", "decoded_bytes")
    assert [row[1:] for row in decoded] == [
        ("a𐐀", "a𐐀".encode()),
        ("a\ufffd", b"a\xf0"),
        *[(None, None)] * 4,
        ("", b""),
    ]


def test_corpus_encoding_matches_tiktoken(spark, data_dir, expected_ids):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def compute_digests(doc_id: int, text: str) -> tuple:
        ids = expected_ids(text)
        return doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text)

    corpus_dir = f"{data_dir}/sf0.001"
    docs = values(
        jobs.read_corpus_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    actual = jobs.bpe_round_trip(spark, corpus_dir)
    assert values(actual, *actual.columns) == [compute_digests(*doc) for doc in docs]
