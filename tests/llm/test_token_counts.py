"""Tests for unigram token counts, checked against brute force and the tokenizers library."""

import math
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfline.llm import jobs
from shelfline.llm.token_counts import ForwardTrie, count_tokens, read_piece_scores
from tests.builders import values
from tests.llm.corpus import (
    documents,
    collect_sorted_by_doc_id,
    make_numbered_documents,
    generate_text,
    with_extra_columns,
)

PIECES = {
    "▁": -1.0,
    "a": -2.0,
    "b": -2.0,
    "ab": -4.0,
    "▁a": -2.5,
    "bab": -3.0,
    "aaaa": -9.0,
}


def enumerate_segmentations(text: str):
    """Yield the score and negated token count of every possible segmentation of the text."""
    if not text:
        yield 0.0, 0
    for piece, score in PIECES.items():
        if text.startswith(piece):
            for suffix_score, negated_count in enumerate_segmentations(
                text[len(piece) :]
            ):
                yield score + suffix_score, negated_count - 1


@pytest.mark.parametrize("max_nodes", [5, 10_000])
def test_trie_finds_optimal_segmentation(max_nodes):
    trie = ForwardTrie(PIECES, max_nodes)
    rng = random.Random(2)
    for _ in range(400):
        pretoken = "▁" + "".join(rng.choices("ab", k=rng.randrange(10)))
        score, negated_count = max(enumerate_segmentations(pretoken))
        assert trie.measure(pretoken) == (-negated_count, score)
        assert len(trie) <= max_nodes + 11


def test_shared_prefix_is_scored_once():
    trie = ForwardTrie(PIECES, 100)
    for pretoken in ("▁abab", "▁abaa", "▁ab", "▁abab"):
        trie.measure(pretoken)
    assert len(trie) == 1 + len("▁abab") + 1


def test_counts_all_tokens_in_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, "a  é"), (3, "a  é")]
    rows += [(None, "bab" * 100_000), (4, "a " * 2**21)]
    docs = with_extra_columns(documents(spark, rows), "n_tokens")
    assert values(count_tokens(docs, PIECES), "doc_id", "n_pretokens", "n_tokens") == [
        (None, 1, 100_001),
        (1, 0, 0),
        (2, 0, 0),
        (3, 3, 5),
        (3, 3, 5),
        (4, 2**21 + 1, 2**21 + 1),
    ]
    assert count_tokens(documents(spark, []), PIECES).collect() == []


def test_counts_match_tokenizers_library(spark, tokenizer_dir):
    pieces = read_piece_scores(jobs.tokenizer_path(jobs.PIECE_FILE, tokenizer_dir))
    assert sum(map(math.exp, pieces.values())) == pytest.approx(1)
    reference_tokenizer = Tokenizer(
        models.Unigram([("<unk>", 0.0), *pieces.items()], 0, False)
    )
    reference_tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()

    texts = [
        "Überraschend viele Wörter,  déjà vu: 1984!",
        *(generate_text(n, 200) for n in range(20)),
    ]
    counts = collect_sorted_by_doc_id(
        count_tokens(make_numbered_documents(spark, texts), pieces)
    )
    for row, text in zip(counts, texts, strict=True):
        tokens = reference_tokenizer.encode(text).tokens
        assert row.n_tokens == len(tokens)
        assert row.log_probability == pytest.approx(sum(map(pieces.get, tokens)))


def test_counts_tokens_for_every_corpus_document(spark, data_dir, tokenizer_dir):
    corpus_dir = f"{data_dir}/sf0.001"
    texts = dict(
        values(jobs.read_corpus_table(spark, corpus_dir, "documents"), "doc_id", "text")
    )
    counts = jobs.unigram_token_counts(spark, corpus_dir).collect()
    assert len(counts) == len(texts)
    assert all(
        texts[r.doc_id].count(" ") + 1 == r.n_pretokens <= r.n_tokens for r in counts
    )
