"""Count tokens under a unigram model, caching Viterbi segmentation scores in a trie.

The best segmentation of a prefix does not depend on what follows it. Each trie node therefore stores
the forward score of its prefix, computed once for all pre-tokens that share that prefix.
"""

import math
from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from shelfline.llm.batches import record, map_text_column
from shelfline.llm.words import Words

WORD_START = "▁"

_CODE_POINT_BITS = 21
_BYTE_PENALTY = 10.0


def read_piece_scores(path: str) -> dict[str, float]:
    """Load the log-probability of each non-special piece from a SentencePiece model file.

    Unigram models store log-probabilities directly. BPE models store integer ranks instead, which
    are converted to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked = sorted(scores, key=scores.get, reverse=True)
    total = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {
        piece: -math.log(rank * total) for rank, piece in enumerate(ranked, start=1)
    }


class ForwardTrie:
    """Trie of pre-tokens that caches the score and token count of each prefix's best segmentation.

    The cache is cleared once it exceeds ``max_nodes`` nodes, which does not affect results.
    """

    def __init__(self, piece_scores: Mapping[str, float], max_nodes: int):
        # Index piece suffixes too, so that the search for longer pieces can stop early.
        suffixes = (
            piece[start:] for piece in piece_scores for start in range(1, len(piece))
        )
        self._endings = dict.fromkeys(suffixes, -math.inf) | dict(piece_scores)
        self._byte_score = min(piece_scores.values(), default=0.0) - _BYTE_PENALTY
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._scores)

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._terminals: dict[str, int] = {}
        self._scores, self._counts = array("d", [0.0]), array("q", [0])

    def _grow(self, pretoken: str, path: list[int]) -> int:
        """Add the next node after ``path``, scoring every piece that ends at its character."""
        end = len(path)
        scores = self._scores
        counts = self._counts
        n_bytes = len(pretoken[end - 1].encode())
        best_score = scores[path[-1]] + n_bytes * self._byte_score
        best_count = counts[path[-1]] + n_bytes
        for start in range(end - 1, -1, -1):
            piece_score = self._endings.get(pretoken[start:end])
            if piece_score is None:
                break
            score = scores[path[start]] + piece_score
            if score > best_score or (
                score == best_score and counts[path[start]] < best_count
            ):
                best_score = score
                best_count = counts[path[start]] + 1
        scores.append(best_score)
        counts.append(best_count)
        return len(scores) - 1

    def _insert(self, pretoken: str) -> int:
        if len(self) > self._max_nodes:
            self._clear()
        path, children = [0], self._children
        for character in pretoken:
            edge = path[-1] << _CODE_POINT_BITS | ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._grow(pretoken, path)
            path.append(node)
        self._terminals[pretoken] = path[-1]
        return path[-1]

    def measure(self, pretoken: str) -> tuple[int, float]:
        """Return the best segmentation's token count and score, preferring fewer tokens on ties."""
        node = self._terminals.get(pretoken) or self._insert(pretoken)
        return self._counts[node], self._scores[node]

    def measure_texts(self, texts: pa.Array) -> pa.RecordBatch:
        """Return the pre-token count, token count and log-probability of each text."""
        words = Words.of(pc.split_pattern(texts, " "))
        words = words.where(pc.binary_length(texts).to_numpy()[words.rows] > 0)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        counts, scores = np.array(
            [self.measure(WORD_START + word) for word in vocabulary]
        ).T
        return record(
            n_pretokens=words.counts(),
            n_tokens=words.totals(counts.astype(np.int64)),
            log_probability=words.totals(scores),
        )


def count_tokens(
    docs: DataFrame,
    piece_scores: Mapping[str, float],
    text_column: str = "text",
    max_trie_nodes: int = 750_000,
) -> DataFrame:
    """Add ``n_pretokens``, ``n_tokens`` and ``log_probability`` for each text's best segmentation.

    A pre-token begins at the start of the text and at every space, which is encoded as
    ``WORD_START``. Out-of-vocabulary characters fall back to one token per byte. Null and empty
    texts have 0 tokens. Texts are neither truncated nor deduplicated, and empty input returns no
    rows. Existing columns with the same names are overwritten.

    Each task keeps its own trie, capped at roughly ``max_trie_nodes``, so no shuffle is needed. The
    vocabulary is broadcast, as its size does not depend on the corpus.
    """
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(dict(piece_scores))
    return map_text_column(
        docs,
        text_column,
        "n_pretokens long, n_tokens long, log_probability double",
        lambda: ForwardTrie(broadcast_scores.value, max_trie_nodes).measure_texts,
    )
