"""Byte-level BPE encoding and decoding with the tokenizers library, over Arrow batches."""

import base64
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfline.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    record,
    slice_by_size,
    map_text_column,
)

_BYTES_PER_CALL, _CHUNKS_PER_CALL = 2**15, 256
_TOKENS_PER_BATCH = 2**19

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))


def bytes_to_unicode() -> dict[int, int]:
    """Map each byte to the printable code point that represents it in a byte-level vocabulary.

    Visible Latin-1 characters map to themselves, and the other bytes are numbered from 256.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | {
        byte: 256 + i for i, byte in enumerate(remapped)
    }


def read_rank_file(path: str) -> Tokenizer:
    """Load a rank file as a tokenizer whose ids match tiktoken's with the GPT-2 split pattern.

    The file ranks tokens rather than merges, so any pair that concatenates to another token is
    merged at that token's rank.
    """
    byte_encoder = bytes_to_unicode()
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {
        base64.b64decode(t).decode("latin-1").translate(byte_encoder): int(n)
        for t, n in lines
    }
    merges = [
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each word's leading space and return the chunks and per-text offsets.

    The split pattern never matches across these boundaries, so chunks can be encoded independently.
    """
    joined = b"".join(texts.cast(pa.large_binary()).to_pylist())
    data = np.frombuffer(joined, dtype=np.uint8)
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (bounds, joined))
    )
    return chunks, np.searchsorted(bounds, text_offsets)


class BatchEncoder:
    """Batch text encoder that caches tokens per chunk and calls the tokenizer only on cache misses.

    The cache is cleared once it exceeds ``max_tokens``, which does not affect the output.
    """

    def __init__(self, tokenizer: Tokenizer, max_tokens: int = 2**21):
        self._tokenizer = tokenizer
        self._max_tokens = max_tokens
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._counts = np.empty(0, np.int64)  # Token count per cached chunk
        self._tokens = np.empty(
            (0, 3), np.int32
        )  # (id, start, end), with chunk-relative offsets

    def _learn(self, chunks: pa.Array) -> None:
        tokens, counts = [self._tokens], [self._counts]
        for row_slice in slice_by_size(
            pc.binary_length(chunks), _BYTES_PER_CALL, _CHUNKS_PER_CALL
        ):
            words = chunks[row_slice].to_numpy(zero_copy_only=False).tolist()
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.fromiter(
                chain.from_iterable(encoding.offsets), np.int32
            ).reshape(-1, 2)
            tokens.append(np.column_stack([np.array(encoding.ids, np.int32), offsets]))
            counts.append(np.bincount(encoding.word_ids, minlength=len(words)))
        self._known = pa.concat_arrays([self._known, chunks])
        self._tokens, self._counts = np.concatenate(tokens), np.concatenate(counts)

    def _places(self, chunks: pa.Array) -> np.ndarray:
        """Return each chunk's cache index, encoding and caching any new chunks."""
        if len(self._tokens) > self._max_tokens:
            self._forget()
        dict_encoded = chunks.dictionary_encode()
        cache_idx = np.array(
            pc.index_in(dict_encoded.dictionary, self._known).fill_null(-1)
        )
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._known) + np.arange(len(misses))
        self._learn(dict_encoded.dictionary.take(misses))
        return cache_idx[dict_encoded.indices.to_numpy()]

    def encode(self, texts: pa.Array) -> pa.RecordBatch:
        """Return ``token_ids``, ``token_starts`` and ``token_ends`` for each text."""
        chunks, chunk_offsets = _split_into_chunks(texts)
        cache_idx = self._places(chunks)
        counts = self._counts[cache_idx]
        token_offsets = lengths_to_offsets(counts)
        base_idx = np.repeat(
            lengths_to_offsets(self._counts)[cache_idx] - token_offsets[:-1], counts
        )
        ids, starts, ends = self._tokens.take(
            base_idx + np.arange(len(base_idx)), axis=0
        ).T

        char_offsets = lengths_to_offsets(pc.utf8_length(chunks).to_numpy())
        text_starts = np.repeat(
            char_offsets[chunk_offsets[:-1]], np.diff(chunk_offsets)
        )
        shifts = np.repeat((char_offsets[:-1] - text_starts).astype(np.int32), counts)
        lengths = np.diff(token_offsets[chunk_offsets])
        return record(
            token_ids=to_list_array(ids.copy(), lengths),
            token_starts=to_list_array(starts + shifts, lengths),
            token_ends=to_list_array(ends + shifts, lengths),
        )


def _build_decode_table(tokenizer: Tokenizer) -> pa.Array:
    """Build an id-to-bytes table by inverting :func:`bytes_to_unicode`. The last entry is null."""
    byte_decoder = {code_point: byte for byte, code_point in bytes_to_unicode().items()}
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    bytes_by_id = {
        i: token.translate(byte_decoder).encode("latin-1") for token, i in vocab.items()
    }
    return pa.array(
        [bytes_by_id.get(i) for i in range(max(bytes_by_id) + 2)], pa.binary()
    )


def _decode_batch(decode_table: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    unknown_id = len(decode_table) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    tokens = decode_table.take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    joined = pc.binary_join(
        to_list_array(tokens, id_lists.value_lengths().fill_null(0).to_numpy()), b""
    )
    return pc.if_else(id_lists.is_valid(), joined, None)


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_column: str = "text",
    *,
    round_trip: bool = False
) -> DataFrame:
    """Tokenize each text, adding ``token_ids``, ``token_starts`` and ``token_ends``.

    Offsets are zero-based, end-exclusive character positions. A character split across tokens is
    included in each token's span. ``round_trip`` also adds ``decoded_bytes`` in the same pass.

    Null and empty texts produce no tokens, and special tokens are encoded as plain text. Texts are
    neither truncated nor deduplicated, and empty input returns no rows. Output columns replace
    existing columns with the same names.

    There is no shuffle, and only the tokenizer is broadcast. It must use the GPT-2 split pattern,
    as tokenizers from :func:`read_rank_file` do.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, _build_decode_table(tokenizer))
    )

    def make_batch_fn() -> Callable[[pa.Array], pa.RecordBatch]:
        worker_tokenizer, decode_table = tokenizer_bc.value
        worker_tokenizer.encode_special_tokens = True
        encoder = BatchEncoder(worker_tokenizer)

        def encode_and_decode(texts: pa.Array) -> pa.RecordBatch:
            tokens = encoder.encode(texts)
            decoded = _decode_batch(decode_table, tokens["token_ids"])
            return tokens.append_column("decoded_bytes", decoded)

        return encode_and_decode if round_trip else encoder.encode

    schema_ddl = "token_ids array<int>, token_starts array<int>, token_ends array<int>"
    if round_trip:
        schema_ddl += ", decoded_bytes binary"
    return map_text_column(docs, text_column, schema_ddl, make_batch_fn)


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids, adding ``decoded_bytes`` and ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. A
    truncated character, e.g. at the edge of a context window, becomes U+FFFD in the text while its
    bytes are preserved. A null list, or one with a null or unknown id, decodes to null. Output
    columns replace existing columns with the same names.
    """
    decode_table_bc = df.sparkSession.sparkContext.broadcast(
        _build_decode_table(tokenizer)
    )

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in slice_by_size(id_lists.value_lengths(), _TOKENS_PER_BATCH):
                yield _decode_batch(decode_table_bc.value, id_lists[row_slice])

    decoded = decode_udf(ids_column)
    text = make_valid_utf8(decoded.cast("string"))
    return df.withColumns({"decoded_bytes": decoded, "decoded_text": text})
