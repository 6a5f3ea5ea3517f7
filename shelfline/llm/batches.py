"""Helpers for running vectorised Python over untruncated texts in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from shelfline.llm.documents import sanitize_text

SLICE_BYTES = 2 * 2**20
SLICE_ROWS = 2048

# Groups are hash-partitioned, so each task needs several for the load to be balanced.
GROUPS_PER_TASK = 4


def slice_by_size(
    sizes: pa.Array, max_size: int, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_size``. An oversized row gets its own slice."""
    cumulative_sizes = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        offset = cumulative_sizes[start - 1] if start else 0
        size_stop = int(
            np.searchsorted(cumulative_sizes, offset + max_size, side="right")
        )
        stop = min(max(size_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``text`` so that each is small enough to tokenize."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch["text"]), SLICE_BYTES):
            yield batch[row_slice]


def record(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a record batch from the given columns."""
    return pa.RecordBatch.from_pydict(columns)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def map_text_column(
    docs: DataFrame,
    text_column: str,
    schema_ddl: str,
    make_batch_fn: Callable[[], Callable[[pa.Array], pa.RecordBatch]],
) -> DataFrame:
    """Add the columns in ``schema_ddl``, computed per text, replacing any with the same names.

    ``make_batch_fn`` is called once per task. It returns a function that maps an array of non-null
    texts to one row per text. There is no shuffle, and only the text column leaves the JVM.
    """
    schema = StructType.fromDDL(schema_ddl)

    @arrow_udf(schema)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for texts in batches:
            for row_slice in slice_by_size(pc.binary_length(texts), SLICE_BYTES):
                yield batch_fn(texts[row_slice]).to_struct_array()

    results = map_texts_udf(sanitize_text(text_column))
    return docs.withColumns({name: results[name] for name in schema.names})
