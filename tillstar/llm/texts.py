"""Utilities for processing text within a task as size-bounded batches of flat byte or word arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 21

# Words are delimited by these ASCII whitespace bytes.
WHITESPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ColumnBatch = Mapping[str, Any]


def slices_of(texts: pa.Array) -> Iterator[slice]:
    """Split rows into contiguous slices of about ``SLICE_BYTES`` of text, never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def map_text_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], ColumnBatch], ddl: str
) -> DataFrame:
    """Apply ``batch_fn`` to batches of rows with a ``text`` column, producing the schema ``ddl``.

    Columns that ``batch_fn`` omits are passed through from the input batch, in which case its
    output must align row for row with the input.
    """
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[row_slice] for row_slice in slices_of(batch["text"])):
                columns = {
                    **dict(zip(chunk.column_names, chunk.columns)),
                    **batch_fn(chunk),
                }
                yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. This is the zero-copy inverse of ``flatten_bytes``."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Group consecutive values into one list per row, with lengths given by ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts), values)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, used to combine hashes."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


class Words(NamedTuple):
    """The words of a batch of texts, in order, dictionary-encoded as ``ids`` into ``vocabulary``.

    ``owners`` holds the text index of each word, and ``counts`` the word count of each text.
    ``starts`` and ``ends`` are byte offsets into the data returned by ``flatten_bytes``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.counts))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.owners[mask], minlength=len(self.counts))

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word n-gram that lies within a single text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(end_text_indices == self.owners[: len(end_text_indices)])

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of words covered by a ``width``-word n-gram that repeats within its text."""
        starts = self.windows(width)
        group_ids = self.owners[starts]
        for offset in range(width):
            group_ids, _ = pd.factorize(
                group_ids * len(self.vocabulary) + self.ids[starts + offset]
            )
            is_repeated = np.bincount(group_ids)[group_ids] > 1
            starts = starts[is_repeated]
            group_ids = group_ids[is_repeated]
        is_covered = np.zeros(len(self.ids), bool)
        for offset in range(width):
            is_covered[starts + offset] = True
        return is_covered


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Split texts into words on ASCII ``separators``. Null texts yield no words."""
    data, offsets = flatten_bytes(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = unflatten_bytes(
        raw.translate(None, separators), counts_to_offsets(ends - starts)
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, offsets))
    text_indices = np.repeat(np.arange(len(counts)), counts)
    return Words(
        words.dictionary, words.indices.to_numpy(), text_indices, counts, starts, ends
    )
