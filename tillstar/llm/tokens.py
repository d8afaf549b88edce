"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

from itertools import chain, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillstar.llm.texts import (
    ColumnBatch,
    counts_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    map_text_batches,
)

# Token ids are stored as packed little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 500_000
WORDS_PER_CALL = 256

# The last two UTF-8 bytes of each non-ASCII whitespace character.
UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code_point).encode()[-2:])
    for code_point in range(128, 0x3001)
    if chr(code_point).isspace()
]


def tokenize_documents(
    documents: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into chunks if it exceeds ``max_length``.

    Each row has the ``doc_id``, the 0-based chunk index ``piece``, and the chunk's token offset
    ``start``, ``length`` and ``ids``. Only the first chunk can be shorter than ``max_length``. Null
    or empty text yields just ``eos_id``. Duplicate rows produce duplicate chunks, and extra columns
    are ignored. Empty input returns no rows. ``tokenizer_path`` is a local ``tokenizers`` JSON file.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = _Encoder(documents.sparkSession.sparkContext.broadcast(tokenizer_json))

    def tokenize_batch(batch: pa.RecordBatch) -> ColumnBatch:
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // max_length)
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_indices = (
            np.arange(len(doc_indices)) - counts_to_offsets(chunk_counts)[doc_indices]
        )
        ends = (
            doc_lengths[doc_indices]
            - (chunk_counts[doc_indices] - 1 - chunk_indices) * max_length
        )
        lengths = np.minimum(ends, max_length)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": chunk_indices,
            "start": ends - lengths,
            "length": lengths,
            "ids": unflatten_bytes(
                ids, counts_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
            ).view(pa.large_binary()),
        }

    ddl = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_batches(documents.select("doc_id", "text"), tokenize_batch, ddl)


class _Encoder:
    """Lazily loaded per-task tokenizer.

    A byte-level tokenizer never merges a word with its trailing whitespace. Text can therefore be
    encoded word by word, each with its leading whitespace, and the result cached per word.
    """

    def __init__(self, tokenizer_json: Broadcast[str]) -> None:
        self._definition = tokenizer_json
        self._tokenizer: Tokenizer | None = None
        self._token_bytes: np.ndarray | None = None
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets."""
        if self._tokenizer is None:
            self._load()
        if self._token_bytes is None:
            id_lists = [self._ids(text or "") for text in texts.to_pylist()]
            return np.fromiter(
                chain.from_iterable(id_lists), TOKEN_ID_DTYPE
            ), counts_to_offsets([*map(len, id_lists)])
        data, offsets = flatten_bytes(texts)
        is_word_end = _mark_word_boundaries(data, offsets)
        is_boundary = is_word_end.copy()
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        is_interior = np.zeros(len(words.dictionary), bool)
        is_interior[
            words.indices.to_numpy()[
                is_word_end[boundaries[:-1]] & is_word_end[boundaries[1:]]
            ]
        ] = True
        encoded = self._encode_words(
            words.dictionary.to_numpy(zero_copy_only=False), is_interior
        )
        ids, word_offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            word_offsets[np.searchsorted(boundaries, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _load(self) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        uses_byte_level_regex = (
            isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        )
        if (
            uses_byte_level_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
        ):
            tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
            self._token_bytes = np.fromiter(map(len, tokens), np.int64)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: np.ndarray, is_interior: np.ndarray) -> list[bytes]:
        """Return the packed token ids of each word.

        Interior words have leading but no trailing whitespace, so they can be batched into one call.
        """
        cache = self._known
        if len(cache) > WORD_CACHE_SIZE:
            cache.clear()
        uncached = [
            word for word in compress(words, is_interior.tolist()) if word not in cache
        ]
        for batch_start in range(0, len(uncached), WORDS_PER_CALL):
            batch = uncached[batch_start : batch_start + WORDS_PER_CALL]
            ids = np.array(self._ids("".join(batch)), TOKEN_ID_DTYPE)
            word_offsets = counts_to_offsets([*map(len, map(str.encode, batch))])
            offsets = (
                np.searchsorted(counts_to_offsets(self._token_bytes[ids]), word_offsets)
                * TOKEN_ID_DTYPE.itemsize
            )
            packed = ids.tobytes()
            cache.update(
                zip(
                    batch,
                    (packed[start:end] for start, end in pairwise(offsets.tolist())),
                )
            )
        return [
            cache.get(word) or np.array(self._ids(word), TOKEN_ID_DTYPE).tobytes()
            for word in words
        ]


def _mark_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of spaces and newlines that follow a non-whitespace character in the same text."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data > 127))
    suffixes = data[multibyte_ends - 1].astype(np.int32) << 8 | data[multibyte_ends]
    is_boundary[multibyte_ends[np.isin(suffixes, UNICODE_SPACE_SUFFIXES)] + 1] = False
    is_boundary[offsets] = False
    return is_boundary
