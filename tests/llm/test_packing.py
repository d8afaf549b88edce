"""Tests for tokenization (against the tokenizer directly) and packing (examples and round trips)."""

import os
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, random_text
from tillstar.llm.packing import best_two_fit, pack, build_sequences
from tillstar.llm.tokens import TOKEN_ID_DTYPE, tokenize_documents


def get_tokenizer_path(filename="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def test_swapping_shortest_chunk_for_two_reduces_sequence_count():
    lengths = [5, 4, 4, 3, 2, 2]
    bins = [[lengths[i] for i in indices] for indices in best_two_fit(lengths, 10)]
    assert bins == [[5, 3, 2], [4, 4, 2]]


@given(st.lists(st.integers(1, 20)))
@settings(deadline=None)
def test_each_chunk_is_packed_once_within_capacity(lengths):
    bins = list(best_two_fit(lengths, 20))
    assert sorted(sum(bins, [])) == list(range(len(lengths)))
    assert all(0 < sum(lengths[i] for i in indices) <= 20 for indices in bins)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_concatenated_chunks_match_tokenizer_output(spark, name):
    rng = Random(1)
    fragments = [*" \n\t\r\x1c\x85\xa0 　àé語🙂.1", "  ", "'s", "word", "<|endoftext|>"]
    texts = [None, "", " ", "\n", " a" * 63, " a" * 64, random_text(rng, 20_000)]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(400)]
    chunks_df = tokenize_documents(
        create_documents_df(spark, enumerate(texts)), get_tokenizer_path(name), 64, 2
    )
    ids_by_doc = [[] for _ in texts]
    for row in chunks_df.orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()
        assert (row.start, row.length) == (len(ids_by_doc[row.doc_id]), len(ids))
        assert len(ids) == 64 or (row.piece == 0 and 0 < len(ids) < 64)
        ids_by_doc[row.doc_id] += ids
    encode = Tokenizer.from_file(get_tokenizer_path(name)).encode
    assert ids_by_doc == [
        [*encode(text or "", add_special_tokens=False).ids, 2] for text in texts
    ]


def test_sequences_contain_all_chunks_with_little_padding(spark):
    rng = Random(2)
    rows = [(i, random_text(rng, rng.randint(0, 50))) for i in range(900)]
    chunks_df = tokenize_documents(
        create_documents_df(spark, [*rows, *rows[:9]]), get_tokenizer_path(), 128, 2
    )
    packed_df = pack(
        chunks_df.withColumn("offset", chunks_df.piece), 128, shard_pieces=500
    )
    sequences = {
        row.sequence_id: row.ids for row in build_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        map(tuple, chunks_df.collect())
    )
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset)
        for row in packed_rows
    )
    token_counts = [len(ids) // 4 for ids in sequences.values()]
    assert max(token_counts) == 128 and sum(token_counts) == sum(
        row.length for row in packed_rows
    )
    assert sum(token_counts) > 0.97 * 128 * len(token_counts)


def test_empty_input_returns_no_sequences(spark):
    assert pack(
        tokenize_documents(create_documents_df(spark, []), get_tokenizer_path(), 8, 2),
        8,
    ).isEmpty()
