"""Toxic span detection and document scoring with a conditional random field (CRF).

The tagger is trained on texts with labelled toxic spans. If only document labels are available,
``label_spans_from_cues`` derives the spans first. A token's features are its *stems*, the whole
word and its prefixes, so that one labelled form of a word generalises to the others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.crf import forward_backward
from tillstar.llm.fitting import sample_labelled_documents, minimise
from tillstar.llm.texts import (
    ColumnBatch,
    counts_to_offsets,
    flatten_bytes,
    to_list_array,
    map_text_batches,
    split_words,
)
from tillstar.llm.workspace import workspace
from tillstar.sources.scratch import stage

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
UNICODE_PUNCTUATION = "«»‘’“”„…–—¡¿"
STEM_LENGTHS = range(3, 11)
SPANS_FIELD = "spans array<struct<start: long, end: long>>"

# Assumed rate at which a true cue occurs in a non-toxic document.
CUE_ERROR_RATE = 0.02
# At this evidence, a stem found only in toxic documents is a cue even if other cues cover them.
CERTAIN_EVIDENCE = 16.0
# Tokens per training chain. At this length most chains are duplicates and collapse into a count.
CHAIN_TOKENS = 16
# A stem can be predictive by occurring in a document at all, or only in two distinct word forms.
FORM_COUNT_THRESHOLDS = (1, 2)
# Search grid for the evidence-to-score calibration curve. The first pair is a plain noisy-or.
SCALES = np.geomspace(1, 12, 30).tolist()
SHAPES = (1.0, 1.5, 2.0, 3.0, 4.0)


class Tagger(NamedTuple):
    """CRF parameters. A token's emission is ``bias`` plus the ``weights`` of its matching ``stems``.

    A document's score is 1 - exp(-(evidence / ``scale``) ^ ``shape``).
    """

    stems: list[str]
    weights: np.ndarray
    bias: float
    coupling: float
    scale: float = 1.0
    shape: float = 1.0

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return -np.expm1(-((evidence / self.scale) ** self.shape))


def tag_toxicity(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each ``doc_id`` with its ``score`` from 0 to 1, ``evidence`` and predicted ``spans``.

    The evidence sums -log(1 - p) over each token's marginal p of starting a span. Spans are runs of
    tokens that are more likely toxic than not, as end-exclusive code point offsets. A null or empty
    text scores 0. Duplicate rows are preserved, other columns are ignored, and empty input returns
    no rows.
    """

    def tag_batch(rows: pa.RecordBatch) -> ColumnBatch:
        tokens = _Tokens(rows["text"])
        words = tokens.words
        word_weights = np.append(tagger.weights, 0)[
            _lookup_stem_indices(tokens.forms, tagger.stems)
        ].sum(axis=0)
        marginals = forward_backward(
            word_weights[words.ids] + tagger.bias, words.owners, tagger.coupling
        )
        start_probs = np.clip(marginals.inside - marginals.continues, 0, 1 - 1e-12)
        evidence = words.total(-np.log1p(-start_probs)).astype(float)
        spans = tokens.spans_of(marginals.inside >= 0.5)
        return {"score": tagger.score(evidence), "evidence": evidence, "spans": spans}

    ddl = f"doc_id long, score double, evidence double, {SPANS_FIELD}"
    return map_text_batches(documents.select("doc_id", "text"), tag_batch, ddl)


def fit_from_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> Tagger:
    """Fit and calibrate a tagger on at most ``max_rows`` documents, using their ``toxic`` labels."""
    with workspace(documents.sparkSession):
        sample = sample_labelled_documents(documents, labels, "toxic", max_rows)
        deduplicated = stage(
            sample.select("text", (F.col("label") == 1).alias("toxic")).distinct()
        )
        return calibrate_tagger(
            fit_tagger(stage(label_spans_from_cues(deduplicated))), deduplicated
        )


def calibrate_tagger(tagger: Tagger, labelled_df: DataFrame) -> Tagger:
    """Return the tagger with the scale and shape that minimise squared error against ``toxic``.

    If clean documents also contain the odd suspicious word, a high score then needs more than one.
    """
    labels_as_ids = labelled_df.selectExpr("bigint(toxic) AS doc_id", "text")
    evidence_bin = F.round(F.least("evidence", F.lit(4 * SCALES[-1])), 1)
    histogram = (
        tag_toxicity(labels_as_ids, tagger)
        .groupBy(evidence_bin, "doc_id")
        .count()
        .collect()
    )
    evidence, toxic, counts = np.array(histogram, float).reshape(-1, 3).T
    candidates = (
        tagger._replace(scale=scale, shape=shape)
        for scale in SCALES
        for shape in SHAPES
    )
    return min(
        candidates,
        key=lambda model: round(counts @ (model.score(evidence) - toxic) ** 2, 1),
    )


def fit_tagger(
    annotated_df: DataFrame,
    max_stems: int = 20_000,
    max_chains: int = 20_000,
    l2_penalty: float = 0.01,
    max_steps: int = 80,
) -> Tagger:
    """Fit a tagger by maximum likelihood, labelling the tokens of each ``text`` from its ``spans``.

    Features are at most ``max_stems`` stems that occur mostly inside spans. Spark counts identical
    chains, and at most ``max_chains`` distinct ones are collected, most frequent first.
    If the training data has no spans, the tagger predicts none.
    """
    stems = _select_predictive_stems(annotated_df, max_stems)

    def split_into_chains(rows: pa.RecordBatch) -> ColumnBatch:
        tokens = _Tokens(rows["text"])
        words = tokens.words
        forms = pc.if_else(_has_any_stem(tokens.forms, stems), tokens.forms, "").take(
            words.ids
        )
        positions = (
            np.arange(len(words.ids)) - counts_to_offsets(words.counts)[words.owners]
        )
        chain_lengths = np.diff(
            np.flatnonzero(positions % CHAIN_TOKENS == 0), append=len(positions)
        )
        tags = tokens.within(rows["spans"])
        return {
            "forms": to_list_array(forms, chain_lengths),
            "tags": to_list_array(tags, chain_lengths),
        }

    chains = map_text_batches(
        annotated_df, split_into_chains, "forms array<string>, tags array<boolean>"
    )
    chains = chains.groupBy("forms", "tags").count()
    sample = chains.orderBy(F.desc("count"), F.xxhash64("forms", "tags")).limit(
        max_chains
    )
    return _fit_crf(sample.toArrow(), stems, l2_penalty, max_steps)


def label_spans_from_cues(
    labelled_df: DataFrame, max_candidates: int = 20_000
) -> DataFrame:
    """Derive ``spans`` for each staged ``text`` from its document-level ``toxic`` label.

    Spans cover the tokens of a toxic text that contain a cue: a stem that occurs, or occurs in
    several forms, almost only in toxic documents. A rare stem can do so by chance, so candidates are
    selected greedily by weight of evidence, and each marginal gain must beat a multiple-testing penalty.
    """
    toxic_count, total_count = labelled_df.agg(
        F.count_if("toxic"), F.count("*")
    ).first()
    base_rate = (toxic_count + 1) / (total_count + 2)
    gain = math.log(1 / base_rate)
    loss = math.log(1 / CUE_ERROR_RATE)
    candidates = (
        map_text_batches(
            labelled_df,
            _count_documents_by_stem,
            "stem string, forms long, toxic long, clean long",
        )
        .groupBy("stem", "forms")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("evidence", gain * F.col("toxic") - loss * F.col("clean"))
        .where("toxic > 1 AND evidence > 0")
        .orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem", "forms")
        .take(max_candidates)
    )
    inverted_index = _build_inverted_index(
        labelled_df.where("toxic"), sorted({row.stem for row in candidates})
    )
    cues, covered_docs = [], set()
    for row in candidates:
        matching_docs = inverted_index[row.stem, row.forms]
        marginal_gain = gain * len(matching_docs - covered_docs) - loss * row.clean
        if marginal_gain > math.log(len(candidates)) or (
            not row.clean and row.evidence >= CERTAIN_EVIDENCE
        ):
            cues.append(row.stem)
            covered_docs |= matching_docs

    def label_batch(rows: pa.RecordBatch) -> ColumnBatch:
        tokens = _Tokens(rows["text"])
        in_toxic_doc = rows["toxic"].to_numpy(zero_copy_only=False)[tokens.words.owners]
        return {
            "spans": tokens.spans_of(
                _has_any_stem(tokens.forms, cues)[tokens.words.ids] & in_toxic_doc
            )
        }

    return map_text_batches(labelled_df, label_batch, f"text string, {SPANS_FIELD}")


class _Tokens:
    """The alphanumeric tokens of a batch of texts, with each distinct token's lower-case form."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = split_words(texts, SEPARATORS)
        trimmed = pc.utf8_trim(
            self.words.vocabulary.cast(pa.string()), UNICODE_PUNCTUATION
        )
        self.forms = pc.utf8_lower(trimmed)
        data, byte_offsets = flatten_bytes(texts)
        self._continuation_bytes = np.flatnonzero(data >> 6 == 0b10)
        self._text_starts = self._code_points(byte_offsets)

    def spans_of(self, mask: np.ndarray) -> pa.Array:
        """Return, per text, the offsets of each run of consecutive tokens selected by ``mask``."""
        words = self.words
        token_indices = np.flatnonzero(mask)
        is_boundary = (
            np.diff(token_indices + words.owners[token_indices], prepend=-2, append=-2)
            != 1
        )
        first_tokens = token_indices[is_boundary[:-1]]
        last_tokens = token_indices[is_boundary[1:]]
        text_starts = self._text_starts[words.owners[first_tokens]]
        byte_bounds = words.starts[first_tokens], words.ends[last_tokens]
        offsets = [self._code_points(bound) - text_starts for bound in byte_bounds]
        return to_list_array(
            pa.StructArray.from_arrays(offsets, ["start", "end"]),
            words.count(first_tokens),
        )

    def within(self, spans: pa.Array) -> np.ndarray:
        """Return whether each token starts inside one of its text's spans."""
        text_starts = self._text_starts[pc.list_parent_indices(spans).to_numpy()]
        token_starts = self._code_points(self.words.starts)
        num_started, num_ended = (
            np.searchsorted(
                np.sort(offsets.to_numpy() + text_starts), token_starts, "right"
            )
            for offsets in spans.flatten().flatten()
        )
        return num_started > num_ended

    def _code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)


def _extract_stems(forms: pa.Array) -> pa.Array:
    """Return stems grouped by length, null where a form is too short. Whole words end in a space."""
    lengths = pc.utf8_length(forms)
    prefixes = (
        pc.if_else(
            pc.less(lengths, length), None, pc.utf8_slice_codeunits(forms, 0, length)
        )
        for length in STEM_LENGTHS
    )
    return pa.concat_arrays([*prefixes, pc.binary_join_element_wise(forms, "", " ")])


def _lookup_stem_indices(
    forms: pa.Array, stems: Sequence[str] | pa.Array
) -> np.ndarray:
    """Return a (stem length, form) matrix of indices into ``stems``, with -1 for no match."""
    indices = pc.index_in(
        _extract_stems(forms), pa.array(stems, pa.string())
    ).fill_null(-1)
    return indices.to_numpy().reshape(len(STEM_LENGTHS) + 1, len(forms))


def _has_any_stem(forms: pa.Array, stems: Sequence[str]) -> np.ndarray:
    return (_lookup_stem_indices(forms, stems) >= 0).any(axis=0)


def _find_stem_occurrences(
    tokens: _Tokens, stems: Sequence[str] | pa.Array
) -> np.ndarray:
    """Return parallel arrays of stem index, text index and each ``FORM_COUNT_THRESHOLDS`` value met."""
    words = tokens.words
    num_texts = len(tokens.words.counts)
    encoded_forms = tokens.forms.dictionary_encode()
    token_form_ids = encoded_forms.indices.to_numpy()[words.ids]
    form_ids, text_indices = np.divmod(
        pd.unique(token_form_ids * np.int64(num_texts) + words.owners), num_texts
    )
    stem_indices = _lookup_stem_indices(encoded_forms.dictionary, stems)[:, form_ids]
    pairs, counts = np.unique(
        (stem_indices * np.int64(num_texts) + text_indices)[stem_indices >= 0],
        return_counts=True,
    )
    pair_indices, threshold_indices = np.nonzero(
        counts[:, None] >= FORM_COUNT_THRESHOLDS
    )
    return np.array(
        [
            *np.divmod(pairs[pair_indices], num_texts),
            np.take(FORM_COUNT_THRESHOLDS, threshold_indices),
        ]
    )


def _count_documents_by_stem(rows: pa.RecordBatch) -> ColumnBatch:
    tokens = _Tokens(rows["text"])
    stems = _extract_stems(tokens.forms).drop_null().unique()
    stem_indices, text_indices, thresholds = _find_stem_occurrences(tokens, stems)
    is_toxic = rows["toxic"].to_numpy(zero_copy_only=False)[text_indices]
    group_ids, group_keys = pd.factorize(thresholds * len(stems) + stem_indices)
    thresholds, stem_indices = np.divmod(group_keys, len(stems))
    return {
        "stem": stems.take(stem_indices),
        "forms": thresholds,
        "toxic": np.bincount(group_ids[is_toxic], minlength=len(group_keys)),
        "clean": np.bincount(group_ids[~is_toxic], minlength=len(group_keys)),
    }


def _build_inverted_index(
    texts: DataFrame, stems: list[str]
) -> dict[tuple[str, int], set[int]]:
    """Map each (stem, form count threshold) to the hashes of the texts that meet the threshold."""

    def find_postings(rows: pa.RecordBatch) -> ColumnBatch:
        stem_indices, text_indices, thresholds = _find_stem_occurrences(
            _Tokens(rows["text"]), stems
        )
        return {
            "place": stem_indices,
            "forms": thresholds,
            "holder": rows["holder"].take(text_indices),
        }

    hashed_texts = texts.select("text", F.xxhash64("text").alias("holder"))
    postings = map_text_batches(
        hashed_texts, find_postings, "place long, forms long, holder long"
    )
    posting_lists = (
        postings.groupBy("place", "forms").agg(F.collect_list("holder")).collect()
    )
    return {
        (stems[index], threshold): set(hashes)
        for index, threshold, hashes in posting_lists
    }


def _count_tokens_by_stem(rows: pa.RecordBatch) -> ColumnBatch:
    tokens = _Tokens(rows["text"])
    word_ids = tokens.words.ids
    stems_per_form = len(STEM_LENGTHS) + 1
    counts = {
        name: np.tile(np.bincount(ids, minlength=len(tokens.forms)), stems_per_form)
        for name, ids in (
            ("tokens", word_ids),
            ("marked", word_ids[tokens.within(rows["spans"])]),
        )
    }
    stems = pa.table({"stem": _extract_stems(tokens.forms), **counts}).drop_null()
    sums = stems.group_by("stem", use_threads=False).aggregate(
        [(name, "sum") for name in counts]
    )
    return {"stem": sums["stem"].combine_chunks()} | {
        name: sums[f"{name}_sum"].to_numpy() for name in counts
    }


def _select_predictive_stems(annotated_df: DataFrame, max_stems: int) -> list[str]:
    """Select stems that occur mostly inside spans and are more predictive than their prefixes.

    A stem is the longest common prefix of its labelled words, so "moron" covers "morons" but not
    "more". The precision of rare stems is discounted to avoid overfitting to individual words.
    """
    stem_counts = (
        map_text_batches(
            annotated_df, _count_tokens_by_stem, "stem string, tokens long, marked long"
        )
        .groupBy("stem")
        .agg(F.sum("marked").alias("marked"), F.sum("tokens").alias("tokens"))
        .where("2 * marked >= tokens")
        .orderBy(F.desc("marked"), "stem")
        .take(max_stems)
    )
    redundant_prefixes = {
        (stem[:-1], positives)
        for stem, positives, _ in stem_counts
        if not stem.endswith(" ")
    }
    precisions = {
        stem: positives / (total + 2 * math.sqrt(total))
        for stem, positives, total in stem_counts
        if (stem, positives) not in redundant_prefixes
    }
    return [
        stem
        for stem, precision in precisions.items()
        if all(
            precisions.get(stem[:length], 0) < precision for length in range(len(stem))
        )
    ]


def _fit_crf(
    chains: pa.Table, stems: list[str], l2_penalty: float, max_steps: int
) -> Tagger:
    forms, tags = (chains[name].combine_chunks() for name in ("forms", "tags"))
    chain_indices = pc.list_parent_indices(forms).to_numpy()
    counts = chains["count"].to_numpy()[chain_indices]
    in_span = tags.flatten().to_numpy(zero_copy_only=False)
    continues_span = (
        in_span & np.roll(in_span, 1) & (np.diff(chain_indices, prepend=-1) == 0)
    )
    stem_indices = _lookup_stem_indices(forms.flatten(), stems)
    token_indices = np.nonzero(stem_indices >= 0)[1]
    feature_indices = stem_indices[stem_indices >= 0]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias = params[0]
        coupling = params[1]
        weights = params[2:]
        emissions = bias + np.bincount(
            token_indices, weights[feature_indices], len(chain_indices)
        )
        marginals = forward_backward(emissions, chain_indices, coupling)
        loss = counts @ (
            marginals.log_norms - emissions * in_span - coupling * continues_span
        )
        residuals = counts * (marginals.inside - in_span)
        weight_grad = (
            np.bincount(feature_indices, residuals[token_indices], len(stems))
            + l2_penalty * weights
        )
        coupling_grad = counts @ (marginals.continues - continues_span) + coupling
        regularisation = (l2_penalty * weights @ weights + coupling**2) / 2
        return loss + regularisation, np.concatenate(
            [[residuals.sum(), coupling_grad], weight_grad]
        )

    initial_bias = math.log((counts @ in_span + 1e-9) / (counts.sum() + 1))
    best_params = minimise(
        objective, np.concatenate([[initial_bias], np.zeros(len(stems) + 1)]), max_steps
    )
    return Tagger(stems, best_params[2:], float(best_params[0]), float(best_params[1]))
