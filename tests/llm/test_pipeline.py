"""End-to-end tests for the corpus pipeline, with a synthetic case exercising each stage."""

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import create_documents_df, random_text
from tests.rows import collect_row_counts

CARD_NUMBER = "4111111111111111"


def test_every_stage_takes_effect(spark, tmp_path, monkeypatch):
    rng = Random(1)
    clean_texts = [f"{random_text(rng, 120)} {CARD_NUMBER}" for _ in range(60)]
    noisy_texts = [random_text(rng, 120).replace(" ", "$$$ ") for _ in range(20)]
    texts = [*clean_texts, clean_texts[0], f"{clean_texts[1]} more", *noisy_texts]
    documents = [
        {
            "doc_id": i,
            "text": text,
            "lang": "xx",
            "source": "ab"[i % 2],
            "n_chars": len(text),
        }
        for i, text in enumerate(texts)
    ]
    labels = [
        {"doc_id": i, "quality": int(i < 62), "toxic": 0}
        for i in range(0, len(texts), 2)
    ]
    for name, rows in (("documents", documents), ("labels", labels)):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    stage_inputs = []

    def spy_on_stage(stage_fn):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(docs.collect())
            return stage_fn(spark, docs, sf_dir)

        return wrapper

    stages = [
        (name, spy_on_stage(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()

    _, filtered, deduplicated, pseudonymised, mixed = stage_inputs
    assert {tuple(rows[0].asDict()) for rows in stage_inputs} == {tuple(documents[0])}
    assert sorted(row.doc_id for row in filtered) == list(range(62))
    assert sorted(row.doc_id for row in deduplicated) == list(range(60))
    (card_pseudonym,) = {row.text[-16:] for row in pseudonymised}
    assert card_pseudonym != CARD_NUMBER and len(pseudonymised) == 60
    assert Counter(row.source for row in mixed) == {"a": 20, "b": 40}
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize("odd", [True, False], ids=["odd rows", "no rows"])
def test_pipeline_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path, odd):
    long_text = " a" * 299_999
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (4, "SAME"),
        (5, long_text),
    ]
    docs_df = create_documents_df(spark, rows * odd).selectExpr(
        "*", "string(NULL) AS lang"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.createDataFrame(
        [(3, None, None)], "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    token_totals = collect_row_counts(
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert set(token_totals) == ({(None, 3), (3, 2), (5, 300_000)} if odd else set())
