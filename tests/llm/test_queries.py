"""Tests for corpus queries on the sample tables, checked against SQL, labels or a simple parser."""

import html
import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql
from tests.rows import collect_row_counts
from tillstar.llm import queries, queries_sql
from tillstar.llm.quality import with_grades

SQL_BY_QUERY = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.rule_verdicts: queries_sql.RULE_VERDICTS,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
}


@pytest.fixture
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark_as_if_large, folder, query):
    assert_matches_sql(query(spark_as_if_large, folder), SQL_BY_QUERY[query], folder)


def test_page_texts_match_article_content(spark, folder):
    pages_df = queries.read_table(spark, folder, "pages")
    for page in (
        queries.page_texts(spark, folder).join(pages_df, "page_id", "full").collect()
    ):
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        assert page.text == "\n".join(filter(None, blocks)) and page.n_chars == len(
            page.text
        )


def test_quality_model_accuracy_on_held_out_labels(spark, folder):
    docs_df = queries.read_table(spark, folder, "documents")
    labels_df = queries.read_table(spark, folder, "labels")
    model = queries.fit_quality_model(docs_df, labels_df.filter("doc_id % 3 > 0"))
    held_out_df = labels_df.filter("doc_id % 3 = 0")
    predictions_df = with_grades(docs_df, model, queries.SOUND).join(
        held_out_df, "doc_id"
    )
    assert predictions_df.agg(F.expr("avg(int(int(kept) = quality))")).first()[0] > 0.97


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_dir):
    sf_dir = f"{data_dir}/sf0.1"
    held_out_df = queries.toxicity_scores(spark, sf_dir).filter("held_out")
    labels_df = queries.read_table(spark, sf_dir, "labels")
    confusion_matrix = collect_row_counts(
        held_out_df.join(labels_df, "doc_id").select("toxic", "predicted")
    )
    true_pos = confusion_matrix[1, 1]
    false_neg = confusion_matrix[1, 0]
    false_pos = confusion_matrix[0, 1]
    assert (
        true_pos / (true_pos + false_neg) >= 0.9
        and true_pos / (true_pos + false_pos) >= 0.9
    )
