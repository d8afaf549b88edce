"""Entry points that run each corpus job with production settings on a folder of ``<table>.parquet``."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.extraction import extract_main_text
from tillstar.llm.jaccard import find_similarity_groups
from tillstar.llm.mixing import Source, Weights, plan_mix, count_sampled_words
from tillstar.llm.packing import pack
from tillstar.llm.pseudonyms import pseudonymise
from tillstar.llm.quality import OrdinalModel, fit_ordinal_model, with_grades
from tillstar.llm.repeats import remove_repeats
from tillstar.llm.rules import apply_rules_by_host
from tillstar.llm.search import quantise, top_inner_products
from tillstar.llm.tokens import tokenize_documents
from tillstar.llm.toxicity import fit_from_documents, tag_toxicity

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2

# Grades derived from the quality and toxicity labels: low quality, good but toxic, good and non-toxic.
JUNK, SOUND, CIVIL = 0, 1, 2

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.tillstar.pseudonymSecret"
# For demo use only: anyone can reverse pseudonyms generated with this key.
DEMO_PSEUDONYM_KEY = "tillstar trial key"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> bytes:
    return spark.conf.get(PSEUDONYM_KEY_CONF, DEMO_PSEUDONYM_KEY).encode()


def rotating_weights(sources: Sequence[Source]) -> Weights:
    return dict(zip(sources, cycle([1, 2, 3])))


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Fit the three-grade ordinal model, ignoring rows without a quality label."""
    toxicity_grade = F.when(F.col("toxic") == 1, SOUND).otherwise(CIVIL)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, toxicity_grade
    )
    return fit_ordinal_model(documents, labels.select("doc_id", grade.alias("grade")))


def tokenize_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces for 1,024-token sequences, and checksum each piece's token ids."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_documents(documents, tokenizer_path, SEQUENCE_TOKENS, END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "path"
    )


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymise(documents, get_pseudonym_key(spark))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each piece's position in the packed sequences, with a checksum instead of token ids."""
    pieces = tokenize_with_checksums(read_table(spark, folder, "documents"))
    return pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents, linking those whose four-word shingles have Jaccard similarity >= 0.85."""
    documents = read_table(spark, folder, "documents")
    return find_similarity_groups(documents, shingle_words=4, threshold=0.85)


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated substrings of 400+ bytes. Return per-document stats and the remaining ``text``.

    A partially removed character becomes U+FFFD in ``text``, while the digest covers the raw bytes.
    ``passages`` lists spans of over 50 words shared with another document, whether removed or not.
    """
    documents = read_table(spark, folder, "documents")
    return remove_repeats(documents, min_bytes=400, passage_words=51).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "make_valid_utf8(string(kept)) AS text",
        "bigint(size(passages)) AS n_passages",
        "passages",
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade, and whether it is likely to be ``SOUND`` or better."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality_model(documents, read_table(spark, folder, "labels"))
    return with_grades(documents, model, SOUND).drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix. Source weights cycle 1, 2, 3."""
    return count_sampled_words(
        plan_mix(read_table(spark, folder, "documents"), rotating_weights)
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, and whether it and its source pass the quality rules."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = apply_rules_by_host(read_table(spark, folder, "documents"), host="source")
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", "host_failure_rate"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest neighbours by inner product for every hundredth embedding."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 1024).alias("vector"))
    queries = vectors.filter("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id")
    return top_inner_products(vectors, queries, k=10)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. Labels in the 20% holdout set are excluded from training."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    tagger = fit_from_documents(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    tagged = tag_toxicity(documents, tagger)
    return tagged.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "spans"
    )
