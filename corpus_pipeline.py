"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory.
All stages except the last return the ``documents`` columns and pass through any extra
columns, regardless of name. Texts are never truncated, nulls in columns other than ``text``
are treated as ordinary values, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import queries
from tillstar.llm.jaccard import drop_near_duplicates
from tillstar.llm.mixing import apply_mix, plan_mix
from tillstar.llm.packing import pack
from tillstar.llm.pseudonyms import pseudonymise
from tillstar.llm.quality import filter_by_grade
from tillstar.llm.workspace import workspace


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the ordinal quality model rates as more likely acceptable than not.

    Null text is scored as an empty string, and duplicate rows get the same result.
    If there are no labels, all documents are kept.
    """
    model = queries.fit_quality_model(docs, queries.read_table(spark, sf_dir, "labels"))
    return filter_by_grade(docs, model, queries.SOUND)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest ID in each group.

    Near-duplicates have a Jaccard similarity of at least 0.8 over five-word shingles.
    Texts with no words never match and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars``.

    No rows are dropped. Null and empty texts are left unchanged.
    """
    nested_df = docs.select("text", F.struct("*").alias("row"))
    text = F.col("text")
    row = (
        F.col("row")
        .withField("text", text)
        .withField("n_chars", F.length(text).cast("long"))
    )
    return (
        pseudonymise(nested_df, queries.get_pseudonym_key(spark))
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. A document sampled twice appears twice.

    Texts with no words are never sampled, and duplicate rows are sampled together.
    """
    return apply_mix(docs, plan_mix(docs, queries.rotating_weights))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the sampled documents and pack their token ID chunks into 1,024-token sequences.

    Null or empty text yields only the EOS token. Duplicate rows are each packed.
    """
    return pack(queries.tokenize_with_checksums(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality", drop_junk),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back."""
    return _run_stages(len(STAGES), spark, sf_dir)


def _run_stages(stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the first ``stages`` stages and return the result.

    Each intermediate result is deleted once the next stage's output has been written.
    """
    if not stages:
        return queries.read_table(spark, sf_dir, "documents")
    _, stage_fn = STAGES[stages - 1]
    with workspace(spark) as materialize:
        return materialize(
            stage_fn(spark, _run_stages(stages - 1, spark, sf_dir), sf_dir)
        )
