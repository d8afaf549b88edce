"""Entity resolution: find merchant IDs that refer to the same business."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.records import lower_ascii
from tillstar.operators.graph import connected_components
from tillstar.operators.joins import join_unique
from tillstar.operators.latest import get_max_row_per_key
from tillstar.operators.similarity import find_similar_pairs
from tillstar.schema import MERCHANTS
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import stage
from tillstar.sources.warehouse import TableReader

MIN_PHONE_DIGITS = 7
MIN_LABEL_LENGTH = 20
# Merchants sharing a label are paired in blocks of about this size to spread the work across tasks.
MERCHANTS_PER_BLOCK = 64


def get_normalized_contacts(records: DataFrame) -> DataFrame:
    """Return each merchant's distinct normalized phones and emails, excluding placeholder values."""
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    phone = F.when(
        (F.length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]"), digits
    )
    email = F.when(F.col("email").contains("@"), lower_ascii(F.trim("email")))
    contacts = records.select(
        "merchant_id", F.explode(F.array(phone, email)).alias("contact")
    )
    return contacts.dropna().distinct()


def identity_groups(tables: TableReader) -> DataFrame:
    """Group merchants that ever shared a phone or email, directly or transitively.

    Merchants sharing a contact are linked only to the lowest merchant ID among them. This gives the
    same connected components as linking all pairs, with one edge per merchant and contact.
    """
    records = tables.read(MERCHANTS).filter("merchant_id IS NOT NULL")
    contacts = stage(get_normalized_contacts(records))
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("merchant_id").alias("a"), F.count("*").alias("users"))
        .filter("users > 1")
    )
    edges = join_unique(contacts, shared_contacts, ["contact"], "inner").selectExpr(
        "a", "merchant_id AS b"
    )
    components = connected_components(edges.filter("a != b"))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    memberships = join_unique(components, groups, ["component"]).withColumnRenamed(
        "node", "merchant_id"
    )
    return (
        records.select("merchant_id")
        .distinct()
        .join(memberships, "merchant_id", "left")
        .selectExpr(
            "merchant_id",
            "coalesce(group_id, merchant_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def get_latest_labels(records: DataFrame) -> DataFrame:
    """Return each merchant's latest name and address as ``text``, if long enough to match reliably."""
    order_cols = ("ingestion_date", "merchant_name", "address")
    complete_records = records.select("merchant_id", *order_cols).dropna()
    label = lower_ascii(F.concat_ws("|", "merchant_name", "address"))
    latest = get_max_row_per_key(complete_records, ["merchant_id"], order_cols)
    return latest.select("merchant_id", label.alias("text")).filter(
        F.length("text") >= MIN_LABEL_LENGTH
    )


def near_duplicates(tables: TableReader, edits: int = 2) -> DataFrame:
    """Find all merchant pairs whose combined name and address are within edit distance ``edits``.

    Identical labels are deduplicated to their lowest merchant ID before comparison, and matches are
    expanded back to merchant pairs at the end.
    """
    merchant_labels = stage(get_latest_labels(tables.read(MERCHANTS)))
    labels = stage(
        merchant_labels.groupBy("text").agg(
            F.min("merchant_id").alias("id"), F.count("*").alias("users")
        )
    )
    exact_matches = labels.filter("users > 1").selectExpr(
        "id AS id_a", "id AS id_b", "0 AS distance"
    )
    pairs = find_similar_pairs(labels.drop("users"), edits).union(exact_matches)
    block_counts = labels.selectExpr(
        "id", "text", f"ceil(users / {MERCHANTS_PER_BLOCK}) AS blocks"
    )
    blocks = stage(
        join_unique(merchant_labels, block_counts, ["text"])
        .groupBy("id", F.expr("pmod(hash(merchant_id), blocks) AS block"))
        .agg(F.collect_list("merchant_id"))
    )
    for side in "ab":
        side_counts = block_counts.selectExpr(
            f"id AS id_{side}", f"blocks AS block_{side}"
        )
        pairs = pairs.join(side_counts, f"id_{side}")
    for side in "ab":
        join_keys = [f"id_{side}", f"block_{side}"]
        pairs = pairs.withColumn(
            join_keys[1], F.expr(f"explode(sequence(0, {join_keys[1]} - 1))")
        )
        pairs = pairs.repartition(get_shuffle_partitions(tables.spark), *join_keys)
        pairs = pairs.join(blocks.toDF(*join_keys, side), join_keys)
    pairs = pairs.withColumn("a", F.explode("a")).withColumn("b", F.explode("b"))
    return pairs.filter("id_a != id_b OR a < b").selectExpr(
        "least(a, b) AS merchant_a", "greatest(a, b) AS merchant_b", "distance"
    )
