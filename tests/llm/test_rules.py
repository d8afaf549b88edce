"""Tests for text quality metrics and host-level filtering against hand-computed values."""

from random import Random

from tests.llm.corpus import collect_by_doc_id, create_documents_df, random_text
from tests.rows import collect_sorted
from tillstar.llm.rules import apply_rules_by_host

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_text_metrics_on_edge_cases(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "": (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "a b c x a b c": (7, 7, 0, 0, 6),
        "b c A b c a": (6, 6, 0, 0, 0),
        "é🙂 <#>\x0bz": (3, 6, 3, 0, 0),
        "p\nq\np\n p\np": (5, 5, 0, 2, 0),
        "la " * 1_000_000: (1_000_000, 2_000_000, 0, 0, 1_000_000),
    }
    result_df = apply_rules_by_host(
        create_documents_df(spark, [*enumerate(expected), (0, None)])
    )
    assert collect_by_doc_id(result_df, *METRIC_COLUMNS) == dict(
        enumerate(expected.values())
    )
    assert collect_sorted(result_df, "base_failed", "kept") == [(True, False)] * 9
    assert apply_rules_by_host(create_documents_df(spark, [])).isEmpty()


def test_smoothed_failure_rate_drops_large_bad_host_but_keeps_small_one(
    spark, as_if_large
):
    rng = Random(1)
    hosts = {f"fine{i}": (45, 5) for i in range(20)} | {
        "spam": (20, 40),
        "small": (1, 2),
    }
    texts = [
        (text, host)
        for host, (num_good, num_bad) in hosts.items()
        for text in [random_text(rng, 60)] * num_good
        + [random_text(rng, 60) + "#" * 9] * num_bad
    ]
    result_df = apply_rules_by_host(
        create_documents_df(spark, ((doc_id, *row) for doc_id, row in enumerate(texts)))
    )
    rows_by_host = {row.host: row for row in result_df.collect()}
    assert {host for host, row in rows_by_host.items() if not row.kept} == {"spam"}
    assert rows_by_host["small"].failed_rules == ["many_symbols"]
    rates = [
        rows_by_host[host].host_failure_rate for host in ("fine0", "small", "spam")
    ]
    assert 0.1 < rates[0] < rates[1] < 0.5 < rates[2] < 2 / 3
