from importlib import resources

import duckdb
import pytest

from shoptrail.llm import queries
from shoptrail.llm.quality import Rule, apply_rules
from shoptrail.llm.tables import read_table
from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    get_executed_plan,
    generate_prose,
    read_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows


def test_text_metrics_match_reference_sql(spark, corpus_dir):
    sql = (resources.files("shoptrail.llm") / "sql" / "text_measures.sql").read_text()
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        expected = connection.sql(sql)
        actual_df = queries.quality_rules(spark, corpus_dir).select(*expected.columns)
        assert_same_rows(actual_df.collect(), expected.fetchall())


def test_text_metrics_match_hand_computed_values(spark):
    [row] = apply_rules(documents(spark, [(1, "a b c #\na b c #\n\n\nx é|")])).collect()
    metrics = (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    )
    assert metrics == (10, 11, 3, 1, 8)


# Each text deliberately violates exactly one rule.
@pytest.mark.parametrize(
    "rule, text",
    [
        ("length", generate_prose(1, 49)),
        ("symbols", generate_prose(1, 100).replace(" ", "# ", 11)),
        ("capitals", generate_prose(1, 100).upper()),
        (
            "stop_words",
            " ".join(word for word in generate_prose(1, 100).split() if len(word) > 3),
        ),
        (
            "repeated_words",
            f"{generate_prose(1, 30)} {generate_prose(2, 20)} {generate_prose(1, 30)}",
        ),
        ("repeated_lines", generate_prose(1, 100) + "\nagain" * 5),
        (
            "bullet_lines",
            "\n".join(f"- {generate_prose(seed, 20)}" for seed in range(5)),
        ),
        (
            "ellipsis_lines",
            "\n".join(f"{generate_prose(seed, 20)}..." for seed in range(5)),
        ),
    ],
    ids=lambda value: value[:14],
)
def test_each_rule_rejects_violating_text(spark, rule, text):
    result_df = apply_rules(documents(spark, [(1, text), (2, generate_prose(1, 50))]))
    assert rows(result_df, "doc_id", "broken_rules", "kept") == [
        (1, [rule], False),
        (2, [], True),
    ]


def test_ratio_passes_at_threshold_or_when_undefined(spark):
    docs = documents(spark, enumerate(["a# b", "a# b#", None]))
    result_df = apply_rules(
        docs, [Rule("half", "n_symbols", per="n_words", at_most=0.5)]
    )
    assert rows(result_df, "doc_id", "kept") == [(0, True), (1, False), (2, True)]


def test_filter_results_agree_with_quality_labels(spark, large_sample_dir):
    labels = dict(read_rows(large_sample_dir, "labels", "doc_id", "quality"))
    results = (
        queries.quality_rules(spark, large_sample_dir)
        .filter("NOT base_failed")
        .collect()
    )
    good, bad = (
        [row.kept for row in results if labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert sum(good) >= 0.99 * len(good)
    assert sum(bad) <= 0.02 * len(bad)


def test_replaces_clashing_columns_and_preserves_others(spark):
    result_df = apply_rules(
        with_clashing_columns(documents(spark, [(1, generate_prose(1, 60))]))
    )
    [row] = result_df.filter("kept").collect()
    assert (row.n_words, row["a.b"], row["odd`name"]) == (60, "extra", "extra")


def test_plan_has_no_python_udfs_or_shuffle(spark, sample_dir):
    result_df = apply_rules(read_table(spark, sample_dir, "documents"))
    assert_no_python_udfs(result_df)
    assert "Exchange" not in get_executed_plan(result_df)
