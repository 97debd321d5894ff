"""Tests for secret detection and masking. All credentials are fake, most randomly generated."""

import random
import re
import statistics
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.llm import queries, secrets
from shoptrail.llm.tables import read_table
from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    get_executed_plan,
    generate_prose,
    read_rows,
    sha256,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, rows

ASSIGN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
ALPHABETS = {
    "upper hex": "0123456789ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
}


def brute_force_secrets(data_dir):
    for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text"):
        spans = sorted(
            (match.start(), rank, kind, match.end())
            for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = [sum(span[1] == rank for span in spans) for rank in range(3)]
        yield doc_id, *counts, sha256(
            ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        )


def assert_matches_brute_force(spark, data_dir):
    actual = queries.secret_scan(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in actual], brute_force_secrets(data_dir))
    for row in actual:
        pattern_spans = [
            span for span in row.spans.split(",") if not span.startswith("random")
        ]
        assert sha256(",".join(pattern_spans)) == row.base_sha256


def random_strings(alphabet, length, count=300):
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_known_patterns_match_brute_force(spark, corpus_dir):
    assert_matches_brute_force(spark, corpus_dir)


def test_dense_and_overlapping_patterns_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    parts = [*"😀é \n\"'=:", "Token", "API_key", "secret: ", "paſſword="]
    parts += ["AKIA", "ABCD1234", "0123abcdef99"]
    texts = ["".join(rng.choices(parts, k=size)) for size in [*range(300), 100_000]]
    texts.append("secret: token: abcdefgh")
    assert_matches_brute_force(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )


def test_assignment_span_includes_key_but_only_value_is_masked(spark):
    docs = documents(spark, [(1, "é Token: " + "0a" * 12 + " passwd=short")])
    [row] = secrets.mask_secrets(docs).collect()
    assert row.secrets == [("assign", 2, 33, 9), ("hex", 9, 33, 9)]
    assert row.text == "é Token: [SECRET] passwd=short"


@pytest.mark.parametrize("alphabet", ALPHABETS.values(), ids=ALPHABETS)
def test_random_strings_have_standard_normal_scores_and_are_detected(spark, alphabet):
    docs = documents(spark, enumerate(random_strings(alphabet, 40)))
    scores_df = docs.select(
        secrets.randomness_tests(col("text")).alias("tests")
    ).dropna()
    for scores in zip(*scores_df.select("tests.*").collect()):
        assert (
            abs(statistics.mean(scores)) < 0.3 and 0.7 < statistics.stdev(scores) < 1.3
        )
    detections = [row.secrets for row in secrets.find_secrets(docs).collect()]
    assert detections.count([("random", 0, 40, 0)]) >= 0.95 * len(detections)


def test_identifiers_paths_and_words_are_not_flagged(spark):
    texts = """
        AbstractSingletonProxyFactoryBean getElementsByTagNameAndNamespace Utf8StreamJsonParserTest2
        Donaudampfschifffahrtsgesellschaft MAXIMUM_NUMBER_OF_CONNECTIONS 12345678901234567890123
        src/main/java/Example/Settings 2024-01-15_Annual-Report_Final aaaaaaaaaaBBBBBBBBBB1111111111
        abcdefghijklmnopqrstuvwxyz0123456789 ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz
    """.split()
    scanned_df = secrets.find_secrets(documents(spark, enumerate(texts)))
    assert rows(scanned_df.filter(F.size("secrets") > 0), "text") == []


def test_many_benign_candidates_reduce_recall_for_short_strings_only(spark):
    benign_text = " ".join(f"SomeVeryOrdinaryClassName{i}" for i in range(100))

    def count_detections(length, suffix):
        texts = [
            f"{key} {suffix}" for key in random_strings(ALPHABETS["base62"], length, 40)
        ]
        scanned_df = secrets.find_secrets(documents(spark, enumerate(texts)))
        return scanned_df.filter("size(secrets) = 1").count()

    assert count_detections(20, benign_text) < count_detections(20, "") - 10
    assert count_detections(80, benign_text) >= 39


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    key = "0123456789abcdef" * 2
    filler = "😀" + generate_prose(1, 2_000)
    texts = [
        f'é token = "x{key}.y" and {key}',
        f"{key} {filler} {key} end",
        filler,
        None,
        "",
    ]
    masked_df = secrets.mask_secrets(
        with_clashing_columns(documents(spark, enumerate(texts)))
    )
    expected = [
        'é token = "[SECRET]" and [SECRET]',
        f"[SECRET] {filler} [SECRET] end",
        *texts[2:],
    ]
    assert rows(masked_df, "doc_id", "text") == list(enumerate(expected))


def test_plan_has_no_python_udfs_or_shuffle(spark, sample_dir):
    scanned_df = secrets.find_secrets(read_table(spark, sample_dir, "documents"))
    assert_no_python_udfs(scanned_df)
    assert "Exchange" not in get_executed_plan(scanned_df)
