import random
from collections import defaultdict

from shoptrail.llm import decontamination, queries
from tests.llm.support import (
    COLUMNS,
    documents,
    generate_prose,
    read_rows,
    sha256,
    with_clashing_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, make_dataframe, rows

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(data_dir):
    items_by_ngram = defaultdict(set)
    for item_id, text in read_rows(data_dir, "benchmark", "item_id", "text"):
        words = split_words(text, WORD)
        for start in range(max(len(words) - 12, bool(words))):
            items_by_ngram[tuple(words[start : start + 13])].add(item_id)
    ngram_lengths = set(map(len, items_by_ngram))
    for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text"):
        words = split_words(text, WORD)
        matched_positions = set()
        matched_items = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_items |= item_ids - {None}
        items_digest = sha256(",".join(sorted(map(str, matched_items))))
        yield doc_id, len(words), len(matched_positions), len(
            matched_items
        ), items_digest, 0 < 20 * len(matched_positions) >= len(words)


def assert_matches_brute_force(spark, data_dir):
    actual = queries.benchmark_decontamination(spark, data_dir).collect()
    assert_same_rows(actual, brute_force_contamination(data_dir))


def test_contamination_matches_brute_force(spark, corpus_dir):
    assert_matches_brute_force(spark, corpus_dir)


def test_overlapping_variable_length_items_with_saturated_prefilter(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", 64)
    rng = random.Random(0)
    texts = [
        rng.choices(["a", "B", "é", "É", "7"], [9, 9, 1, 1, 1], k=size)
        for size in range(80)
    ]
    items = [(size, "-".join(texts[-size][3 : 3 + size])) for size in range(4, 20)]
    items += [(None, "7 7"), (5, "É"), (30, "é a é"), items[-1], (31, items[-1][1])]
    docs = enumerate(", ".join(words) for words in texts)
    assert_matches_brute_force(
        spark, write_corpus(tmp_path, documents=docs, benchmark=items)
    )


def test_drops_five_percent_overlap_and_keeps_twelve_word_match(spark, as_if_large):
    passage = generate_prose(1, 13)
    texts = [
        f"{passage} {generate_prose(2, 247)}",
        f"{passage} {generate_prose(2, 248)}",
        generate_prose(1, 12),
        None,
    ]
    input_rows = [*enumerate(texts), (None, passage), (2, passage)]
    docs = with_clashing_columns(documents(spark, input_rows))
    benchmark = with_clashing_columns(
        make_dataframe(spark, [(1, generate_prose(1, 30))], COLUMNS["benchmark"])
    )
    clean_docs = decontamination.drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert rows(clean_docs, "doc_id", "text") == list(enumerate(texts))[1:]


def test_empty_benchmark_flags_no_documents(spark, tmp_path):
    assert_matches_brute_force(
        spark, write_corpus(tmp_path, documents=[(1, generate_prose(1, 30))])
    )
