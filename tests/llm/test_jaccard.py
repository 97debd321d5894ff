import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from shoptrail.llm import jaccard, queries, tiles
from shoptrail.llm.batches import sizes_to_offsets
from shoptrail.llm.partenum import Signatures, Similarity
from tests.llm.support import (
    documents,
    generate_prose,
    read_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, rows


def brute_force_clusters(docs, shingle_size=5, threshold_pct=75):
    shingle_sets = []
    for _, text in docs:
        words = split_words(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {" ".join(words[start : start + shingle_size]) for start in starts}
        )
    labels = list(range(len(docs)))
    for i, j in itertools.combinations(range(len(docs)), 2):
        small, large = sorted((shingle_sets[i], shingle_sets[j]), key=len)
        if (
            labels[i] != labels[j]
            and small
            and 100 * len(small) >= threshold_pct * len(large)
        ):
            overlap = len(small & large)
            if 100 * overlap >= threshold_pct * (len(small) + len(large) - overlap):
                old_label, new_label = labels[i], labels[j]
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
    ids_by_label = defaultdict(list)
    for (doc_id, _), label in zip(docs, labels):
        ids_by_label[label] += [doc_id] * (doc_id is not None)
    cluster_ids = [min(ids_by_label[label], default=None) for label in labels]
    return [
        (doc_id, len(shingles), cluster_id)
        for (doc_id, _), shingles, cluster_id in zip(docs, shingle_sets, cluster_ids)
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_clusters_match_brute_force(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents", "doc_id", "text")
    assert_same_rows(
        queries.jaccard_join(spark, corpus_dir).collect(), brute_force_clusters(docs)
    )


@pytest.mark.parametrize("size, percent", [(5, 75), (1, 90), (2, 40)])
@pytest.mark.usefixtures("as_if_large")
def test_clusters_edited_copies_chains_and_boilerplate_across_tiles(
    spark, monkeypatch, size, percent
):
    monkeypatch.setattr(tiles, "TILE_SHINGLES", 1_000)
    rng = random.Random(size)
    chain_words = generate_prose(3, 700).split()
    texts = [
        *(
            apply_random_edits(generate_prose(1, 130), rng, rng.randrange(9))
            for _ in range(150)
        ),
        *(
            f"{generate_prose(2, 60)} {generate_prose(seed, rng.randrange(40))}"
            for seed in range(10, 110)
        ),
        *(" ".join(chain_words[start : start + 70]) for start in range(0, 630, 7)),
        *(generate_prose(4, num_words) for num_words in range(0, 140, 9)),
    ]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    actual = jaccard.cluster_near_duplicates(
        documents(spark, docs), Similarity(size, percent)
    )
    assert_same_rows(
        [row[:3] for row in actual.collect()], brute_force_clusters(docs, size, percent)
    )


def test_texts_sharing_only_one_passage_are_not_compared(spark, monkeypatch):
    calls, original_components = [], tiles.components
    monkeypatch.setattr(
        tiles,
        "components",
        lambda *args: calls.append(args) or original_components(*args),
    )
    docs = documents(
        spark,
        [
            (n, f"{generate_prose(0, 100)} {generate_prose(n, 40)}")
            for n in range(1, 300)
        ],
    )
    assert (
        jaccard.cluster_near_duplicates(docs).filter("doc_id != component_id").isEmpty()
    )
    assert calls[0][0].isEmpty()


def test_sets_at_exact_threshold_share_prefix_signature():
    rng = np.random.default_rng(0)
    for overlap, left_fraction in itertools.product(range(1, 400), (0, 0.5, 1)):
        elements = rng.integers(0, 1 << 64, overlap + overlap // 3, np.uint64)
        num_left_only = int(overlap // 3 * left_fraction)
        pair = [elements[: num_left_only + overlap], elements[num_left_only:]]
        signatures = Signatures(
            np.concatenate(pair), sizes_to_offsets(list(map(len, pair))), Similarity()
        )
        _, inverse, counts = np.unique(
            signatures.values, return_inverse=True, return_counts=True
        )
        prefixes, offsets = signatures.prefixes(
            (counts + rng.integers(0, 2, len(counts)))[inverse]
        )
        assert set(prefixes[: offsets[1]]) & set(prefixes[offsets[1] :])


def test_deduplication_keeps_one_row_per_cluster(spark):
    first = generate_prose(1, 100)
    second = generate_prose(2, 100)
    input_rows = [
        (5, first),
        (3, first + " more"),
        (None, first),
        (7, second),
        (7, second),
    ]
    input_rows += [
        (8, None),
        (9, None),
        (None, generate_prose(3, 9)),
        (None, generate_prose(3, 9) + " "),
    ]
    docs = with_clashing_columns(documents(spark, input_rows))
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    *with_ids, without_id = rows(deduplicated, "doc_id", "text")
    assert (
        with_ids == [input_rows[1], input_rows[3], (8, None), (9, None)]
        and without_id in input_rows[-2:]
    )
