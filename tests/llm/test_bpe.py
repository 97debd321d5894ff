import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers.models import BPE

from shoptrail.llm import bpe, queries, vocabulary
from shoptrail.llm.speculative import SpeculativeBpe
from tests.llm.support import (
    documents,
    reference_token_ids,
    library_tokenizer,
    read_rows,
    sha256,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_dataframe, rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　<'!.,0aés😀語՘",
    *(
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "the",
        "ing",
        "1234",
        "====",
        "<|endoftext|>",
        "<|endof",
    ),
]


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_digests_match_reference_tokenizer(spark, corpus_dir):
    expected = []
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = reference_token_ids(text)
        decoded = library_tokenizer().decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), sha256(as_bytes(ids)), sha256(decoded)))
    assert_same_rows(queries.bpe_round_trip(spark, corpus_dir).collect(), expected)


def test_random_edge_case_texts_match_reference_and_round_trip(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(5_000)]
    encoded = bpe.encode(with_clashing_columns(documents(spark, enumerate(texts))))
    assert rows(encoded, "doc_id", "ids") == [
        (doc_id, as_bytes(reference_token_ids(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert rows(bpe.decode(encoded)) == list(enumerate(texts))


def test_chunk_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_REMEMBERED_BYTES", 500)
    monkeypatch.setattr(vocabulary, "NEW_CHUNKS_AT_ONCE", 7)
    rng = random.Random(1)
    codec = bpe.Codec(json.loads(library_tokenizer().to_str()))
    for batch_size in [0, 1, 1, 1, *range(50)]:
        texts = ["".join(rng.choices(FRAGMENTS, k=size)) for size in range(batch_size)]
        encoded = codec.encode(pa.array(texts, pa.string())).to_pylist()
        assert encoded == [as_bytes(reference_token_ids(text)) for text in texts]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    rng = random.Random(0)
    candidate_ids = [*range(90, 260), 50_256, 50_257, 4_000_000]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(9)) for _ in range(500)]
    input_rows = [*enumerate(map(as_bytes, sequences)), (500, None)]
    expected = [
        library_tokenizer().decode(ids, skip_special_tokens=False) for ids in sequences
    ]
    decoded = bpe.decode(spark.createDataFrame(input_rows, "doc_id long, ids binary"))
    assert rows(decoded) == list(enumerate([*expected, ""]))


def test_only_mispredicted_words_fall_back_to_exact_merge(monkeypatch):
    model = SpeculativeBpe({"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4}, ["b c", "a b"])
    assert model.propose(["abc"])[0].tolist() == [4, 2]
    merged_words = []
    original_merge = model.merge_exactly
    monkeypatch.setattr(
        model,
        "merge_exactly",
        lambda word: merged_words.append(word) or original_merge(word),
    )
    ids, offsets = model.encode(["abab", "abc", "c"])
    assert (ids.tolist(), offsets.tolist(), merged_words) == (
        [4, 4, 0, 3, 2],
        [0, 2, 4, 5],
        ["abc"],
    )


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_tables_match_reference_tokenizer(seed):
    rng = random.Random(seed)
    vocab, merges = {"a": 0, "b": 1}, []
    while len(merges) < 25:
        pair = tuple(rng.choices(list(vocab), k=2))
        if "".join(pair) not in vocab and len("".join(pair)) < 7:
            vocab["".join(pair)] = len(vocab)
            merges.append(pair)
    words = ["".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(500)]
    reference = BPE(vocab, merges)
    ids, _ = SpeculativeBpe(vocab, merges).encode(words)
    assert ids.tolist() == [
        token.id for word in words for token in reference.tokenize(word)
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            make_dataframe(spark, [], {"doc_id": "bigint", "text": "string"}),
            str(tokenizer_path),
        )
