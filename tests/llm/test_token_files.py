import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from shoptrail.llm import queries
from shoptrail.llm.token_files import (
    ShardLayout,
    Shard,
    read_documents,
    write_token_files,
)
from tests.llm.support import (
    documents,
    reference_token_ids,
    generate_prose,
    read_rows,
    with_clashing_columns,
)
from tests.llm.test_bpe import FRAGMENTS, as_bytes
from tests.support import assert_same_rows, rows

TINY_LAYOUT = ShardLayout(sequence_length=8, sequences_per_batch=3)


def test_documents_round_trip_in_order(spark, corpus_dir):
    expected = []
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = [*reference_token_ids(text), 0]
        expected.append((doc_id, len(ids), zlib.crc32(as_bytes(ids))))
    actual = sorted(
        queries.token_output(spark, corpus_dir).collect(), key=lambda row: row.start
    )
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in actual], expected
    )
    end_offsets = [0, *(row.start + row.n_tokens for row in actual)]
    assert [row.start for row in actual] == end_offsets[:-1]
    sort_keys = [(row.doc_id is None, row.doc_id) for row in actual]
    assert sort_keys == sorted(sort_keys)


def test_edge_case_texts_round_trip_across_sequences_batches_and_shards(
    spark, tmp_path
):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(2_000)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = with_clashing_columns(documents(session, list(enumerate(texts))[::-1]))
    output_dir = str(tmp_path / "with space")
    assert write_token_files(docs, output_dir, layout=TINY_LAYOUT).count() > 1

    token_ids = [[*reference_token_ids(text), 0] for text in texts]
    offsets = np.cumsum([0, *map(len, token_ids)]).tolist()
    expected = [
        (i, offsets[i], len(ids), as_bytes(ids)) for i, ids in enumerate(token_ids)
    ]
    assert rows(read_documents(spark, output_dir)) == expected


def test_sequences_are_fixed_length_zero_copy_views_with_masks(spark, tmp_path):
    docs = documents(spark, [(1, "Hi!"), (2, generate_prose(1, 30))])
    [shard_info] = write_token_files(docs, str(tmp_path), layout=TINY_LAYOUT).collect()
    expected_ids = [
        *reference_token_ids("Hi!"),
        0,
        *reference_token_ids(generate_prose(1, 30)),
        0,
    ]
    with Shard(shard_info.uri) as shard:
        allocated_before = pa.total_allocated_bytes()
        sequences = [shard[index] for index in range(len(shard))]
        assert pa.total_allocated_bytes() == allocated_before
        assert len(sequences) == shard_info.n_sequences and shard[-1] == sequences[-1]
        assert {
            len(seq["input_ids"].to_numpy(zero_copy_only=True)) for seq in sequences
        } == {8}
        unpadded = [
            seq["input_ids"].filter(seq["attention_mask"]).to_pylist()
            for seq in sequences
        ]
        assert sum(unpadded, []) == expected_ids
        assert expected_ids[1:3] == [0, 0] and sequences[0]["end_mask"].to_pylist()[
            1:3
        ] == [False, True]


def test_ignores_orphaned_shards_and_refuses_to_overwrite(spark, tmp_path):
    docs = documents(spark, [(1, "some text")])
    write_token_files(docs, str(tmp_path))
    [shard] = (tmp_path / "shards").iterdir()
    shutil.copy(shard, shard.with_name("000000-lost.arrow"))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, str(tmp_path))
    assert rows(read_documents(spark, str(tmp_path)), "doc_id", "n_tokens") == [(1, 3)]
