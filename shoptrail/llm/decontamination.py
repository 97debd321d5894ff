"""Detect benchmark contamination in documents using a prefix-filtered set join.

Each sliding window of a benchmark item is a set of shingles. A document containing the window must
contain all of them, so the prefix filter only needs the rarest shingle as its join key. That
shingle's offset determines the window's position in the document. Candidates that pass the length
and position filters are verified word by word, so hash collisions cannot affect the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from shoptrail.llm.batches import columns_to_ddl, to_list_array, map_chunks
from shoptrail.llm.expressions import find_all_matches
from shoptrail.llm.steps import (
    fingerprint,
    freeing_shuffles,
    join_summary,
    exclude_documents,
)
from shoptrail.llm.words import SPACE_OR_PUNCTUATION, TokenizedTexts
from shoptrail.sources.scratch import stored

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
SHINGLE_WORDS = 3
MIN_HIT_PERCENT = 5

# Bloom filter size, capped at 32 MB. Hitting the cap only raises the false positive rate.
FILTER_BITS_PER_SHINGLE = 1_024
MAX_SIEVE_BITS = 1 << 28


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Measure how much of each document's full ``text`` is covered by benchmark windows.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    ASCII case and punctuation are ignored. For each row of ``docs``, return ``doc_id``,
    ``fingerprint``, ``n_words``, ``n_hit`` (words covered by a matching window), the sorted
    ``item_ids`` that match, and ``contaminated``, which is true when ``n_hit`` is positive and at
    least ``min_hit_percent`` percent of ``n_words``.

    Null texts have no words, and items without words never match. Items with a null id count toward
    ``n_hit`` but are omitted from ``item_ids``, which is deduplicated. Duplicate documents and null
    document ids are preserved. An empty benchmark flags no documents. Extra columns in either input
    are ignored.
    """
    if window_words < SHINGLE_WORDS:
        raise ValueError(f"a window must have at least {SHINGLE_WORDS} words")
    with freeing_shuffles(docs.sparkSession):
        windows = stored(_build_benchmark_windows(benchmark, window_words))
        prefixes = stored(_select_rarest_shingles(windows, docs))
        probed_docs = stored(
            _find_candidate_shingles(
                docs, _ShingleFilter.shared(prefixes), window_words
            )
        )
        matches = stored(_find_window_matches(probed_docs, prefixes))
        hits = stored(
            _count_matched_words(matches).join(
                _collect_matched_items(matches, windows), "fingerprint"
            )
        )

    n_hit = zeroifnull("n_hit").cast("long")
    row_bytes = 8 * F.size("item_ids")
    return join_summary(
        probed_docs, hits, ["fingerprint"], "copies", "left", row_bytes
    ).select(
        "doc_id",
        "fingerprint",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark).filter("contaminated")
    )


@dataclass(frozen=True)
class _ShingleFilter:
    """Bounded, single-hash Bloom filter that prunes most unmatched shingles before the join."""

    bits: np.ndarray
    shingle_sizes: tuple[int, ...]

    @classmethod
    def shared(cls, shingles: DataFrame) -> Broadcast:
        count, sizes = shingles.agg(F.count("*"), collect_set("shingle_size")).first()
        n_bits = min(MAX_SIEVE_BITS, FILTER_BITS_PER_SHINGLE << count.bit_length())
        bitset_words = (
            shingles.select(col("shingle").bitwiseAND(n_bits - 1).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("cell"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
            .toArrow()
        )
        bits = np.zeros(n_bits // 64, "<i8")
        bits[bitset_words["cell"].to_numpy()] = bitset_words["bits"].to_numpy()
        bloom_filter = cls(bits.view(np.uint8), tuple(sorted({*sizes, SHINGLE_WORDS})))
        return shingles.sparkSession.sparkContext.broadcast(bloom_filter)

    def sift(self, words: TokenizedTexts) -> np.ndarray:
        """Return rows of text index, position, size and hash for passing shingles, sorted by text."""
        candidates = []
        for size in self.shingle_sizes:
            hashes, offsets = words.shingles(size)
            hashes = hashes.view(np.int64)
            bit_idx = hashes & (len(self.bits) * 8 - 1)
            hit_idx = np.flatnonzero(
                self.bits[bit_idx >> 3] >> (bit_idx.astype(np.uint8) & 7) & 1
            )
            text_idx = np.searchsorted(offsets, hit_idx, side="right") - 1
            candidates.append(
                [
                    text_idx,
                    hit_idx - offsets[text_idx],
                    np.full(len(hit_idx), size),
                    hashes[hit_idx],
                ]
            )
        candidates = np.concatenate(candidates, axis=1)
        return candidates[:, np.argsort(candidates[0], kind="stable")]


def _extract_words(text: Column | str) -> Column:
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return find_all_matches(translate(text, uppercase, uppercase.lower()), WORD_PATTERN)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Explode items into sliding windows, each with its ``words`` and ordered shingle hashes."""

    def add_shingle_hashes(batch: pa.RecordBatch) -> list:
        hashes, offsets = TokenizedTexts(batch["text"], SPACE_OR_PUNCTUATION).shingles(
            SHINGLE_WORDS
        )
        return [*batch.columns, to_list_array(hashes.view(np.int64), offsets)]

    def slice_window(start: Column) -> Column:
        return struct(
            F.slice("words", start, window_words).alias("words"),
            F.slice("shingles", start, window_words - SHINGLE_WORDS + 1).alias(
                "shingles"
            ),
        )

    items = benchmark.select("item_id", "text", _extract_words("text").alias("words"))
    schema = f"{columns_to_ddl(items, '*')}, shingles array<long>"
    starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    return (
        map_chunks(items.filter(F.size("words") > 0), add_shingle_hashes, schema)
        .select("item_id", inline(transform(starts, slice_window)))
        .withColumn("window", array_join("words", " "))
    )


def _select_rarest_shingles(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Select each distinct window's least frequent ``shingle`` in the corpus, with its ``offset``.

    Windows containing a shingle absent from the corpus cannot match and are dropped.
    """
    shingles = windows.dropDuplicates(["window"]).select(
        "window",
        F.size("words").alias("length"),
        least(F.size("words"), lit(SHINGLE_WORDS)).alias("shingle_size"),
        posexplode("shingles").alias("offset", "shingle"),
    )
    bloom_filter = _ShingleFilter.shared(shingles)

    def count_shingles(batch: pa.RecordBatch) -> list:
        *_, hashes = bloom_filter.value.sift(
            TokenizedTexts(batch["text"], SPACE_OR_PUNCTUATION)
        )
        return list(np.unique(hashes, return_counts=True))

    partial_counts = map_chunks(
        docs.select("text"), count_shingles, "shingle long, n long"
    )
    frequencies = partial_counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    return (
        shingles.join(frequencies, "shingle", "left")
        .groupBy("window", "length", "shingle_size")
        .agg(
            F.min(struct(zeroifnull("n").alias("n"), "shingle", "offset")).alias(
                "rarest"
            )
        )
        .filter("rarest.n > 0")
        .select("window", "length", "shingle_size", "rarest.*")
    )


def _find_candidate_shingles(
    docs: DataFrame, bloom_filter: Broadcast, window_words: int
) -> DataFrame:
    """Find each document's candidate prefix shingles, with enough context to verify a window."""

    def build_probes(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts(batch["text"], SPACE_OR_PUNCTUATION)
        text_idx, position, size, shingle = bloom_filter.value.sift(words)
        radius = np.where(size == SHINGLE_WORDS, window_words - size, 0)
        first = np.maximum(position - radius, 0)
        last = np.minimum(position + size + radius, words.counts[text_idx]) - 1
        context = words.passages(
            words.bounds[text_idx] + first, words.bounds[text_idx] + last
        )
        fields = [
            *map(pa.array, (shingle, position, first)),
            pa.array(context, pa.binary()),
        ]
        probes = pa.StructArray.from_arrays(
            fields, ["shingle", "position", "first", "around"]
        )
        offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
        return [
            batch["doc_id"],
            batch["fingerprint"],
            words.counts,
            to_list_array(probes, offsets),
        ]

    keyed_docs = docs.select("doc_id", "text", fingerprint().alias("fingerprint"))
    schema = (
        f"{columns_to_ddl(keyed_docs, 'doc_id')}, fingerprint binary, n_words long, "
        "probes array<struct<shingle long, position long, first long, around binary>>"
    )
    return map_chunks(keyed_docs, build_probes, schema)


def _find_window_matches(probed_docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Find every ``window`` match in each text, as ``start`` and exclusive ``end`` word offsets."""
    grouped = probed_docs.filter(F.size("probes") > 0).groupBy("fingerprint", "n_words")
    probes = grouped.agg(F.count("*").alias("copies"), inline(F.first("probes")))
    start = col("position") - col("offset")
    end = start + col("length")
    is_long_enough = col("n_words") >= col("length")
    is_in_bounds = (start >= col("first")) & (end <= col("n_words"))
    context = find_all_matches(col("around").cast("string"), WORD_PATTERN)
    candidate = array_join(
        F.slice(context, start - col("first") + 1, col("length")), " "
    )
    return (
        join_summary(
            probes, prefixes, ["shingle"], "n", row_bytes=octet_length("window")
        )
        .filter(when(is_long_enough & is_in_bounds, candidate == col("window")))
        .select(
            "fingerprint", "copies", "window", start.alias("start"), end.alias("end")
        )
    )


def _count_matched_words(matches: DataFrame) -> DataFrame:
    """Count the words covered by matches in each text, without double-counting overlaps."""
    window_spec = Window.partitionBy("fingerprint").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    grouped = matches.withColumn("new", n_new_words).groupBy("fingerprint", "copies")
    return grouped.agg(F.sum("new").alias("n_hit"))


def _collect_matched_items(matches: DataFrame, windows: DataFrame) -> DataFrame:
    pairs = matches.select("fingerprint", "window").distinct().join(windows, "window")
    item_ids = sort_array(collect_set("item_id"))
    return pairs.groupBy("fingerprint").agg(item_ids.alias("item_ids"))
