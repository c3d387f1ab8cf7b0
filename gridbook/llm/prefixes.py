"""Prefix filtering for similarity joins: only the rarest shingles of each text need to be shuffled.

Shingles are ordered by document frequency over the corpus's distinct texts. To compute it, texts are partitioned
into blocks of bounded size. Each block sends packed partial counts to the buckets that sum them, and receives totals
only for shingles that occur more than once. A shingle shared by all texts therefore costs one entry per block.

Counts are keyed by bucket and 32 hash bits. Colliding shingles share a count, which can change their rank, but the
ordering stays consistent across all texts, so no matching pair is missed.
"""

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.llm.batches import limit_arrow_batch_size, packed, flatten_to_numpy
from gridbook.llm.frames import DIGEST_BYTES, get_shuffle_partitions

BLOCK_BYTES = 2 << 20
BLOCKS_PER_BUCKET = 3
MAX_MATCHES = 8
# Approximate per-shingle cost of verifying a candidate, relative to a cost of 1 for each prefix token match.
VERIFICATION_COST = 0.5
COUNT_DTYPE = np.uint16
SKETCH_WORDS = 4
# An odd constant with well-mixed bits, from SplitMix64.
HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

WORD_PATTERN = re.compile(rb"[^ \t-\r]+")
PROFILE_SCHEMA = "key binary, size bigint, matches int, skipped bigint, prefix array<bigint>, sketch array<bigint>, text binary"


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``."""

    width: int
    threshold: Fraction

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the shingles of the ASCII-lowercased text. A text shorter than ``width`` words forms one shingle."""
        words = WORD_PATTERN.findall(text.lower())
        return set(
            zip(*(words[start:] for start in range(min(self.width, len(words)))))
        )

    def hashed_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's ``shingles`` as a flat array, with per-text offsets."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = word_lists.flatten().cast(pa.binary())
        non_empty = pc.not_equal(pc.binary_length(words), 0)
        words = words.filter(non_empty).dictionary_encode()
        text_ids = word_lists.value_parent_indices().filter(non_empty).to_numpy()
        word_hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                words.dictionary.to_numpy(zero_copy_only=False),
            ),
            np.uint64,
        )

        # Zero-pad each text so that no shingle spans two texts and short texts still fill a shingle.
        positions = np.arange(len(text_ids)) + text_ids * (self.width - 1)
        padded = np.zeros(len(text_ids) + (len(texts) + 1) * self.width, np.uint64)
        padded[positions] = word_hashes[words.indices.to_numpy()]
        shingle_hashes = np.zeros(len(padded) - self.width, np.uint64)
        for start in range(self.width):
            shingle_hashes = (
                shingle_hashes + padded[start : start + len(shingle_hashes)]
            ) * HASH_MULTIPLIER
            shingle_hashes ^= shingle_hashes >> 32
        hash_sets = [
            (
                _distinct(
                    shingle_hashes[
                        positions[first] : positions[first]
                        + max(end - first - self.width + 1, 1)
                    ]
                )
                if end > first
                else shingle_hashes[:0]
            )
            for first, end in pairwise(text_ids.searchsorted(np.arange(len(texts) + 1)))
        ]
        return np.concatenate(hash_sets), np.cumulative_sum(
            [len(hashes) for hashes in hash_sets], include_initial=True
        )

    def prefix_length(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many of a text's rarest shingles are needed to guarantee an overlap with every matching text."""
        return (
            sizes * (1 - self.threshold).numerator // (1 - self.threshold).denominator
            + 1
        )

    def cheapest_matches(self, doc_freqs: np.ndarray) -> int:
        """Choose the lowest-cost required prefix overlap, given a text's shingle ``doc_freqs`` in ascending order.

        Requiring m shared tokens extends the prefix by m - 1 tokens, each joined with every text that contains it.
        In return, at most one in m joined pairs needs verification (Wang, Li and Feng, SIGMOD 2012).
        """
        pair_counts = np.cumsum(doc_freqs - 1)[
            self.prefix_length(len(doc_freqs)) - 1 :
        ][:MAX_MATCHES]
        candidate_counts = pair_counts / np.arange(1, len(pair_counts) + 1)
        return (
            int(
                np.argmin(
                    pair_counts + candidate_counts * VERIFICATION_COST * len(doc_freqs)
                )
            )
            + 1
        )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def _build_sketch(shingles: np.ndarray) -> np.ndarray:
    """Build a parity bitmap. The Hamming distance of two sketches is at most their sets' symmetric difference size."""
    bin_counts = np.bincount(
        (shingles % (64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS
    )
    return np.packbits(bin_counts % 2).view("<i8")


def build_prefix_profiles(
    texts_df: DataFrame, similarity: Similarity, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per distinct non-null ``text``, with its digest ``key`` and the ``size`` of its shingle set.

    Texts that could match another also get ``matches`` (required prefix overlap), ``text``, ``prefix`` (excluding the
    ``skipped`` leading shingles unique to the text) and a ``sketch`` of the shared shingles. Otherwise these are null.
    """
    spark = texts_df.sparkSession
    limit_arrow_batch_size(spark)
    texts_df = texts_df.where("text IS NOT NULL")
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / block_bytes), 2 * get_shuffle_partitions(spark)
    )
    profiler = ShingleProfiler(similarity, math.ceil(num_blocks / BLOCKS_PER_BUCKET))
    # Partial aggregation deduplicates texts within each task, so duplicates do not affect block size.
    block = F.pmod(F.xxhash64("text"), F.lit(num_blocks)).cast("int").alias("block")
    blocks_df = texts_df.groupBy(block).agg(F.collect_set("text").alias("texts"))
    counts_df = (
        blocks_df.mapInArrow(
            profiler.tally, "bucket int, block int, keys binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(
            _aggregate_bucket_counts,
            "bucket int, block int, keys binary, counts binary",
        )
        .groupBy("block")
        .agg(F.collect_list(F.struct("bucket", "keys", "counts")).alias("replies"))
    )
    return blocks_df.join(counts_df.hint("merge"), "block", "left").mapInArrow(
        profiler.profile, PROFILE_SCHEMA
    )


@dataclass(frozen=True)
class ShingleProfiler:
    """Computes partial shingle counts for each block of texts, then builds profiles from the global counts."""

    similarity: Similarity
    buckets: int

    def _addresses(self, shingles: np.ndarray) -> np.ndarray:
        """Pack each shingle's bucket into the high 32 bits and its key within the bucket into the low 32 bits."""
        return (
            (shingles >> 32) * self.buckets >> 32 << 32 | shingles & 0xFFFFFFFF
        ).view(np.int64)

    def tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(batch["block"], batch["texts"]):
                shingles, _ = self.similarity.hashed_shingles(texts.values)
                composite_keys, counts = np.unique(
                    self._addresses(shingles), return_counts=True
                )
                offsets = np.flatnonzero(
                    np.diff(composite_keys >> 32, prepend=-1, append=self.buckets)
                )
                partial_counts = {
                    "bucket": (composite_keys[offsets[:-1]] >> 32).astype(np.int32),
                    "block": pa.repeat(block, len(offsets) - 1),
                    "keys": packed(composite_keys.astype(np.uint32), offsets),
                    "counts": packed(_clip_counts(counts), offsets),
                }
                yield pa.record_batch(partial_counts)

    def profile(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield self._profiles(
                    batch["texts"][row].values, batch["replies"].slice(row, 1).flatten()
                )

    def _profiles(
        self, texts: pa.Array, global_counts: pa.StructArray
    ) -> pa.RecordBatch:
        shingles, offsets = self.similarity.hashed_shingles(texts)
        doc_freqs = self._holders(shingles, global_counts)
        sizes = np.diff(offsets)
        unique_counts = np.diff(
            np.cumulative_sum(doc_freqs == 1, include_initial=True)[offsets]
        )
        prefix_lengths = self.similarity.prefix_length(sizes)
        is_pruned = (unique_counts >= prefix_lengths) | (sizes == 0)
        overlaps = np.zeros(len(texts), np.int32)
        prefixes = [None] * len(texts)
        sketches = [None] * len(texts)
        for i in np.flatnonzero(~is_pruned):
            span = slice(offsets[i], offsets[i + 1])
            order = np.argsort(doc_freqs[span], kind="stable")
            overlaps[i] = self.similarity.cheapest_matches(
                doc_freqs[span][order].astype(np.int64)
            )
            prefixes[i] = shingles[span][
                order[unique_counts[i] : prefix_lengths[i] + overlaps[i] - 1]
            ].view(np.int64)
            sketches[i] = _build_sketch(shingles[span][doc_freqs[span] > 1])
        contents = texts.cast(pa.binary()).to_pylist()
        profiles = {
            "key": [
                hashlib.sha256(content).digest()[:DIGEST_BYTES] for content in contents
            ],
            "size": sizes,
            "matches": pa.array(overlaps, mask=is_pruned),
            "skipped": pa.array(unique_counts, mask=is_pruned),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "sketch": pa.array(sketches, pa.list_(pa.int64())),
            "text": pa.array(contents, pa.binary(), mask=is_pruned),
        }
        return pa.record_batch(profiles)

    def _holders(
        self, shingles: np.ndarray, global_counts: pa.StructArray
    ) -> np.ndarray:
        keys, offsets = flatten_to_numpy(global_counts.field("keys"), np.uint32)
        counts, _ = flatten_to_numpy(global_counts.field("counts"), COUNT_DTYPE)
        composite_keys = (
            np.repeat(
                global_counts.field("bucket").to_numpy().astype(np.int64) << 32,
                np.diff(offsets),
            )
            | keys
        )
        indices = pc.index_in(
            self._addresses(shingles), pa.array(composite_keys)
        ).fill_null(-1)
        return np.append(counts, COUNT_DTYPE(1))[indices.to_numpy()]


def _aggregate_bucket_counts(messages: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return each block's keys and totals, keeping only totals above 1."""
    keys, offsets = flatten_to_numpy(messages["keys"].combine_chunks(), np.uint32)
    counts, _ = flatten_to_numpy(messages["counts"].combine_chunks(), COUNT_DTYPE)
    key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = _clip_counts(np.bincount(key_indices, counts))[key_indices]
    shared_indices = np.flatnonzero(totals > 1)
    offsets = shared_indices.searchsorted(offsets)
    columns = {
        "keys": packed(keys[shared_indices], offsets),
        "counts": packed(totals[shared_indices], offsets),
    }
    return pa.table(
        {"bucket": messages["bucket"], "block": messages["block"]} | columns
    ).filter(np.diff(offsets) > 0)


def _clip_counts(counts: np.ndarray) -> np.ndarray:
    """Clip counts to fit in two bytes. Shingles that reach the limit tie and are ordered by hash."""
    return np.minimum(counts, np.iinfo(COUNT_DTYPE).max).astype(COUNT_DTYPE)
