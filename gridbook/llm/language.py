"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Teahan, 2000).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was observed, after an
escape from each longer one. Escapes follow method C, and bytes ruled out by a longer context are excluded. Counts are
frozen after training, so a text has an exact code length in each language, and the shortest gives the prediction.

A tree node is an n-gram of at most seven bytes, packed into an integer after a leading 1 bit.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridbook.errors import GridbookError
from gridbook.llm.batches import (
    make_batch_udf,
    limit_arrow_batch_size,
    iter_slices,
    flatten_to_numpy,
)
from gridbook.llm.frames import column, with_derived_columns
from gridbook.operators.rows import create_small_df
from gridbook.workspace import scratch_folder, stage

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_ORDER = 6
BYTE_BITS = 8.0
# The leading bit of a node of 0, 1, 2, ... bytes.
LENGTH_MARKERS = 1 << 8 * np.arange(MAX_ORDER + 2)


@dataclass(frozen=True)
class ContextTree:
    """Frozen PPM statistics for one language, stored as sorted nodes and their code lengths in bits."""

    nodes: np.ndarray  # a context plus a byte observed after it
    node_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: (
        np.ndarray
    )  # net of the bits saved by excluding this context's bytes from the next shorter context

    @classmethod
    def of_counts(cls, nodes: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build a tree from node counts. ``nodes`` must be sorted and include every node's suffix."""
        contexts, context_idx, num_symbols = np.unique(
            nodes >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + num_symbols
        probs = counts / totals[context_idx]
        backoff_probs = np.full(len(nodes), 2**-BYTE_BITS)
        has_context = nodes >= LENGTH_MARKERS[2]
        backoff_probs[has_context] = probs[
            np.searchsorted(nodes, _drop_first_byte(nodes[has_context]))
        ]
        # A context that has seen all 256 bytes never emits an escape.
        remaining_mass = np.where(
            num_symbols < 256, 1 - np.bincount(context_idx, backoff_probs), 1
        )
        return cls(
            nodes,
            -np.log2(probs),
            contexts,
            -np.log2(num_symbols / totals / remaining_mass),
        )

    def bits(self, nodes: np.ndarray) -> np.ndarray:
        """Return the code length of each node's last byte, given the preceding bytes."""
        bits = np.zeros(len(nodes))
        pending = np.arange(len(nodes))
        while len(pending):
            node_found, idx = _search_sorted(self.nodes, nodes)
            bits[pending[node_found]] += self.node_bits[idx[node_found]]
            pending = pending[~node_found]
            nodes = nodes[~node_found]
            context_found, idx = _search_sorted(self.contexts, nodes >> 8)
            bits[pending[context_found]] += self.escape_bits[idx[context_found]]
            has_context = nodes >= LENGTH_MARKERS[2]
            bits[pending[~has_context]] += BYTE_BITS
            pending = pending[has_context]
            nodes = _drop_first_byte(nodes[has_context])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, with contexts of up to ``order`` bytes."""

    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) in each language (columns)."""
        data, offsets = flatten_to_numpy(texts)
        nodes = pa.array(
            _extract_ngram_nodes(data, offsets, self.order)
        ).dictionary_encode()
        unique_nodes, node_idx = np.unique(
            nodes.dictionary.to_numpy(), return_inverse=True
        )
        node_idx = node_idx[nodes.indices.to_numpy()]
        non_empty = np.flatnonzero(np.diff(offsets))
        lengths = np.zeros((len(texts), len(self.trees)))
        for lang_idx, tree in enumerate(self.trees.values()):
            lengths[non_empty, lang_idx] = np.add.reduceat(
                tree.bits(unique_nodes)[node_idx], offsets[non_empty]
            )
        return lengths

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict each text's language, with its posterior and bits per byte. Return null for texts without letters."""
        lengths = self.code_lengths(texts)
        min_lengths = lengths.min(axis=1)
        fields = {
            "language": pa.array(list(self.trees), pa.string()).take(
                lengths.argmin(axis=1)
            ),
            "score": 1 / np.exp2(min_lengths[:, None] - lengths).sum(axis=1),
            "bits_per_byte": min_lengths
            / np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 1),
        }
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        return pa.StructArray.from_arrays(
            list(fields.values()), list(fields), mask=pc.invert(has_letter)
        )


def train_language_model(
    labeled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 4,
    sample_bytes: int = 8_000_000,
    max_nodes: int = 4_000_000,
) -> LanguageModel:
    """Train a PPM model on whole texts sampled from ``labeled_df``, using about ``sample_bytes`` per language.

    Texts are sampled by hash and deduplicated. Rows with a null language or a null or empty text are ignored.
    ``max_nodes`` is split equally among the languages and each keeps its most frequent nodes, which bounds the data
    collected and broadcast. If there are no valid rows, the model is empty.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    spark = labeled_df.sparkSession
    limit_arrow_batch_size(spark)
    valid_df = (
        labeled_df.select(
            column(lang_col).cast("string").alias("lang"),
            column(text_col).cast("string").alias("text"),
        )
        .where("lang IS NOT NULL AND text != ''")
        .withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53)
    )
    fraction_expr = F.greatest(
        F.min("draw"), sample_bytes / F.sum(F.octet_length("text"))
    )
    sample_fractions = (
        valid_df.groupBy("lang").agg(fraction_expr).take(MAX_LANGUAGES + 1)
    )
    if len(sample_fractions) > MAX_LANGUAGES:
        raise GridbookError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    if not sample_fractions:
        return LanguageModel(order, {})
    sample_df = (
        valid_df.join(
            F.broadcast(
                create_small_df(spark, sample_fractions, "lang string, share double")
            ),
            "lang",
        )
        .where("draw <= share")
        .select("lang", "text")
        .distinct()
    )
    partial_counts = sample_df.mapInArrow(
        partial(_count_nodes, order), "lang string, node bigint, seen bigint"
    )
    with scratch_folder(spark) as scratch:
        counts = stage(
            partial_counts.groupBy("lang", "node").agg(F.sum("seen").alias("seen")),
            scratch,
        )
        pruned_counts = _prune_nodes(
            counts, max_nodes // len(sample_fractions)
        ).toArrow()
    trees = {}
    for language, _ in sorted(sample_fractions):
        lang_counts = pruned_counts.filter(pc.field("lang") == language).sort_by("node")
        trees[language] = ContextTree.of_counts(
            lang_counts["node"].to_numpy(), lang_counts["seen"].to_numpy()
        )
    return LanguageModel(order, trees)


def identify_language(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language that best compresses the full text, with ``score`` and ``bits_per_byte``.

    ``score`` is that language's posterior under a uniform prior; ties go to the first language by name. Texts that are
    null or have no letters, and all texts if the model is empty, get ``und`` with score 0 and null ``bits_per_byte``.
    Only the text column is read, so duplicate texts get identical results, and no shuffle is needed.
    """
    schema = "struct<language: string, score: double, bits_per_byte: double>"
    if model.trees:
        prediction = make_batch_udf(documents.sparkSession, model.predict, schema)(
            column(text_col).cast("string")
        )
    else:
        prediction = F.lit(None).cast(schema)
    return with_derived_columns(
        documents,
        prediction,
        lambda result: {
            "lang_pred": F.coalesce(result["language"], F.lit(UNDETERMINED)),
            "score": F.coalesce(result["score"], F.lit(0.0)),
            "bits_per_byte": result["bits_per_byte"],
        },
    )


def is_identified(
    min_score: float = 0.65, languages: Sequence[str] | None = None
) -> Column:
    """Return a predicate for confident ``identify_language`` predictions, optionally restricted to ``languages``.

    A text that even its best model cannot compress is in none of the trained languages, regardless of its score.
    """
    is_allowed = (
        F.col("lang_pred") != UNDETERMINED
        if languages is None
        else F.col("lang_pred").isin(list(languages))
    )
    return (
        is_allowed
        & (F.col("score") >= min_score)
        & (F.col("bits_per_byte") < BYTE_BITS)
    )


def _prune_nodes(counts: DataFrame, max_nodes_per_lang: int) -> DataFrame:
    """Keep all single bytes, plus longer nodes down to the lowest power-of-two count ``max_nodes_per_lang`` allows.

    A node's suffix is at least as frequent as the node, so the remaining nodes still form a tree.
    """
    bucketed_df = counts.withColumn("level", F.length(F.bin("seen")))
    cutoffs = (
        bucketed_df.groupBy("lang", "level")
        .count()
        .selectExpr(
            "lang",
            "level",
            "sum(count) OVER (PARTITION BY lang ORDER BY level DESC) AS nodes",
        )
        .where(F.col("nodes") <= max_nodes_per_lang)
        .groupBy("lang")
        .agg(F.min("level").alias("lowest"))
    )
    should_keep = (F.col("level") >= F.col("lowest")) | (
        F.col("node") < int(LENGTH_MARKERS[2])
    )
    return (
        bucketed_df.join(F.broadcast(cutoffs), "lang", "left")
        .where(should_keep)
        .select(*counts.columns)
    )


def _count_nodes(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                nodes, counts = np.unique(
                    _extract_ngram_nodes(*flatten_to_numpy(texts), order),
                    return_counts=True,
                )
                while len(nodes):
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(nodes)),
                            "node": nodes,
                            "seen": counts,
                        }
                    )
                    has_context = nodes >= LENGTH_MARKERS[2]
                    nodes, suffix_idx = np.unique(
                        _drop_first_byte(nodes[has_context]), return_inverse=True
                    )
                    counts = np.bincount(suffix_idx, counts[has_context]).astype(
                        np.int64
                    )


def _extract_ngram_nodes(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Pack each byte into a node with up to ``order`` preceding bytes from the same text."""
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    byte_windows = np.ndarray(len(data), ">i8", padded, offset=1, strides=1)
    nodes = byte_windows & (LENGTH_MARKERS[order + 1] - 1)
    nodes |= LENGTH_MARKERS[order + 1]
    for position in range(order):
        idx = offsets[:-1][np.diff(offsets) > position] + position
        nodes[idx] = (
            nodes[idx] & (LENGTH_MARKERS[position + 1] - 1)
            | LENGTH_MARKERS[position + 1]
        )
    return nodes


def _drop_first_byte(nodes: np.ndarray) -> np.ndarray:
    """Return the nodes with their first byte removed."""
    markers = LENGTH_MARKERS[np.searchsorted(LENGTH_MARKERS, nodes, side="right") - 2]
    return nodes & (markers - 1) | markers


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.minimum(np.searchsorted(sorted_values, queries), len(sorted_values) - 1)
    return sorted_values[idx] == queries, idx
