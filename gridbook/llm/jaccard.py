"""An exact Jaccard similarity join on word shingles, using adaptive prefix filtering.

If two sets share o shingles, then their n - o + m rarest shingles share at least m. The lowest-cost m is chosen per
text (see ``prefixes``). A pair is a candidate if its shared prefix tokens reach the smaller of its two m values, and
candidates are verified against the actual words. A bitmap sketch prunes pairs that differ only in frequent shingles,
which prefix filtering cannot detect (Sandes, Teodoro and Melo, 2020).

Groups are found without enumerating their pairs. Exact duplicates are collapsed first. Each text is then compared only
with the hub (the most central text) of each of its tokens and sketch words, which connects a large cluster of near
duplicates in linear time. Finally, all pairs that share a token but are still in different groups are checked, so no
match between groups is missed.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridbook.llm.frames import (
    column,
    digest,
    with_lookup_columns,
    releasing_shuffles,
    make_temp_column_names,
)
from gridbook.llm.prefixes import SKETCH_WORDS, Similarity, build_prefix_profiles
from gridbook.operators.components import connected_components, aggregate_by_component
from gridbook.operators.skew import many_to_many_join
from gridbook.paths import SharedPath
from gridbook.workspace import scratch_folder, stage

POSTING_COLUMNS = ["key", "size", "matches", "place"]
SKETCH_COLUMNS = ["skipped", "sketch"]


def group_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the row's connected component, including its own.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. Each text is represented by its set of distinct
    ``width``-word shingles, or by its whole word sequence if it is shorter. Two rows match if the Jaccard similarity of
    their sets is at least ``threshold``, using exact arithmetic.

    A text that is null or has no words has no shingles and never matches. Other identical texts, including those in
    duplicate rows, match. A row with a null id is matched normally, but its id is ignored when choosing
    ``component_id``. Texts are never truncated.
    """
    identifier = column(id_col)
    groups = _group_similar_texts(
        documents, _build_similarity(threshold, width), identifier, column(text_col)
    )
    return with_lookup_columns(
        documents,
        digest(column(text_col)),
        groups,
        lambda group: {
            "n_shingles": F.coalesce(group["size"], F.lit(0)),
            "component_id": F.coalesce(group["first"]["id"], identifier),
        },
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group: the one with the smallest id, nulls last.

    Ties are broken by the smallest text digest, and duplicate rows are reduced to one. All rows without words are kept.
    """
    identifier = column(id_col)
    key = digest(column(text_col))
    with releasing_shuffles(documents.sparkSession):
        groups = _group_similar_texts(
            documents, _build_similarity(threshold, width), identifier, column(text_col)
        )
    # Single-row groups need no lookup.
    duplicate_groups = stage(groups.where("rows > 1").select("key", "first"))
    canonical_col, rank_col = make_temp_column_names(documents, "first", "place")
    joined_df = with_lookup_columns(
        documents, key, duplicate_groups, lambda group: {canonical_col: group["first"]}
    )
    is_canonical = identifier.eqNullSafe(F.col(canonical_col)["id"]) & (
        key == F.col(canonical_col)["key"]
    )
    if documents.groupBy(identifier.alias("id")).count().where("count > 1").isEmpty():
        return joined_df.where(F.col(canonical_col).isNull() | is_canonical).drop(
            canonical_col
        )
    row_number = F.row_number().over(
        Window.partitionBy(F.col(canonical_col)["key"]).orderBy(identifier)
    )
    canonical_df = (
        joined_df.where(is_canonical)
        .withColumn(rank_col, row_number)
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return (
        joined_df.where(F.col(canonical_col).isNull())
        .union(canonical_df)
        .drop(canonical_col)
    )


def find_similar_pairs(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each matching pair of distinct texts once, as ``left_id``, ``right_id`` and ``jaccard`` similarity.

    A text is identified by the smallest id among its exact duplicates. Edge cases are handled as in
    ``group_near_duplicates``. Prefer that function for large clusters, as n near duplicates yield about n^2 / 2 pairs.
    """
    similarity = _build_similarity(threshold, width)
    with scratch_folder(documents.sparkSession) as scratch:
        join = PrefixJoin(
            documents.select(column(text_col).alias("text")), similarity, scratch
        )
        pairs = join.verified(
            join.candidates_across(join.postings.withColumn("component", F.col("key")))
        )
        id_lookup = stage(
            _count_exact_duplicates(documents, column(id_col), column(text_col)).select(
                "key", "id"
            ),
            scratch,
        )
        pairs_with_ids = pairs.join(id_lookup.toDF("a", "left_id"), "a").join(
            id_lookup.toDF("b", "right_id"), "b"
        )
        return stage(pairs_with_ids.select("left_id", "right_id", "jaccard"))


def _build_similarity(threshold: float, width: int) -> Similarity:
    if not (0 < threshold <= 1 and width >= 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    return Similarity(width, Fraction(threshold).limit_denominator(1_000_000))


def _count_exact_duplicates(
    documents: DataFrame, identifier: Column, text: Column
) -> DataFrame:
    keyed_df = documents.select(digest(text).alias("key"), identifier.alias("id"))
    return keyed_df.groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )


def _group_similar_texts(
    documents: DataFrame, similarity: Similarity, identifier: Column, text: Column
) -> DataFrame:
    """Return ``key``, ``size`` and the group's ``rows`` and ``first`` member for each distinct text with words."""
    with scratch_folder(documents.sparkSession) as scratch:
        join = PrefixJoin(documents.select(text.alias("text")), similarity, scratch)
        hub_edges = join.verified(join.candidates_with_hubs())
        labels = stage(
            connected_components(hub_edges).toDF("key", "component"), scratch
        )
        labeled_df = join.linkable.join(labels, "key", "left").withColumn(
            "component", F.coalesce("component", "key")
        )
        edges = hub_edges.union(
            join.verified(
                join.candidates_across(join.postings_of(labeled_df, "component"))
            )
        )

        sizes = join.profiles.where("size > 0").select("key", "size")
        vertices = stage(
            sizes.join(_count_exact_duplicates(documents, identifier, text), "key"),
            scratch,
        )
        aggregations = {
            "first": "min(struct(id IS NULL AS unnamed, id, key))",
            "rows": "sum(copies)",
        }
        return stage(
            aggregate_by_component(vertices, "key", edges, aggregations).join(
                sizes, "key"
            )
        )


class PrefixJoin:
    """A prefix-filtered self-join of ``texts``. Reused intermediate results are staged in ``scratch``."""

    def __init__(self, texts: DataFrame, similarity: Similarity, scratch: SharedPath):
        self.similarity = similarity
        self.scratch = scratch
        self.profiles = stage(build_prefix_profiles(texts, similarity), scratch)
        self.linkable = self.profiles.where("matches IS NOT NULL")
        self.postings = self.postings_of(self.linkable)

    def postings_of(self, profiles: DataFrame, *extra_cols: str) -> DataFrame:
        """Return one row per prefix ``token``. ``early`` flags those usable when the text is the smaller of a pair."""
        tokens = profiles.selectExpr("*", "posexplode(prefix) AS (offset, token)")
        max_unmatched = f"size - {self._overlap('size', 'size')}"
        return tokens.selectExpr(
            "token",
            "key",
            "size",
            "matches",
            "skipped + offset AS place",
            f"skipped <= {max_unmatched} AND skipped + offset < {max_unmatched} + matches AS early",
            *SKETCH_COLUMNS,
            *extra_cols,
        )

    def candidates_with_hubs(self) -> DataFrame:
        """Return candidate pairs of texts and their hubs. A token's hub is its text with the fewest rarer tokens."""
        hub_expr = F.min(F.struct("place", "key", "size", "matches")).alias("a")
        hubs = stage(
            self.postings.groupBy("token")
            .agg(hub_expr, F.count("*").alias("n"))
            .where("n > 1"),
            self.scratch,
        )
        pairs = self.postings.select(
            "token", F.struct(*POSTING_COLUMNS).alias("b")
        ).join(hubs, "token")
        return (
            self._often_matched(pairs.where("a.key != b.key"))
            .union(self._alike_in_part())
            .distinct()
        )

    def _alike_in_part(self) -> DataFrame:
        """Pair each text with the hubs of its sketch words. This finds edited copies whose original is absent."""
        words = self.linkable.select(
            F.struct(*SKETCH_COLUMNS, "key", "size").alias("b"), F.posexplode("sketch")
        )
        hubs = stage(
            words.groupBy("pos", "col").agg(F.min("b").alias("a")), self.scratch
        )
        return self._not_ruled_out(
            words.join(hubs, ["pos", "col"]).where("a.key != b.key")
        ).select("a.key", "b.key")

    def candidates_across(self, postings: DataFrame) -> DataFrame:
        """Return all cross-component candidates, without generating pairs within a token's largest ``component``."""
        component_counts = postings.groupBy("token", "component").agg(
            F.count("*").alias("n"), F.max("early").alias("early")
        )
        shared_tokens = (
            component_counts.groupBy("token")
            .agg(
                F.expr("max_by(component, n) AS largest"),
                F.expr("count(*) > 1 AND max(early) AS open"),
            )
            .where("open")
        )
        posting = F.struct(*POSTING_COLUMNS, *SKETCH_COLUMNS, "component").alias("own")
        in_largest = F.expr("component = largest AS inside")
        postings = postings.join(stage(shared_tokens, self.scratch), "token")
        postings = stage(
            postings.select("token", "early", posting, in_largest), self.scratch
        )
        smaller = postings.where("early").selectExpr(
            "token", "inside AS side", "own AS a"
        )
        larger = postings.selectExpr(
            "token",
            "explode(array_distinct(array(false, NOT inside))) AS side",
            "own AS b",
        )
        pairs = self._not_ruled_out(
            many_to_many_join(larger, smaller, ["token", "side"], split_both=True)
        )
        return self._often_matched(
            pairs.where(
                "a.component != b.component AND (a.size, a.key) < (b.size, b.key)"
            )
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the key pairs ``a`` and ``b`` whose texts meet the threshold, with their ``jaccard`` similarity."""
        similarity = self.similarity
        texts = self.linkable.select("key", "text")

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            get_shingles = lru_cache(4)(similarity.shingles)
            for batch in batches:
                pairs = zip(batch["a_text"].to_pylist(), batch["b_text"].to_pylist())
                scores = [jaccard(get_shingles(a), get_shingles(b)) for a, b in pairs]
                scored = batch.select(["a", "b"]).append_column(
                    "jaccard", pa.array(map(float, scores), pa.float64())
                )
                yield scored.filter(
                    pa.array(
                        [score >= similarity.threshold for score in scores], pa.bool_()
                    )
                )

        pairs = stage(candidates, self.scratch)
        pairs = pairs.join(texts.toDF("b", "b_text"), "b").join(
            texts.toDF("a", "a_text"), "a"
        )
        return stage(
            pairs.mapInArrow(verify_batches, "a binary, b binary, jaccard double"),
            self.scratch,
        )

    def _not_ruled_out(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs that can still reach the minimum overlap, given their unique shingles and sketches."""
        hamming_distance = " + ".join(
            f"bit_count(a.sketch[{word}] ^ b.sketch[{word}])"
            for word in range(SKETCH_WORDS)
        )
        return pairs.where(
            f"a.skipped + b.skipped + {hamming_distance} <= a.size + b.size - 2 * {self._overlap('a.size', 'b.size')}"
        )

    def _often_matched(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs ``a`` and ``b`` that share enough tokens within the prefix lengths their sizes allow."""
        min_overlap = self._overlap("a.size", "b.size")
        min_matches = "least(a.matches, b.matches)"
        return (
            pairs.where(f"{min_overlap} <= least(a.size, b.size)")
            .where(
                f"least(a.size - a.place, b.size - b.place) > {min_overlap} - {min_matches}"
            )
            .groupBy(F.col("a.key").alias("a"), F.col("b.key").alias("b"))
            .agg(F.expr(f"count(*) >= min({min_matches}) AS enough"))
            .where("enough")
            .select("a", "b")
        )

    def _overlap(self, size: str, other_size: str) -> str:
        """Build SQL for the minimum number of shingles that sets of these sizes must share to match."""
        numerator, denominator = (
            self.similarity.threshold / (1 + self.similarity.threshold)
        ).as_integer_ratio()
        return f"(({numerator} * ({size} + {other_size}) + {denominator - 1}) DIV {denominator})"


def jaccard(left: set, right: set) -> Fraction:
    intersection_size = len(left & right)
    return Fraction(intersection_size, len(left) + len(right) - intersection_size)
