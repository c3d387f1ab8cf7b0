"""An exact similarity self-join for strings within an edit distance of two.

Two edits leave at least one of a string's three segments intact, and its remainder within two edits of the other
string's remainder (as in PassJoin, Li et al., VLDB 2011). A large group of strings can therefore be partitioned by
segment without losing a match, and a group that shares a segment can be partitioned again by the segments of the
remainder. Only strings that end up in the same group are compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.operators.rows import union_all
from gridbook.operators.skew import many_to_many_join
from gridbook.workspace import materialize, stage

MAX_EDITS = 2
MAX_SMALL_BLOCK_SIZE = 200
HOT_SIGNATURE_THRESHOLD = 32

INDEX_COLUMNS = ["block", "text", "size", "probing", "surplus"]


def find_similar_pairs(
    df: DataFrame,
    max_small_block_size: int = MAX_SMALL_BLOCK_SIZE,
    hot_threshold: int = HOT_SIGNATURE_THRESHOLD,
) -> DataFrame:
    """Find pairs of rows in the same ``block`` whose ``text`` values are at most two edits apart.

    Returns ``id``, ``other_id``, ``block`` and ``edits``, once per pair with ``id`` < ``other_id``.
    """
    df = materialize(df.selectExpr("id", "block", "text", "length(text) AS size"))
    other_df = df.toDF("other_id", "block", "other_text", "other_size")
    if df.groupBy("block").count().where(f"count > {max_small_block_size}").isEmpty():
        candidates_df = df.join(other_df, "block").where("id < other_id")
        return _filter_by_edit_distance(candidates_df).select(
            "id", "other_id", "block", "edits"
        )

    # Deduplicate the strings so each is searched once, then join the matches back to their rows.
    texts_df = materialize(df.select("block", "text").distinct())
    fuzzy_matches_df = (
        _filter_by_edit_distance(find_candidate_pairs(texts_df, hot_threshold))
        .select("block", "text", "other_text", "edits")
        .distinct()
    )
    exact_matches_df = texts_df.selectExpr(
        "block", "text", "text AS other_text", "0 AS edits"
    )

    left_matches_df = materialize(
        many_to_many_join(
            df.drop("size"),
            fuzzy_matches_df.unionByName(exact_matches_df),
            ["block", "text"],
        )
    )
    return (
        many_to_many_join(left_matches_df, other_df, ["block", "other_text"])
        .where("edits > 0 OR id < other_id")
        .selectExpr(
            "least(id, other_id) AS id",
            "greatest(id, other_id) AS other_id",
            "block",
            "edits",
        )
    )


def find_candidate_pairs(
    texts_df: DataFrame, hot_threshold: int = HOT_SIGNATURE_THRESHOLD
) -> DataFrame:
    """Generate candidate pairs of ``text`` and ``other_text`` from distinct rows of ``block`` and ``text``.

    The result contains every true match and few false positives. Each string is indexed by its length, and
    probes the lengths that are shorter by a ``surplus`` of zero to two. A ``signature`` is split until it has
    at most ``hot_threshold`` entries on either the index side or the probe side.
    """
    probe_rows_sql = ", ".join(
        f"true, {length_diff}" for length_diff in range(MAX_EDITS + 1)
    )
    entries_df = texts_df.selectExpr(
        "*",
        "length(text) AS size",
        f"stack({MAX_EDITS + 2}, false, 0, {probe_rows_sql}) AS (probing, surplus)",
    ).selectExpr(
        *INDEX_COLUMNS, "xxhash64(block, size - surplus) AS signature", "text AS rest"
    )
    non_hot_dfs = []
    while not (
        hot_signatures_df := stage(_find_hot_signatures(entries_df, hot_threshold))
    ).isEmpty():
        non_hot_dfs.append(entries_df.join(hot_signatures_df, "signature", "left_anti"))
        entries_df = stage(
            _split_hot_signatures(entries_df.join(hot_signatures_df, "signature"))
        )
    entries_df = union_all([*non_hot_dfs, entries_df])
    index_df = entries_df.where("NOT probing").select(
        "block", "signature", "text", "size"
    )
    probes_df = entries_df.where("probing").selectExpr(
        "block", "signature", "text AS other_text", "size AS other_size"
    )
    return many_to_many_join(index_df, probes_df, ["block", "signature"]).where(
        "size < other_size OR text < other_text"
    )


def _find_hot_signatures(entries_df: DataFrame, hot_threshold: int) -> DataFrame:
    """Find the signatures that need splitting.

    ``head`` and ``tail`` are the lengths of the common prefix and suffix of each signature's ``rest`` values.
    """
    return (
        entries_df.groupBy("signature")
        .agg(
            F.expr("least(count_if(probing), count_if(NOT probing)) AS fewer"),
            F.expr("min(length(rest)) AS shortest"),
            *(
                F.expr(f"{agg_func}(rest) AS {agg_func}_forward")
                for agg_func in ("min", "max")
            ),
            *(
                F.expr(f"{agg_func}(reverse(rest)) AS {agg_func}_back")
                for agg_func in ("min", "max")
            ),
        )
        .where(f"fewer > {hot_threshold} AND shortest > {MAX_EDITS}")
        .selectExpr(
            "*", f"{_common_prefix_length_sql('min_forward', 'max_forward')} AS head"
        )
        .selectExpr(
            "signature",
            "head",
            f"least({_common_prefix_length_sql('min_back', 'max_back')}, shortest - head) AS tail",
        )
    )


def _common_prefix_length_sql(min_column: str, max_column: str) -> str:
    """Build SQL for the common prefix length of two strings. All strings that sort between them share that prefix."""
    return f"size(filter(sequence(1, length({min_column})), n -> startswith({max_column}, left({min_column}, n))))"


def _split_hot_signatures(entries_df: DataFrame) -> DataFrame:
    """Strip the common prefix and suffix, then emit a new signature for each of the remainder's three segments.

    Probe entries cover every offset to which edits could have shifted a segment.
    """
    shifts_sql = "CASE third WHEN 0 THEN array(0) WHEN 1 THEN sequence(surplus - 1, 1) ELSE array(surplus) END"
    return (
        entries_df.withColumn(
            "rest", F.expr("substr(rest, head + 1, length(rest) - head - tail)")
        )
        .selectExpr(
            "*", "length(rest) - surplus AS whole", "explode(sequence(0, 2)) AS third"
        )
        .selectExpr("*", f"explode(IF(probing, {shifts_sql}, array(0))) AS shift")
        .selectExpr(
            "*",
            "third * whole DIV 3 + shift AS start",
            "(third + 1) * whole DIV 3 + shift AS stop",
        )
        .where("start >= 0 AND stop <= length(rest)")
        .selectExpr(
            *INDEX_COLUMNS,
            "xxhash64(signature, third, substr(rest, start + 1, stop - start)) AS signature",
            "left(rest, start) || substr(rest, stop + 1) AS rest",
        )
    )


def _filter_by_edit_distance(candidates_df: DataFrame) -> DataFrame:
    return (
        candidates_df.where(f"abs(size - other_size) <= {MAX_EDITS}")
        .selectExpr("*", f"levenshtein(text, other_text, {MAX_EDITS}) AS edits")
        .where("edits >= 0")
    )
