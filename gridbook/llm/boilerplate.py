"""Remove boilerplate lines that appear on many sites, such as cookie notices and licence footers.

Distinct sites per line are estimated with a HyperLogLog sketch, which supports partial aggregation, so a line on
every page costs no more than a rare one. Only lines whose estimate is within the error margin of the threshold are
recounted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridbook.llm.frames import (
    column,
    digest,
    with_lookup_columns,
    make_temp_column_names,
)
from gridbook.paths import SharedPath
from gridbook.workspace import scratch_folder, stage

WHITESPACE_CHARS = " \t\r\x0b\x0c"
# Error margin, in standard errors. A sketch with m registers has a relative standard error of 1.04 / sqrt(m).
STANDARD_ERRORS = 6


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = 10,
    text_col: str = "text",
    site_col: str = "source",
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from all texts, and add ``removed_lines``.

    Lines are split on line feeds and trimmed for comparison. Retained lines are unchanged and keep their order.
    Blank lines are always kept, null texts stay null, and a text containing only boilerplate becomes empty.
    Repeats within a site, such as duplicate rows, count once. Null sites are not counted, but their texts are
    still cleaned. Each text is shuffled at most once, and never line by line.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    text = column(text_col)
    lines = documents.select(
        digest(text).alias("key"), column(site_col).alias("site"), text.alias("text")
    )
    lines = (
        lines.select(
            "key", "site", F.posexplode(F.split("text", "\n")).alias("place", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE_CHARS)))
        .where("line != ''")
        .withColumn("line", F.xxhash64("line"))
    )
    with scratch_folder(documents.sparkSession) as scratch:
        lines = stage(lines, scratch)
        boilerplate_lines = stage(
            find_boilerplate_lines(lines, min_sites, sketch_bits, scratch), scratch
        )
        positions_df = stage(
            lines.join(boilerplate_lines, "line", "left_semi")
            .groupBy("key")
            .agg(F.collect_set("place").alias("places"))
        )

    positions_col, lines_col = make_temp_column_names(documents, "places", "lines")
    annotated_df = with_lookup_columns(
        documents,
        digest(text),
        positions_df,
        lambda lookup: {positions_col: lookup["places"]},
    )
    return (
        annotated_df.withColumn(
            lines_col, F.when(F.col(positions_col).isNotNull(), F.split(text, "\n"))
        )
        .withColumns(
            {
                text_col: F.coalesce(
                    _remove_lines(F.col(lines_col), F.col(positions_col)), text
                ),
                "removed_lines": F.coalesce(F.array_size(positions_col), F.lit(0)),
            }
        )
        .drop(positions_col, lines_col)
    )


def find_boilerplate_lines(
    lines: DataFrame,
    min_sites: int,
    sketch_bits: int,
    scratch: SharedPath | None = None,
) -> DataFrame:
    """Return each ``line`` found on at least ``min_sites`` distinct sites, with its ``exact`` or estimated site count."""
    lines_with_site = lines.where("site IS NOT NULL")
    margin = math.ceil(min_sites * STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("site"), sketch_bits)
    ).alias("sites")
    candidates = stage(
        lines_with_site.groupBy("line")
        .agg(estimate)
        .where(F.col("sites") >= min_sites - margin),
        scratch,
    )
    is_above_margin = F.col("sites") > min_sites + margin
    exact_counts = (
        lines_with_site.join(candidates.where(~is_above_margin), "line", "left_semi")
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return (
        candidates.where(is_above_margin)
        .withColumn("exact", F.lit(False))
        .union(exact_counts.withColumn("exact", F.lit(True)))
    )


def _remove_lines(lines: Column, positions: Column) -> Column:
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), positions
    )
    return F.array_join(
        F.transform(retained_positions, lambda position: lines[position]), "\n"
    )
