"""Edge-case inputs that every corpus operator must handle. All texts are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that the operators use for their internal columns, and some that need quoting.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "_found",
    "_value",
    "_draw",
    "_SIZE",
    "_first",
    "_places",
    "_rank",
    "size",
    "others",
    "a.b",
)

# Contractions, combining marks, Hangul jamo, length-changing case mappings, special tokens and unusual whitespace.
FRAGMENTS = (
    *(
        "a",
        "the",
        "E",
        "12",
        "!",
        "...",
        "international" * 3,
        "x" * 40,
        "'",
        "re",
        "ll",
        "s",
        "'l",
        "'v",
    ),
    *(
        "\u0130",
        "\u03a3",
        "\u00df",
        "\u00e9",
        "\u0323",
        "\u0301",
        "\u1112",
        "\u1161",
        "\u11ab",
        "\u4e2d",
    ),
    *("\U0001f600", "\u2581", "<|endoftext|>", "<|start", "<s>", "\x00", "\x1c"),
    *(" ", "  ", " " * 20, "\n", "\t", "\r", "\u00a0", "\u2003"),
)


def make_edge_case_texts(count: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(count)]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the conflicting columns as maps, which cannot be hashed, grouped or sorted."""
    return df.withColumns(
        {name: F.create_map(F.lit("name"), F.lit(name)) for name in CONFLICTING_COLUMNS}
    )


def check_and_drop_conflicting_columns(df: DataFrame) -> list:
    """Collect the rows, asserting that column names are unique and the conflicting columns are unchanged."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    assert all(
        row[name] == {"name": name} for row in rows for name in CONFLICTING_COLUMNS
    )
    return rows
