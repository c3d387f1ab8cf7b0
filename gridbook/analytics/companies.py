"""Entity resolution for companies and corporate groups registered under multiple market actor numbers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.functions.sql import literal
from gridbook.functions.values import total
from gridbook.operators.components import aggregate_by_component
from gridbook.operators.similarity import find_similar_pairs
from gridbook.workspace import materialize

IDENTIFIER_COLUMNS = ("vat_no", "email", "phone")

# An identifier shared by more actors belongs to an agent or is a placeholder, and does not imply common ownership.
MAX_ACTORS_PER_IDENTIFIER = 25


def _normalize_text_sql(column: str, chars_to_remove: str) -> str:
    """Build SQL that uppercases the ASCII letters in ``column`` and removes ``chars_to_remove``."""
    return f"translate({column}, {literal(ascii_lowercase + chars_to_remove)}, {literal(ascii_uppercase)})"


def find_spelling_variants(actors: DataFrame) -> DataFrame:
    """Find company pairs in the same postcode with names within two edits, ignoring case, spaces and full stops."""
    normalized_name = _normalize_text_sql("company_name", " .")
    names = actors.selectExpr(
        "actor_no AS id", "postcode AS block", f"{normalized_name} AS text"
    )
    pairs = find_similar_pairs(names.where("block IS NOT NULL AND text != ''"))
    return pairs.toDF("actor_no", "other_actor_no", "postcode", "edits")


def find_ownership_groups(actors: DataFrame, units: DataFrame) -> DataFrame:
    """Return each actor linked to others by VAT number, email or phone, with its group's size and capacity."""
    identifiers_sql = ", ".join(
        _normalize_text_sql(column, " ") for column in IDENTIFIER_COLUMNS
    )
    window = "PARTITION BY kind, value"
    # One row over the limit is enough to reject an identifier, so Spark can drop the rest before the shuffle.
    edges = materialize(
        actors.selectExpr(
            "actor_no", f"posexplode(array({identifiers_sql})) AS (kind, value)"
        )
        .where("value != ''")
        .selectExpr("*", f"row_number() OVER ({window} ORDER BY actor_no) AS place")
        .where(f"place <= {MAX_ACTORS_PER_IDENTIFIER + 1}")
        .selectExpr(
            "actor_no AS a",
            f"min(actor_no) OVER ({window}) AS b",
            f"count(*) OVER ({window}) AS holders",
        )
        .where(f"holders BETWEEN 2 AND {MAX_ACTORS_PER_IDENTIFIER}")
    )
    capacity = units.groupBy(F.expr("operator_no AS actor_no")).agg(
        total("gross_kw").alias("kw")
    )
    vertices = (
        edges.selectExpr("a AS actor_no").distinct().join(capacity, "actor_no", "left")
    )
    aggregations = {
        "group_no": "min(actor_no)",
        "group_actors": "count(*)",
        "group_kw": "coalesce(sum(kw), 0)",
    }
    return aggregate_by_component(vertices, "actor_no", edges, aggregations)
