"""Streaming views over the registry's feeds of unit rows, grid operator changes and deletion notices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridbook.analytics.grid import CHANGE_ORDER
from gridbook.database import Database
from gridbook.functions.values import total
from gridbook.streaming.current_totals import IncrementalAggregate
from gridbook.streaming.runner import Run
from gridbook.streaming.sinks import append_to_table

OPERATOR_ASSIGNMENTS = IncrementalAggregate(
    name="operator_assignments",
    key="unit_no",
    version=CHANGE_ORDER,
    groups={"grid_operator_no": "new_grid_operator_no"},
    maxima={"last_changed_at": "changed_at"},
)

# Floats of similar magnitude sum exactly in a double. Bucketing by magnitude means that a power value
# that is off by many orders of magnitude leaves no residual rounding error once it is corrected.
MUNICIPALITY_POWER = IncrementalAggregate(
    name="municipality_power",
    key="unit_no",
    version=("updated_at", "row_id"),
    groups={
        "municipality_key": "municipality_key",
        "magnitude": "floor(log(1024, abs(gross_kw)))",
    },
    sums={"gross_kw": "CAST(gross_kw AS double)"},
    counted="commissioned_on IS NOT NULL AND decommissioned_on IS NULL",
)


def read_units_per_operator(database: Database) -> DataFrame:
    """Return the unit count per grid operator, as of the latest ``OPERATOR_ASSIGNMENTS`` batch."""
    return database.read(OPERATOR_ASSIGNMENTS.name)


def read_power_per_municipality(database: Database) -> DataFrame:
    """Return the active unit count and power per municipality, as of the latest ``MUNICIPALITY_POWER`` batch."""
    by_municipality = database.read(MUNICIPALITY_POWER.name).groupBy("municipality_key")
    return by_municipality.agg(
        F.expr("sum(units) AS units"), total("gross_kw").alias("gross_kw")
    )


def store_distinct(
    rows: DataFrame, database: Database, name: str, run: Run
) -> StreamingQuery:
    """Append a stream to table ``name``, dropping duplicate rows no matter how late they arrive."""
    return append_to_table(rows.dropDuplicates(), database, name, run)


def alert_on_deleted(
    unit_rows: DataFrame,
    notices: DataFrame,
    database: Database,
    name: str,
    run: Run,
    salts: int = 16,
) -> StreamingQuery:
    """Append an alert to table ``name`` for each unit row whose export date is after the unit's deletion date.

    Either side can arrive arbitrarily late, so the stream-stream join has no watermark. To handle skew, the join
    key is salted and each notice is replicated per salt, which spreads a hot key's rows across state partitions.
    """
    salted_units_df = unit_rows.where("unit_no IS NOT NULL").selectExpr(
        "row_id",
        "unit_no",
        "export_date",
        f"CAST(pmod(xxhash64(row_id), {salts}) AS int) AS salt",
    )
    salted_deletions_df = notices.where("updated_at IS NOT NULL").selectExpr(
        "unit_no",
        "updated_at AS deleted_at",
        f"explode(sequence(0, {salts - 1})) AS salt",
    )
    alerts_df = (
        salted_units_df.join(salted_deletions_df, ["unit_no", "salt"])
        .selectExpr(
            "row_id",
            "unit_no",
            "export_date",
            "deleted_at",
            "datediff(export_date, to_date(deleted_at)) AS days_since",
        )
        .where("days_since > 0")
    )
    return append_to_table(alerts_df, database, name, run)
