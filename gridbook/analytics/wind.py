"""Wind turbine analytics: spacing, wind farm clustering, repowering and model name normalisation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.functions.geo import with_cartesian_coordinates
from gridbook.operators.components import aggregate_by_component
from gridbook.operators.dedup import get_first_per_key
from gridbook.operators.similarity import find_similar_pairs
from gridbook.operators.skew import many_to_many_join, salted_join
from gridbook.operators.spatial import (
    distance_join,
    find_nearest_neighbours,
    build_proximity_edges,
)
from gridbook.workspace import materialize

# A series is treated as a typo if another series at edit distance 1 is at least this many times as common.
SCALE_ERROR_RATIO = 10

# A rating below this in a model name is in megawatts, not kilowatts.
MAX_MEGAWATTS = 30


def _to_points(turbines: DataFrame, *columns: str) -> DataFrame:
    return with_cartesian_coordinates(
        turbines.selectExpr("unit_no AS id", "longitude", "latitude", *columns)
    )


def compute_turbine_spacing(turbines: DataFrame, radius_m: float = 5000) -> DataFrame:
    """Return each geolocated turbine's nearest-neighbour distance within the radius, in metres and rotor diameters."""
    points = _to_points(turbines, "rotor_diameter_m")
    return points.join(
        find_nearest_neighbours(points, radius_m), "id", "left"
    ).selectExpr(
        "id AS unit_no",
        "nearest_id AS nearest_unit_no",
        "distance_m",
        "IF(rotor_diameter_m > 0, distance_m / rotor_diameter_m, NULL) AS rotor_spacing",
    )


def find_wind_farms(turbines: DataFrame, radius_m: float = 500) -> DataFrame:
    """Assign each geolocated turbine to a wind farm: a connected component with edges of at most ``radius_m``."""
    points = _to_points(turbines, "gross_kw")
    aggregations = {
        "park_no": "min(unit_no)",
        "park_units": "count(*)",
        "park_kw": "coalesce(sum(gross_kw), 0)",
    }
    members = points.selectExpr("id AS unit_no", "gross_kw")
    return aggregate_by_component(
        members, "unit_no", build_proximity_edges(points, radius_m), aggregations
    )


def find_replacements(
    turbines: DataFrame,
    radius_m: float = 1000,
    days_before: int = 365,
    days_after: int = 730,
) -> DataFrame:
    """Pair each decommissioned turbine with nearby higher-capacity turbines commissioned around its shutdown date."""
    old_units = _with_profile(turbines, "decommissioned_on").selectExpr(
        "profile AS old", "id AS old_unit_no"
    )
    new_units = _with_profile(turbines, "commissioned_on").selectExpr(
        "profile AS new", "id AS new_unit_no"
    )
    matches = (
        find_replacement_candidates(turbines, radius_m, days_before, days_after)
        .selectExpr(
            "probe.profile AS old",
            "target.profile AS new",
            "distance_m",
            "target.day - probe.day AS gap_days",
            "CAST(target.gross_kw AS double) - probe.gross_kw AS gain_kw",
        )
        .where(f"gain_kw > 0 AND gap_days BETWEEN {-days_before} AND {days_after}")
    )
    pairs = many_to_many_join(
        new_units, many_to_many_join(old_units, matches, ["old"]), ["new"]
    ).where("old_unit_no != new_unit_no")
    return pairs.select(
        "old_unit_no", "new_unit_no", "distance_m", "gap_days", "gain_kw"
    )


def find_replacement_candidates(
    turbines: DataFrame, radius_m: float, days_before: int, days_after: int
) -> DataFrame:
    """Join the profiles of decommissioned turbines to the nearby profiles of candidate replacements.

    A profile groups all turbines with the same position, date and capacity. It probes a grid cell and period
    only if that bucket's maximum capacity and date range allow a match.
    """

    def build_period_sql(offset_days: int) -> str:
        return f"floor((day + {offset_days}) / {days_before + days_after + 1})"

    decommissioned = materialize(
        _with_profile(turbines, "decommissioned_on").drop("id").distinct()
    )
    commissioned = materialize(
        _with_profile(turbines, "commissioned_on").drop("id").distinct()
    )
    in_date_range = (
        f"probe.day BETWEEN first_day - {days_after} AND last_day + {days_before}"
    )
    return distance_join(
        decommissioned.selectExpr(
            "*",
            f"explode(sequence({build_period_sql(-days_before)}, {build_period_sql(days_after)})) AS period",
        ),
        commissioned.selectExpr("*", f"{build_period_sql(0)} AS period"),
        radius_m,
        equal=["period"],
        summary={
            "most_kw": "max(gross_kw)",
            "first_day": "min(day)",
            "last_day": "max(day)",
        },
        promising=f"probe.gross_kw < most_kw AND {in_date_range}",
    )


def _with_profile(turbines: DataFrame, date_column: str) -> DataFrame:
    profile_sql = f"concat_ws(' ', CAST(array(longitude, latitude, gross_kw, unix_date({date_column})) AS array<string>))"
    valid_turbines = turbines.where(
        f"gross_kw IS NOT NULL AND {date_column} IS NOT NULL"
    )
    return _to_points(
        valid_turbines,
        "gross_kw",
        f"unix_date({date_column}) AS day",
        f"{profile_sql} AS profile",
    )


def build_canonical_model_lookup(turbines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map each raw ``manufacturer`` and ``model_name`` to a canonical manufacturer and ``canonical_model``.

    Names are parsed into series letters, a size and an optional power rating, ignoring case and
    punctuation, so ``abc 82/2300`` and ``ABC-82`` both become ``ABC-82``. Any other tokens stay in the
    canonical name, so ``ABC-3.6-120`` and ``ABC-3.6-107`` remain distinct. A missing or unknown manufacturer
    is imputed by majority vote over the turbines of that series. A rare series is corrected to a common
    one from the same manufacturer at edit distance 1. ``method`` records the most aggressive step applied.
    """
    manufacturers = catalog.where("label IS NOT NULL").selectExpr(
        "try_cast(code AS int) AS maker", "label AS maker_name"
    )
    parsed_models = materialize(_parse_model_names(turbines, manufacturers))

    known_models = parsed_models.where("maker IS NOT NULL AND series IS NOT NULL")
    unit_counts = known_models.groupBy("series", "maker").agg(
        F.expr("sum(units) AS units")
    )
    majority_manufacturer = F.expr(
        "IF(2 * max(units) > sum(units), max_by(maker, units), NULL) AS usual_maker"
    )
    typo_candidates = (
        find_similar_pairs(
            unit_counts.selectExpr(
                "struct(units, series) AS id", "maker AS block", "series AS text"
            )
        )
        .where(
            f"edits = 1 AND length(other_id.series) > 2 AND other_id.units >= {SCALE_ERROR_RATIO} * id.units"
        )
        .selectExpr(
            "block AS maker",
            "id.series",
            "other_id.series AS meant",
            "other_id.units AS weight",
        )
    )
    corrections = get_first_per_key(
        typo_candidates, ["maker", "series"], ["weight DESC", "meant"]
    )

    model_sql = "concat_ws('-', head, coalesce(meant, series), size, tail)"
    method_sql = """CASE WHEN size IS NULL THEN 'unparsed' WHEN meant IS NOT NULL THEN 'series_corrected'
        WHEN inferred THEN 'maker_inferred' ELSE 'normalised' END"""
    return (
        salted_join(
            parsed_models,
            unit_counts.groupBy("series").agg(majority_manufacturer),
            ["series"],
            "left",
        )
        .withColumn("inferred", F.expr("maker IS NULL AND usual_maker IS NOT NULL"))
        .withColumn("maker", F.coalesce("maker", "usual_maker"))
        .join(corrections, ["maker", "series"], "left")
        .join(manufacturers, "maker", "left")
        .selectExpr(
            "manufacturer",
            "model_name",
            "maker AS canonical_manufacturer",
            "maker_name AS manufacturer_name",
            f"IF(size IS NULL, nullif(words, ''), {model_sql}) AS canonical_model",
            "rated_kw",
            "units",
            f"{method_sql} AS method",
        )
    )


def _parse_model_names(turbines: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Parse distinct model names into ``series``, ``size``, ``rated_kw`` and other tokens, with ``maker`` if known."""
    number_pattern = r"\d+(?:[.,]\d+)?"
    separator_pattern = r"[^\p{L}\d]*"
    name_pattern = (
        rf"r'(?s)\A(.*?)(\p{{L}}*){separator_pattern}0*({number_pattern})(.*)'"
    )
    rating_pattern = rf"r'(?s)\A{separator_pattern}({number_pattern})(?:\s*[KM]W)?(.*)'"
    # If the size is itself a capacity in megawatts, the next number is the rotor diameter, not a rating.
    rating_sql = f"IF(double(size) < {MAX_MEGAWATTS}, '', replace(regexp_extract(rest, {rating_pattern}, 1), ',', '.'))"

    def build_tokenize_sql(text: str) -> str:
        return rf"regexp_extract_all(replace({text}, ',', '.'), r'\p{{L}}+|{number_pattern}', 0)"

    remainder_sql = (
        f"IF(rating IS NULL, rest, regexp_extract(rest, {rating_pattern}, 2))"
    )
    return (
        turbines.where("model_name IS NOT NULL")
        .groupBy("manufacturer", "model_name")
        .agg(F.expr("count(*) AS units"))
        .join(manufacturers, F.expr("manufacturer = maker"), "left")
        .selectExpr(
            "*", "replace(upper(model_name), coalesce(upper(maker_name), '')) AS name"
        )
        .selectExpr(
            "*",
            f"nullif(replace(regexp_extract(name, {name_pattern}, 3), ',', '.'), '') AS size",
            f"regexp_extract(name, {name_pattern}, 4) AS rest",
        )
        .selectExpr("*", f"try_cast({rating_sql} AS double) AS rating")
        .selectExpr(
            "manufacturer",
            "model_name",
            "units",
            "maker",
            r"trim(regexp_replace(name, r'[^\p{L}\d]+', ' ')) AS words",
            f"{build_tokenize_sql(f'regexp_extract(name, {name_pattern}, 1)')} AS head",
            f"nullif(regexp_extract(name, {name_pattern}, 2), '') AS series",
            "size",
            f"{build_tokenize_sql(remainder_sql)} AS tail",
            f"IF(rating < {MAX_MEGAWATTS}, 1000, 1) * rating AS rated_kw",
        )
    )
