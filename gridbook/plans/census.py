"""Plans that build the municipality table from raw census CSV lines."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gridbook.database import Database
from gridbook.errors import IntegrityError
from gridbook.jobs.census import (
    find_census_violations,
    load_census,
    read_census,
    filter_valid_census,
    write_census,
)
from gridbook.sources.census import parse_census_lines
from gridbook.sources.tables import read_table
from gridbook.workspace import output_folder

log = logging.getLogger(__name__)

CENSUS_ROWS_SQL = """(
    WITH cells AS (
        SELECT line_no, [nullif(CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END, '')
            FOR c IN regexp_extract_all(';' || line_text, ';("(?:[^"]|"")*"|[^;]*)', 1)] AS cell
        FROM census_lines),
    header AS (SELECT min(line_no) AS header_no, arg_min(cell, line_no) AS names FROM cells),
    named AS (
        SELECT line_no, cell[list_position(names, '1_variable_attribute_code')] AS code,
            cell[list_position(names, '1_variable_attribute_label')] AS municipality,
            cell[list_position(names, 'value')] AS amount
        FROM cells JOIN header ON line_no > header_no)
    SELECT line_no, left(code, 5) || right(code, 3) AS ags, municipality,
        CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+') THEN try_cast(amount AS BIGINT) END AS population
    FROM named)"""
VALID_CENSUS_SQL = f"""(
    SELECT ags, municipality, population FROM {CENSUS_ROWS_SQL}
    QUALIFY count(ags) OVER (PARTITION BY ags) = 1 AND municipality IS NOT NULL
        AND population BETWEEN 0 AND 4294967295)"""


def census_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the census as compressed Parquet, using the registry's municipality key, and read it back."""
    path = output_folder(spark, "census")
    write_census(
        parse_census_lines(read_table(spark, data_dir, "census_lines")).drop("line_no"),
        path,
    )
    return read_census(spark, path)


CENSUS_BUILD_SQL = f"SELECT ags, municipality, population FROM {CENSUS_ROWS_SQL}"


def census_checked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the census, retrying with only valid rows if validation fails. Return one row per line and violated rule."""
    path = output_folder(spark, "census")
    database = Database.fresh(spark)
    write_census(parse_census_lines(read_table(spark, data_dir, "census_lines")), path)
    try:
        load_census(database, path)
    except IntegrityError:
        log.warning("the census file %s was refused; loading only its valid rows", path)
        load_census(database, path, skip_invalid=True)
    return find_census_violations(read_census(spark, path)).select(
        "line_no", "rule", "ags"
    )


CENSUS_CHECKED_LOAD_SQL = f"""
SELECT line_no, rule, ags FROM (
    SELECT line_no, ags, unnest([
        CASE WHEN ags IS NULL THEN 'null_key' END, CASE WHEN lines > 1 THEN 'repeated_key' END,
        CASE WHEN municipality IS NULL THEN 'null_municipality' END,
        CASE WHEN population IS NULL THEN 'null_population' END,
        CASE WHEN population < 0 OR population > 4294967295 THEN 'out_of_range' END]) AS rule
    FROM (SELECT *, count(ags) OVER (PARTITION BY ags) AS lines FROM {CENSUS_ROWS_SQL}))
WHERE rule IS NOT NULL
"""


def census_preview(spark: SparkSession, data_dir: str, num_rows: int = 20) -> DataFrame:
    """Return the first ``num_rows`` valid municipalities, ordered by municipality key."""
    preview_df = (
        filter_valid_census(
            parse_census_lines(read_table(spark, data_dir, "census_lines"))
        )
        .orderBy("ags")
        .limit(num_rows)
    )
    numbered_df = preview_df.selectExpr(
        "posexplode(array_sort(collect_list(struct(ags, municipality, population)))) AS (place, entry)"
    )
    return numbered_df.selectExpr("place + 1 AS row_no", "entry.*")


CENSUS_PREVIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY ags)::INT AS row_no, * FROM {VALID_CENSUS_SQL} ORDER BY ags LIMIT 20
"""
