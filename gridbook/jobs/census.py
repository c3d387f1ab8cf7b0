"""Load the census table (population per municipality) and validate constraints that Parquet does not enforce."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbook.database import Database, TableDefinition
from gridbook.errors import GridbookError, raise_on_violations
from gridbook.functions.values import violated_rules
from gridbook.workspace import run_concurrently

CENSUS_TABLE = TableDefinition(
    "census", {"ags": "string", "municipality": "string", "population": "bigint"}, "ags"
)
REJECTED_ROWS_TABLE = "census_left_out"
VALIDATION_RULES = {
    "null_key": "ags IS NULL",
    "repeated_key": "key_rows > 1",
    "null_municipality": "municipality IS NULL",
    "null_population": "population IS NULL",
    "out_of_range": f"population NOT BETWEEN 0 AND {2**32 - 1}",
}


def write_census(df: DataFrame, path: object) -> None:
    """Write census rows to a new zstd-compressed Parquet directory without validating them."""
    df.write.parquet(str(path), compression="zstd")


def read_census(spark: SparkSession, path: object) -> DataFrame:
    """Read a census file. The first three columns are mapped by position; any others keep their names."""
    df = spark.read.parquet(str(path))
    required_columns = list(CENSUS_TABLE.columns)
    if len(df.columns) < len(required_columns):
        raise GridbookError(f"{path} needs columns for {', '.join(required_columns)}")
    return df.toDF(*required_columns, *df.columns[len(required_columns) :])


def find_census_violations(df: DataFrame) -> DataFrame:
    """Return one row per census row and violated ``rule``."""
    return _with_violations(df).select(*df.columns, F.explode("broken").alias("rule"))


def filter_valid_census(df: DataFrame) -> DataFrame:
    """Return the rows that pass validation. All rows with a duplicate key are dropped, as none can be trusted."""
    return _with_violations(df).where("size(broken) = 0").select(*CENSUS_TABLE.columns)


def load_census(database: Database, path: object, skip_invalid: bool = False) -> None:
    """Overwrite the census table from a census file. If any row is invalid, raise an error and load nothing.

    With ``skip_invalid``, only valid rows are loaded. Invalid rows are written to the log table
    ``census_left_out``, with their violated rules in the ``broken`` column.
    """
    database.create(CENSUS_TABLE)
    df = read_census(database.spark, path)
    if skip_invalid:
        invalid_rows = (
            _with_violations(df)
            .where("size(broken) > 0")
            .select(*CENSUS_TABLE.columns, "broken")
        )
        run_concurrently(
            database.spark,
            lambda: database.logs.save(REJECTED_ROWS_TABLE, invalid_rows),
            lambda: database.replace(CENSUS_TABLE.name, filter_valid_census(df)),
        )
    else:
        raise_on_violations(
            find_census_violations(df), f"the census file {path} breaks constraints"
        )
        database.replace(CENSUS_TABLE.name, df)


def _with_violations(df: DataFrame) -> DataFrame:
    duplicate_keys = (
        df.groupBy("ags").agg(F.expr("count(*) AS key_rows")).where("key_rows > 1")
    )
    return df.join(duplicate_keys, "ags", "left").withColumn(
        "broken", violated_rules(VALIDATION_RULES)
    )
