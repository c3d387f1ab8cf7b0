"""Bootstrap a database from only the documentation, a table list and the exports."""

from pyspark.sql import DataFrame

from gridbook.database import Database
from gridbook.jobs.derive_specs import derive_specs, get_latest_specs
from gridbook.jobs.load_files import load_files
from gridbook.sources.records import ParseOptions
from gridbook.specs import SpecList, TableList


def load_with_derived_specs(
    documents: DataFrame, tables: TableList, files: DataFrame, database: Database
) -> SpecList:
    """Load ``files`` using the specs of the latest release that matches ``tables``, and return those specs.

    The specs are saved to the database's log tables for later loads. If no release matches, the result is empty
    and nothing is loaded. A release may have changed a date to a timestamp, so date-only values parse as midnight.
    """
    derive_specs(documents, tables, database.logs)
    specs = get_latest_specs(database.logs)
    if specs:
        load_files(files, specs, database, options=ParseOptions(bare_days=True))
    return specs
