"""Load export archives in strict mode.

An archive is rejected entirely (``refused``) if its ZIP directory is unreadable, it has a member that is not
the XML of a declared table, or a table has no member. Otherwise its members load in spec order, then directory
order. The first member with any error aborts the archive (``stopped``): it and all later members add no rows.

These semantics are sequential, but the point at which an archive stops depends only on that archive.
Members are therefore parsed in parallel, and load order only decides which record is kept for a duplicate key.

A large load is committed in steps: consecutive members in load order, split by size, even within one archive.
Each step ends by recording its members in a journal, and a restart resumes with the members not yet recorded.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.database import Database, TableDefinition
from gridbook.errors import IntegrityError, format_findings
from gridbook.functions.conversion import DECLARED_TYPES, StoredTypes
from gridbook.functions.routing import table_name
from gridbook.functions.sql import collection_literal
from gridbook.jobs.census import load_census
from gridbook.jobs.store import StagedRecords, create_tables
from gridbook.operators.ordering import with_sequence_columns
from gridbook.operators.rows import union_all
from gridbook.paths import SharedPath
from gridbook.sources.archives import find_archives, list_members, scan_members
from gridbook.sources.records import ParseOptions
from gridbook.specs import SpecList
from gridbook.workspace import scratch_folder, run_concurrently, stage

log = logging.getLogger(__name__)

DELIVERIES_TABLE = TableDefinition(
    "archive_deliveries",
    {"archive_id": "bigint", "path": "string", "modified_at": "timestamp"},
    "archive_id",
)
# A row in this table marks an archive as processed.
OUTCOMES_TABLE = TableDefinition(
    "archive_outcomes",
    {
        "archive_id": "bigint",
        "path": "string",
        "outcome": "string",
        "reason": "string",
        "member_name": "string",
        "record_no": "bigint",
        "detail": "string",
        "members_loaded": "bigint",
        "records_read": "bigint",
        "rows_added": "bigint",
    },
    "archive_id",
)
# A row in this table marks a member as processed, with state 'stored', 'faulty' or 'not_reached'.
JOURNAL_TABLE = TableDefinition(
    "member_journal",
    {
        "archive_id": "bigint",
        "member_no": "int",
        "load_no": "int",
        "table_name": "string",
        "state": "string",
        "rows_added": "bigint",
        "rows_ignored": "bigint",
        "bytes_done": "bigint",
        "run_no": "int",
        "member_name": "string",
        "reason": "string",
        "record_no": "bigint",
        "detail": "string",
    },
)
MEMBER_KEY = ["archive_id", "member_no"]

# Every step scans the existing keys, so the defaults cap the number of steps and set a minimum step size.
MAX_STEPS = 32
MIN_STEP_BYTES = 4 << 30

Archives = str | Iterable[str] | DataFrame


@dataclass(frozen=True)
class LoadOptions:
    """Archive load options: parsing, storage types, whether all tables are required, and XML bytes per commit."""

    parsing: ParseOptions = ParseOptions()
    types: StoredTypes = field(default_factory=lambda: DECLARED_TYPES)
    require_all_tables: bool = True
    step_bytes: int | None = None


def load_archives(
    archives: Archives,
    specs: SpecList,
    database: Database,
    census_path: str | None = None,
    *,
    options: LoadOptions = LoadOptions(),
    analyze: bool = True,
    raise_on_failure: bool = False,
    strict_census: bool = False,
) -> DataFrame:
    """Load archives, then the valid rows of the census file if one is given, and compute statistics.

    ``archives`` is either paths of ZIP files or directories, loaded oldest first, or a DataFrame of
    ``archive_id`` and ``path``, loaded in ID order. Processed archives are skipped, so repeating
    the call resumes an interrupted load.

    Returns the outcome of every archive the database has processed. Input archives that did not load
    completely are logged once all have been attempted; ``raise_on_failure`` raises an error at that point instead.
    Invalid census rows are also logged. With ``strict_census`` they raise an error and no census row is stored.
    """

    def finalize_tables() -> None:
        if census_path:
            load_census(database, census_path, skip_invalid=not strict_census)
        if analyze:
            database.analyze()

    with database.writing(), scratch_folder(database.spark) as scratch_dir:
        archives = _assign_archive_ids(archives, database)
        members = _prepare_load(archives, specs, database, options, scratch_dir)
        if members is None:
            finalize_tables()
        else:
            _load_members(members, specs, database, options, scratch_dir)
            run_concurrently(
                database.spark,
                lambda: _record_outcomes(members, specs, database, options),
                finalize_tables,
            )

    outcomes = database.logs.read(OUTCOMES_TABLE.name)
    failed_archives = outcomes.where("outcome != 'loaded'").join(
        archives, "archive_id", "left_semi"
    )
    failures = failed_archives.select(
        "path", "reason", "member_name", "record_no", "detail"
    )
    if message := format_findings(failures, "archives did not load completely"):
        if raise_on_failure:
            raise IntegrityError(message, failures)
        log.warning(message)
    return outcomes


def load_up_to_member(
    archives: Archives,
    specs: SpecList,
    database: Database,
    last_member: tuple[int, int],
    options: LoadOptions = LoadOptions(),
) -> None:
    """Load through ``last_member``, an ``(archive_id, load_no)`` pair. Call ``load_archives`` to finish the load."""
    with database.writing(), scratch_folder(database.spark) as scratch_dir:
        members = _prepare_load(
            _assign_archive_ids(archives, database),
            specs,
            database,
            options,
            scratch_dir,
        )
        if members is not None:
            _load_members(members, specs, database, options, scratch_dir, last_member)


def build_load_queue(
    members: DataFrame, specs: SpecList, options: LoadOptions = LoadOptions()
) -> DataFrame:
    """Return the members of non-rejected archives, with their ``load_no`` and cumulative size in ``bytes_through``."""
    load_window = "OVER (PARTITION BY archive_id ORDER BY table_no, member_no)"
    return (
        members.where("member_no > 0")
        .join(
            _find_rejected_archives(members, specs, options), "archive_id", "left_anti"
        )
        .selectExpr(
            "*",
            f"row_number() {load_window} AS load_no",
            f"try_sum(member_bytes) {load_window} AS bytes_through",
        )
    )


def register_deliveries(
    files: DataFrame,
    database: Database,
    order_by: Sequence[str] = ("modified_at", "path"),
) -> DataFrame:
    """Assign each archive file a stable ``archive_id``. New files continue the sequence, sorted by ``order_by``.

    A file is identified by ``path`` and ``modified_at``, so a new download to an existing path is a new delivery.
    """
    logs = database.logs
    file_key = ["path", "modified_at"]
    logs.create_all([DELIVERIES_TABLE, OUTCOMES_TABLE])
    registered_files = logs.read(DELIVERIES_TABLE.name)
    max_id = (
        union_all([registered_files, logs.read(OUTCOMES_TABLE.name)])
        .selectExpr("coalesce(max(archive_id), 0)")
        .first()[0]
    )
    new_files = with_sequence_columns(
        files.join(registered_files, file_key, "left_anti"), [], order_by, "arrival_no"
    )
    logs.append(
        DELIVERIES_TABLE.name,
        new_files.selectExpr(f"{max_id} + arrival_no AS archive_id", *file_key),
    )
    return logs.read(DELIVERIES_TABLE.name).join(files, file_key, "left_semi")


def _assign_archive_ids(archives: Archives, database: Database) -> DataFrame:
    if isinstance(archives, DataFrame):
        return archives.select("archive_id", "path")
    return register_deliveries(find_archives(database.spark, archives), database)


def _prepare_load(
    archives: DataFrame,
    specs: SpecList,
    database: Database,
    options: LoadOptions,
    scratch_dir: SharedPath,
) -> DataFrame | None:
    """Create any missing tables and return the members of pending archives, or None if all are processed."""
    logs = database.logs

    def list_pending_archive_members() -> DataFrame | None:
        logs.create_all([OUTCOMES_TABLE, JOURNAL_TABLE])
        pending_archives = archives
        if logs.batches(OUTCOMES_TABLE.name):
            pending_archives = archives.join(
                logs.read(OUTCOMES_TABLE.name), "archive_id", "left_anti"
            )
            if pending_archives.isEmpty():
                return None
        return stage(list_members(pending_archives, specs), scratch_dir)

    _, members = run_concurrently(
        database.spark,
        lambda: create_tables(database, specs, options.types),
        list_pending_archive_members,
    )
    return members


def _load_members(
    members: DataFrame,
    specs: SpecList,
    database: Database,
    options: LoadOptions,
    scratch_dir: SharedPath,
    last_member: tuple[int, int] | None = None,
) -> None:
    """Load the eligible ``members`` not yet in the journal, in steps, stopping after ``last_member`` if given."""
    logs = database.logs
    last_run_no = (
        logs.batches(JOURNAL_TABLE.name)
        and logs.read(JOURNAL_TABLE.name).selectExpr("max(run_no)").first()[0]
    )
    run_no = F.when(F.col("state") == "stored", (last_run_no or 0) + 1)

    full_queue = build_load_queue(members, specs, options)
    queue = _filter_pending_members(full_queue, database)
    if last_member:
        queue = queue.where(
            "archive_id < {0} OR archive_id = {0} AND load_no <= {1}".format(
                *last_member
            )
        )
    queue = stage(queue, scratch_dir)
    for step_no, step_members in enumerate(
        _split_into_steps(queue, options.step_bytes, scratch_dir), 1
    ):
        step_members = (
            step_members
            if step_no == 1
            else _filter_pending_members(step_members, database)
        )
        with scratch_folder(database.spark) as step_scratch_dir:
            entries = _load_step(
                step_members,
                full_queue if last_member else queue,
                specs,
                database,
                options,
                step_scratch_dir,
            )
            logs.append(JOURNAL_TABLE.name, entries.withColumn("run_no", run_no))
        log.info("committed step %d of the load into %s", step_no, database.location)


def _record_outcomes(
    members: DataFrame, specs: SpecList, database: Database, options: LoadOptions
) -> None:
    paths = members.where("member_no = 0").select("archive_id", "path")
    logs = database.logs
    logs.append(
        OUTCOMES_TABLE.name,
        _build_outcomes(
            paths,
            _find_rejected_archives(members, specs, options),
            logs.read(JOURNAL_TABLE.name),
        ),
    )


def _filter_pending_members(members: DataFrame, database: Database) -> DataFrame:
    logs = database.logs
    return (
        members.join(logs.read(JOURNAL_TABLE.name), MEMBER_KEY, "left_anti")
        if logs.batches(JOURNAL_TABLE.name)
        else members
    )


def _split_into_steps(
    queue: DataFrame, step_bytes: int | None, scratch_dir: SharedPath
) -> list[DataFrame]:
    """Split the queue into steps of about ``step_bytes`` of XML each, preserving load order."""
    total_bytes = queue.selectExpr("sum(CAST(member_bytes AS double))").first()[0]
    if total_bytes is None:
        return []
    step_bytes = step_bytes or max(total_bytes / MAX_STEPS, MIN_STEP_BYTES)
    if total_bytes <= step_bytes:
        return [queue]
    with_shares = queue.selectExpr("*", f"member_bytes / {step_bytes} AS share")
    with_offsets = with_sequence_columns(
        with_shares, [], ["archive_id", "load_no"], "place", {"before": "share"}
    )
    with_steps = stage(
        with_offsets.selectExpr(*queue.columns, "floor(before) AS step"), scratch_dir
    )
    return [
        with_steps.where(F.col("step") == step)
        for (step,) in sorted(with_steps.select("step").distinct().collect())
    ]


def _load_step(
    step_members: DataFrame,
    queue: DataFrame,
    specs: SpecList,
    database: Database,
    options: LoadOptions,
    scratch_dir: SharedPath,
) -> DataFrame:
    """Load ``step_members`` and return journal entries for them and for all members skipped because of an error."""
    staged = StagedRecords(
        scan_members(step_members, specs, options=options.parsing), scratch_dir
    )
    # Staging gives the errors a known size, so Spark broadcasts them if small and splits skewed archives otherwise.
    first_errors = stage(_find_first_errors(staged.notes), scratch_dir)

    def filter_before_first_error(df: DataFrame) -> DataFrame:
        joined = df.join(
            first_errors.select("archive_id", "stop"), "archive_id", "left"
        )
        return joined.where("stop IS NULL OR (table_no, member_no) < stop")

    staged.insert_or_ignore(
        database, once=True, types=options.types, admit=filter_before_first_error
    )

    # Count added rows from the target tables so that rows written by an interrupted attempt are included.
    metric_sources = [
        queue.selectExpr(
            *MEMBER_KEY,
            "struct(table_no, load_no, member_name, member_bytes, bytes_through) AS listed",
        ),
        staged.notes.where("record_no = 0").select(*MEMBER_KEY, "records"),
        database.origins(specs.names)
        .groupBy(*MEMBER_KEY)
        .agg(F.expr("count(*) AS added")),
    ]
    state_expr = """CASE WHEN stop IS NULL OR (table_no, member_no) < stop THEN 'stored'
        WHEN member_no = stop.member_no THEN 'faulty' ELSE 'not_reached' END"""
    error_offset_expr = "max(IF(state = 'faulty', bytes_through - member_bytes, NULL)) OVER (PARTITION BY archive_id)"
    return (
        union_all(metric_sources)
        .groupBy(*MEMBER_KEY)
        .agg(
            *(F.max(column).alias(column) for column in ("listed", "records", "added"))
        )
        .where("listed IS NOT NULL")
        .selectExpr("*", "listed.*", "coalesce(added, 0) AS rows_added")
        .join(first_errors, "archive_id", "left")
        .select("*", F.expr(f"{state_expr} AS state"), table_name(specs))
        .where("state != 'stored' OR records IS NOT NULL")
        .selectExpr(
            "*",
            "IF(state = 'stored', records - rows_added, 0) AS rows_ignored",
            f"least(bytes_through, {error_offset_expr}) AS bytes_done",
        )
    )


def _find_rejected_archives(
    members: DataFrame, specs: SpecList, options: LoadOptions
) -> DataFrame:
    """Return the archives that are rejected based on their ZIP directory alone."""
    required_tables = specs.names if options.require_all_tables else []
    first_invalid_member_expr = "min(struct(member_no, name_fault, member_name)) FILTER (WHERE member_no > 0 AND name_fault IS NOT NULL)"
    return (
        members.select("*", table_name(specs))
        .groupBy("archive_id")
        .agg(
            F.expr("max(unreadable) AS unreadable"),
            F.expr(f"{first_invalid_member_expr} AS misfit"),
            F.expr(
                f"array_except({collection_literal(required_tables, 'array<string>')}, collect_set(table_name)) AS missing"
            ),
        )
        .where("unreadable IS NOT NULL OR misfit IS NOT NULL OR size(missing) > 0")
        .selectExpr(
            "archive_id",
            "'refused' AS outcome",
            "IF(unreadable IS NOT NULL, 'unreadable', coalesce(misfit.name_fault, 'missing_table')) AS reason",
            "misfit.member_name",
            "coalesce(unreadable, IF(misfit IS NULL, 'no member for ' || array_join(missing, ', '), NULL)) AS detail",
        )
    )


def _find_first_errors(df: DataFrame) -> DataFrame:
    """Return the first error of each archive in load order. ``stop`` is the failing member's position in that order."""
    return (
        df.where("fault IS NOT NULL")
        .groupBy("archive_id")
        .agg(
            F.expr(
                "min(struct(table_no, member_no, record_no, fault, detail)) AS first_fault"
            )
        )
        .select("archive_id", "first_fault.*")
        .selectExpr(
            "archive_id",
            "struct(table_no, member_no) AS stop",
            "fault AS reason",
            "nullif(record_no, 0) AS record_no",
            "detail",
        )
    )


def _build_outcomes(
    paths: DataFrame, rejected_archives: DataFrame, journal: DataFrame
) -> DataFrame:
    stored_members = journal.where("state = 'stored'").selectExpr(
        "archive_id", "rows_added", "rows_added + rows_ignored AS records"
    )
    stopped_archives = journal.where("state = 'faulty'").selectExpr(
        "archive_id",
        "'stopped' AS outcome",
        "reason",
        "member_name",
        "record_no",
        "detail",
    )
    return (
        union_all([paths, rejected_archives, stopped_archives, stored_members])
        .groupBy("archive_id")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("path", "reason", "member_name", "record_no", "detail")
            ),
            F.expr("coalesce(max(outcome), 'loaded') AS outcome"),
            F.expr("count(records) AS members_loaded"),
            F.expr("coalesce(sum(records), 0) AS records_read"),
            F.expr("coalesce(sum(rows_added), 0) AS rows_added"),
        )
        .where("path IS NOT NULL")
    )
