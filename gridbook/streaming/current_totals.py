"""Incremental aggregates over the latest version of each key, where versions can arrive out of order.

Spark cannot aggregate the output of a streaming aggregation, because it cannot retract a row that a
newer one supersedes. Instead, each accepted version is written to an append-only changelog with the
version it replaces, and the totals are updated by the delta. A batch writes only its changes. A maximum
cannot be retracted with a delta, so it is recomputed from the changelog for the affected groups.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridbook.database import Database
from gridbook.operators.dedup import get_first_per_key, prefilter_by_keys
from gridbook.streaming.runner import Run
from gridbook.streaming.sinks import RETAINED_VERSIONS, batch_name, ensure_sink_table
from gridbook.workspace import scratch_folder, stage

# Above this size, it is worth checking whether a batch is small enough to prefilter the changelog before the shuffle.
LARGE_JOURNAL_BYTES = 1 << 28


@dataclass(frozen=True)
class IncrementalAggregate:
    """Maintains table ``name`` with a ``units`` count and the SQL ``sums`` and ``maxima`` per SQL ``groups``.

    The current row for each ``key`` is the one with the highest ``version`` columns, with nulls lowest. It
    is included if it satisfies the SQL predicate ``counted``. Every ``compact_every`` batches, the changelog
    is compacted to the current versions, so that it grows with the number of keys rather than over time.
    """

    name: str
    key: str
    version: Sequence[str]
    groups: Mapping[str, str]
    sums: Mapping[str, str] = field(default_factory=dict)
    maxima: Mapping[str, str] = field(default_factory=dict)
    counted: str = "true"
    compact_every: int = 100

    def start(self, rows: DataFrame, database: Database, runner: Run) -> StreamingQuery:
        versions_df = self._versions(rows)
        changelog_df = versions_df.selectExpr("*", "current AS displaced")
        ensure_sink_table(database.logs, self.name, changelog_df, runner)
        ensure_sink_table(
            database,
            self.name,
            self._totals(self._movements(changelog_df)).drop("doubtful"),
            runner,
        )
        return runner.start(
            database.spark,
            versions_df.writeStream.foreachBatch(partial(self._apply, database)),
        )

    def _versions(self, rows: DataFrame) -> DataFrame:
        exprs = {**self.groups, **self.sums, **self.maxima, "counted": self.counted}
        fields = [
            f"struct({', '.join(self.version)}) AS version",
            *(f"{sql} AS {name}" for name, sql in exprs.items()),
        ]
        return rows.where(f"{self.key} IS NOT NULL").selectExpr(
            self.key, f"struct({', '.join(fields)}) AS current"
        )

    def _movements(self, changelog_df: DataFrame) -> DataFrame:
        """Convert changelog entries to signed deltas that add the current version and retract the previous one."""
        return (
            changelog_df.selectExpr(
                "stack(2, current, 1L, displaced, -1L) AS (facts, units)"
            )
            .where("facts.counted")
            .selectExpr(
                *(f"facts.{name}" for name in self.groups),
                "units",
                *(f"units * facts.{name} AS {name}" for name in self.sums),
                *(f"facts.{name}" for name in self.maxima),
            )
        )

    def _totals(self, deltas_df: DataFrame) -> DataFrame:
        """Aggregate deltas per group, flagging a group as ``doubtful`` if any of its maxima was retracted."""
        retracted = [
            f"max(IF(units < 0, {name}, NULL)) >= max(IF(units > 0, {name}, NULL))"
            for name in self.maxima
        ]
        return (
            deltas_df.groupBy(*self.groups)
            .agg(
                F.expr(f"({' OR '.join(retracted) or 'false'}) IS TRUE AS doubtful"),
                *(F.sum(name).alias(name) for name in ["units", *self.sums]),
                *(
                    F.expr(f"max(IF(units > 0, {name}, NULL)) AS {name}")
                    for name in self.maxima
                ),
            )
            .where("units > 0")
        )

    def _recounted(self, groups: DataFrame, changelog_df: DataFrame) -> DataFrame:
        """Recompute the totals of ``groups`` from only the changelog entries that enter or leave those groups."""

        def group_key_expr(prefix: str) -> str:
            return f"struct({', '.join(prefix + name for name in self.groups)})"

        latest_df = (
            changelog_df.selectExpr(
                "*",
                f"explode(array({group_key_expr('current.')}, {group_key_expr('displaced.')})) AS touched",
            )
            .join(
                groups.selectExpr(f"{group_key_expr('')} AS touched"),
                "touched",
                "left_semi",
            )
            .groupBy(self.key, "touched")
            .agg(F.expr("max(current) AS current"))
            .where(f"{group_key_expr('current.')} <=> touched")
        )
        return self._totals(
            self._movements(
                latest_df.selectExpr("current", "current AS displaced")
            ).where("units > 0")
        )

    def _apply(self, database: Database, versions_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the changelog and the totals.

        Each write is named and skipped if it already exists, so the batch can be replayed after a failure at any point.
        """
        logs = database.logs
        name = self.name
        batch = batch_name(batch_id)
        if batch_id and batch_id % self.compact_every == 0:
            logs.replace(
                name,
                get_first_per_key(logs.read(name), [self.key], ["current DESC"]),
                f"before-{batch}",
            )
            logs.prune(RETAINED_VERSIONS)

        existing_df = logs.read(name).selectExpr(self.key, "current AS stored")
        if logs.size(name) > LARGE_JOURNAL_BYTES:
            existing_df = prefilter_by_keys(existing_df, versions_df, [self.key])
        changes_df = (
            versions_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(self.key)
            .agg(F.expr("max(current) AS current"), F.expr("max(stored) AS displaced"))
            .where("displaced IS NULL OR current > displaced")
        )
        logs.append(name, changes_df, batch)

        totals_df = self._totals(
            database.read(name).unionByName(
                self._movements(logs.read(name, batch=batch))
            )
        )
        with scratch_folder(database.spark) as scratch_dir:
            if self.maxima:
                totals_df = stage(totals_df, scratch_dir)
                if not (stale_df := totals_df.where("doubtful")).isEmpty():
                    totals_df = totals_df.where("NOT doubtful").unionByName(
                        self._recounted(stale_df, logs.read(name))
                    )
            database.replace(name, totals_df, batch)
        database.prune(RETAINED_VERSIONS)
