from pyspark.sql import functions as F

from gridbook.llm.draws import break_ties
from gridbook.workspace import scratch_folder
from tests.llm.odd_rows import (
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def test_break_ties_changes_only_tied_rows_and_is_independent_of_partitioning(spark):
    results = []
    for num_partitions in (1, 5):
        df = spark.range(0, 300, 1, num_partitions).selectExpr(
            "IF(id % 3 = 0, NULL, id) AS copy"
        )
        with scratch_folder(spark) as scratch:
            resolved_df, draws_df = break_ties(
                add_conflicting_columns(df.withColumn("lot", F.xxhash64("copy"))),
                "lot",
                scratch,
            )
            rows = check_and_drop_conflicting_columns(
                resolved_df.withColumn("unchanged", F.col("lot") == F.xxhash64("copy"))
            )
            assert sorted(row.lot for row in rows) == sorted(
                {row.lot for row in draws_df.collect()}
            )
        assert len(rows) == 300 and all(
            row.unchanged == (row.copy is not None) for row in rows
        )
        results.append({row.lot: row.copy for row in rows})
    assert results[0] == results[1]
