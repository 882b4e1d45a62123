"""Layer jobs rank only records with duplicate keys, regardless of the number of unique records."""

import pytest
from pyspark.sql import DataFrame

from dealerlake.plans import queries as plans
from dealerlake.plans.lake import CURATED, CURRENT
from dealerlake.storage.tables import PeriodTable
from tests.support import (
    assert_same_table,
    run_reference_sql,
    make_report_row,
    load,
    write_tables,
)


@pytest.fixture(scope="module")
def few_rivals_dir(tmp_path_factory) -> str:
    """Write a truncated load of five phone numbers and a full load that duplicates two of them.

    The phone numbers are synthetic. One of the duplicates matches only after normalisation.
    """
    phones = [str(900_000_000 + number) for number in range(1500)]
    report_rows = [
        *(make_report_row(1, phone) for phone in phones[:5]),
        *(make_report_row(2, phone) for phone in phones),
        make_report_row(2, phones[0], "20", hora="11:00"),
        make_report_row(2, f"+51 {phones[1]}", "30"),
    ]
    loads = [load(1, "2025-03", -1), load(2, "2025-03", 5)]
    return write_tables(
        tmp_path_factory.mktemp("rivals"), report_loads=loads, report_rows=report_rows
    )


def count_shuffled_hashes(df: DataFrame) -> int:
    """Execute ``df`` and count the records written by shuffles that include ``_record_hash``."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif (
            node.nodeName() == "Exchange"
            and "_record_hash" in node.schema().catalogString()
        ):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        nodes += map(children.apply, range(children.size()))
    return total


@pytest.fixture
def ranked(monkeypatch) -> list[tuple[str, int]]:
    """Record the table name and shuffled hash count of each current or Silver table write."""
    writes, original_replace = [], PeriodTable.replace

    def replace_spy(table, rows, periods=None):
        if table.name in (CURRENT, CURATED):
            writes.append((table.name, count_shuffled_hashes(rows)))
        original_replace(table, rows, periods)

    monkeypatch.setattr(PeriodTable, "replace", replace_spy)
    return writes


def test_silver_from_history_ranks_only_duplicate_requests(
    spark, few_rivals_dir, ranked
):
    curated_df = plans.silver_from_history(spark, few_rivals_dir)
    assert_same_table(
        curated_df.toArrow(),
        run_reference_sql("layers/curated_history", few_rivals_dir),
    )
    assert ranked == [(CURATED, 5)]
