"""Streaming jobs produce the same tables after a mid-batch failure or a batch replay."""

import os
import shutil
from pathlib import Path

import pytest
from dealerlake.plans.lake import CURATED, Lake
from dealerlake.storage.swaps import CommitLog
from dealerlake.storage.tables import PeriodTable
from dealerlake.streaming import jobs, landing, queries, runner
from tests.support import (
    assert_same_table,
    data_files,
    run_reference_sql,
    make_report_row,
    load,
    collect_sorted,
    write_tables,
)

COMMIT_CRASH_POINT = (CommitLog, "finish")
OVERWRITE_CRASH_POINT = (PeriodTable, "_overwrite")


def add_file_and_run_stream(
    spark, job, base_dir: Path, rows: list[dict], mtime: int | None = None
) -> None:
    """Add an input file to a single-table streaming job, then run the stream."""
    (table,) = job.tables
    input_dir = base_dir / "inbox" / f"{table}.parquet"
    input_dir.mkdir(parents=True, exist_ok=True)
    file = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
    shutil.copy(
        f"{write_tables(base_dir / 'sent', **{table: rows})}/{table}.parquet", file
    )
    if mtime is not None:
        os.utime(file, (mtime, mtime))
    stream = runner.read_file_stream(spark, str(input_dir.parent), table)
    runner.drain(spark, job.writer(stream), str(base_dir / "checkpoint"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.stream_bronze_history, "streaming/record_copies"),
        (queries.stream_claim_match, "streaming/claim_matches"),
        (queries.stream_daily_totals, "streaming/daily_claim_totals"),
    ],
)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, awkward_dir, monkeypatch, query, statement
):
    original_drain, commit_counts = runner.drain, []

    def drain_with_lost_commit(session, writer, checkpoint):
        for commit in Path(checkpoint).glob("commits/*0*"):
            commit.unlink()
        original_drain(session, writer, checkpoint)
        commit_counts.append(len(list(Path(checkpoint).glob("commits/[0-9]*"))))

    monkeypatch.setattr(runner, "drain", drain_with_lost_commit)
    assert_same_table(
        query(spark, awkward_dir).toArrow(), run_reference_sql(statement, awkward_dir)
    )
    assert commit_counts == [1, runner.REPLAY_BATCHES]


def test_unexpected_and_rejected_files_are_recorded_with_reason(
    spark, awkward_dir, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    runner.replay(spark, awkward_dir, jobs.office_files(awkward_dir, lake))

    verdicts = run_reference_sql("landing/file_verdicts", awkward_dir).select(
        ["file_id", "verdict"]
    )
    statuses = run_reference_sql("landing/file_catalog", awkward_dir).select(
        ["file_id", "file_status"]
    )
    reasons = {
        file_id: verdict
        for file_id, verdict in collect_sorted(verdicts)
        if verdict != "ok"
    }
    reasons |= {
        file_id: status
        for file_id, status in collect_sorted(statuses)
        if status == "stray"
    }
    rejected_df = landing.read_rejected_files(spark, lake.bronze).select(
        "file_id", "verdict"
    )
    assert collect_sorted(rejected_df) == sorted(reasons.items())


def test_file_with_old_mtime_is_ingested_after_restart(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", report_loads=[load(1, "2025-03", 1)])
    job = jobs.report_history(data_dir, Lake(spark, str(tmp_path)))
    for phone, mtime in (("1", None), ("2", 0), ("3", None)):
        add_file_and_run_stream(
            spark, job, tmp_path, [make_report_row(1, phone)], mtime
        )
    assert collect_sorted(job.result().select("telf_cliente")) == [
        ("1",),
        ("2",),
        ("3",),
    ]


def test_claim_upsert_rewrites_only_file_with_superseded_row(spark, tmp_path):
    def ingest_claim(phone: str, time: str) -> set[Path]:
        add_file_and_run_stream(
            spark,
            job,
            tmp_path,
            [load(0, "2025-03", 1) | make_report_row(0, phone, hora=time)],
        )
        return data_files(lake.table(CURATED).path)

    lake = Lake(spark, str(tmp_path))
    job = jobs.curated_claims(str(tmp_path), lake)
    files_after_first = ingest_claim("1", "10:00")
    files_after_second = ingest_claim("2", "10:00")
    assert files_after_first < files_after_second == ingest_claim("2", "09:00")
    assert ingest_claim("2", "11:00") & files_after_second == files_after_first
    stored_df = job.result().select("telefono_cliente", "hora")
    assert collect_sorted(stored_df) == [("1", "10:00"), ("2", "11:00")]
