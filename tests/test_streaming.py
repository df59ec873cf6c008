"""Streaming jobs match batch results for any micro-batch split and recover from crashes."""

from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_message,
    run_sql,
    settings_changed,
    table,
)
from wardcast.plans.features.layout import nest_claim_features
from wardcast.plans.features.matrix import build_matrix
from wardcast.plans.maintenance.feed import get_current_claims, union_late_claims
from wardcast.sources.workspace import shared_folder
from wardcast.streaming.feed import CorrectedTotalsStream, DailyIntakeStream


class StreamHarness:
    """Manage a stream's input and output directories, starting a new job instance on each run."""

    def __init__(self, spark, root):
        self.spark = spark
        self.inbox = root / "inbox"
        self.output = root / "output"
        self.file_numbers = count()

    def deliver(self, table_name, rows):
        (self.inbox / table_name).mkdir(parents=True, exist_ok=True)
        path = self.inbox / table_name / f"{next(self.file_numbers)}.parquet"
        pq.write_table(make_arrow_table(table_name, rows), path)

    def run(self, job_class, **options):
        job = job_class(self.spark, str(self.inbox), str(self.output), **options)
        job.catch_up()
        return job.result()

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash right after writing a batch."""
        commits_dir = self.output / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            *commits_dir.glob(f"{last_batch_id}*"),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ):
            path.unlink()


@pytest.fixture
def folders(spark, tmp_path):
    with settings_changed(spark, {"spark.sql.shuffle.partitions": 2}):
        yield StreamHarness(spark, tmp_path)


def test_late_messages_are_counted_by_event_date_in_any_time_zone(spark, folders):
    sent_at = datetime(2025, 3, 5, 23, 30)
    week = timedelta(hours=168)
    with settings_changed(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        folders.deliver(
            "claim_feed",
            [make_message(1, 1, sent_at=None, received_at=datetime(2026, 1, 1))],
        )
        folders.run(DailyIntakeStream)
        on_time = make_message(2, 2, 2, sent_at=sent_at, received_at=sent_at + week)
        late = make_message(
            3, 3, 2, voided=True, sent_at=sent_at, received_at=sent_at + week * 1.000001
        )
        folders.deliver("claim_feed", [on_time, late])
        assert_same_rows(
            folders.run(DailyIntakeStream),
            [
                (date(2026, 1, 1), "Office", 1, 0, 0, 0),
                (date(2025, 3, 5), "Office", 2, 1, 1, 1),
            ],
        )


def test_storage_stays_bounded_over_snapshot_cycles(spark, folders):
    for revision in range(1, 7):
        folders.deliver(
            "claim_feed", [make_message(revision, 10, revision, memberid=revision)]
        )
    scratch_dir = Path(shared_folder(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.glob("*/*"))
    options = {"max_files_per_batch": 1, "snapshot_every": 2, "retained_batches": 1}
    assert_same_rows(
        folders.run(CorrectedTotalsStream, **options), [(6, "Y1", 1, 0, 10.0, 0)]
    )
    for table_name in ("feed_claims", "totals"):
        retained = sorted(
            path.name.lstrip("0") for path in (folders.output / table_name).iterdir()
        )
        assert retained == ["4.snapshot", "5.changes"]
    assert set(scratch_dir.glob("*/*")) <= paths_before
