"""Task retries do not change a job's output rows or reported counts."""

import pytest

from rollkeeper.dataset import Dataset
from rollkeeper.jobs.nightly import QUARANTINED_RECORDS, run_all_sponsors
from rollkeeper.sources.status_tables import CURRENT, HISTORY, create_working_copy
from tests.support import row_multiset, fail_first_attempt


@pytest.mark.usefixtures("small_keys_are_hot")
def test_nightly_job_output_is_unchanged_by_task_retries(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    baseline, retried = (
        run_all_sponsors(
            create_working_copy(spark, current=data.current),
            feed_df,
            data.runs,
            "night",
        )
        for feed_df in (data.feed, fail_first_attempt(data.feed))
    )
    assert retried.report == baseline.report
    assert row_multiset(retried.saved_rows(QUARANTINED_RECORDS)) == row_multiset(
        baseline.saved_rows(QUARANTINED_RECORDS)
    )
    for table in (CURRENT, HISTORY):
        assert row_multiset(retried.store.read(table)) == row_multiset(
            baseline.store.read(table)
        )
