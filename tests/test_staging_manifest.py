import os

import pytest

from sheetflow.plans import staging_manifest as sm
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job, sql",
    [
        (sm.latest_workbook_per_path, sm.LATEST_WORKBOOK_PER_PATH_SQL),
        (sm.stage_skip_existing, sm.STAGE_SKIP_EXISTING_SQL),
        (sm.stage_changed_only, sm.STAGE_CHANGED_ONLY_SQL),
        (sm.stale_staged_files, sm.STALE_STAGED_FILES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    assert_same(job(spark, folder), folder, sql)


def test_listing_never_reads_content(spark, medium):
    plan = sm.stage_changed_only(spark, medium)._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan
