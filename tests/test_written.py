"""Jobs that deliver a table leave it in the shared folder."""

import os

import pytest

from clickworth.plans import features, profiles, quality, submission


@pytest.mark.parametrize("job", [
    profiles.session_features_v1_job, profiles.session_features_v2_job, profiles.test_session_features_job,
    features.prepared_feature_tables_job, quality.event_log_load_job, quality.event_log_quality_report_job,
    submission.submission_export_job])
def test_result_is_read_from_the_written_table(spark, data_root, job):
    files = job(spark, os.path.join(data_root, "odd")).inputFiles()
    assert files and all(spark.conf.get("spark.checkpoint.dir") in f for f in files)
