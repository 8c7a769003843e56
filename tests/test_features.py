"""Profiles and feature tables against their DuckDB statements."""

from clickworth.plans import profiles as P
from tests.compare import assert_same


def test_session_profile(spark, data_dir):
    assert_same(P.session_profile_job(spark, data_dir), P.SESSION_PROFILE_SQL, data_dir)


def test_user_profile(spark, data_dir):
    assert_same(P.user_profile_job(spark, data_dir), P.USER_PROFILE_SQL, data_dir)


def test_session_features_v1(spark, data_dir):
    assert_same(P.session_features_v1_job(spark, data_dir), P.SESSION_FEATURES_V1_SQL, data_dir)


def test_session_features_v2(spark, data_dir):
    assert_same(P.session_features_v2_job(spark, data_dir), P.SESSION_FEATURES_V2_SQL, data_dir)


def test_test_session_features(spark, data_dir):
    assert_same(P.test_session_features_job(spark, data_dir), P.TEST_SESSION_FEATURES_SQL, data_dir)
