import pytest

from promptledger import session


def test_zone_sensitive_jobs_refuse_other_time_zones(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        with pytest.raises(ValueError, match="UTC"):
            session.require_utc(spark)
    finally:
        session.use_utc(spark)
    session.require_utc(spark)


def test_scratch_paths_live_under_the_shared_checkpoint_folder(spark):
    root = session.shared_dir(spark)
    first, second = session.scratch_path(spark, "x"), session.scratch_path(spark, "x")
    assert first.startswith(root + "/x-") and second.startswith(root + "/x-") and first != second
