"""Jobs leave their result in the table they are given, and running them again changes nothing."""

import pytest

from nightwatch.plans import detection, jobs, textlogs


@pytest.mark.parametrize("job", [
    detection.quarantine_bad_records, textlogs.firewall_threat_detection, textlogs.web_login_attack_detection,
    jobs.unified_threat_detection])
def test_result_is_in_the_given_table(spark, data_dir, tmp_path, job):
    folder, target = f"{data_dir}/sf0.001", str(tmp_path / "table")
    for _ in range(2):
        returned = job(spark, folder, output=target)
        stored = spark.read.parquet(target).select(*returned.columns)
        assert returned.count() > 0
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, returned.collect()))
