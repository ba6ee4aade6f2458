import pytest

from orderlens import cli


def test_job_list_covers_the_main_jobs():
    jobs = cli.available_jobs()
    for name in ("late_report_utc", "late_rate_by_state", "buyer_identity_clusters", "encrypt_contacts_cbc", "project_orders"):
        assert name in jobs
    assert "order_facts" not in jobs


def test_cli_writes_a_job_result(spark, mid_dir, tmp_path):
    out = str(tmp_path / "by_state")
    assert cli.main(["late_rate_by_state", mid_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        cli.main(["late_rate_by_state", mid_dir, "--output", out])
    assert cli.main(["late_rate_by_state", mid_dir, "--output", out, "--overwrite"]) == 0


def test_cli_rejects_unknown_jobs(mid_dir):
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", mid_dir])
