from powercohort.__main__ import available_jobs, main


def test_cli_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "sample_size_report" in listed and "funnel_cohort" in listed
    assert set(listed) == set(available_jobs())


def test_cli_writes_a_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "cohort")
    assert main(["attribute_cohort", str(data_root / "sf0.01"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
