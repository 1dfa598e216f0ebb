from voltscope.__main__ import main
from voltscope.plans.catalog import JOBS


def test_catalog_lists_every_job_once():
    assert len(JOBS) == 72 and "detect_anomalies" in JOBS


def test_cli_runs_a_job(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    assert main(["equipment_failures", f"{data_root}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["no_such_job", "x", "y"]) == 2
