"""The command-line runner lists and runs jobs."""

from rowlabel.__main__ import jobs, main


def test_registry_lists_plan_jobs():
    registry = jobs()
    assert {"entity_rollup", "high_value_customers_job", "join_range", "casa_model_comparison"} <= set(registry)


def test_run_writes_output(spark, sf001, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "entity_rollup" in capsys.readouterr().out
    out = str(tmp_path / "bands")
    assert main(["run", "classify_bands", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/customer_master.parquet").count()
