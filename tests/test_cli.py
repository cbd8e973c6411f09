from roadflow import run


def test_cli_lists_and_runs_a_job(spark, data_root, scratch, capsys):
    assert run.main(["--list"]) == 0
    assert "fastest_links" in capsys.readouterr().out.split()
    out = scratch + "/fastest"
    assert run.main(["fastest_links", f"{data_root}/sf0.001", out,
                     "--param", "range_start=2026-05-04 06:00:00"]) == 0
    assert spark.read.parquet(out).columns == ["link", "avg_speed"]


def test_cli_takes_lists(spark, data_root, scratch):
    out = scratch + "/vehicle"
    assert run.main(["vehicle_log", f"{data_root}/sf0.001", out, "--param", "names=0,1"]) == 0
    assert {r["name"] for r in spark.read.parquet(out).collect()} <= {0, 1}
