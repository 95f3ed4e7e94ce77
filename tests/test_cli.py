from barrelhouse.__main__ import job_names, main


def test_list_and_run(spark, sf0001, tmp_root, capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "top_counties_per_capita" in names and "gated_full_refresh" in names
    assert names == job_names()
    out = f"{tmp_root}/months"
    assert main(["run", "volume_by_month", "--raw", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 12


def test_refresh_command(spark, sf0001, tmp_root, capsys):
    assert main(["refresh", "--raw", sf0001, "--warehouse", f"{tmp_root}/wh"]) == 0
    assert "sales_fact" in capsys.readouterr().out
