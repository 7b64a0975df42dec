from hydrodam.__main__ import jobs


def test_cli_lists_every_job():
    names = set(jobs())
    assert {"top_dams_connectivity", "reach_outlet", "overnight_ingest", "stream_dams_by_year",
            "dam_impact_model", "dam_free_flowing_stretch"} <= names
    assert "cleaned" not in names and "raw" not in names


def test_cli_runs_a_job(spark, odd, tmp_path, capsys):
    from hydrodam.__main__ import main
    out = str(tmp_path / "dams_by_year")
    main(["dams_by_year", "--root", odd, "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_cli_shows_rows(spark, odd, capsys):
    from hydrodam.__main__ import main
    main(["largest_dams_by_capacity", "--root", odd, "--show", "3"])
    out = capsys.readouterr().out
    assert "cap_mcm" in out and "only showing top 3 rows" in out
