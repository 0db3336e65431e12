from lanewise.cli import jobs, main


def test_cli_lists_every_job():
    names = jobs()
    assert {"daily_trend_report", "county_volume_report", "stream_failure_counts", "ingest_readings"} <= set(names)


def test_cli_writes_a_result(spark, data_dir, scratch):
    out = f"{scratch}/cli_out"
    main(["daily_volume_trend", f"{data_dir}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() > 0
