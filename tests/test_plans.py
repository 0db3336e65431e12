"""Physical-plan properties that matter at scale, and written tables."""

import os

import pytest

from lanewise.plans import geo, quality, trends
from lanewise.plans.readings import CLEAN_TABLE_SETTING, clean_readings_at, ingest_readings
from lanewise.plans_support import output_dir, read_table, write_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_reports(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for df in [trends.daily_volume_trend(spark, folder), quality.status_distribution(spark, folder),
               geo.assign_counties(spark, folder)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns(spark, data_dir):
    df = quality.zero_occupancy_by_direction(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "ReadSchema" in plan and "small_class_count" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_identity_filters_reach_the_scan(spark, data_dir):
    # Filters on the reading identity pass the deduplication window (they
    # hold for every delivery of a reading alike); filters on measures must
    # not, since a correction can change the measure.
    from lanewise.plans import failures

    key = "spark.sql.maxMetadataStringLength"
    old = spark.conf.get(key)
    spark.conf.set(key, "100000")
    try:
        plan = _plan(failures.failure_episodes(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set(key, old)
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "isnotnull(cst_time" in scan and "isnotnull(device_id" in scan
    assert "lane_speed" not in scan


def test_locations_join_is_broadcast(spark, data_dir):
    df = geo.attach_locations(spark, f"{data_dir}/sf0.001")
    assert "BroadcastHashJoin" in _plan(df)


def test_polygons_are_not_repeated_per_grid_cell(spark, data_dir):
    plan = geo.assign_counties(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    cells = [line for line in plan.split("\n") if "Generate explode(sequence" in line and "cell_y" in line]
    assert cells and not any("rings" in line for line in cells)


def test_written_tables_keep_earlier_versions(spark, scratch):
    path = f"{scratch}/versions"
    first = write_table(spark.range(3), path)
    second = write_table(spark.range(5), path)
    assert (first.count(), second.count(), read_table(spark, path).count()) == (3, 5, 5)
    # A write that was stopped leaves a folder without its completion marker.
    os.makedirs(f"{path}/run={'9' * 20}")
    assert read_table(spark, path).count() == 5
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{path}-missing")


def test_jobs_read_the_clean_table_that_a_setting_names(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    written = ingest_readings(spark, folder)
    expected = sorted(r.record_id for r in clean_readings_at(spark, folder).select("record_id").collect())
    spark.conf.set(CLEAN_TABLE_SETTING, f"{output_dir(spark, folder, 'ingest_readings')}/clean_readings")
    try:
        clean = clean_readings_at(spark, folder)
        assert "cst_date=" in clean.inputFiles()[0] and clean.columns == written.columns
        assert sorted(r.record_id for r in clean.select("record_id").collect()) == expected
    finally:
        spark.conf.unset(CLEAN_TABLE_SETTING)


def test_dedup_limits_each_task_before_the_shuffle(spark, data_dir):
    from lanewise.operators.clean import clean_readings
    from lanewise.sources.tables import readings_at

    plan = clean_readings(readings_at(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    # The partial limit runs below the exchange: copies of one reading are
    # reduced to one row per map task before anything is shuffled.
    assert "WindowGroupLimit" in plan and "Partial" in plan
    below = plan.split("Exchange hashpartitioning")[1]
    assert "WindowGroupLimit" in below


def test_tables_are_written_from_small_parts(spark, scratch):
    from pyspark.sql import functions as F

    from lanewise.plans_support import materialize

    # Made-up noise that doesn't compress: four files of 16 MB.
    noise = F.concat(*(F.sha2(F.concat(F.col("id"), F.lit(f"-{i}")), 512) for i in range(8)))
    source = f"{scratch}/noise"
    spark.range(0, 64_000, 1, 4).select(noise.alias("text")).write.option("compression", "none").parquet(source)
    parts = spark.read.parquet(source).select(F.spark_partition_id().alias("part"), F.length("text").alias("n"))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        sizes = materialize(parts).groupBy("part").agg(F.sum("n")).collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sum(n for _, n in sizes) == 64_000 * 1024 and max(n for _, n in sizes) < 33_000_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
