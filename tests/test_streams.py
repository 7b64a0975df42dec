import os
import shutil

from hydrodam.plans import exploration, flagship, streams
from hydrodam.streaming import jobs
from tests.conftest import check_against_sql


def test_stream_jobs_on_raw_folder(spark, odd):
    check_against_sql(streams.stream_dams_by_year(spark, odd), exploration.DAMS_BY_YEAR_SQL, odd)
    check_against_sql(streams.stream_register_ingest(spark, odd), exploration.CLEAN_FUTURE_DAMS_SQL, odd)
    check_against_sql(streams.stream_top_dams_connectivity(spark, odd),
                      flagship.TOP_DAMS_CONNECTIVITY_SQL, odd, ordered=True)


def _split(spark, src, out, parts):
    df = spark.read.parquet(src)
    df.repartition(parts).write.parquet(out)
    return sorted(f for f in os.listdir(out) if f.startswith("part-"))


def test_streams_survive_restarts(spark, odd, tmp_path):
    staged = str(tmp_path / "staged")
    files = _split(spark, f"{odd}/barriers.parquet", staged, 4)
    arrive = tmp_path / "arrive"
    arrive.mkdir()
    schema = spark.read.parquet(f"{odd}/barriers.parquet").schema
    from hydrodam.operators.dams import reach_csi_by_key
    reaches = reach_csi_by_key(exploration.clean_reach_connectivity(spark, odd)).cache()
    out, ckpt = str(tmp_path / "years"), str(tmp_path / "years_ckpt")
    top_out, top_ckpt = str(tmp_path / "top"), str(tmp_path / "top_ckpt")
    for i, f in enumerate(files):
        shutil.copy(os.path.join(staged, f), arrive / f)
        for _ in range(2 if i % 2 else 1):
            arrivals = jobs.read_arrivals(spark, str(arrive), "*.parquet", schema, 1)
            jobs.run_to_completion(jobs.start_dams_by_year(arrivals, out, ckpt))
            arrivals = jobs.read_arrivals(spark, str(arrive), "*.parquet", schema, 1)
            jobs.run_to_completion(jobs.start_top_dams_groups(arrivals, reaches, "Turkey", top_out, top_ckpt))
    check_against_sql(jobs.latest_snapshot(spark, out), exploration.DAMS_BY_YEAR_SQL, odd)
    check_against_sql(jobs.top_from_groups(jobs.latest_snapshot(spark, top_out), 5),
                      flagship.TOP_DAMS_CONNECTIVITY_SQL, odd, ordered=True)


def test_register_ingest_exactly_once(spark, odd, tmp_path):
    staged = str(tmp_path / "staged")
    files = _split(spark, f"{odd}/future_dams.parquet", staged, 3)
    arrive = tmp_path / "arrive"
    arrive.mkdir()
    schema = spark.read.parquet(f"{odd}/future_dams.parquet").schema
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    for f in files:
        shutil.copy(os.path.join(staged, f), arrive / f)
        for _ in range(2):
            jobs.run_to_completion(jobs.start_register_ingest(
                jobs.read_arrivals(spark, str(arrive), "*.parquet", schema), table, ckpt))
    check_against_sql(spark.read.parquet(table), exploration.CLEAN_FUTURE_DAMS_SQL, odd)
