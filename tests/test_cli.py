"""The command-line runner lists jobs and writes a job's result."""

from logloom import cli


def test_runs_a_job(spark, small, tmp_dir):
    out = f"{tmp_dir}/top"
    assert cli.main(["run", "log_top_endpoints", "--tables", small, "--out", out]) == 0
    got = spark.read.parquet(out).collect()
    assert [r["rank"] for r in sorted(got, key=lambda r: r["rank"])] == [1, 2, 3]


def test_every_job_runs_on_the_smallest_tables(spark, small):
    for name, job in cli.jobs().items():
        df = job(spark, small)
        assert df.columns, name
        assert df.count() >= 0, name
