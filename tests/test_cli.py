import os


def test_cli_runs_the_batch_job_over_csv_files(spark, data_root, scratch):
    """Daily CSV files are made from the small tables, then the command line publishes a run."""
    from fleetcycles.__main__ import main
    from fleetcycles.plans import cycles
    from fleetcycles.plans.etl import read_published
    d = f"{data_root}/sf0.001"
    paths = {}
    for feed in ("deployments", "pickups", "rides"):
        df = spark.read.parquet(f"{d}/{feed}.parquet").drop("source_file")
        df.coalesce(2).write.option("header", True).csv(f"{scratch}/{feed}")
        paths[feed] = f"{scratch}/{feed}/*.csv"
    out = f"{scratch}/out"
    folder = main(["etl", "--deployments", paths["deployments"], "--pickups", paths["pickups"],
                   "--rides", paths["rides"], "--out", out])
    assert os.path.isdir(folder.replace("file:", ""))
    published = read_published(spark, out)["cycles"]
    assert published.count() == cycles.cycles(spark, d).count()
