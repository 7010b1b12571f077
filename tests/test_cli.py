"""The command-line load."""

from keyfold.__main__ import main
from keyfold.sources.tables import TripTables
from keyfold.sources.workspace import new_work_folder


def test_command_line_load(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    tables = TripTables(spark, root)
    target = new_work_folder(spark, "test-cli")
    tables.target().write.parquet(target)
    args = ["load", "--batches", tables.path("trip_batch"), "--target", target, "--period", "2025-01",
            "--load-ts", "2025-02-01T00:00:00+00:00"]
    report = main(args, spark)
    assert report["status"] == "loaded"
    assert report["batch_rows"] == tables.batches().where("batch_month = '2025-01'").count()
    missing = main(["load", "--batches", tables.path("trip_batch"), "--target", target, "--period", "2031-01"], spark)
    assert missing["status"] == "missing"
