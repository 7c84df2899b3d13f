"""The command-line entry: one query written as Parquet, and the resumable run."""

import shutil
import os
from table_folders import data_dir
from marketlens.__main__ import main
from marketlens.plans import demand


def test_query_command_writes_the_result(spark, scratch):
    folder = data_dir("sf0.001")
    out = os.path.join(scratch, "top")
    main(["query", "plans.demand.top_cities_for_category", "--tables", folder, "--out", out])
    written = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert written == sorted(map(tuple, demand.top_cities_for_category(spark, folder).collect()))


def test_run_command_records_every_job(spark, scratch, capsys):
    out = os.path.join(scratch, "run")
    main(["run", "--tables", data_dir("sf0.001"), "--out", out])
    shown = capsys.readouterr().out
    assert "ingest_marketplace_tables" in shown and "category_classifier_job" in shown
