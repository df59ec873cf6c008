"""Round-trip tests for every reader and writer. The edge-case strings are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, settings_changed
from wardcast.session import map_concurrently
from wardcast.sources import catalog, file_lines, parquet, workspace

EDGE_CASE_ROWS = [
    (2**63 - 1, " padded ", 0.1 + 0.2),
    (-1, 'a "quoted", comma', 1e-300),
    (0, "back\\slash\\", 0.0),
    (None, "#é\U0001f600\x1f", None),
    (None, None, None),
]

# Hadoop's raw local file system (no checksums) supports concat, like HDFS.
CONCAT_FILESYSTEM_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {n}\r" * (n % 7 > 0) for n in range(1, 400)],
        "short.csv": ["a"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    with settings_changed(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        lines_df = file_lines.read_lines(spark, str(tmp_path))
    assert_same_rows(
        lines_df.withColumn("file_name", F.substring_index("file_name", "/", -1)),
        [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, start=1)
        ],
    )


def test_staging_overwrites_target_directory_and_preserves_siblings(spark, tmp_path):
    parquet.stage(spark.range(5), f"{tmp_path}/claims_old")
    parquet.stage(spark.range(9), f"{tmp_path}/claims")
    staged_df = parquet.stage(spark.range(100), f"{tmp_path}/claims", partitions=3)
    assert (staged_df.count(), len(staged_df.inputFiles())) == (100, 3)
    assert parquet.read_parquet(spark, f"{tmp_path}/claims*").count() == 105


@pytest.mark.parametrize("write", [parquet.write_parquet])
def test_writers_refuse_to_overwrite_non_spark_files(spark, tmp_path, write):
    extract_path = tmp_path / "Claims.csv"
    extract_path.write_text("MemberID\n1\n")
    for target in (tmp_path, extract_path):
        with pytest.raises(FileExistsError, match="Claims.csv"):
            write(spark.range(1), str(target))
    assert extract_path.exists()


def test_save_table_requires_replace_to_overwrite(spark):
    catalog.save_table(spark.range(2), "saved_numbers")
    with pytest.raises(AnalysisException, match="already exists"):
        catalog.save_table(spark.range(5), "saved_numbers")
    assert spark.table("saved_numbers").count() == 2
    assert (
        catalog.save_table(spark.range(5), "saved_numbers", replace=True).count() == 5
    )


def test_materialize_writes_to_configured_directory(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert (
        workspace.shared_folder(spark).removeprefix("file:")
        in materialized_df.inputFiles()[0]
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=sc))


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "claims")
    results = map_concurrently(
        spark,
        lambda n: (spark.range(n).count(), sc.getLocalProperty("team")),
        [3, 1, 2],
    )
    sc.setLocalProperty("team", None)
    assert results == [(3, "claims"), (1, "claims"), (2, "claims")]
