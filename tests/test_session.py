"""Written intermediate tables can be dropped, and nothing else."""

import os

from shelfwise.session import drop_stage, stage


def test_only_staged_tables_are_dropped(spark, tmp_path):
    rows = spark.range(3)
    staged, kept = stage(rows, "test"), str(tmp_path / "kept")
    rows.write.parquet(kept)
    folder = os.path.dirname(staged.inputFiles()[0].removeprefix("file://"))
    assert os.path.isdir(folder)
    drop_stage(staged)
    drop_stage(spark.read.parquet(kept))
    assert not os.path.exists(folder) and spark.read.parquet(kept).count() == 3
