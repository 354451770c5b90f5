"""Spark session settings for running the jobs."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "shelfwise", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    On a cluster leave `master` and `shuffle_partitions` unset: the cluster's
    own settings apply and adaptive execution coalesces small partitions and
    splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in `spark.checkpoint.dir`.

    Jobs that cut lineage need it. Only a session that runs within one process,
    as in tests, gets a temporary folder if it names none.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="shelfwise-")
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def output_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for a job's written results when the caller names none.

    It lives under the shared checkpoint folder, so every executor can reach
    it; a fresh name per run means nothing earlier is overwritten.
    """
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/shelfwise-output/{job}-{uuid.uuid4().hex[:12]}"


#: Folders that `stage` has written in this run, by name.
_staged: dict[str, str] = {}


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write `df` to a new Parquet folder under the shared checkpoint folder and read it back.

    Used for state that a loop feeds into its next round. Like `checkpoint()`
    it cuts lineage, so a lost executor never re-runs earlier rounds; unlike
    it, the plan read back carries the written size as its estimate, not the
    estimate of the plan that produced it. A checkpoint keeps that original
    estimate, and when each round joins the previous round's state, Spark's
    size estimate for a join (the product of its inputs) compounds round
    after round until it overflows.
    """
    path = output_folder(df.sparkSession, f"{job}-stage")
    df.write.mode("errorifexists").parquet(path)
    _staged[path.rsplit("/", 1)[-1]] = path
    return df.sparkSession.read.parquet(path)


def drop_stage(df: DataFrame) -> None:
    """Delete the folder behind a DataFrame that `stage` has returned in this run, when nothing needs it any more.

    Anything else is left alone. Large jobs free the space of their early
    rounds so.
    """
    names = {file.rsplit("/", 2)[-2] for file in df.inputFiles()}
    for path in [_staged.pop(name) for name in names if name in _staged]:
        folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
