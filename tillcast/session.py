"""Session helpers: where jobs keep the tables, models and stream checkpoints they write.

Jobs write below the shared folder that the cluster names in ``spark.checkpoint.dir``: results
under one folder per Spark application, fitted models and the state of merges and streams where
later applications find them. A job only replaces what the same application wrote.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import threading

from pyspark.sql import SparkSession

_LOCK = threading.Lock()


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tillcast", driver_memory: str = "12g"
) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, Arrow on, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. When neither is
    set and Spark runs in local mode (tests, a laptop), a fresh private folder is made and
    registered; on a cluster an unset folder is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    with _LOCK:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(configured)
            return configured.rstrip("/")
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        folder = tempfile.mkdtemp(prefix="tillcast-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A path inside this application's own folder under the checkpoint folder."""
    base = f"{checkpoint_dir(spark)}/tillcast-{spark.sparkContext.applicationId}"
    return "/".join([base, *[p.strip("/") for p in parts if p]])


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job writes its stored table ``name`` for the input folder ``data_dir``."""
    return run_dir(spark, _slug(data_dir), "tables", name)


def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return run_dir(spark, _slug(data_dir), "models", name)


RAW_TABLES = ("daily_sales", "outlets", "item_daily_units")


def report_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where this run keeps the report ``name``: another place as soon as an input file changes, so
    that a report is never taken for one of other inputs."""
    digest = input_fingerprint(spark, [f"{str(data_dir).rstrip('/')}/{t}.parquet" for t in RAW_TABLES])
    return run_dir(spark, _slug(data_dir), "reports", digest, name)


def state_path(spark: SparkSession, data_dir: str, name: str, state_dir: str | None = None) -> str:
    """Where a job keeps what its next run continues from: in ``state_dir``, by default a folder
    for the input folder ``data_dir`` that all applications share."""
    return "/".join([(state_dir or f"{checkpoint_dir(spark)}/tillcast-state/{_slug(data_dir)}").rstrip("/"), name])


def _slug(data_dir: str) -> str:
    norm = os.path.normpath(str(data_dir)).strip("/")
    return "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in norm)[-120:] or "data"


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (name, length, modification time), read through
    the Hadoop file system of the session, so a changed input gives a new digest. Missing paths add nothing."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        for status in fs.listStatus(hp) if fs.exists(hp) else ():
            entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:16]


def registry_path(spark: SparkSession, data_dir: str, name: str, inputs: list[str], params: dict) -> str:
    """Shared location of a fitted model, keyed by its input files and its parameters.

    Models are written once and never replaced: another run over the same inputs with the
    same parameters loads the stored model instead of fitting it again.
    """
    base = str(data_dir).rstrip("/")
    digest = hashlib.sha1(
        (input_fingerprint(spark, [f"{base}/{t}.parquet" for t in inputs]) + json.dumps(params, sort_keys=True, default=str)).encode()
    ).hexdigest()[:20]
    return f"{checkpoint_dir(spark)}/tillcast-models/{_slug(data_dir)}/{name}-{digest}"


def model_folder(spark: SparkSession, path: str) -> str:
    """The folder of a model registered at ``path``: the complete one, or a free one to save to.

    A save that broke off leaves a folder without finished data (written last); it is passed over,
    so it is neither loaded nor in the way."""
    number, folder = 0, path
    while path_state(spark, folder) != "absent" and path_state(spark, f"{folder}/data") != "complete":
        number += 1
        folder = f"{path}-{number}"
    return folder


def path_state(spark: SparkSession, path: str) -> str:
    """'complete' when ``path`` holds a finished Spark write (its _SUCCESS marker), 'partial'
    when it exists without one, 'absent' otherwise."""
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hp):
        return "absent"
    return "complete" if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")) else "partial"
