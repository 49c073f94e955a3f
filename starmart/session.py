"""Session helpers: where a job may write, and file-system operations on Hadoop paths.

Jobs write intermediate and staged tables under the shared folder named by
``spark.checkpoint.dir``, so that every executor of a cluster sees them and lineage can be
cut with ``DataFrame.checkpoint()``.  Only a local-mode session without that setting gets a
fresh temporary folder, since a machine-local folder is useless on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings a job relies on: adaptive execution re-plans joins at runtime
# (broadcasting a side only once its measured size is under the threshold, otherwise
# keeping a sort-merge join), splits skewed join partitions and coalesces tiny ones.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def tune(spark: SparkSession) -> None:
    """Turn on adaptive execution and skew-join splitting for this session."""
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder; any other
    session without it is an error, because executors could not share a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="starmart-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/starmart-runs/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def uri_path(spark: SparkSession, path: str) -> str:
    """The path part of a folder's full URI, as file listings encode it."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toUri().getRawPath().rstrip("/")


def find_paths(spark: SparkSession, pattern: str) -> list[tuple[str, float]]:
    """Paths that match a glob pattern, with their modification time in epoch seconds."""
    fs, hpath = _fs(spark, pattern)
    return [(s.getPath().toString(), s.getModificationTime() / 1000) for s in fs.globStatus(hpath) or []]


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def rename_own_path(spark: SparkSession, path: str, target: str) -> None:
    """Give a folder this job created earlier in the same run its final name."""
    fs, hpath = _fs(spark, path)
    if not fs.rename(hpath, _fs(spark, target)[1]):
        raise OSError(f"can't rename {path} to {target}")


def try_create_marker(spark: SparkSession, path: str) -> bool:
    """Atomically create an empty marker file; False when it already exists."""
    fs, hpath = _fs(spark, path)
    return bool(fs.createNewFile(hpath))


def estimated_bytes(df: DataFrame) -> int:
    """Spark's own estimate of a DataFrame's size; for a scan the size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def renew_marker(spark: SparkSession, path: str) -> None:
    """Write a marker file again, so that its modification time is now."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows over the cluster's cores before CPU-heavy per-row work, but only when
    the input has fewer partitions than that: a large input already arrives in many
    splits and is left as it is, without an extra shuffle."""
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
