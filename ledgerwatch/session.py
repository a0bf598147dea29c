"""Spark session defaults and the shared scratch folder used by jobs."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing and
# skew-join splitting for the hot account keys), UTC session time, no web UI,
# and a disk-backed state store for the streams' de-duplication state, which
# holds one key per line ever seen.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerwatch",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above.

    ``shuffle_partitions`` should be sized so one shuffle partition holds a
    few hundred MB at the target scale; on a laptop the core count is right.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and checkpoints only below this folder, so
    that a lost executor never takes unique data with it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/ledgerwatch/{name}-{uuid.uuid4().hex}"


_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for grouped pandas operators).

    Deployments normally ship the package with ``--py-files``; when the
    package is not importable there, it is zipped once per Spark context into
    the shared checkpoint folder and added with ``addPyFile``.
    """
    import os
    import zipfile

    context = spark.sparkContext
    if id(context) in _SHIPPED:
        return
    root = checkpoint_root(spark)
    if "://" in root and not root.startswith("file:"):
        _SHIPPED.add(id(context))
        return
    local_root = root[len("file:"):] if root.startswith("file:") else root
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = f"{local_root}/ledgerwatch/pyfiles-{uuid.uuid4().hex}"
    os.makedirs(target, exist_ok=True)
    archive = f"{target}/ledgerwatch.zip"
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    context.addPyFile(archive)
    _SHIPPED.add(id(context))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as a Parquet table below the checkpoint root and return it read back.

    The written table cuts the lineage (a lost executor never forces the
    upstream work to run again) and costs one computation of ``df`` in a
    columnar format.  Each call writes a fresh folder.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _PATHS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``materialize`` returned, once nothing will read them again."""
    for table in tables:
        folder = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_PATHS.pop(table))
        folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
