"""Session settings and the shared working folder of a job.

Jobs that persist intermediate tables, models, reports or streaming
checkpoints write them under the shared folder the cluster names in
``spark.checkpoint.dir``. The folder is read from the session; only a
local session without one gets a fresh private folder, so tests and
single-machine runs work without configuration.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any.

    The configured root (``spark.checkpoint.dir``) is preferred over the
    per-application subfolder Spark creates inside it, so that results one
    application stores (a trained model) are found by the next.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    return spark.sparkContext.getCheckpointDir() or None


def work_dir(spark: SparkSession) -> str:
    """Shared folder for this application's intermediate and output tables.

    On a cluster this is ``spark.checkpoint.dir`` (it must be set, since a
    machine-local folder is not visible to executors). A local session with
    no checkpoint folder gets one private temporary folder per application,
    which is also installed as the checkpoint folder.
    """
    found = checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; cellar jobs need a shared folder "
            "visible to all executors for models, reports and checkpoints"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_WORK_DIRS:
        folder = tempfile.mkdtemp(prefix="cellar-")
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
        _LOCAL_WORK_DIRS[app] = folder
    return _LOCAL_WORK_DIRS[app]


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path under the work folder, e.g. ``job_path(spark, 'models', 'grade')``."""
    return "/".join([work_dir(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path under the work folder that no earlier run used."""
    return job_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "cellar", memory: str = "8g") -> SparkSession:
    """A local session configured like the cluster jobs expect.

    Adaptive execution re-plans joins and coalesces partitions at run time,
    time zone is UTC, and the web UI is off.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", memory)
        .getOrCreate()
    )


def tables_name(tables_dir: str) -> str:
    """A short name for a table folder, from its path alone.

    It stays when new data arrives, so that jobs go on finding the model an
    earlier application trained.
    """
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


# Bumped whenever stored results (models, tuning scores) change meaning.
STORE_VERSION = "v2"


def dataset_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A stable path under the work folder for outputs derived from ``tables_dir``.

    Jobs that hand results to each other (training saves the model that
    evaluation and scoring load, possibly in another application) meet at
    the same path; outputs of different inputs never mix.
    """
    return job_path(spark, "cellar", STORE_VERSION,
                    f"tables-{tables_name(tables_dir)}", *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
