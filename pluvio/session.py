"""Session helpers: a configured SparkSession and a shared working folder.

Jobs that write intermediate or output tables need a folder every executor
can reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``
(the same place ``DataFrame.checkpoint()`` writes to); it is read from the
session.  Only when the session has none - a local run or a test - is a
fresh local folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Folders of the intermediate tables made in the current block of ``intermediates_removed``.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def build_session(app: str = "pluvio", master: str | None = None, shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """A session with the settings the jobs expect.

    Adaptive execution re-plans joins and coalesces partitions from runtime
    sizes, and splits skewed shuffle partitions; the session zone is UTC so
    that instants print as UTC (the jobs themselves do not depend on it).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The session's shared working folder (``spark.checkpoint.dir``).

    When the session names none, a local run gets a new local folder as its
    checkpoint folder.  On a cluster executors could not see such a folder, so
    there it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        # The setting is fixed at start-up; a running session registers the
        # folder through the SparkContext instead.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pluvio-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A path for one run of ``job`` under the shared root, never used before.

    Nothing is created here: Spark's writers create the folders they write,
    on whatever file system the root names.
    """
    root = shared_root(spark)
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def intermediate_dir(spark: SparkSession, job: str) -> str:
    """A new path, as from :func:`new_work_dir`, for a table that only the running job reads again."""
    path = new_work_dir(spark, job)
    made = _made.get()
    if made is not None:
        made.append(path)
    return path


@contextlib.contextmanager
def intermediates_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables that this thread's jobs made in the block when it ends, also after an error.

    Jobs return lazy results that still read these tables, so write or collect
    a result inside the block.  Results and outputs themselves are never removed.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        context = spark.sparkContext
        for path in made:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
