"""Session-level helpers.

The shared work folder and staging of intermediate results in it, results
reused within a session, the record of folders this process wrote, and
shipping worker-side code with tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
import sys
import threading
import uuid
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Output folders this process has written, so a later write may replace them.
_MADE: set[str] = set()


def _norm(path: str) -> str:
    return path.rstrip("/")


def made_here(path: str) -> bool:
    """True when this process wrote ``path`` itself."""
    return _norm(path) in _MADE


def note_made(path: str) -> None:
    """Record that this process wrote ``path``."""
    _MADE.add(_norm(path))


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It comes from ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``)
    so that staged data lives on storage every executor can reach and that
    survives the loss of an executor.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "No checkpoint folder is set: configure spark.checkpoint.dir "
            "(or call SparkContext.setCheckpointDir) to a shared folder."
        )
    return path.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work folder."""
    return f"{work_dir(spark)}/starmart/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and read it back.

    This cuts the lineage: later actions read the written files instead of
    recomputing shuffles, and a lost executor costs only a re-read. Parquet
    keeps the result columnar, so later profiles and projections read only
    the columns they need. Zstandard halves ids written as hex digits, which
    Snappy leaves as they are.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    note_made(path)
    return df.sparkSession.read.parquet(path)


T = TypeVar("T")

# Results this process computed once per session and reuses: cleaned tables. Keys start with the application id.
_MEMO: dict[tuple, object] = {}
_MEMO_LOCKS: dict[tuple, threading.Lock] = {}
_MEMO_GUARD = threading.Lock()


def remembered(spark: SparkSession, key: tuple[Hashable, ...], build: Callable[[], T]) -> T:
    """``build()`` once per session and key; later calls return the same value.

    Concurrent callers with the same key wait for the first one, so a table
    is never cleaned twice side by side.
    """
    full = (spark.sparkContext.applicationId, *key)
    with _MEMO_GUARD:
        lock = _MEMO_LOCKS.setdefault(full, threading.Lock())
    with lock:
        if full not in _MEMO:
            _MEMO[full] = build()
    return _MEMO[full]


def forget(spark: SparkSession) -> None:
    """Drop everything ``remembered`` for this session."""
    app = spark.sparkContext.applicationId
    with _MEMO_GUARD:
        for key in [k for k in _MEMO if k[0] == app]:
            del _MEMO[key]


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Functions that run inside tasks (Arrow UDFs, ``mapInPandas`` bodies) are
    normally pickled as references to their module, which then has to be
    installed on every executor. Pickling the module's functions by value
    lets jobs run where only the driver has the package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def remove_staged(spark: SparkSession) -> int:
    """Delete the staged folders this process wrote under the work folder.

    Only folders created by ``stage`` in this process are touched; tables
    written elsewhere are left alone. Returns the number of folders removed.
    DataFrames read from them must not be used afterwards.
    """
    base = f"{work_dir(spark)}/starmart/"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    for made in sorted(p for p in _MADE if p.startswith(base)):
        path = jvm.org.apache.hadoop.fs.Path(made)
        if path.getFileSystem(conf).delete(path, True):
            removed += 1
        _MADE.discard(made)
    return removed
