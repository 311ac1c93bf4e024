"""Session-level helpers: where intermediate tables go and how they persist.

Long pipelines cut their lineage by writing intermediate tables under the
shared folder named by ``spark.checkpoint.dir`` (set by the cluster), so they survive the loss of
executors.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

_lock = threading.Lock()
# application id -> folder for intermediate tables where none is configured.
_own_roots: dict[str, str] = {}
# (application id, table name) -> path of the table written last.
_written: dict[tuple[str, str], str] = {}
# (application id, cache key) -> materialised DataFrame or fitted object.
_memo: dict[tuple[str, tuple], object] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``.  Where that is unset, a
    local session gets a temporary folder of its own and a cluster uses its
    warehouse, which all machines share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    app = spark.sparkContext.applicationId
    with _lock:
        if app not in _own_roots:
            if re.match(r"local(\[|$)", spark.sparkContext.master):
                _own_roots[app] = tempfile.mkdtemp(prefix="solvency-")
            else:
                _own_roots[app] = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        return _own_roots[app]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other table uses."""
    app = spark.sparkContext.applicationId
    return f"{checkpoint_root(spark)}/solvency/{app}/{name}-{uuid.uuid4().hex[:12]}"


def written_path(spark: SparkSession, name: str) -> str:
    """Where this application last wrote the table ``name``, such as ``ratio_panel``."""
    return _written[spark.sparkContext.applicationId, name]


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    The returned DataFrame has a one-step lineage (a file scan), so later
    stages, iterative fits and retries after executor loss start from the
    written table instead of recomputing the whole pipeline.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    with _lock:
        _written[df.sparkSession.sparkContext.applicationId, name] = path
    return df.sparkSession.read.schema(df.schema).parquet(path)


def carried_columns(names: tuple[str, ...]) -> Column:
    """These columns as one struct named ``carried``, which cannot clash with an operator's own columns."""
    from pyspark.sql import functions as F

    return (F.struct(*names) if names else F.struct(F.lit(None).cast("string").alias("none"))).alias("carried")


def table_state(spark: SparkSession, data_dir: str) -> tuple:
    """Name, size and time of change of every file under a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def memoized(spark: SparkSession, key: tuple, build):
    """Return the value cached for ``key`` in this application, building it once.

    ``key`` starts with a name and the folder of the input tables; a change of the
    files in that folder makes the value be built anew.
    """
    app = spark.sparkContext.applicationId
    k = (app, key, table_state(spark, key[1]))
    with _lock:
        if k in _memo:
            return _memo[k]
    value = build()
    with _lock:
        _memo.setdefault(k, value)
        return _memo[k]


def clear_memo() -> None:
    """Forget every cached intermediate result (tables stay on disk)."""
    with _lock:
        _memo.clear()


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor.

    Operators that run pandas functions on executors call this once per
    application; the package is zipped and distributed with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    root = checkpoint_root(spark)
    with _lock:
        if app in _shipped:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        base = os.path.dirname(pkg_dir)
        local_root = root.removeprefix("file:")
        if local_root.startswith("/"):
            # the shared checkpoint folder, when it is a file system path
            folder = f"{local_root.rstrip('/')}/solvency/{app}"
            os.makedirs(folder, exist_ok=True)
            path = f"{folder}/solvency-package.zip"
            fh_ctx = open(path, "wb")
        else:
            fd, path = tempfile.mkstemp(prefix="solvency-", suffix=".zip")
            fh_ctx = os.fdopen(fd, "wb")
        with fh_ctx as fh, zipfile.ZipFile(fh, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _dirs, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, base))
        sc.addPyFile(path)
        _shipped.add(app)


def rows_frame(spark: SparkSession, rows, ddl: str) -> DataFrame:
    """A small DataFrame of driver-side result rows (reports, edges, statistics).

    The rows become literal structs of a one-row plan, so building and reading
    the table needs no Python worker.  Meant for bounded results only.
    """
    from pyspark.sql import functions as F

    schema = spark.createDataFrame([], ddl).schema
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                       for f in schema.fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name)
                          for v, f in zip(r, schema.fields)]) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def rows_table(spark: SparkSession, columns: dict, ddl: str) -> DataFrame:
    """A DataFrame of driver-side columns, sent as one Arrow table; meant for bounded results."""
    import pyarrow as pa

    return spark.createDataFrame(pa.table({k: list(v) for k, v in columns.items()})).to(
        spark.createDataFrame([], ddl).schema)
