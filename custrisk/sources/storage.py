"""Where jobs keep their outputs, checkpoints and fitted state.

Everything goes under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage visible to every executor. Only a local session
without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_BASES: dict[int, str] = {}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for the session if needed."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        key = id(sc)
        if key not in _LOCAL_BASES:
            _LOCAL_BASES[key] = tempfile.mkdtemp(prefix="custrisk-")
        base = _LOCAL_BASES[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def table_version(spark: SparkSession, path: str) -> str:
    """A short name for the table at ``path`` as it is now; it changes with any of its files.

    Reads names, sizes and times of the files only, not their content.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    seen = files.agg(F.count("*"), F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()
    return hashlib.sha1(f"{path} {seen[0]} {seen[1]}".encode()).hexdigest()[:16]


def output_path(spark: SparkSession, data_dir: str, *parts: str, table: str = "transactions") -> str:
    """The folder of a named output made from ``table``; other or changed input has a folder of its own."""
    return "/".join([shared_root(spark), "custrisk", table_version(spark, table_path(data_dir, table)), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def scratch_path(spark: SparkSession, name: str) -> str:
    """A folder unique to this call, for intermediate tables."""
    return "/".join([shared_root(spark), "custrisk", "scratch", f"{name}-{uuid.uuid4().hex}"])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder; survives lost executors."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Rows written to the shared folder as Parquet and read again: for large tables, as a checkpoint is not compressed.

    Which partition a row is in may change from one read to the next.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_state(spark: SparkSession, state: dict, path: str) -> None:
    """Store a small fitted state (levels, moments, centres) as one JSON line."""
    spark.createDataFrame([(json.dumps(state, sort_keys=True),)], "state string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def load_state(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])


def mark_complete(spark: SparkSession, path: str) -> None:
    """Leave a marker in a saved folder, written last, so that an interrupted save is not taken for a whole one."""
    save_state(spark, {"complete": True}, f"{path}/complete")


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/complete") and spark.read.text(f"{path}/complete").count() == 1


@contextmanager
def case_sensitive_names(spark: SparkSession):
    """Resolve column names case-sensitively inside the block, then restore the setting.

    One-hot columns are named after category text, and categories that differ
    only in case ("Airtime", "AIRTIME") must stay distinct columns.
    """
    old = spark.conf.get("spark.sql.caseSensitive", "false")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", old)
