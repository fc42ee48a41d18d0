"""Folders of CSV exports whose files differ in their columns.

Spark reads a folder of CSV files by the header of one of them, so values of a file with
another order of columns would end up in the wrong places. Here each file's own header
decides: files with equal headers are read together, by name, and the parts are united.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Quotes are doubled inside quoted fields; an empty field is NULL, and "" is empty text.
CSV_FORMAT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: Stands for an empty field while reading; Spark would take "" for NULL too if this were empty.
READ_FORMAT = CSV_FORMAT | {"nullValue": "\u0000"}
HEADERS_AT_ONCE = 16


def normalized_name(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def normalized_names(names: Sequence[str]) -> list[str]:
    """Trimmed, lower-case names with underscores; fails if two collide."""
    seen: dict[str, str] = {}
    for name in names:
        if (new := normalized_name(name)) in seen:
            raise ValueError(f"columns {seen[new]!r} and {name!r} both normalise to {new!r}")
        seen[new] = name
    return list(seen)


def read_headers(spark: SparkSession, path: str, csv_format: dict[str, str] = READ_FORMAT) -> dict[tuple[str, ...], list[str]]:
    """Files under ``path`` by their header; a short job reads the first record of each file, several at once."""
    files = sorted(r["path"] for r in spark.read.format("binaryFile").load(path).select("path").collect())

    @inheritable_thread_target(spark)
    def header(file: str) -> tuple[str, ...]:
        return tuple(spark.read.options(**csv_format).csv(file).columns)

    found = defaultdict(list)
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        for file, names in zip(files, pool.map(header, files)):
            found[names].append(file)
    return found


def read_csv_exports(
    spark: SparkSession, path: str, schema: T.StructType, required: Sequence[str] = (), csv_format: dict[str, str] = READ_FORMAT
) -> DataFrame:
    """The CSV files under ``path`` as one table with the columns of ``schema``, whatever the order of their own.

    Names are compared as :func:`normalized_name` gives them. Other columns of a file are ignored,
    and a column that a file lacks is NULL there, unless it is ``required`` (normalised names): then
    reading fails and names the file. Text comes back exactly; what is no number of a declared type is NULL.
    """
    parts = []
    for names, files in read_headers(spark, path, csv_format).items():
        own = normalized_names(names)
        if missing := [c for c in required if c not in own]:
            raise ValueError(f"missing required columns: {missing} in {files[0]}")
        text = spark.read.schema(T.StructType([T.StructField(n, T.StringType()) for n in own])).options(**csv_format).csv(files)
        parts.append(
            text.select(*[
                (F.col(f"`{n}`").try_cast(f.dataType) if (n := normalized_name(f.name)) in own else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in schema
            ])
        )
    if not parts:
        raise ValueError(f"no files in {path}")
    return reduce(DataFrame.unionByName, parts)
