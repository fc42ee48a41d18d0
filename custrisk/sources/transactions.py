"""Reading and cleaning the raw transaction export.

The export is read with a declared schema (never inferred), column names are
normalised, start times are parsed leniently into wall-clock timestamps, and
NaN amounts become NULL. Nothing is filtered or de-duplicated here: repeated
rows and rows with NULL keys are part of the data and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custrisk.functions.expressions import nan_to_null, parse_start_time, strict_start_time
from custrisk.sources.csv_exports import normalized_names, read_csv_exports

# Column names and types of the raw export, as stored.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("TransactionId", T.StringType()),
        T.StructField("CustomerId", T.StringType()),
        T.StructField("TransactionStartTime", T.StringType()),
        T.StructField("Amount", T.DoubleType()),
        T.StructField("Value", T.DoubleType()),
        T.StructField("ProductCategory", T.StringType()),
        T.StructField("ChannelId", T.StringType()),
        T.StructField("CurrencyCode", T.StringType()),
        T.StructField("CountryCode", T.LongType()),
        T.StructField("PricingStrategy", T.LongType()),
        T.StructField("FraudResult", T.IntegerType()),
    ]
)

REQUIRED_COLUMNS = ("customerid", "transactionid", "transactionstarttime", "value")
NUMERIC_RAW_COLUMNS = ("Amount", "Value", "CountryCode", "PricingStrategy", "FraudResult")
CATEGORICAL_RAW_COLUMNS = (
    "CurrencyCode",
    "CountryCode",
    "ProductCategory",
    "ChannelId",
    "PricingStrategy",
    "FraudResult",
)


def read_raw_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan the export with the declared columns and types; fail if a required column is not stored.

    Columns are found by name, those of a CSV by each file's own header, so order and further
    columns do not matter. A declared column that is not required may be absent: it is NULL.
    """
    if fmt == "csv":
        return read_csv_exports(spark, path, RAW_SCHEMA, REQUIRED_COLUMNS)
    require_columns(normalize_columns(spark.read.format(fmt).load(path)))
    return spark.read.schema(RAW_SCHEMA).format(fmt).load(path)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim, lower-case and underscore column names; fail if two collide."""
    return df.toDF(*normalized_names(df.columns))


def parse_timestamps(df: DataFrame, column: str = "transactionstarttime", strict: bool = False) -> DataFrame:
    """Replace the start-time text with a ``timestamp_ntz``; bad text becomes NULL.

    With ``strict=True`` the job fails on the first non-NULL text that does not parse.
    """
    parse = strict_start_time if strict else parse_start_time
    return df.withColumn(column, parse(column))


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def clean_transactions(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Normalise names, parse start times and turn NaN amounts into NULL."""
    df = normalize_columns(raw)
    require_columns(df)
    df = parse_timestamps(df, strict=strict)
    for c in ("amount", "value"):
        if c in df.columns:
            df = df.withColumn(c, nan_to_null(F.col(c)))
    return df


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet", strict: bool = False) -> DataFrame:
    """Load the raw export with its declared schema and clean it."""
    return clean_transactions(read_raw_transactions(spark, path, fmt), strict=strict)
