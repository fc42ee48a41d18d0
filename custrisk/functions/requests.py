"""Parsing and validating scoring-request bodies with Spark's JSON functions.

A body is valid when it is a JSON object whose ``recency``, ``frequency`` and
``monetary`` are finite JSON numbers, or strings holding a plain decimal
number (white space around it allowed). Extra fields are ignored and a
repeated field takes its last value. Checks run in a fixed order and the first
failure names the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrisk.functions.expressions import finite

FIELDS = ("recency", "frequency", "monetary")
PLAIN_NUMBER = r"^\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*$"
# Non-string JSON tokens come back from ``from_json`` as their raw text.
_FIELD_SCHEMA = ", ".join(f"{f} string" for f in FIELDS)
_STRICT_JSON = {
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowSingleQuotes": "false",
    "mode": "PERMISSIVE",
}


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value; repeated fields are allowed.

    Spark's parser stops after the first value. Inside an array and inside an object the
    value must be followed by a different bracket, so text after it breaks one of the two.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT_JSON)
    held = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,string>", _STRICT_JSON)
    return F.coalesce((F.size(listed) == 1) & (F.size(held) == 1), F.lit(False))


def parse_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``reason``, ``valid`` and the three parsed values (NULL unless valid).

    Built in stages so each JSON function runs once per row: the fields and
    keys first, then the reason from them, then the values from the reason.
    """
    b = F.col(body)
    staged = df.withColumns(
        {
            "_fields": F.from_json(b, _FIELD_SCHEMA, _STRICT_JSON),
            "_keys": F.json_object_keys(b),
            "_parses": is_json(b),
        }
    )
    raw = [F.col("_fields").getField(f) for f in FIELDS]
    staged = staged.withColumns({f"_raw_{f}": r for f, r in zip(FIELDS, raw)})
    staged = staged.withColumns({f"_num_{f}": F.col(f"_raw_{f}").try_cast("double") for f in FIELDS})
    present = [F.array_contains(F.col("_keys"), f) for f in FIELDS]
    numeric = [F.col(f"_raw_{f}").rlike(PLAIN_NUMBER) & finite(F.col(f"_num_{f}")) for f in FIELDS]
    reason = (
        F.when(b.isNull(), "null_body")
        .when(~F.col("_parses"), "not_json")
        .when(F.col("_keys").isNull(), "not_object")
        .when(~(present[0] & present[1] & present[2]), "missing_field")
        .when(F.col("_raw_recency").isNull() | F.col("_raw_frequency").isNull() | F.col("_raw_monetary").isNull(), "null_field")
        .when(~(numeric[0] & numeric[1] & numeric[2]), "not_number")
        .otherwise("ok")
    )
    staged = staged.withColumn("reason", reason).withColumn("valid", F.col("reason") == "ok")
    out = staged.withColumns({f: F.when(F.col("valid"), F.col(f"_num_{f}")) for f in FIELDS})
    return out.drop("_fields", "_keys", "_parses", *[f"_raw_{f}" for f in FIELDS], *[f"_num_{f}" for f in FIELDS])
