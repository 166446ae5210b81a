"""Schema inference over landed documents, for feeds without an explicit schema.

Merging schemas is an aggregate: every task merges those of its documents,
and only the merged ones are exchanged.  No document is copied and nothing
but the schema reaches the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgecast.sources.landed import usable


def infer_feed_schema(landed: DataFrame) -> T.StructType:
    """One merged schema for all usable documents of a landed-file table that are objects.

    A field that is always null or has values of types that don't merge is a
    string.  Without documents the schema is empty.  A document that repeats
    a key within one object stops the job, as its type isn't clear.
    """
    objects = usable(landed).where(F.col("content").rlike(r"^\s*\{"))
    merged = objects.agg(F.schema_of_variant_agg(F.parse_json("content"))).first()[0]
    schema = _readable(T.DataType.fromDDL(re.sub(r"\bOBJECT<", "STRUCT<", merged)))
    return schema if isinstance(schema, T.StructType) and merged.startswith("OBJECT<") else T.StructType()


def _readable(data_type: T.DataType) -> T.DataType:
    """The type that the JSON reader gives such values."""
    if isinstance(data_type, T.StructType):
        return T.StructType([T.StructField(f.name, _readable(f.dataType)) for f in data_type.fields])
    if isinstance(data_type, T.ArrayType):
        return T.ArrayType(_readable(data_type.elementType))
    if isinstance(data_type, T.DecimalType):
        return T.DoubleType()
    return T.StringType() if isinstance(data_type, (T.NullType, T.VariantType)) else data_type


def schema_fields(schema: T.DataType, prefix: str = "") -> list[tuple[str, str]]:
    """Flatten a schema into (dotted path, type) pairs; array elements are marked with ``[]``."""
    out: list[tuple[str, str]] = []
    if isinstance(schema, T.StructType):
        for f in schema.fields:
            path = f"{prefix}.{f.name}" if prefix else f.name
            out.append((path, f.dataType.simpleString()))
            out.extend(schema_fields(f.dataType, path))
    elif isinstance(schema, T.ArrayType):
        out.extend(schema_fields(schema.elementType, f"{prefix}[]"))
    return out


def inferred_schema_table(spark: SparkSession, landed_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Per feed: every field path of the merged inferred schema with its type, plus the whole schema as DDL.

    Columns: feed, field, data_type, schema_ddl.
    """
    rows = []
    for feed, landed in landed_by_feed.items():
        schema = infer_feed_schema(landed)
        ddl = schema.simpleString()
        rows.extend((feed, path, dtype, ddl) for path, dtype in schema_fields(schema))
    return spark.createDataFrame(rows, "feed string, field string, data_type string, schema_ddl string")
