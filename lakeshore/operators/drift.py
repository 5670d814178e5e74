"""Which fields and JSON types messages really hold, whatever schema they are expected to have."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.clickstream import CORRUPT_COLUMN, PARSE_OPTIONS, enclosed, payload_text

_OPEN_DDL = f"payload map<string, variant>, _end int, {CORRUPT_COLUMN} string"
_KINDS = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def json_type(value: Column) -> Column:
    """The JSON type of a variant value."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in _KINDS.items() for x in pair]), kind), F.lit("number"))


def payload_fields(text: Column) -> Column:
    """The distinct (field, json_type) pairs of a text that is exactly one JSON object; null for other text.

    Names aren't known beforehand, so the object is read as a map of untyped values. An object that repeats a
    name inside a nested object can't be read this way and gives null too."""
    whole = enclosed(text)
    parsed = F.from_json(whole, _OPEN_DDL, PARSE_OPTIONS)
    pairs = F.transform(F.map_entries(parsed["payload"]), lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("json_type")))
    single = text.rlike(r"^\s*\{") & parsed["_end"].isNotNull() & parsed[CORRUPT_COLUMN].isNull() & (F.size(F.json_object_keys(whole)) == 2)
    return F.when(single, F.array_distinct(pairs))


def schema_drift(messages: DataFrame, expected: Mapping[str, str], value: str = "value", at: str = "timestamp") -> DataFrame:
    """One row per field and JSON type that arrives in the messages' JSON objects.

    ``expected`` maps field names to Spark types. ``status`` is ``unknown`` for a field it lacks, ``wrong_type``
    where the JSON type can't fill the Spark type, else ``expected``. Messages of any other shape are left out.
    Each task sends on one row for each pair it meets, so a frequent field is no hot key.
    """
    pairs = messages.select(F.col(at).alias("_at"), F.explode(payload_fields(payload_text(value))).alias("_f"))
    seen = pairs.groupBy("_f.field", "_f.json_type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("_at").alias("first_seen"), F.max("_at").alias("last_seen"))
    kind, wants = F.col("json_type"), F.element_at(F.create_map(*[F.lit(x) for pair in expected.items() for x in pair]), F.col("field"))
    fits = (kind == "null") | (kind == F.when(wants == "string", F.lit("string")).otherwise(F.lit("number")))
    return seen.withColumn("status", F.when(wants.isNull(), F.lit("unknown")).when(fits, F.lit("expected")).otherwise(F.lit("wrong_type")))
