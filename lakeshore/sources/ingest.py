"""Ingest of JSON-array request bodies into a table, each request accepted or rejected whole.

A request is accepted when its method is exactly ``POST`` and its body is a JSON array of at least
one object whose only keys are ``id`` (a 32-bit integer, never null, text or fractional) and
``name`` (a string, null or absent). Every element becomes a row; a rejected request gives no row
and one reject record with its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_DDL = "id int, name string"
STRICT = {"allowSingleQuotes": "false"}
_INTEGER = r"^-?\d+$"
_NAME_NOT_STRING = r'"name"\s*:\s*[^"n\s]'


def is_one_json(text: Column, opening: str) -> Column:
    """Whether the text is exactly one JSON value that starts with the given bracket.

    Inside ``[text,1]`` a single value leaves exactly two elements."""
    items = F.from_json(F.concat(F.lit("["), text, F.lit(",1]")), "array<string>", {"allowSingleQuotes": "false"})
    return text.rlike(r"^\s*" + "\\" + opening) & F.coalesce(
        (F.size(items) == 2) & (F.get(items, F.lit(1)) == "1"), F.lit(False))


def _element_problem(elem: Column) -> Column:
    keys = F.json_object_keys(elem)
    record = F.from_json(elem, RECORD_DDL)
    id_text = F.get_json_object(elem, "$.id")
    return (F.when(keys.isNull(), F.lit("element_not_object"))
            .when(F.size(F.array_except(keys, F.array(F.lit("id"), F.lit("name")))) > 0, F.lit("unexpected_key"))
            .when(~F.array_contains(keys, F.lit("id")), F.lit("missing_id"))
            .when(id_text.isNull() | ~id_text.rlike(_INTEGER) | record["id"].isNull(), F.lit("bad_id"))
            .when(elem.rlike(_NAME_NOT_STRING), F.lit("bad_name")))


def classify_requests(requests: DataFrame) -> DataFrame:
    """Requests (exact repeats once) with ``_elements`` (raw element texts) and ``_reason`` (null if accepted)."""
    body = F.col("body")
    whole = is_one_json(body, "[")
    elements = F.from_json(body, "array<string>", STRICT)
    objects = F.from_json(body, "array<map<string,string>>", STRICT)
    problems = F.filter(F.transform(F.col("_elements"), _element_problem), lambda p: p.isNotNull())
    reason = (F.when(F.col("http_method") != F.lit("POST"), F.lit("method_not_post"))
              .when(body.isNull() | body.rlike(r"^\s*$"), F.lit("empty_body"))
              .when(~whole | F.col("_elements").isNull(), F.lit("not_json_array"))
              .when(F.size("_elements") == 0, F.lit("empty_array"))
              .when(objects.isNull(), F.lit("element_not_object"))
              .when(F.size(problems) > 0, problems[0]))
    return (requests.dropDuplicates()
            .withColumn("_elements", F.when(whole, elements))
            .withColumn("_reason", reason))


def accepted_records(classified: DataFrame) -> DataFrame:
    """One row per element of each accepted request: request id, position from 1, id and name."""
    ok = classified.where(F.col("_reason").isNull())
    return (ok.select("request_id", F.posexplode("_elements").alias("_pos", "_elem"))
            .select("request_id", (F.col("_pos") + 1).cast("int").alias("position"),
                    F.from_json("_elem", RECORD_DDL).alias("_r"))
            .select("request_id", "position", F.col("_r.id").alias("id"), F.col("_r.name").alias("name")))


def rejected_requests(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("_reason").isNotNull()).select("request_id", F.col("_reason").alias("reason"))


def ingest_json_arrays(requests: DataFrame, target: str, rejects: str) -> DataFrame:
    """Append accepted records to ``target`` and one reject row per rejected request to ``rejects``."""
    classified = classify_requests(requests).persist()
    records = accepted_records(classified)
    records.write.mode("append").parquet(target)
    rejected_requests(classified).write.mode("append").parquet(rejects)
    classified.unpersist()
    return records
