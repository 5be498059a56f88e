"""Stored JSON responses of the account and collection endpoints as typed records.

A body is parsed once into a variant, without a schema, so that a value of the wrong type is told
apart from a missing one: a quoted number or a fraction is not an integer, a quoted boolean is no
boolean. Names are case-sensitive, unknown fields are ignored, an absent field is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warchest.operators.records import first_reason
from warchest.schemas import ACCOUNTS, COLLECTIONS
from warchest.sources.records import (
    ACCOUNT_REQUIRED,
    ACCOUNT_UNSIGNED,
    COLLECTION_REQUIRED,
    COLLECTION_UNSIGNED,
    conform,
)

#: Per endpoint: fields of a record, those it must carry, those that may not be negative, and its name.
ENDPOINTS = {
    "account": (ACCOUNTS, ACCOUNT_REQUIRED, ACCOUNT_UNSIGNED, "organization_name"),
    "collection": (COLLECTIONS, COLLECTION_REQUIRED, COLLECTION_UNSIGNED, "name"),
}
#: Fields that hold any JSON and are kept as its text.
JSON_FIELDS = ("public_site_settings",)
OBJECT, ARRAY = "map<string,variant>", "array<variant>"
VARIANT_TYPES = {T.LongType(): "BIGINT", T.StringType(): "STRING", T.BooleanType(): "BOOLEAN"}


def known_endpoint() -> Column:
    return F.coalesce(F.col("endpoint").isin(*ENDPOINTS), F.lit(False))


def good_status() -> Column:
    return F.coalesce(F.col("status").between(200, 299), F.lit(False))


def parse_body(body: Column | str) -> Column:
    """The one JSON value that a text holds, as a variant; null for any other text.

    The parser stops after the first value. A field behind the body shows that nothing follows it.
    """
    whole = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit(',"complete":true}')))
    return F.when(F.try_variant_get(whole, "$.complete", "boolean"), F.try_variant_get(whole, "$.body", "variant"))


def _objects(body: Column) -> Column:
    """The objects of a body, one object or an array of them; null if it is anything else."""
    one = F.try_variant_get(body, "$", OBJECT)
    many = F.transform(F.try_variant_get(body, "$", ARRAY), lambda v: F.try_variant_get(v, "$", OBJECT))
    return F.when(one.isNotNull(), F.array(one)).when(F.forall(many, lambda v: v.isNotNull()), many)


def _is_type(value: Column, kind: T.DataType) -> Column:
    """Whether a value is absent, null or of exactly this type, at any depth."""
    absent = value.isNull() | F.is_variant_null(value)
    if kind in VARIANT_TYPES:
        return absent | (F.schema_of_variant(value) == VARIANT_TYPES[kind])
    if isinstance(kind, T.ArrayType):
        items = F.try_variant_get(value, "$", ARRAY)
        return absent | F.coalesce(F.forall(items, lambda v: _is_type(v, kind.elementType)), F.lit(False))
    fields = F.try_variant_get(value, "$", OBJECT)
    if isinstance(kind, T.MapType):
        good = F.forall(F.map_values(fields), lambda v: _is_type(v, kind.valueType))
    else:
        good = fields.isNotNull()
        for field in kind.fields:
            good = good & _is_type(fields[field.name], field.dataType)
    return absent | F.coalesce(good, F.lit(False))


def _typed(value: Column, field: T.StructField) -> Column:
    if field.name in JSON_FIELDS:
        return F.when(~F.is_variant_null(value), F.to_json(value))
    return F.try_variant_get(value, "$", field.dataType.simpleString())


def read_records(responses: DataFrame, endpoint: str) -> DataFrame:
    """Records of one endpoint's responses: response_id, fetched_at, pos, reason and the record's fields.

    ``pos`` counts a response's records from 0. A response that cannot be read is one row without ``pos``:
    ``bad_status`` or ``bad_body``. A record's ``reason`` is the first of ``bad_type`` (its fields are then all
    null), ``bad_id``, and what ``conform`` finds; null for a valid one.
    """
    schema, required, unsigned, _ = ENDPOINTS[endpoint]
    fields = [field for field in schema.fields if field.name != "fetched_at"]
    read = responses.filter(F.col("endpoint") == endpoint).select(
        "response_id", "fetched_at", good_status().alias("_status"),
        F.when(good_status(), _objects(parse_body("body"))).alias("_objects"))
    # a response without records is kept only if it could not be read
    found = read.select("response_id", "fetched_at", "_status", F.posexplode_outer("_objects").alias("pos", "_object"),
                        F.col("_objects").isNull().alias("_unread")).filter("_unread or pos is not null")
    right = F.lit(True)
    for field in fields:
        if field.name not in JSON_FIELDS:
            right = right & _is_type(F.col("_object")[field.name], field.dataType)
    records = found.withColumn("_right", right).select(
        "response_id", "fetched_at", "pos", "_status", "_unread", "_right",
        *[F.when(F.col("_right"), _typed(F.col("_object")[field.name], field)).alias(field.name) for field in fields])
    reason = first_reason([
        ("bad_status", ~F.col("_status")),
        ("bad_body", F.col("_unread")),
        ("bad_type", ~F.col("_right")),
        ("bad_id", F.col("id").isNull() | (F.col("id") < 0)),
    ])
    return conform(records, required, unsigned).select(
        "response_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
        F.coalesce(reason, F.get("reasons", 0)).alias("reason"), *[field.name for field in fields])


def response_report(responses: DataFrame) -> DataFrame:
    """Every record and every response that cannot be read: response_id, pos, endpoint, id, name, reason."""
    out = responses.filter(~known_endpoint()).select(
        "response_id", F.lit(None).cast("int").alias("pos"), "endpoint", F.lit(None).cast("long").alias("id"),
        F.lit(None).cast("string").alias("name"), F.lit("bad_endpoint").alias("reason"))
    for endpoint, (_, _, _, name) in ENDPOINTS.items():
        out = out.unionByName(read_records(responses, endpoint).select(
            "response_id", "pos", F.lit(endpoint).alias("endpoint"), "id", F.col(name).alias("name"), "reason"))
    return out
