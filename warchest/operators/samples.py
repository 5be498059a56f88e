"""Samples of stored JSON that are safe to share: every value masked, the shape kept.

Field order and unknown fields must survive, which neither a schema nor a variant keeps, so each
body is walked as it is written.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warchest.operators.leaks import ANY_RULE, rule_hits
from warchest.operators.masking import DEFAULT_FAKE_FILENAME, fake_string

_fake = lru_cache(maxsize=10_000)(fake_string)


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def mask_json(text: str | None, fake_filename: str = DEFAULT_FAKE_FILENAME) -> str | None:
    """The JSON text with every value masked by the name of the field around it; null if it is no JSON.

    Strings get the fake text of that name, numbers 0 (1 for ``count``), booleans false; nulls stay. An array
    keeps its first element. A ``metadata`` object keeps its first value under ``fake_metadata``; other
    objects keep all fields in their order.
    """

    def mask(value: object, field: str) -> object:
        if isinstance(value, str):
            return _fake(field, fake_filename)
        if isinstance(value, bool):
            return False
        if isinstance(value, int):
            return 1 if field == "count" else 0
        if isinstance(value, list):
            return [mask(item, field) for item in value[:1]]
        if isinstance(value, dict):
            if field == "metadata":
                return {"fake_metadata": mask(item, "fake_metadata") for item in list(value.values())[:1]}
            return {name: mask(item, name) for name, item in value.items()}
        return value

    zero = lambda digits: 0
    try:
        value = json.loads(text or "", parse_int=zero, parse_float=zero, parse_constant=_no_number)
        masked = json.dumps(mask(value, ""), ensure_ascii=False, separators=(",", ":"))
    except (ValueError, RecursionError):  # a text nested beyond a thousand levels counts as no JSON
        return None
    return masked.encode("utf-8", "replace").decode()


def masked_json(body: Column | str, fake_filename: str = DEFAULT_FAKE_FILENAME) -> Column:
    """``mask_json`` of a text column."""

    def mask(column: pa.Array) -> pa.Array:
        return pa.array([mask_json(text.as_py(), fake_filename) for text in column], pa.string())

    return F.arrow_udf(mask, "string")(body)


def sample_leaks(samples: DataFrame, column: str, table: str) -> DataFrame:
    """What the leak rules find in any string of JSON texts, field names included: table, path, rule, value.

    No rule matches across a quotation mark, so the pieces between them are looked at.
    """
    pieces = samples.select(F.explode(F.split(column, '"')).alias("value")).filter(F.col("value").rlike(ANY_RULE))
    return pieces.select("value", F.explode(rule_hits(F.col("value"))).alias("rule")).distinct().select(
        F.lit(table).alias("table"), F.lit(column).alias("path"), "rule", "value")
