"""Fallback parser for response bodies that Spark's JSON parser rejects.

Spark rejects very long numbers, very long field names and very deep nesting, even in fields that are not selected.
"""

import json
import re
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wardledger.storage.shipping import ship_package

GROUPS_TYPE = pa.map_(pa.string(), pa.map_(pa.string(), pa.list_(pa.int64())))
STRING_OR_BRACKET_PATTERN = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[\[\]{}])', re.DOTALL)

# Nesting levels: root object, groups, age band, ID list.
ID_NESTING_DEPTH = 4


def parse_groups_in_python(spark: SparkSession, payload: Column) -> Column:
    """Parse a payload like ``patient_groups``, without size or depth limits. Slower, as it uses a Python UDF."""
    ship_package(spark)

    @F.arrow_udf("map<string, map<string, array<bigint>>>")
    def parse(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [parse_groups(body.as_py() or "") for body in bodies], GROUPS_TYPE
        )

    return parse(F.make_valid_utf8(payload))


def parse_groups(body: str) -> dict[str, dict[str, list[int]]] | None:
    """Return IDs by age band and gender, or None unless the body is one JSON object with valid ``groups``."""
    try:
        groups = _decode_json(_prune_nested_json(body))["groups"]
        return {
            band: {gender: _parse_ids(ids) for gender, ids in ids_by_gender.items()}
            for band, ids_by_gender in groups.items()
        }
    except (ValueError, LookupError, TypeError, AttributeError):
        return None


def _parse_ids(values: object) -> list[int]:
    if not isinstance(values, list) or not all(
        isinstance(n, Decimal) and -(2**63) <= n < 2**63 for n in values
    ):
        raise ValueError("not a list of 64-bit whole numbers")
    return list(map(int, values))


def _prune_nested_json(body: str) -> str:
    """Validate arrays and objects nested deeper than the ID lists, innermost first, and replace them with ``[]``."""
    stack: list[list[str]] = [[]]
    for token in STRING_OR_BRACKET_PATTERN.split(body):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}"):
            fragment = "".join(stack.pop())
            if len(stack) > ID_NESTING_DEPTH:
                _decode_json(fragment)
                fragment = "[]"
            stack[-1].append(fragment)
    (root_tokens,) = stack
    return "".join(root_tokens)


def _decode_json(text: str) -> object:
    """Decode JSON, reading integers of any length as decimals. ``int`` rejects NaN and Infinity (invalid JSON)."""
    return json.loads(text, parse_int=Decimal, parse_constant=int)
