"""Fallback parsing for request bodies that Spark's JSON parser rejects.

Spark rejects some valid JSON: duplicate keys, deep nesting, and very long numbers, keys or strings.
Such bodies are normalized to a form Spark can parse, without changing the validation result.
"""

import hashlib
import json
import re
import sys

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spokewise.session import distribute_package

NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# An oversized key is replaced by this prefix plus a hash, and the original key becomes the value.
LONG_KEY_PREFIX = "\0long key "

_MAX_STRING_LENGTH = 1000
# Batch object, trip array, trip and field. Deeper values cannot affect the validation result.
_MAX_RETAINED_DEPTH = 4
_TOKEN_PATTERN = re.compile(
    r'"(?:[^"\\]++|\\.)*+"|[\[\]{}]|[^"\[\]{}]++|".*', re.DOTALL
)


def restated(body: Column) -> Column:
    """Normalize a body for Spark's parser. Returns null unless it is a single strict JSON value."""
    distribute_package(SparkSession.active())

    def normalize_batch(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_normalize_json(text) if text else None for text in bodies.to_pylist()],
            pa.string(),
        )

    return F.arrow_udf(normalize_batch, "string")(F.try_validate_utf8(body))


def _normalize_json(body: str) -> str | None:
    """Return the normalized JSON, or None if the body is invalid.

    Deeply nested values are validated innermost first and replaced by ``[]`` to limit recursion.
    """
    stack = [[]]
    try:
        for token in _TOKEN_PATTERN.findall(body):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 1:
                fragment = "".join(stack.pop())
                if len(stack) > _MAX_RETAINED_DEPTH:
                    _DECODER.decode(fragment)
                    fragment = "[]"
                stack[-1].append(fragment)
        return (
            json.dumps(_DECODER.decode("".join(stack[0]))) if len(stack) == 1 else None
        )
    except ValueError:
        return None


def _parse_clamped_float(text: str) -> float:
    return max(-sys.float_info.max, min(float(text), sys.float_info.max))


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _shorten_long_strings(fields: dict) -> dict:
    """Replace oversized keys and string values. A long string can only be valid if numeric."""
    shortened = {}
    for key, value in fields.items():
        if len(key) > _MAX_STRING_LENGTH:
            key, value = (
                LONG_KEY_PREFIX + hashlib.sha256(ascii(key).encode()).hexdigest(),
                key,
            )
        elif isinstance(value, str) and len(value) > _MAX_STRING_LENGTH:
            value = (
                _parse_clamped_float(value)
                if re.fullmatch(NUMBER_PATTERN, value)
                else "a long text"
            )
        shortened[key] = value
    return shortened


_DECODER = json.JSONDecoder(
    object_hook=_shorten_long_strings,
    parse_float=_parse_clamped_float,
    parse_int=_parse_clamped_float,
    parse_constant=_reject_constant,
)
