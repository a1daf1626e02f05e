"""Typed fields from JSON text, with exact JSON-type checks.

A line is parsed once into a VARIANT with ``try_parse_json`` (null when the text is
not valid JSON). Each field is then taken only when its JSON type is the expected
one, so ``"cid": "48"`` gives a null integer instead of failing the whole record
or being coerced. Everything stays inside Spark's code-generated expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# schema_of_variant names of JSON numbers that are written without a fraction or
# exponent (integers) and of JSON numbers in general.
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FRACTION_PREFIXES = ("DECIMAL", "DOUBLE", "FLOAT")


def parse_object(text: Column | str) -> Column:
    """VARIANT of ``text`` when it is one JSON object (surrounding blanks allowed), else null.

    Text that starts with '{' and ends with '}' (blanks aside) and parses as JSON is an
    object; other text is rejected before it is parsed, including an object followed
    by more text, which the parser alone would accept.
    """
    t = F.col(text) if isinstance(text, str) else text
    core = F.trim(t, F.lit(" \t\r\n"))
    # The parser stops after the first value. In a list before a closing mark, text that
    # holds anything else is no longer valid, or puts another value in the mark's place.
    listed = F.try_parse_json(F.concat(F.lit("["), core, F.lit(',"end"]')))
    alone = F.try_variant_get(listed, "$[1]", "string") == "end"
    last = F.try_variant_get(listed, "$[2]", "string").isNull()
    return F.when(core.startswith("{") & core.endswith("}") & alone & last,
                  F.try_variant_get(listed, "$[0]", "variant"))


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def string_field(v: Column, path: str) -> Column:
    """The JSON string at ``path``; null when missing, null or of another JSON type."""
    return F.when(_kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def integer_field(v: Column, path: str, spark_type: str = "bigint") -> Column:
    """The JSON integer at ``path`` as ``spark_type``; null when missing, text, fractional
    or out of range for the type."""
    return F.when(_kind(v, path).isin(*_INTEGER_TYPES), F.try_variant_get(v, path, spark_type))


def number_field(v: Column, path: str) -> Column:
    """The JSON number at ``path`` as DOUBLE; null when missing or not a number."""
    kind = _kind(v, path)
    is_number = kind.isin(*_INTEGER_TYPES)
    for prefix in _FRACTION_PREFIXES:
        is_number = is_number | kind.startswith(prefix)
    return F.when(is_number, F.try_variant_get(v, path, "double"))


def array_size(v: Column, path: str) -> Column:
    """Number of elements of the JSON array at ``path``; null when it is not an array."""
    return F.when(_kind(v, path).startswith("ARRAY<"),
                  F.size(F.try_variant_get(v, path, "array<variant>")))


def evaluate_once(df, keep: list[str], columns: dict[str, Column]):
    """``df`` projected to ``keep`` plus computed ``columns``, each evaluated once per row.

    Catalyst moves a filter below the projection that defines the columns it uses and
    substitutes their expressions, so a filter on a parsed JSON field would parse the
    text a second time. A one-element ``inline`` is a generator, which filters are not
    pushed through, so the parse runs once and later filters read its result.
    """
    fields = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(fields)))
