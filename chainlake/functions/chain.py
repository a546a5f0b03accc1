"""Expressions over parsed block JSON (Spark variants) and chain literals.

Chain values keep a type suffix in text (``5u64``, ``7u128``, ``9field``).  Amounts are
read as exact decimals; identifiers stay text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Argument list of a call's future output: the shortest text between ``arguments: [`` and
# the next ``]``, case-insensitive and across line breaks.
ARGUMENTS_PATTERN = r"(?si)arguments:\s*\[(.*?)\]"
INTEGER_PATTERN = r"^-?[0-9]+$"


def vget(v: Column | str, path: str, type_: str = "variant") -> Column:
    """Typed field of a variant; NULL when absent or of another shape."""
    return F.try_variant_get(v if isinstance(v, Column) else F.col(v), path, type_)


def json_text(v: Column) -> Column:
    """A variant as JSON text; NULL when absent or JSON null."""
    return F.when(v.isNotNull() & ~F.is_variant_null(v), F.to_json(v))


def last_output_value(outputs: Column) -> Column:
    """``value`` of the last element of a call's output array (array<variant>)."""
    return vget(F.try_element_at(outputs, F.lit(-1)), "$.value", "string")


def call_arguments(value: Column) -> Column:
    """Argument list of a call, read from the text of its last output.

    Captures the bracketed list after ``arguments:``, removes white space, then brackets,
    then one trailing ``u64``, and splits on commas.  No match gives NULL, so every
    argument read from it is NULL.
    """
    inner = F.regexp_extract(value, ARGUMENTS_PATTERN, 1)
    cleaned = F.regexp_replace(F.regexp_replace(inner, r"\s", ""), r"[\[\]]", "")
    cleaned = F.regexp_replace(cleaned, r"u64$", "")
    return F.when(value.rlike(ARGUMENTS_PATTERN), F.split(cleaned, ","))


def chain_integer(text: Column, suffix: str | None = None, precision: int = 38) -> Column:
    """Exact integer of a chain literal: drop ``suffix`` (once, at the end), NULL unless digits.

    Values beyond 38 digits do not fit a decimal and give NULL.
    """
    body = F.regexp_replace(text, f"{suffix}$", "") if suffix else text
    return F.when(body.rlike(INTEGER_PATTERN), (body).try_cast(f"decimal({precision},0)"))


def cut_at_u(text: Column) -> Column:
    """Text before the first ``u`` (the type suffix of an integer literal)."""
    return F.split_part(text, F.lit("u"), F.lit(1))


def scale_down(amount: Column, digits: int = 6, scale: int = 6) -> Column:
    """``amount / 10**digits`` exactly, as decimal(38, scale).

    Amounts too long to carry ``scale`` decimals before the division are divided as integers.
    """
    unit = F.lit(10**digits).cast("decimal(20,0)")
    divided = [(amount.try_cast(f"decimal(38,{s})") / unit).try_cast(f"decimal(38,{scale})") for s in (scale, 0)]
    return F.coalesce(*divided)


def arg(args: Column, position: int | None) -> Column:
    """Argument at a 0-based position, NULL for a private (None) position or out of range."""
    if position is None:
        return F.lit(None).cast("string")
    return F.get(args, position)


def input_value(inputs: Column, position: int) -> Column:
    """``value`` of the input at a 0-based position of an array<variant>."""
    return vget(F.get(inputs, position), "$.value", "string")
