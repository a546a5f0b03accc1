"""Text packed into an unsigned integer, as the token registry stores names and symbols.

The decimal digits of the integer (up to 39 digits for a u128) are folded into five
32-bit limbs with Spark's ``aggregate``, printed as hex, stripped of leading zero bytes
and read as UTF-8.  Invalid UTF-8 gives NULL.  Everything runs as JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIMBS = 5  # 160 bits: room for any 39-digit decimal
_MASK = 4294967295


def _limbs_sql(digits: str) -> str:
    """SQL folding a digit string into big-endian 32-bit limbs (array<bigint>)."""
    init = "array(" + ", ".join(["0L"] * _LIMBS) + ")"
    # One digit: multiply every limb by 10 and add the digit, carrying from the lowest limb up.
    step = (
        f"aggregate(sequence({_LIMBS - 1}, 0, -1), "
        "named_struct('limbs', acc, 'carry', cast(d as bigint)), "
        "(st, i) -> named_struct("
        f"'limbs', transform(st.limbs, (x, j) -> if(j = i, (x * 10 + st.carry) & {_MASK}, x)), "
        "'carry', shiftright(st.limbs[i] * 10 + st.carry, 32)), "
        "st -> st.limbs)"
    )
    return (
        f"aggregate(transform(split({digits}, ''), c -> cast(c as int)), {init}, (acc, d) -> {step})"
    )


def packed_text(column: str) -> Column:
    """Big-endian bytes of the decimal integer in ``column``, read as UTF-8; NULL if invalid.

    ``column`` names a string column of digits (for example ``5526356`` gives ``TST``).
    Values that are not 1 to 39 digits give NULL.
    """
    digits = f"`{column}`"
    hex_text = f"concat_ws('', transform({_limbs_sql(digits)}, l -> lpad(hex(l), 8, '0')))"
    raw = f"regexp_replace({hex_text}, '^(00)+', '')"
    text = f"cast(unhex({raw}) as string)"
    return F.expr(
        f"CASE WHEN {digits} RLIKE '^[0-9]{{1,39}}$' AND is_valid_utf8({text}) THEN {text} END"
    )
