"""Column expressions: JSON access, chain literals, call arguments, packed text and keys."""

from chainlake.functions.chain import (
    call_arguments,
    chain_integer,
    cut_at_u,
    json_text,
    last_output_value,
    scale_down,
    vget,
)
from chainlake.functions.packed import packed_text

__all__ = [
    "call_arguments",
    "chain_integer",
    "cut_at_u",
    "json_text",
    "last_output_value",
    "packed_text",
    "scale_down",
    "vget",
]
