"""Chain constants shared by the decoders.

Values here must equal what the published tables were built with, so they are
stated plainly in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

# Program of the native credit token.
NATIVE_PROGRAM = "credits.aleo"
# Program of the token registry.
TOKEN_PROGRAM = "token_registry.aleo"
# Token id under which the native credit token is registered.
NATIVE_TOKEN_ID = "3443843282313283355522573239085696902919850365217539366784739393210722344986field"

# The five transfer functions shared by both programs.
TRANSFER_FUNCTIONS = (
    "transfer_public",
    "transfer_public_as_signer",
    "transfer_private",
    "transfer_private_to_public",
    "transfer_public_to_private",
)

# Argument positions of (sender, receiver, amount) in native transfers; None is private.
NATIVE_POSITIONS = {
    "transfer_public": (0, 1, 2),
    "transfer_public_as_signer": (0, 1, 2),
    "transfer_private_to_public": (None, 0, 1),
    "transfer_public_to_private": (0, None, 1),
    "transfer_private": (None, None, None),
}

# Argument positions of (token_id, sender, receiver, amount) in registry transfers.
TOKEN_POSITIONS = {
    "transfer_public": (0, 1, 3, 2),
    "transfer_public_as_signer": (0, 1, 3, 2),
    "transfer_private_to_public": (0, None, 1, 2),
    "transfer_public_to_private": (0, 2, None, 1),
    "transfer_private": (None, None, None, None),
}

# Native token row added to the token registry: name, symbol, decimals.
NATIVE_TOKEN_NAME = "Aleo"
NATIVE_TOKEN_SYMBOL = "ALEO"
NATIVE_TOKEN_DECIMALS = 6

# Exchange programs: prefix of every exchange program and the compliance report call.
EXCHANGE_PROGRAM_PREFIX = "arcn"
EXCHANGE_REPORT_PROGRAM = "arcn_compliance_v1.aleo"
EXCHANGE_REPORT_FUNCTION = "report"
EXCHANGE_PLATFORM = "Arcane Finance"

# Built-in genesis program: id, edition, block, timestamp (UTC).
GENESIS_PROGRAM_ID = "credits.aleo"
GENESIS_TIMESTAMP = "2024-09-04 15:00:00"

# Name of network 0, the only named network.
MAINNET_NAME = "mainnet"

# Chain name used by the cross-chain label and price feeds, and the price symbol.
CHAIN_NAME = "aleo"
CHAIN_ASSET_ID = "aleo"
CHAIN_ASSET_NAME = "Aleo"
PRICE_SYMBOL = "ALEO"

# Request path prefix of the block fetch service; heights are appended in decimal.
REQUEST_PATH_PREFIX = "{Service}/block/"
# Most block requests planned per ingest run.
REQUEST_LIMIT = 16000
# Heights per request partition (block_number rounded to this multiple).
REQUEST_PARTITION = 10000

# Text hashed in place of NULL by surrogate keys.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Default early bound when a refresh input has no changes.
EARLY_BOUND = "2024-09-04 00:00:00"

# Microcredits per credit.
MICRO = 1_000_000


@dataclass(frozen=True)
class Lookbacks:
    """Overlaps of the incremental cursors, in minutes, and the raw-file lookback in days."""

    chain_minutes: int = 5
    dimension_minutes: int = 0
    raw_days: int = 3


LOOKBACKS = Lookbacks()
