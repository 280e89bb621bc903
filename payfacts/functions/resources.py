"""Normalisation of payout destinations and wallet accounts into the fact shapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payfacts.functions.unions import union_tag

RESOURCE_ARMS = ("bank_card", "crypto_wallet", "digital_wallet")
# Card defaults applied when a destination card lacks the field.
DEFAULT_PAYMENT_SYSTEM = "visa"
UNKNOWN = "UNKNOWN"

DESTINATION_COLUMNS = (
    "resource_type",
    "card_token",
    "card_payment_system",
    "card_bin",
    "card_last_digits",
    "card_issuer_country",
    "card_bank_name",
    "card_category",
    "crypto_id",
    "crypto_currency",
    "digital_id",
    "digital_provider",
)
ACCOUNT_COLUMNS = ("account_id", "account_identity", "account_currency")


def destination_columns(resource: Column) -> dict[str, Column]:
    """Flat destination resource columns; all null when no arm is set.

    A card keeps token, issuer country, bank name and category; the payment
    system defaults to 'visa'; BIN and last digits default to 'UNKNOWN', and
    last digits carry the whole masked PAN. Cardholder name and card type are
    not carried.
    """
    kind = union_tag(resource, RESOURCE_ARMS)
    card = resource["bank_card"]["bank_card"]
    crypto = resource["crypto_wallet"]["crypto_wallet"]
    digital = resource["digital_wallet"]["digital_wallet"]
    is_card = kind == "bank_card"
    is_crypto = kind == "crypto_wallet"
    is_digital = kind == "digital_wallet"
    return {
        "resource_type": kind,
        "card_token": F.when(is_card, card["token"]),
        "card_payment_system": F.when(is_card, F.coalesce(card["payment_system"]["id"], F.lit(DEFAULT_PAYMENT_SYSTEM))),
        "card_bin": F.when(is_card, F.coalesce(card["bin"], F.lit(UNKNOWN))),
        "card_last_digits": F.when(is_card, F.coalesce(card["masked_pan"], F.lit(UNKNOWN))),
        "card_issuer_country": F.when(is_card, card["issuer_country"]),
        "card_bank_name": F.when(is_card, card["bank_name"]),
        "card_category": F.when(is_card, card["category"]),
        "crypto_id": F.when(is_crypto, crypto["id"]),
        "crypto_currency": F.when(is_crypto, crypto["currency"]),
        "digital_id": F.when(is_digital, digital["id"]),
        "digital_provider": F.when(is_digital & digital["data"]["webmoney"].isNotNull(), F.lit("webmoney")),
    }


def account_columns(account: Column) -> dict[str, Column]:
    """Wallet account id, identity and currency code, copied exactly."""
    return {
        "account_id": account["id"],
        "account_identity": account["identity"],
        "account_currency": account["currency"]["symbolic_code"],
    }


def normalized_destinations(destinations):
    """One row per destination in the fact's resource shape."""
    cols = destination_columns(F.col("resource"))
    return destinations.select("destination_id", *[cols[c].alias(c) for c in DESTINATION_COLUMNS])


def normalized_wallets(wallets):
    """One row per wallet in the fact's account shape, with a completeness flag."""
    cols = account_columns(F.col("account"))
    complete = F.col("account").isNotNull() & cols["account_id"].isNotNull() & cols["account_currency"].isNotNull()
    return wallets.select(
        "wallet_id",
        *[cols[c].alias(c) for c in ACCOUNT_COLUMNS],
        complete.alias("complete"),
    )
