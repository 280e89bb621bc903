"""Payer enrichment: payment tool, client and contact details, mobile and recurrent flags.

Only a ``payment_resource`` payer contributes IP, fingerprint, e-mail and phone;
the contact details of a ``customer`` payer are deliberately not read. Text is
copied exactly, without trimming or case changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payfacts.functions.unions import union_tag

PAYER_ARMS = ("payment_resource", "customer", "recurrent")
TOOL_ARMS = ("bank_card", "other")

# Column names produced by payer_columns(), in output order.
TOOL_COLUMNS = (
    "tool_type",
    "card_token",
    "card_payment_system",
    "card_bin",
    "card_last_digits",
    "card_issuer_country",
    "card_bank_name",
    "card_category",
    "card_token_provider",
    "other_kind",
)
CLIENT_COLUMNS = ("ip", "fingerprint", "email", "phone")


def payment_tool(payer: Column) -> Column:
    """The tool of a resource payer, else a customer's, else a recurrent payer's; null otherwise."""
    resource = payer["payment_resource"]["resource"]
    return (
        F.when(resource.isNotNull(), resource["payment_tool"])
        .when(payer["customer"].isNotNull(), payer["customer"]["payment_tool"])
        .when(payer["recurrent"].isNotNull(), payer["recurrent"]["payment_tool"])
    )


def payer_columns(payer: Column) -> dict[str, Column]:
    """Flat payer columns of a fact, keyed by output name."""
    tool = payment_tool(payer)
    card = tool["bank_card"]
    resource = payer["payment_resource"]
    client = resource["resource"]["client_info"]
    contact = resource["contact_info"]
    return {
        "payer_type": union_tag(payer, PAYER_ARMS),
        "has_tool": tool.isNotNull(),
        "tool_type": union_tag(tool, TOOL_ARMS),
        "card_token": card["token"],
        "card_payment_system": card["payment_system"]["id"],
        "card_bin": card["bin"],
        "card_last_digits": card["last_digits"],
        "card_issuer_country": card["issuer_country"],
        "card_bank_name": card["bank_name"],
        "card_category": card["category"],
        "card_token_provider": card["token_provider"],
        "other_kind": tool["other"]["kind"],
        "ip": client["ip_address"],
        "fingerprint": client["fingerprint"],
        "email": contact["email"],
        "phone": contact["phone_number"],
        "mobile": F.coalesce(card["token_provider"].isNotNull(), F.lit(False)),
        "recurrent": F.coalesce(payer["customer"].isNotNull() | payer["recurrent"].isNotNull(), F.lit(False)),
    }


def provider_columns(route: Column, payer: Column) -> dict[str, Column]:
    """Provider info of an invoice fact.

    Route ids as decimal text, both 'UNKNOWN' without a route; country is the
    card's issuer country, 'UNKNOWN' for a card without one, null for other tools.
    """
    card = payment_tool(payer)["bank_card"]
    has_route = route.isNotNull()
    return {
        "provider_id": F.when(has_route, route["provider"]["id"].cast("string")).otherwise(F.lit("UNKNOWN")),
        "terminal_id": F.when(has_route, route["terminal"]["id"].cast("string")).otherwise(F.lit("UNKNOWN")),
        "country": F.when(card.isNotNull(), F.coalesce(card["issuer_country"], F.lit("UNKNOWN"))),
    }
