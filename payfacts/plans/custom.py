"""Facts that a user defines: a path into payment changes, a condition and columns of their own.

The rule names where its value stands inside the payload of a payment change and
the value's type, which is added to the declared payload schema. Changes that
meet the condition are then resolved against the invoice state as of their event,
like the changes behind payment facts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from payfacts.operators.changes import PAYLOAD, PAYMENT
from payfacts.plans.invoice import LINEAGE, UNKNOWN_PAYMENT_TOOL, InvoicePipeline
from payfacts.schemas import invoice_payload_with


@dataclass(frozen=True)
class FactRule:
    """What makes a payment change a fact, and what the fact says.

    ``condition`` and the functions in ``columns`` take the value at ``path``.
    """

    path: str
    value_type: DataType
    columns: Mapping[str, Callable[[Column], Column]]
    condition: Callable[[Column], Column] = Column.isNotNull
    needs_payment_tool: bool = False


class CustomFacts(InvoicePipeline):
    """The invoice dataflow for one rule; options are those of the invoice pipeline."""

    def __init__(self, records: DataFrame, rule: FactRule, **options):
        super().__init__(records, payload_schema=invoice_payload_with(rule.path.split("."), rule.value_type), **options)
        self.rule = rule

    def is_wanted(self) -> Column:
        return self.rule.condition(F.col(f"{PAYLOAD}.{self.rule.path}"))

    @property
    def accepted(self) -> DataFrame:
        value = F.col(f"{PAYLOAD}.{self.rule.path}")
        own = F.struct(*[make(value).alias(name) for name, make in self.rule.columns.items()])
        return self.wanted.where(self.is_wanted()).drop("record_reason").withColumns({"kind": F.lit(PAYMENT), "own": own})

    def _reason(self) -> Column:
        reason = F.col("reject_reason")
        return reason if self.rule.needs_payment_tool else F.nullif(reason, F.lit(UNKNOWN_PAYMENT_TOOL))

    def custom_facts(self, *columns: str) -> DataFrame:
        """The facts: where the change stood, id and time, the rule's columns, then payment fact ``columns``."""
        return self.enriched.where(self._reason().isNull()).select(*LINEAGE, "id", "event_time", "own.*", *columns)

    def change_rejects(self) -> DataFrame:
        """Changes that meet the rule but have no invoice or payment."""
        return super().change_rejects().where(self._reason().isNotNull())
