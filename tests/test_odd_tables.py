"""On tables with nulls, repeats and repeated keys, every accepted change is a fact or a reject."""

from __future__ import annotations

from pyspark.sql import functions as F

from payfacts.jobs import decode, facts


def test_accepted_changes_split_into_facts_and_rejects(spark, odd_dir):
    accepted = decode.accepted_payment_changes(spark, odd_dir).count()
    made = facts.payment_facts(spark, odd_dir).count()
    rejected = facts.invoice_rejects(spark, odd_dir).where(F.col("kind") == "payment").count()
    assert made + rejected == accepted


def test_withdrawal_changes_split_into_facts_and_rejects(spark, odd_dir):
    accepted = decode.accepted_withdrawal_changes(spark, odd_dir).count()
    made = facts.withdrawal_facts(spark, odd_dir).count()
    rejected = facts.withdrawal_rejects(spark, odd_dir).where(F.col("event_id").isNotNull()).count()
    assert made <= accepted <= made + rejected
