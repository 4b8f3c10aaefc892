"""Validation rules that determine which events can be stored.

Business rules define a semantically valid event. Table constraints define what the event table
accepts; checking them in Spark quarantines a single record that would otherwise fail an entire
database write.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.values import (
    UUID_PATTERN,
    canonical_id,
    matching_condition_names,
)
from eventweir.schema import PURCHASE, VIEW

REJECTED_BY_VALIDATION = "validation"
REJECTED_BY_CONSTRAINT = "constraint"
MAX_EVENT_TYPE_LENGTH = 20


@dataclass(frozen=True)
class Rule:
    """A rule that is violated when the SQL predicate ``broken_when`` is true (null passes)."""

    reason: str
    broken_when: str


BUSINESS_RULES = (
    Rule("missing_user_id", "user_id IS NULL"),
    Rule("missing_event_type", "event_type IS NULL"),
    Rule("missing_event_timestamp", "event_timestamp IS NULL"),
    Rule("missing_price", f"event_type = '{PURCHASE}' AND price IS NULL"),
)

TABLE_CONSTRAINTS = (
    Rule("null_event_id", "event_id IS NULL"),
    Rule("bad_event_id", f"event_id NOT RLIKE r'{UUID_PATTERN}'"),
    Rule("null_product_id", "product_id IS NULL"),
    Rule("unknown_event_type", f"event_type NOT IN ('{VIEW}', '{PURCHASE}')"),
    Rule("long_event_type", f"char_length(event_type) > {MAX_EVENT_TYPE_LENGTH}"),
)


def reasons(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated reasons for the rules a row violates, in rule order."""
    return matching_condition_names(
        {rule.reason: F.expr(rule.broken_when) for rule in rules}
    )


def passes_rules(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true if a row passes every rule. Never null."""
    is_valid = F.lit(True)
    for rule in rules:
        is_valid &= ~F.expr(rule.broken_when).eqNullSafe(True)
    return is_valid


def with_validity(
    events: DataFrame, rules: Sequence[Rule] = BUSINESS_RULES
) -> DataFrame:
    """Add a non-null ``is_valid`` flag, and the failure ``reasons`` for invalid rows."""
    return events.withColumns(
        {"is_valid": passes_rules(rules), "reasons": reasons(rules)}
    )


def split_by_validity(
    events: DataFrame, rules: Sequence[Rule] = BUSINESS_RULES
) -> tuple[DataFrame, DataFrame]:
    """Split ``events`` into valid and invalid rows, adding ``is_valid`` and ``reasons``.

    Every row appears in exactly one of the two outputs.
    """
    validated = with_validity(events, rules)
    return validated.filter(F.col("is_valid")), validated.filter(~F.col("is_valid"))


def with_canonical_ids(events: DataFrame) -> DataFrame:
    """Normalize UUID event ids to the table's format so duplicates match regardless of case."""
    return events.withColumn("event_id", canonical_id("event_id"))


def with_rejection_reasons(
    events: DataFrame, rules: Sequence[Rule] = BUSINESS_RULES
) -> DataFrame:
    """Add ``rejected_by`` and all rejection ``reasons``. Both are null for accepted rows."""
    rejected_by = F.when(~passes_rules(rules), REJECTED_BY_VALIDATION).when(
        ~passes_rules(TABLE_CONSTRAINTS), REJECTED_BY_CONSTRAINT
    )
    all_reasons = F.when(~is_accepted(), reasons([*rules, *TABLE_CONSTRAINTS]))
    return events.withColumn("rejected_by", rejected_by).withColumn(
        "reasons", all_reasons
    )


def is_accepted() -> Column:
    """Return a predicate for rows that can be stored. Requires the ``rejected_by`` column."""
    return F.col("rejected_by").isNull()
