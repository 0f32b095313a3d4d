"""The six event validation rules. A null value fails the rule that checks it."""

from typing import NamedTuple

from shoptrail.schema import DEVICE_TYPES, EVENT_TYPES, PRODUCT_EVENT_TYPES

CORRUPT = "CORRUPT"
UNREADABLE = "UNREADABLE"


class ValidationRule(NamedTuple):
    """A Spark SQL predicate, ``holds``, that must be true for every event matching ``applies``."""

    code: str
    holds: str
    applies: str = "true"


_UUID_PATTERN = r"\A[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"
_IS_PRODUCT_EVENT_SQL = f"event_type IN {PRODUCT_EVENT_TYPES}"

VALIDATION_RULES = (
    ValidationRule("V1", f"event_id RLIKE r'{_UUID_PATTERN}'"),
    ValidationRule("V2", "event_timestamp IS NOT NULL"),
    ValidationRule("V3", "product_price > 0", applies=_IS_PRODUCT_EVENT_SQL),
    ValidationRule(
        "V4", "quantity > 0 AND quantity = sent_quantity", applies=_IS_PRODUCT_EVENT_SQL
    ),
    ValidationRule("V5", f"event_type IN {EVENT_TYPES}"),
    ValidationRule("V6", f"device_type IN {DEVICE_TYPES}"),
)

# SQL expression for the space-separated codes of an event's failed rules, in ascending order. Besides the
# event columns, it requires ``sent_quantity``: the quantity before it was truncated to an int.
FAILED_RULES_SQL = "concat_ws(' ', {})".format(
    ", ".join(
        f"IF(({rule.applies}) AND ({rule.holds}) IS NOT TRUE, '{rule.code}', NULL)"
        for rule in VALIDATION_RULES
    )
)
