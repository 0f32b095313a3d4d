"""PII masking for email and IP addresses in free text."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, regexp_replace, when

from shoptrail.functions.numbers import as_column

# Anchor each match to the start of a run of local-part characters or the end of the previous match.
# This finds the same addresses as trying every position, in linear instead of quadratic time.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._+-]))[A-Za-z0-9._+-]++(?:@|%40)[A-Za-z0-9.-]++"
_IP_PATTERN = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"


def _mask_emails(text: Column | str) -> Column:
    text = as_column(text)
    may_match = text.contains("@") | text.contains("%40")
    return when(may_match, regexp_replace(text, _EMAIL_PATTERN, "[email]")).otherwise(
        text
    )


def mask_addresses(text: Column | str) -> Column:
    """Replace each email address with ``[email]``, then each IP address with ``[ip]``."""
    return regexp_replace(_mask_emails(text), _IP_PATTERN, "[ip]")


def count_emails(text: Column | str) -> Column:
    """Count the email addresses that :func:`mask_addresses` replaces."""
    return regexp_count(text, lit(_EMAIL_PATTERN))


def count_ips(text: Column | str) -> Column:
    """Count the IP addresses that are not part of an email address."""
    return regexp_count(_mask_emails(text), lit(_IP_PATTERN))
