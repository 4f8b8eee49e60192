"""Derived keys: idempotency keys for the provider and normalised contact details."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_SEPARATOR = "\x1f"
# Minimum length of a local number, and maximum length of an international number under E.164.
MIN_PHONE_DIGITS = 7
MAX_PHONE_DIGITS = 15


def campaign_key(campaign_id: Column, renter_id: Column) -> Column:
    """Return an idempotency key for a campaign and renter that is stable across run dates."""
    return F.sha2(F.concat(campaign_id, renter_id), 256)


def daily_key(
    campaign_id: Column, renter_id: Column, run_date: date | Column
) -> Column:
    """Return an idempotency key for a campaign, renter and run date."""
    return F.sha2(
        F.concat_ws(
            UNIT_SEPARATOR, campaign_id, renter_id, F.lit(run_date).cast("string")
        ),
        256,
    )


def normalize_phone(phone: Column) -> Column:
    """Strip non-digits from a phone number; return null if fewer than ``MIN_PHONE_DIGITS`` digits remain."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def normalize_email(email: Column) -> Column:
    """Trim an email address and lowercase its ASCII letters; return null if it has no '@'."""
    return F.when(
        email.contains("@"),
        F.translate(F.trim(email), ascii_uppercase, ascii_lowercase),
    )
