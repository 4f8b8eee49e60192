"""Message templates for the notices that jobs write to the outbox."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# One template per notice kind. Placeholders refer to columns of the row that triggered the notice.
TEMPLATES = {
    "completed": (
        ":white_check_mark: `{campaign_id}` completed for {run_date}\n"
        "Audience: {audience_count} | Sent: {total_sent} | Failed: {total_failed} | Skipped: {total_skipped}"
    ),
    "empty": ":information_source: `{campaign_id}` skipped for {run_date}: no eligible audience.",
    "anomaly": (
        ":x: `{campaign_id}` validation failed: "
        "audience {audience_count} exceeds {max_growth}× historical avg ({average}) for {run_date}"
    ),
    "already_sent": ":warning: `{campaign_id}` sent nothing for {run_date}: the whole audience was already sent.",
    "scores_late": (
        ":warning: `{campaign_id}` ML scores not ready after {retries} retries "
        "for {run_date} ({model_version}). Action: `{decision}`."
    ),
    "scores_skip": ":information_source: `{campaign_id}` skipped for {run_date}: no scores from {model_version}.",
    "scores_fail": ":x: `{campaign_id}` failed for {run_date}: no scores from {model_version}.",
    "breaker_open": ":rotating_light: Circuit breaker open for `{campaign_id}` — ESP unresponsive.",
    "overlap": ":warning: `{campaign_id}` was triggered twice for {run_date}; `{dag_run_id}` left it to the other run.",
    "deadline": (
        ":hourglass: `{campaign_id}` reached its deadline on {run_date}.\nSent: {total_sent} | Missed: {total_missed}"
    ),
    "receipts_differ": (
        ":x: `{campaign_id}` does not reconcile for {run_date}: "
        "{provider_only} messages have no receipt and {receipt_only} receipts have no message."
    ),
}


def message(kind: str, **fields: Column) -> Column:
    """Render a template, resolving each placeholder from ``fields`` or else from the column of the same name."""
    template_parts = re.split(r"\{(\w+)\}", TEMPLATES[kind])
    values = (
        fields.get(name, F.col(name)).cast("string") for name in template_parts[1::2]
    )
    return F.format_string("%s".join(template_parts[::2]), *values)


def notice(kind: str, condition: Column, **fields: Column) -> Column:
    """Return a ``(kind, message)`` struct for rows that match ``condition``, and null otherwise."""
    return F.when(
        condition,
        F.struct(F.lit(kind).alias("kind"), message(kind, **fields).alias("message")),
    )
