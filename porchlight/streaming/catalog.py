"""Registry of live tables, each streamed from its source table's landing directory."""

import inspect
from typing import Any

from porchlight.sources.store import Store
from porchlight.sources.tables import read_table_stream, read_table
from porchlight.streaming.alerts import track_error_rates, track_sustained_breaches
from porchlight.streaming.live import LiveTable
from porchlight.streaming.messages import (
    track_delivery_status,
    track_unconfirmed_messages,
)
from porchlight.streaming.progress import track_send_events, track_send_progress
from porchlight.streaming.targeting import track_audience, track_passing_scores

# Maps each live table to its streaming source table and builder function.
LIVE_TABLES = {
    "audience": ("renter_activity", track_audience),
    "delivery_status": ("provider_deliveries", track_delivery_status),
    "error_rates": ("send_attempts", track_error_rates),
    "passing_scores": ("renter_send_scores", track_passing_scores),
    "send_events": ("send_attempts", track_send_events),
    "send_progress": ("send_attempts", track_send_progress),
    "sustained_breaches": ("worker_metrics", track_sustained_breaches),
    "unconfirmed_messages": ("provider_deliveries", track_unconfirmed_messages),
}
# Maps builder parameters to static source tables, which are read once rather than streamed.
_STATIC_TABLES = {
    "profiles": "renter_profiles",
    "suppressions": "suppression_list",
    "config": "campaign_config",
}


def open_live_table(
    name: str, data_dir: str, store: Store, **settings: Any
) -> LiveTable:
    """Build an unstarted live table from the source tables in ``data_dir``, passing ``settings`` to its builder."""
    source_table, build_live_table = LIVE_TABLES[name]
    signature = inspect.signature(build_live_table)
    for param_name in _STATIC_TABLES.keys() & signature.parameters.keys():
        settings[param_name] = read_table(
            store.spark, data_dir, _STATIC_TABLES[param_name]
        )
    stream_df = read_table_stream(store.spark, data_dir, source_table)
    try:
        signature.bind(stream_df, store, **settings)
    except TypeError as exc:
        raise ValueError(f"Wrong settings for {name}: {exc}") from None
    return build_live_table(stream_df, store, **settings)
