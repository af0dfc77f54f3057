"""Column expressions shared by the operators (all built-in Spark functions)."""

from reelhouse.functions.parsing import (
    classify_channel,
    date_key,
    page_number,
    parse_iso_date,
    parse_utc_timestamp,
    path_feed,
    path_ingest_date,
    path_media_id,
    path_page,
    url_host,
    CHANNEL_RULES,
)

__all__ = [
    "classify_channel",
    "date_key",
    "page_number",
    "parse_iso_date",
    "parse_utc_timestamp",
    "path_feed",
    "path_ingest_date",
    "path_media_id",
    "path_page",
    "url_host",
    "CHANNEL_RULES",
]
