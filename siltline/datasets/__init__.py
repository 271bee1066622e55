"""Configurations for the user activity datasets used by the built-in jobs."""

from __future__ import annotations

from pathlib import Path

from siltline.config import load_config

CONFIG_FOLDER = Path(__file__).parent

USER_ACTIVITY = load_config(CONFIG_FOLDER / "user_activity.yaml")
USER_EVENTS, CHECKOUTS, USER_PROFILES = USER_ACTIVITY

INFERRED_USER_ACTIVITY = load_config(CONFIG_FOLDER / "user_activity_inferred.yaml")

CHECKOUT_DETAILS, CHECKOUT_LINES, EVENT_SEGMENTS = load_config(
    CONFIG_FOLDER / "user_activity_details.yaml"
)

MIGRATED_EVENTS, MIGRATED_PROFILES = load_config(
    CONFIG_FOLDER / "user_activity_migrated.yaml"
)

EVENT_KEY = USER_EVENTS.staging.primary_keys
PAYLOAD = "event_metadata"
PAYLOAD_FIELDS = USER_EVENTS.staging.flatten[0].fields
PAYLOAD_NAMES = tuple(USER_EVENTS.staging.field_names)

# Ingestion order of RAW rows. Together these columns uniquely identify a RAW row.
LOAD_ORDER = ("ingested_timestamp", "file_name", "file_row_number")

# An event's attribute columns, as opposed to its key and lineage columns.
EVENT_VALUES = ("name", "country", *PAYLOAD_NAMES)

# DDL fragments for the jobs' output schemas.
EVENT_COLUMNS = "id bigint, name string, country string, event_type string, event_date timestamp_ntz, source_platform string"
PAYLOAD_COLUMNS = (
    "user_id decimal(38,0), session_duration decimal(38,0), device string, referrer string,"
    " amount double, currency string, items decimal(38,0), payment_method string"
)
LINEAGE_COLUMNS = "file_name string, file_row_number bigint"
