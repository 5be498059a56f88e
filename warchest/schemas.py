"""Fixed schemas of every landed table.

Schemas are declared, never inferred: a listing page, account or collection
record always has the same shape, and a field that changes type upstream should
fail the read instead of silently widening.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
B = T.BooleanType()
TS = T.TimestampType()
I = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CHECKSUMS = _struct(("sha1", S), ("md5", S))

# One file record of a listing page, as stored in the landed table.
LISTED_FILE = _struct(
    ("filename", S),
    ("filetype", S),
    ("checksums", CHECKSUMS),
    ("account", L),
    ("size", L),
    ("collection", L),
    ("crawl", L),
    ("crawl_time", S),
    ("crawl_start", S),
    ("store_time", S),
    ("locations", T.ArrayType(S)),
)

LISTING_PAGES = _struct(
    ("page_url", S),
    ("collection_id", L),
    ("page", L),
    ("fetched_at", TS),
    ("count", L),
    ("next", S),
    ("previous", S),
    ("files", T.ArrayType(LISTED_FILE)),
    ("includes_extra", B),
    ("request_url", S),
)

# A listing page exactly as the listing API returns it (JSON, kebab-case names).
LISTING_PAGE_JSON = _struct(
    ("count", L),
    ("next", S),
    ("previous", S),
    (
        "files",
        T.ArrayType(
            _struct(
                ("filename", S),
                ("filetype", S),
                ("checksums", CHECKSUMS),
                ("account", L),
                ("size", L),
                ("collection", L),
                ("crawl", L),
                ("crawl-time", S),
                ("crawl-start", S),
                ("store-time", S),
                ("locations", T.ArrayType(S)),
            )
        ),
    ),
    ("includes-extra", B),
    ("request-url", S),
)

ACCOUNTS = _struct(
    ("id", L),
    ("organization_name", S),
    ("partner_description", S),
    ("logo_blob", L),
    ("partner_url", S),
    ("custom_crawl_schedules_visible", B),
    ("created_by", S),
    ("created_date", S),
    ("last_updated_by", S),
    ("last_updated_date", S),
    ("member_since_date", S),
    ("account_type", S),
    ("partner_type", S),
    ("active", B),
    ("deleted", B),
    ("hidden", B),
    ("public_registry_enabled", B),
    ("invoice_data_budget_in_gbs", L),
    ("max_concurrent_test_crawls", L),
    ("annual_subscription_cost", L),
    ("subscription_currency", S),
    ("google_analytics_id", S),
    ("oclc_api_key", S),
    ("custom_user_agent", S),
    ("billing_email", S),
    ("billing_address", S),
    ("auto_renew", B),
    ("public_site_settings", S),
    ("fetched_at", TS),
)

METADATA = T.MapType(S, T.ArrayType(_struct(("id", L), ("value", S))))

COLLECTIONS = _struct(
    ("id", L),
    ("account", L),
    ("name", S),
    ("state", S),
    ("publicly_visible", B),
    ("deleted", B),
    ("oai_exported", B),
    ("topics", S),
    ("image", L),
    ("created_by", S),
    ("created_date", S),
    ("last_updated_by", S),
    ("last_updated_date", S),
    ("last_crawl_date", S),
    ("num_active_seeds", L),
    ("num_inactive_seeds", L),
    ("total_warc_bytes", L),
    ("custom_user_agent", S),
    ("private_access_token", S),
    ("metadata", METADATA),
    ("fetched_at", TS),
)

# The inventory CSV layout, addressed by position: all text, blanks are null.
INVENTORY_COLUMNS = [
    "collection_id",
    "collection_name",
    "account_id",
    "filename",
    "filetype",
    "size_bytes",
    "crawl_id",
    "crawl_time",
    "crawl_start",
    "store_time",
    "sha1",
    "md5",
    "primary_location",
    "all_locations",
]
INVENTORY_ROWS = _struct(*[(c, S) for c in INVENTORY_COLUMNS])

BUCKET_OBJECTS = _struct(
    ("key", S),
    ("content_length", L),
    ("metadata", T.MapType(S, S)),
    ("lookup_error", S),
    ("last_modified", TS),
    ("storage_class", S),
)

LANDED_FILES = _struct(
    ("name", S),
    ("length", L),
    ("sha1", S),
    ("md5", S),
    ("modified_at", TS),
)

TRANSFER_EVENTS = _struct(
    ("seq", L),
    ("ts", TS),
    ("run_id", L),
    ("name", S),
    ("kind", S),
    ("received", L),
    ("total", L),
    ("verified", B),
    ("location", S),
    ("error_kind", S),
    ("status", I),
    ("error", S),
)

RANGE_RESPONSES = _struct(
    ("response_id", L),
    ("ts", TS),
    ("name", S),
    ("expected_start", L),
    ("expected_total", L),
    ("status", I),
    ("content_range", S),
)

API_RESPONSES = _struct(
    ("response_id", L),
    ("fetched_at", TS),
    ("endpoint", S),
    ("status", I),
    ("body", S),
)

TABLES: dict[str, T.StructType] = {
    "api_responses": API_RESPONSES,
    "listing_pages": LISTING_PAGES,
    "accounts": ACCOUNTS,
    "collections": COLLECTIONS,
    "inventory_rows": INVENTORY_ROWS,
    "bucket_objects": BUCKET_OBJECTS,
    "landed_files": LANDED_FILES,
    "transfer_events": TRANSFER_EVENTS,
    "range_responses": RANGE_RESPONSES,
}
