"""Account and collection records: conformance and current records.

Records are fetched repeatedly; a re-fetch is a new row with a later
``fetched_at``. The current record of an id is the latest fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warchest.operators.records import all_reasons, drop_copies, latest_per_key
from warchest.sources.tables import read_table

# Account fields a record must carry, in the order their absence is reported.
ACCOUNT_REQUIRED = (
    "organization_name",
    "partner_url",
    "custom_crawl_schedules_visible",
    "created_by",
    "created_date",
    "last_updated_by",
    "last_updated_date",
    "member_since_date",
    "account_type",
    "partner_type",
    "active",
    "deleted",
    "hidden",
    "public_registry_enabled",
    "invoice_data_budget_in_gbs",
    "max_concurrent_test_crawls",
    "annual_subscription_cost",
    "subscription_currency",
    "oclc_api_key",
)
# Unsigned account fields (annual_subscription_cost is signed and may be negative).
ACCOUNT_UNSIGNED = ("invoice_data_budget_in_gbs", "max_concurrent_test_crawls")

COLLECTION_REQUIRED = (
    "account",
    "name",
    "state",
    "publicly_visible",
    "deleted",
    "oai_exported",
    "created_by",
    "created_date",
    "last_updated_by",
    "last_updated_date",
    "num_active_seeds",
    "num_inactive_seeds",
    "total_warc_bytes",
    "private_access_token",
)
COLLECTION_UNSIGNED = ("account", "num_active_seeds", "num_inactive_seeds", "total_warc_bytes")

# The six account fields the public registry shows.
PUBLIC_ACCOUNT_COLUMNS = (
    "id",
    "organization_name",
    "partner_description",
    "logo_blob",
    "partner_url",
    "custom_crawl_schedules_visible",
)
# Collection fields only the partner view shows.
PRIVATE_COLLECTION_COLUMNS = ("created_by", "last_updated_by", "custom_user_agent", "private_access_token")


def conform(records: DataFrame, required, unsigned) -> DataFrame:
    """Add ``reasons`` (null required fields, then ``<field>_range`` for negatives) and ``valid``."""
    checks = [(name, F.col(name).isNull()) for name in required]
    checks += [(f"{name}_range", F.col(name) < 0) for name in unsigned]
    return records.withColumn("reasons", all_reasons(checks)).withColumn(
        "valid", F.size("reasons") == 0
    )


def land_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account fetches, copies once, with their conformance."""
    accounts = drop_copies(read_table(spark, tables_dir, "accounts"), ["id", "fetched_at"])
    return conform(accounts, ACCOUNT_REQUIRED, ACCOUNT_UNSIGNED)


def land_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collection fetches, copies once, with their conformance."""
    collections = drop_copies(read_table(spark, tables_dir, "collections"), ["id", "fetched_at"])
    return conform(collections, COLLECTION_REQUIRED, COLLECTION_UNSIGNED)


def current_records(records: DataFrame) -> DataFrame:
    """Latest fetch per id; copies tie and are one row."""
    return latest_per_key(records, ["id"], ["fetched_at"])


def current_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_records(read_table(spark, tables_dir, "accounts"))


def current_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_records(read_table(spark, tables_dir, "collections"))


def public_accounts(accounts: DataFrame) -> DataFrame:
    """Public view of accounts: the six public fields only."""
    return accounts.select(*PUBLIC_ACCOUNT_COLUMNS)


def public_collections(collections: DataFrame) -> DataFrame:
    """Public view of collections: private fields and fetch time dropped."""
    return collections.drop(*PRIVATE_COLLECTION_COLUMNS, "fetched_at")
