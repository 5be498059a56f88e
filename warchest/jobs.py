"""Ready-to-run jobs over a folder of landed tables.

Each job takes a ``SparkSession`` and the folder holding the landed Parquet
tables (``listing_pages.parquet``, ``inventory_rows.parquet`` and so on) and
returns a DataFrame. Parameters have the defaults a
scheduled run uses and can be overridden by keyword.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warchest.operators import leaks, masking, samples
from warchest.plans import audit as audit_plan
from warchest.plans import bags as bags_plan
from warchest.plans import catalog as catalog_plan
from warchest.plans import crawls as crawls_plan
from warchest.plans import history as history_plan
from warchest.plans import inventory as inventory_plan
from warchest.plans import outcomes as outcomes_plan
from warchest.plans import transfer as transfer_plan
from warchest.sources import bucket as bucket_source
from warchest.sources import landed as landed_source
from warchest.sources import landing as landing_source
from warchest.sources import listing as listing_source
from warchest.sources import records as records_source
from warchest.sources import responses as responses_source
from warchest.sources.inventory import (
    append_inventory,
    inventory_rows,
    read_inventory,
    read_inventory_csv,
    to_inventory_text,
)
from warchest.sources.runs import finished_runs
from warchest.sources.tables import read_table
from warchest.session import run_folder
from warchest.streaming import jobs as streaming_jobs
from warchest.streaming.thinning import thinned_progress

# Audit clock of a scheduled run; pass ``as_of`` to audit at another time.
DEFAULT_AS_OF = "2027-01-01T00:00:00Z"
# Prefix that marks a file's primary download location.
DEFAULT_PRIMARY_PREFIX = "https://warcs.archive.example/webdatafile/"
DEFAULT_BUCKET = "warc-archive"

log = logging.getLogger(__name__)


def _audited(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
             years: int = audit_plan.DEFAULT_RETENTION_YEARS,
             key_prefix: str | None = audit_plan.DEFAULT_KEY_PREFIX, tagging: bool = False,
             report: str | None = None) -> DataFrame:
    """``tagging`` says whether the caller tags expired objects afterwards; it changes no row.

    ``report`` names a table made by ``store_bucket_report`` to read instead of the landed report.
    """
    objects = spark.table(report) if report else read_table(spark, tables_dir, "bucket_objects")
    return audit_plan.audit_rows(inventory_rows(spark, tables_dir), objects, as_of, years, key_prefix)


def parse_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly parsed inventory rows with the first reason a row cannot be audited."""
    return audit_plan.parse_inventory(inventory_rows(spark, tables_dir))


def audit_inventory(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Every inventory row classified against the bucket report."""
    return audit_plan.audit_inventory(_audited(spark, tables_dir, **params))


def audit_summary(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """One-row count of audit outcomes."""
    return audit_plan.audit_summary(_audited(spark, tables_dir, **params))


def requeue(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """The re-transfer queue in the inventory layout."""
    return audit_plan.requeue(_audited(spark, tables_dir, **params))


def expiry_tag_list(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Objects past the retention window that an expiry tagging step would tag."""
    return audit_plan.expiry_tag_list(_audited(spark, tables_dir, **params))


def destination_keys(spark: SparkSession, tables_dir: str,
                     key_prefix: str | None = audit_plan.DEFAULT_KEY_PREFIX,
                     bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Destination key and location text per inventory file."""
    return audit_plan.destination_keys(inventory_rows(spark, tables_dir), key_prefix, bucket)


# ---------------------------------------------------------------- listing and inventory

def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_source.land_files(spark, tables_dir)


def _listings(spark: SparkSession, tables_dir: str, collection: int | None = None) -> DataFrame:
    """File rows with repeated pages left in, for jobs whose answer repeats cannot change."""
    return listing_source.land_files(spark, tables_dir, collection, copies=True)


def _landed_files_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed file rows written once as Parquet in the shared checkpoint folder and read back.

    Jobs that read the file rows in several branches (page progress, early stop,
    incremental build, run summary, end-to-end reconcile) would otherwise scan the
    nested listing pages and deduplicate them once per branch, since each branch
    reads other fields; the flat table is scanned per branch with only the
    columns it needs. The write also cuts the lineage, so a lost executor never
    recomputes the landing.
    """
    path = os.path.join(run_folder(spark, "landed-files"), "files")
    _files(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages, repeats left in: jobs take the latest fetch or the largest of each."""
    return listing_source.read_listing_pages(spark, tables_dir, copies=True)


def _collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "collections")


def land_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed file with page, place and required-field check."""
    return _files(spark, tables_dir).select(*listing_source.FILE_COLUMNS)


def first_seen_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First listing of each file within each collection."""
    return inventory_plan.first_seen_files(_files(spark, tables_dir))


def cached_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cached file names per collection of the earlier inventory."""
    return inventory_plan.cached_counts(inventory_rows(spark, tables_dir))


def resync_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: skip, shrunk, first or delta, and new files expected."""
    return inventory_plan.resync_plan(
        _pages(spark, tables_dir), _collections(spark, tables_dir), inventory_rows(spark, tables_dir)
    )


def page_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing page: new and cached warc files, running total and percent."""
    return inventory_plan.page_progress(
        _pages(spark, tables_dir), _landed_files_table(spark, tables_dir), inventory_rows(spark, tables_dir)
    )


def early_stop_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages an incremental run reads before it has the expected new files."""
    pages, files, inv = _pages(spark, tables_dir), _landed_files_table(spark, tables_dir), inventory_rows(spark, tables_dir)
    plan = inventory_plan.resync_plan(pages, _collections(spark, tables_dir), inv)
    stops = inventory_plan.early_stop_pages(plan, inventory_plan.page_progress(pages, files, inv))
    return stops.select("collection_id", "page", "new_before", "expected_new", "read")


def build_inventory(spark: SparkSession, tables_dir: str, primary_prefix: str = DEFAULT_PRIMARY_PREFIX,
                    full: bool = False) -> DataFrame:
    """New inventory rows of an incremental (or full) run, in the 14-column layout."""
    return inventory_plan.build_inventory(
        _landed_files_table(spark, tables_dir), _pages(spark, tables_dir), _collections(spark, tables_dir),
        inventory_rows(spark, tables_dir), primary_prefix, full,
    )


def merge_summary(spark: SparkSession, tables_dir: str, primary_prefix: str = DEFAULT_PRIMARY_PREFIX) -> DataFrame:
    """One-row summary of an incremental inventory run."""
    return inventory_plan.merge_summary(
        _pages(spark, tables_dir), _landed_files_table(spark, tables_dir), _collections(spark, tables_dir),
        inventory_rows(spark, tables_dir), primary_prefix,
    )


def inventory_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files added to or removed from each collection since the earlier inventory."""
    return inventory_plan.inventory_drift(_listings(spark, tables_dir), inventory_rows(spark, tables_dir))


def count_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collections whose reported count differs from the distinct files listed."""
    return inventory_plan.count_drift(_pages(spark, tables_dir), _listings(spark, tables_dir))


def duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names listed more than once, with where they appeared."""
    return inventory_plan.duplicate_listings(_files(spark, tables_dir))


def checksum_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose inventory row disagrees with the current listing on size or sha1."""
    firsts = inventory_plan.first_seen(_listings(spark, tables_dir).filter("valid"))
    return inventory_plan.checksum_conflicts(firsts, audit_plan.parse_rows(inventory_rows(spark, tables_dir)))


def account_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: listed warc files and bytes next to what its collections report."""
    firsts = inventory_plan.first_seen(_listings(spark, tables_dir).filter("valid"))
    return inventory_plan.account_bytes(
        firsts, records_source.current_accounts(spark, tables_dir),
        records_source.current_collections(spark, tables_dir),
    )


def crawl_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files missing from the middle of a crawl, and whether the inventory or the bucket still has them."""
    return crawls_plan.crawl_gaps(_listings(spark, tables_dir), inventory_rows(spark, tables_dir),
                                  read_table(spark, tables_dir, "bucket_objects"))


def approx_files_per_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct listed file names per collection."""
    return inventory_plan.approx_files_per_collection(_listings(spark, tables_dir))


def size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 of file size per file type."""
    return inventory_plan.size_quantiles(inventory_plan.first_seen(_listings(spark, tables_dir).filter("valid")))


def paged_listing(spark: SparkSession, tables_dir: str, page_size: int = 50,
                  order: tuple[str, ...] = ("collection_id", "filename")) -> DataFrame:
    """First-seen files cut into numbered pages with count, next and previous."""
    return inventory_plan.paged_listing(
        inventory_plan.first_seen(_listings(spark, tables_dir).filter("valid"), payload=["filetype"]), page_size, order
    )


def reconcile_end_to_end(spark: SparkSession, tables_dir: str, primary_prefix: str = DEFAULT_PRIMARY_PREFIX,
                         full: bool = False, as_of=DEFAULT_AS_OF,
                         years: int = audit_plan.DEFAULT_RETENTION_YEARS,
                         key_prefix: str | None = audit_plan.DEFAULT_KEY_PREFIX) -> DataFrame:
    """Merge new listed files into the inventory, audit the merge, count outcomes per collection."""
    inv = inventory_rows(spark, tables_dir)
    new_rows = inventory_plan.build_inventory(
        _landed_files_table(spark, tables_dir), _pages(spark, tables_dir), _collections(spark, tables_dir), inv,
        primary_prefix, full,
    )
    merged = inv.unionByName(to_inventory_text(new_rows))
    audited = audit_plan.audit_rows(merged, read_table(spark, tables_dir, "bucket_objects"), as_of, years, key_prefix)
    return audit_plan.per_collection_outcomes(audited)


# ---------------------------------------------------------------- records and listing API

def land_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account fetches with their required-field and range failures."""
    return records_source.land_accounts(spark, tables_dir).select("id", "fetched_at", "valid", "reasons")


def land_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collection fetches with their required-field and range failures."""
    return records_source.land_collections(spark, tables_dir).select("id", "fetched_at", "valid", "reasons")


def landing_report(spark: SparkSession, tables_dir: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """Land every source in one run and count its valid records and those set aside, per reason.

    ``out`` keeps the typed tables (``tables/``) and the ``quarantine/``; landing the same input again adds
    nothing. Without it a new folder below the checkpoint folder is used. ``strict`` fails on any invalid record.
    """
    return landing_source.land_all(spark, tables_dir, out or run_folder(spark, "landing"), strict)


def land_api_responses(spark: SparkSession, tables_dir: str, out: str | None = None,
                       strict: bool = False) -> DataFrame:
    """Land the records of stored API responses as ``landing_report`` lands the other sources."""
    return landing_source.land_all(spark, tables_dir, out or run_folder(spark, "landing"), strict,
                                   landing_source.RESPONSE_SOURCES)


def read_api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of stored account and collection responses, and why a response or record cannot be used."""
    return responses_source.response_report(read_table(spark, tables_dir, "api_responses"))


def collection_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each collection's name, account, state, visibility or deletion changed between fetches."""
    records = _valid_records(spark, tables_dir, "collection", *history_plan.COLLECTION_FIELDS)
    return history_plan.record_versions(records, history_plan.COLLECTION_FIELDS)


def _valid_records(spark: SparkSession, tables_dir: str, endpoint: str, *fields: str) -> DataFrame:
    """Some fields of an endpoint's valid records, written down once.

    A filter on the reason would move below the parsing and parse every record a second time.
    """
    records = responses_source.read_records(read_table(spark, tables_dir, "api_responses"), endpoint)
    path = os.path.join(run_folder(spark, "records"), endpoint)
    records.select("id", "fetched_at", "response_id", "pos", *fields, "reason").write.parquet(path)
    return spark.read.parquet(path).filter("reason is null").drop("reason")


def account_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each account's stored bytes grow from fetch to fetch, next to its data budget."""
    days = [history_plan.last_of_day(_valid_records(spark, tables_dir, endpoint, *fields), *fields)
            for endpoint, fields in (("collection", ("account", "total_warc_bytes")),
                                     ("account", ("invoice_data_budget_in_gbs",)))]
    return history_plan.account_growth(*days)


def webdata_filter(spark: SparkSession, tables_dir: str, **conditions) -> DataFrame:
    """Listed files selected by name, type, collection, crawl and crawl-time bounds."""
    files = _files(spark, tables_dir).filter("valid")
    return catalog_plan.webdata(files, **conditions).select(
        "page_url", "fetched_at", "pos", "filename", "filetype", "collection", "crawl", "crawl_time", "crawl_start"
    )


def collections_of_account(spark: SparkSession, tables_dir: str, account: int | None = None) -> DataFrame:
    """Current collections of one account, or of all accounts."""
    current = records_source.current_collections(spark, tables_dir)
    return catalog_plan.collections_of(current, account).select("id", "account", "name", "state", "deleted")


def collection_by_id(spark: SparkSession, tables_dir: str, collection_id: int = 10007,
                     required: bool = False) -> DataFrame:
    """One current collection record by id (none, or an error when required)."""
    current = records_source.current_collections(spark, tables_dir)
    return catalog_plan.by_id(current, collection_id, required).select(
        "id", "account", "name", "state", "total_warc_bytes", "fetched_at"
    )


def own_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The caller's own account: first record of the account listing."""
    current = records_source.current_accounts(spark, tables_dir).select("id", "organization_name", "partner_url", "active")
    return catalog_plan.first_record(current)


def public_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public view of current account records."""
    return records_source.public_accounts(records_source.current_accounts(spark, tables_dir))


def public_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public view of current collection records."""
    return records_source.public_collections(records_source.current_collections(spark, tables_dir))


def page_opts(spark: SparkSession, tables_dir: str, limit: int | None = None, offset: int | None = None) -> DataFrame:
    """Limit and offset over current collections by id."""
    current = records_source.current_collections(spark, tables_dir).select("id", "account", "name")
    return catalog_plan.page_opts(current, limit, offset)


def first_n(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The first n current accounts by id."""
    current = records_source.current_accounts(spark, tables_dir).select("id", "organization_name")
    return catalog_plan.first_n(current, n)


def metadata_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collection metadata flattened to one row per key and value."""
    return catalog_plan.metadata_entries(records_source.current_collections(spark, tables_dir))


def total_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total of stored WARC bytes over current collection records."""
    return catalog_plan.total_bytes(records_source.current_collections(spark, tables_dir))


# ---------------------------------------------------------------- transfer plans

def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def _transfer_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transfer_plan.files_to_transfer(_listings(spark, tables_dir))


def land_bucket_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket report rows flagged when they cannot stand in for an object lookup."""
    return bucket_source.land_bucket_report(read_table(spark, tables_dir, "bucket_objects"))


def store_bucket_report(spark: SparkSession, tables_dir: str, table: str, buckets: int = 2048) -> None:
    """Keep the bucket report as a table that audits of it join in place (pass them ``report=table``)."""
    bucket_source.store_report(read_table(spark, tables_dir, "bucket_objects"), table, buckets)


def bucket_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and storage class: objects and bytes written to the destination, with the running total."""
    return audit_plan.bucket_growth(read_table(spark, tables_dir, "bucket_objects"))


def orphan_objects(spark: SparkSession, tables_dir: str,
                   key_prefix: str | None = audit_plan.DEFAULT_KEY_PREFIX) -> DataFrame:
    """Objects that no listing or inventory accounts for, to review before they cost more storage."""
    return audit_plan.orphan_objects(read_table(spark, tables_dir, "bucket_objects"), _listings(spark, tables_dir),
                                     inventory_rows(spark, tables_dir), key_prefix)


def store_skip_plan(spark: SparkSession, tables_dir: str,
                    key_prefix: str | None = audit_plan.DEFAULT_KEY_PREFIX) -> DataFrame:
    """Per file: skip, upload, refuse or error against the bucket."""
    return transfer_plan.store_skip_plan(
        _transfer_files(spark, tables_dir), read_table(spark, tables_dir, "bucket_objects"), key_prefix
    )


def local_skip_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: whether the download directory already holds the finished file."""
    return transfer_plan.local_skip_plan(_transfer_files(spark, tables_dir), _landed(spark, tables_dir))


def preservation_report(spark: SparkSession, tables_dir: str,
                        key_prefix: str | None = audit_plan.DEFAULT_KEY_PREFIX) -> DataFrame:
    """Per listed warc file: in the inventory, held by the bucket and locally, and its last transfer's outcome."""
    return transfer_plan.preservation_report(
        _transfer_files(spark, tables_dir), inventory_rows(spark, tables_dir),
        read_table(spark, tables_dir, "bucket_objects"), _landed(spark, tables_dir), _events(spark, tables_dir), key_prefix)


def resume_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: fresh, resume, done, stuck or restart from its partial download."""
    return transfer_plan.resume_plan(_transfer_files(spark, tables_dir), _landed(spark, tables_dir))


def verify_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files checked against the manifest, size first, then checksum."""
    return transfer_plan.verify_landed(_transfer_files(spark, tables_dir), _landed(spark, tables_dir))


def hash_landed_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sha1, md5 and length of every file whose bytes landed in pieces, and whether one is missing."""
    return landed_source.hash_landed_bytes(read_table(spark, tables_dir, "landed_chunks"))


def multipart_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per multipart upload part of every listed warc file."""
    return transfer_plan.multipart_plan(_transfer_files(spark, tables_dir))


def safe_local_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed file names and whether each can be written as one plain file."""
    return transfer_plan.safe_local_names(_listings(spark, tables_dir))


def url_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local file name derived from each listed download URL."""
    return transfer_plan.url_file_names(_listings(spark, tables_dir))


def primary_locations(spark: SparkSession, tables_dir: str,
                      primary_prefix: str = DEFAULT_PRIMARY_PREFIX) -> DataFrame:
    """Primary download location of each listed file."""
    return transfer_plan.primary_locations(_files(spark, tables_dir), primary_prefix)


def unresolvable_files(spark: SparkSession, tables_dir: str,
                       primary_prefix: str = DEFAULT_PRIMARY_PREFIX) -> DataFrame:
    """Listed files without a primary location: per-file failures."""
    return transfer_plan.unresolvable_files(_files(spark, tables_dir), primary_prefix)


def download_plan(spark: SparkSession, tables_dir: str, collection: int = 10007,
                  primary_prefix: str = DEFAULT_PRIMARY_PREFIX) -> DataFrame:
    """Per file of one collection: failed, skip, fresh, resume, restart, done or stuck."""
    files = _listings(spark, tables_dir, collection)
    return transfer_plan.download_plan(files, _landed(spark, tables_dir), collection, primary_prefix)


def mirror_files(spark: SparkSession, tables_dir: str, primary_prefix: str = DEFAULT_PRIMARY_PREFIX) -> DataFrame:
    """Per collection and file: what downloading every collection would do with it."""
    return transfer_plan.mirror_files(_listings(spark, tables_dir), _landed(spark, tables_dir), primary_prefix)


def mirror_plan(spark: SparkSession, tables_dir: str, primary_prefix: str = DEFAULT_PRIMARY_PREFIX) -> DataFrame:
    """Per collection: what downloading every collection would fail, skip, finish or fetch, and the bytes to move."""
    return transfer_plan.mirror_plan(_listings(spark, tables_dir), _landed(spark, tables_dir), primary_prefix)


def bag_collections(spark: SparkSession, tables_dir: str, folder: str | None = None,
                    primary_prefix: str = DEFAULT_PRIMARY_PREFIX) -> DataFrame:
    """Write a BagIt bag per collection for a preservation repository, and return the lines of all bags.

    Each run adds a complete set of bags below ``folder``, or below the checkpoint folder.
    """
    files = transfer_plan.collection_files_to_transfer(_listings(spark, tables_dir))
    run = bags_plan.write_bags(bags_plan.bag_lines(files, primary_prefix), folder or run_folder(spark, "bags"))
    return spark.read.parquet(os.path.join(run, "lines"))


def split_uploads(spark: SparkSession, tables_dir: str, workers: int = 16, folder: str | None = None,
                  key_prefix: str | None = audit_plan.DEFAULT_KEY_PREFIX) -> DataFrame:
    """The uploads that the bucket still needs, as one work list per worker below ``folder``.

    Without ``folder`` the lists go to a new one below the checkpoint folder.
    """
    folder = folder or os.path.join(run_folder(spark, "uploads"), "lists")
    split = transfer_plan.split_uploads(store_skip_plan(spark, tables_dir, key_prefix), workers)
    transfer_plan.write_work_lists(split, folder)
    return transfer_plan.read_work_lists(spark, folder)


def sync_plan(spark: SparkSession, tables_dir: str, primary_prefix: str = DEFAULT_PRIMARY_PREFIX,
              as_of=DEFAULT_AS_OF, years: int = audit_plan.DEFAULT_RETENTION_YEARS,
              key_prefix: str | None = audit_plan.DEFAULT_KEY_PREFIX) -> DataFrame:
    """Plan a sync run from the re-transfer queue."""
    objects = read_table(spark, tables_dir, "bucket_objects")
    audited = audit_plan.audit_rows(inventory_rows(spark, tables_dir), objects, as_of, years, key_prefix)
    queue = _queue_file(spark, audited, run_folder(spark, "sync-plan"))
    return transfer_plan.sync_plan(queue, objects, primary_prefix, key_prefix, "bigint").drop("collection_id")


def _queue_file(spark: SparkSession, audited: DataFrame, folder: str) -> DataFrame:
    """The re-transfer queue, written as CSV below ``folder`` and read back as a sync run reads it."""
    path, counts = audit_plan.write_queue(audited, os.path.join(folder, "queue"))
    log.info("audit: %s; queue in %s", counts, path)
    return read_inventory_csv(spark, path)


def refresh_inventory(spark: SparkSession, tables_dir: str, inventory: str,
                      primary_prefix: str = DEFAULT_PRIMARY_PREFIX) -> DataFrame:
    """Append the listed files that the inventory kept in folder ``inventory`` lacks, and read all of it.

    A new inventory starts with the earlier one of the landed tables. Each append counts as a whole or not at
    all, and what to append is worked out from what is there: a rerun, also after a stop, adds no file twice.
    """
    if not finished_runs(spark, inventory):
        append_inventory(inventory_rows(spark, tables_dir), inventory)
    append_inventory(inventory_plan.build_inventory(
        _landed_files_table(spark, tables_dir), _pages(spark, tables_dir), _collections(spark, tables_dir),
        read_inventory(spark, inventory), primary_prefix, full=True), inventory)
    return read_inventory(spark, inventory)


def sync_cycle(spark: SparkSession, tables_dir: str, folder: str | None = None,
               primary_prefix: str = DEFAULT_PRIMARY_PREFIX, as_of=DEFAULT_AS_OF,
               years: int = audit_plan.DEFAULT_RETENTION_YEARS,
               key_prefix: str | None = audit_plan.DEFAULT_KEY_PREFIX) -> DataFrame:
    """One full cycle: refresh the inventory files, audit them, write the re-transfer queue and plan from it.

    ``folder`` keeps the inventory (``inventory/``) and every cycle's queue (``queue/``); pass the same one to
    each cycle. Without it a new one below the checkpoint folder is used.
    """
    folder = folder or run_folder(spark, "sync-cycle")
    objects = read_table(spark, tables_dir, "bucket_objects")
    inventory = refresh_inventory(spark, tables_dir, os.path.join(folder, "inventory"), primary_prefix)
    queue = _queue_file(spark, audit_plan.audit_rows(inventory, objects, as_of, years, key_prefix), folder)
    return transfer_plan.sync_plan(queue, objects, primary_prefix, key_prefix)


# ---------------------------------------------------------------- outcome log

def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transfer_events")


def land_transfer_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome events once each, flagged where they break the log's shape."""
    return outcomes_plan.land_transfer_events(_events(spark, tables_dir)).select(
        "seq", "ts", "run_id", "name", "kind", "valid", "reason"
    )


def terminal_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final outcome of each file in each run."""
    return outcomes_plan.terminal_outcomes(_events(spark, tables_dir)).select(
        "run_id", "name", "kind", "ts", "seq", "received", "verified", "location", "error_kind", "status"
    )


def sync_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: uploaded, skipped, missing at the source and failed."""
    return outcomes_plan.sync_run_summary(_events(spark, tables_dir))


def latest_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest progress of each transfer with percent and whether it finished."""
    return outcomes_plan.latest_progress(_events(spark, tables_dir))


def thin_progress(spark: SparkSession, tables_dir: str, gap_ms: int = 500) -> DataFrame:
    """Progress events thinned to at most one per gap per transfer."""
    return outcomes_plan.thin_progress(_events(spark, tables_dir), gap_ms)


def retry_queue(spark: SparkSession, tables_dir: str, max_attempts: int = 3, base_ms: int = 250) -> DataFrame:
    """Files due for another try after a retryable failure."""
    return outcomes_plan.retry_queue(_events(spark, tables_dir), max_attempts, base_ms)


def range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged ranged response checked against its resume offset and file size."""
    return outcomes_plan.range_checks(read_table(spark, tables_dir, "range_responses"))


def failure_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed transfers per error kind and status."""
    return outcomes_plan.failure_breakdown(_events(spark, tables_dir))


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: time span, files, bytes finished, unfinished files, stream failures."""
    return outcomes_plan.run_report(_events(spark, tables_dir))


def run_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: time span, bytes of finished transfers and bytes per second, to compare runs."""
    return outcomes_plan.run_throughput(_events(spark, tables_dir))


def confirm_uploads(spark: SparkSession, tables_dir: str, bucket: str = "archive-copy.example") -> DataFrame:
    """Uploads the log reports as done, checked against the bucket report: copies lost or cut short."""
    return outcomes_plan.confirm_uploads(_events(spark, tables_dir), read_table(spark, tables_dir, "bucket_objects"),
                                         bucket)


# ---------------------------------------------------------------- sharing samples

SHARED_TABLES = ("accounts", "collections", "listing_pages")


def mask_accounts(spark: SparkSession, tables_dir: str,
                  fake_filename: str = masking.DEFAULT_FAKE_FILENAME) -> DataFrame:
    """Account records masked by field name, same shape, every row kept."""
    return masking.mask(read_table(spark, tables_dir, "accounts"), fake_filename)


def share_samples(spark: SparkSession, tables_dir: str,
                  fake_filename: str = masking.DEFAULT_FAKE_FILENAME) -> DataFrame:
    """Masked samples of stored API responses; the run fails if the leak rules find anything in them.

    The samples are written down before they are scanned, so that what is returned is what was scanned.
    """
    responses = read_table(spark, tables_dir, "api_responses").filter(responses_source.good_status())
    path = os.path.join(run_folder(spark, "samples"), "samples")
    responses.select("response_id", "endpoint", samples.masked_json("body", fake_filename).alias("sample")).filter(
        "sample is not null").write.parquet(path)
    masked = spark.read.parquet(path)
    leaks.assert_no_leaks(samples.sample_leaks(masked, "sample", "api_responses"))
    return masked


def leak_scan(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = SHARED_TABLES) -> DataFrame:
    """Private-looking string values in the shared tables, with how many rows hold each."""
    return leaks.leak_scan_tables([(name, read_table(spark, tables_dir, name)) for name in tables])


# ---------------------------------------------------------------- streaming

def _stream_outcomes(spark: SparkSession, tables_dir: str, purpose: str, part: str) -> str:
    out = run_folder(spark, purpose)
    streaming_jobs.outcome_stream(spark, tables_dir, out, os.path.join(out, "checkpoint"),
                                  glob="transfer_events.parquet", parts=(part,))
    return out


def stream_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory rows appended by the landing-page stream (run until caught up)."""
    out = run_folder(spark, "stream-inventory")
    streaming_jobs.inventory_stream(
        spark, tables_dir, out, os.path.join(out, "checkpoint"), glob="listing_pages.parquet",
    )
    return streaming_jobs.appended_inventory(
        spark, out, _collections(spark, tables_dir), inventory_rows(spark, tables_dir))


def stream_transfer_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live status of each transfer after the outcome-log stream caught up."""
    out = run_folder(spark, "stream-status")
    streaming_jobs.status_stream(spark, tables_dir, out, os.path.join(out, "checkpoint"),
                                 glob="transfer_events.parquet")
    return streaming_jobs.transfer_status(spark, out)


def stream_thin_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thinned progress after the outcome-log stream caught up."""
    return thinned_progress(spark, _stream_outcomes(spark, tables_dir, "stream-thin", "progress"))


def stream_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and rows per kind after the outcome-log stream caught up."""
    return streaming_jobs.event_counts(spark, _stream_outcomes(spark, tables_dir, "stream-counters", "counts"))


def stream_counters_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and rows per run and kind after the outcome-log stream caught up."""
    return streaming_jobs.event_counts_by_run(spark, _stream_outcomes(spark, tables_dir, "stream-counters-by-run", "counts"))


def stream_retry_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retry queue after the outcome-log stream caught up."""
    return streaming_jobs.live_retry_queue(spark, _stream_outcomes(spark, tables_dir, "stream-retry", "terminal"))


def stream_mirror_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection, how far its mirror has come after the outcome-log stream caught up."""
    out = run_folder(spark, "stream-mirror")
    files = transfer_plan.collection_files_to_transfer(_listings(spark, tables_dir)).select(
        F.col("page_collection_id").alias("collection_id"), "filename", "size")
    files.write.parquet(os.path.join(out, "files"))
    files = spark.read.parquet(os.path.join(out, "files"))
    streaming_jobs.mirror_progress_stream(spark, tables_dir, out, os.path.join(out, "checkpoint"), files,
                                          glob="transfer_events.parquet")
    return streaming_jobs.current_mirror_progress(spark, out, files)
