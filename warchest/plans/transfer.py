"""Transfer plans: what to skip, resume, upload in parts, and whether landed bytes are right.

Every decision is a left join of the files to transfer with what the
destination already holds (bucket report, download directory listing)
followed by an ordered CASE. The three skip rules differ on purpose:

* store (bucket): with an expected sha1, a stored sha1 decides; without a
  stored sha1, or without an expected one, the size decides;
* local (download directory): with an expected sha1 only a hash match counts,
  whatever the length; without one the length decides;
* audit (see ``warchest.plans.audit``): a missing expected sha1 compares as ''.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warchest.functions.locations import primary_location, split_locations, url_file_name
from warchest.functions.names import PARTIAL_SUFFIX, destination_key, is_safe_local_name, partial_name
from warchest.functions.text import is_blank, parse_u64, blank_to_null
from warchest.functions.transfer import TERMINAL_KINDS, part_count, part_size
from warchest.plans.audit import DEFAULT_KEY_PREFIX
from warchest.plans.inventory import LISTING_ORDER, WARC


def _first_listings(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    payload = [c for c in ("size", "sha1", "locations", "page_collection_id") if c not in keys]
    firsts = rows.groupBy(*keys).agg(F.min_by(F.struct(*payload), F.struct(*LISTING_ORDER)).alias("_f"))
    return firsts.select(*keys, *[F.col("_f")[c].alias(c) for c in payload])


def _warc_rows(files: DataFrame) -> DataFrame:
    return files.filter("valid").filter(F.col("filetype") == WARC)


def files_to_transfer(files: DataFrame, collection: int | None = None) -> DataFrame:
    """Valid listed warc files, one per filename: the first listing gives size, sha1, locations."""
    rows = _warc_rows(files)
    if collection is not None:
        rows = rows.filter(F.col("page_collection_id") == F.lit(collection))
    return _first_listings(rows, ["filename"])


def collection_files_to_transfer(files: DataFrame) -> DataFrame:
    """Valid listed warc files, one per (page collection, filename): what each collection's download fetches.

    The same file listed under two collections is planned once for each, as a
    download of either collection alone would. Keyed by collection and name, a
    collection holding a third of all rows still spreads over many tasks, and
    repeated listings are folded map-side before the shuffle.
    """
    return _first_listings(_warc_rows(files), ["page_collection_id", "filename"])


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def transfer_items(df: DataFrame, name: Column | str, size: Column | str, sha1: Column | str | None = None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Any table as transfer items: the ``filename``, ``size`` and ``sha1`` columns the plans here read.

    A source only has to say how to name an item, how big it is and, when it
    knows, its sha1; ``keep`` carries other columns along. Sizes are bigint.
    """
    digest = _as_column(sha1) if sha1 is not None else F.lit(None)
    return df.select(
        _as_column(name).cast("string").alias("filename"),
        _as_column(size).cast("bigint").alias("size"),
        digest.cast("string").alias("sha1"),
        *keep,
    )


def _objects(objects: DataFrame, key_prefix: str | None) -> DataFrame:
    if key_prefix:
        objects = objects.filter(F.col("key").startswith(key_prefix))
    return objects.select(
        F.col("key").alias("_key"),
        F.col("content_length").alias("_length"),
        F.col("metadata")["sha1"].alias("_stored_sha1"),
        F.col("lookup_error").alias("_error"),
    )


def store_decision(size, sha1) -> F.Column:
    """Store-skip CASE over joined object columns: upload, error, skip or refused."""
    size, sha1 = F.col(size), F.col(sha1)
    by_size = F.when(F.coalesce(F.col("_length"), F.lit(0)) == size, "skip").otherwise("upload")
    action = (
        F.when(F.col("_key").isNull(), "upload")
        .when(F.col("_error").isNotNull(), "error")
        .when(sha1.isNotNull() & (F.col("_stored_sha1") == sha1), "skip")
        .when(sha1.isNotNull() & F.col("_stored_sha1").isNotNull(), "upload")
        .otherwise(by_size)
    )
    return F.when((action == "upload") & (size == 0), "refused").otherwise(action)


def store_skip_plan(files: DataFrame, objects: DataFrame, key_prefix: str | None = DEFAULT_KEY_PREFIX) -> DataFrame:
    """Per file: skip the upload when the stored object already matches, else upload (or refuse 0 bytes)."""
    keyed = files.withColumn("dest_key", destination_key("filename", key_prefix))
    joined = keyed.join(_objects(objects, key_prefix), F.col("dest_key") == F.col("_key"), "left")
    return joined.select("filename", "dest_key", "size", store_decision("size", "sha1").alias("action"))


def _landed_complete(landed: DataFrame) -> DataFrame:
    return landed.filter(~F.col("name").endswith(PARTIAL_SUFFIX))


def with_local_skip(files: DataFrame, landed: DataFrame) -> DataFrame:
    """``files`` with ``landed_length`` and ``skip``: the directory already holds the finished file.

    With an expected sha1 only an exact hash match counts; without one the length
    decides. Landed names are unique, so every file keeps exactly one row.
    """
    done = _landed_complete(landed).select(
        F.col("name").alias("_name"), F.col("length").alias("landed_length"), F.col("sha1").alias("_landed_sha1")
    )
    joined = files.join(done, F.col("filename") == F.col("_name"), "left")
    skip = _skip_rule(F.col("_name").isNotNull(), F.col("landed_length"), F.col("_landed_sha1"))
    return joined.withColumn("skip", skip).drop("_name", "_landed_sha1")


def _skip_rule(present: Column, length: Column, digest: Column) -> Column:
    """Skip the download: with an expected sha1 only a hash match counts, without one the length decides."""
    return (
        F.when(~present, False)
        .when(F.col("sha1").isNotNull(), F.coalesce(digest == F.col("sha1"), F.lit(False)))
        .otherwise(F.coalesce(length == F.col("size"), F.lit(False)))
    )


def _resume_rule(present: Column, p: Column, digest: Column) -> tuple[Column, Column]:
    """State and offset of a file from its partial download (length ``p``, sha1 ``digest``)."""
    n = F.col("size")
    state = (
        F.when(~present, "fresh")
        .when(p > n, "restart")
        .when((p == n) & (F.col("sha1").isNull() | (F.col("sha1") == digest)), "done")
        .when(p == n, "stuck")
        .when(p == 0, "fresh")
        .otherwise("resume")
    )
    offset = F.when(state.isin("resume", "done", "stuck"), p).otherwise(F.lit(0)).cast("bigint")
    return state, offset


def local_skip_plan(files: DataFrame, landed: DataFrame) -> DataFrame:
    """Per file: skip the download when the directory holds the finished file (see ``with_local_skip``)."""
    return with_local_skip(files, landed).select("filename", "size", "landed_length", "skip")


def with_resume(files: DataFrame, landed: DataFrame) -> DataFrame:
    """``files`` with ``part_length``, ``state`` and ``offset`` from each file's partial download.

    A partial as long as the file is finalized without a fetch: right hash
    (or none expected) is done, a wrong hash is stuck and fails on every run.
    A longer partial restarts from 0; an empty one starts fresh.
    """
    parts = landed.filter(F.col("name").endswith(PARTIAL_SUFFIX)).select(
        F.col("name").alias("_part"), F.col("length").alias("part_length"), F.col("sha1").alias("_part_sha1")
    )
    joined = files.join(parts, partial_name("filename") == F.col("_part"), "left")
    state, offset = _resume_rule(F.col("_part").isNotNull(), F.col("part_length"), F.col("_part_sha1"))
    return joined.withColumn("state", state).withColumn("offset", offset).drop("_part", "_part_sha1")


def landed_by_file(landed: DataFrame) -> DataFrame:
    """The download directory as one row per file: its finished copy and its partial download, if any.

    ``name.part`` is the partial of ``name``; every other name is a finished
    copy. Landed names are unique, so a file has at most one of each, and one
    join with this table gives what the finished-copy and partial joins give
    together, shuffling the files once instead of twice.
    """
    is_part = F.col("name").endswith(PARTIAL_SUFFIX)
    base = F.when(is_part, F.col("name").substr(F.lit(1), F.length("name") - len(PARTIAL_SUFFIX))).otherwise(F.col("name"))
    copy = F.struct("length", "sha1")
    return landed.select(
        base.alias("_file"), F.when(~is_part, copy).alias("_done"), F.when(is_part, copy).alias("_partial")
    ).groupBy("_file").agg(F.max("_done").alias("_done"), F.max("_partial").alias("_partial"))


def with_landed(files: DataFrame, landed: DataFrame) -> DataFrame:
    """``files`` with the local skip (``landed_length``, ``skip``) and the resume state (``part_length``,
    ``state``, ``offset``) from one join with ``landed_by_file``; same rules as ``with_local_skip`` and
    ``with_resume``."""
    joined = files.join(landed_by_file(landed), F.col("filename") == F.col("_file"), "left")
    done, part = F.col("_done"), F.col("_partial")
    state, offset = _resume_rule(part.isNotNull(), part["length"], part["sha1"])
    return joined.select(
        *files.columns,
        done["length"].alias("landed_length"),
        _skip_rule(done.isNotNull(), done["length"], done["sha1"]).alias("skip"),
        part["length"].alias("part_length"),
        state.alias("state"),
        offset.alias("offset"),
    )


def resume_plan(files: DataFrame, landed: DataFrame) -> DataFrame:
    """Per file, from its partial download: fresh, resume at an offset, done, stuck or restart."""
    return with_resume(files, landed).select("filename", "size", "part_length", "state", "offset")


def preservation_report(files: DataFrame, inventory: DataFrame, objects: DataFrame, landed: DataFrame,
                        events: DataFrame, key_prefix: str | None = DEFAULT_KEY_PREFIX) -> DataFrame:
    """Where each file stands: in the inventory, held by the bucket and locally, and how its last transfer ended.

    ``bucket`` and ``local`` are ``held`` where the skip rule of that place would skip the file, ``missing``
    where nothing has its name, else ``differs``; ``unknown`` if the bucket lookup failed. What all sources
    say about a name is stacked and folded to one row per name, so the files meet it in one join.
    """
    prefix = key_prefix or ""
    facts = {
        "_listed": "boolean",
        "_object": "struct<length:bigint,sha1:string,error:string>",
        "_copy": "struct<length:bigint,sha1:string>",
        "_outcome": "struct<ts:timestamp,seq:bigint,kind:string>",
    }

    def side(rows: DataFrame, name: Column | str, fact: str, value: Column) -> DataFrame:
        return rows.select(_as_column(name).alias("filename"), *[
            (value if column == fact else F.lit(None)).cast(kind).alias(column) for column, kind in facts.items()])

    stacked = (
        side(inventory, "filename", "_listed", F.lit(True))
        .unionByName(side(objects.filter(F.col("key").startswith(prefix)), F.expr(f"substring(key, {len(prefix) + 1})"),
                          "_object", F.struct("content_length", F.col("metadata")["sha1"], "lookup_error")))
        .unionByName(side(_landed_complete(landed), "name", "_copy", F.struct("length", "sha1")))
        .unionByName(side(events.filter(F.col("kind").isin(*TERMINAL_KINDS)), "name", "_outcome",
                          F.struct("ts", "seq", "kind")))
    )
    known = stacked.filter("filename is not null").groupBy("filename").agg(*[F.max(fact).alias(fact) for fact in facts])
    joined = files.select("filename", "size", "sha1").join(known, "filename", "left").withColumns({
        "_key": F.when(F.col("_object").isNotNull(), F.col("filename")), "_length": F.col("_object.length"),
        "_stored_sha1": F.col("_object.sha1"), "_error": F.col("_object.error")})
    state = lambda present, held: F.when(~present, "missing").when(held, "held").otherwise("differs")
    local = state(F.col("_copy").isNotNull(),
                  _skip_rule(F.col("_copy").isNotNull(), F.col("_copy.length"), F.col("_copy.sha1")))
    bucket = F.when(F.col("_error").isNotNull(), "unknown").otherwise(
        state(F.col("_key").isNotNull(), store_decision("size", "sha1") == "skip"))
    return joined.select(
        "filename", "size", F.coalesce("_listed", F.lit(False)).alias("in_inventory"), bucket.alias("bucket"),
        local.alias("local"), F.col("_outcome.kind").alias("last_outcome"),
    ).withColumn("copies", (F.col("bucket") == "held").cast("int") + (F.col("local") == "held").cast("int")).select(
        "filename", "size", "in_inventory", "bucket", "local", "copies", "last_outcome")


def verify_landed(files: DataFrame, landed: DataFrame) -> DataFrame:
    """Per finished landed file of the manifest: size first, then checksum."""
    done = _landed_complete(landed)
    joined = done.join(files.select("filename", "size", F.col("sha1").alias("_expected")),
                       F.col("name") == F.col("filename"))
    status = (
        F.when(F.col("length") != F.col("size"), "size_mismatch")
        .when(F.col("_expected").isNull(), "unverified")
        .when(F.col("sha1") == F.col("_expected"), "verified")
        .otherwise("checksum_mismatch")
    )
    return joined.select("name", "length", "size", status.alias("status"))


def multipart_plan(files: DataFrame) -> DataFrame:
    """One row per upload part: number, byte offset and length; lengths sum to the size.

    Parts are generated per file with ``sequence`` + ``explode`` (at most 10,000
    per file), so the work spreads with the files.
    """
    sized = files.filter(F.col("size") > 0).select(
        "filename", "size", part_size("size").alias("part_size")
    ).withColumn("parts", part_count("size", "part_size").cast("int"))
    rows = sized.select("filename", "size", "part_size", "parts",
                        F.explode(F.sequence(F.lit(1), F.col("parts"))).alias("part_number"))
    offset = (F.col("part_number") - 1).cast("bigint") * F.col("part_size")
    return rows.select(
        "filename",
        F.col("part_number").cast("int").alias("part_number"),
        offset.alias("offset"),
        F.least(F.col("part_size"), F.col("size") - offset).alias("length"),
        "part_size",
        "parts",
    )


def safe_local_names(files: DataFrame) -> DataFrame:
    """Each distinct listed filename and whether it can be written as one plain file."""
    return files.filter("valid").select("filename").distinct().select("filename", is_safe_local_name("filename").alias("safe"))


def url_file_names(files: DataFrame) -> DataFrame:
    """Each distinct listed location and the file name its URL path ends with."""
    urls = files.filter("valid").select(F.explode("locations").alias("url")).distinct()
    return urls.select("url", url_file_name("url").alias("file_name"))


def primary_locations(files: DataFrame, primary_prefix: str) -> DataFrame:
    """Each valid listed file row with its primary download location (or null)."""
    return files.filter("valid").select(
        "page_url", "fetched_at", "pos", "filename", primary_location("locations", primary_prefix).alias("primary_location")
    )


def unresolvable_files(files: DataFrame, primary_prefix: str) -> DataFrame:
    """Valid listed file rows with no primary location: per-file failures, not a stopped run."""
    rows = files.filter("valid").withColumn("_primary", primary_location("locations", primary_prefix))
    return rows.filter(F.col("_primary").isNull()).select(
        "page_url",
        "fetched_at",
        "pos",
        F.col("page_collection_id").alias("collection_id"),
        "filename",
        F.size("locations").cast("int").alias("n_locations"),
        F.lit("no_primary_location").alias("reason"),
    )


# what a download does with a file, in the order the plan's rules name them
DOWNLOAD_ACTIONS = ("failed", "skip", "fresh", "resume", "restart", "done", "stuck")
# the actions that fetch bytes from the source
FETCH_ACTIONS = ("fresh", "resume", "restart")


def download_plan(files: DataFrame, landed: DataFrame, collection: int, primary_prefix: str) -> DataFrame:
    """Plan downloading one collection: unsafe or unresolvable files fail, finished ones skip, the rest
    start fresh, resume, restart, or are done or stuck."""
    plan = _download_actions(files_to_transfer(files, collection), landed, primary_prefix)
    return plan.select("filename", "source_url", "action", "reason", "offset")


def _download_actions(chosen: DataFrame, landed: DataFrame, primary_prefix: str) -> DataFrame:
    """Chosen files with ``source_url``, ``action``, ``reason`` and ``offset``; the first rule that applies wins."""
    plan = with_landed(chosen, landed).withColumn("source_url", primary_location("locations", primary_prefix))
    safe = is_safe_local_name("filename")
    action = (
        F.when(~safe, "failed")
        .when(F.col("source_url").isNull(), "failed")
        .when(F.col("skip"), "skip")
        .otherwise(F.col("state"))
    )
    reason = F.when(~safe, "unsafe_name").when(F.col("source_url").isNull(), "no_primary_location")
    offset = F.when(action.isin("fresh", "resume", "restart", "done", "stuck"), F.col("offset"))
    return plan.select(*chosen.columns, "source_url", action.alias("action"), reason.alias("reason"),
                       offset.alias("offset"))


def mirror_files(files: DataFrame, landed: DataFrame, primary_prefix: str) -> DataFrame:
    """Download plans of every collection at once, one row per (collection, file): the work list of a
    full mirror. Each collection's rows are what its own ``download_plan`` gives."""
    plan = _download_actions(collection_files_to_transfer(files), landed, primary_prefix)
    return plan.select(F.col("page_collection_id").alias("collection_id"), "filename", "source_url", "action",
                       "reason", "offset")


def mirror_plan(files: DataFrame, landed: DataFrame, primary_prefix: str) -> DataFrame:
    """Download plans of every collection at once, summed per collection.

    Per collection: files planned, how many each action takes, the files to
    fetch, listed bytes and bytes still to move (size less the resume offset of
    every fetched file). Each file is decided as the collection's own download
    plan decides it; the sums are partial aggregates per task, so a collection
    with most of the files never gathers its rows in one place.
    """
    plan = _download_actions(collection_files_to_transfer(files), landed, primary_prefix)
    fetch = F.col("action").isin(*FETCH_ACTIONS)
    return plan.groupBy(F.col("page_collection_id").alias("collection_id")).agg(
        F.count(F.lit(1)).alias("files"),
        *[F.count_if(F.col("action") == a).alias(a) for a in DOWNLOAD_ACTIONS],
        F.count_if(fetch).alias("to_fetch"),
        F.sum("size").cast("bigint").alias("listed_bytes"),
        F.sum(F.when(fetch, F.col("size") - F.col("offset")).otherwise(F.lit(0))).cast("bigint").alias("bytes_to_move"),
    )


def sync_plan(queue: DataFrame, objects: DataFrame, primary_prefix: str,
              key_prefix: str | None = DEFAULT_KEY_PREFIX, size_type: str = "decimal(20,0)") -> DataFrame:
    """Plan a sync run from re-transfer queue rows (inventory layout, text).

    Each row is rebuilt from its text: strict size, blank sha1 as null,
    locations from the joined column (empty pieces dropped; the stored primary
    column is ignored). Then: bad size fails, no source URL fails, the store
    rule for the object at the key decides skip or lookup failure, an empty file
    is refused, and everything else is uploaded in parts. A size that does not
    fit ``size_type`` is a bad one.
    """
    rows = queue.filter(~is_blank("filename")).select(
        "collection_id",
        "filename",
        parse_u64("size_bytes").try_cast(size_type).alias("size"),
        blank_to_null("sha1").alias("sha1"),
        primary_location(split_locations("all_locations"), primary_prefix).alias("source_url"),
        destination_key("filename", key_prefix).alias("dest_key"),
    )
    joined = rows.join(_objects(objects, key_prefix), F.col("dest_key") == F.col("_key"), "left")
    store = store_decision("size", "sha1")
    action = (
        F.when(F.col("size").isNull(), "failed")
        .when(F.col("source_url").isNull(), "failed")
        .when(store == "error", "failed")
        .when(store == "skip", "skip")
        .when(F.col("size") == 0, "refused")
        .otherwise("upload")
    )
    reason = (
        F.when(F.col("size").isNull(), "bad_size")
        .when(F.col("source_url").isNull(), "unresolved_location")
        .when(store == "error", "lookup_error")
    )
    planned = joined.select("collection_id", "filename", "size", "source_url", "dest_key", action.alias("action"), reason.alias("reason"))
    psize = part_size("size")
    return planned.select(
        "*",
        F.when(F.col("action") == "upload", psize).alias("part_size"),
        F.when(F.col("action") == "upload", part_count("size", psize)).alias("part_count"),
    )


#: Blocks of files whose sizes are summed apart; their totals are few enough for one task.
UPLOAD_BLOCKS = 65_536


def split_uploads(plan: DataFrame, workers: int) -> DataFrame:
    """Files to upload with the ``worker`` (from 1) that moves each: every worker gets about the same bytes.

    The files are laid end to end in a fixed order, by the hash of their name, and the whole length is cut into
    equal parts; a file belongs to the part in which it starts. So a worker has at most its part and the rest
    of its last file, and the same files always give the same split.
    """
    if workers < 1:
        raise ValueError(f"workers must be at least 1, not {workers}")
    size = F.col("size").cast("decimal(38,0)")
    files = plan.filter(F.col("action") == "upload").select(
        "filename", "dest_key", "size", F.pmod(F.xxhash64("filename"), F.lit(UPLOAD_BLOCKS)).alias("_block"),
    ).repartition("_block")
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = files.groupBy("_block").agg(F.sum(size).alias("_bytes"))
    everything = Window.partitionBy(F.lit(0))
    starts = blocks.select(
        "_block", F.sum("_bytes").over(everything).alias("_all"),
        F.coalesce(F.sum("_bytes").over(before(everything.orderBy("_block"))), F.lit(0)).alias("_from"))
    in_block = before(Window.partitionBy("_block").orderBy("filename"))
    placed = files.withColumn("_at", F.coalesce(F.sum(size).over(in_block), F.lit(0))).join(
        F.broadcast(starts), "_block")
    start = ((F.col("_from") + F.col("_at")) * F.lit(workers)).cast("decimal(38,0)")
    return placed.select("filename", "dest_key", "size",
                         (F.call_function("div", start, F.col("_all")) + 1).cast("int").alias("worker"))


def write_work_lists(split: DataFrame, folder: str) -> None:
    """One work list per worker, ``worker=<n>`` below ``folder``, so that a worker can be started again alone.

    Next to files larger than an equal part some workers have nothing to do, and no folder.
    """
    split.write.partitionBy("worker").parquet(folder)


def read_work_lists(spark: SparkSession, folder: str, worker: int | None = None) -> DataFrame:
    """The work lists below ``folder``, or one worker's: then only its own files are read."""
    lists = spark.read.schema("filename string, dest_key string, size bigint, worker int").parquet(folder)
    return lists if worker is None else lists.filter(F.col("worker") == worker)
