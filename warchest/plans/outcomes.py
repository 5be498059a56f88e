"""Roll-ups of the transfer outcome log.

The log repeats some rows (re-shipped copies share ``seq``) and delivers some
late. Aggregates that ignore repeats (latest, earliest, exists, distinct) run
straight on the raw log and are combined map-side before the shuffle; only
counts of events remove copies first. Per-file state is keyed by
``(run_id, name)``; the hot file of a run is reduced by partial aggregation,
never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warchest.functions.text import exact_sum
from warchest.functions.transfer import (
    BASE_BACKOFF_MS,
    EVENT_KINDS,
    MAX_ATTEMPTS,
    PROGRESS_GAP_MS,
    TERMINAL_KINDS,
    backoff_due,
    is_retryable,
    percent,
    range_check,
)
from warchest.operators.records import drop_copies, first_reason
from warchest.operators.thinning import thin_by_gap

TERMINAL_COLUMNS = ["kind", "ts", "seq", "received", "verified", "location", "error_kind", "status"]


def land_transfer_events(events: DataFrame) -> DataFrame:
    """One row per event (copies once) with the first rule its shape breaks."""
    reason = first_reason([
        ("bad_kind", ~F.coalesce(F.col("kind").isin(*EVENT_KINDS), F.lit(False))),
        ("missing_name", F.col("name").isNull() & (F.col("kind") != "stream_failed")),
        ("negative_bytes", (F.col("received") < 0) | (F.col("total") < 0)),
        ("missing_verified", (F.col("kind") == "downloaded") & F.col("verified").isNull()),
    ])
    return drop_copies(events, ["seq"]).withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def terminal_outcomes(events: DataFrame) -> DataFrame:
    """Final outcome per (run_id, name): its latest downloaded, skipped or failed event by ts, then seq."""
    terminal = events.filter(F.col("name").isNotNull() & F.col("kind").isin(*TERMINAL_KINDS))
    last = F.max(F.struct("ts", "seq", *[c for c in TERMINAL_COLUMNS if c not in ("ts", "seq")]))
    picked = terminal.groupBy("run_id", "name").agg(last.alias("_t"))
    return picked.select("run_id", "name", *[F.col("_t")[c].alias(c) for c in TERMINAL_COLUMNS])


def sync_run_summary(events: DataFrame) -> DataFrame:
    """Per run: files uploaded, skipped, missing at the source (404) and failed.

    Terminal outcomes and the run's distinct stream failures are stacked and
    counted in one aggregation.
    """
    term = terminal_outcomes(events).select(
        "run_id",
        F.when(F.col("kind") == "downloaded", "uploaded")
        .when(F.col("kind") == "skipped", "skipped")
        .when(F.coalesce(F.col("status") == 404, F.lit(False)), "source_missing")
        .otherwise("failed")
        .alias("bucket"),
    )
    broken = drop_copies(events.filter(F.col("kind") == "stream_failed").select("run_id", "seq"), ["seq"]).select(
        "run_id", F.lit("failed").alias("bucket")
    )
    stacked = term.unionByName(broken)
    return stacked.groupBy("run_id").agg(
        *[F.count_if(F.col("bucket") == b).cast("bigint").alias(b) for b in ("uploaded", "skipped", "source_missing", "failed")]
    )


def mirror_progress(files: DataFrame, term: DataFrame) -> DataFrame:
    """Per collection: files done, failed and waiting by their last outcome in any run, and the bytes left.

    ``files`` has one row per collection_id and filename with its size, ``term`` terminal outcomes.
    """
    last = term.groupBy(F.col("name").alias("filename")).agg(F.max(F.struct("ts", "seq", "kind"))["kind"].alias("_kind"))
    state = F.when(F.col("_kind").isNull(), "waiting").when(F.col("_kind") == "failed", "failed").otherwise("done")
    return files.join(last, "filename", "left").withColumn("_state", state).groupBy("collection_id").agg(
        F.count(F.lit(1)).alias("files"),
        *[F.count_if(F.col("_state") == name).alias(name) for name in ("done", "failed", "waiting")],
        exact_sum("size").alias("bytes"),
        exact_sum(F.when(F.col("_state") != "done", F.col("size")).otherwise(0)).alias("bytes_left"),
    )


def latest_progress(events: DataFrame) -> DataFrame:
    """Per transfer with progress: its latest progress (bytes, total, percent) and whether it finished.

    One grouped aggregation computes the latest progress and the terminal flag together.
    """
    is_progress = F.col("kind") == "progress"
    agg = events.groupBy("run_id", "name").agg(
        F.max(F.when(is_progress, F.struct("ts", "seq", "received", "total"))).alias("_p"),
        F.max(F.col("kind").isin(*TERMINAL_KINDS)).alias("finished"),
    )
    return agg.filter(F.col("_p").isNotNull()).select(
        "run_id",
        "name",
        F.col("_p.ts").alias("ts"),
        F.col("_p.received").alias("received"),
        F.col("_p.total").alias("total"),
        percent("_p.received", "_p.total").alias("percent"),
        "finished",
    )


def thin_progress(events: DataFrame, gap_ms: int = PROGRESS_GAP_MS) -> DataFrame:
    """Progress events thinned per transfer to at most one per ``gap_ms`` (see ``thin_by_gap``)."""
    progress = events.filter(F.col("kind") == "progress").select("seq", "run_id", "name", "ts", "received")
    return thin_by_gap(progress, ["run_id", "name"], "ts", "seq", gap_ms)


def retry_queue(events: DataFrame, max_attempts: int = MAX_ATTEMPTS, base_ms: int = BASE_BACKOFF_MS) -> DataFrame:
    """Files whose latest terminal outcome is a retryable failure, with attempts and the next due time."""
    return retry_queue_from_terminals(terminal_outcomes(events), max_attempts, base_ms)


def retry_queue_from_terminals(term: DataFrame, max_attempts: int = MAX_ATTEMPTS,
                               base_ms: int = BASE_BACKOFF_MS) -> DataFrame:
    """Retry queue over terminal outcomes (one row per run and file).

    attempts counts the trailing retryable failures after the file's last other
    terminal outcome (over all runs, by ts then seq). Terminal outcomes are one
    row per (run, file), so the per-file join below stays small.
    """
    term = term.withColumn("_rf", (F.col("kind") == "failed") & is_retryable("status", "error_kind"))
    per_file = term.groupBy("name").agg(
        F.max(F.struct("ts", "seq", "_rf", "status", "error_kind")).alias("_last"),
        F.max(F.when(~F.col("_rf"), F.struct("ts", "seq"))).alias("_last_other"),
    ).filter(F.col("_last._rf"))
    since = term.filter("_rf").select("name", F.struct("ts", "seq").alias("_at")).join(per_file, "name")
    since = since.filter(F.col("_last_other").isNull() | (F.col("_at") > F.col("_last_other")))
    counted = since.groupBy("name").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max("_last").alias("_last"),
    ).filter(F.col("attempts") < max_attempts)
    return counted.select(
        "name",
        "attempts",
        F.col("_last.status").alias("last_status"),
        F.col("_last.error_kind").alias("last_error_kind"),
        F.col("_last.ts").alias("last_failed_at"),
        backoff_due("_last.ts", "attempts", base_ms).alias("due_at"),
    )


def range_checks(responses: DataFrame) -> DataFrame:
    """Each logged ranged response and whether its Content-Range fits the resume offset and size."""
    return responses.select(
        "response_id",
        "name",
        range_check("status", "content_range", "expected_start", "expected_total").alias("result"),
    )


def failure_breakdown(events: DataFrame) -> DataFrame:
    """Failed transfers per (error kind, status): failures, distinct files, retryable."""
    failed = terminal_outcomes(events).filter(F.col("kind") == "failed")
    return failed.groupBy("error_kind", "status").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("name").alias("files"),
    ).withColumn("retryable", is_retryable("status", "error_kind"))


def confirm_uploads(events: DataFrame, objects: DataFrame, bucket: str) -> DataFrame:
    """The latest finished upload of each key of ``bucket``, checked against the bucket report.

    ``state`` is missing (no such object), unknown (its lookup failed or a length is not known),
    wrong_length or held.
    """
    root = f"s3://{bucket}/"
    uploads = terminal_outcomes(events).filter((F.col("kind") == "downloaded") & F.col("location").startswith(root))
    latest = uploads.groupBy(F.col("location").substr(F.lit(len(root) + 1), F.length("location")).alias("key")).agg(
        F.max(F.struct("ts", "seq", "run_id", "received")).alias("_u")
    )
    held = objects.select("key", "content_length", "lookup_error", F.lit(True).alias("_found"))
    received, length = F.col("_u.received"), F.col("content_length")
    state = (
        F.when(F.col("_found").isNull(), "missing")
        .when(F.col("lookup_error").isNotNull() | received.isNull() | length.isNull(), "unknown")
        .when(length != received, "wrong_length")
        .otherwise("held")
    )
    return latest.join(held, "key", "left").select(
        "key", F.col("_u.run_id").alias("run_id"), F.col("_u.ts").alias("uploaded_at"), received.alias("received"),
        "content_length", state.alias("state"),
    )


def run_throughput(events: DataFrame) -> DataFrame:
    """Per run: first and last event, bytes of finished transfers and bytes per second between the two.

    The rate is null for a run whose events all carry one time.
    """
    seconds = (F.unix_micros("ended") - F.unix_micros("started")) / F.lit(1e6)
    bytes_done = F.coalesce("bytes_downloaded", F.lit(0).cast("decimal(38,0)"))
    return _runs(events).select(
        "run_id", "started", "ended", bytes_done.alias("bytes"),
        F.when(seconds > 0, bytes_done.cast("double") / seconds).alias("bytes_per_second"),
    )


def run_report(events: DataFrame) -> DataFrame:
    """Per run: first and last event, files touched, bytes finished, files left unfinished, stream failures.

    Stream failures are counted over distinct events of that kind only.
    """
    failures = drop_copies(events.filter(F.col("kind") == "stream_failed").select("run_id", "seq"), ["seq"]).groupBy(
        "run_id"
    ).agg(F.count(F.lit(1)).alias("stream_failures"))
    return _runs(events).join(failures, "run_id", "left").select(
        "run_id",
        "started",
        "ended",
        "files",
        F.coalesce("bytes_downloaded", F.lit(0).cast("decimal(38,0)")).alias("bytes_downloaded"),
        "unfinished",
        F.coalesce("stream_failures", F.lit(0)).cast("bigint").alias("stream_failures"),
    )


def _runs(events: DataFrame) -> DataFrame:
    """Time span, files, finished bytes and unfinished files per run, summed per (run, file) first."""
    per_file = events.groupBy("run_id", "name").agg(
        F.min("ts").alias("_start"),
        F.max("ts").alias("_end"),
        F.max(F.when(F.col("kind").isin(*TERMINAL_KINDS) & F.col("name").isNotNull(),
                     F.struct("ts", "seq", "kind", "received"))).alias("_t"),
    )
    return per_file.groupBy("run_id").agg(
        F.min("_start").alias("started"),
        F.max("_end").alias("ended"),
        F.count("name").alias("files"),
        exact_sum(F.when(F.col("_t.kind") == "downloaded", F.col("_t.received"))).alias("bytes_downloaded"),
        F.count_if(F.col("name").isNotNull() & F.col("_t").isNull()).cast("bigint").alias("unfinished"),
    )
