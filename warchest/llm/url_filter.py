"""Allow or block URLs: by rules where one fits, else by how their characters run.

URLs that the rules accept or reject train two Markov models of characters. Each predicts a
character from up to ``ORDER`` before it; counts of long contexts are smoothed with those of
the next shorter one, so a model is as long-sighted as its data allow. A URL's score is the difference
of its two log-likelihoods per character, and the limit that best separates accepted from
rejected URLs, on a part of them that the models have not seen, decides.

Built from DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warchest.llm.frames import free_name, join_table, stored
from warchest.session import checkpoint_root

ORDER = 4
_SMOOTHING = 2.0
_CHARACTERS = 256
#: Long URLs are taken apart in pieces of so many characters, since finding a place in a text takes a walk to it.
_PIECE = 1000
_START, _END = "\x02", "\x03"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else ''."""
    return F.translate(F.regexp_extract(_behind_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_behind_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _behind_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _fitting(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(urls: DataFrame) -> DataFrame:
    """Each character of each URL with the ``ORDER`` before it; the other columns, without the URL, beside it."""
    padded = F.concat(F.lit(_START * ORDER), "url", F.lit(_END))
    pieces = F.transform(F.sequence(F.lit(0), F.length("url"), F.lit(_PIECE)),
                         lambda at: F.substring(padded, at + 1, F.lit(_PIECE + ORDER)))
    kept = [name for name in urls.columns if name != "url"]
    return (urls.select(*kept, F.explode(pieces).alias("piece"))
            .select(*kept, "piece", F.explode(F.sequence(F.lit(1), F.length("piece") - ORDER)).alias("at"))
            .select(*kept, F.expr(f"substring(piece, at, {ORDER + 1})").alias("gram")))


def _character_model(grams: DataFrame) -> DataFrame:
    """(gram, gain): log-probability under accepted less that under rejected URLs.

    ``grams`` has gram, accepted and rejected (counts, zero where only unjudged URLs have it).
    """
    totals = grams.agg(F.sum("accepted"), F.sum("rejected")).first()
    kinds = dict(zip(("accepted", "rejected"), totals))
    model = grams.select("gram", *[F.lit(1 / _CHARACTERS).alias(f"p_{kind}") for kind in kinds])
    for order in range(ORDER + 1):
        tail, context = F.right("gram", F.lit(order + 1)), F.expr(f"substring(tail, 1, {order})")
        seen = grams.groupBy(tail.alias("tail")).agg(*[F.sum(kind).alias(kind) for kind in kinds])
        if order:
            before = seen.groupBy(context.alias("context")).agg(
                *[F.sum(kind).alias(f"all_{kind}") for kind in kinds])
            seen = seen.withColumn("context", context).join(before, "context")
        else:
            seen = seen.withColumns({f"all_{kind}": F.lit(total or 0) for kind, total in kinds.items()})
        model = model.withColumn("tail", tail).join(seen, "tail").select("gram", *[
            ((F.col(kind) + _SMOOTHING * F.col(f"p_{kind}")) / (F.col(f"all_{kind}") + _SMOOTHING))
            .alias(f"p_{kind}") for kind in kinds])
    return model.select("gram", F.log(F.col("p_accepted") / F.col("p_rejected")).alias("gain"))


def _best_limit(judged: DataFrame) -> float:
    """The score that separates accepted from rejected URLs with the fewest errors, both kinds weighed alike."""
    bins = sorted(judged.groupBy(F.round(F.greatest(F.lit(-9), F.least(F.lit(9), "score")), 2).alias("bin")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")).collect())
    good, bad = (sum(row[name] for row in bins) for name in ("good", "bad"))
    if not good or not bad:
        return 0.0
    best, limit, lost, caught = 0.0, bins[0]["bin"], 0, 0
    for row, after in zip(bins, bins[1:]):
        lost += row["good"]
        caught += row["bad"]
        if caught / bad - lost / good > best:
            best, limit = caught / bad - lost / good, (row["bin"] + after["bin"]) / 2
    return limit


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url_column: str = "url",
               output: str = "judged") -> DataFrame:
    """``pages`` with a struct ``output``: host, path, rule (or null), verdict and score.

    ``rules`` is a short list of (``allow`` or ``block``, ``domain/path``). A rule fits its domain and
    all subdomains where the path starts with its own; the longest fitting one wins. A null URL is
    judged as an empty one. If the rules accept or reject no URL at all, there is nothing to learn
    from and URLs without a rule are allowed. An existing column named ``output`` is replaced; all
    others are returned as they are.
    """
    checkpoint_root(pages.sparkSession)
    key, score = free_name(pages, "url"), free_name(pages, "score")
    url = F.coalesce(F.col(f"`{url_column}`"), F.lit(""))
    urls = pages.select(url.alias("url")).distinct().select(
        "url", F.md5("url").alias("id"), (F.pmod(F.xxhash64("url"), F.lit(5)) == 0).alias("unseen"),
        _fitting(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"].alias("verdict"))
    count = lambda verdict: F.count_if((F.col("verdict") == verdict) & ~F.col("unseen"))
    grams = _grams(urls).groupBy("gram").agg(
        count("allow").alias("accepted"), count("block").alias("rejected")).transform(stored)
    model = _character_model(grams).transform(stored)
    scores = join_table(_grams(urls), model, "gram").groupBy("id", "unseen", "verdict").agg(
        F.avg("gain").alias("score")).transform(stored)
    limit = _best_limit(scores.where(F.col("unseen") & F.col("verdict").isNotNull()).select(
        "score", (F.col("verdict") == "allow").alias("accepted")))

    host, path = host_of(url), path_of(url)
    fitting = _fitting(host, path, rules)
    by_model = F.when(F.col(score) >= limit, "allow").otherwise("block")
    scored = scores.select(F.col("id").alias(key), F.col("score").alias(score))
    return pages.withColumn(key, F.md5(url)).join(scored, key, "left").withColumn(output, F.struct(
        host.alias("host"), path.alias("path"), fitting["rule"].alias("rule"),
        F.coalesce(fitting["verdict"], by_model).alias("verdict"),
        F.col(score).alias("score"))).drop(key, score)
