"""URL filters: rules first, then a comparison of two character models.

A rule names a host and the beginning of a path, and judges all URLs under both.
URLs that rules accept or reject teach two variable-order Markov models: each
predicts a character from up to three before it, and leans on shorter contexts
where it has seen few cases. A URL without a rule is judged by the mean
difference of its characters' log-likelihoods, against a threshold that the
known URLs set.

Characters are mapped to an alphabet of :data:`LETTERS`, so the model has at most
``len(LETTERS) ** 4`` rows (two million, and far fewer in practice) and may be
broadcast whatever the number of URLs.

Results for odd rows: a null URL, or one without ``://``, has an empty host and
path and fits no rule. The models judge it like any other; a null or empty URL
gives them nothing to score and is blocked. If the rules accept or reject nothing,
all other URLs are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.llm.texts import stored

#: What a model reads: digits count as 0, anything else that is not listed as ~, and ^ fills the start.
LETTERS = "abcdefghijklmnopqrstuvwxyz0/.-:?=&_%#^~"
ORDER = 4
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ASCII_UPPER, ASCII_LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (``host/path``) for ``host`` or a parent of it and a beginning of ``path``."""
    tests = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, _, start = rule.partition("/")
        tests.append(F.when(((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}"), rule))
    return F.coalesce(*tests, F.lit(None).cast("string"))


def _grams(urls: DataFrame, *keep: str) -> DataFrame:
    """One row for each character of each URL: the character after the three before it."""
    lower = F.regexp_replace(F.translate("url", ASCII_UPPER, ASCII_LOWER), "[0-9]", "0")
    read = F.concat(F.lit("^" * (ORDER - 1)), F.regexp_replace(lower, r"[^a-z0/.:?=&_%#-]", "~"))
    return (urls.select(*keep, read.alias("read")).where(F.length("read") >= ORDER)
            .select(*keep, F.explode(F.transform(F.sequence(F.lit(1), F.length("read") - (ORDER - 1)),
                                                 lambda k: F.col("read").substr(k, F.lit(ORDER)))).alias("gram")))


def character_models(urls: DataFrame, weight: float = 4.0) -> DataFrame:
    """``gram`` and ``lean``: how much likelier accepted URLs continue so than rejected ones.

    ``urls`` has url, accepted and rejected (0 or 1). Every character of every URL has its row, as
    a mixture of all context lengths in which a shorter one counts as ``weight`` cases."""
    seen = stored(_grams(urls, "accepted", "rejected").groupBy("gram")
                  .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")), "grams")
    log = {}
    for kind in ("accepted", "rejected"):
        chance: Column = F.lit(1 / len(LETTERS))
        for length in range(1, ORDER):
            before = F.col("gram").substr(ORDER - length, length)
            whole = F.col("gram").substr(ORDER - length, length + 1)
            cases = F.sum(kind).over(Window.partitionBy(before))
            chance = (F.sum(kind).over(Window.partitionBy(whole)) + weight * chance) / (cases + weight)
        log[kind] = F.log(chance)
    return seen.select("gram", (log["accepted"] - log["rejected"]).alias("lean"))


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], key: str = "page_id",
               url: str = "url") -> DataFrame:
    """Per row of ``pages``: key, host, path, rule, verdict (allow or block) and score."""
    address = F.col("url")
    judged = pages.select(F.col(key).alias("key"), F.col(url).alias("url")).select(
        "key", "url", host_of(address).alias("host"), path_of(address).alias("path"))
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), [*allow, *block]))
    known = F.when(F.col("rule").isin(*allow), "allow").when(F.col("rule").isin(*block), "block")
    # Each distinct URL is scored once, however often it occurs.
    distinct = judged.where("url is not null").groupBy("url").agg(F.first("rule").alias("rule")).select(
        "url", F.coalesce((known == "allow").cast("int"), F.lit(0)).alias("accepted"),
        F.coalesce((known == "block").cast("int"), F.lit(0)).alias("rejected"))
    model = stored(character_models(distinct), "url_model")
    scores = stored(_grams(distinct, "url", "accepted", "rejected").join(F.broadcast(model), "gram")
                    .groupBy("url", "accepted", "rejected").agg(F.avg("lean").alias("score")), "url_scores")
    edge = scores.agg(F.expr("percentile_approx(score, 0.1) filter (where accepted = 1)").alias("low"),
                      F.expr("percentile_approx(score, 0.9) filter (where rejected = 1)").alias("high")).first()
    threshold = float("-inf") if edge.low is None or edge.high is None else (edge.low + edge.high) / 2
    learned = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return (judged.join(scores.select("url", "score"), "url", "left")
            .select("key", "host", "path", "rule", F.coalesce(known, learned).alias("verdict"), "score"))
