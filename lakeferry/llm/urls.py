"""URL filter: written rules first, character language models for the rest.

Rules allow or block hosts, with all their subdomains, and paths. The URLs that they decide
teach two variable-order Markov models of characters, one of allowed and one of blocked
URLs. Each order is smoothed by the one below it. Any other URL is judged by the difference
of its log-likelihoods per character, against a threshold set on URLs kept out of the counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.llm.common import ship_code, stored
from lakeferry.llm.pretokens import batches


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

ORDER = 5
#: How strongly the next lower order counts, in observations.
BACKOFF = 2.0
STEPS = 200
POINTS = 1 << 32


def parts(url: Column) -> tuple[Column, Column]:
    """Host and path, both empty without ``://``. Only A to Z are lower-cased."""
    after = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1)).otherwise(None)
    rest = F.substr(url, F.length(after) + 4)
    find = lambda group: F.coalesce(F.regexp_extract(rest, r"(?s)^([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(find(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), find(2)


def first_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def windows(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts and a closing one: the ``ORDER`` bytes before it and the
    byte itself, as one number. Last, how many positions each text has."""
    encoded = [bytes(ORDER) + t.encode() + b"\n" for t in texts]
    sizes = np.array([len(t) - ORDER for t in encoded], np.int64)
    data = np.frombuffer(b"".join(encoded), np.uint8).astype(np.int64)
    first = np.arange(sizes.sum()) + ORDER * np.repeat(np.arange(len(texts)), sizes)
    found = np.zeros(len(first), np.int64)
    for k in range(ORDER + 1):
        found = (found << 8) | data[first + k]
    return found, sizes


def spread(urls: DataFrame) -> DataFrame:
    """One row per position of each URL: the URL's ``row``, ``allowed`` and ``blocked`` with
    the ``window`` there."""
    ship_code(urls.sparkSession)
    kept = ["row", "allowed", "blocked"]

    def add(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in batches(frames, "text", 200_000):
            found, sizes = windows(run.column("text").to_pylist())
            owner = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            yield pa.RecordBatch.from_arrays([*[run.column(k).take(owner) for k in kept], pa.array(found)], [*kept, "window"])

    return urls.select(*kept, "text").mapInArrow(add, "row long, allowed int, blocked int, window long")


def learn(positions: DataFrame) -> DataFrame:
    """How much likelier each ``window``'s last byte is in allowed than in blocked URLs, given
    the bytes before it: ``points``, the difference of logarithms in units of 1 / ``POINTS``.

    Every context has a count of its own, however many there are. Windows of each order are
    joined to those one byte shorter; at most 256 of them share a context or a shorter window.

    Here and in the later joins, both sides grow with the URLs and take far more memory than their
    files suggest, so they are merged and never sent whole to every task.
    """
    seen = stored(positions.groupBy("window").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")), "url-windows")
    sides, known = ("allowed", "blocked"), None
    for order in range(ORDER + 1):
        last = lambda count: F.col("window").bitwiseAND(F.lit((1 << 8 * count) - 1))
        own = seen.groupBy(last(order + 1).alias("window")).agg(*[F.sum(k).alias(k) for k in sides])
        context = Window.partitionBy(F.shiftright("window", 8))
        own = own.select("window", last(order).alias("shorter"), *sides, *[F.sum(k).over(context).alias(f"{k}_before") for k in sides])
        own = own.join(known.hint("merge"), "shorter") if known else own.select("*", *[F.lit(1 / 256).alias(f"{k}_likely") for k in sides])
        likely = {k: (F.col(k) + BACKOFF * F.col(f"{k}_likely")) / (F.col(f"{k}_before") + BACKOFF) for k in sides}
        known = own.select(F.col("window").alias("shorter"), *[v.alias(f"{k}_likely") for k, v in likely.items()])
    points = F.round((F.log("allowed_likely") - F.log("blocked_likely")) * POINTS).cast("long")
    return known.select(F.col("shorter").alias("window"), points.alias("points"))


def score(urls: DataFrame) -> DataFrame:
    """The ``difference`` of each ``row``: how much likelier per character its ``text`` is among
    the URLs marked ``allowed`` than among those marked ``blocked`` (1 or 0 each). Whole
    numbers are added up, so the order of the rows doesn't matter."""
    positions = spread(urls)
    found = positions.select("row", "window").join(learn(positions).hint("merge"), "window")
    return found.groupBy("row").agg((F.sum("points") / F.count("*") / POINTS).alias("difference"))


def calibrate(scored: DataFrame) -> float:
    """The threshold with the fewest mistakes, both kinds weighing the same, on URLs whose
    verdicts are known; 0 if either kind is missing."""
    step = F.floor(F.greatest(F.least("difference", F.lit(5.0)), F.lit(-5.0)) * STEPS)
    bins = scored.groupBy(step.alias("bin")).agg(F.count_if("allowed").alias("allowed"), F.count_if(~F.col("allowed")).alias("blocked")).orderBy("bin").collect()
    allowed, blocked = (np.array([r[k] for r in bins], float) for k in ("allowed", "blocked"))
    if not allowed.sum() or not blocked.sum():
        return 0.0
    lost = np.append(0, np.cumsum(allowed)) / allowed.sum() + 1 - np.append(0, np.cumsum(blocked)) / blocked.sum()
    best = np.flatnonzero(lost == lost.min())
    # No URL lies between one bin's end and the next one's start.
    starts, ends = np.array([r["bin"] for r in bins]) / STEPS, np.array([r["bin"] + 1 for r in bins]) / STEPS
    return float((np.append(starts[0], ends)[best[0]] + np.append(starts, ends[-1])[best[-1]]) / 2)


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """A verdict for every URL.

    Returns the key, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` (``allow``
    or ``block``: the rule's, else the models') and ``difference``. The models read whole URLs. Null URLs have empty
    parts and are judged by the models like any other. If the rules decide no URL either
    way, the models know one side at most and everything left is allowed.
    """
    host, path = parts(F.col(url))
    found = pages.select(F.col(key), host.alias("host"), path.alias("path"), F.coalesce(url, F.lit("")).alias("text"))
    found = found.withColumn("fit", first_rule(rules, F.col("host"), F.col("path")))
    ruled, text = F.col("fit.verdict"), F.col("text")
    apart = F.pmod(F.xxhash64(text), F.lit(5)) == 0
    taught = lambda verdict: F.coalesce((ruled == verdict) & ~apart, F.lit(False)).cast("int").alias({"allow": "allowed", "block": "blocked"}[verdict])
    found = found.select(key, "host", "path", "fit.rule", ruled.alias("ruled"), "text", apart.alias("apart"), taught("allow"), taught("block"))
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "urls")
    scored = stored(found.select("row", key, "host", "path", "rule", "ruled", "apart").join(score(found).hint("merge"), "row"), "url-scores")
    both = found.agg(F.max("allowed") + F.max("blocked")).first()[0] == 2
    known = scored.where("apart and ruled is not null").select("difference", (F.col("ruled") == "allow").alias("allowed"))
    threshold = calibrate(known) if both else float("-inf")
    verdict = F.coalesce("ruled", F.when(F.col("difference") >= threshold, "allow").otherwise("block"))
    return scored.select(key, "host", "path", "rule", verdict.alias("verdict"), "difference")
