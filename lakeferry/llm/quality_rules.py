"""Quality rules whose cutoffs rarely reject a good document, with a guarantee.

Every text is measured by simple counts. Fixed limits reject what is plainly broken; the other
cutoffs are learnt from documents labelled as good, for each stratum (such as a language) on
its own:

1. A part of the good documents gives a ladder of cutoffs for all rules together, from those far
   beyond any good document to stricter ones.
2. The others, held out, test the ladder step by step. A step stands if so few of them are
   rejected that, were the true share ``RISK`` or more, this would happen with a probability of
   ``DOUBT`` at most: an exact binomial test. The first step that fails ends the ladder, and the
   last one that stands gives the stratum's cutoffs.
3. ``DOUBT`` is divided by the number of strata, so that with a probability of 1 - ``DOUBT`` no
   stratum at all loses more than ``RISK`` of its good documents to the learnt rules.

A stratum with too few labels for any step to stand keeps all that the fixed limits let through.
All steps are DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.common import bound, stored

RISK = 0.02
DOUBT = 0.05
#: The ladder's first steps lie beyond the largest value of a good document, by so many times its
#: distance to the median; the others are where each rule alone rejects such a share of them.
BEYOND = (4.0, 2.0, 1.0, 0.5)
SHARES = (0.0, 0.0005, 0.001, 0.002, 0.004, 0.008, 0.016)
#: One in so many good documents draws the ladder; the others test it.
DRAWING = 4
#: Up to this many strata, their cutoffs are sent to all tasks; those of more are joined by shuffle.
SENT_STRATA = 10_000

#: Texts with fewer words are rejected, and those with more than ``MOST_REPEATED`` hundredths of
#: their words in repeated runs of ``RUN`` words.
LEAST_WORDS = 20
MOST_REPEATED = 30
RUN = 8

WHITE = " \\t\\n\\x0B\\f\\r"

#: What the learnt rules measure; a text is rejected above a cutoff.
RULES = {
    "symbols": "n_symbols / n_words",
    "capitals": "n_capitals / word_chars",
    "marks": "n_marks / word_chars",
    "repeated words": "n_repeat_words / n_words",
    "repeated lines": "n_dup_lines / n_lines",
    "long words": "word_chars / n_words",
    "short words": "n_words / word_chars",
}


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of ``RUN`` words that stand in the text twice or more.

    Hashes of all runs tell most texts, where none repeats, from the others, whose runs are then
    compared as text."""
    starts = F.sequence(F.lit(0), F.size(words) - RUN)
    hashed = F.transform(starts, lambda at: F.xxhash64(*[F.get(words, at + k) for k in range(RUN)]))
    repeats = bound(hashed, lambda h: F.size(F.array_distinct(h)) < F.size(h))
    runs = F.sort_array(F.transform(starts, lambda at: F.struct(F.array_join(F.slice(words, at + 1, RUN), " ").alias("run"), at.alias("at"))))
    like = lambda ordered, one, k: F.coalesce(F.get(ordered, k)["run"] == one["run"], F.lit(False))
    places = bound(runs, lambda r: F.sort_array(F.transform(F.filter(r, lambda one, k: like(r, one, k - 1) | like(r, one, k + 1)), lambda one: one["at"])))
    reach = bound(places, lambda p: F.aggregate(F.transform(p, lambda at, k: F.least(F.lit(RUN), F.coalesce(F.get(p, k + 1) - at, F.lit(RUN)))), F.lit(0), lambda a, b: a + b))
    return F.when(F.size(words) <= RUN, F.lit(0)).when(repeats, reach).otherwise(F.lit(0))


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """``doc_id``, ``stratum`` and the counts of every text, all of them long. Words are runs
    without ASCII white space."""
    rows = docs.select(F.col(key).alias("doc_id"), F.col(stratum).alias("stratum"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    cut = rows.select("doc_id", "stratum", "text", F.array_remove(F.split("text", f"[{WHITE}]+"), "").alias("words"), F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(f"[^{WHITE}]"))).alias("lines"))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": count(r"[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": count(r"\p{Lu}"),
        "n_marks": count(rf"[^\p{{L}}\p{{M}}\p{{N}}{WHITE}]"),
    }
    return cut.select("doc_id", "stratum", *[c.cast("long").alias(n) for n, c in counts.items()])


def log_factorial(n: Column) -> Column:
    """The logarithm of n!, to about 13 digits: by Stirling's series beyond 20."""
    x = F.greatest(n, F.lit(21)).cast("double")
    series = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def at_most(k: Column, n: Column, p: float) -> Column:
    """The probability of ``k`` or fewer hits in ``n`` trials of probability ``p``; 1 where ``k``
    is above the mean, without a closer look.

    The terms are added from the largest down, as far as they count in a double."""
    largest = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p))
    last = F.greatest(F.lit(1), k - (F.sqrt(n * p) * 10).cast("long") - 50)
    steps = F.when(k >= 1, F.sequence(k, last, F.lit(-1).cast("long"))).otherwise(F.array().cast("array<long>"))
    first = F.struct(F.lit(1.0).alias("sum"), F.lit(1.0).alias("term"))

    def add(so_far: Column, i: Column) -> Column:
        term = so_far["term"] * i * (1 - p) / ((n - i + 1) * p)
        return F.struct((so_far["sum"] + term).alias("sum"), term.alias("term"))

    return F.when(k > n * p, F.lit(1.0)).otherwise(largest * F.aggregate(steps, first, add, lambda end: end["sum"]))


def step_of(cutoffs: Column) -> Column:
    """The first step of the ladder that rejects a row with these ``values``; the ladder's length
    if none does."""
    steps = F.zip_with("values", cutoffs, lambda value, ladder: F.size(F.filter(ladder, lambda cut: value <= cut)))
    return F.array_min(steps)


def learn_cutoffs(good: DataFrame, risk: float = RISK, doubt: float = DOUBT) -> tuple[DataFrame, int]:
    """``stratum``, ``cutoffs`` (each rule's ladder) and ``stands`` (how many steps of it stand the
    test), from good documents (``doc_id``, ``stratum``, ``values``); and the number of strata."""
    draws = F.pmod(F.xxhash64("doc_id"), F.lit(DRAWING)) == 0
    quantiles = [F.percentile_approx(F.get("values", F.lit(k)), [0.5, *[1 - s for s in SHARES]], 100_000) for k in range(len(RULES))]
    beyond = lambda q: F.array(*[F.get(q, F.lit(1)) * (1 + b) - F.get(q, F.lit(0)) * b for b in BEYOND])
    ladders = F.transform("quantiles", lambda q: F.concat(beyond(q), F.slice(q, 2, len(SHARES))))
    drawn = good.where(draws).groupBy("stratum").agg(F.array(*quantiles).alias("quantiles")).select("stratum", ladders.alias("cutoffs"))
    drawn = stored(drawn, "quality-ladders")
    strata = drawn.count()
    reached = with_cutoffs(good.where(~draws), drawn, strata).groupBy("stratum", step_of(F.col("cutoffs")).alias("step")).agg(F.count("*").alias("n"))
    tested = reached.groupBy("stratum").agg(F.collect_list(F.struct("step", "n")).alias("steps"), F.sum("n").alias("n"))
    rejected = lambda step: F.aggregate(F.filter("steps", lambda s: s["step"] <= step), F.lit(0).cast("long"), lambda a, s: a + s["n"])
    results = F.array(*[at_most(rejected(k), F.col("n"), risk) <= doubt / max(strata, 1) for k in range(len(BEYOND + SHARES))], F.lit(False))
    stands = tested.select("stratum", (F.array_position(results, False) - 1).cast("int").alias("stands"))
    found = drawn.join(stands.withColumnRenamed("stratum", "own"), F.col("stratum").eqNullSafe(F.col("own"))).drop("own")
    return stored(found, "quality-cutoffs"), strata


def with_cutoffs(rows: DataFrame, cutoffs: DataFrame, strata: int) -> DataFrame:
    """Rows with what is known of their stratum, null strata included."""
    cutoffs = cutoffs.withColumnRenamed("stratum", "own")
    small = F.broadcast(cutoffs) if strata <= SENT_STRATA else cutoffs
    return rows.join(small, F.col("stratum").eqNullSafe(F.col("own")), "left").drop("own")


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang", risk: float = RISK, doubt: float = DOUBT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (rejected by the fixed limits), ``kept``
    and ``reasons``, the learnt rules that reject it, else empty.

    ``labels`` has the keys of good documents. Null texts have no words and fail. Rows with equal
    keys are judged each on its own text; null keys have no label; a null stratum is one like the
    others. An empty table gives no rows; without labels, only the fixed limits reject. Columns
    not named here are ignored.
    """
    broken = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    values = F.array(*[F.coalesce(F.expr(f"try_divide({rule.replace(' / ', ', ')})"), F.lit(0.0)) for rule in RULES.values()])
    rows = stored(measure(docs, key, text, stratum).withColumn("base_failed", broken).withColumn("values", values), "quality-measures")
    good = rows.where("not base_failed").join(labels.select(F.col(key).alias("doc_id")).distinct(), "doc_id", "left_semi")
    cutoffs, strata = learn_cutoffs(good.select("doc_id", "stratum", "values"), risk, doubt)
    names = F.array(*map(F.lit, RULES))
    above = lambda: F.filter(names, lambda _, k: F.get("values", k) > F.get(F.get("cutoffs", k), F.col("stands") - 1))
    reasons = F.when(F.coalesce("stands", F.lit(0)) > 0, above()).otherwise(F.array().cast("array<string>"))
    judged = with_cutoffs(rows, cutoffs, strata).withColumn("reasons", reasons)
    kept = ~F.col("base_failed") & (F.size("reasons") == 0)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "reasons")
