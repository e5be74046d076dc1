"""Judging URLs by rules, and by character models where no rule applies.

The URLs that the rules allow and those they block each train a variable-order Markov model with
Witten-Bell smoothing. A URL's score is the difference of its two log-likelihoods per character.
A logistic curve, fitted on labelled URLs that the models did not see, makes that a probability.
Characters are UTF-8 bytes. Everything that touches the URLs is made of built-in functions.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    get,
    least,
    length,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    tanh,
    transform,
    translate,
    when,
    xxhash64,
)

from tickloom.llm.columns import hash_text, empty_if_null
from tickloom.llm.tables import Materializer, join_lookup, workspace
from tickloom.scratch import broadcast_if_small, materialize

ALLOW, BLOCK = "allow", "block"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Two bytes that UTF-8 never uses mark the start and the end of a URL.
_START, _END = b"\xfe", b"\xff"
_ALPHABET_SIZE = 256
_HOLDOUT_MODULUS = 5


class UrlRule(NamedTuple):
    """A verdict for a host and its subdomains, on paths that start with `path`."""

    verdict: str
    host: str
    path: str


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the `host` and `path` of each `url`, and the longest `rule` that fits with its `verdict`.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z in lower case, and the path from
    there to `?` or `#`. Both are empty for a null URL or one without `://`. Where no rule fits,
    `rule` and `verdict` are null. Of equally long rules, the first listed wins.
    """
    host, path = (
        regexp_extract(empty_if_null("url"), "://([^/?#]*)([^?#]*)", i) for i in (1, 2)
    )
    rows = pages.withColumns(
        {
            "host": translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
            "path": path,
        }
    )

    def fits(rule: Column) -> Column:
        in_domain = concat(lit("."), col("host")).endswith(
            concat(lit("."), rule["host"])
        )
        return in_domain & col("path").startswith(rule["path"])

    ranked = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    table = array(*(struct(*map(lit, rule)) for rule in ranked))
    best = get(
        F.filter(
            table.cast("array<struct<verdict:string,host:string,path:string>>"), fits
        ),
        0,
    )
    return rows.withColumns(
        {"rule": concat(best["host"], best["path"]), "verdict": best["verdict"]}
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 5,
    min_context_count: int = 3,
    threshold: float = 0.5,
) -> DataFrame:
    """`apply_rules`, with the models' `verdict` where no rule fits.

    Also adds `log_ratio`, positive where a URL resembles the blocked ones, and `block_probability`,
    which blocks above `threshold`. A character is predicted from the longest context of under
    `order` characters that was seen `min_context_count` times. A repeated URL counts once, and a
    null one is empty. Unless both verdicts have URLs to train and to calibrate on, the probability
    is null and what no rule blocks is allowed.
    """
    ruled = apply_rules(pages, rules)
    url = empty_if_null("url")
    with workspace(pages.sparkSession, "url-models") as store:
        blocked = (col("verdict") == BLOCK).alias("blocked")
        distinct = ruled.select(url.alias("url"), blocked).distinct()
        urls = store(
            distinct.select(
                hash_text(col("url")).alias("key"),
                concat(lit(_START), col("url").cast("binary"), lit(_END)).alias(
                    "marked"
                ),
                "blocked",
                is_held_out(col("url")).alias("held_out"),
            )
        )
        training = urls.filter(col("blocked").isNotNull() & ~col("held_out"))
        weights = _ngram_weights(training, order, min_context_count, store)
        scores = store(_log_ratios(urls, weights, order))
        trained = training.select("blocked").distinct().count() == 2
        probability = _fit_platt_scaling(scores.filter(col("held_out") & lit(trained)))
        scores = scores.select(
            "key", "log_ratio", probability.alias("block_probability")
        )
        scored = join_lookup(ruled, materialize(scores), key=hash_text(url))

    learned = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", learned))


def is_held_out(url: Column) -> Column:
    """Whether a URL that a rule labels serves to calibrate the models instead of training them."""
    return pmod(xxhash64(url), lit(_HOLDOUT_MODULUS)) == 0


def _extract_ngrams(urls: DataFrame, order: int, *carried: str) -> DataFrame:
    """Every substring of up to `order` bytes of each marked URL, as `gram`."""
    ends = urls.withColumn("end", explode(sequence(lit(1), length("marked"))))
    sized = ends.withColumn("size", explode(sequence(lit(1), least("end", lit(order)))))
    gram = substring("marked", col("end") - col("size") + 1, col("size"))
    return sized.select(*carried, gram.alias("gram"))


def _ngram_weights(
    training: DataFrame, order: int, min_count: int, store: Materializer
) -> DataFrame:
    """A `weight` per `gram`, such that a URL's grams add up to its log-likelihood difference.

    Every known context charges the logarithm of its escape probability, and every known gram earns
    back what its own count adds. The empty gram holds the charge that each prediction pays.
    """
    gram = col("gram")
    predicted = _extract_ngrams(training, order, "blocked").filter(gram != lit(_START))
    counts = predicted.groupBy("blocked", "gram").count()
    counts = store(counts.withColumn("context", substring(gram, 1, length(gram) - 1)))
    seen, kinds = F.sum("count"), F.count("*")
    contexts = store(
        counts.groupBy("blocked", "context")
        .agg(
            seen.alias("seen"),
            (seen + kinds).alias("mass"),
            (kinds / (seen + kinds)).alias("escape"),
        )
        .filter(col("seen") >= min_count)
    )
    share = (col("count") / col("mass")).alias("share")
    levels = store(
        counts.join(contexts, ["blocked", "context"]).select(
            "blocked", gram, share, "escape"
        )
    )

    suffixes = transform(
        sequence(lit(1), length(gram)), lambda n: substring(gram, -n, n)
    )
    chains = levels.select(
        "blocked", gram.alias("whole"), posexplode(suffixes).alias("depth", "gram")
    )
    chain = sort_array(collect_list(struct("depth", "share", "escape")))
    lower = aggregate(
        F.slice(chain, 1, size(chain) - 1),
        lit(1 / _ALPHABET_SIZE),
        lambda below, level: level["share"] + level["escape"] * below,
    )
    own = element_at(chain, -1)
    gains = (
        chains.join(levels, ["blocked", "gram"])
        .groupBy("blocked", col("whole").alias("gram"))
        .agg(log1p(own["share"] / (own["escape"] * lower)).alias("weight"))
    )
    charges = contexts.select(
        "blocked", col("context").alias("gram"), log("escape").alias("weight")
    )
    signed = when(col("blocked"), col("weight")).otherwise(-col("weight"))
    # Decimals add up alike in any order, so equal inputs get equal verdicts.
    weight = F.sum(signed.cast("decimal(8,5)")).cast("decimal(8,5)")
    return gains.unionByName(charges).groupBy("gram").agg(weight.alias("weight"))


def _log_ratios(urls: DataFrame, weights: DataFrame, order: int) -> DataFrame:
    weights = broadcast_if_small(weights)
    per_prediction = (
        weights.filter(length("gram") == 0).agg(F.sum("weight")).first()[0] or 0
    )
    carried = ("key", "blocked", "held_out", "predictions")
    grams = _extract_ngrams(
        urls.withColumn("predictions", length("marked") - 1), order, *carried
    )
    total = coalesce(F.sum("weight").cast("double"), lit(0.0))
    ratio = total / col("predictions") + float(per_prediction)
    return (
        grams.join(weights, "gram", "left")
        .groupBy(*carried)
        .agg(ratio.alias("log_ratio"))
    )


def _fit_platt_scaling(held_out: DataFrame) -> Column:
    """Platt's logistic curve in `log_ratio`, fitted on a histogram of all held-out labelled URLs.

    Log ratios lie within a few hundred of 0, which bounds the histogram.
    """
    bins = (
        held_out.dropna(subset="blocked")
        .groupBy(F.round("log_ratio", 2), "blocked")
        .count()
    )
    ratio, blocked, count = np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    n_blocked = count @ blocked
    n_allowed = count @ (1 - blocked)
    if not (n_blocked and n_allowed):
        return lit(None).cast("double")

    # Softened targets keep the slope finite where the two kinds do not overlap.
    target = np.where(blocked, (n_blocked + 1) / (n_blocked + 2), 1 / (n_allowed + 2))
    features = np.column_stack((ratio, np.ones_like(ratio)))
    line = np.zeros(2)
    for _ in range(50):
        fitted = (1 + np.tanh(features @ line / 2)) / 2
        curvature = features.T * (count * fitted * (1 - fitted)) @ features
        line += np.linalg.lstsq(curvature, features.T @ (count * (target - fitted)))[0]
    return (1 + tanh((col("log_ratio") * float(line[0]) + float(line[1])) / 2)) / 2
