"""Train an interpolated modified Kneser-Ney model using aggregations and joins.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling". With
P(w | h) = alpha(h w) + backoff(h) P(w | h'), where alpha is the discounted probability and h' is
the lower-order context, a text's log-probability is a sum: each known context adds log backoff(h),
and each known n-gram adds log(1 + alpha / (backoff P(w | h'))). The model is a table of these
terms, so scoring is a join in which unmatched n-grams contribute zero. Unigrams back off to an
out-of-vocabulary probability based on the word's shape and spelling.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, log, rint, when

from tickloom.llm.ngrams import (
    BEGIN,
    END,
    WEIGHT_UNIT,
    ngram_columns,
    ngram_counts,
    ngram_key,
)
from tickloom.llm.passes import PassSpec
from tickloom.llm.spelling import SpellingModel, distinct_words, fit_spelling_model
from tickloom.llm.tables import Materializer, stored, workspace

# DataFrames of n-grams or their contexts, keyed by n-gram order.
_NgramsByOrder = Mapping[int, DataFrame]


@dataclass(frozen=True)
class LanguageModel:
    """A language model over n-grams of up to `order` tokens.

    `weights` has columns `key`, `weight` and `uses` (occurrences in the training data). An n-gram
    that is also a context has one row per role. Their weights are additive and their `uses` match.

    Every prediction also includes the token's `spelling` log-probability and `floor`, the log
    backoff of the empty context. The weight of an in-vocabulary token offsets both.
    """

    order: int
    weights: DataFrame
    spelling: SpellingModel
    floor: float


def train(
    training_df: DataFrame,
    order: int = 3,
    passes: int = 1,
    store_weights: Materializer = stored,
) -> LanguageModel:
    """Train a model on the `text` column. Empty input yields a model that is uniform over bytes.

    The vocabulary size is unbounded. Following common practice, highest-order n-grams that occur
    once are pruned and their probability mass goes to the lower orders.

    `passes` sets how many passes the work is split into and does not affect the result. N-grams are
    partitioned by their most recent context token, so an n-gram shares a pass with its context and
    its suffixes down to bigrams. The weights remain valid as long as the tables written by
    `store_weights` exist.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    spark = training_df.sparkSession
    pass_specs = [PassSpec(index, passes) for index in range(passes)]
    with workspace(spark, "language-model") as store, ExitStack() as exit_stack:
        vocabulary = store(distinct_words(training_df))
        spelling = fit_spelling_model(vocabulary)

        pass_stacks = {
            pass_spec: exit_stack.enter_context(ExitStack()) for pass_spec in pass_specs
        }
        pass_stores = {
            pass_spec: pass_stacks[pass_spec].enter_context(workspace(spark, "ngrams"))
            for pass_spec in pass_specs
        }
        ngrams_by_pass, count_frequencies = {}, Counter()
        for pass_spec in pass_specs:
            ngrams_by_pass[pass_spec], pass_frequencies = _count_ngrams(
                training_df, order, pass_spec, pass_stores[pass_spec]
            )
            count_frequencies += pass_frequencies

        sum_exprs = (F.sum(name).alias(name) for name in ("count", "occurrences"))
        unigrams = store(
            _union_all(tables[1] for tables in ngrams_by_pass.values())
            .groupBy(ngram_columns(1))
            .agg(*sum_exprs)
        )
        count_frequencies += _compute_count_frequencies(unigrams, 1)
        unigrams = _apply_discounts(unigrams, count_frequencies, 1)
        for pass_spec in pass_specs:
            higher_orders = {
                n: _apply_discounts(ngrams_by_pass[pass_spec][n], count_frequencies, n)
                for n in range(2, order + 1)
            }
            ngrams_by_pass[pass_spec] = {1: unigrams} | higher_orders

        lower_order_df = (
            unigrams
            if order == 2
            else _union_all(tables[order - 1] for tables in ngrams_by_pass.values())
        )
        context_totals = _compute_context_totals(lower_order_df, unigrams, order)
        contexts_by_pass = {}
        for pass_spec, ngrams_by_order in ngrams_by_pass.items():
            context_stats = {
                length: _compute_context_stats(ngrams_by_order[length], length)
                for length in range(2, order)
            }
            context_stats[order] = _compute_highest_order_context_stats(
                ngrams_by_order[order], context_totals, order, pass_spec
            )
            contexts_by_pass[pass_spec] = {
                length: pass_stores[pass_spec](df)
                for length, df in context_stats.items()
            }

        empty_context = store(_compute_context_stats(unigrams, 1))
        floor = sum(row[0] for row in empty_context.select(log("backoff")).collect())
        unigram_weights = store_weights(
            _interpolate_unigrams(
                unigrams.crossJoin(empty_context), vocabulary, spelling
            )
        )
        weight_dfs = [unigram_weights.drop("probability")]
        for pass_spec in pass_specs:
            with pass_stacks[pass_spec]:
                weight_dfs.append(
                    _compute_pass_weights(
                        ngrams_by_pass[pass_spec],
                        contexts_by_pass[pass_spec],
                        unigram_weights,
                        store_weights,
                    )
                )
    return LanguageModel(order, _union_all(weight_dfs), spelling, floor)


def estimate_discounts(count_frequencies: list[int]) -> list[float]:
    """Estimate discounts for counts 1, 2 and 3+ from the number of n-grams with counts 1 to 4.

    Falls back to half the count when sparse data gives no estimate between 0 and the count.
    """
    ratio = count_frequencies[0] / max(
        1, count_frequencies[0] + 2 * count_frequencies[1]
    )
    estimates = [
        (
            n - (n + 1) * ratio * count_frequencies[n] / count_frequencies[n - 1]
            if count_frequencies[n - 1]
            else 0
        )
        for n in (1, 2, 3)
    ]
    return [value if 0 < value < n else n / 2 for n, value in enumerate(estimates, 1)]


def _count_ngrams(
    training_df: DataFrame, order: int, pass_spec: PassSpec, store: Materializer
) -> tuple[_NgramsByOrder, Counter]:
    """Return one pass's n-gram counts, and the count frequencies for orders 2 and above.

    Most highest-order n-grams are singletons, which are not needed outside this function.
    """
    with workspace(training_df.sparkSession, "ngram-counts") as store_counts:
        counts = store_counts(ngram_counts(training_df, order, pass_spec))
        counts = counts.withColumn("occurrences", col("count"))
        ngrams_by_order, count_frequencies = {
            order: store(counts.filter("count > 1"))
        }, Counter()
        for length in range(order - 1, 0, -1):
            count_frequencies += _compute_count_frequencies(counts, length + 1)
            if length == 1 and order > 2:
                # All bigrams stay on disk, so one shuffle can aggregate unigrams across all passes.
                ngrams_by_order[1] = counts.withColumn("count", lit(1))
            else:
                counts = ngrams_by_order[length] = store(
                    _count_continuations(counts, length)
                )
    return ngrams_by_order, count_frequencies


def _compute_count_frequencies(counts: DataFrame, length: int) -> Counter:
    """Return the number of n-grams with each count from 1 to 4, keyed by (length, count)."""
    rows = (
        counts.filter("count <= 4").groupBy(col("count").alias("n")).count().collect()
    )
    return Counter({(length, count): num_ngrams for count, num_ngrams in rows})


def _apply_discounts(
    counts: DataFrame, count_frequencies: Counter, length: int
) -> DataFrame:
    """Add a `kept` column containing the discounted count."""
    count = col("count")
    d1, d2, d3_plus = estimate_discounts(
        [count_frequencies[length, n] for n in (1, 2, 3, 4)]
    )
    discount = when(count == 1, d1).when(count == 2, d2).otherwise(d3_plus)
    return counts.withColumn("kept", count - discount)


def _count_continuations(higher_order_df: DataFrame, length: int) -> DataFrame:
    """Compute continuation counts: the number of distinct tokens preceding each n-gram."""
    ngram_cols = ngram_columns(length)
    occurrences = F.sum("occurrences").alias("occurrences")
    counts = higher_order_df.groupBy(ngram_cols).agg(
        F.count("*").alias("count"), occurrences
    )
    return counts.sortWithinPartitions(ngram_cols[0])


def _compute_context_stats(ngrams_df: DataFrame, length: int) -> DataFrame:
    """Compute `total`, `backoff` and `uses` for each context that retains probability mass."""
    context_cols = ngram_columns(length)[1:]
    total = F.sum("count")
    backoff = (1 - F.sum("kept") / total).alias("backoff")
    uses = F.sum("occurrences").alias("uses")
    return (
        ngrams_df.groupBy(context_cols)
        .agg(total.alias("total"), backoff, uses)
        .filter("backoff < 1")
    )


def _compute_context_totals(
    lower_order_df: DataFrame, unigrams: DataFrame, order: int
) -> DataFrame:
    """Compute the `total` count of each highest-order context that occurs more than once.

    A context's total equals its own occurrence count. The all-BEGIN context uses the count of END
    tokens, since each occurs once per text.
    """
    begin_context = [lit(BEGIN).cast("long")] * (order - 1)
    begin_total = unigrams.filter(col(*ngram_columns(1)) == END).select(
        *begin_context, "occurrences"
    )
    totals = lower_order_df.select(*ngram_columns(order - 1), "occurrences").union(
        begin_total
    )
    return totals.toDF(*ngram_columns(order)[1:], "total").filter("total > 1")


def _compute_highest_order_context_stats(
    repeated_ngrams: DataFrame,
    context_totals: DataFrame,
    order: int,
    pass_spec: PassSpec,
) -> DataFrame:
    """Compute context statistics for the highest order, where only repeated n-grams retain mass."""
    context_cols = ngram_columns(order)[1:]
    discounted_totals = repeated_ngrams.groupBy(context_cols).agg(
        F.sum("kept").alias("kept")
    )
    joined = discounted_totals.join(
        context_totals.filter(pass_spec.takes(col(context_cols[0]))), context_cols
    )
    backoff = (1 - col("kept") / col("total")).alias("backoff")
    return joined.select(*context_cols, "total", backoff, col("total").alias("uses"))


def _interpolate_unigrams(
    unigrams: DataFrame, vocabulary: DataFrame, spelling: SpellingModel
) -> DataFrame:
    """Compute unigram `probability` and `weight`, in log space to avoid underflow on long words."""
    ngram_cols = ngram_columns(1)
    unigrams = unigrams.join(
        spelling.of_vocabulary(vocabulary).toDF(*ngram_cols, "new"), ngram_cols, "left"
    )
    log_backoff_prob = (
        log("backoff") + coalesce("new", lit(spelling.mark)) * WEIGHT_UNIT
    )
    return _compute_ngram_weights(unigrams, ngram_cols, log_backoff_prob)


def _compute_pass_weights(
    ngrams_by_order: _NgramsByOrder,
    contexts: _NgramsByOrder,
    lower_order_df: DataFrame,
    store_weights: Materializer,
) -> DataFrame:
    """Compute and store one pass's n-gram and context weights, starting from the unigrams."""
    order, lower_order_weights = max(contexts), []
    for length in range(2, order):
        lower_order_df = _interpolate_ngrams(
            ngrams_by_order[length], contexts[length], lower_order_df, length
        )
        if length == order - 1:
            # Only repeated n-grams are kept at the highest order, and their suffixes repeat too.
            lower_order_df = lower_order_df.withColumn(
                "probability", when(col("uses") > 1, col("probability"))
            )
        lower_order_df = store_weights(lower_order_df)
        lower_order_weights.append(lower_order_df.drop("probability"))

    highest_order_weights = _interpolate_ngrams(
        ngrams_by_order[order], contexts[order], lower_order_df, order
    ).drop("probability")
    backoff_weights = (
        df.select(
            *_build_term_columns(ngram_columns(length)[1:], log("backoff"), "uses")
        )
        for length, df in contexts.items()
    )
    return _union_all(
        [
            *lower_order_weights,
            store_weights(_union_all([highest_order_weights, *backoff_weights])),
        ]
    )


def _interpolate_ngrams(
    ngrams_df: DataFrame, contexts: DataFrame, lower_order_df: DataFrame, length: int
) -> DataFrame:
    """Compute n-gram `probability` and `weight` by interpolating with the next lower order."""
    lower_order_probs = lower_order_df.select(
        "key", col("probability").alias("lower")
    ).filter("lower IS NOT NULL")
    ngrams_df = ngrams_df.join(contexts, ngram_columns(length)[1:])
    ngrams_df = ngrams_df.join(
        lower_order_probs, ngram_key(ngram_columns(length - 1)) == col("key")
    )
    return _compute_ngram_weights(
        ngrams_df, ngram_columns(length), log(col("backoff") * col("lower"))
    )


def _compute_ngram_weights(
    ngrams_df: DataFrame, ngram_cols: list[str], log_backoff_prob: Column
) -> DataFrame:
    probability = col("kept") / col("total") + exp(log_backoff_prob)
    term_cols = _build_term_columns(
        ngram_cols, log(probability) - log_backoff_prob, "occurrences"
    )
    return ngrams_df.select(*term_cols, probability.cast("float").alias("probability"))


def _build_term_columns(
    ngram_cols: list[str], nats: Column, uses_col: str
) -> list[Column]:
    return [
        ngram_key(ngram_cols).alias("key"),
        _units(nats).alias("weight"),
        col(uses_col).alias("uses"),
    ]


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _units(nats: Column) -> Column:
    return rint(nats / WEIGHT_UNIT).cast("long").alias("weight")
