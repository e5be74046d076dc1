"""Score document quality by perplexity under a language model trained on trusted text.

Garbled and repetitive text has much higher perplexity than prose. Each language gets a threshold
from the quantiles of its own documents: the median plus a multiple of the spread around it. Unlike
a fixed quantile cutoff, this rejects almost nothing from a corpus that is already clean.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    percentile,
    pmod,
    sqrt,
    xxhash64,
)

from tickloom.llm import kneser_ney
from tickloom.llm.copy_groups import find_near_duplicate_groups
from tickloom.llm.passes import estimate_num_passes
from tickloom.llm.perplexity import log_perplexities, shard_model
from tickloom.llm.tables import join_lookup, document_key, limit_batch_bytes, workspace
from tickloom.scratch import broadcast_if_small

_HOLDOUT_MODULUS = 5
# Central quantiles stay representative even if a third of the documents are low quality.
_QUANTILES = [0.4, 0.5, 0.6]
# In nats. Keeps the threshold above the median even if a language's documents all score alike.
_MIN_SPREAD = 0.15


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    tolerance: float = 7.0,
    min_stable_words: int = 200,
) -> DataFrame:
    """Score `docs` (`doc_id`, `text`, `lang`) with a model trained on those in `trusted_ids`.

    One model for all languages is trained on 80% of the trusted texts. Log-perplexity quantiles are
    computed per language over all non-training texts. A group of exact or near duplicates counts
    once, using its median, and is excluded if any member was used for training. The threshold is
    the language's median plus `tolerance` times the range from the 40th to the 60th percentile.
    It is relaxed for texts shorter than `min_stable_words`, whose perplexity has higher variance.

    Adds `n_words`, `perplexity`, the threshold `max_perplexity`, and `keep`. Texts without words
    are rejected. Null is treated as a separate language, and a language with only training texts
    has no threshold. Duplicate rows get the same result. A null ID is never trusted.
    """
    trusted = trusted_ids.select("doc_id").distinct().withColumn("trusted", lit(True))
    is_holdout = pmod(xxhash64("text"), lit(_HOLDOUT_MODULUS)) == 0
    labeled_docs = docs.select("doc_id", "text", "lang")
    labeled_docs = labeled_docs.join(broadcast_if_small(trusted), "doc_id", "left")
    labeled_docs = labeled_docs.withColumn(
        "trains", col("trusted").isNotNull() & ~is_holdout
    )
    node_id = xxhash64("lang", "text")
    passes = estimate_num_passes(docs)
    with limit_batch_bytes(docs.sparkSession):
        duplicate_groups = find_near_duplicate_groups(
            docs.select(node_id.alias("node"), "text")
        )
        with workspace(docs.sparkSession, "weights") as materialize:
            model = shard_model(
                kneser_ney.train(
                    labeled_docs.filter("trains"), order, passes, materialize
                )
            )
        labeled_docs = labeled_docs.withColumn("node", node_id)
        scores = log_perplexities(
            labeled_docs, model, "lang", "trains", "node", passes=passes
        ).distinct()

    # An exact percentile keeps a count per distinct value, so round to bound the cardinality.
    score = col("log_perplexity")
    n_words = col("n_words")
    quantiles = percentile(F.round(score, 3), _QUANTILES).alias("quantiles")
    in_training_set = bool_or("trains").alias("trains")
    text_scores = (
        scores.filter(n_words > 0).groupBy("lang", "node", score).agg(in_training_set)
    )
    grouped_texts = text_scores.join(duplicate_groups, "node", "left").groupBy(
        "lang", coalesce("group", "node")
    )
    group_medians = grouped_texts.agg(
        F.median(F.round(score, 3)).alias("log_perplexity"), in_training_set
    )
    lang_quantiles = group_medians.filter("NOT trains").groupBy("lang").agg(quantiles)
    scores = join_lookup(scores, broadcast_if_small(lang_quantiles), lang=col("lang"))

    low, median, high = (col("quantiles")[index] for index in range(3))
    length_factor = sqrt(greatest(lit(1.0), min_stable_words / (n_words + 1)))
    threshold = (
        median + tolerance * greatest(high - low, lit(_MIN_SPREAD)) * length_factor
    )
    results = scores.select(
        *document_key(),
        "lang",
        n_words,
        exp(score).alias("perplexity"),
        exp(threshold).alias("max_perplexity"),
        ((n_words > 0) & ~(score > threshold).eqNullSafe(True)).alias("keep"),
    )
    return join_lookup(docs, results, **document_key(), lang=col("lang"))
