"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask and mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory containing the
labels and the benchmark. Every stage except the last returns the same columns as `docs`.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tickloom.llm import mixing
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.personal_data import find_personal_data
from tickloom.llm.quality import score_quality
from tickloom.llm.queries import SOURCE_WEIGHTS, trusted_ids
from tickloom.llm.tables import read_corpus, stored
from tickloom.scratch import new_scratch_path
from tickloom.session import get_session

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "lang")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is an outlier for their language."""
    return _restore_columns(
        score_quality(
            _alias_passthrough_columns(docs), trusted_ids(spark, sf_dir)
        ).filter("keep"),
        docs,
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    flagged_df = find_contamination(
        _alias_passthrough_columns(docs), read_corpus(spark, sf_dir, "benchmark")
    )
    return _restore_columns(
        flagged_df.filter(~col("contaminated")), docs, col("clean_text")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with placeholders such as `[EMAIL]`."""
    return _restore_columns(
        find_personal_data(_alias_passthrough_columns(docs)), docs, col("masked_text")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as document pieces with their text, shard, block and position."""
    sizes = mixing.document_sizes(docs)
    targets = mixing.source_targets(sizes, mixing.cyclic_weights(SOURCE_WEIGHTS))
    return mixing.with_piece_texts(mixing.plan_mix(sizes, targets), docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage's output is written as Parquet to a directory named after the stage, under
    `output_dir` (the shared scratch space by default), and read back by the next stage.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def _get_internal_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in _OPERATOR_INPUT_COLUMNS else f"aside_{i}"
        for i, name in enumerate(docs.columns)
    ]


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename the columns that no operator reads so that operator output cannot overwrite them."""
    return docs.toDF(*_get_internal_column_names(docs))


def _restore_columns(
    result_df: DataFrame, docs: DataFrame, new_text: Column | None = None
) -> DataFrame:
    """Project `result_df` onto the columns of `docs`, updating `n_chars` where the text changed."""
    columns = dict(zip(docs.columns, map(col, _get_internal_column_names(docs))))
    if new_text is not None:
        columns["text"] = new_text
        if "n_chars" in columns:
            text_changed = new_text != col("text")
            columns["n_chars"] = when(text_changed, length(new_text)).otherwise(
                columns["n_chars"]
            )
    return result_df.select(*(value.alias(name) for name, value in columns.items()))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "corpus", help="the folder with the documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the results of the stages")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.corpus, arguments.output)
