"""Test the output of each corpus pipeline stage. The PII and low-quality text are synthetic."""

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.builders import create_df, collect_dicts
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, generate_text, split_words
from tickloom.llm.tables import CORPUS_SCHEMAS, stored

QUESTION = generate_text("question", 20)


def write_tables(spark, corpus_dir, **tables):
    for name, rows in tables.items():
        create_df(spark, rows, CORPUS_SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    texts = [generate_text(seed, 300) for seed in range(100)]
    texts += [
        "BUY!! NOW!! " * 100,
        texts[0],
        texts[1] + " ka",
        f"{generate_text('a', 100)} {QUESTION}",
    ]
    texts += [
        f"{generate_text('b', 900)} {QUESTION}",
        f"{generate_text('c', 300)} me@example.com",
    ]
    write_tables(
        spark,
        tmp_path,
        labels=[(n, 1, 0) for n in range(60)],
        benchmark=[(1, QUESTION)],
    )

    docs_df = create_documents_df(
        spark, corpus.make_document_rows(texts) + corpus.EDGE_CASE_ROWS
    )
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("keep", "n_words", "masked_text")}
    )
    outputs, schema = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        docs_df = stored(stage(spark, docs_df, str(tmp_path)))
        outputs.append(collect_dicts(docs_df))

    dropped_ids = [
        set(range(106)) - {row["doc_id"] for row in rows} for rows in outputs[:4]
    ]
    assert dropped_ids == [
        {100},
        {100, 101, 102},
        {100, 101, 102, 103},
        {100, 101, 102, 103},
    ]
    cleaned_by_id = {row["doc_id"]: row for row in outputs[3]}
    assert [cleaned_by_id[n]["text"] for n in range(100)] == texts[:100]
    assert cleaned_by_id[104]["text"] == generate_text(
        "b", 900
    ) + " " and cleaned_by_id[105]["text"].endswith(" [EMAIL]")
    assert all(
        cleaned_by_id[n]["n_chars"] == len(cleaned_by_id[n]["text"])
        for n in (0, 104, 105)
    )
    assert {
        row[name] for row in outputs[3] for name in ("keep", "masked_text", "key")
    } == {"mine"}

    word_count = sum(len(split_words(row["text"])) for row in outputs[3])
    assert (
        abs(
            sum(len(split_words(chunk["text"])) for chunk in outputs[4])
            - 1.5 * word_count
        )
        < 3
    )


def test_run_writes_every_stage_for_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert (
        collect_dicts(corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")))
        == []
    )
    assert {path.name for path in (tmp_path / "out").iterdir()} == set(
        dict(corpus_pipeline.STAGES)
    )
