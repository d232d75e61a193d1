import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from salesmart.llm import queries
from salesmart.llm.tasks import settle
from salesmart.llm.tokens import default_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_df,
    generate_text,
    write_tables,
)

QUESTION = generate_text(50, 15)
# The insult and the email address are synthetic test data.
PLANTED_DOCS = [
    (1, generate_text(10, 200) + ". You stupid idiot."),
    (2, generate_text(10, 200)),
    (3, generate_text(10, 200) + " more"),
    (4, f"{generate_text(11, 200)} {QUESTION}"),
    (5, "Write to someone@example.com"),
]


def corpus(spark, output_dir, rows) -> str:
    docs = create_df(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    return write_tables(
        output_dir,
        documents=add_conflicting_columns(docs),
        labels=create_df(spark, [], "doc_id long, toxic int"),
        benchmark=create_df(spark, [(1, QUESTION)], "item_id long, text string"),
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = corpus(spark, tmp_path, [*PLANTED_DOCS, *EDGE_CASE_ROWS])
    docs = input_df = queries.read_table(spark, data_dir)
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    retained_ids_by_stage = []
    for _, stage in cleaning_stages:
        docs = settle(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        retained_ids_by_stage.append(
            sorted(row.doc_id for row in docs.filter("doc_id < 10").collect())
        )
    assert retained_ids_by_stage == [[2, 3, 4, 5], [2, 4, 5], [2, 5], [2, 5]]
    # Two edge-case rows are dropped: the duplicate row and the empty text (a duplicate of null).
    assert docs.count() == 2 + len(EDGE_CASE_ROWS) - 2

    chunks = pack(spark, docs, data_dir)
    assert chunks.filter("piece = 0").count() == docs.count()
    ids = np.frombuffer(chunks.filter("doc_id = 5").first().token_ids, "<u4").tolist()
    assert ids == [
        *Tokenizer.from_file(default_vocabulary_path()).encode("Write to [EMAIL]").ids,
        0,
    ]


def test_packs_most_input_documents_into_nearly_full_sequences(
    spark, small_dir, tmp_path
):
    corpus_pipeline.main([small_dir, str(tmp_path / "sequences")])
    output_df = spark.read.parquet(str(tmp_path / "sequences"))
    sequence_count, token_count = output_df.agg(F.count("*"), F.sum("length")).first()
    document_count = output_df.select(F.explode("pieces.doc_id")).distinct().count()
    assert 0.6 < document_count / queries.read_table(spark, small_dir).count() < 0.95
    assert sequence_count == pytest.approx(token_count / 2048, abs=2)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus(spark, tmp_path, [])).isEmpty()
