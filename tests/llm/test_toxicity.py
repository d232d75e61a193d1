"""Tests for toxicity scoring. All abusive sentences are synthetic test data."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from salesmart.llm import queries
from salesmart.llm.toxicity import ToxicityModel, remove_toxic, score_toxicity
from salesmart.llm.toxicity_training import fit_toxicity
from salesmart.llm.transducers import Transducer, compose, build_transition_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_df,
    sort_rows,
    generate_text,
    read_table_rows,
)

LABEL_SCHEMA = "doc_id long, toxic int"

# Maps each text to its expected (is_toxic, clause patterns).
CASES = {
    "You are an idiot.": (True, ["aimed insult"]),
    "What a complete moron": (True, ["insult"]),
    "You are not an idiot.": (False, ["aimed insult negated"]),
    "You aren’t stupid": (False, ["aimed insult negated"]),
    "I am not sure. You are an idiot!": (True, ["aimed insult"]),
    "Not clever but you are stupid": (True, ["aimed insult"]),
    "She said you are an idiot.": (False, ["aimed insult reported"]),
    "The word “idiot” is Greek.": (False, ["insult reported"]),
    "I will kill you.": (True, ["aimed threat"]),
    "Ich werde dich töten.": (True, ["aimed threat"]),
    "I will never hurt you.": (False, ["aimed threat negated"]),
    "You should kill the old process.": (False, []),
    "We kill. You watch.": (False, []),
}


def test_grammar_classifies_clauses_rather_than_individual_words(spark):
    scored_rows = (
        score_toxicity(create_df(spark, enumerate(CASES))).orderBy("doc_id").collect()
    )
    predictions = [
        (row.score >= 0.5, [clause.pattern for clause in row.clauses])
        for row in scored_rows
    ]
    assert dict(zip(CASES, predictions)) == CASES


def test_clause_offsets_use_code_points_at_end_of_long_text(spark):
    text = f"😀 É {generate_text(0, 50_000)}. You utter idiot! Bye"
    (clause,) = score_toxicity(create_df(spark, [(1, text)])).first().clauses
    assert text[clause.start : clause.end] == " You utter idiot!"
    assert clause.weight == pytest.approx(3.0)


def test_composition_chains_symbols_and_multiplies_weights():
    doubler = Transducer(0, lambda state, symbol: (1 - state, 2 * symbol, 2.0))
    incrementer = Transducer(0, lambda state, symbol: (state, symbol + 1, 3.0))
    assert build_transition_table(compose(doubler, incrementer), [5]) == [
        [(1, 11, 6.0)],
        [(0, 11, 6.0)],
    ]


def test_learns_insults_without_overfitting_to_duplicate_documents(spark):
    rng = random.Random(0)

    def generate_toxic_text(seed: int) -> str:
        return generate_text(seed, 60) + "".join(
            f" zorg{rng.choice('abcdef')}" for _ in range(3)
        )

    texts = [
        generate_toxic_text(seed) if seed < 40 else generate_text(seed, 60)
        for seed in range(400)
    ]
    texts += [generate_toxic_text(0) + " teapot"] * 50
    labels = [(doc_id, int(not 40 <= doc_id < 400)) for doc_id in range(len(texts))]
    model = fit_toxicity(
        create_df(spark, enumerate(texts)), create_df(spark, labels, LABEL_SCHEMA)
    )

    unseen_rows = [
        (1, generate_text(1000, 60) + " zorgx zorgy"),
        (2, generate_text(1001, 60) + " teapot teapot"),
    ]
    assert [
        row.doc_id
        for row in remove_toxic(create_df(spark, unseen_rows), model).collect()
    ] == [2]


def test_held_out_predictions_meet_min_recall_per_class(spark, large_dir):
    labels_by_id = {
        doc_id: label for doc_id, _, label in read_table_rows(large_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, large_dir).collect()
    assert len(rows) == len(read_table_rows(large_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label, min_recall in ((1, 0.9), (0, 0.99)):
        held_out_rows = [
            row
            for row in rows
            if row.held_out and labels_by_id.get(row.doc_id) == label
        ]
        assert sum(row.predicted == label for row in held_out_rows) >= min_recall * len(
            held_out_rows
        )


def test_held_out_labels_do_not_leak_into_training(spark, medium_dir):
    docs_df, labels_df = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    flipped_label = F.when(F.expr("crc32(string(doc_id)) % 5 = 0"), 1 - F.col("toxic"))
    flipped_df = labels_df.withColumn("toxic", flipped_label.otherwise(F.col("toxic")))
    original_model, flipped_model = (
        queries.build_toxicity_model(docs_df, df) for df in (labels_df, flipped_df)
    )
    assert original_model.insults == flipped_model.insults
    assert original_model.coefficients == pytest.approx(flipped_model.coefficients)


def test_edge_case_rows_are_scored_and_preserved_with_all_columns(spark):
    docs_df = add_conflicting_columns(
        create_df(spark, [*EDGE_CASE_ROWS, (1, "you stupid idiot")])
    )
    labels = [(1, 1), (1, 0), (1000, 0), (1001, None), (None, 1), (2000, 0), (7, 0)]
    model = fit_toxicity(docs_df, create_df(spark, labels, LABEL_SCHEMA))
    assert (
        score_toxicity(docs_df, model).filter("score BETWEEN 0 AND 1").count()
        == docs_df.count()
    )
    non_toxic_df = docs_df.filter("NOT doc_id <=> 1")
    assert sort_rows(remove_toxic(docs_df, model).collect()) == sort_rows(
        non_toxic_df.collect()
    )


def test_empty_input_returns_default_model_and_no_rows(spark):
    docs_df = create_df(spark, [])
    assert fit_toxicity(docs_df, create_df(spark, [], LABEL_SCHEMA)) == ToxicityModel()
    assert score_toxicity(docs_df).isEmpty() and remove_toxic(docs_df).isEmpty()


def test_reported_speech_and_negation_do_not_mask_direct_abuse(spark):
    patterns = {
        "I said you are an idiot": "aimed insult",
        "She said hello but you are an idiot": "aimed insult",
        "We told them we will hurt you": "aimed threat",
        "You're not only an idiot": "aimed insult",
        "She said you are just an idiot": "aimed insult reported",
        "She claims I said you are an idiot": "aimed insult reported",
        'He wrote "sorry but you are an idiot"': "aimed insult reported",
    }
    scored_rows = (
        score_toxicity(create_df(spark, list(enumerate(patterns))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.clauses[0].pattern for row in scored_rows] == list(patterns.values())
    assert [row.score < 0.5 for row in scored_rows] == [
        "reported" in pattern for pattern in patterns.values()
    ]
