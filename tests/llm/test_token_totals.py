from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart import filesystem
from salesmart.llm import queries
from salesmart.llm.token_totals import (
    TOTALS_SCHEMA,
    TokenLedger,
    count_tokens,
    deletion_delta,
    inserted,
    update_delta,
    subtotals,
)
from salesmart.llm.tokens import default_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_df,
    sort_rows,
    read_table_rows,
)


def counts(spark, *rows):
    """Build per-document counts from (source, language, tokenizer, tokens), one byte per token."""
    return create_df(
        spark,
        [(*group, 1, n_tokens, n_tokens) for *group, n_tokens in rows],
        TOTALS_SCHEMA.toDDL(),
    )


def tokens_by_group(totals_df):
    return {
        tuple(row[:3]): (row.n_documents, row.n_tokens) for row in totals_df.collect()
    }


def compute_expected_totals(rows):
    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    totals = defaultdict(int)
    for _, text, lang, source, *_ in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        totals[source, lang] += np.array(
            [1, len(token_ids), len((text or "").encode())]
        )
    return sort_rows((*group, *sums.tolist()) for group, sums in totals.items())


@pytest.fixture
def ledger(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    initial_df = counts(
        spark, ("web", "en", "v1", 10), ("web", "en", "v1", 5), ("books", None, "v1", 7)
    )
    assert ledger.commit("first", inserted(initial_df))
    return ledger


def test_totals_match_tokenizer_counts(spark, small_dir):
    totals_df = queries.token_counts(spark, small_dir).drop("tokenizer")
    assert sort_rows(totals_df.collect()) == compute_expected_totals(
        read_table_rows(small_dir)
    )


def test_signed_deltas_update_totals(spark, ledger):
    initial_totals = tokens_by_group(ledger.totals())
    ledger.commit(
        2,
        deletion_delta(counts(spark, ("books", None, "v1", 7))),
        update_delta(
            counts(spark, ("web", "en", "v1", 5)), counts(spark, ("web", "de", "v1", 6))
        ),
        inserted(counts(spark, ("web", "en", "v2", 9))),
    )
    assert tokens_by_group(ledger.totals()) == {
        ("web", "en", "v1"): (1, 10),
        ("web", "de", "v1"): (1, 6),
        ("web", "en", "v2"): (1, 9),
    }
    assert tokens_by_group(ledger.delta(2))["books", None, "v1"] == (-1, -7)
    assert tokens_by_group(ledger.totals(as_of="first")) == initial_totals
    grand_totals_df = subtotals(ledger.totals()).filter("all_sources AND all_langs")
    assert tokens_by_group(grand_totals_df) == {
        (None, None, "v1"): (2, 16),
        (None, None, "v2"): (1, 9),
    }


def test_batch_is_committed_exactly_once_despite_interruptions_and_retries(
    spark, ledger, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    delta_df = inserted(counts(spark, ("web", "en", "v1", 100)))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(filesystem, "rename", raise_interrupt)
        ledger.commit("second", delta_df)
    assert tokens_by_group(ledger.totals())["web", "en", "v1"] == (2, 15)

    reopened = TokenLedger(spark, ledger.folder)
    assert [
        reopened.commit(batch_id, delta_df)
        for batch_id in ("second", "second", "first")
    ] == [1, 0, 0]
    assert tokens_by_group(reopened.totals())["web", "en", "v1"] == (3, 115)


def test_rejects_deletion_of_counts_never_inserted(spark, ledger):
    with pytest.raises(ValueError, match="removes more"):
        ledger.commit("wrong", deletion_delta(counts(spark, ("web", "fr", "v1", 1))))
    assert ledger.totals().count() == 2


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_counts_all_edge_case_rows(spark, tmp_path, rows):
    docs_df = add_conflicting_columns(create_df(spark, rows)).withColumns(
        {"source": F.lit("web"), "lang": F.lit(None)}
    )
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit(0, inserted(count_tokens(docs_df)))
    expected = compute_expected_totals((*row, None, "web") for row in rows)
    assert sort_rows(ledger.totals().drop("tokenizer").collect()) == expected
