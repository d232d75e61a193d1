import re
import unicodedata
from collections import Counter
from itertools import groupby

from pyspark.sql import functions as F

from salesmart.llm import queries
from salesmart.llm.repeats import MIN_SHARING_DOCUMENTS, MIN_UNIT_BYTES, remove_repeats
from salesmart.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_df,
    read_ids_and_texts,
    sort_rows,
)

FOOTER = "Subscribe to our newsletter for more stories"
SENTENCE = "This long sentence was pasted into several documents. "


def words_of(unit: str) -> tuple[str, ...]:
    raw_words = re.findall(r"[^\W_]+", unit)
    return tuple(unicodedata.normalize("NFKD", word).casefold() for word in raw_words)


def remove_repeats_reference(rows):
    """Deduplicate lines and sentences in pure Python, keeping the first occurrence."""
    doc_frequency = Counter(
        line for _, text in rows for line in set(map(words_of, text.split("\n")))
    )
    seen = set()

    def check_and_mark_seen(words: tuple[str, ...]) -> bool:
        return words in seen or bool(seen.add(words))

    def iter_units(text: str):
        """Yield (span, words, is_duplicate, is_common_line) for each line or sentence."""
        for line in re.finditer(r".*\n|.+", text):
            matches = re.compile(r".*?[.!?] |.+").finditer(text, *line.span())
            sentences = [
                (match.span(), words)
                for match in matches
                if (words := words_of(match[0]))
            ]
            is_duplicate = check_and_mark_seen(words := words_of(line[0]))
            if len(sentences) > 1 and not is_duplicate:
                yield from (
                    (span, sentence, check_and_mark_seen(sentence), False)
                    for span, sentence in sentences
                )
            elif words:
                yield line.span(), words, is_duplicate, doc_frequency[
                    words
                ] >= MIN_SHARING_DOCUMENTS

    for doc_id, text in sorted(rows):
        removed_spans = []
        for is_duplicate, run in groupby(iter_units(text), key=lambda unit: unit[2]):
            run = list(run)
            meets_min_bytes = (
                sum(len("".join(unit[1]).encode()) for unit in run) >= MIN_UNIT_BYTES
            )
            removed_spans += [
                span
                for span, _, _, is_common in run
                if is_duplicate and (meets_min_bytes or is_common)
            ]
        for start, end in reversed(removed_spans):
            text = text[:start] + text[end:]
        yield doc_id, text


def test_deduplication_matches_reference_implementation(spark, medium_dir):
    originals = dict(read_ids_and_texts(medium_dir))
    rows = queries.texts_without_repeats(spark, medium_dir).collect()
    assert {row.doc_id: row.text for row in rows} == dict(
        remove_repeats_reference(originals.items())
    )
    for row in rows:
        text = originals[row.doc_id]
        assert row.n_removed_chars == len(text) - len(row.text)
        for start, end in reversed(re.findall(r"(\d+):(\d+)", row.removed)):
            text = text[: int(start)] + text[int(end) :]
        assert text == row.text


def test_keeps_first_occurrence_and_reports_offsets_in_original_text(spark):
    rows = [
        (2, f"É😀\n{FOOTER.upper()}!!\nMine. {SENTENCE}Mine too.\nThanks."),
        (1, f"{SENTENCE}Bye.\n{FOOTER}\nThanks.\n{FOOTER}"),
    ]
    first, second = remove_repeats(create_df(spark, rows)).orderBy("doc_id").collect()
    assert first.text == f"{SENTENCE}Bye.\n{FOOTER}\nThanks.\n"
    assert second.text == "É😀\nMine. Mine too.\nThanks."
    assert list(map(tuple, second.removed)) == [(3, 50, 1, 59), (56, 110, 1, 0)]


def collect_cleaned_texts(spark, rows):
    return [
        row.text
        for row in remove_repeats(create_df(spark, rows)).orderBy("doc_id").collect()
    ]


def test_removes_short_line_shared_by_many_documents(spark):
    doc_ids = range(MIN_SHARING_DOCUMENTS)
    rows = [(i, f"Share this\nPage {i}" + "\nThanks." * (i > 0)) for i in doc_ids]
    repetitive_text = "".join(f"Yes\nItem {i}\n" for i in doc_ids)
    unchanged_rows = [
        (100, "Do it. Share this. Now."),
        *[(101, repetitive_text)] * len(doc_ids),
    ]
    assert collect_cleaned_texts(spark, rows + unchanged_rows) == [
        "Share this\nPage 0",
        *(f"Page {i}\nThanks." for i in doc_ids[1:]),
        *(text for _, text in unchanged_rows),
    ]


def test_removes_consecutive_short_duplicates_totaling_min_bytes(spark):
    verse = "Rain fell\nWind blew. Dogs ran.\n\nCats slept\n"
    assert len("".join(words_of(verse))) == MIN_UNIT_BYTES
    cases = [
        (f"{verse}{SENTENCE}Bye.", f"{verse}{SENTENCE}Bye."),
        (verse, "\n"),
        (f"New. Dogs ran. {SENTENCE}Bye. Newer.", "New. Newer."),
        (interrupted := verse.replace("\n\n", "\nSo\n"), interrupted),
        (too_short := "Rain fell\nWind blew. Dogs ran.\nRain fell", too_short),
    ]
    texts, expected = zip(*cases)
    assert collect_cleaned_texts(spark, enumerate(texts)) == list(expected)


def test_rank_determines_which_document_keeps_duplicate_paragraph(spark):
    paragraph = "A first short line of it\nand a second short line\n\n"
    rows = [
        (1, paragraph + "one", None),
        (2, paragraph + "two", 9),
        (3, paragraph + "three", 5),
    ]
    docs_df = create_df(spark, rows, "doc_id long, text string, trust int")
    cleaned_df = remove_repeats(
        docs_df, units=["paragraph"], rank=F.col("trust")
    ).orderBy("doc_id")
    assert [row.text for row in cleaned_df.collect()] == [
        "one",
        "two",
        paragraph + "three",
    ]


def test_hot_key_line_is_split_across_tasks_and_kept_once(spark):
    docs_df = create_df(spark, [(i, f"{i}\n{FOOTER}") for i in range(3000)])
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.salesmart.hotKeyRows": 50,
    }
    with session_settings(spark, skew_settings):
        rows_with_footer = (
            remove_repeats(docs_df).filter(F.col("text").contains(FOOTER)).collect()
        )
    assert [row.doc_id for row in rows_with_footer] == [0]


def test_preserves_edge_case_rows_and_removes_only_duplicate_text(spark):
    long_text = max((text or "" for _, text in EDGE_CASE_ROWS), key=len)
    rows = [
        *EDGE_CASE_ROWS,
        (3000, FOOTER),
        (3001, FOOTER),
        (3001, FOOTER),
        (3002, long_text),
    ]
    cleaned = remove_repeats(add_conflicting_columns(create_df(spark, rows))).collect()
    expected = [
        (doc_id, "" if doc_id == 3001 else text or "") for doc_id, text in rows[:-1]
    ]
    assert sort_rows(row[:2] for row in cleaned if row.doc_id != 3002) == sort_rows(
        expected
    )
    (duplicate,) = (row for row in cleaned if row.doc_id == 3002)
    assert len(duplicate.text) < 0.05 * len(long_text)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_df(spark, [])).isEmpty()
