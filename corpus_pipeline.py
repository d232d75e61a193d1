"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last preserves the columns of ``docs``.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import packing, pii
from salesmart.llm.decontamination import remove_contaminated
from salesmart.llm.near_duplicates import drop_near_duplicates
from salesmart.llm.queries import chunk_with_checksums, read_table, build_toxicity_model
from salesmart.llm.tasks import settle
from salesmart.llm.toxicity import remove_toxic
from salesmart.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity model on the training labels and drop the documents it flags."""
    return remove_toxic(
        docs, build_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster; null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No documents are dropped."""
    return pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a sequence."""
    return packing.pack(chunk_with_checksums(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet.

    Null text is treated as empty, long text is never truncated, and duplicate rows are removed.
    Extra columns are preserved until the last stage. Empty input produces an empty result.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir)
    for _, stage in cleaning_stages:
        docs = settle(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args(argv)
    packing.assemble_sequences(run(build_session(), args.corpus)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
