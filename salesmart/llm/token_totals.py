"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

Totals are additive, so an update scales with the batch size and never recounts the corpus.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import filesystem
from salesmart.llm.tasks import map_texts
from salesmart.llm.tokens import Encoder
from salesmart.schema import LONG, TEXT, build_schema
from salesmart.session import create_local_dataframe

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURES = ("n_documents", "n_tokens", "n_bytes")
TOTALS_SCHEMA = build_schema(
    **dict.fromkeys(GROUP_COLUMNS, TEXT), **dict.fromkeys(MEASURES, LONG)
)

_COMMIT_NAME = re.compile(r"\d{12}-[0-9a-f]{32}")


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` and the ``MEASURES`` for each row.

    The tokenizer version is its file name plus a content hash. Texts are counted without truncation
    or special tokens, and null text is treated as empty. Every row is counted, including
    duplicates, and a null source or language forms its own group. Other columns are ignored.
    """
    encoder = Encoder(docs.sparkSession, vocabulary_path)

    def count_batch(texts: pa.Array) -> list:
        return [np.diff(encoder(texts)[1]), pc.binary_length(texts)]

    group_cols = [F.col(name).cast("string") for name in ("source", "lang")]
    counts_df = map_texts(
        docs, count_batch, "n_tokens long, n_bytes long", ["doc_id", *group_cols]
    )
    constants = {
        "tokenizer": F.lit(encoder.version),
        "n_documents": F.lit(1).cast("long"),
    }
    return counts_df.withColumns(constants).select("doc_id", *GROUP_COLUMNS, *MEASURES)


def inserted(counts_df: DataFrame) -> DataFrame:
    """Return the delta for inserting documents with the given counts."""
    return counts_df.select(*GROUP_COLUMNS, *MEASURES)


def deletion_delta(counts_df: DataFrame) -> DataFrame:
    """Return the delta for deleting documents, given the counts they were inserted with."""
    return counts_df.select(
        *GROUP_COLUMNS, *((-F.col(name)).alias(name) for name in MEASURES)
    )


def update_delta(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the delta for updating the text, counts, source or language of existing documents."""
    return deletion_delta(before_df).unionByName(inserted(after_df))


@dataclass(frozen=True)
class TokenLedger:
    """A directory of committed batches, each with its net delta and the resulting totals.

    A batch is written to a unique path and becomes visible only once its marker exists in
    ``commits``, so an interrupted commit has no effect and can be retried. Assumes a single writer.
    """

    spark: SparkSession
    folder: str

    def commit(self, batch_id: str | int, *deltas: DataFrame) -> bool:
        """Commit signed deltas as one batch, idempotently by ``batch_id``.

        Returns False without reading the deltas if the id is already committed. Raises ValueError
        if any total would become negative. An empty batch leaves the totals unchanged.
        """
        commits = self._commits()
        if self._find(batch_id, commits):
            return False
        attempt_id = uuid.uuid4().hex
        delta_df = self._store(
            _sum_deltas(reduce(DataFrame.unionByName, deltas)), attempt_id, "delta"
        )
        totals_df = self._store(
            _sum_deltas(self.totals().unionByName(delta_df)), attempt_id, "totals"
        )
        if negative_row := totals_df.filter(F.least(*MEASURES) < 0).first():
            raise ValueError(
                f"batch {batch_id} removes more than was added: {negative_row}"
            )
        marker_path = filesystem.join(
            self.folder, "commits", f"{len(commits):012d}-{_hash_batch_id(batch_id)}"
        )
        filesystem.write_marker(self.spark, marker_path, attempt_id)
        return True

    def totals(self, as_of: str | int | None = None) -> DataFrame:
        """Return the totals of all non-empty groups, either the latest or as of batch ``as_of``."""
        if as_of is not None:
            return self._of_batch(as_of, "totals")
        if commits := self._commits():
            return self._read(self._attempt(commits[-1]), "totals")
        return create_local_dataframe(self.spark, [], TOTALS_SCHEMA)

    def delta(self, batch_id: str | int) -> DataFrame:
        """Return the net delta per group for a committed batch."""
        return self._of_batch(batch_id, "delta")

    def _commits(self) -> list[str]:
        names = filesystem.list_directory(
            self.spark, filesystem.join(self.folder, "commits")
        )
        return [name for name in names if _COMMIT_NAME.fullmatch(name)]

    def _find(self, batch_id: str | int, commits: list[str]) -> str | None:
        return next(
            (name for name in commits if name.endswith(_hash_batch_id(batch_id))), None
        )

    def _of_batch(self, batch_id: str | int, table: str) -> DataFrame:
        if not (commit := self._find(batch_id, self._commits())):
            raise KeyError(f"no batch {batch_id} is committed")
        return self._read(self._attempt(commit), table)

    def _attempt(self, commit: str) -> str:
        return filesystem.read_marker(
            self.spark, filesystem.join(self.folder, "commits", commit)
        )

    def _store(self, df: DataFrame, attempt_id: str, table: str) -> DataFrame:
        df.write.parquet(filesystem.join(self.folder, "batches", attempt_id, table))
        return self._read(attempt_id, table)

    def _read(self, attempt_id: str, table: str) -> DataFrame:
        path = filesystem.join(self.folder, "batches", attempt_id, table)
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(path)


def subtotals(totals_df: DataFrame) -> DataFrame:
    """Add subtotals across sources, languages and both, but never across tokenizers."""
    grouping_sets = [
        GROUP_COLUMNS,
        ("source", "tokenizer"),
        ("lang", "tokenizer"),
        ("tokenizer",),
    ]
    return totals_df.groupingSets(grouping_sets, *GROUP_COLUMNS).agg(
        (F.grouping("source") == 1).alias("all_sources"),
        (F.grouping("lang") == 1).alias("all_langs"),
        *(F.sum(name).alias(name) for name in MEASURES),
    )


def _sum_deltas(deltas_df: DataFrame) -> DataFrame:
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in MEASURES
    ]
    net_df = deltas_df.groupBy(
        *(F.col(name).cast("string").alias(name) for name in GROUP_COLUMNS)
    ).agg(*sums)
    return net_df.filter(F.greatest(*map(F.abs, MEASURES)) > 0)


def _hash_batch_id(batch_id: str | int) -> str:
    return hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]
