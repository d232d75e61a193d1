"""Remove data loaded from incorrectly delivered files from the lake."""

from pyspark.sql import DataFrame

from salesmart import filesystem
from salesmart.operators.dedup import keep_first
from salesmart.operators.joins import anti_join_history, join_lookup
from salesmart.operators.screens import split_by_bloom_filter
from salesmart.schema import LINE_KEY, LINE_SCHEMA, select_line_schema
from salesmart.sources.lake import Lake
from salesmart.sources.tables import ParquetTable
from salesmart.workspace import materialize

WITHDRAWN_FILES = "withdrawn_files"
REMOVED_LINES = "removed_lines"
_FILE_KEY = ["source_file"]


def withdraw_files(
    lake: Lake, files: DataFrame, received: DataFrame, audit_dir: str
) -> DataFrame:
    """Delete the lines of each ``source_file`` in ``files`` and return their replacements.

    A deleted key is restored from its first ``received`` row in a file that was never withdrawn.
    File names and deleted lines are recorded in ``audit_dir`` first, and the lake is then updated
    in a single rewrite, so the job is safe to rerun after an interruption at any point.
    """
    withdrawn_table, removed_table = (
        ParquetTable(
            lake.spark, filesystem.join(audit_dir, name), schema
        ).create_if_absent()
        for name, schema in (
            (WITHDRAWN_FILES, select_line_schema(*_FILE_KEY)),
            (REMOVED_LINES, LINE_SCHEMA),
        )
    )
    lake.recover()
    files = materialize(files.select(*_FILE_KEY).distinct())
    withdrawn_table.append(
        materialize(anti_join_history(files, withdrawn_table.read(), _FILE_KEY))
    )
    removed = materialize(join_lookup(lake.lines(), files, _FILE_KEY, "left_semi"))
    unrecorded = anti_join_history(
        removed, removed_table.read(), [*LINE_KEY, *_FILE_KEY]
    )
    removed_table.append(materialize(unrecorded))

    candidates, _ = split_by_bloom_filter(received, removed, LINE_KEY)
    matched = join_lookup(
        candidates, removed.select(*LINE_KEY), LINE_KEY, "left_semi", nulls_equal=True
    )
    restored = materialize(
        keep_first(join_lookup(matched, withdrawn_table.read(), _FILE_KEY, "left_anti"))
    )
    lake.exchange(removed, restored)
    return restored
