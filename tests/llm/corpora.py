"""Small test corpora. All texts are synthetic, including the edge cases and malformed inputs."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.session import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    _text _0 block bucket clauses count digest features hits kept label length matches n_words node
    offset piece pieces rank removed row row_hash row_key score sequence_id spans start toxic
    training units""".split()


def generate_text(seed: int, num_words: int, vocabulary_size: int = 5000) -> str:
    """Generate random words, split into sentences and lines."""
    rng = random.Random(seed)
    hex_ids = (f"{rng.randrange(vocabulary_size):x}" for _ in range(num_words))
    digits_to_letters = str.maketrans("0123456789", "ghiklmnoéß")
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return "".join(
        f"w{hex_id.translate(digits_to_letters)}{sep}"
        for hex_id, sep in zip(hex_ids, separators)
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "!!! ???",
    "\ufeffStraße İSTANBUL ΣΟΦΟΣ é 😀 漢字 no break line\x00nul <|endoftext|> it's",
    "same line\nsame line\n\nsame line\r\n",
    "a " * 3000,
    "x" * 20_000,
    generate_text(99, 60_000),
]
# The edge-case texts, plus a duplicate row, two texts with the same id, and a null id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 1000),
    (2000, generate_text(1, 80)),
    (2000, generate_text(1, 80)),
    (2001, generate_text(2, 80)),
    (2001, generate_text(3, 80)),
    (None, generate_text(4, 80)),
]


def create_df(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return docs.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]}
    )


def read_table_rows(data_dir: str, name: str = "documents") -> list[tuple]:
    table = pq.read_table(Path(data_dir, f"{name}.parquet"))
    return list(zip(*table.to_pydict().values()))


def read_ids_and_texts(data_dir: str) -> list[tuple]:
    return [row[:2] for row in read_table_rows(data_dir)]


def write_tables(output_dir, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(Path(output_dir, f"{name}.parquet")))
    return str(output_dir)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
