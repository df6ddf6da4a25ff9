"""Helpers for building and inspecting small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hitmill.llm.tables import SCHEMAS

INTERNAL_COLUMN_NAMES = ("_computed", "_key", "_lane", "_found", "row", "a.b c")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "no\u00a0break\u2003here \x1c \x00 \x85",
    "Größe İstanbul ǅ 𝔘𝔫𝔦 日本語のテキスト 🙂🙂",
    "a " * 40,
    "12345 67.8 #$% <|>",
]


def table(spark: SparkSession, schema: str, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema, with up to ``partitions`` partitions."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(partitions)


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, "doc_id LONG, text STRING", rows, partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add ``names`` and the operators' internal column names as columns holding their own name."""
    return df.select(
        "*", *[F.lit(name).alias(name) for name in (*names, *INTERNAL_COLUMN_NAMES)]
    )


def assert_conflicting_columns_preserved(rows: list, *names: str) -> None:
    """Assert that the columns added by ``with_conflicting_columns`` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in (*names, *INTERNAL_COLUMN_NAMES)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_random_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri do pe vu"
) -> str:
    """Generate text of random words in which 5-grams are very unlikely to repeat."""
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(name)
        return conn.sql(sql).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
