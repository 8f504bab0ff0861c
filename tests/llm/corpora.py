"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"

# Synthetic edge cases: texts with no words, unusual whitespace or multibyte characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ÉCOLE Straße x 😀 \x00y \x1cz ",
    "...",
    "42",
]

SCHEMAS = {
    "documents": pa.schema(
        dict(
            doc_id="int64",
            text="string",
            lang="string",
            source="string",
            n_chars="int64",
        )
    ),
    "labels": pa.schema(dict(doc_id="int64", quality="int32", toxic="int32")),
    "benchmark": pa.schema(dict(item_id="int64", text="string")),
}


class TextGenerator:
    """Seeded generator of synthetic words and texts."""

    def __init__(
        self, seed: int, syllables: str = "ka lo mi ne su ra ti ve do pu sha ren"
    ):
        self.random = random.Random(seed)
        self._syllables = syllables.split()

    def word(self) -> str:
        return "".join(
            self.random.choices(self._syllables, k=self.random.randint(1, 3))
        )

    def words(self, count: int) -> list[str]:
        return [self.word() for _ in range(count)]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(
        self, text: str, num_edits: int, replacements: list[str] | None = None
    ) -> str:
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = (
                self.random.choice(replacements) if replacements else self.word() + "x"
            )
        return " ".join(words)


def split_words(
    text: str | None, pattern: str = NON_WHITESPACE_PATTERN, lower: bool = True
) -> list[str]:
    return re.findall(
        pattern, (text or "").encode().lower().decode() if lower else text or ""
    )


def table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, SCHEMAS[name])


def create_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def create_documents_df(spark: SparkSession, texts: list, **columns: list) -> DataFrame:
    """Create a documents DataFrame from ``texts``, numbered from 0 unless ``doc_id`` is given."""
    columns = {"doc_id": range(len(texts)), "text": texts, **columns}
    return create_df(
        spark, "documents", [dict(zip(columns, row)) for row in zip(*columns.values())]
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own, plus one whose name needs escaping."""
    return df.select("*", *(lit("mine").alias(name) for name in (*names, "odd.`name")))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def write_corpus(output_dir: Path, **rows_by_table: list[dict]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_duckdb_query(query: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return sorted(connection.sql(query).fetchall())


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|InPandas|InArrow", plan))
