"""Small synthetic corpora with edge-case rows that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "id size row node part plan copy cell rate position score tokens group query shard mix".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "12 345 !?",
    "\N{COMBINING ACUTE ACCENT}",
    "x" * 30_000,
]


def table(
    spark: SparkSession, schema: dict[str, pa.DataType], rows, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with at most ``partitions`` partitions and an extra column for each conflicting name."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return (
        spark.createDataFrame(arrow_table)
        .coalesce(partitions)
        .withColumns(extra_columns)
    )


def create_documents_df(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows. Omitted trailing fields are null."""
    schema = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    return table(spark, schema, rows, partitions)


def create_labels_df(spark: SparkSession, rows, *label_columns: str) -> DataFrame:
    return table(
        spark, {"doc_id": pa.int64(), **dict.fromkeys(label_columns, pa.int32())}, rows
    )


def generate_words(
    rng: random.Random, count: int, syllables: str = "ka lo mi ren tu sa vel do"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(rng: random.Random, lines: int = 3) -> str:
    return "\n".join(
        " ".join(generate_words(rng, rng.randint(8, 40))).capitalize() + "."
        for _ in range(lines)
    )
