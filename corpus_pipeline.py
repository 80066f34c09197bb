"""Filter, deduplicate, mix and pack a raw corpus into training sequences.

Each stage consumes the previous stage's output. The two classifiers are trained on the ``documents`` and
``labels`` tables in the data directory. Texts are never truncated. Every stage except the last passes all columns
through unchanged, regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.llm import queries
from touchline.llm.columns import unique_column_name, word_count
from touchline.llm.jaccard import drop_near_duplicates
from touchline.llm.mixing import compute_mix, resample_documents, assign_cyclic_weights
from touchline.llm.packing import pack_documents
from touchline.llm.quality import score_quality
from touchline.llm.tokens import load_tokenizer
from touchline.llm.toxicity import score_toxicity
from touchline.session import materialize, scratch_folder, tables_below
from touchline.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the minimum quality score, including null and blank texts. Other rows are unchanged."""
    quality_col = unique_column_name(docs, "quality")
    scored = score_quality(
        docs, queries.train_quality_model(spark, sf_dir), output=quality_col
    )
    return scored.filter(col(quality_col)["score"] >= queries.MIN_QUALITY_SCORE).drop(
        quality_col
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above the toxicity threshold. Other rows, including null texts, are unchanged."""
    toxicity_col = unique_column_name(docs, "toxicity")
    scored = score_toxicity(
        docs, queries.train_toxicity_model(spark, sf_dir), output=toxicity_col
    )
    return scored.filter(col(toxicity_col)["toxic"] < queries.TOXICITY_THRESHOLD).drop(
        toxicity_col
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the source weights, treating null as a source. Texts without words are dropped."""
    decision_col = unique_column_name(docs, "mix")
    weights = {"source": assign_cyclic_weights(docs, "source", queries.SOURCE_WEIGHTS)}
    return resample_documents(
        compute_mix(docs, weights, word_count("text"), output=decision_col),
        decision=decision_col,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed segments and token IDs for all rows, duplicates included. Null text yields only the separator."""
    return pack_documents(
        docs,
        load_tokenizer(queries.TOKENIZER_FILE),
        queries.SEQUENCE_LENGTH,
        queries.SEPARATOR_ID,
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with scratch_folder(spark, "corpus") as scratch_dir:
        with tables_below(scratch_dir):
            for _, stage in preprocessing_stages:
                docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)
