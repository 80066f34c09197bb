"""Queries that run each operator on the tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, get, lit, octet_length, xxhash64

from touchline.llm.columns import assign_fold, word_count
from touchline.llm.embedding_dedup import cluster_embeddings
from touchline.llm.jaccard import cluster_by_jaccard
from touchline.llm.language import fit_language_model, identify_languages
from touchline.llm.licenses import scan_licenses
from touchline.llm.mixing import compute_mix, assign_cyclic_weights
from touchline.llm.packing import pack_documents
from touchline.llm.quality import QualityModel, fit_quality_model, score_quality
from touchline.llm.search import to_fixed_point, top_k_search
from touchline.llm.sharding import histogram_sort
from touchline.llm.tokens import load_tokenizer
from touchline.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from touchline.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
SEPARATOR_ID = 1
NUM_SHARDS = 16
DUPLICATE_COSINE_THRESHOLD = 0.93
MIN_QUALITY_SCORE = 0.3
TOXICITY_THRESHOLD = 0.5
NUM_NEIGHBOURS = 10
SEARCH_SCALE = 1024
QUERY_ID_STRIDE = 100


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words sampled from each document for a corpus-sized mix, capped at three copies each."""
    documents = read_table(spark, data_dir, "documents")
    weights = {"source": assign_cyclic_weights(documents, "source", SOURCE_WEIGHTS)}
    return compute_mix(documents, weights, word_count("text")).selectExpr(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.source_target AS target",
        "mix.size * mix.copies AS taken",
        "mix.rate",
        "mix.copies",
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    documents = read_table(spark, data_dir, "documents")
    pieces = pack_documents(
        documents, load_tokenizer(TOKENIZER_FILE), SEQUENCE_LENGTH, SEPARATOR_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence and its location (null if none), and the number of matches."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    best_matches = scanned.select(
        "doc_id",
        get("licenses", 0).alias("best"),
        F.size("licenses").alias("n_matches"),
    )
    return best_matches.select("doc_id", "best.*", "n_matches")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 16 shards of near-equal byte size, sorted by text hash to colocate duplicates."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = coalesce("text", lit(""))
    size = octet_length(text).cast("long") + 1
    return histogram_sort(documents, [xxhash64("text")], size, NUM_SHARDS).select(
        "doc_id",
        size.alias("size"),
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and count its monolingual spans, holding out 25% from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 4) == 2
    return identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        F.size("language.spans").alias("n_spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label using a cosine similarity threshold of 0.93."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), DUPLICATE_COSINE_THRESHOLD, "label"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the quality threshold."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    predicted = (
        (col("quality.score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id", _label_is_held_out().alias("held_out"), "quality.score", predicted
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 vectors by fixed-point inner product for each vector whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point("embedding", SEARCH_SCALE).alias("vector")
    )
    return top_k_search(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0), NUM_NEIGHBOURS
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document as toxic or not, with overall and per-category probabilities."""
    model = train_toxicity_model(spark, data_dir)
    score = col("toxicity.toxic")
    return score_toxicity(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        (score >= TOXICITY_THRESHOLD).alias("toxic"),
        score.alias("score"),
        *(
            col("toxicity")[category].alias(f"p_{category}")
            for category in model.links
            if category != "toxic"
        ),
        _label_is_held_out().alias("held_out"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the documents and training labels in ``data_dir``."""
    return fit_quality_model(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the documents and training labels in ``data_dir``."""
    return fit_toxicity_model(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def _label_is_held_out() -> Column:
    """Flag the 20% of labels held out from training for model evaluation."""
    return assign_fold("doc_id", 5) == 0


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_label_is_held_out())
