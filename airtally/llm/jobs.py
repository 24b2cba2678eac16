"""Jobs that run this package's operators on the tables in a data folder with production settings.

When an operator produces ids or lists, its job returns their digests, so that two runs can be
compared without transferring the ids themselves.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.bpe import resolve_tokenizer_path
from airtally.llm.chat_format import format_conversations
from airtally.llm.chat_layouts import columns_to_record
from airtally.llm.decontamination import find_contamination
from airtally.llm.encoding import decode, encode
from airtally.llm.extraction import extract_main_text
from airtally.llm.language import LanguageModel, fit_language_model, identify_languages
from airtally.llm.near_duplicates import SimilarityRule, find_near_duplicate_groups
from airtally.llm.nearest import find_nearest_neighbours
from airtally.llm.quality import QualityModel, fit_quality_model, score_quality
from airtally.llm.token_counts import count_tokens
from airtally.llm.token_store import write_token_store
from airtally.sources.tables import table_path
from airtally.workspace import resolve_output_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
CONTEXT_TOKENS = 512
QUERY_ID_MODULUS = 20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data folder, with all its columns."""
    return spark.read.parquet(table_path(data_dir, table))


def get_reference_sql(job: str) -> str:
    """Return the unoptimised DuckDB reference SQL for ``near_duplicates`` or ``contamination``."""
    return (resources.files(__package__) / "sql" / f"{job}.sql").read_text(
        encoding="utf-8"
    )


def held_out() -> Column:
    """Return a predicate for the holdout set: the 25% of ``doc_id`` values never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train the language identification model on the training split."""
    return fit_language_model(documents.filter(~held_out()))


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality model on the training split, using label 1 as the positive class."""
    return fit_quality_model(
        documents.filter(~held_out()), labels.filter(F.col("quality") == 1)
    )


def run_token_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all token ids to searchable shards, then list the documents from those shards."""
    store = write_token_store(
        read_table(spark, data_dir, "documents"),
        f"{resolve_output_folder(spark, output_dir)}/token_store",
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_OF_DOCUMENT_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    return decode(
        encode(read_table(spark, data_dir, "documents"), tokenizer_path), tokenizer_path
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(documents, read_table(spark, data_dir, "labels"))
    scored = score_quality(documents, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary language of every document."""
    documents = read_table(spark, data_dir, "documents")
    return identify_languages(documents, train_language_model(documents)).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.size("languages").alias("n_languages"),
    )


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in every document and flag documents that exceed the context window."""
    documents = read_table(spark, data_dir, "documents")
    token_counts = count_tokens(
        documents, resolve_tokenizer_path(BYTE_TOKENIZER), CONTEXT_TOKENS
    )
    return token_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have at least 85% Jaccard similarity."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityRule(percent=85)
    )


def run_chat_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as training text with a loss mask."""
    turns = read_table(spark, data_dir, "conversations")
    records = turns.select("conv_id", "turn", columns_to_record("role", "text"))
    return format_conversations(records.toDF("conv_id", "position", "record"))


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark."""
    tables = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")
