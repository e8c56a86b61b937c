"""Text jobs ``(spark, base)`` over the tables under ``base``, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.llm import bpe
from coinstream.llm.exact_dedup import resolve_copies
from coinstream.llm.fingerprints import compare_with_edits
from coinstream.llm.interpolated_lm import score_documents, train_mixture
from coinstream.llm.language_id import fold, predict_language, train_language_model
from coinstream.llm.mixing import mix_sources, word_count
from coinstream.llm.ngram_join import link_near_duplicates
from coinstream.llm.passages import shared_passages
from coinstream.llm.ranked_search import search_documents
from coinstream.llm.sharding import assign_shards
from coinstream.llm.token_files import read_token_files, write_token_files
from coinstream.llm.toxicity import score_toxicity, train_toxicity
from coinstream.llm.vector_codes import digest, encode_vectors
from coinstream.session import run_folder
from coinstream.sources.tables import read_table

LONG_FORM_WORDS = 1000
MIX_WEIGHTS = ({"long-form": 1.0, "short-form": 2.0}, {"en": 3.0}, {})  # twice as much short-form, three times as much English


def mix_levels() -> dict[str, Column]:
    """The tree that budgets flow through: form of the text, language, source."""
    form = F.when(word_count(F.col("text")) >= LONG_FORM_WORDS, "long-form").otherwise("short-form")
    return {"domain": form, "lang": F.col("lang"), "source": F.col("source")}


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents linked by shared four-word shingles (similarity 0.85 or more)."""
    return link_near_duplicates(read_table(spark, base, "documents"), size=4, percent=85)


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which document stays of each group of texts equal but for white space."""
    return resolve_copies(read_table(spark, base, "documents"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is left for judging the scores."""
    documents, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    model = train_toxicity(documents, labels.where(fold(F.col("doc_id"), 5) != 0))
    return score_toxicity(documents, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def fingerprint_likeness(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents, and how alike they are to an edited form and to the next document."""
    return compare_with_edits(read_table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of over 50 words that several documents hold, edited copies included."""
    return shared_passages(read_table(spark, base, "documents"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of every document under a language model trained on six sevenths of them."""
    documents = read_table(spark, base, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    model, counts = train_mixture(documents.where(~held_out))
    return score_documents(documents, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a quarter of the labels is left for judging the predictions."""
    documents = read_table(spark, base, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    return predict_language(documents, train_language_model(documents.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_digests(documents: DataFrame, path: str) -> DataFrame:
    """Number of tokens of every text, and digests of its token ids and of the text decoded from them."""
    return bpe.round_trip(documents, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of all documents under the word-end vocabulary in ``TOKENIZER_DIR``."""
    return token_digests(read_table(spark, base, "documents"), bpe.vocabulary_file())


def stored_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of all documents to token files, and say from these where each document's ids lie."""
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), path, bpe.vocabulary_file(), end=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes that keep equal texts together."""
    return assign_shards(read_table(spark, base, "documents"))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Half of all words, mixed by form, language and source; scarce branches are passed over up to three times."""
    levels = mix_levels()
    return mix_sources(read_table(spark, base, "documents"), levels, MIX_WEIGHTS, share=0.5, epochs=3).select(
        "doc_id", levels["domain"].alias("domain"), "lang", "source", word_count(F.col("text")).alias("tokens"), "copies")


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """Eight-part codes of all embeddings, with the squared distance that each loses."""
    codes, books = encode_vectors(read_table(spark, base, "embeddings"))
    return codes.select("vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents nearest in words to each benchmark item, to see where its text has leaked."""
    return search_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
