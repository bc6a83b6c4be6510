"""Word embeddings trained on the plain-text books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode, size

from sparrowmill.functions.arrays import chunks
from sparrowmill.functions.text import alphabetic_words
from sparrowmill.operators.dense_search import find_most_and_least_similar
from sparrowmill.operators.embeddings import SkipGramSettings, train_embeddings
from sparrowmill.plans.vectors.exploration import NUM_NEIGHBOURS, project_words_2d
from sparrowmill.session import get_task_count
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.scratch import checkpoint, create_scratch_dir
from sparrowmill.sources.tables import read_for_parsing
from sparrowmill.sources.text_files import read_whole_files, write_whole_files

CHUNK_WORDS = 100
# Query words for the similarity report.
QUERY_WORDS = "vigüela gaucho pena facón muerte baile caballo amor desierto cantar guitarra luna sol".split()


def split_into_word_chunks(
    books: DataFrame, key_col: str, chunk_size: int = CHUNK_WORDS
) -> DataFrame:
    """Tokenize each book into lower-case alphabetic words and split them into numbered chunks, preserving order."""
    words = books.select(key_col, alphabetic_words(col("content")).alias("all_words"))
    return words.select(
        key_col,
        posexplode(chunks(col("all_words"), chunk_size)).alias("chunk_no", "words"),
    )


def _materialize_chunks(books: DataFrame, key_col: str) -> DataFrame:
    """Repartition and checkpoint the word chunks so that long books are distributed across tasks."""
    return checkpoint(
        split_into_word_chunks(books, key_col)
        .repartition(get_task_count(books.sparkSession), key_col, "chunk_no")
        .drop(key_col)
    )


def _read_text_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "book_files").where(col("kind") == "txt")


def _train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = train_embeddings(
        _materialize_chunks(_read_text_books(spark, data_dir), "file_id")
    )
    return checkpoint(vectors.select("word", col("embedding").alias("vector")))


def run_word_embeddings(
    spark: SparkSession,
    books_dir: str,
    out_dir: str,
    settings: SkipGramSettings = SkipGramSettings(),
) -> DataFrame:
    """Train and write embeddings for the recurring words in the .txt files under ``books_dir``."""
    outputs = OutputFolder(spark, out_dir)
    sentences = _materialize_chunks(
        read_whole_files(spark, books_dir, "*.txt"), "file_path"
    )
    vectors = outputs.write("word_vectors", train_embeddings(sentences, settings))
    corpus_counts = sentences.agg(
        F.sum(size("words")).alias("tokens"),
        count("*").alias("chunks"),
        lit(vectors.count()).alias("vocabulary"),
    )
    outputs.report("corpus_counts", corpus_counts)
    return vectors


def book_word_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the plain-text books into 100-word chunks for use as training sentences."""
    return split_into_word_chunks(_read_text_books(spark, data_dir), "file_id")


def book_word_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train skip-gram embeddings for words that occur at least three times in the plain-text books."""
    scratch_dir = create_scratch_dir(spark, "embeddings")
    write_whole_files(
        _read_text_books(spark, data_dir), "content", f"{scratch_dir}/books"
    )
    return run_word_embeddings(spark, f"{scratch_dir}/books", scratch_dir)


def book_related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most and ten least similar words for each query word, using embeddings trained on the books."""
    return find_most_and_least_similar(
        _train_word_vectors(spark, data_dir), QUERY_WORDS, NUM_NEIGHBOURS, decimals=15
    )


def book_word_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the embeddings trained on the books to 2D for inspection."""
    return project_words_2d(_train_word_vectors(spark, data_dir))
