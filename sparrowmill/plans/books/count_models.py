"""Character n-gram models: perplexity evaluation and text generation from books and prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, inline, lit, lower, right, xxhash64

from sparrowmill.functions.values import nested_literal
from sparrowmill.models.beams import BeamStepper
from sparrowmill.operators.characters import ngram_counts, perplexities
from sparrowmill.operators.fingerprints import fingerprint
from sparrowmill.operators.generation import beam_search
from sparrowmill.plans.books.texts import BookTexts
from sparrowmill.session import run_concurrently
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.scratch import create_scratch_dir
from sparrowmill.sources.tables import create_literal_df, read_for_parsing

LONGEST_CONTEXT = 4
SMOOTHING = 0.1
STRATEGIES = [
    {"strategy": "greedy", "width": 1, "steps": 30},
    {"strategy": "beam", "width": 5, "steps": 100},
]
SAMPLINGS = [
    {"temperature": temperature, "width": 5, "steps": 100}
    for temperature in (0.1, 1, 2)
]
PROMPT_STRATEGIES = [
    STRATEGIES[0],
    {"strategy": "sampled", "temperature": 1, "width": 10, "steps": 200},
]
SEARCH_OPTIONS = (
    "array<struct<strategy: string, temperature: decimal(2,1), width: int, steps: int>>"
)


def run_count_models(
    books: DataFrame, model_dir: str, longest_context: int = LONGEST_CONTEXT
) -> DataFrame:
    """Fit, evaluate and save one model per context length, reusing saved results for identical inputs."""
    spark = books.sparkSession
    texts = BookTexts(books)
    artifacts = OutputFolder(
        spark, f"{model_dir}/{fingerprint(texts.whole, longest_context, SMOOTHING)}"
    )
    if not artifacts.has("scores"):
        model, symbols = run_concurrently(
            spark,
            lambda: artifacts.write(
                "counts", ngram_counts(texts.training, 1, longest_context)
            ),
            lambda: texts.alphabet.symbols,
        )
        scores = perplexities(
            model,
            ngram_counts(texts.validation, 1, longest_context),
            len(symbols),
            SMOOTHING,
        )
        model_scores = [row.asDict() for row in scores.collect()]
        artifacts.save(
            "scores",
            {"symbols": symbols, "smoothing": SMOOTHING, "models": model_scores},
        )
    current_model = {"folder": artifacts.root.path, "context_length": longest_context}
    OutputFolder(spark, model_dir).save("current_model", current_model)

    scores_by_length = {
        metrics["context_length"]: metrics
        for metrics in artifacts.load("scores")["models"]
    }
    best_length = min(
        sorted(scores_by_length),
        key=lambda length: scores_by_length[length]["perplexity"],
        default=None,
    )
    rows = [
        (
            length,
            metrics.get("scored_chars", 0),
            metrics.get("perplexity"),
            length == best_length,
        )
        for length in range(1, longest_context + 1)
        for metrics in [scores_by_length.get(length, {})]
    ]
    return create_literal_df(
        spark,
        rows,
        "context_length int, scored_chars bigint, perplexity double, is_best boolean",
    )


def continue_books(
    texts: BookTexts, search_configs: list[dict], context_length: int = LONGEST_CONTEXT
) -> DataFrame:
    """Generate a continuation per search config for each training text of at least ``context_length`` characters."""
    prompts = (
        texts.training.select(
            "file_id", right("text", lit(context_length)).alias("prompt")
        )
        .where(F.length("prompt") == context_length)
        .select("*", inline(nested_literal(search_configs, SEARCH_OPTIONS)))
        .withColumn("seed", xxhash64("file_id", "temperature"))
    )
    model = ngram_counts(texts.training, context_length, context_length)
    return beam_search(
        prompts, model, BeamStepper(texts.alphabet.symbols, context_length, SMOOTHING)
    )


def run_prompt_continuation(
    prompts: DataFrame, books: DataFrame, model_dir: str
) -> DataFrame:
    """Generate and write greedy and stochastic beam search continuations for prompts (line_no, line).

    Uses the latest model saved in ``model_dir``; the books are read only if none exists. A context that is too
    short, is unseen or contains an out-of-vocabulary character falls back to a uniform distribution.
    """
    outputs = OutputFolder(prompts.sparkSession, model_dir)
    if not outputs.has("current_model"):
        run_count_models(books, model_dir)
    current_model = outputs.load("current_model")
    artifacts = OutputFolder(outputs.spark, current_model["folder"])
    length = current_model["context_length"]
    scores = artifacts.load("scores")
    if not scores["symbols"]:
        raise ValueError(
            f"the model in {model_dir} knows no character to continue with"
        )
    contexts = prompts.select(
        "line_no", right(lower(coalesce("line", lit(""))), lit(length)).alias("prompt")
    )
    options = inline(nested_literal(PROMPT_STRATEGIES, SEARCH_OPTIONS))
    search_inputs = contexts.select("*", xxhash64("line_no").alias("seed"), options)
    model = artifacts.read("counts").where(F.length("context") == length)
    continuations = beam_search(
        search_inputs,
        model,
        BeamStepper(scores["symbols"], length, scores["smoothing"]),
    )
    by_strategy = continuations.groupBy("line_no").pivot(
        "strategy", [config["strategy"] for config in PROMPT_STRATEGIES]
    )
    pivoted_df = by_strategy.agg(
        F.max("continuation").alias("text"),
        F.max("log_probability").alias("log_probability"),
    )
    return outputs.write("continuations", pivoted_df)


def char_model_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute perplexity on the held-out ends of the books for context lengths of one to four characters."""
    return run_count_models(
        read_for_parsing(spark, data_dir, "book_files"),
        create_scratch_dir(spark, "count-models"),
    )


def char_text_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate continuations for each book using greedy decoding and beam search."""
    continuations = continue_books(BookTexts.stored(spark, data_dir), STRATEGIES)
    return continuations.select(
        "file_id", "strategy", "continuation", "log_probability"
    )


def char_sampled_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate continuations for each book using stochastic beam search at low to high temperatures."""
    continuations = continue_books(BookTexts.stored(spark, data_dir), SAMPLINGS)
    return continuations.select(
        "file_id", "temperature", "continuation", "log_probability"
    )


def char_prompt_continuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate continuations for each line of the sentence file using the saved n-gram model."""
    prompts, books = (
        read_for_parsing(spark, data_dir, table)
        for table in ("pair_lines", "book_files")
    )
    return run_prompt_continuation(
        prompts, books, create_scratch_dir(spark, "count-models")
    )
