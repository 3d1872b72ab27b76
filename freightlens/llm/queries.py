"""The corpus operators as jobs over a folder of tables: ``(spark, base) -> DataFrame``.

Each reads ``documents.parquet`` (and ``benchmark.parquet``) under ``base``, applies its operator with production
parameters to every row, and reduces the operator's output to one row per document. Tokenizer files are read on the driver
from the folder in the environment variable ``TOKENIZER_DIR`` unless another is given.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import chosen_paths, collocations, language, leaks, lexical_search, likelihood, near_duplicates, piece_transducer, repeats, secrets, token_counts

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
#: Longest context, in tokens, that a document should fit.
CONTEXT_TOKENS = 2048


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def documents(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet").select("doc_id", *(columns or ("text",)))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, by a model learnt from three quarters of them; ``held_out`` marks the others."""
    docs = documents(spark, base, "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn(docs.filter(~held_out), language.pieces_of(tokenizer_file(PIECE_MODEL)))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document repeat ten consecutive words of a benchmark item, and of which items."""
    found = leaks.find_leaks(documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))
    return found.select("doc_id", "leaks.n_words", F.size("leaks.hit").cast("long").alias("n_hit"),
                        F.size("leaks.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("leaks.items"), ","), 256).alias("items_sha256"),
                        (F.size("leaks.hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the passages of 35 words that occur more than once."""
    found = repeats.remove_repeats(documents(spark, base))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, base), size=3, percent=90)


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context."""
    counted = token_counts.count_tokens(documents(spark, base), tokenizer_file(WORD_TOKENIZER).decode())
    return counted.select("doc_id", "tokens.*", (F.col("tokens.n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Pseudo-log-likelihood of each document under a network trained on all of them."""
    docs = documents(spark, base)
    vocabulary = likelihood.learn_vocabulary(docs)
    return likelihood.score(docs, vocabulary, likelihood.train(docs, vocabulary)).select("doc_id", "likelihood.*")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in each document: counts by form, a digest of those found by form alone, and all spans."""
    found = secrets.find_secrets(documents(spark, base)).select("doc_id", "secrets.spans")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
                        written("spans").alias("spans"))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Each document as SentencePiece ids, and whether they decode to its text."""
    encoded = piece_transducer.encode_pieces(documents(spark, base), tokenizer_file(PIECE_MODEL))
    return encoded.select("doc_id", "encoded.*")


def benchmark_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by their words."""
    return lexical_search.top_documents(documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))


def similar_document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and the one of each group to keep."""
    return chosen_paths.similar_documents(documents(spark, base), size=3, percent=85)


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 phrases of two and three words of each language whose words belong together most."""
    return collocations.collocations(spark.read.parquet(f"{base}/documents.parquet"))
