"""From raw documents to encoded training text, in five stages.

Each stage takes ``(spark, docs, base)`` and returns the documents it keeps; all but the last return
the columns they were given. ``base`` holds the tables ``documents`` and ``benchmark``. Between stages, documents are written as
Parquet and read again, so that each stage plans on real sizes and a lost executor costs one stage's work at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import language, leaks, near_duplicates, piece_transducer, secrets
from freightlens.llm.columns import free_name
from freightlens.llm.queries import PIECE_MODEL, tokenizer_file
from freightlens.sources.sinks import refresh_target

#: Words that a task remembers: few, because the stages share their executors' processes.
WORDS_HELD = 80_000


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without a recognisable language (no letters, or none that the model has learnt); fill in missing ``lang`` values."""
    model = language.learn(docs, language.pieces_of(tokenizer_file(PIECE_MODEL)))
    found = free_name(docs, "_language")
    told = language.identify(docs, model, into=found, words_held=WORDS_HELD, learnt_only=True)
    kept = told.filter(F.col(f"{found}.lang") != language.UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", f"{found}.lang")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, 80 % alike): the one with the smallest id.

    Every row is a document of its own, whether its id is missing or another row has it too. The rows are
    stored with a key each, because a key made anew for each reading could change between them.
    """
    row = free_name(docs, "_row")
    keyed = stored(spark, docs.withColumn(row, F.monotonically_increasing_id()), new_folder(spark))
    groups = near_duplicates.near_duplicates(keyed, size=5, percent=80, doc_id=row).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = groups.join(keyed.select(row, "doc_id"), row).groupBy("component_id").agg(first.alias("first")).select(f"first.{row}")
    return keyed.join(kept, row, "left_semi").select(*docs.columns)


def without_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut benchmark passages out of the texts; documents of nothing else go."""
    found = free_name(docs, "_leaks")
    marked = leaks.find_leaks(docs, spark.read.parquet(f"{base}/benchmark.parquet"), into=found)
    hit, rest = F.size(f"{found}.hit"), F.col(f"{found}.rest")
    kept = marked.filter((hit == 0) | (hit < F.col(f"{found}.n_words")))
    return with_text(kept, rest, rest.isNotNull()).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    found = free_name(docs, "_secrets")
    clean = F.col(f"{found}.redacted")
    return with_text(secrets.find_secrets(docs, into=found), clean, clean.isNotNull()).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encode the texts as SentencePiece ids: column ``encoded`` with ``pieces``, ``n_pieces`` and ``restored``."""
    return piece_transducer.encode_pieces(docs, tokenizer_file(PIECE_MODEL), words_held=WORDS_HELD)


def with_text(docs: DataFrame, text, changed) -> DataFrame:
    """``docs`` with another text, and its length in ``n_chars``, where it has changed."""
    new = free_name(docs, "_text")
    docs = docs.withColumn(new, F.when(changed, text).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        docs = docs.withColumn("n_chars", F.when(changed, F.length(new).cast(kind)).otherwise(F.col("n_chars")))
    return docs.withColumn("text", F.col(new))


def new_folder(spark: SparkSession) -> str:
    """A name for a new folder under the one in ``spark.checkpoint.dir``."""
    return refresh_target(spark, None, f"corpus-{uuid.uuid4().hex}")


def stored(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs``, written to ``folder`` and read again."""
    docs.write.parquet(folder)
    return spark.read.parquet(folder)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark leaks", without_leaks),
    ("secrets", without_secrets),
    ("pieces", encoded),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The encoded documents of ``base``; each stage's result is stored under the folder in ``spark.checkpoint.dir``."""
    folder = new_folder(spark)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(spark, stage(spark, docs, base), f"{folder}/{number}")
    return docs
