"""Jobs that apply each operator to a full table. Input tables are read from `<data_dir>/<name>.parquet`."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from hangarcast.llm import bpe
from hangarcast.llm.hamming_search import find_nearest_codes, binary_quantize
from hangarcast.llm.language_id import fit_languages, identify_languages
from hangarcast.llm.line_dedup import dedup_lines
from hangarcast.llm.main_text import extract_main_text
from hangarcast.llm.mixing import Recipe, mix_sources
from hangarcast.llm.near_dedup import MinHash, near_duplicates
from hangarcast.llm.quality import fit_quality, score_quality
from hangarcast.llm.secret_scan import KNOWN_FORMS, RANDOM, scan_secrets
from hangarcast.llm.vocabulary import Vocabulary
from hangarcast.sources.workspace import stage_as_parquet

TRAINING_RECIPE = Recipe(weights=(5, 2, 1), budget=1.5, max_epochs=2)
VOCABULARY_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a row to `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate such as menus, ads, notices and comments."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(
    spark: SparkSession, data_dir: str, recipe: Recipe = TRAINING_RECIPE
) -> DataFrame:
    """Report how many words each document contributes to the training mix, along with its source's target."""
    usage = mix_sources(read_table(spark, data_dir, "documents"), recipe).usage()
    return usage.select(
        col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end` spans, with counts and a digest of the known-format spans."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, KNOWN_FORMS),
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != RANDOM)), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(RANDOM),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a third of the labels held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int")
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "good_share",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE, returning the token count and digests of the token ids and decoded text."""
    vocabulary = load_vocabulary(tokenizer_dir)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id", "token_ids"
    )
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the `k` nearest neighbours by sign-bit Hamming distance for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = stage_as_parquet(
        embeddings.select("vec_id", binary_quantize("embedding").alias("code")),
        "sign-codes",
    )
    return find_nearest_codes(
        codes, codes.filter(col("vec_id") % 100 == 0), k, id_column="vec_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language models with a fifth of the documents held out, then predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
        "cross_entropy",
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return near_duplicates(read_table(spark, data_dir, "documents"), MinHash(threshold))
