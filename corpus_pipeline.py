"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes `(spark, docs, sf_dir)` and operates only on `docs`. Every stage but the last preserves the columns of
`docs`, including any extra ones. Empty input always produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, size, struct

from hangarcast.llm import bpe
from hangarcast.llm.jobs import TRAINING_RECIPE, load_vocabulary, read_table
from hangarcast.llm.language_id import fit_languages, identify_languages
from hangarcast.llm.line_dedup import dedup_lines
from hangarcast.llm.mixing import mixed_documents
from hangarcast.llm.near_dedup import drop_near_duplicates
from hangarcast.sources.workspace import Scratch, stage_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the `lang` labels and drop documents that match none of those languages.

    Texts that are null or contain no letters are dropped. If no row has a language label, all rows are dropped. The
    remaining rows are unchanged, including duplicates and rows with null ids.
    """
    identified = identify_languages(
        docs.select("text", struct("*").alias("row")), fit_languages(docs)
    )
    return identified.filter(~col("rejected")).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence, and recompute `n_chars`.

    Documents reduced to whitespace are dropped. Texts that were already null or blank are kept unchanged.
    """
    df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    df = dedup_lines(df).filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return df.select(updated_row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at a similarity threshold of 0.8, keeping the smallest id in each cluster.

    Identical rows are collapsed into one. Rows with no words or no id are never clustered and are kept.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the training mix weights, so that each appears zero, one or two times.

    A null source is treated as a separate source. Texts with no words are never sampled.
    """
    return mixed_documents(docs, TRAINING_RECIPE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode each text, keeping every row. A null text has no token ids and decodes to an empty string.

    Replaces `text` with `token_ids`, the token count `n_tokens`, and `decoded_sha256`, the hash of the decoded text.
    """
    vocabulary = load_vocabulary()
    encoded = (
        bpe.encode(docs, vocabulary)
        .withColumn("n_tokens", size("token_ids").cast("long"))
        .drop("text")
    )
    decoded = bpe.decode(encoded, vocabulary, text_column="decoded_sha256")
    return decoded.withColumn("decoded_sha256", sha2("decoded_sha256", 256))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (final_name, final_stage) = STAGES
    with Scratch(spark, "corpus-stages") as scratch:
        for _, stage in upstream_stages:
            docs = scratch.stage(stage(spark, docs, sf_dir))
        return stage_as_parquet(final_stage(spark, docs, sf_dir), final_name)
