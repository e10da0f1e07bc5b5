"""End-to-end tests for the corpus pipeline stages."""

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from hangarcast.llm import line_dedup
from hangarcast.llm.jobs import VOCABULARY_FILE, read_table
from hangarcast.sources.workspace import stage_as_parquet
from tests.llm.samples import replace_random_words, random_text, table
from tests.llm.test_line_dedup import brute_force_line_dedup


@pytest.fixture(scope="module")
def outputs(spark, small_fleet) -> list[list]:
    """Return the input and each stage's output. The input has edge-case rows and reuses the operators' column names."""
    sample_df = read_table(spark, small_fleet, "documents")
    original = sample_df.filter("n_chars > 3000").orderBy("doc_id").first()
    words = original.text.split()
    # A rewrapped copy has the same shingles as the original but no identical lines.
    rewrapped = "\n".join(
        " ".join(words[start : start + 23]) for start in range(0, len(words), 23)
    )
    edge_cases = [
        (1001, None),
        (1002, ""),
        (1003, random_text(80, "gibberish")),
        (1004, original.text),
        (1005, rewrapped),
    ]
    edge_cases += [(1006, " ".join(reversed(words)))] * 2 + [
        (None, " ".join(sorted(words)))
    ]
    docs_df = sample_df.unionByName(table(spark, edge_cases), allowMissingColumns=True)
    docs_df = docs_df.withColumns(
        {
            name: lit("extra")
            for name in ("row", "id", "score", "rejected", "n_removed", "size")
        }
    )
    results = [docs_df.collect()]
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_as_parquet(stage(spark, docs_df, small_fleet), name)
        results.append(docs_df.collect())
    return results


def test_all_stages_except_last_preserve_columns(outputs):
    for rows in outputs[1:-1]:
        assert rows[0].__fields__ == outputs[0][0].__fields__ and {
            row[-6:] for row in rows
        } == {("extra",) * 6}


def test_each_stage_drops_expected_rows(outputs):
    edge_case_ids = [
        sorted(row.doc_id or 0 for row in rows if row.source is None)
        for rows in outputs
    ]
    assert edge_case_ids[1:4] == [
        [0, 1004, 1005, 1006, 1006],
        [0, 1005, 1006, 1006],
        [0, 1006],
    ]
    assert len(outputs[1]) - 5 >= 0.98 * (len(outputs[0]) - 8)


def test_removes_duplicate_lines(outputs):
    line_counts = Counter(
        line for row in outputs[3] for line in row.text.split("\n") if line.strip()
    )
    assert max(line_counts.values()) == 1 and all(
        row.n_chars == len(row.text) for row in outputs[2]
    )


def test_shingling_scales_linearly_for_large_near_duplicate_cluster(
    spark, small_fleet, monkeypatch
):
    texts = [
        (
            doc_id,
            replace_random_words(
                random_text(60, "family"), (1, 1, 2, 3)[doc_id % 4], doc_id
            ),
        )
        for doc_id in range(1500)
    ]
    docs_df = table(spark, texts).withColumn("n_chars", length("text"))
    shingled_counts = []
    original_as_shingle_sets = line_dedup._as_shingle_sets

    def spy(lines, similarity):
        shingled_counts.append(lines.count())
        return original_as_shingle_sets(lines, similarity)

    monkeypatch.setattr(line_dedup, "_as_shingle_sets", spy)
    deduplicated_rows = (
        corpus_pipeline.drop_repeated_lines(spark, docs_df, small_fleet)
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(map(tuple, deduplicated_rows)) == [
        (doc_id, text) for doc_id, text in brute_force_line_dedup(texts) if text
    ]
    assert sum(shingled_counts) <= 3 * len(texts)


def test_tokenizes_data_mixture(outputs):
    deduplicated, mixed, encoded = outputs[3:]
    n_words_before, n_words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (deduplicated, mixed)
    )
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 2
    assert n_words_after == pytest.approx(1.5 * n_words_before, rel=0.05)
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)


def test_decoded_digests_match_reference(outputs):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    texts = [
        tokenizer.decode(row.token_ids, skip_special_tokens=False)
        for row in outputs[-1]
    ]
    assert [row.decoded_sha256 for row in outputs[-1]] == [
        hashlib.sha256(text.encode()).hexdigest() for text in texts
    ]


def test_handles_empty_corpus(spark, small_fleet, tmp_path):
    read_table(spark, small_fleet, "documents").limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty()
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
        "decoded_sha256",
    ]
