"""Tests for line deduplication against a brute-force pairwise reference."""

import pytest
from pyspark.sql.functions import col, collect_set, explode, sort_array

from hangarcast.llm.line_dedup import (
    LineSimilarity,
    build_bitmap_prefilter,
    dedup_lines,
    compute_line_bands,
)
from hangarcast.sources import workspace
from tests.compare import physical_plan, sorted_rows
from tests.llm.samples import (
    replace_random_words,
    random_text,
    meets_jaccard_threshold,
    brute_force_components,
    table,
)


def shingles(line: str) -> set[str]:
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def brute_force_line_dedup(docs: list[tuple[int, str]]) -> list[tuple[int, str]]:
    lines = {
        (doc_id, line_number): line
        for doc_id, text in docs
        for line_number, line in enumerate(text.split("\n"))
    }
    shingle_sets = {key: shingles(line) for key, line in lines.items() if line.strip()}
    roots = brute_force_components(
        shingle_sets,
        lambda a, b: meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 80),
    )
    retained_lines = [
        (key[0], line) for key, line in lines.items() if roots.get(key, key) == key
    ]
    return sorted(
        (
            doc_id,
            "\n".join(
                line for line_doc_id, line in retained_lines if line_doc_id == doc_id
            ),
        )
        for doc_id, _ in docs
    )


def test_keeps_one_line_per_group_without_python_udfs(spark, monkeypatch):
    base_lines = [random_text(length, ("base", length)) for length in (12, 25, 40, 60)]
    docs = [
        (
            90 - i,
            "\n".join(
                [
                    random_text(9, i),
                    "Read more",
                    "",
                    *(
                        replace_random_words(line, i % 5, (i, line))
                        for line in base_lines
                    ),
                    "été",
                ]
            ),
        )
        for i in range(60)
    ]
    plans, original_write = [], workspace._written

    def write_spy(df, *args):
        plans.append(physical_plan(df))
        return original_write(df, *args)

    monkeypatch.setattr(workspace, "_written", write_spy)
    result_df = dedup_lines(table(spark, docs))
    assert sorted_rows(result_df.select("doc_id", "text")) == brute_force_line_dedup(
        docs
    )
    plans.append(physical_plan(result_df))
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("Python", "Arrow", "Cartesian")
    )


def test_edge_case_rows(spark):
    long_line = random_text(30_000, "long")
    rows = [
        (1, None, "a", 7),
        (2, "", "b", 7),
        (3, " \n\t\n", None, 7),
        (4, "same\nother\nsame", "d", 7),
        (4, "same\nother\nsame", "d", 7),
        (None, "same\nunnamed", "e", 7),
        (5, long_line, "f", 7),
        (6, replace_random_words(long_line, 100, 1) + "\n𝒜𝒷 astral 𝒸", "g", 7),
        (7, "𝒜𝒷 astral 𝒸", "h", 7),
    ]
    result_df = dedup_lines(
        table(spark, rows, "doc_id long, text string, lines string, n_removed int")
    )
    assert result_df.columns == ["doc_id", "text", "lines", "n_removed", "n_lines"]
    assert sorted_rows(result_df) == [
        (None, "unnamed", "e", 1, 2),
        (1, None, "a", 0, 0),
        (2, "", "b", 0, 1),
        (3, " \n\t\n", None, 0, 3),
        (4, "same\nother", "d", 1, 3),
        (4, "same\nother", "d", 1, 3),
        (5, long_line, "f", 0, 1),
        (6, "𝒜𝒷 astral 𝒸", "g", 1, 2),
        (7, "", "h", 1, 1),
    ]


def test_empty_input(spark):
    assert dedup_lines(table(spark, [])).isEmpty()


def test_text_with_many_lines_is_split_once_with_downstream_filter(spark):
    docs_df = workspace.stage_as_parquet(
        table(spark, [(1, "same\n" + "\n" * 50_000 + "same")]), "many-lines"
    )
    result_df = dedup_lines(docs_df).filter(col("text").rlike(r"\S"))
    assert physical_plan(result_df).count("split(") == 1
    assert sorted_rows(result_df.select("n_lines", "n_removed")) == [(50_002, 1)]


@pytest.mark.parametrize("length", [27, 107, 507])
def test_lsh_bands_have_high_recall_at_threshold_and_no_false_positives(spark, length):
    full_lines = [
        random_text(length, (length, pair_id))[:length] for pair_id in range(600)
    ]
    prefixes = [line[: length - (length - 7) // 5] for line in full_lines]
    assert all(
        meets_jaccard_threshold(shingles(a), shingles(b), 79)
        for a, b in zip(full_lines, prefixes)
    )
    lines_df = table(spark, enumerate(full_lines + prefixes), "id long, content string")
    buckets = (
        compute_line_bands(lines_df, LineSimilarity())
        .select("id", explode("bands").alias("band"))
        .groupBy("band")
    )
    candidate_pairs = {
        tuple(row[1])
        for row in buckets.agg(sort_array(collect_set("id"))).collect()
        if len(row[1]) > 1
    }
    assert (
        candidate_pairs <= {(pair_id, pair_id + 600) for pair_id in range(600)}
        and len(candidate_pairs) >= 0.985 * 600
    )


def test_prefilter_keeps_all_similar_pairs_and_rejects_dissimilar_pairs(spark):
    full_lines = [
        random_text(length, length)[:length] for length in (12, 27, 107, 507, 5007)
    ]
    lines = [
        *full_lines,
        *(line[: len(line) - (len(line) - 7) // 5] for line in full_lines),
        "ab" * 9,
        "ab" * 900,
        "é",
    ]
    lines += [
        replace_random_words(random_text(60, "base"), num_edits, num_edits)
        for num_edits in range(20)
    ]
    prefilter = build_bitmap_prefilter(LineSimilarity())
    shingle_sets = list(map(shingles, lines))
    sketches_df = workspace.stage_as_parquet(
        prefilter.outline(table(spark, enumerate(lines), "id long, content string")),
        "outlines",
    )
    pairs_df = sketches_df.toDF("a", "one").crossJoin(sketches_df.toDF("b", "other"))
    candidate_pairs = set(
        sorted_rows(
            pairs_df.filter(prefilter.allows(col("one"), col("other"))).select("a", "b")
        )
    )
    assert candidate_pairs >= {
        (a, b)
        for a in range(len(shingle_sets))
        for b in range(len(shingle_sets))
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 80)
    }
    assert all(
        meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 65)
        for a, b in candidate_pairs
        if len(lines[a]) + len(lines[b]) < 1200
    )


def test_prefilter_distinguishes_near_duplicates_of_long_line(spark):
    base_line = random_text(150, "family")
    lines = [
        base_line,
        f"{base_line} {base_line}",
        *(replace_random_words(base_line, i % 12, i) for i in range(60)),
    ]
    prefilter = build_bitmap_prefilter(LineSimilarity())
    shingle_sets = list(map(shingles, lines))
    sketches_df = workspace.stage_as_parquet(
        prefilter.outline(table(spark, enumerate(lines), "id long, content string")),
        "outlines",
    )
    pairs_df = sketches_df.toDF("a", "one").crossJoin(sketches_df.toDF("b", "other"))
    candidate_pairs = set(
        sorted_rows(
            pairs_df.filter(prefilter.allows(col("one"), col("other"))).select("a", "b")
        )
    )
    assert candidate_pairs >= {
        (a, b)
        for a in range(len(shingle_sets))
        for b in range(len(shingle_sets))
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 80)
    }
    assert all(
        meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 75)
        for a, b in candidate_pairs
    )


def test_rejects_non_power_of_two_bins():
    with pytest.raises(ValueError, match="power of two"):
        LineSimilarity(bins=6)
