"""Test BPE encoding and decoding against the tokenizers library, and merging against a naive implementation."""

import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hangarcast.llm import bpe, jobs, ragged
from hangarcast.llm.merge_tree import Merges, merge_words
from hangarcast.llm.vocabulary import Vocabulary
from tests.compare import sorted_rows
from tests.llm.samples import random_text, table

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

# Synthetic fragments covering edge cases in normalisation and pre-tokenization.
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　​\x00",
    *(
        "  ",
        "it's",
        "'LL",
        "a",
        "É",
        "é",
        "́",
        "ΟΔΟΣ",
        "İ",
        "ß",
        "12",
        "½",
        "!!",
        "你好",
        "한글",
        "👩‍🚀",
        "</w>",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|"),
]


@pytest.fixture(scope="module", params=FILES)
def both(request) -> tuple[Vocabulary, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return Vocabulary.from_file(path), Tokenizer.from_file(str(path))


def assert_matches_reference_tokenizer(
    texts: list[str], vocabulary: Vocabulary, tokenizer: Tokenizer
) -> None:
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    ids = bpe.encode_texts(pa.array(texts, pa.string()), vocabulary)
    assert [
        text
        for text, actual_ids, expected_ids in zip(texts, ids.to_pylist(), expected)
        if actual_ids != expected_ids
    ] == []
    assert bpe.decode_ids(ids, vocabulary).to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        max_size=40,
    )
)
def test_edge_case_texts_match_reference(both, texts):
    assert_matches_reference_tokenizer(texts, *both)


def test_first_two_unicode_planes_match_reference(both):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        " ".join(f"a{c}̣!{c}" for c in characters[start : start + 16])
        for start in range(0, len(characters), 16)
    ]
    assert_matches_reference_tokenizer(texts, *both)


def test_very_long_words_match_reference(both):
    assert_matches_reference_tokenizer(
        ["a" * 20_001, random_text(4000, "long").replace(" ", ""), "-" * 3000], *both
    )


@pytest.mark.parametrize("copies", [1, 30], ids=["one by one", "in step"])
def test_merges_leftmost_lowest_rank_pair_first(copies):
    rng = random.Random(1)
    pairs = dict.fromkeys(
        (rng.randrange(3 + n // 3), rng.randrange(3 + n // 3)) for n in range(40)
    )
    rules = [(*pair, 3 + rank) for rank, pair in enumerate(pairs)]
    rng.shuffle(rules)

    def naive_merge(word: list[int]) -> list[int]:
        for left, right, merged_id in rules:
            for index in range(len(word) - 1):
                if word[index : index + 2] == [left, right]:
                    return naive_merge([*word[:index], merged_id, *word[index + 2 :]])
        return word

    words = [
        rng.choices(range(3), k=length) for length in range(40) for _ in range(copies)
    ]
    merged = merge_words(
        np.concatenate(words),
        ragged.lengths_to_offsets(list(map(len, words))),
        Merges.of(rules),
    )
    assert ragged.as_lists(*merged).to_pylist() == list(map(naive_merge, words))


def test_sample_corpus_digests_match_reference(spark, corpus_dir, corpus):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE))
    )

    def compute_digests(text: str) -> tuple:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    expected = sorted(
        (doc_id, *compute_digests(row.text)) for doc_id, row in corpus.items()
    )
    assert sorted_rows(jobs.token_digests(spark, corpus_dir)) == expected


def test_round_trip_handles_edge_case_rows(spark):
    vocabulary = Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], FILES[1]))
    rows = [
        (1, None, 0),
        (2, "", 0),
        *[(None, " É\n\n👩 ", None)] * 2,
        (3, "Same words, again. " * 100_000, 0),
    ]
    docs_df = table(spark, rows, "doc_id long, text string, token_ids int")
    decoded_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    assert [row.decoded for row in decoded_df.select("decoded").collect()] == [
        text or "" for _, text, _ in rows
    ]
    edge_case_ids_df = table(
        spark,
        [(None,), ([],), ([64, None, -5, 2**31 - 1, 65],)],
        "token_ids array<int>",
    )
    assert [
        row.decoded for row in bpe.decode(edge_case_ids_df, vocabulary).collect()
    ] == ["", "", "ab"]
    assert bpe.decode(bpe.encode(table(spark, []), vocabulary), vocabulary).isEmpty()


def test_rejects_unsupported_normalizer(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], FILES[0]).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "Strip"}})
    )
    with pytest.raises(ValueError, match="unsupported normalizer"):
        Vocabulary.from_file(tmp_path / "other.json")
