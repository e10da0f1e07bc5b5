"""Load a byte-level BPE tokenizer from a JSON file in the `tokenizers` library format."""

import json
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from hangarcast.llm.merge_tree import Merges

# Supported split patterns: the ByteLevel pre-tokenizer's own, and a variant that drops whitespace.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# End of the Latin blocks. Up to this code point, all Unicode versions agree on letters, casing and normalisation.
LAST_UNICODE_STABLE_CHAR = "\u024f"


@dataclass(frozen=True)
class WordSplitter:
    """Normalises text and pre-tokenizes it into words. BPE merges never cross word boundaries.

    Results for non-Latin text depend on the Unicode version, so such text is delegated to the normalizer and
    pre-tokenizer of the `tokenizers` library.
    """

    steps: tuple[Callable[[str], str], ...]
    pattern: "regex.Pattern"  # quoted because the class itself can't be pickled
    normalizer: normalizers.Normalizer | None
    pre_tokenizer: pre_tokenizers.PreTokenizer

    def words(self, text: str) -> list[str]:
        if text.isascii() or max(text) <= LAST_UNICODE_STABLE_CHAR:
            for step in self.steps:
                text = step(text)
            return self.pattern.findall(text)
        text = text if self.normalizer is None else self.normalizer.normalize_str(text)
        return [
            text[start:end]
            for _, (start, end) in self.pre_tokenizer.pre_tokenize_str(text)
        ]


@dataclass(frozen=True)
class Vocabulary:
    """The tokenizer data required for encoding and decoding.

    `byte_ids[0]` maps each byte to its initial token id, and `byte_ids[1]` does the same for word-final bytes.
    Decoding looks up each id in `pieces` and joins the results with `separator`.
    """

    special_ids: dict[str, int]
    splitter: WordSplitter
    byte_ids: np.ndarray
    merges: Merges
    pieces: pa.Array
    separator: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a tokenizer file. Raise ValueError if it uses steps or options this package can't reproduce."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model, added = spec["model"], spec["added_tokens"]
        options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        options += [
            token[name]
            for token in added
            for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if (
            model["type"] != "BPE"
            or any(options)
            or any(" " in token["content"] for token in added)
        ):
            raise ValueError(f"{path} is not a plain BPE tokenizer")

        vocab, alphabet = model["vocab"], _byte_alphabet()
        special_ids = {token["content"]: token["id"] for token in added}
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        steps = tuple(
            map(_build_normalizer, _flatten_steps(spec["normalizer"], "normalizers"))
        )
        pattern = _resolve_word_pattern(
            _flatten_steps(spec["pre_tokenizer"], "pretokenizers")
        )
        tokenizer = Tokenizer.from_file(str(path))
        return cls(
            special_ids,
            WordSplitter(
                steps,
                regex.compile(pattern),
                tokenizer.normalizer,
                tokenizer.pre_tokenizer,
            ),
            np.array(
                [
                    [vocab[char + suffix] for char in alphabet]
                    for suffix in ("", model["end_of_word_suffix"] or "")
                ]
            ),
            Merges.of(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in merge_pairs
                ]
            ),
            *_build_decoding_table(spec["decoder"], vocab | special_ids),
        )


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    fallback_codes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(fallback_codes))
        for byte in range(256)
    ]


def _flatten_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return (
        []
        if step is None
        else step[sequence_key] if step["type"] == "Sequence" else [step]
    )


def _lower_each_character(text: str) -> str:
    return text.replace(
        "Σ", "σ"
    ).lower()  # `lower` alone would use the final sigma form at word ends


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return _lower_each_character
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(
                lambda whitespace, text: whitespace.sub(" ", text),
                regex.compile(r"\s+"),
            )
    raise ValueError(f"unsupported normalizer: {step}")


def _resolve_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == WORD_PATTERN
        ):
            return WORD_PATTERN
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


def _build_decoding_table(
    decoder: dict | None, vocab: dict[str, int]
) -> tuple[pa.Array, bytes]:
    """Return the id-to-bytes table and separator. Without a decoder, tokens are kept verbatim and space-separated."""
    if decoder is not None and decoder["type"] != "ByteLevel":
        raise ValueError(f"unsupported decoder: {decoder}")
    char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}
    pieces = [None] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        pieces[token_id] = (
            bytes(map(char_to_byte.get, token))
            if decoder and set(token) <= char_to_byte.keys()
            else token.encode()
        )
    return pa.array(pieces, pa.binary()), b"" if decoder else b" "
