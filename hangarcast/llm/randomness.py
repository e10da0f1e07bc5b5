"""Statistical tests of whether a token was drawn uniformly at random from its encoding's alphabet."""

import math
import string
from collections import Counter
from itertools import pairwise

# Alphabets used to encode secret keys, smallest first, each split into character classes.
ENCODINGS = {
    "hex": (string.digits, "abcdef"),
    "upper hex": (string.digits, "ABCDEF"),
    "base32": ("234567", string.ascii_uppercase),
    "base36": (string.digits, string.ascii_lowercase),
    "upper base36": (string.digits, string.ascii_uppercase),
    "base62": (string.digits, string.ascii_uppercase, string.ascii_lowercase),
    "base64": (string.digits + "+/", string.ascii_uppercase, string.ascii_lowercase),
    "base64url": (string.digits + "-_", string.ascii_uppercase, string.ascii_lowercase),
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet covering the token, if any. Numbers and plain words give None."""
    if token.isdigit() or token.isalpha() and (token.isupper() or token[1:].islower()):
        return None
    token_chars = set(token)
    return next(
        (
            name
            for name, classes in ENCODINGS.items()
            if token_chars.issubset("".join(classes))
        ),
        None,
    )


def randomness_z_scores(token: str, encoding: str) -> dict[str, float]:
    """Return each test's z-score relative to random tokens of the same length. Higher means less random."""
    classes = ENCODINGS[encoding]
    alphabet = "".join(classes)
    class_by_symbol = [
        class_id for class_id, chars in enumerate(classes) for _ in chars
    ]
    class_probs = [len(chars) / len(alphabet) for chars in classes]
    symbol_ids = [alphabet.index(character) for character in token]
    class_ids = [class_by_symbol[symbol_id] for symbol_id in symbol_ids]
    return {
        "symbol_uniformity": _chi_squared(
            symbol_ids, [1 / len(alphabet)] * len(alphabet)
        ),
        "class_uniformity": _chi_squared(class_ids, class_probs),
        "runs": _runs_test(class_ids, class_probs),
        "serial_correlation": _serial_correlation(symbol_ids, len(alphabet)),
    }


def p_value(token: str, encoding: str, margin: float) -> float:
    """Return the probability that ordinary text of the same length looks at least as random as the token.

    The null hypothesis is that ordinary text has an expected combined z-score of at least `margin * sqrt(length)`.
    A short token therefore never provides strong evidence, however random it looks.
    """
    z_scores = randomness_z_scores(token, encoding).values()
    combined_z = sum(z_scores) / math.sqrt(len(z_scores))
    return math.erfc((margin * math.sqrt(len(token)) - combined_z) / math.sqrt(2)) / 2


def _chi_squared(values: list[int], expected_probs: list[float]) -> float:
    """Return the standardised Pearson chi-squared statistic against the expected probabilities."""
    statistic = sum(
        count**2 / expected_probs[value] for value, count in Counter(values).items()
    ) / len(values) - len(values)
    degrees_of_freedom = len(expected_probs) - 1
    return (statistic - degrees_of_freedom) / math.sqrt(2 * degrees_of_freedom)


def _runs_test(class_ids: list[int], class_probs: list[float]) -> float:
    """Return a z-score for too few character-class runs. Words and numbers have longer runs than random tokens."""
    n_pairs = len(class_ids) - 1
    p_pair_match = sum(p**2 for p in class_probs)
    p_triple_match = sum(p**3 for p in class_probs)
    variance = n_pairs * p_pair_match * (1 - p_pair_match) + 2 * (n_pairs - 1) * (
        p_triple_match - p_pair_match**2
    )
    n_transitions = sum(a != b for a, b in pairwise(class_ids))
    return (n_pairs * (1 - p_pair_match) - n_transitions) / math.sqrt(variance)


def _serial_correlation(values: list[int], alphabet_size: int) -> float:
    """Score the strength of lag-1 autocorrelation, whether positive ("abcdef") or negative ("a9a9a9")."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    z_score = sum((a - mean) * (b - mean) for a, b in pairwise(values)) / (
        variance * math.sqrt(len(values) - 1)
    )
    return (z_score**2 - 1) / math.sqrt(2)
