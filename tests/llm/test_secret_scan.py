"""Tests for secret scanning. All keys, tokens and passwords here are fake test data."""

import hashlib
import random

import numpy as np
import pytest

from hangarcast.llm import jobs, randomness
from tests.compare import sorted_rows
from tests.llm.samples import table

NON_SECRETS = [
    "internationalisations",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "getUserAccountBalanceById2",
    "MAXIMUM_CONNECTION_RETRIES_2024",
    "usr/local/share/documentation/index",
    "how-to-bake-bread-in-10-easy-steps",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
    "-" * 40,
]


def key(encoding: str, length: int, seed: int) -> str:
    return "".join(
        random.Random(f"{encoding}{seed}").choices(
            "".join(randomness.ENCODINGS[encoding]), k=length
        )
    )


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_z_scores_are_standardised_on_random_keys(encoding):
    scores = np.array(
        [
            list(
                randomness.randomness_z_scores(
                    key(encoding, 40, seed), encoding
                ).values()
            )
            for seed in range(1500)
        ]
    )
    assert (
        np.abs(scores.mean(axis=0)).max() < 0.1
        and np.abs(scores.std(axis=0) - 1).max() < 0.2
    )


def test_secret_report_lists_findings_per_document(spark, tmp_path):
    docs = [(1, f"{key('base62', 40, 1)} token=0123456789abcdef"), (2, None)]
    table(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    base_findings = "assign:41:63,hex:47:63"
    assert sorted_rows(jobs.secret_report(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(base_findings.encode()).hexdigest(),
            f"random:0:40,{base_findings}",
            1,
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0),
    ]
