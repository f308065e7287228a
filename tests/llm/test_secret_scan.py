"""Tests for inferred secret formats on unseen strings and for the fixed patterns. All credentials are fake."""

import hashlib
import math
import random
import string

import pytest

from tests.helpers import create_df
from tests.llm.corpora import documents, prose
from tickvane.llm.grammar_inference import infer_format
from tickvane.llm.plans import secret_report

CREDENTIALS_SCHEMA = "kind string, secret string"
BASE62 = string.ascii_letters + string.digits


def generate_fake_keys(seed: int) -> dict[str, str]:
    rng = random.Random(seed)

    def random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    return {
        "prefixed": "demo_" + random_string(BASE62, 30),
        "fielded": f"bot-{random_string(string.digits, rng.randint(6, 9))}-{random_string(BASE62, 20)}",
        "bare": random_string(BASE62 + "+/", 48),
    }


@pytest.fixture(scope="module")
def credentials(spark):
    edge_cases = [
        (None, "x" * 20),
        ("bare", None),
        ("bare", ""),
        ("prose", "not a key"),
        ("huge", "x" * 600),
    ]
    return create_df(
        spark,
        [
            *(pair for seed in range(300) for pair in generate_fake_keys(seed).items()),
            *edge_cases,
        ]
        * 2,
        CREDENTIALS_SCHEMA,
    )


def test_state_merging_generalizes_repeated_substring_to_loop():
    rng = random.Random(0)
    automaton = infer_format(
        "k" + "-7" * int(1 + rng.expovariate(0.4)) for _ in range(2000)
    )
    assert len(automaton.moves) <= 5
    assert automaton.log_likelihood("k" + "-7" * 100) == pytest.approx(
        99 * -0.4 + math.log(0.33), rel=0.1
    )
    assert automaton.log_likelihood("k-7-") < automaton.log_likelihood("k-7-7") - 8
    assert automaton.log_likelihood("k+7") == -math.inf


def test_report_digest_covers_only_fixed_pattern_matches(spark, credentials):
    key = generate_fake_keys(5000)["prefixed"]
    matched_row, null_text_row = secret_report(
        documents(spark, [(1, f"{key} token={key}"), (2, None)]), credentials
    ).collect()
    assert matched_row == (
        1,
        1,
        0,
        0,
        hashlib.sha256(b"assign:36:77").hexdigest(),
        "prefixed:0:35,assign:36:77",
    )
    assert null_text_row == (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
