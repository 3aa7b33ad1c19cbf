"""Tests for secret scanning against a Python regex reference. All keys and passwords are fake test data."""

import string
from hashlib import sha256
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from repurchase.llm.markov import RandomnessModel
from repurchase.llm.queries import secret_spans
from repurchase.llm.secret_scan import find_secrets, build_labelled_samples, masked
from repurchase.sources.tables import small_table
from repurchase.storage import materialize
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text, with_edge_case_rows

FRAGMENTS = [
    *"password PassWD secret ſecret to\N{KELVIN SIGN}en token api_key APIKEY".split(),
    *"= : \" ' AKIA abcde .x \U0001f9f6 é".split(),
    *[" ", "\n", "token: ", "secret=", "0123456789ab", "ABCDEFGH"] * 2,
]
IDENTIFIERS = [
    "getElementsByTagName",
    "DEFAULT_CONNECTION_TIMEOUT",
    "internationalization",
    "quarterly_report_2024_final",
    "usr/local/share/applications",
    "4000000000000002",
]


@pytest.fixture(scope="module")
def model(spark) -> RandomnessModel:
    rng = Random(9)
    rows = with_edge_case_rows(
        [generate_text(rng, 60, rng.choice(["en", "de", "fr"])) for _ in range(500)]
    )
    return RandomnessModel.fit(build_labelled_samples(documents(spark, rows)))


def test_spans_and_masks_match_brute_force(spark, model):
    rng = Random(10)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=count)) for count in [*range(1, 200), 20_000]
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            "token: token: abcdefgh",
            "AKIA" + "7" * 15,
            "AKIA" + "7" * 30,
            "f" * 23,
            "f" * 24,
        ]
    )
    scanned_df = find_secrets(documents(spark, rows), model).withColumn(
        "shown", masked(F.col("text"), F.col("secrets"))
    )
    results = scanned_df.collect()
    assert len(results) == len(rows) and max(len(row.secrets) for row in results) > 600
    for row in results:
        spans = [(span.kind, span.start, span.end) for span in row.secrets]
        assert [
            span for span in spans if span[0] != "random"
        ] == brute_force.pattern_spans(row.text)
        secret_offsets = {
            offset for _, start, end in spans for offset in range(start, end)
        }
        runs = groupby(
            enumerate(row.text or ""), lambda item: item[0] in secret_offsets
        )
        expected_text = "".join(
            "[SECRET]" if is_secret else "".join(char for _, char in run)
            for is_secret, run in runs
        )
        assert row.shown == (row.text and expected_text)


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    """The credentials are fake test data."""
    expected = {
        "password=hunter2": "assign:0:16",
        "\U0001f9f6 'API_KEY' : 'abcdef'": "assign:3:21",
        "password = abcde": "",
        "token: token: abcdefgh": "",
        f'token = "{"f" * 24}"': "assign:0:33,hex:9:33",
        f"secret=AKIA{'7' * 24} passwd:abcdef": "assign:0:35,access:7:35,hex:11:35,assign:36:49",
        None: "",
    }
    docs_df = small_table(spark, list(enumerate(expected)), "doc_id long, text string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    for row, spans in zip(
        sorted(secret_spans(spark, str(tmp_path)).collect()),
        expected.values(),
        strict=True,
    ):
        counts = map(spans.count, ("assign", "access", "hex"))
        assert row[1:] == (*counts, sha256(spans.encode()).hexdigest(), spans)


def test_detects_random_tokens_without_false_positives(spark, model):
    rng = Random(11)
    alphabets = [
        string.ascii_letters + string.digits + symbols for symbols in ("", "+/", "-_")
    ] + ["0123456789ABCDEF"]
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets * 50]
    clean_texts = [*IDENTIFIERS, *(generate_text(rng, 300) for _ in range(50))]
    scanned_df = find_secrets(
        documents(spark, [(0, f"é {token} é") for token in [*keys, *clean_texts]]),
        model,
    )
    detected = {
        row.text[span.start : span.end]
        for row in scanned_df.collect()
        for span in row.secrets
    }
    assert detected <= set(keys) and len(detected) >= 0.95 * len(keys)


def test_randomness_model_learns_from_labels(spark):
    def fit_and_score(samples: list[tuple]) -> list[float]:
        model = RandomnessModel.fit(
            small_table(spark, samples, "sample string, is_random boolean")
        )
        tokens = map(F.lit, ("abab", "aaaa", "a"))
        return list(
            spark.range(1).select(*map(model.log_likelihood_ratio, tokens)).first()
        )

    invalid_samples = [(None, True), ("é", False), ("aa", None)]
    alternating, constant, single_char = fit_and_score(
        [("ababab", True), ("aaaaaa", False), *invalid_samples]
    )
    assert alternating > single_char == 0 > constant
    assert fit_and_score([("ababab", True)]) == [0, 0, 0]


def test_scan_plan_has_no_python_udf_or_shuffle(spark, model, capsys):
    docs_df = materialize(documents(spark, [(1, "text")]), "documents")
    find_secrets(docs_df, model).filter(F.size("secrets") > 0).select(
        masked(F.col("text"), F.col("secrets"))
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all") == 4 and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Exchange")
    )
