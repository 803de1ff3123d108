"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorframe.llm import pii, queries
from sensorframe.llm.boosting import BoostedTrees, platt_scaling, sigmoid
from sensorframe.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import TEXTS_SCHEMA, load_rows, table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(pii_type, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if pii_type == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return pii_type == "email" or 9 <= len(digits) <= 15


def reference_pii_spans(text):
    matches = (
        (pii_type, match)
        for pii_type, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        (
            (pii_type, *match.span())
            for pii_type, match in matches
            if is_valid(pii_type, match[0])
        ),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(generate_synthetic_examples(spark))


def test_rule_based_spans_match_regex_reference(spark, model):
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        " ",
        "-",
        "+",
        "+1 (202) 555-0100",
        "10.0.00255.1",
        "256",
        "4111111111111111",
        "0",
    ]
    fragments += ["000000", "7", "😀", "é", "٣", "\n", "x", "(", "1.2"]
    rng = random.Random(9)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(3000)]
    for row in pii.with_pii_spans(table(spark, enumerate(texts)), model).collect():
        assert [span[:3] for span in row.spans if span.certain] == reference_pii_spans(
            row.text
        ), row.text


def test_redacts_ambiguous_spans_by_format_and_context(spark, model):
    redactions = {
        "😀 write to jo.doe [at] example [dot] com today": "😀 write to <EMAIL> today",
        "Phone: 2025550143, or (202) 555-0178.": "Phone: <PHONE>, or <PHONE>.",
        "seen from 2001:db8::8a2e:370:7334 and 192[.]0[.]2[.]17": "seen from <IP> and <IP>",
        "my card number is 4111 1111 1111 1112": "my card number is <CARD>",
        "paid with 4111111111111111 12 times": "paid with <CARD> 12 times",
        "+1 (202) 555-0100 jo@192.0.2.1": "<PHONE> <EMAIL>",
    }
    non_pii_texts = [
        "order no. 2025550143",
        "the figure 4111111111111112 again",
        "on 2024-03-15 at 12:30:45",
        "1999-2004",
    ]
    non_pii_texts += [
        "version 10.4.2 costs 1,234,567 EUR",
        "ISBN 978-3-16-148410-0",
        "we met at noon.Then left",
        "999.1.1.1",
    ]
    expected = redactions | {text: text for text in non_pii_texts}
    docs = table(
        spark, [(text, text) for text in expected], "original string, text string"
    )
    assert {
        row.original: row.text for row in pii.redact(docs, model).collect()
    } == expected


def test_distinguishes_emails_with_spelled_out_at_from_prose(spark, model):
    # These email addresses are synthetic.
    redactions = {
        "write to jane.doe at example.com today": "write to <EMAIL> today",
        "write to jane.doe at example.com today . Bye": "write to <EMAIL> today . Bye",
        "Email: jane AT example.org": "Email: <EMAIL>",
        "ask jane_doe at mail.example.net": "ask <EMAIL>",
        "reach me at jane.doe at example.com": "reach me at <EMAIL>",
        "write to jane at example.com at 10.30": "write to <EMAIL> at 10.30",
    }
    non_pii_texts = [
        "the manual is available at example.com",
        "contact us at example.com",
        "prices at www.example.org",
    ]
    non_pii_texts += [
        "the mail arrives at 10.30",
        "write when we meet at noon.Then leave",
        "she shops at example.com",
    ]
    expected = redactions | {text: text for text in non_pii_texts}
    docs = table(
        spark, [(text, text) for text in expected], "original string, text string"
    )
    assert {
        row.original: row.text for row in pii.redact(docs, model).collect()
    } == expected


def test_precision_and_recall_on_unseen_examples(spark, model):
    examples = generate_synthetic_examples(spark, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = pii.with_pii_spans(examples, model).collect()
    recall_hits = [
        tuple(true_span) in [span[:3] for span in row.spans]
        for row in rows
        for true_span in row.truth
    ]
    precision_hits = [
        bool(row.truth) for row in rows for span in row.spans if not span.certain
    ]
    assert np.mean(recall_hits) >= 0.93 and np.mean(precision_hits) >= 0.95


def test_redact_handles_edge_cases_and_long_texts(spark, model):
    long_texts = [
        "7" * 300_000,
        "1 " * 50_000,
        "a" * 300_000 + " @",
        "1." * 50_000 + "x",
    ]
    rows = [
        (0, None),
        (1, ""),
        (None, "a@b" + ".c" * 50_000),
        (2, "a@b.c " * 20_000),
        (2, "a@b.c " * 20_000),
    ]
    docs = table(
        spark,
        [(*row, "old") for row in [*rows, *enumerate(long_texts, 3)]],
        f"{TEXTS_SCHEMA}, spans string",
    )
    actual = pii.redact(docs, model).select("doc_id", "text").collect()
    expected_texts = [
        None,
        "",
        "<EMAIL> " * 20_000,
        *long_texts[:3],
        "<IP>." * 12_500 + "x",
    ]
    assert len(actual) == 9 and dict(actual) == {None: "<EMAIL>"} | dict(
        enumerate(expected_texts)
    )


def test_untrained_model_redacts_only_rule_based_spans(spark):
    untrained_model = pii.fit_span_model(generate_synthetic_examples(spark, 0))
    assert (
        pii.redact(table(spark, [(1, "a@b.c, Phone: 2025550143")]), untrained_model)
        .first()
        .text
        == "<EMAIL>, Phone: 2025550143"
    )


def test_sql_tree_margins_match_numpy_and_platt_scaling_recovers_parameters(spark):
    rng = np.random.default_rng(10)
    features = rng.integers(6, size=(600, 3))
    labels = (features[:, 0] > 1) ^ (features[:, 1] > 3)
    trees = BoostedTrees.fit(features, labels)
    features_df = table(
        spark, enumerate(features.tolist()), "n int, features array<int>"
    ).orderBy("n")
    sql_margins = [
        margin
        for (margin,) in features_df.select(
            trees.margin_of(F.col("features"))
        ).collect()
    ]
    assert sql_margins == pytest.approx(trees.margins(features)) and np.array_equal(
        np.array(sql_margins) > 0, labels
    )
    margins = 4 * rng.standard_normal(20_000)
    assert platt_scaling(
        margins, rng.random(20_000) < sigmoid(margins / 2 - 1)
    ) == pytest.approx((0.5, -1), abs=0.06)


def test_pii_query_matches_reference_without_python_udfs_or_shuffle(
    spark, study_dir, monkeypatch
):
    # Force the large-table read path, which skips the initial repartition across cores.
    monkeypatch.setattr("sensorframe.llm.tables.ROW_GROUP_BYTES", 0)
    texts = {row["doc_id"]: row["text"] for row in load_rows(study_dir, "documents")}
    result = queries.find_personal_data(spark, study_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
    for row in result.collect():
        spans = reference_pii_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans) for pii_type in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not texts
