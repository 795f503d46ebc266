"""All names, addresses, numbers and credentials in these tests are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from spokemart.llm.pii import find_personal_data
from spokemart.llm.weak_supervision import (
    estimate_accuracies,
    predict_probability,
    train_classifier,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_edge_case_documents,
    generate_text,
    table,
    add_conflicting_columns,
)

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_base_spans(text):
    spans = []
    for kind, pattern in BASE_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or kind == "ip"
                and all(int(octet) <= 255 for octet in match[0].split("."))
                or kind == "card"
                and 12 <= len(digits) <= 19
                and luhn_sum % 10 == 0
                or kind == "phone"
                and 9 <= len(digits) <= 15
            ):
                spans.append((kind, *match.span()))
    return tuple(sorted(spans, key=lambda span: span[1]))


def get_base_spans(row):
    return tuple(
        (span.kind, span.start, span.end) for span in row.spans if span.is_base
    )


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *"@.+- 😀_\n(",
        "a@b.c",
        "ab",
        "1.2",
        "255.",
        "256",
        "007",
        "0000",
        "+12",
        "4111111111111111",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(400)
    ] + make_edge_case_documents()
    rows += [
        (None, "a@b.c"),
        (1, "x a@b.c"),
        (1, "x a@b.c"),
        (2, "a@b.c_d@e.f 1.2.3.4.5.6.7.8"),
    ]
    result_df = find_personal_data(
        add_conflicting_columns(table(spark, "documents", rows))
    )
    expected = Counter(
        (doc_id, reference_base_spans(text)) for doc_id, text, *_ in rows
    )
    assert {span[0] for _, spans in expected for span in spans} == BASE_PATTERNS.keys()
    assert (
        Counter((row.doc_id, get_base_spans(row)) for row in result_df.collect())
        == expected
    )
    assert_conflicting_columns_preserved(result_df)


def test_repetitive_input_avoids_quadratic_time_and_deep_recursion(spark):
    runs = [unit * 150_000 for unit in ("a", "1", "1 ", "1.", "A", "=a", "+1")]
    texts = [
        *runs[:3],
        runs[3][:20_000],
        *runs[4:],
        "a@b" + ".c" * 50_000,
        "+" + runs[2],
    ]
    result = find_personal_data(table(spark, "documents", enumerate(texts))).collect()
    assert {row.doc_id: len(get_base_spans(row)) for row in result if row.spans} == {
        3: 2500,
        7: 1,
    }


def test_classifier_detects_pii_and_ignores_hard_negatives(spark):
    rng = random.Random(1)

    def random_digits(count):
        return "".join(rng.choices("12345678", k=count))

    def generate_example():
        return rng.choice(
            [
                ("call ", f"({random_digits(3)}) 555-{random_digits(4)}"),
                ("", f"{random_digits(3)}-555-{random_digits(4)}"),
                ("visa card ", f"4{random_digits(15)}"),
                ("write to ", f"user{random_digits(2)} [at] mail [dot] example"),
                ("SSN: ", f"1{random_digits(2)}-{random_digits(2)}-{random_digits(4)}"),
                ("", "DE89 3704 0044 0532 0130 00"),
                ("password=", f"x{random_digits(14)}"),
                ("", f"{rng.choice(['Maria', 'John', 'Wei'])} Quxley"),
                ("Dr. ", "Quxley"),
                ("lives at ", f"{random_digits(2)} Maple Street"),
                (f"order number {random_digits(3)}-555-{random_digits(4)}", ""),
                (
                    f"serial 9{random_digits(2)}-{random_digits(2)}-{random_digits(4)}",
                    "",
                ),
                (f"{rng.choice('4579')}111111111111112", ""),
                ("Apache License", ""),
                ("Blue Mountains", ""),
                (f"{random_digits(2)} Great Ideas", ""),
                (f"checksum: f{random_digits(14)}", ""),
            ]
        )

    rows, expected = [], set()
    for doc_id in range(800):
        context, value = generate_example()
        prefix = f"{generate_text(doc_id, 8)} {context}"
        rows.append((doc_id, f"{prefix}{value} {generate_text(-doc_id, 8)}"))
        expected |= {(doc_id, len(prefix), len(prefix + value))} if value else set()
        # Numbers that happen to pass the Luhn check are base spans, which are always retained.
        expected |= {
            (doc_id, start, end)
            for _, start, end in reference_base_spans(rows[doc_id][1])
        }
    result = find_personal_data(
        table(spark, "documents", rows), max_examples=200
    ).collect()
    actual = {
        (row.doc_id, span.start, span.end) for row in result for span in row.spans
    }
    mismatches = [
        rows[doc_id][1][start:end] for doc_id, start, end in actual ^ expected
    ]
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected)), Counter(
        mismatches
    )


def test_weak_supervision_recovers_accuracies_and_outperforms_majority_vote(spark):
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.9, 0.6, 0.6, 0.6])
    labels = rng.choice([-1, 1], (8000, 1))
    votes = np.where(rng.random((8000, 5)) < true_accuracies, labels, -labels)
    votes *= rng.random(votes.shape) < 0.8
    features = [
        [2 * i + (vote > 0) for i, vote in enumerate(row_votes) if vote] + [10]
        for row_votes in votes.tolist()
    ]
    examples = zip(
        ["any"] * 8000, votes.tolist(), features, (labels > 0).ravel().tolist()
    )
    examples = table(
        spark,
        "kind string, votes array<int>, features array<int>, truth boolean",
        examples,
    )

    accuracies = estimate_accuracies(examples)
    assert accuracies["any"] == pytest.approx(true_accuracies, abs=0.04)
    predicted = (
        predict_probability(train_classifier(examples, accuracies, 11, 100)) > 0.5
    )
    majority_correct_count = ((votes.sum(axis=1) > 0) == (labels > 0).ravel()).sum()
    assert (
        examples.filter(predicted == examples.truth).count()
        > majority_correct_count * 1.05
    )


def test_empty_input(spark):
    assert find_personal_data(table(spark, "documents", [])).collect() == []
