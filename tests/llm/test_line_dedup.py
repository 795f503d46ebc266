import random
from collections import Counter

import pytest

from spokemart.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    make_edge_case_documents,
    generate_text,
    table,
    add_conflicting_columns,
    split_words,
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (x != y)))
    return row[-1]


def brute_force_line_dedup(rows, max_edits, min_words):
    def is_near_duplicate(a, b):
        return (
            a == b
            or min(len(a), len(b)) >= min_words
            and edit_distance(a, b) <= max_edits
        )

    seen = []
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            words = split_words(line)
            if not words or not any(
                is_near_duplicate(words, seen_words) for seen_words in seen
            ):
                retained_lines.append(line)
            seen.append(words)
        yield doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_matches_brute_force_dedup(spark, max_edits):
    rng = random.Random(max_edits)
    templates = [
        rng.choices("abé", k=length)
        for length in (2, 3, 4, 5, 6, 9, 15, 16, 23, 24, 35)
    ]

    def generate_line():
        words = list(rng.choice(templates))
        for _ in range(rng.randrange(5)):
            index = rng.randint(0, len(words))
            words[index : index + rng.randrange(2)] = rng.choices(
                "abéxyz", k=rng.randrange(2)
            )
        return " ".join(words)

    rows = [
        (n, "\n".join(generate_line() for _ in range(6)))
        for n in rng.sample(range(-99, 99), 40)
    ]
    result_df = dedup_lines(table(spark, "documents", rows), max_edits, min_words=4)
    expected = Counter(brute_force_line_dedup(rows, max_edits, 4))
    assert collect_multiset(result_df, "doc_id", "text", "n_lines_removed") == expected


def test_removes_boilerplate_and_keeps_first_occurrence(spark):
    footer = "This page was last changed {} days ago by its owner"
    rows = [(n, f"own {n}\n\n{footer.format(n)}\nPage {n % 2}") for n in range(300)]
    rows.append((300, "  Page\t1\r\n"))
    result_df = drop_repeated_lines(
        add_conflicting_columns(table(spark, "documents", rows))
    )
    expected = {n: f"own {n}\n" for n in range(300)} | {
        0: rows[0][1],
        1: "own 1\n\nPage 1",
    }
    assert dict(result_df.select("doc_id", "text").collect()) == expected
    assert_conflicting_columns_preserved(result_df)


def test_handles_edge_cases_and_very_long_line(spark):
    long_line_words = generate_text(9007, 60_000).split(" ")
    long_line_words[40_000] = "changed"
    rows = [
        *make_edge_case_documents(),
        (9100, " ".join(long_line_words)),
        (None, generate_text(9004, 40)),
    ]
    expected = Counter(
        [
            *((*row[:2], 0) for row in make_edge_case_documents()),
            (9100, "", 1),
            (None, "", 1),
        ]
    )
    result_df = dedup_lines(table(spark, "documents", rows))
    assert collect_multiset(result_df, "doc_id", "text", "n_lines_removed") == expected


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(table(spark, "documents", [])).collect() == []
