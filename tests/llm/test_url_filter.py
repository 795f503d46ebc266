import random
import re
from collections import Counter

import pytest

from spokemart.llm.queries import SITE_RULES
from spokemart.llm.url_filter import (
    ALLOW,
    BLOCK,
    default_rules,
    index_rules,
    classify_urls,
    pattern_rule,
    site_rule,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    table,
    add_conflicting_columns,
)

LONG_PATH = "/cart/" * 20_000

# Each case is a synthetic URL followed by its expected host, path, rule and verdict.
CASES = [
    ("http://a.b.NET/x?q#f", "a.b.net", "/x", "net/", BLOCK),
    ("http://net/", "net", "/", "net/", BLOCK),
    ("http://example.net", "example.net", "", None, ALLOW),
    ("http://example.net?/en/", "example.net", "", None, ALLOW),
    (
        "http://www.example.net/en/1",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", BLOCK),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
    ("http://planet/a.net/", "planet", "/a.net/", None, ALLOW),
    ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
    (
        "x://example.com/de/\n?u=http://o.org/fr/",
        "example.com",
        "/de/\n",
        "example.com/de/",
        BLOCK,
    ),
    ("http://Ünï.org/fr/", "Ünï.org", "/fr/", "org/fr/", ALLOW),
    ("http://casino.org/fr/", "casino.org", "/fr/", "org/fr/", ALLOW),
    ("http://best-Casino.org/de/", "best-casino.org", "/de/", None, BLOCK),
    ("http://leads.org/casino", "leads.org", "/casino", None, ALLOW),
    ("http://adult-education.org/", "adult-education.org", "/", None, ALLOW),
    ("http://a.org/setup.EXE", "a.org", "/setup.EXE", None, BLOCK),
    (f"http://a.org{LONG_PATH}", "a.org", LONG_PATH, None, ALLOW),
    ("example.net/x", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_site_and_pattern_rules_handle_edge_case_urls(spark):
    pages_df = add_conflicting_columns(
        table(spark, "pages", [(None, case[0]) for case in CASES])
    )
    classified_df = classify_urls(pages_df, [*SITE_RULES, *default_rules()])
    assert collect_multiset(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(CASES)
    assert_conflicting_columns_preserved(classified_df, "pattern")


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = random.Random(0)
    fragments = ["ab", "cd", "EF", "1", "/", "/", "-", ".", "?"]
    patterns = {
        rng.choice(["", "", "|"])
        + "".join(rng.choices([*fragments, *"*^^"], k=4))
        + rng.choice(["", "|"])
        for _ in range(200)
    }
    rules = [
        pattern_rule(rng.choice([ALLOW, BLOCK]), pattern)
        for pattern in sorted(patterns)
    ]
    urls = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(500)]

    def brute_force_classify(url):
        symbol_to_regex = {"*": ".*", "^": "(?:[^a-z0-9]|^|$)", "|": ""}
        matches = [(0, True, None)]
        for rule in rules:
            regex = "".join(
                symbol_to_regex.get(char, re.escape(char)) for char in rule.name
            )
            regex = (
                "^" * rule.name.startswith("|") + regex + "$" * rule.name.endswith("|")
            )
            if re.search(regex, url, re.IGNORECASE):
                matches.append((len(rule.name), rule.action == ALLOW, rule.name))
        _, is_allowed, rule_name = max(matches)
        return f"http://{url}", ALLOW if is_allowed else BLOCK, rule_name

    expected = Counter(map(brute_force_classify, urls))
    assert len({row[2] for row in expected}) > 30
    pages_df = table(spark, "url string", [(f"http://{url}",) for url in urls])
    assert (
        collect_multiset(classify_urls(pages_df, rules), "url", "verdict", "pattern")
        == expected
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules = [
        site_rule(BLOCK, "example.com", "/de/x"),
        *(pattern_rule(BLOCK, pattern) for pattern in ("de/com/x", "de")),
    ]
    tokens_df = table(
        spark, "token string", zip(["example", "com", "de", "example", "com"])
    )
    index_df = index_rules(spark.createDataFrame(rules), tokens_df)
    expected = {"example.com/de/x": "de", "de/com/x": "com", "de": ""}
    assert dict(index_df.select("name", "token").collect()) == expected


def test_empty_input_empty_rules_and_invalid_action(spark):
    pages_df = table(spark, "pages", [(1, "http://a.net/")])
    assert classify_urls(pages_df.limit(0), SITE_RULES).collect() == []
    assert classify_urls(pages_df, [], default=BLOCK).first().verdict == BLOCK
    with pytest.raises(ValueError):
        classify_urls(pages_df, [site_rule("drop", "net")])
