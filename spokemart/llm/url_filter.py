"""Classify URLs against a large rule set without evaluating every rule on every URL.

Each rule is indexed by one literal token that all its matches must contain, choosing the least
frequent among the input URLs. Joining on a URL's tokens yields a few candidate rules, and only
their regular expressions are evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokemart.functions.columns import prevent_inlining, zero_if_null
from spokemart.llm.corpus import store, unwrap_rows, wrap_rows
from spokemart.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, pill-selling, spam and advertising sites.
BLOCKED_HOST_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "porn",
    "xxx",
    "adult",
    "escort",
    "pills",
    "viagra",
    "spam",
    "ads",
    "adserver",
)

# URL patterns for non-prose content: logins, carts, sessions, banners and executables.
BLOCKED_URL_PATTERNS = (
    "/wp-login.php^",
    "/cart/*^checkout^",
    "^phpsessid=",
    "/ads/*^banner^",
    ".exe|",
    ".apk|",
)

_TOKEN = "[A-Za-z0-9]+"

# Added to every URL's tokens as the join key for rules without a complete literal token.
_MATCH_ALL_TOKEN = ""

_RULES_SCHEMA = (
    "name string, action string, is_site boolean, on_host boolean, regex string, "
    "tokens array<string>"
)


class Rule(NamedTuple):
    """A compiled rule. `regex` applies to the URL minus its scheme, or to the host if `on_host`."""

    name: str
    action: str
    is_site: bool
    on_host: bool
    regex: str
    tokens: list[str]


def site_rule(action: str, host: str, path: str = "/") -> Rule:
    """Build a rule matching URLs on `host` or its subdomains whose path starts with `path`."""
    if not re.fullmatch(r"[^/?#A-Z]+", host) or not re.fullmatch(r"(/[^?#]*)?", path):
        raise ValueError(f"{host!r} and {path!r} are not a lower-case host and a path.")
    regex = rf"\A(?:[^/?#]*\.)?{re.escape(host)}(?![^/?#]){re.escape(path)}"
    return Rule(
        host + path,
        action,
        True,
        False,
        regex,
        _extract_complete_tokens(f"^{host}^{path}*"),
    )


def pattern_rule(action: str, pattern: str, on_host: bool = False) -> Rule:
    """Build a rule matching URLs (hosts if `on_host`) that contain `pattern`, ignoring ASCII case.

    `*` matches any characters. `^` matches one non-alphanumeric character or either end of the
    string. A leading `|` anchors to the start of the host, and a trailing `|` to the very end.
    """
    body = pattern[1:] if pattern.startswith("|") else f"*{pattern}"
    body = body[:-1] if body.endswith("|") else f"{body}*"
    separator = r"(?:\A|[^a-z0-9]|\z)"
    parts = [
        separator.join(map(re.escape, part.split("^"))) for part in body.split("*")
    ]
    parts[-1] += r"\z"
    # Atomic groups keep each part's first match, so wildcards cannot cause catastrophic backtracking.
    regex = rf"(?is)\A{parts[0]}" + "".join(f"(?>.*?{part})" for part in parts[1:])
    return Rule(pattern, action, False, on_host, regex, _extract_complete_tokens(body))


def default_rules() -> list[Rule]:
    """Return the default rules for blocking sites and pages unsuitable as training text."""
    return [
        *(
            pattern_rule(BLOCK, f"^{word}^", on_host=True)
            for word in BLOCKED_HOST_WORDS
        ),
        *(pattern_rule(BLOCK, pattern) for pattern in BLOCKED_URL_PATTERNS),
        pattern_rule(ALLOW, "^adult^education^", on_host=True),
    ]


def classify_urls(
    pages: DataFrame, rules: Iterable[Rule], default: str = ALLOW
) -> DataFrame:
    """Classify each page's `url`, adding `host`, `path`, `verdict`, `rule` and `pattern` columns.

    Site rules take precedence over pattern rules. The selected rule's name goes in `rule` or
    `pattern`, respectively. Within each type, the longest rule wins, then allow over block. If no
    rule matches, the verdict is `default`.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path
    runs from there to `?` or `#`. Both are empty if the URL is null or has no `://`. URLs are never
    truncated. Duplicate rows each get a verdict. The five result columns overwrite input columns of
    the same name; all others pass through. Empty input produces an empty result.
    """
    rules = list(rules)
    if {default, *(rule.action for rule in rules)} - {ALLOW, BLOCK}:
        raise ValueError(f"An action must be {ALLOW!r} or {BLOCK!r}.")
    url = F.coalesce("url", F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1))
    address = F.concat(host, F.regexp_extract(url, "(?s)://[^/?#]*(.*)", 1))
    rows = wrap_rows(pages, prevent_inlining(address).alias("address"))

    address_tokens = F.regexp_extract_all(
        _ascii_lower(F.col("address")), F.lit(_TOKEN), 0
    )
    token = F.explode(F.array_union(address_tokens, F.array(F.lit(_MATCH_ALL_TOKEN))))
    url_tokens = store(rows.select("address").distinct()).withColumn("token", token)
    rule_index = store(
        index_rules(
            pages.sparkSession.createDataFrame(rules, _RULES_SCHEMA), url_tokens
        )
    )

    host = F.regexp_extract("address", "^[^/?#]*", 0)
    target = F.when(F.col("on_host"), host).otherwise(F.col("address"))
    priority = F.struct(
        "is_site", F.length("name"), F.col("action") == ALLOW, "name", "action"
    )
    matches = url_tokens.join(rule_index, "token").filter(
        F.regexp_like(target, F.col("regex"))
    )
    best_matches = matches.groupBy("address").agg(F.max(priority).alias("winner"))
    return unwrap_rows(
        rows.join(store(best_matches), "address", "left"),
        host=host,
        path=F.regexp_extract("address", "^[^/?#]*([^?#]*)", 1),
        rule=F.when(F.col("winner.is_site"), F.col("winner.name")),
        verdict=F.coalesce("winner.action", F.lit(default)),
        pattern=F.when(~F.col("winner.is_site"), F.col("winner.name")),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its least frequent `token` in `url_tokens`."""
    rule_tokens = rules.withColumn("token", F.explode("tokens"))
    distinct_tokens = store(rule_tokens.select("token").distinct())
    counts = store(
        lookup_join(url_tokens, distinct_tokens, ["token"], "left_semi")
        .groupBy("token")
        .count()
    )
    # Longer tokens win ties because they are less likely to appear in other URLs.
    sort_key = F.struct(zero_if_null("count"), -F.length("token"), "token")
    rarest_token = F.min(sort_key)["token"].alias("token")
    return (
        rule_tokens.join(counts, "token", "left")
        .groupBy(*Rule._fields[:-1])
        .agg(rarest_token)
    )


def _extract_complete_tokens(pattern: str) -> list[str]:
    """Return the tokens not adjacent to a wildcard, or the match-all token if there are none."""
    words = re.findall("[A-Za-z0-9*]+", pattern)
    return sorted({word.lower() for word in words if "*" not in word}) or [
        _MATCH_ALL_TOKEN
    ]


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
