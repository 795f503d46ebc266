"""Entity resolution for operator names in the network directory."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokemart.functions.columns import ColumnOrName
from spokemart.operators.joins import lookup_join
from spokemart.plans.mart.build import transform_networks
from spokemart.storage.scratch import materialize

# Legal forms may appear as a suffix or prefix of a company name, or be omitted. Forms that are also
# ordinary words are matched only in their abbreviated spellings.
LEGAL_FORMS = """
    ab ag bv corp corporation gmbh inc incorporated limited llc ltd ltda nv oy plc sa sarl sas
    sl srl
""".split()
LEADING_LEGAL_FORMS = "ооо оао зао пао ао тов ooo uab sia oy sarl".split()
_ABBREVIATED_FORMS = (
    r"(?<=[ ,])(?:SpA\b|(?i:s\.p\.a\b|co\.|co(?=[ ,]+ltd\b)))(?=(?i:\W*ltd)?\W*\z)"
)

# ASCII transliterations for Latin letters that have no Unicode decomposition.
_TRANSLITERATIONS = dict(zip("łøđðħıßæœþ", "l o d d h i ss ae oe th".split()))

# Maps each accented Latin letter to the base letter of its NFD decomposition.
_ASCII_FOLDING_MAP = {
    letter: plain
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]) != letter
}


def company_key(name: ColumnOrName) -> Column:
    """Normalize a name to a lowercase key without accents, punctuation, whitespace or legal form.

    Falls back to the original name if the key would be empty.
    """
    accented = "".join(_ASCII_FOLDING_MAP)
    unaccented = "".join(_ASCII_FOLDING_MAP.values())
    folded = F.lower(F.regexp_replace(name, _ABBREVIATED_FORMS, ""))
    # translate() drops full stops because they have no replacement, so "S.A." becomes one word.
    folded = F.translate(folded, accented + ".", unaccented)
    for letter, replacement in _TRANSLITERATIONS.items():
        folded = F.replace(folded, F.lit(letter), F.lit(replacement))
    expanded = F.regexp_replace(folded, "&", " and ")
    words = F.trim(F.regexp_replace(expanded, r"[^\p{L}\p{M}\p{N}]+", " "))
    prefixes = "|".join(LEADING_LEGAL_FORMS)
    suffixes = "|".join(LEGAL_FORMS + LEADING_LEGAL_FORMS)
    without_legal_form = F.regexp_replace(
        words, rf"^({prefixes}) |( ({suffixes}))+\z", ""
    )
    normalized = F.regexp_replace(
        without_legal_form, r"[ \p{InCombiningDiacriticalMarks}]", ""
    )
    return F.coalesce(F.nullif(normalized, F.lit("")), name)


def resolve_names(networks: DataFrame) -> DataFrame:
    """Return one row per `spelling` with its canonical `company` name and company-level counts.

    The canonical name is the most frequent spelling. `networks` and `countries` are distinct counts
    across all of a company's spellings. There is no fuzzy matching, because merging two different
    operators is worse than missing a typo.
    """
    listings = materialize(
        transform_networks(networks)
        .select(
            "network_id",
            "country",
            F.explode(F.array_distinct("company")).alias("spelling"),
        )
        .filter(F.col("spelling") != "")
        .withColumn("key", company_key("spelling"))
    )
    spellings = listings.groupBy("key", "spelling").agg(
        F.count("*").alias("spelling_networks")
    )
    most_frequent = F.min(
        F.struct(-F.col("spelling_networks"), F.length("spelling"), "spelling")
    )
    canonical_names = spellings.groupBy("key").agg(
        most_frequent["spelling"].alias("company"), F.count("*").alias("spellings")
    )
    company_counts = (
        listings.groupBy("key", "country")
        .agg(F.count_distinct("network_id").alias("networks"))
        .groupBy("key")
        .agg(F.sum("networks").alias("networks"), F.count("country").alias("countries"))
    )
    return lookup_join(
        spellings, canonical_names.join(company_counts, "key"), ["key"]
    ).select(
        "spelling", "company", "spelling_networks", "spellings", "networks", "countries"
    )
