"""Test entity resolution for operator names. All company names are synthetic."""

import json

from spokemart.plans.companies import queries
from spokemart.plans.companies.names import resolve_names
from tests.odd_rows import place
from tests.support import create_df, rows_of


def directory(spark, *listings):
    rows = [
        {"id": str(i), "location": place(country), "company": json.dumps(names)}
        for i, (country, names) in enumerate(listings)
    ]
    return create_df(spark, "networks", rows)


def test_variants_resolve_to_most_frequent_spelling_without_double_counting(spark):
    canonical = "Vélo & Sons"
    variants = [
        "VELO AND SONS",
        "Vélo-& Sons, Inc.",
        "Vélo & Sons S.A.",
        "velo&sons Co Ltd.",
    ]
    networks_df = directory(
        spark,
        ("XA", [canonical, f" {canonical} ", variants[0]]),
        ("XA", [canonical]),
        ("XB", variants[1:]),
        (None, [canonical]),
    )
    resolved_df = resolve_names(networks_df)
    companies = rows_of(resolved_df, "company", "spellings", "networks", "countries")
    assert companies == [(canonical, 5, 4, 2)] * 5
    network_counts = dict(rows_of(resolved_df, "spelling", "spelling_networks"))
    assert network_counts == {canonical: 3} | dict.fromkeys(variants, 1)


def test_distinct_and_degenerate_names_are_not_merged(spark):
    names = ["Ride 1", "Ride 2", "Rida 1", "Ride Group", "Ltd", "Inc.", "???", "!!!"]
    names += ["クミマ", "グミマ"]
    networks_df = directory(
        spark, ("XA", [*names, "", " ", None]), ("XA", "Bare string")
    )
    resolved_rows = rows_of(resolve_names(networks_df), "spelling", "company")
    assert sorted(resolved_rows) == sorted(zip(names, names))


def test_normalizes_characters_and_legal_forms_but_preserves_ordinary_words(spark):
    companies = [
        ["Łódź Rower", "Lodz Rower"],
        ["ООО «Вело»", "ООО Вело", "Вело"],
        ["Straßenrad Øst", "Strassenrad Ost GmbH"],
        ["Bath", "Bath S.p.A.", "Bath SpA", "Bath Co.", "Bath Co., Ltd."],
        ["Bath Spa", "BATH SPA"],
        ["Bath Company"],
    ]
    resolved_df = resolve_names(
        directory(spark, *(("XA", names) for names in companies))
    )
    company_by_spelling = dict(rows_of(resolved_df, "spelling", "company"))
    assert [
        len({company_by_spelling[name] for name in names}) for names in companies
    ] == [1] * len(companies)
    assert len(set(company_by_spelling.values())) == len(companies)


def test_resolves_spelling_variants_in_sample_data(spark, sample_dir):
    def normalize(name):
        return name.lower().replace("-", " ").removesuffix(" inc.")

    pairs = rows_of(
        queries.resolve_company_names(spark, sample_dir), "spelling", "company"
    )
    assert all(normalize(spelling) == normalize(company) for spelling, company in pairs)
    assert (
        len({company for _, company in pairs})
        == len({normalize(s) for s, _ in pairs})
        < len(pairs)
    )
