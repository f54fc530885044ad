"""The semantic model: request resolution, rules, and agreement with the named queries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import bronze, envelope, record, ts
from voltstack.plans import gold, jobs, semantic, silver


@pytest.fixture(scope="module")
def stars(spark, sf0001):
    current = jobs.silver_registrations(spark, sf0001)
    parts = (gold.fact_registration(current), gold.dim_vehicle(current), gold.dim_location(current))
    return gold.star_counts(*parts, wa_only=False), gold.star_counts(*parts)


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_synonyms_resolve_to_columns():
    assert semantic.resolve_dimension("Brand") == "make"
    assert semantic.resolve_dimension("zip") == "postal_code"
    assert semantic.resolve_dimension("powertrain") == "ev_type"
    assert semantic.resolve_dimension("year") == "model_year"
    with pytest.raises(ValueError):
        semantic.resolve_dimension("base_msrp")
    with pytest.raises(ValueError):
        semantic.resolve_dimension("ingested_at")


def test_semantic_query_reproduces_named_queries(stars):
    everything, wa = stars
    by_year = semantic.semantic_query(everything, ["vehicle_year"], ["registrations"])
    assert _rows(by_year, ["model_year", "registrations"]) == _rows(
        semantic.registrations_by_year(wa), ["model_year", "registrations"])
    by_type = semantic.semantic_query(everything, ["electric_vehicle_type"], ["registrations"])
    assert _rows(by_type, ["ev_type", "registrations"]) == _rows(
        semantic.type_breakdown(wa), ["ev_type", "registrations"])
    by_cafv = semantic.semantic_query(everything, ["eligibility"], ["rows"])
    assert _rows(by_cafv, ["cafv_eligibility", "rows"]) == _rows(
        semantic.cafv_breakdown(wa), ["cafv_eligibility", "cnt"])
    top = semantic.answer(everything, semantic.resolve_question("top 20 counties by registrations"))
    assert [tuple(r) for r in top.collect()] == [tuple(r) for r in semantic.top_counties(wa).collect()]


def test_rules_are_enforced(stars):
    everything, wa = stars
    all_states = semantic.semantic_query(everything, [], ["rows"], all_states=True).first()[0]
    washington = semantic.semantic_query(everything, [], ["rows"]).first()[0]
    assert all_states >= washington == wa.agg(F.sum("n_rows")).first()[0]
    lower = semantic.semantic_query(everything, ["make"], ["rows"], {"make": " tesla "}).collect()
    assert [r.make for r in lower] == ["TESLA"]
    bev = semantic.semantic_query(everything, ["ev_type"], ["rows"], {"ev_type": "BEV"}).collect()
    assert bev and all("BEV" in r.ev_type for r in bev)
    # The measure averages researched rows only; a year without any keeps its row with a NULL average.
    avg = semantic.semantic_query(everything, ["model_year"], ["avg_range"])
    expected = semantic.avg_range_by_year(wa)
    assert _rows(avg.where("avg_range IS NOT NULL"), ["model_year", "avg_range"]) == _rows(
        expected.where("avg_range IS NOT NULL"), ["model_year", "avg_range"])
    with pytest.raises(ValueError):
        semantic.resolve_question("What is the average MSRP by make?")


def test_questions_pick_the_right_answer():
    assert semantic.resolve_question("What is the year-over-year growth trend?").kind == "yoy_growth"
    assert semantic.resolve_question("What share of registrations is in each eligibility status?").kind == "cafv_share"
    r = semantic.resolve_question("Average range by model year for make tesla")
    assert (r.measures, r.dimensions, r.filters) == (["avg_range"], ["model_year"], {"make": "TESLA"})
    r = semantic.resolve_question("Top 5 counties in all states")
    assert (r.limit, r.dimensions, r.all_states) == (5, ["county"], True)


# The six questions offered to users of the question box, each with the named query it must equal.
SUGGESTED = [
    ("What is the year-over-year growth trend in EV registrations?", semantic.yoy_growth),
    ("What is the BEV vs PHEV breakdown?", semantic.type_breakdown),
    ("What is Tesla market share by county?", semantic.make_by_county),
    ("What percentage of vehicles are CAFV eligible?", semantic.cafv_share),
    ("What is the average electric range by model year for researched vehicles?", None),
]


@pytest.mark.parametrize("question,named", SUGGESTED)
def test_suggested_questions_equal_named_queries(stars, question, named):
    everything, wa = stars
    got = semantic.answer(everything, semantic.resolve_question(question))
    if named is None:
        expected = semantic.avg_range_by_year(wa).select("model_year", "avg_range").where("avg_range IS NOT NULL")
        got = got.where("avg_range IS NOT NULL")
    else:
        expected = named(wa)
    cols = expected.columns
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_top_counties_question(stars):
    everything, wa = stars
    got = semantic.answer(everything, semantic.resolve_question("Which counties have the most EV registrations?"))
    top = semantic.top_counties(wa, k=1000).collect()
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, top), key=repr)


@pytest.fixture(scope="module")
def small_star(spark):
    """A handful of registrations, made up for the tests."""
    rows = [
        record("1", county="King", year="2022"),
        record("2", county="King", year="2021", city="Kent"),
        record("3", county="King", year="2022", make="FORD", model="E", ev_type="Plug-in Hybrid Electric Vehicle (PHEV)"),
        record("4", county="Grays Harbor", city="Hoquiam", year="2022"),
        record("5", county="King", city=None, year="2022"),
    ]
    current = silver.silver_registrations(bronze(spark, [(envelope(*rows), "f", 1, ts("2024-01-01 00:00:00"), "b")]))
    return gold.star_counts(gold.fact_registration(current), gold.dim_vehicle(current), gold.dim_location(current), wa_only=False)


def ask(star, question):
    return [tuple(r) for r in semantic.answer(star, semantic.resolve_question(question, semantic.named_values(star, [question]))).collect()]


def test_questions_filter_by_all_that_they_name(small_star):
    assert ask(small_star, "How many Teslas are registered in King county?") == [(3,)]
    assert ask(small_star, "How many Teslas are registered in Grays Harbor county?") == [(1,)]
    assert ask(small_star, "How many BEVs were registered in 2022 by county?") == [("Grays Harbor", 1), ("King", 2)]
    assert ask(small_star, "Which make is most popular in Seattle?") == [("FORD", 1), ("TESLA", 1)]
    assert [r[:2] for r in ask(small_star, "growth trend for Tesla")] == [(2021, 1), (2022, 3)]


@pytest.mark.parametrize("question", [
    "How many red cars are registered?", "How many Teslas since 2020?", "What is the range of a Tesla?",
    "What is Tesla market share?", "growth by county", "How many counties have a Tesla?", "How many of those are new?",
])
def test_questions_beyond_the_model_are_refused(small_star, question):
    with pytest.raises(ValueError):
        ask(small_star, question)


def test_dialogue_keeps_context(small_star):
    asked = ["how many teslas are registered in KING county?", "How many of those are from 2022?", "Split them by city",
             "How many red cars are registered?", "How many PHEVs are registered?", "How many Teslas are in Nowhere county?"]
    got = sorted(map(tuple, semantic.dialogue(small_star, asked).collect()), key=repr)
    assert got == sorted([(1, None, True, 3), (2, None, True, 2), (3, "Seattle", True, 1), (3, None, True, 1),
                          (4, None, False, None), (5, None, True, 1), (6, None, True, 0)], key=repr)
