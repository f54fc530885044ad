"""The semantic model over the star schema, its named queries and a request resolver.

The model names every dimension column with its synonyms and supplies the
measures its questions need. Requests are answered from the star pre-aggregated
to (vehicle_key, location_key) pairs (:func:`voltstack.plans.gold.star_counts`).

Rules the resolver enforces:

1. Trends use the vehicle dimension's ``model_year``, never ``ingested_at``.
2. Only Washington registrations, unless all states are requested.
3. Average range uses researched rows only.
4. Make values are upper-case.
5. EV type is matched by substring.
6. ``base_msrp`` is refused (almost always missing).
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltstack.functions import ratio_half_up
from voltstack.operators import period_growth
from voltstack.plans.gold import star_counts

# Dimension column -> synonyms, as declared by the semantic model.
LOCATION_DIMENSIONS = {
    "county": ["region", "area"],
    "city": ["town"],
    "state": [],
    "postal_code": ["zip", "zip_code"],
    "legislative_district": [],
    "census_tract": [],
    "is_wa_registration": ["is_washington"],
    "location_key": [],
}
VEHICLE_DIMENSIONS = {
    "make": ["manufacturer", "brand", "OEM", "automaker"],
    "model": ["vehicle_model", "car_model"],
    "model_year": ["year", "vehicle_year"],
    "ev_type": ["electric_vehicle_type", "powertrain"],
    "cafv_eligibility": ["eligibility", "incentive_eligibility"],
    "electric_range": ["range", "battery_range"],
    "range_is_researched": ["has_range_data"],
    "vehicle_key": [],
}
FACT_DIMENSIONS = {
    "registration_key": [],
    "dol_vehicle_id": [],
    "vin_prefix": [],
    "utility_key": [],
}
REFUSED = {
    "base_msrp": "base_msrp is almost always missing and is not answered",
    "ingested_at": "ingested_at is pipeline metadata; use model_year for trends",
}
DEFAULT_MAKE = "TESLA"


def resolve_dimension(name: str) -> str:
    """Map a dimension name or synonym (any case) to its column; raise for refused or unknown names."""
    key = name.strip().lower()
    if key in REFUSED:
        raise ValueError(REFUSED[key])
    for dims in (VEHICLE_DIMENSIONS, LOCATION_DIMENSIONS, FACT_DIMENSIONS):
        for col, syns in dims.items():
            if key == col or key in [s.lower() for s in syns]:
                return col
    raise ValueError(f"unknown dimension: {name}")


def _measure(name: str) -> Column:
    if name == "registrations":
        return F.coalesce(F.sum("n_registrations"), F.lit(0)).cast("bigint").alias("registrations")
    if name == "rows":
        return F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("rows")
    if name == "avg_range":
        ok = F.col("range_is_researched") & F.col("electric_range").isNotNull()
        num = F.sum(F.when(ok, F.col("electric_range").cast("bigint") * F.col("n_rows")))
        den = F.sum(F.when(ok, F.col("n_rows")))
        return ratio_half_up(num, den, 1).alias("avg_range")
    raise ValueError(f"unknown measure: {name}")


def _filter(col: str, value) -> Column:
    values = value if isinstance(value, list | tuple | set) else [value]
    if col == "make":
        values = [v.strip().upper() if isinstance(v, str) else v for v in values]
    if col == "ev_type":
        cond = F.lit(False)
        for v in values:
            cond = cond | F.col(col).contains(v)
        return cond
    return F.col(col).isin(list(values))


def semantic_query(
    star_all_states: DataFrame,
    dimensions: Sequence[str] = (),
    measures: Sequence[str] = ("registrations",),
    filters: dict | None = None,
    all_states: bool = False,
) -> DataFrame:
    """Aggregate the star by named dimensions with named measures and filters.

    ``star_all_states`` is :func:`star_counts` built with ``wa_only=False``; the
    Washington rule is applied here unless ``all_states`` is set.
    """
    dims = [resolve_dimension(d) for d in dimensions]
    df = star_all_states if all_states else star_all_states.where(F.col("is_wa_registration"))
    for name, value in (filters or {}).items():
        df = df.where(_filter(resolve_dimension(name), value))
    aggs = [_measure(m) for m in measures]
    out = df.groupBy(*dims).agg(*aggs)
    return out.orderBy(*[F.col(d).asc_nulls_last() for d in dims]) if dims else out


@dataclass(frozen=True)
class ModelRequest:
    """A question in the model's terms: up to two grouping dimensions, filters, and whether all states count."""

    dimensions: tuple[str, ...] = ()
    filters: dict = field(default_factory=dict)
    all_states: bool = False


def model_requests(fact: DataFrame, vehicles: DataFrame, locations: DataFrame, requests: Sequence[ModelRequest]) -> DataFrame:
    """Registrations for each request: ``request_no`` from 1, ``group_1``, ``group_2``, ``answered``, ``registrations``.

    The fact is counted by the dimension keys and by those of its own columns that the request
    names, before it meets the dimensions. A request for something that the model refuses gives
    one row that says so; an unknown name raises an error.
    """
    answers = []
    for number, request in enumerate(requests, 1):
        named = [*request.dimensions, *request.filters]
        refused = any(name.strip().lower() in REFUSED for name in named)
        if refused:
            found = fact.sparkSession.range(1).withColumn("registrations", F.lit(None).cast("bigint"))
            groups = []
        else:
            columns = [resolve_dimension(name) for name in named]
            groups = columns[: len(request.dimensions)]
            star = star_counts(fact, vehicles, locations, wa_only=False, keep=[c for c in FACT_DIMENSIONS if c in columns])
            found = semantic_query(star, list(dict.fromkeys(groups)), filters=request.filters, all_states=request.all_states)
        texts = [F.col(c).cast("string") for c in groups] + [F.lit(None).cast("string")] * 2
        answers.append(found.select(
            F.lit(number).alias("request_no"), texts[0].alias("group_1"), texts[1].alias("group_2"),
            F.lit(not refused).alias("answered"), "registrations",
        ))
    return reduce(DataFrame.unionByName, answers)


# -- named queries (Washington star) --------------------------------------

def registrations_by_year(star: DataFrame) -> DataFrame:
    """Registrations (non-NULL registration keys) per vehicle model year."""
    return star.groupBy("model_year").agg(F.sum("n_registrations").cast("bigint").alias("registrations"))


def yoy_growth(star: DataFrame) -> DataFrame:
    """Per model year: registrations, the previous present year's count and percent growth."""
    out = period_growth(registrations_by_year(star), "model_year", "registrations",
                        "prev_year_registrations", "yoy_growth_pct", 1)
    return out.orderBy(F.col("model_year").asc_nulls_last())


def top_counties(star: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` counties with most registrations (ties to the smaller name, NULL last)."""
    g = star.groupBy("county").agg(F.sum("n_registrations").cast("bigint").alias("registrations"))
    return g.orderBy(F.col("registrations").desc(), F.col("county").asc_nulls_last()).limit(k)


def type_breakdown(star: DataFrame) -> DataFrame:
    """Registrations per EV type, largest first."""
    g = star.groupBy("ev_type").agg(F.sum("n_registrations").cast("bigint").alias("registrations"))
    return g.orderBy(F.col("registrations").desc(), F.col("ev_type").asc_nulls_last())


def make_by_county(star: DataFrame, make: str = DEFAULT_MAKE, min_rows: int = 10) -> DataFrame:
    """Per county with at least ``min_rows`` star rows: all rows and those of one make."""
    g = star.groupBy("county").agg(
        F.sum("n_rows").cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(F.col("make") == F.lit(make), F.col("n_rows"))), F.lit(0)).cast("bigint").alias(
            "make_count"
        ),
    )
    g = g.where(F.col("total") >= min_rows)
    return g.orderBy(F.col("make_count").desc(), F.col("county").asc_nulls_last())


def cafv_breakdown(star: DataFrame) -> DataFrame:
    """Star rows per clean-fuel eligibility status (exact text), largest first."""
    g = star.groupBy("cafv_eligibility").agg(F.sum("n_rows").cast("bigint").alias("cnt"))
    return g.orderBy(F.col("cnt").desc(), F.col("cafv_eligibility").asc_nulls_last())


def cafv_share(star: DataFrame) -> DataFrame:
    """:func:`cafv_breakdown` with each status's percent of all rows (1 decimal)."""
    g = star.groupBy("cafv_eligibility").agg(F.sum("n_rows").cast("bigint").alias("cnt"))
    # One row per distinct eligibility text, so the global window is small.
    total = F.sum("cnt").over(Window.partitionBy())
    out = g.withColumn("pct", ratio_half_up(F.lit(100) * F.col("cnt"), total, 1))
    return out.orderBy(F.col("cnt").desc(), F.col("cafv_eligibility").asc_nulls_last())


def avg_range_by_year(star: DataFrame) -> DataFrame:
    """Mean dimension range of researched rows per model year (1 decimal) and their number."""
    r = star.where(F.col("range_is_researched"))
    ok = F.col("electric_range").isNotNull()
    g = r.groupBy("model_year").agg(
        F.sum("n_rows").cast("bigint").alias("vehicles"),
        F.sum(F.when(ok, F.col("electric_range").cast("bigint") * F.col("n_rows"))).alias("__num"),
        F.sum(F.when(ok, F.col("n_rows"))).alias("__den"),
    )
    out = g.select("model_year", "vehicles", ratio_half_up("__num", "__den", 1).alias("avg_range"))
    return out.orderBy(F.col("model_year").asc_nulls_last())


def utility_breakdown(fact: DataFrame, utilities: DataFrame, locations: DataFrame) -> DataFrame:
    """Washington registrations per electric utility text (multi-utility values kept whole).

    The fact is counted per (utility key, location key) before joining the
    utility and location dimensions, so the joins see distinct key pairs.
    """
    pairs = fact.groupBy("utility_key", "location_key").agg(
        F.count("registration_key").alias("n_registrations"), F.count(F.lit(1)).alias("n_rows")
    )
    wa = locations.where(F.col("is_wa_registration")).select("location_key")
    g = pairs.join(wa, "location_key").join(utilities, "utility_key").groupBy("electric_utility").agg(
        F.sum("n_registrations").cast("bigint").alias("registrations"),
        F.sum("n_rows").cast("bigint").alias("rows"),
    )
    return g.orderBy(F.col("registrations").desc(), F.col("electric_utility").asc_nulls_last())


def model_key_violations(fact: DataFrame, vehicles: DataFrame, locations: DataFrame) -> DataFrame:
    """Violations of the model's three unique keys and two fact-to-dimension relationships.

    A unique key's violations are rows minus distinct non-NULL keys (so NULL keys
    count); a relationship's are fact rows with no equal key in the dimension.
    """
    def unique(df: DataFrame, key: str, label: str) -> DataFrame:
        return df.agg((F.count(F.lit(1)) - F.count_distinct(key)).cast("bigint").alias("violations")).select(
            F.lit(label).alias("check_name"), "violations"
        )

    def related(key: str, dim: DataFrame, label: str) -> DataFrame:
        keys = dim.select(key).where(F.col(key).isNotNull()).distinct()
        # Count the fact per key first: the anti join then sees each key once.
        per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
        missing = per_key.join(keys, key, "left_anti")
        return missing.agg(F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("violations")).select(
            F.lit(label).alias("check_name"), "violations"
        )

    parts = [
        unique(vehicles, "vehicle_key", "dim_vehicle.vehicle_key"),
        unique(locations, "location_key", "dim_location.location_key"),
        unique(fact, "registration_key", "fact.registration_key"),
        related("vehicle_key", vehicles, "fact_to_vehicle"),
        related("location_key", locations, "fact_to_location"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- questions in plain words ----------------------------------------------

@dataclass
class Request:
    """A resolved question: which answer to compute and with which parameters."""

    kind: str
    dimensions: list[str] = field(default_factory=list)
    measures: list[str] = field(default_factory=lambda: ["registrations"])
    filters: dict = field(default_factory=dict)
    all_states: bool = False
    limit: int | None = None
    largest_first: bool = False


_WORDS = re.compile(r"[a-z0-9_\-]+")
# Multi-word names written as one word before matching.
_PHRASES = {"model year": "model_year", "vehicle year": "vehicle_year", "ev type": "ev_type",
            "zip code": "zip_code", "vehicle type": "electric_vehicle_type",
            "battery electric": "bev", "plug-in hybrid": "phev"}
_NOT_GROUPED = ("vehicle_key", "location_key", "electric_range")
_NAMED = ("make", "city", "county", "model")
_TYPES = {"bev": "BEV", "phev": "PHEV"}
_BACK = {"those", "them", "these", "they"}
_LARGEST = {"most", "popular", "top", "highest"}
# Words that set no condition: a question may hold them without asking for anything more.
_PLAIN = set(
    "a an and are at breakdown by car cars compare count counts do does each ev evs for from give got had has have "
    "how in is list many me number of on per registered registration registrations show split that the there to "
    "total vehicle vehicles versus vs washington were what which with across".split()
) | _BACK | _LARGEST
# Words that only some kinds of question use up.
_GROWTH = {"growth", "trend", "trends", "year-over-year", "yoy", "electric"}
_SHARE = {"share", "percent", "percentage", "market"}
_ELIGIBLE = {"cafv", "eligible", "eligibility", "status"}
_RANGE = {"average", "mean", "avg", "electric", "range", "researched"}


def _singular(word: str) -> str:
    if word.endswith("ies"):
        return word[:-3] + "y"
    if word.endswith("s") and not word.endswith("ss"):
        return word[:-1]
    return word


def _dimension_of(word: str) -> str | None:
    for candidate in (word, _singular(word)):
        try:
            col = resolve_dimension(candidate)
        except ValueError:
            continue
        return None if col in _NOT_GROUPED else col
    return None


def _words_of(question: str) -> list[str]:
    text = question.lower()
    for phrase, word in _PHRASES.items():
        text = text.replace(phrase, word)
    return _WORDS.findall(text)


def named_values(star: DataFrame, questions: Sequence[str]) -> dict[str, dict[str, list[str]]]:
    """The makes, models, cities and counties that questions name, as the data spells them.

    The phrases of the questions are looked up in the star, so only values that
    occur in a question reach the driver. Returns lower-case name -> spellings per column.
    """
    phrases = set()
    for words in map(_words_of, questions):
        for n in range(1, 5):
            phrases |= {" ".join(words[i : i + n]) for i in range(len(words) - n + 1)}
    phrases |= {_singular(p) for p in phrases}
    pairs = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in _NAMED])
    found = star.select(F.explode(pairs).alias("p")).select("p.*").where(F.lower("value").isin(sorted(phrases)))
    names: dict[str, dict[str, list[str]]] = {}
    for row in found.distinct().orderBy("dimension", "value").collect():
        names.setdefault(row.dimension, {}).setdefault(row.value.lower(), []).append(row.value)
    return names


def _filter_at(words: list[str], at: int, names: dict) -> tuple[str, list, int] | None:
    """The filter that starts at a word: column, values and number of words; None if there is none."""
    word = words[at]
    if re.fullmatch(r"(19|20)\d\d", word) and words[at - 1 : at] != ["top"]:
        return "model_year", [int(word)], 1
    if _singular(word) in _TYPES:
        return "ev_type", [_TYPES[_singular(word)]], 1
    if word in _PLAIN or _dimension_of(word):
        return None
    for n in range(min(4, len(words) - at), 0, -1):
        phrase = " ".join(words[at : at + n])
        if words[at + n : at + n + 1] in (["county"], ["counties"]):
            spelled = names.get("county", {}).get(phrase, [])
            usual = phrase.title()
            if spelled or (n == 1 and word.isalpha() and _singular(phrase).upper() != DEFAULT_MAKE and phrase not in names.get("make", {})):
                return "county", [usual] if usual in spelled or not spelled else spelled, n + 1
        for column in _NAMED:
            for name in (phrase, _singular(phrase)):
                if name in names.get(column, {}):
                    return column, names[column][name], n
    return ("make", [DEFAULT_MAKE], 1) if _singular(word).upper() == DEFAULT_MAKE else None


def _take_filters(words: list[str], names: dict) -> tuple[dict[str, list], list[str]]:
    """Split a question's words into the filters that they name and the words left over."""
    filters: dict[str, list] = {}
    rest: list[str] = []
    at = 0
    while at < len(words):
        found = _filter_at(words, at, names)
        if found is None:
            rest.append(words[at])
            at += 1
            continue
        column, values, used = found
        if rest and _dimension_of(rest[-1]) == column:
            rest.pop()  # "make Tesla", "model year 2022"
        filters[column] = sorted({*filters.get(column, []), *values})
        at += used
    return filters, rest


def resolve_question(question: str, names: dict | None = None, previous: Request | None = None) -> Request:
    """Map a question in plain words to a request over the semantic model.

    Makes, models, places, model years and EV types that the question names become
    filters (``names`` comes from :func:`named_values`; a name that is both a city and a
    county means the city unless "county" follows). Dimension names and their synonyms
    choose the grouping. Growth, eligibility share, a make's share by county and the mean
    researched range have answers of their own. "those" or "them" keeps the filters of
    ``previous``; "all states" lifts the Washington rule.

    A question with a word that none of this uses raises ``ValueError``: it asks for more
    than the model can answer, and is not answered in part.
    """
    if "msrp" in question.lower() or "price" in question.lower():
        raise ValueError(REFUSED["base_msrp"])
    text, lifted = re.subn(r"\b(all|every) states?\b", " ", question.lower())
    asked = _words_of(text)
    found, rest = _take_filters(asked, names or {})
    dims = list(dict.fromkeys(d for d in map(_dimension_of, rest) if d))
    if len(found.get("ev_type", [])) > 1:  # naming both types asks for a comparison
        del found["ev_type"]
        dims.append("ev_type")
    filters = {c: v[0] if len(v) == 1 else v for c, v in found.items()}
    all_states = bool(lifted)
    if _BACK & set(asked):
        if previous is None:
            raise ValueError("the question refers to an earlier one, but there is none")
        filters, all_states = {**previous.filters, **filters}, all_states or previous.all_states

    words, limit = set(rest), None
    top = re.search(r"\btop (\d+)\b", " ".join(rest))
    if top:
        limit = int(top.group(1))
        words.discard(top.group(1))
    request = Request("semantic", dims, ["registrations"], filters, all_states, limit, bool(words & _LARGEST))
    used: set[str] = set()
    if words & (_GROWTH - {"electric"}) and set(dims) <= {"model_year"}:
        request.kind, used = "yoy_growth", _GROWTH
    elif words & _SHARE and words & _ELIGIBLE and set(dims) <= {"cafv_eligibility"}:
        request.kind, used = "cafv_share", _SHARE | _ELIGIBLE
    elif "share" in words and dims == ["county"] and isinstance(filters.get("make"), str):
        request.kind, used = "make_by_county", _SHARE
    elif "range" in words and words & {"average", "mean", "avg"}:
        request.measures, used = ["avg_range"], _RANGE
    elif "cafv_eligibility" in dims:
        used = _ELIGIBLE
    unknown = [w for w in rest if w in words and w not in _PLAIN | used and not _dimension_of(w)]
    if unknown:
        raise ValueError(f"cannot answer a question about: {', '.join(unknown)}")
    counted = re.search(r"\bhow many (\S+)", " ".join(rest))
    if counted and _dimension_of(counted.group(1)):
        raise ValueError(f"only registrations are counted, not {counted.group(1)}")
    return request


def answer(star_all_states: DataFrame, request: Request) -> DataFrame:
    """Run a resolved request; its filters apply to every kind of answer."""
    named = {"yoy_growth": yoy_growth, "cafv_share": cafv_share}
    if request.kind != "semantic":
        star = star_all_states if request.all_states else star_all_states.where(F.col("is_wa_registration"))
        share = request.kind == "make_by_county"
        for column, value in request.filters.items():
            if not (share and column == "make"):  # the share needs the other makes as well
                star = star.where(_filter(column, value))
        return make_by_county(star, make=request.filters["make"]) if share else named[request.kind](star)
    out = semantic_query(star_all_states, request.dimensions, request.measures, request.filters, request.all_states)
    if request.dimensions and (request.limit or request.largest_first):
        lead = request.measures[0]
        out = out.orderBy(F.col(lead).desc_nulls_last(), *[F.col(d).asc_nulls_last() for d in request.dimensions])
    return out.limit(request.limit) if request.limit else out


def dialogue(star_all_states: DataFrame, questions: Sequence[str]) -> DataFrame:
    """Answer questions about registration counts in order, follow-ups in the light of earlier ones.

    Returns ``question_no`` (from 1), ``group_value`` (NULL if the question asks for no
    groups), ``answered`` and ``registrations``. A question that asks for more than counts
    by one dimension, or for something the model lacks, gives one row that is not answered.
    The star is read once per question, so pass a stored one.
    """
    names = named_values(star_all_states, questions)
    previous, parts = None, []
    for number, question in enumerate(questions, 1):
        group, answered, count = F.lit(None), True, F.col("registrations")
        try:
            request = resolve_question(question, names, previous)
            if request.kind != "semantic" or request.measures != ["registrations"] or len(request.dimensions) > 1:
                raise ValueError("only counts by one dimension are given")
            rows, previous = answer(star_all_states, request), request
            if request.dimensions:
                group = F.col(request.dimensions[0])
        except ValueError:
            rows, answered, count = star_all_states.sparkSession.range(1), False, F.lit(None)
        parts.append(rows.select(
            F.lit(number).alias("question_no"), group.cast("string").alias("group_value"),
            F.lit(answered).alias("answered"), count.cast("bigint").alias("registrations"),
        ))
    return reduce(DataFrame.unionByName, parts)
