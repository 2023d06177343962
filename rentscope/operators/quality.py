"""Checks on rolled-up entity rows before they join history, and the
projection of entity rows into the sector's history layout.

Entity rows carry ``letter``, ``entity_id``, ``realid`` (null for net-new)
and the rolled-up measures. Every check returns the rows (possibly capped,
nulled or reduced) and a findings table with one fixed schema:
``(letter, entity_id, rule, value, action)`` where action is ``flag``,
``null_value``, ``cap_value`` or ``drop_row``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.contracts import HISTORY_COLUMNS
from rentscope.functions.dates import quarter_of
from rentscope.operators.common import first_per_key
from rentscope.operators.rollup import with_bounds
from rentscope.settings import Period

ENTITY = ["letter", "entity_id"]
# Entity measure -> history metric of its learned bounds.
RANGED = {"size": "size", "year_built": "year", "ask_rent": "avrent", "n_avrent": "n_avrent", "a_avrent": "a_avrent", "expense": "op_exp", "tax": "re_tax", "free_months": "free_re", "commission": "comm1"}
# Coordinates further apart than this (degrees) disagree with history.
COORD_TOLERANCE = 0.003
# Size disagreement that drops an entity: both relative and absolute.
SIZE_DROP_SHARE, SIZE_DROP_ABS = 0.15, 10000.0
# Rents, expenses and tax may move this share per month of age.
MONTHLY_DRIFT = 0.05
# Availability moving more than this share of size within a year is flagged.
AVAIL_SWING = 0.5


def _finding(rule: str, test: Column, value: Column, action: str = "flag") -> Column:
    return F.when(
        F.coalesce(test, F.lit(False)),
        F.struct(F.lit(rule).alias("rule"), value.cast("double").alias("value"), F.lit(action).alias("action")),
    )


def _explode_findings(df: DataFrame, items: list[Column]) -> DataFrame:
    return df.select(*ENTITY, F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("f")).select(
        *ENTITY, "f.rule", "f.value", "f.action"
    )


def check_cross_fields(e: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cap availability and sublet above size; flag inconsistent combinations.

    Flags: their sum above size; contract rent above asking rent; expense at
    or above rent, below tax, or (not retail) under 3% of rent; tax at or above
    rent; retail anchor rent above non-anchor rent.
    """
    size, avail, sublet = F.col("size"), F.col("avail"), F.col("sublet")
    rent, exp, tax = F.col("ask_rent"), F.col("expense"), F.col("tax")
    retail = F.col("letter") == "R"
    items = [
        _finding("avail_above_size", avail > size, avail, "cap_value"),
        _finding("sublet_above_size", sublet > size, sublet, "cap_value"),
        _finding("avail_plus_sublet_above_size", (avail <= size) & (sublet <= size) & (avail + sublet > size), avail + sublet),
        _finding("contract_above_asking", F.col("contract_rent") > rent, F.col("contract_rent")),
        _finding("expense_at_or_above_rent", exp >= rent, exp),
        _finding("expense_below_tax", exp < tax, exp),
        _finding("expense_under_3pct_of_rent", ~retail & (exp < 0.03 * rent), exp),
        _finding("tax_at_or_above_rent", tax >= rent, tax),
        _finding("anchor_rent_above_nonanchor", retail & (F.col("a_avrent") > F.col("n_avrent")), F.col("a_avrent")),
    ]
    findings = _explode_findings(e, items)
    capped = e.withColumns(
        {
            # Unknown availability must stay unknown: least() would turn null into size.
            "avail": F.when(avail > size, size).otherwise(avail),
            "sublet": F.when(sublet > size, size).otherwise(sublet),
        }
    )
    return capped, findings


def check_ranges(e: DataFrame, ranges: DataFrame) -> DataFrame:
    """Flag entity values outside their learned bounds; values are not changed.

    Entities without a metro are skipped, as are non-positive values of
    metrics whose bound kind allows zero.
    """
    items = [F.when(F.col(c).isNotNull(), F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value"))) for c, m in RANGED.items()]
    long = e.filter(F.col("metcode").isNotNull()).select(
        *ENTITY, "metcode", F.when(F.col("letter").isin("I", "R"), F.col("subtype")).alias("_peer"),
        F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("v"),
    ).select(*ENTITY, "metcode", "_peer", "v.metric", "v.value")
    j = with_bounds(long.withColumnRenamed("_peer", "_peer_type"), ranges).filter(F.col("lo").isNotNull() | F.col("hi").isNotNull())
    outside = (F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi"))
    zero_ok = F.col("metric").isin("free_re", "comm1") & (F.col("value") <= 0)
    return j.filter(F.coalesce(outside & ~zero_ok, F.lit(False))).select(
        *ENTITY, F.concat(F.lit("out_of_range_"), F.col("metric")).alias("rule"), "value", F.lit("flag").alias("action")
    )


# History columns that the structure check compares.
STRUCTURE_COLUMNS = ["type2", "year", "month", "renov", "fipscode", "flrs", "bldgs", "x", "y", "state", "size", "ind_size", "tot_size", "metcode", "subid"]


def newest_history(history: DataFrame) -> DataFrame:
    """Newest history row per id with the columns the structure check compares (-1 as null)."""
    cols = STRUCTURE_COLUMNS
    newest = first_per_key(history.withColumn("realid", F.trim("realid")), ["realid"], [("survdate", "desc")], cols)
    clean = {c: F.when(F.col(c) != -1, F.col(c)) for c, t in newest.dtypes if t == "double"}
    return newest.withColumns(clean).select(
        "realid",
        *[F.col(c).alias(f"h_{c}") for c in cols if c not in ("size", "ind_size", "tot_size")],
        F.coalesce("size", "ind_size", "tot_size").alias("h_size"),
    )


def check_structure(e: DataFrame, newest: DataFrame, take_history_geography: bool = True) -> tuple[DataFrame, DataFrame]:
    """Compare linked entities with their newest history row.

    A null on either side passes. Flags: subtype, year and month built,
    renovation, FIPS, floors, buildings, and coordinates further than 0.003
    degrees. Drops: a different state, or a size off by more than both 15%
    and 10,000 sq ft. Linked entities take history's metro and submarket.
    """
    j = e.join(newest, "realid", "left")
    linked = F.col("realid").isNotNull()

    def differs(a: str, b: str) -> Column:
        return linked & (F.col(a) != F.col(b))

    size_off = linked & (F.abs(F.col("size") - F.col("h_size")) > F.greatest(SIZE_DROP_SHARE * F.col("h_size"), F.lit(SIZE_DROP_ABS)))
    items = [
        _finding("type_differs", differs("subtype", "h_type2"), F.lit(None)),
        _finding("year_built_differs", differs("year_built", "h_year"), F.col("year_built")),
        _finding("month_built_differs", differs("month_built", "h_month"), F.col("month_built")),
        _finding("renovation_differs", differs("year_renovated", "h_renov"), F.col("year_renovated")),
        _finding("fips_differs", linked & (F.col("fips").try_cast("double") != F.col("h_fipscode")), F.col("fips").try_cast("double")),
        _finding("floors_differ", differs("floors", "h_flrs"), F.col("floors")),
        _finding("buildings_differ", differs("buildings", "h_bldgs"), F.col("buildings")),
        _finding("coordinates_differ", linked & ((F.abs(F.col("lon") - F.col("h_x")) > COORD_TOLERANCE) | (F.abs(F.col("lat") - F.col("h_y")) > COORD_TOLERANCE)), F.lit(None)),
        _finding("state_differs", linked & (F.upper(F.trim("state")) != F.upper(F.trim("h_state"))), F.lit(None), "drop_row"),
        _finding("size_differs", size_off, F.col("size"), "drop_row"),
    ]
    findings = _explode_findings(j, items)
    dropped = findings.filter(F.col("action") == "drop_row").select(*ENTITY).distinct()
    kept = j.join(dropped, ENTITY, "left_anti")
    if take_history_geography:
        kept = kept.withColumns(
            {
                "metcode": F.when(linked & F.col("h_metcode").isNotNull(), F.trim("h_metcode")).otherwise(F.col("metcode")),
                "subid": F.when(linked & F.col("h_subid").isNotNull(), F.col("h_subid").cast("bigint")).otherwise(F.col("subid")),
            }
        )
    return kept.select(*e.columns), findings


def check_size_totals(e: DataFrame, newest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop retail entities whose parts miss their total (unless the total is
    history's), and unsized entities with availability above history's size
    plus 2,000."""
    j = e.join(newest.select("realid", "h_size"), "realid", "left")
    retail = F.col("letter") == "R"
    parts_miss = retail & (F.col("a_size") + F.col("n_size") != F.col("size")) & ~F.coalesce(F.col("size") == F.col("h_size"), F.lit(False))
    too_much = F.col("size").isNull() & (F.coalesce(F.col("avail"), F.lit(0.0)) + F.coalesce(F.col("sublet"), F.lit(0.0)) > F.col("h_size") + 2000)
    items = [
        _finding("parts_miss_total", parts_miss, F.col("size"), "drop_row"),
        _finding("unsized_with_excess_availability", too_much, F.col("avail"), "drop_row"),
    ]
    findings = _explode_findings(j, items)
    kept = e.join(findings.select(*ENTITY).distinct(), ENTITY, "left_anti")
    return kept, findings


def check_drift(e: DataFrame, latest: DataFrame, period: Period) -> tuple[DataFrame, DataFrame]:
    """Compare entity metrics with their last history observation.

    Age is whole calendar months between that observation and the period (0
    counts as 1). Flags: availability moving more than half the size within
    12 months (office: multi-tenant only), lease term moving more than half,
    and a changed rent basis. Nulls rent, expense or tax that moved more than
    5% per month of age.
    """
    def last(metric: str) -> DataFrame:
        return latest.filter(F.col("metric") == metric).select(
            "realid", F.col("value_num").alias(f"l_{metric}"), F.col("value_text").alias(f"t_{metric}"), F.col("survdate").alias(f"d_{metric}")
        )

    j = e
    for m in ("avail", "avrent", "op_exp", "re_tax", "lse_term", "g_n"):
        j = j.join(last(m), "realid", "left")

    def age(m: str) -> Column:
        months = (period.year - F.year(f"d_{m}")) * 12 + (period.month - F.month(f"d_{m}"))
        return F.greatest(months, F.lit(1))

    def moved(col: str, m: str) -> Column:
        return F.try_divide(F.abs(F.col(col) - F.col(f"l_{m}")), F.abs(F.col(f"l_{m}"))) / age(m) > MONTHLY_DRIFT

    office_multi = (F.col("letter") != "O") | (F.col("subtype") == "O")
    items = [
        _finding("availability_swing", office_multi & (age("avail") < 12) & (F.abs(F.col("avail") - F.col("l_avail")) > AVAIL_SWING * F.col("size")), F.col("avail")),
        _finding("term_swing", F.abs(F.col("term_years") - F.col("l_lse_term")) > AVAIL_SWING * F.col("l_lse_term"), F.col("term_years")),
        _finding("basis_changed", F.col("basis") != F.upper(F.trim(F.col("t_g_n"))), F.lit(None)),
        _finding("rent_drift", (F.col("l_avrent") != 0) & moved("ask_rent", "avrent"), F.col("ask_rent"), "null_value"),
        _finding("expense_drift", (F.col("l_op_exp") != 0) & moved("expense", "op_exp"), F.col("expense"), "null_value"),
        _finding("tax_drift", (F.col("l_re_tax") != 0) & moved("tax", "re_tax"), F.col("tax"), "null_value"),
    ]
    findings = _explode_findings(j, items)
    drift = {"ask_rent": "rent_drift", "expense": "expense_drift", "tax": "tax_drift"}
    nulls = findings.filter(F.col("action") == "null_value").groupBy(*ENTITY).agg(F.collect_set("rule").alias("_rules"))
    out = e.join(nulls, ENTITY, "left").withColumns(
        {c: F.when(F.coalesce(F.array_contains("_rules", r), F.lit(False)), F.lit(None).cast("double")).otherwise(F.col(c)) for c, r in drift.items()}
    )
    out = out.withColumn("basis", F.when(F.col("ask_rent").isNotNull(), F.col("basis")))
    return out.drop("_rules"), findings


def to_history_layout(e: DataFrame, letter: str, period: Period, also: Sequence[str] = ()) -> DataFrame:
    """Entity rows renamed and derived into the sector's history columns, behind the columns ``also``.

    Linked entities keep their history id; net-new ones use the entity id.
    Surveys are dated by their latest listing (the 15th when none is dated).
    Columns the feed cannot supply are null.
    """
    realid = F.coalesce(F.col("realid"), F.col("entity_id"))

    def d(c: str) -> Column:
        return F.col(c).try_cast("double")

    values = {
        "realid": realid,
        "survdate": F.coalesce(F.col("survdate"), F.lit(period.fifteenth)),
        "metcode": F.col("metcode"),
        "subid": d("subid"),
        "propname": F.trim("name"),
        "address": F.trim("address"),
        "city": F.trim("city"),
        "county": F.trim("county"),
        "state": F.upper(F.trim("state")),
        "zip": d("zip"),
        "fipscode": d("fips"),
        "x": d("lon"),
        "y": d("lat"),
        "year": d("year_built"),
        "month": d("month_built"),
        "renov": d("year_renovated"),
        "type1": F.trim("retail_center_type"),
        "type2": F.col("subtype"),
        "op_exp": d("expense"),
        "re_tax": d("tax"),
        "free_re": d("free_months"),
        "comm1": d("commission"),
        "comm2": F.lit(None).cast("double"),
        "ti1": d("allowance"),
        "ti2": F.lit(None).cast("double"),
        "rnt_term": F.lit(None).cast("string"),
        "source": F.lit("feed"),
        "flrs": d("floors"),
        "bldgs": d("buildings"),
        "status": F.lit("C"),
        "surstat": F.lit("C"),
        "size": d("size"),
        "ind_size": d("size"),
        "off_size": d("office_size"),
        "tot_size": d("size"),
        "a_size": d("a_size"),
        "n_size": d("n_size"),
        "avail": d("avail"),
        "sublet": d("sublet"),
        "contig": F.lit(None).cast("double"),
        "avrent": d("ask_rent"),
        "c_rent": d("contract_rent"),
        "lse_term": d("term_years"),
        "g_n": F.col("basis"),
        "phase": d("phase"),
        "surv_yr": F.lit(float(period.year)),
        "surv_qtr": quarter_of(F.lit(period.first_day)).cast("double"),
        "docks": d("docks"),
        "ceil_avg": d("ceiling_avg"),
        "lease_own": F.lit(None).cast("string"),
        "cam": d("cam"),
        "n_avail": d("n_avail"),
        "a_avail": d("a_avail"),
        "n_avrent": d("n_avrent"),
        "a_avrent": d("a_avrent"),
    }
    rows = e.filter(F.col("letter") == letter)
    return rows.select(*also, *[values[c].alias(c) for c in HISTORY_COLUMNS[letter]])
