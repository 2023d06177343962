"""Operators over the commercial survey history: loading, repair, learned
domains and ranges, and data-quality checks.

History is large (one row per property survey since 1996), so every operator
is one or two aggregations keyed by id, peer group or period; nothing is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.contracts import (
    HISTORY_COLUMNS,
    HISTORY_CONTRACT,
    HISTORY_MISSING_TEXT,
    PROFILE_REQUIRED,
    REQUIRED_HISTORY_COLUMNS,
    SIZE_COLUMN,
    StopCondition,
)
from rentscope.functions.dates import quarter_of, reporting_period
from rentscope.functions.text import blank_to_null
from rentscope.operators.common import unpivot_values
from rentscope.operators.quantiles import exact_quantiles
from rentscope.settings import RANGE_ANCHOR, Period


def numeric_columns(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t in ("double", "float", "int", "bigint", "smallint")]


def text_columns(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t == "string"]


def sentinel_to_null(df: DataFrame, zero_for: Sequence[str] = ()) -> DataFrame:
    """Numeric -1 means missing: null, or 0 for the listed columns."""
    out = {}
    for c in numeric_columns(df):
        fill = F.lit(0.0) if c in zero_for else F.lit(None)
        out[c] = F.when(F.col(c) == -1, fill.cast(dict(df.dtypes)[c])).otherwise(F.col(c))
    return df.withColumns(out)


def sector_rows(history: DataFrame, letter: str) -> DataFrame:
    return history.filter(F.upper(F.trim(F.col("sector"))) == letter)


def check_history_contract(history: DataFrame, required: Sequence[str] = REQUIRED_HISTORY_COLUMNS) -> list[str]:
    """Names of required columns missing from a history delivery."""
    have = set(history.columns)
    return [c for c in required if c not in have]


def load_history(history: DataFrame, letter: str) -> tuple[DataFrame, DataFrame]:
    """One sector's history with missing values made null, plus a quarantine.

    Numeric -1 is null (retail anchor and non-anchor sizes: 0). Text is trimmed
    and '', '--', 'None' are null; a zero size is null. Rows missing realid or
    survdate go to the quarantine. Stops when a required column is missing.
    """
    missing = check_history_contract(history, ("realid", "survdate"))
    if missing:
        raise StopCondition(f"history lacks required columns: {missing}")
    rows = sector_rows(history, letter)
    zero = ("a_size", "n_size") if letter == "R" else ()
    rows = sentinel_to_null(rows, zero)
    rows = rows.withColumns({c: blank_to_null(c, HISTORY_MISSING_TEXT) for c in text_columns(rows)})
    if "size" in rows.columns:
        rows = rows.withColumn("size", F.when(F.col("size") == 0, F.lit(None).cast("double")).otherwise(F.col("size")))
    bad = F.col("realid").isNull() | F.col("survdate").isNull()
    return rows.filter(~bad), rows.filter(bad).withColumn("reason", F.lit("missing_realid_or_survdate"))


def backfill_latest(history: DataFrame, key: str, date_col: str, value_col: str) -> DataFrame:
    """Every row of an id takes the id's newest non-null value (ties: greatest value)."""
    newest = (
        history.filter(F.col(value_col).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(F.col(date_col), F.col(value_col)))[value_col].alias("_newest"))
    )
    return history.join(newest, key, "left").withColumn(value_col, F.col("_newest")).drop("_newest")


def repair_retail_sizes(retail: DataFrame) -> DataFrame:
    """Per retail id: anchor and non-anchor sizes as sums of their distinct
    values; total as a recorded total equal to their sum, else the largest."""
    sums = retail.groupBy("realid").agg(
        F.sum_distinct("a_size").alias("a_size"),
        F.sum_distinct("n_size").alias("n_size"),
        F.max("tot_size").alias("_largest"),
    )
    totals = retail.select("realid", "tot_size").filter(F.col("tot_size").isNotNull()).distinct()
    matched = (
        totals.join(sums.select("realid", (F.col("a_size") + F.col("n_size")).alias("_sum")), "realid")
        .filter(F.col("tot_size") == F.col("_sum"))
        .groupBy("realid")
        .agg(F.max("tot_size").alias("_matched"))
    )
    return sums.join(matched, "realid", "left").select(
        "realid", "a_size", "n_size", F.coalesce("_matched", "_largest").alias("tot_size")
    )


def latest_observation(history: DataFrame, metrics: Sequence[str], text_metrics: Sequence[str] = ()) -> DataFrame:
    """Newest non-null value and its date per (realid, metric).

    Ties on date take the greatest value. There is no upper date bound.
    """
    items = []
    for m in metrics:
        is_text = m in text_metrics
        num = F.lit(None).cast("double") if is_text else F.col(m).cast("double")
        txt = F.col(m).cast("string") if is_text else F.lit(None).cast("string")
        items.append(
            F.when(
                F.col(m).isNotNull(),
                F.struct(F.lit(m).alias("metric"), num.alias("value_num"), txt.alias("value_text")),
            )
        )
    long = history.select(
        "realid", "survdate", F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("o")
    ).select("realid", "survdate", "o.metric", "o.value_num", "o.value_text")
    newest = long.groupBy("realid", "metric").agg(
        F.max(F.struct("survdate", "value_num", "value_text")).alias("n")
    )
    return newest.select("realid", "metric", "n.survdate", "n.value_num", "n.value_text")


def learn_domains(history: DataFrame, columns: Sequence[str] = ("type2", "status", "surstat", "metcode")) -> DataFrame:
    """Allowed values per categorical column and allowed (metro, state) pairs.

    Text is trimmed and lower-cased; '', '--' and 'none' are missing.
    """
    def clean(c: str) -> Column:
        t = F.lower(F.trim(F.col(c)))
        return F.when(t.isin("", "--", "none"), F.lit(None).cast("string")).otherwise(t)

    pairs = [F.struct(F.lit(c).alias("column"), clean(c).alias("value")) for c in columns]
    pairs.append(
        F.struct(
            F.lit("state_by_metro").alias("column"),
            F.when(clean("metcode").isNotNull() & clean("state").isNotNull(), F.concat_ws("|", clean("metcode"), clean("state"))).alias("value"),
        )
    )
    return (
        history.select(F.explode(F.array(*pairs)).alias("d"))
        .select("d.column", "d.value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )


# Declared signs of history columns: positive measures, and longitude (x) negative.
POSITIVE_COLUMNS = ("size", "avail", "sublet", "avrent", "op_exp", "re_tax", "free_re", "comm1", "docks", "year")
NEGATIVE_COLUMNS = ("x",)
# Positive columns for which zero is a valid value.
ZERO_OK_COLUMNS = ("free_re", "comm1", "docks")


def check_signs(history: DataFrame) -> DataFrame:
    """One finding per (realid, survdate, column) whose value has the wrong sign.

    Zero is wrong for positive columns other than free rent, commission and
    docks. Repeated rows give one finding.
    """
    tests = []
    for c in POSITIVE_COLUMNS + NEGATIVE_COLUMNS:
        v = F.col(c).cast("double")
        if c in NEGATIVE_COLUMNS:
            wrong = v > 0
        elif c in ZERO_OK_COLUMNS:
            wrong = v < 0
        else:
            wrong = v <= 0
        tests.append(F.when(F.coalesce(wrong, F.lit(False)), F.struct(F.lit(c).alias("column"), v.alias("value"))))
    found = history.select("realid", "survdate", F.explode(F.filter(F.array(*tests), lambda x: x.isNotNull())).alias("f"))
    return found.groupBy("realid", "survdate", F.col("f.column").alias("column")).agg(F.min("f.value").alias("value"))


def check_period_and_geo(history: DataFrame, geo: DataFrame) -> DataFrame:
    """Rows whose survey year or quarter disagrees with the period rule, whose
    metro is unknown, or whose state is not seen in its metro.

    Text is compared trimmed and upper-cased. One row per (realid, survdate, rule).
    """
    h = history.select(
        "realid",
        "survdate",
        F.upper(F.trim("metcode")).alias("metcode"),
        F.upper(F.trim("state")).alias("state"),
        "surv_yr",
        "surv_qtr",
    )
    g = geo.select(F.upper(F.trim("metro")).alias("metcode"), F.upper(F.trim("state")).alias("state"))
    metros = g.select("metcode").distinct().withColumn("_known_metro", F.lit(True))
    pairs = g.distinct().withColumn("_known_pair", F.lit(True))
    p = reporting_period("survdate")
    mismatch = (F.col("surv_yr").isNotNull() & (F.col("surv_yr") != F.year(p))) | (
        F.col("surv_qtr").isNotNull() & (F.col("surv_qtr") != quarter_of(p))
    )
    joined = h.join(metros, "metcode", "left").join(pairs, ["metcode", "state"], "left")
    rules = F.array(
        F.when(F.coalesce(mismatch, F.lit(False)), F.lit("period_mismatch")),
        F.when(F.col("metcode").isNotNull() & F.col("_known_metro").isNull(), F.lit("unknown_metro")),
        F.when(F.col("state").isNotNull() & F.col("_known_pair").isNull(), F.lit("state_not_in_metro")),
    )
    return (
        joined.select("realid", "survdate", F.explode(F.filter(rules, lambda x: x.isNotNull())).alias("rule"))
        .distinct()
    )


# Structural history columns that must be constant per id.
STRUCTURAL_COLUMNS = ("propname", "address", "city", "county", "state", "zip", "x", "y", "year", "size")


def check_constant(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(key, column, n_values) where a column takes more than one value per key.

    Null counts as a value; text is compared exactly (case matters).
    """
    long = unpivot_values(df, [key], columns, cast="string")
    distinct_vals = long.distinct()
    return (
        distinct_vals.groupBy(key, "column")
        .agg(F.count(F.lit(1)).alias("n_values"))
        .filter(F.col("n_values") > 1)
    )


def check_types(history: DataFrame, exempt: Sequence[str] = ("realid", "propname")) -> DataFrame:
    """Text columns whose every non-empty value is all digits ('all_digits').

    One aggregate over the table; ``n`` is the column's count of non-null values.
    """
    cols = [c for c in text_columns(history) if c not in exempt]
    aggs = []
    for c in cols:
        t = F.trim(F.col(c))
        filled = t.isNotNull() & (t != "")
        aggs += [
            F.count_if(filled).alias(f"{c}__filled"),
            F.count_if(filled & ~t.rlike("^[0-9]+$")).alias(f"{c}__other"),
            F.count(F.col(c)).alias(f"{c}__n"),
        ]
    stats = history.agg(*aggs)
    rows = [
        F.when(
            (F.col(f"{c}__filled") > 0) & (F.col(f"{c}__other") == 0),
            F.struct(F.lit("all_digits").alias("check"), F.lit(c).alias("column"), F.col(f"{c}__n").alias("n")),
        )
        for c in cols
    ]
    if not rows:
        return stats.select(F.lit("").alias("check"), F.lit("").alias("column"), F.lit(0).cast("bigint").alias("n")).limit(0)
    return stats.select(F.explode(F.filter(F.array(*rows), lambda x: x.isNotNull())).alias("r")).select("r.check", "r.column", "r.n")


def profile_columns(rows: DataFrame, letter: str) -> DataFrame:
    """Nulls in required columns and contract columns that are null on every row.

    ``rows`` is one sector's history with -1 and blank text already null.
    """
    required = list(PROFILE_REQUIRED) + [SIZE_COLUMN[letter]]
    contract = [c for c in HISTORY_COLUMNS[letter] if c in rows.columns]
    aggs = [F.count_if(F.col(c).isNull()).alias(f"req__{c}") for c in required if c in rows.columns]
    aggs += [F.count(F.col(c)).alias(f"has__{c}") for c in contract]
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    stats = rows.agg(*aggs)
    out = [
        F.when(F.col(f"req__{c}") > 0, F.struct(F.lit("null_required").alias("check"), F.lit(c).alias("column"), F.col(f"req__{c}").alias("n")))
        for c in required
        if c in rows.columns
    ]
    out += [
        F.when(
            (F.col(f"has__{c}") == 0) & (F.col("_rows") > 0),
            F.struct(F.lit("all_null").alias("check"), F.lit(c).alias("column"), F.col("_rows").alias("n")),
        )
        for c in contract
    ]
    out += [
        F.struct(F.lit("null_required").alias("check"), F.lit(c).alias("column"), F.col("_rows").alias("n"))
        for c in required
        if c not in rows.columns
    ]
    return stats.select(F.explode(F.filter(F.array(*out), lambda x: x.isNotNull())).alias("r")).select("r.check", "r.column", "r.n")


# Learned-range metrics: name -> (kind, structural). Structural metrics look back 120 months, others 24.
RANGE_METRICS = {
    c: (HISTORY_CONTRACT[c].range, HISTORY_CONTRACT[c].winner != "survey")
    for c in ("size", "year", "renov", "avrent", "op_exp", "re_tax", "free_re", "comm1")
}
# Bounds for asking rent when even the fallback group is thin.
RENT_DEFAULT_BOUNDS = (0.02, 200.0)
# Values per look-back month a peer group needs to use its own bounds.
LOCAL_MULTIPLIER = 15
# Values per look-back month below which the fallback group is too thin.
FALLBACK_MULTIPLIER = 5
# Earliest year a lower bound on year built may start from.
YEAR_FLOOR = 1950


def learn_ranges(
    rows: DataFrame,
    letter: str,
    anchor: Period = RANGE_ANCHOR,
    metrics: dict = RANGE_METRICS,
    approx: bool = False,
    with_fallback: bool = False,
) -> DataFrame:
    """Per peer group and metric: low and high bounds with a coarser fallback.

    With ``with_fallback`` the fallback groups' own bounds are added as rows
    with a null metro (and, for office, a null subtype), for peer groups that
    have no history values at all.

    Values are non-null history values dated at most W months before the
    anchor month (W = 120 for structural metrics, 24 otherwise). The peer group
    is the metro for office (fallback: the whole sector) and metro x subtype
    for industrial and retail (fallback: subtype). A group with fewer than
    15W values uses its fallback's bounds; a fallback with fewer than 5W
    values gives fixed rent bounds and no bounds otherwise.

    Kinds: 1p99p -> [p01, p99]; max -> [-1, p99]; min -> [least(p01, 1950), anchor year].
    Percentiles interpolate linearly; ``approx`` uses ``percentile_approx``
    (rank error 1/10000) for very large histories.
    """
    by_type = letter in ("I", "R")
    months_back = (anchor.year - F.year("survdate")) * 12 + (anchor.month - F.month("survdate"))
    base = rows.select(
        F.trim("metcode").alias("metcode"),
        (F.trim("type2") if by_type else F.lit(None).cast("string")).alias("type2"),
        months_back.alias("_back"),
        *[F.col(m).cast("double").alias(m) for m in metrics],
    )
    items = []
    for m, (_, structural) in metrics.items():
        window = 120 if structural else 24
        ok = F.col(m).isNotNull() & (F.col(m) != -1) & (F.col("_back") <= window)
        items.append(F.when(ok, F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))))
    long = base.select("metcode", "type2", F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("v")).select(
        "metcode", "type2", "v.metric", "v.value"
    )

    def stats(df: DataFrame, keys: list[str]) -> DataFrame:
        if not approx:
            return exact_quantiles(df, keys, "value", [0.01, 0.99])
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("value", [0.01, 0.99], 10000).alias("q"))

    local_keys = ["metric", "metcode", "type2"] if by_type else ["metric", "metcode"]
    fb_keys = ["metric", "type2"] if by_type else ["metric"]
    local_src = long.filter(F.col("metcode").isNotNull() & (F.col("type2").isNotNull() if by_type else F.lit(True)))
    fb_src = long.filter(F.col("type2").isNotNull()) if by_type else long
    local = stats(local_src, local_keys)
    fallback = stats(fb_src, fb_keys).select(*fb_keys, F.col("n").alias("fb_n"), F.col("q").alias("fb_q"))
    joined = local.join(fallback, fb_keys, "left")
    if not by_type:
        joined = joined.withColumn("type2", F.lit(None).cast("string"))
    if with_fallback:
        fb_rows = fallback.select(
            F.lit(None).cast("string").alias("metcode"),
            *fb_keys,
            F.lit(None).cast("bigint").alias("n"),
            F.lit(None).cast("array<double>").alias("q"),
            "fb_n",
            "fb_q",
        )
        if not by_type:
            fb_rows = fb_rows.withColumn("type2", F.lit(None).cast("string"))
        joined = joined.unionByName(fb_rows)

    window = F.when(F.col("metric").isin(*[m for m, (_, s) in metrics.items() if s]), F.lit(120)).otherwise(F.lit(24))
    use_local = F.coalesce(F.col("n") >= window * LOCAL_MULTIPLIER, F.lit(False))
    thin_fb = F.coalesce(F.col("fb_n"), F.lit(0)) < window * FALLBACK_MULTIPLIER
    p01 = F.when(use_local, F.col("q")[0]).otherwise(F.col("fb_q")[0])
    p99 = F.when(use_local, F.col("q")[1]).otherwise(F.col("fb_q")[1])
    kind = F.lit(None).cast("string")
    for m, (k, _) in metrics.items():
        kind = F.when(F.col("metric") == m, F.lit(k)).otherwise(kind)
    lo = (
        F.when(kind == "1p99p", p01)
        .when(kind == "max", F.lit(-1.0))
        .when(kind == "min", F.least(p01, F.lit(float(YEAR_FLOOR))))
    )
    hi = F.when(kind.isin("1p99p", "max"), p99).when(kind == "min", F.lit(float(anchor.year)))
    is_rent = F.col("metric").isin("avrent", "n_avrent", "a_avrent")
    lo = F.when(thin_fb, F.when(is_rent, F.lit(RENT_DEFAULT_BOUNDS[0]))).otherwise(lo)
    hi = F.when(thin_fb, F.when(is_rent, F.lit(RENT_DEFAULT_BOUNDS[1]))).otherwise(hi)
    return joined.select("metcode", "type2", "metric", lo.cast("double").alias("lo"), hi.cast("double").alias("hi"), F.coalesce("n", "fb_n").alias("n"))


COVERAGE_YEARS = (2019, 2021)


def historical_coverage(rows: DataFrame, period: Period, approx: bool = False) -> DataFrame:
    """Properties with a vacancy or rent observation per survey period and metro.

    Scope 'year': every period of 2019-2021 (metro null). Scope 'metro': the
    same month a year before the period, per metro. ``approx`` counts distinct
    ids with HyperLogLog++ for very large histories.
    """
    def distinct_ids(cond: Column) -> Column:
        ids = F.when(cond, F.col("realid"))
        if approx:
            return F.approx_count_distinct(ids, 0.005)
        return F.count_distinct(ids)

    p = rows.select(
        "realid", F.trim("metcode").alias("metcode"), reporting_period("survdate").alias("period"), "avail", "avrent"
    )
    aggs = [
        distinct_ids(F.col("avail").isNotNull()).alias("vac_props"),
        distinct_ids(F.col("avrent").isNotNull()).alias("rent_props"),
    ]
    years = (
        p.filter(F.year("period").between(*COVERAGE_YEARS))
        .groupBy("period")
        .agg(*aggs)
        .select(F.lit("year").alias("scope"), F.lit(None).cast("string").alias("metcode"), "period", "vac_props", "rent_props")
    )
    last_year = period.shift(-12).first_day
    metros = (
        p.filter((F.col("period") == F.lit(last_year)) & F.col("metcode").isNotNull())
        .groupBy("metcode", "period")
        .agg(*aggs)
        .select(F.lit("metro").alias("scope"), "metcode", "period", "vac_props", "rent_props")
    )
    return years.unionByName(metros)


# Coverage buckets: label and inclusive (low, high) property counts; the last is open-ended.
COVERAGE_BUCKETS = (("0", 0, 0), ("1-5", 1, 5), ("6-20", 6, 20), ("21-50", 21, 50), ("51-100", 51, 100), ("100+", 101, None))


def coverage_histogram(counts: DataFrame, all_metros: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Metros per coverage bucket and stage; all six buckets, zero when empty.

    ``counts`` is (stage, metcode, props) for the named ``stages``; metros in
    ``all_metros`` (metcode) absent from a stage count in bucket '0'.
    """
    stage_list = F.array(*[F.lit(s) for s in stages])
    everyone = all_metros.select("metcode").distinct().select("metcode", F.explode(stage_list).alias("stage"))
    full = everyone.join(counts, ["stage", "metcode"], "full_outer").select(
        "stage", "metcode", F.coalesce("props", F.lit(0)).alias("props")
    )
    label = F.lit(COVERAGE_BUCKETS[-1][0])
    for name, lo_, hi_ in reversed(COVERAGE_BUCKETS[:-1]):
        label = F.when(F.col("props").between(lo_, hi_), F.lit(name)).otherwise(label)
    per = full.groupBy("stage", label.alias("bucket")).agg(F.count(F.lit(1)).alias("metros"))
    grid = [F.struct(F.lit(s).alias("stage"), F.lit(b[0]).alias("bucket"), F.lit(i).alias("_order")) for s in stages for i, b in enumerate(COVERAGE_BUCKETS)]
    spark = counts.sparkSession
    frame = spark.range(1).select(F.explode(F.array(*grid)).alias("g")).select("g.*")
    return (
        frame.join(per, ["stage", "bucket"], "left")
        .select("stage", "bucket", F.coalesce("metros", F.lit(0)).cast("bigint").alias("metros"), "_order")
        .orderBy("stage", "_order")
        .drop("_order")
    )


def update_phase_history(phases: DataFrame, sizes: DataFrame) -> DataFrame:
    """Overwrite retail phase sizes with the month's sizes, lowest phase only.

    For each id present in ``sizes`` (realid, tot_size, n_size, a_size), rows
    with the id's lowest non-null phase, or with a null phase, take the new
    sizes where those are known. Other rows are unchanged.
    """
    p = sentinel_to_null(phases)
    lowest = p.groupBy("id").agg(F.min("phase").alias("_lowest"))
    s = sizes.select(
        F.col("realid").alias("id"), F.col("tot_size").alias("_tot"), F.col("n_size").alias("_n"), F.col("a_size").alias("_a"), F.lit(True).alias("_has")
    )
    j = p.join(lowest, "id", "left").join(s, "id", "left")
    target = F.coalesce(F.col("_has"), F.lit(False)) & (F.col("phase").isNull() | (F.col("phase") == F.col("_lowest")))
    return j.withColumns(
        {
            "totsize": F.when(target, F.coalesce("_tot", "totsize")).otherwise(F.col("totsize")),
            "na_size": F.when(target, F.coalesce("_n", "na_size")).otherwise(F.col("na_size")),
            "a_size": F.when(target, F.coalesce("_a", "a_size")).otherwise(F.col("a_size")),
        }
    ).drop("_lowest", "_tot", "_n", "_a", "_has")
