"""Row-level cleaning and unit normalisation of the listing feed.

Each operator adds or replaces columns with built-in expressions; property-level
facts are computed with one ``groupBy`` and joined back, never with a window
over a raw key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.dates import reporting_period, quarter_of, round2
from rentscope.functions.text import (
    MISSING_TEXT,
    clean_code,
    is_digits,
    lower_trim,
    normalize_direct_id,
    plain_decimal,
    to_plain_number,
    unwrap_oid,
)
from rentscope.operators.common import first_per_key
from rentscope.settings import Period, SectorPreset

CODE_COLUMNS = ("category", "subcategory", "space_type", "status", "feed_sector")
RENT_TEXT_COLUMNS = ("ask_min", "ask_max", "contract_min", "contract_max")


def standardize_listing_text(df: DataFrame) -> DataFrame:
    """Lower-case and trim class codes, unify missing spellings and rent basis.

    Codes: trimmed, lower-cased, inner spaces to '_', and '', 'na', '--',
    'none' to null. Rent basis: upper-cased; GROSS and MG become G, NNN
    becomes N, blank is null. A zero building size is null.
    """
    rb = F.upper(F.trim(F.col("rent_basis")))
    basis = (
        F.when(rb.isin("GROSS", "MG"), F.lit("G"))
        .when(rb == "NNN", F.lit("N"))
        .when(rb == "", F.lit(None).cast("string"))
        .otherwise(rb)
    )
    return df.withColumns(
        {
            **{c: clean_code(c) for c in CODE_COLUMNS},
            "rent_basis": basis,
            "size": F.when(F.col("size") == 0, F.lit(None).cast("double")).otherwise(F.col("size")),
        }
    )


def normalize_ids(df: DataFrame) -> DataFrame:
    """Unwrap ``{"$oid": ...}`` property ids and turn raw direct ids into history ids."""
    return df.withColumns(
        {"property_id": unwrap_oid("property_id"), "direct_id": normalize_direct_id("direct_id")}
    )


def clean_postal_codes(df: DataFrame) -> DataFrame:
    """ZIP cut at the hyphen and kept only when numeric; FIPS likewise; park key.

    The park key joins the trimmed park name and the cleaned ZIP with '|', a
    missing ZIP being its own bucket (empty text). No park name, no key.
    """
    z = F.trim(F.split_part(F.col("zip"), F.lit("-"), F.lit(1)))
    zip_ = F.when(is_digits(z), z)
    f = F.trim(F.col("fips"))
    fips = F.when(is_digits(f), f)
    park = F.trim(F.col("park"))
    key = F.when(park.isNotNull() & (park != ""), F.concat_ws("|", park, F.coalesce(zip_, F.lit(""))))
    return df.withColumns({"zip": zip_, "fips": fips, "park_key": key})


def coerce_rent_text(df: DataFrame, columns=RENT_TEXT_COLUMNS, id_col: str = "space_id") -> tuple[DataFrame, DataFrame]:
    """Cast rent text to numbers; text that is not a plain decimal is logged.

    Returns the feed with numeric rent columns and a findings table
    ``(space_id, column, value)`` holding the rejected original text. Empty
    text and the missing spellings give null without a finding.
    """
    cleaned = df.withColumns({c: to_plain_number(c) for c in columns})
    checks = []
    for c in columns:
        t = F.trim(F.col(c))
        bad = t.isNotNull() & ~t.isin(*MISSING_TEXT) & ~plain_decimal(t)
        checks.append(F.when(bad, F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))))
    findings = (
        df.select(id_col, F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("f"))
        .select(id_col, "f.column", "f.value")
    )
    return cleaned, findings


def assign_survey_period(df: DataFrame, date_col: str = "survey_date") -> DataFrame:
    """Reporting period (first of month; days after the 15th roll forward), its year and quarter."""
    p = reporting_period(date_col)
    return df.withColumns(
        {"period": p, "survey_year": F.year(p).cast("int"), "survey_quarter": quarter_of(p)}
    )


def apply_survey_window(feed: DataFrame, period: Period) -> DataFrame:
    """Re-date listings outside the period window to the 15th and strip stale values.

    The window runs from the 16th of M-1 to the 15th of M; a null survey date
    counts as the 15th. Out-of-window rows keep their asking rent only if some
    listing of the same property has an in-window date and an asking rent;
    their commission and term are always removed. Rows are never dropped: the
    original date is kept in ``original_date``. Rent basis is cleared where no
    asking rent remains. The maximum asking rent and the contract rents are
    kept or removed together with the asking rent.
    """
    fifteenth = F.lit(period.fifteenth)
    d = F.coalesce(F.col("survey_date"), fifteenth)
    in_window = d.between(F.lit(period.window_start), F.lit(period.window_end))
    staged = feed.withColumns({"_in_window": in_window, "original_date": F.col("survey_date")})
    priced = (
        staged.filter(F.col("_in_window") & F.col("ask_min").isNotNull() & F.col("property_id").isNotNull())
        .select("property_id")
        .distinct()
        .withColumn("_priced", F.lit(True))
    )
    out = staged.join(priced, "property_id", "left")
    keep_rent = F.col("_in_window") | F.coalesce(F.col("_priced"), F.lit(False))
    ask = F.when(keep_rent, F.col("ask_min"))
    # The other rent texts follow ask_min, so a stale rent cannot come back
    # through the midpoint of a range.
    other_rents = {c: F.when(keep_rent, F.col(c)) for c in ("ask_max", "contract_min", "contract_max") if c in feed.columns}
    return out.withColumns(
        {
            **other_rents,
            "survey_date": F.when(F.col("_in_window"), d).otherwise(fifteenth),
            "ask_min": ask,
            "commission_pct": F.when(F.col("_in_window"), F.col("commission_pct")),
            "term_months": F.when(F.col("_in_window"), F.col("term_months")),
            "rent_basis": F.when(ask.isNotNull(), F.col("rent_basis")),
        }
    ).drop("_in_window", "_priced")


STALE_TERMS = ("commission_text", "term_text", "occupancy_expense", "lease_expense", "cam", "tax_amount", "free_months", "allowance")


def strip_stale_terms(feed: DataFrame, period: Period) -> DataFrame:
    """Null the costs and term texts of rows that :func:`apply_survey_window` re-dated.

    The structured commission and term are gone by then; without this the text
    parsers would bring the old values back.
    """
    current = F.coalesce(F.col("original_date"), F.lit(period.fifteenth)).between(F.lit(period.window_start), F.lit(period.window_end))
    return feed.withColumns({c: F.when(current, F.col(c)) for c in STALE_TERMS if c in feed.columns})


def effective_availability(feed: DataFrame, period: Period) -> DataFrame:
    """Available and leased size of each space.

    Leased and withdrawn spaces have 0 available and their size moves to
    ``leased_size``. So do occupied direct spaces, unless an available or
    vacate date falls on or before the last day of M+1; a vacate date after
    M+1 cancels that exception.
    """
    end = F.lit(period.last_day_after(1))
    status = lower_trim("status")
    size = F.col("available_size")
    gone = status.isin("leased", "withdrawn")
    direct = ~F.coalesce(F.col("is_sublease"), F.lit(False))
    soon = F.coalesce(F.col("available_date") <= end, F.lit(False)) | F.coalesce(F.col("vacate_date") <= end, F.lit(False))
    late_vacate = F.coalesce(F.col("vacate_date") > end, F.lit(False))
    occupied_gone = (status == "occupied") & direct & ~(soon & ~late_vacate)
    taken = F.coalesce(gone | occupied_gone, F.lit(False))
    return feed.withColumns(
        {
            "available": F.when(taken, F.lit(0.0)).otherwise(size),
            "leased_size": F.when(taken, size),
        }
    )


def extract_commission(feed: DataFrame) -> DataFrame:
    """Commission percentage from free text; the structured percentage wins.

    The leading number before a space, '/' or '%' is read. It is void above 10,
    or at 1.5 and below when the text mentions sf, ft or month or starts with
    '1/2'. Fractions under 0.06 are percentages written as ratios (x 100).
    """
    t = lower_trim("commission_text")
    token = F.regexp_extract(t, r"^([^ /%]*)", 1)
    num = F.when(token.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), token.cast("double"))
    small_unit = (num <= 1.5) & (t.contains("sf") | t.contains("ft") | t.contains("month") | t.startswith("1/2"))
    v = F.when((num > 10) | small_unit, F.lit(None).cast("double")).otherwise(num)
    v = F.when(v < 0.06, v * 100).otherwise(v)
    return feed.withColumn("commission", F.coalesce(F.col("commission_pct"), v))


def extract_lease_term(feed: DataFrame) -> DataFrame:
    """Lease term in years from free text; structured months / 12 (2 places) win.

    A range 'a-b' or 'a to b' gives its midpoint, else the leading number is
    read. Months are divided by 12, as is a number above 25 with no year unit.
    Void: a leading number with both units, sublease rows, 'up to' text,
    ground leases and results under 0.25.
    """
    t = lower_trim("term_text")
    num = r"([0-9]+(?:\.[0-9]+)?)"
    rng = rf"^{num}\s*(?:-|to)\s*{num}"
    lo = F.regexp_extract(t, rng, 1)
    hi = F.regexp_extract(t, rng, 2)
    lead = F.regexp_extract(t, rf"^{num}", 1)
    is_range = (lo != "") & (hi != "")
    value = F.when(is_range, (lo.cast("double") + hi.cast("double")) / 2).when(lead != "", lead.cast("double"))
    has_month = t.contains("month")
    has_year = t.contains("year") | t.contains("yr")
    years = F.when(has_month | ((value > 25) & ~has_year), value / 12).otherwise(value)
    void = (
        (~is_range & has_month & has_year)
        | F.coalesce(F.col("is_sublease"), F.lit(False))
        | t.contains("up to")
        | t.contains("ground lease")
        | (years < 0.25)
    )
    parsed = F.when(~F.coalesce(void, F.lit(False)), years)
    structured = round2(F.col("term_months") / 12)
    return feed.withColumn("term_years", F.coalesce(structured, parsed))


def _annualize(value: Column, period_col: str, unit_col: str, divisor: Column) -> Column:
    per_total = F.when(lower_trim(unit_col) == "total", F.when(divisor != 0, value / divisor)).otherwise(value)
    return F.when(lower_trim(period_col) == "monthly", per_total * 12).otherwise(per_total)


def _midpoint(lo: Column, hi: Column) -> Column:
    return F.when(lo.isNotNull() & hi.isNotNull(), (lo + hi) / 2).otherwise(F.coalesce(lo, hi))


def normalize_asking_rates(feed: DataFrame) -> DataFrame:
    """Annual rent per square foot from asking and contract rent ranges.

    Rent text that is not a plain decimal is null. Total prices are divided by
    the space's size (the leased size of leased or withdrawn space, which is
    its listed size), monthly prices multiplied by 12.
    """
    size = F.col("available_size")
    ask = _midpoint(to_plain_number("ask_min"), to_plain_number("ask_max"))
    contract = _midpoint(to_plain_number("contract_min"), to_plain_number("contract_max"))
    return feed.withColumns(
        {
            "ask_rent": _annualize(ask, "ask_period", "ask_unit", size),
            "contract_rent": _annualize(contract, "contract_period", "contract_unit", size),
        }
    )


def normalize_cam(feed: DataFrame) -> DataFrame:
    """Annual common-area charge per square foot (retail)."""
    return feed.withColumn("cam_rate", _annualize(F.col("cam"), "cam_period", "cam_unit", F.col("available_size")))


def normalize_expenses(feed: DataFrame, period: Period) -> DataFrame:
    """Operating expense and tax per square foot.

    The annualised occupancy expense is used when it equals the lease expense,
    or when the lease expense is at most 0.2 outside California. Otherwise the
    lease expense is used, times 12 in California when quoted monthly. Tax is
    the tax amount over building size, for tax year Y only.
    """
    occ = _annualize(F.col("occupancy_expense"), "expense_period", "expense_unit", F.col("available_size"))
    lease = F.col("lease_expense")
    in_ca = F.coalesce(F.upper(F.trim(F.col("state"))) == "CA", F.lit(False))
    use_occ = F.coalesce(occ == lease, F.lit(False)) | (F.coalesce(lease <= 0.2, F.lit(False)) & ~in_ca)
    monthly = F.coalesce(lower_trim("expense_period") == "monthly", F.lit(False))
    lease_rate = F.when(in_ca & monthly, lease * 12).otherwise(lease)
    size = F.col("size")
    tax = F.when((F.col("tax_year") == period.year) & (size != 0), F.col("tax_amount") / size)
    return feed.withColumns({"expense": F.when(use_occ, occ).otherwise(lease_rate), "tax": tax})


def carve_mixed_use(feed: DataFrame, preset: SectorPreset) -> DataFrame:
    """Admit mixed-use rows to a sector by use size; size becomes the sector's part.

    Qualifies with a positive sector-use size. Office and industrial also
    qualify with retail area above 100 and a non-retail share above 25%, in
    which case size is the building less its retail area.
    """
    use = F.col(preset.use_size)
    size = F.col("size")
    retail = F.col("retail_size")
    by_use = F.coalesce(use > 0, F.lit(False))
    by_share = F.lit(False)
    if preset.letter in ("O", "I"):
        by_share = F.coalesce((retail > 100) & (F.when(size != 0, (size - retail) / size) > 0.25), F.lit(False))
    return feed.withColumns(
        {
            "qualifies": by_use | by_share,
            "size": F.when(by_use, use).when(by_share, size - retail),
        }
    )


def latest_property_rows(feed: DataFrame, columns=None) -> DataFrame:
    """One row per property: the latest delivery (greatest loaded_at, then smallest space_id)."""
    return first_per_key(
        feed.filter(F.col("property_id").isNotNull()),
        ["property_id"],
        [("loaded_at", "desc"), "space_id"],
        columns,
    )


def classify_anchor(props: DataFrame) -> DataFrame:
    """Retail anchor class per property row.

    Anchor at 18,600 sq ft, or at 9,300 when single-tenant or ranked first in
    its park. A null size is not an anchor, nor is retail space in a building
    whose category is not retail.
    """
    size = F.col("size")
    single = F.coalesce(lower_trim("occupancy_type") == "single", F.lit(False))
    first = F.coalesce(F.col("park_size_rank") == 1, F.lit(False))
    by_size = F.coalesce((size >= 18600) | ((size >= 9300) & (single | first)), F.lit(False))
    retail_building = F.coalesce(clean_code("category") == "retail", F.lit(False))
    return props.withColumn("anchor", by_size & retail_building)
