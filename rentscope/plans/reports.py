"""Reports of a month's run: stage counts, late deliveries, coverage,
dispositions, enriched findings and rejects, and the accounting check that
every input property ended somewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.dates import reporting_period
from rentscope.functions.text import lower_trim, split_list, unwrap_oid
from rentscope.operators import apartments as A
from rentscope.operators import history as H
from rentscope.operators import linkage as L
from rentscope.operators import maintenance as M
from rentscope.operators.common import first_per_key
from rentscope.plans.monthly_jobs import CommercialRun, run_commercial
from rentscope.settings import DEFAULT_PERIOD, Period
from rentscope.sources.tables import materialize, month_feed, read_table

# Stages in order of priority when one property has several rejects.
STAGE_PRIORITY = ("entity_checks", "many_to_one", "space_type", "competitive", "net_new", "link")
# Outcomes of the disposition funnel, in the order they are tested.
FUNNEL = ("no_link", "no_sector_link", "no_live_link", "outside_universe", "dropped", "published")


def _metric_rows(table: str, measures: list[tuple[str, Column, Column]], df: DataFrame) -> DataFrame:
    return df.select(F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("value"), n.cast("bigint").alias("n")) for m, v, n in measures])).alias("r")).select(
        F.lit(table).alias("table"), "r.measure", "r.value", "r.n"
    )


def stage_metrics(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Row, property, source, vacancy and rent counts of the month's listings and
    of the apartment surveys."""
    p = Period.parse(period)
    feed = month_feed(read_table(spark, root, "listings"), p).withColumn("property_id", unwrap_oid("property_id"))
    lstats = feed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("property_id").alias("props"),
        F.count("available_size").alias("vac"),
        F.count("ask_min").alias("rent"),
    )
    listings = _metric_rows(
        "listings",
        [("rows", F.lit("all"), F.col("rows")), ("properties", F.lit("all"), F.col("props")), ("with_vacancy", F.lit("all"), F.col("vac")), ("with_rent", F.lit("all"), F.col("rent"))],
        lstats,
    )
    apt = read_table(spark, root, "apt_surveys")
    any_vac = F.coalesce(*[F.col(f"vac{i}") for i in A.BEDROOM_CLASSES]).isNotNull()
    any_ren = F.coalesce(*[F.col(f"ren{i}") for i in A.BEDROOM_CLASSES]).isNotNull()
    astats = apt.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("property_id").alias("props"),
        F.count_if(any_vac).alias("vac"),
        F.count_if(any_ren).alias("rent"),
    )
    apts = _metric_rows(
        "apt_surveys",
        [("rows", F.lit("all"), F.col("rows")), ("properties", F.lit("all"), F.col("props")), ("with_vacancy", F.lit("all"), F.col("vac")), ("with_rent", F.lit("all"), F.col("rent"))],
        astats,
    )
    by_source = apt.groupBy(A.source_kind().alias("value")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("apt_surveys").alias("table"), F.lit("rows_by_source").alias("measure"), "value", "n"
    )
    return listings.unionByName(apts).unionByName(by_source)


STAGE_METRICS_SQL = """
with f as (select *, nullif(case when regexp_matches(trim(property_id), '^\\{\\s*"\\$oid"\\s*:')
       then trim(regexp_extract(trim(property_id), '^\\{\\s*"\\$oid"\\s*:\\s*"([^"]*)"\\s*\\}$', 1))
       else trim(property_id) end, '') pid
  from listings where loaded_at >= timestamp '2022-07-01' and loaded_at < timestamp '2022-08-01')
select 'listings' "table", 'rows' measure, 'all' "value", count(*) n from f
union all select 'listings', 'properties', 'all', count(distinct pid) from f
union all select 'listings', 'with_vacancy', 'all', count(available_size) from f
union all select 'listings', 'with_rent', 'all', count(ask_min) from f
union all select 'apt_surveys', 'rows', 'all', count(*) from apt_surveys
union all select 'apt_surveys', 'properties', 'all', count(distinct property_id) from apt_surveys
union all select 'apt_surveys', 'with_vacancy', 'all', count_if(coalesce(vac0, vac1, vac2, vac3, vac4) is not null) from apt_surveys
union all select 'apt_surveys', 'with_rent', 'all', count_if(coalesce(ren0, ren1, ren2, ren3, ren4) is not null) from apt_surveys
union all select 'apt_surveys', 'rows_by_source', coalesce(nullif(lower(trim(source)), ''), 'live'), count(*) from apt_surveys
  group by coalesce(nullif(lower(trim(source)), ''), 'live')
"""


def late_listings(listings: DataFrame) -> DataFrame:
    """Per delivery month: rows, late rows (survey period before the delivery
    month), undated rows and the largest lag in days of a late row."""
    delivered = F.trunc(F.to_date("loaded_at"), "MM")
    late = reporting_period("survey_date") < delivered
    lag = F.datediff(F.to_date("loaded_at"), F.col("survey_date"))
    return listings.groupBy(delivered.alias("delivery_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late"),
        F.count_if(F.col("survey_date").isNull()).alias("undated"),
        F.max(F.when(late, lag)).cast("int").alias("max_lag_days"),
    )


def late_listing_report(spark: SparkSession, root: str) -> DataFrame:
    """Late and undated deliveries per delivery month."""
    return late_listings(read_table(spark, root, "listings"))


LATE_LISTING_REPORT_SQL = """
with l as (select *, cast(date_trunc('month', loaded_at) as date) dm,
  cast(date_trunc('month', survey_date + (case when day(survey_date) > 15 then interval 1 month else interval 0 month end)) as date) p
  from listings)
select dm delivery_month, count(*) "rows", count_if(p < dm) late, count_if(survey_date is null) undated,
  cast(max(case when p < dm then datediff('day', survey_date, cast(loaded_at as date)) end) as integer) max_lag_days
from l group by dm
"""


# --- reports over a commercial run -------------------------------------------------------------------


def published_properties(run: CommercialRun) -> DataFrame:
    """(letter, property_id) of every property published, as main or merged member."""
    main = run.collapsed.select("letter", "entity_id", "property_id")
    merged = run.collapsed.select("letter", "entity_id", F.explode("merged").alias("property_id"))
    accepted = run.entities.select("letter", "entity_id")
    return main.unionByName(merged).join(accepted, ["letter", "entity_id"], "left_semi").select("letter", "property_id").distinct()


def consolidate_rejects(rejects: DataFrame, published: DataFrame, props: DataFrame) -> DataFrame:
    """One reason per rejected property, none for properties published anywhere.

    Stages rank entity checks first and link failures last; between sectors
    the one matching the property's category wins.
    """
    rank = F.lit(len(STAGE_PRIORITY))
    for i, s in reversed(list(enumerate(STAGE_PRIORITY))):
        rank = F.when(F.col("stage") == s, F.lit(i)).otherwise(rank)
    own = props.select("property_id", L.sector_letter(lower_trim("category")).alias("_own"))
    r = rejects.join(own, "property_id", "left").withColumn("_rank", F.struct(rank.alias("r"), (~F.coalesce(F.col("letter") == F.col("_own"), F.lit(False))).alias("o"), F.col("letter")))
    best = r.groupBy("property_id").agg(F.min_by(F.struct("letter", "stage", "reason"), F.col("_rank")).alias("b"))
    return best.join(published.select("property_id"), "property_id", "left_anti").select("property_id", "b.letter", "b.stage", "b.reason")


def sector_reject_consolidation(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """One reject reason per property over all sectors, published ones removed."""
    run = run_commercial(spark, root, period)
    return consolidate_rejects(run.rejects, published_properties(run), run.feed.linked.props)


def disposition(run: CommercialRun, universe: DataFrame) -> DataFrame:
    """First outcome per feed property of the run."""
    lp = run.feed.linked
    hist_ids = L.history_ids(lp.newest).select(F.col("realid").alias("_id"), F.lit(True).alias("_live"))
    entries = lp.props.select("property_id", "letter", F.explode(split_list("link_ids_raw")).alias("_id")).unionByName(
        lp.props.filter(F.col("direct_id_raw").isNotNull()).select("property_id", "letter", F.col("direct_id_raw").alias("_id"))
    )
    per = entries.join(hist_ids, "_id", "left").groupBy("property_id").agg(
        F.count(F.lit(1)).alias("_any"),
        F.count_if(F.col("_id").startswith(F.col("letter"))).alias("_own"),
        F.count_if(F.col("_id").startswith(F.col("letter")) & F.coalesce("_live", F.lit(False))).alias("_own_live"),
    )
    pub_ids = universe.select(F.trim("id").alias("realid"), F.lit(True).alias("_published_id"))
    published = published_properties(run).select("property_id", F.lit(True).alias("_published"))
    j = (
        lp.props.select("property_id", "letter")
        .join(per, "property_id", "left")
        .join(lp.links.select("property_id", "realid"), "property_id", "left")
        .join(pub_ids, "realid", "left")
        .join(published, "property_id", "left")
    )
    outcome = (
        F.when(F.coalesce(F.col("_any"), F.lit(0)) == 0, F.lit("no_link"))
        .when(F.coalesce(F.col("_own"), F.lit(0)) == 0, F.lit("no_sector_link"))
        .when(F.coalesce(F.col("_own_live"), F.lit(0)) == 0, F.lit("no_live_link"))
        .when(F.col("realid").isNotNull() & F.col("_published_id").isNull(), F.lit("outside_universe"))
        .when(F.col("_published").isNull(), F.lit("dropped"))
        .otherwise(F.lit("published"))
    )
    return j.select("property_id", "letter", outcome.alias("outcome"))


def disposition_funnel(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Properties per first outcome, with their share of the feed."""
    run = run_commercial(spark, root, period)
    d = disposition(run, read_table(spark, root, "universe"))
    counts = d.groupBy("outcome").agg(F.count(F.lit(1)).alias("properties"))
    total = counts.agg(F.sum("properties").alias("_total")).withColumn("_k", F.lit(1))
    return (
        counts.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .select("outcome", "properties", F.round(F.col("properties") / F.col("_total"), 4).alias("share"))
    )


def find_unaccounted(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Feed properties neither published, merged nor rejected ('property'), and
    ids of the previous snapshot that vanished without a reason ('history_id')."""
    p = Period.parse(period)
    run = run_commercial(spark, root, period)
    lp = run.feed.linked
    published = published_properties(run).select("property_id")
    rejected = run.rejects.select("property_id")
    recent = L.diagnose_unlinked(lp.props, lp.links, lp.newest, p.year).filter(F.col("reason") == "recent_construction").select("property_id")
    props = lp.props.select("property_id").join(published, "property_id", "left_anti").join(rejected, "property_id", "left_anti")
    props = props.join(recent, "property_id", "left_anti").select(F.lit("property").alias("kind"), F.col("property_id").alias("id"))
    out = None
    snaps = read_table(spark, root, "snapshots")
    for letter in ("O", "I", "R"):
        prior = M.prior_snapshot(snaps, letter, p).filter("linked").select("entity_id", "property_id")
        now = run.entities.filter(F.col("letter") == letter).select("entity_id")
        gone = prior.join(now, "entity_id", "left_anti").join(rejected, "property_id", "left_anti").join(
            lp.props.select("property_id"), "property_id", "left_anti"
        )
        part = gone.select(F.lit("history_id").alias("kind"), F.concat(F.lit(letter), F.col("entity_id")).alias("id"))
        out = part if out is None else out.unionByName(part)
    return props.unionByName(out).distinct()


def enrich_findings(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Findings with both sides' address and geography and the size method;
    one row per property and rule. ``no_rent_left`` marks rent findings that
    left the entity without an asking rent."""
    run = run_commercial(spark, root, period)
    lp = run.feed.linked
    newest = L.newest_history_rows(lp.newest, ["address", "metcode", "subid"]).select(
        "realid", F.col("address").alias("history_address"), F.col("metcode").alias("history_metcode")
    )
    main = run.collapsed.select("letter", "entity_id", "property_id")
    ctx = run.entities.select("letter", "entity_id", "realid", "metcode", "subid", "size_method", "ask_rent")
    f = run.findings.join(main, ["letter", "entity_id"], "left").join(ctx, ["letter", "entity_id"], "left")
    f = f.join(lp.props.select("property_id", "address", "city", "state"), "property_id", "left").join(newest, "realid", "left")
    rent_rules = F.col("rule").isin("ask_rent", "rent_drift")
    out = f.select(
        "letter", "entity_id", "property_id", "rule", "value", "action", "address", "city", "state", "metcode", "subid",
        "history_address", "history_metcode", "size_method",
        F.coalesce(rent_rules & F.col("ask_rent").isNull(), F.lit(False)).alias("no_rent_left"),
    )
    return first_per_key(out, ["letter", "property_id", "rule"], ["entity_id", "value"])


def enrich_rejects(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Rejects with address, geography and history id, less properties that
    re-enter as new construction this period."""
    p = Period.parse(period)
    run = run_commercial(spark, root, period)
    lp = run.feed.linked
    master = read_table(spark, root, "properties")
    known = materialize(M.suppress_known_buildings(master, lp.history))
    readmitted = None
    for letter in ("O", "I", "R"):
        present = read_table(spark, root, "snapshots").filter((F.col("sector") == letter) & (F.col("period") < F.lit(p.first_day))).select("property_id").distinct()
        part = M.select_new_construction(master, known, present, read_table(spark, root, "geo"), letter, p).filter(F.col("reason").isNull()).select("property_id")
        readmitted = part if readmitted is None else readmitted.unionByName(part)
    ctx = lp.props.select("property_id", "name", "address", "city", "state", "metro").join(lp.links.select("property_id", "realid"), "property_id", "left")
    return run.rejects.join(readmitted, "property_id", "left_anti").join(ctx, "property_id", "left").select(
        "letter", "property_id", "stage", "reason", "realid", "name", "address", "city", "state", "metro"
    )


def coverage_by_metro(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Properties with a vacancy or a rent per metro at four stages: raw feed,
    live-linked, accepted and historical (same month a year earlier).

    Feed properties are placed by county and state through the published
    universe, falling back to their first metro option. Missing counts are 0.
    """
    p = Period.parse(period)
    run = run_commercial(spark, root, period)
    ef = run.feed
    universe = read_table(spark, root, "universe")
    county_metro = universe.groupBy(F.upper(F.trim("county")).alias("_county"), F.upper(F.trim("state")).alias("_state")).agg(F.min(F.trim("metcode")).alias("_u_metro"))
    spaces = ef.screened.join(
        county_metro, (F.upper(F.trim("county")) == F.col("_county")) & (F.upper(F.trim("state")) == F.col("_state")), "left"
    ).withColumn("_metro", F.coalesce(F.col("_u_metro"), F.get(split_list("metro_options"), 0)))
    pub_ids = universe.select(F.trim("id").alias("realid"))
    raw = spaces.groupBy(F.col("_metro").alias("metcode")).agg(
        F.count_distinct(F.when(F.col("available").isNotNull(), F.col("property_id"))).alias("vacancy"),
        F.count_distinct(F.when(F.col("ask_rent").isNotNull(), F.col("property_id"))).alias("rent"),
    ).withColumn("stage", F.lit("raw"))
    live = spaces.join(pub_ids, "realid", "left_semi").groupBy(F.col("_metro").alias("metcode")).agg(
        F.count_distinct(F.when(F.col("available").isNotNull(), F.col("property_id"))).alias("vacancy"),
        F.count_distinct(F.when(F.col("ask_rent").isNotNull(), F.col("property_id"))).alias("rent"),
    ).withColumn("stage", F.lit("live_linked"))
    accepted = run.entities.groupBy("metcode").agg(
        F.count_if(F.col("avail").isNotNull()).alias("vacancy"), F.count_if(F.col("ask_rent").isNotNull()).alias("rent")
    ).withColumn("stage", F.lit("accepted"))
    last_year = p.shift(-12)
    hist = H.sentinel_to_null(read_table(spark, root, "survey_history")).filter(reporting_period("survdate") == F.lit(last_year.first_day))
    historical = hist.groupBy(F.trim("metcode").alias("metcode")).agg(
        F.count_distinct(F.when(F.col("avail").isNotNull(), F.col("realid"))).alias("vacancy"),
        F.count_distinct(F.when(F.coalesce("avrent", "n_avrent", "a_avrent").isNotNull(), F.col("realid"))).alias("rent"),
    ).withColumn("stage", F.lit("historical"))
    counts = raw.unionByName(live).unionByName(accepted).unionByName(historical).filter(F.col("metcode").isNotNull())
    metros = universe.select(F.trim("metcode").alias("metcode")).unionByName(counts.select("metcode")).distinct()
    out = None
    for s in ("raw", "live_linked", "accepted", "historical"):
        part = metros.join(counts.filter(F.col("stage") == s).drop("stage"), "metcode", "left").select(
            "metcode", F.lit(s).alias("stage"), F.coalesce("vacancy", F.lit(0)).cast("bigint").alias("vacancy"), F.coalesce("rent", F.lit(0)).cast("bigint").alias("rent")
        )
        out = part if out is None else out.unionByName(part)
    return out
