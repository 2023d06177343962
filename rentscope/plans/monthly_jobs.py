"""The monthly jobs and the queries that need a whole month's run.

``run_commercial`` takes one period's listing deliveries through linkage,
eligibility, roll-up and the entity checks for office, industrial and retail
at once (every key carries the sector letter). It returns the accepted entity
rows, the rejects with their stage and the findings; ``write_commercial``
stores them after the stop conditions pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentscope.functions.text import clean_code
from rentscope.operators import eligibility as E
from rentscope.operators import history as H
from rentscope.operators import linkage as L
from rentscope.operators import maintenance as M
from rentscope.operators import quality as Q
from rentscope.operators import rollup as R
from rentscope.operators import sizing as Z
from rentscope.operators.common import first_per_key
from rentscope.plans.entity_rollup import EntityFeed, entity_feed
from rentscope.plans.feed_linkage import retail_split
from rentscope.plans.history_checks import assert_constant_structurals
from rentscope.plans.history_maintenance import assert_can_write, merge_sector
from rentscope.plans.history_versions import add_month, schema_of
from rentscope.settings import DEFAULT_PERIOD, SECTORS, Period
from rentscope.sources import store
from rentscope.sources.tables import materialize, read_table
from rentscope.sources.versions import VersionedTable

ENTITY = ["letter", "entity_id"]
REJECT_COLUMNS = ["letter", "property_id", "stage", "reason"]
FINDING_COLUMNS = ["letter", "entity_id", "space_id", "rule", "value", "action"]


@dataclass
class CommercialRun:
    period: Period
    feed: EntityFeed
    entities: DataFrame
    rejects: DataFrame
    findings: DataFrame
    collapsed: DataFrame
    #: Delivered snapshots and property master; what is merged into history needs them.
    snapshots: DataFrame | None = None
    master: DataFrame | None = None
    geo: DataFrame | None = None


def _rejects(df: DataFrame, stage: str) -> DataFrame:
    return df.filter(F.col("reason").isNotNull()).select("letter", "property_id", F.lit(stage).alias("stage"), "reason")


def _entity_findings(df: DataFrame) -> DataFrame:
    return df.select("letter", "entity_id", F.lit(None).cast("string").alias("space_id"), "rule", "value", "action")


def eligible_spaces(ef: EntityFeed, geo: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spaces that may enter the roll-up, and the property rejects so far.

    Stages, each decided per property: 'link' (unlinked and not recent
    construction), 'competitive', 'net_new' (recent construction failing
    admission) and 'space_type' (no listing of the sector's space types).
    """
    lp, p = ef.linked, ef.period
    diag = L.diagnose_unlinked(lp.props, lp.links, lp.newest, p.year)
    link_rejects = _rejects(diag.filter(F.col("reason") != "recent_construction").join(lp.props.select("property_id", "letter"), "property_id"), "link")
    comp = E.competitive_reason(lp.props, ef.screened).join(lp.props.select("property_id", "letter"), "property_id")
    geo_p = ef.screened.select("property_id", F.col("metcode").alias("metro"), F.col("subid").alias("submarket")).distinct()
    recent = diag.filter(F.col("reason") == "recent_construction").select("property_id")
    net_new = None
    for letter, preset in SECTORS.items():
        cand = lp.props.filter(F.col("letter") == letter).drop("metro", "submarket").join(recent, "property_id").join(geo_p, "property_id", "left")
        part = E.admit_net_new(cand, geo, preset, p).withColumn("letter", F.lit(letter))
        net_new = part if net_new is None else net_new.unionByName(part)
    keep_space = F.lit(False)
    for letter, preset in SECTORS.items():
        keep_space = F.when(F.col("letter") == letter, E.in_sector_space(preset)).otherwise(keep_space)
    flagged = ef.screened.withColumn("_keep", keep_space)
    emptied = flagged.groupBy("letter", "property_id").agg(F.count_if("_keep").alias("_k")).filter(F.col("_k") == 0)
    space_rejects = emptied.select("letter", "property_id", F.lit("space_type").alias("stage"), F.lit("no_sector_space").alias("reason"))
    rejects = (
        link_rejects.unionByName(_rejects(comp, "competitive"))
        .unionByName(_rejects(net_new, "net_new"))
        .unionByName(space_rejects)
    )
    admitted = lp.links.filter(F.col("realid").isNotNull()).select("property_id").unionByName(
        net_new.filter(F.col("reason").isNull()).select("property_id")
    )
    spaces = (
        flagged.filter("_keep")
        .join(admitted, "property_id", "left_semi")
        .join(rejects.select("property_id"), "property_id", "left_anti")
        .drop("_keep")
    )
    return spaces, rejects


def leased_spaces(ef: EntityFeed, rejects: DataFrame) -> DataFrame:
    """One fully leased space for each property that is the only one linked to its
    history id, belongs to the sector, and lists only space of other sectors that
    does not fill it. Properties rejected for anything but their spaces get none."""
    lp = ef.linked
    sole = lp.links.filter(F.col("realid").isNotNull()).groupBy("realid").agg(F.count("*").alias("_n")).filter("_n = 1").select("realid")
    props = (
        lp.props.join(lp.links.select("property_id", "realid", "ambiguous"), "property_id")
        .join(sole, "realid", "left_semi")
        .join(rejects.filter(F.col("stage") != "space_type").select("property_id"), "property_id", "left_anti")
    )
    category = clean_code("category")
    parts = []
    for letter, preset in SECTORS.items():
        fits = category.isin(*preset.categories) | (category == "mixed_use") & (F.col(preset.use_size) > 0)
        own = props.filter((F.col("letter") == letter) & fits).select("property_id", "realid", "ambiguous", "size")
        parts.append(E.infer_leased_rows(ef.screened.filter(F.col("letter") == letter), own, preset))
    leased = reduce(DataFrame.unionByName, parts).select("space_id", "property_id", "space_type", "is_sublease", "available", "leased_size")
    # What a space has from its property is the same in all of the property's spaces.
    shared = ["letter", "realid", "entity_id", "linked", "metcode", "subid", "subtype", "property_anchor"]
    known = ef.screened.groupBy("property_id").agg(*[F.max(c).alias(c) for c in [*shared, "survey_date"]])
    return leased.join(known, "property_id").withColumn("space_anchor", (F.col("letter") == "R") & F.coalesce("property_anchor", F.lit(False)))


def month_spaces(ef: EntityFeed, geo: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The spaces that the month rolls up, the property rejects so far, and findings.

    These are the eligible spaces and the inferred leased ones. Availability is
    nulled where the same space seems to be listed directly and for sublease.
    """
    spaces, rejects = eligible_spaces(ef, geo)
    rejects = materialize(rejects)
    leased = materialize(leased_spaces(ef, rejects))
    double = materialize(E.double_sublets(ef.screened, ef.linked.props))
    twice = F.col("_twice").isNotNull()
    spaces = (
        spaces.join(double.select("property_id", F.lit(True).alias("_twice")), "property_id", "left")
        .withColumn("available", F.when(~twice, F.col("available")))
        .drop("_twice")
        .unionByName(leased, allowMissingColumns=True)
    )
    findings = (
        double.join(ef.linked.keys.select("property_id", "entity_id"), "property_id")
        .join(ef.linked.props.select("property_id", "letter"), "property_id")
        .select("letter", "entity_id", F.lit(None).cast("string").alias("space_id"), F.lit("double_sublet").alias("rule"), F.col("total").alias("value"), F.lit("null_value").alias("action"))
    )
    return materialize(spaces), rejects.join(leased.select("property_id"), "property_id", "left_anti").select(*REJECT_COLUMNS), findings


def entity_rows(ef: EntityFeed, spaces: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Roll eligible spaces up to one row per entity with its attributes.

    Returns (entities, many-to-one rejects, collapse table).
    """
    lp = ef.linked
    hist = Z.history_sizes(lp.newest)
    props = (
        lp.props.join(lp.links.select("property_id", "realid", "method"), "property_id")
        .join(lp.keys.select("property_id", "entity_id", "phase"), "property_id")
        .join(spaces.select("property_id").distinct(), "property_id", "left_semi")
    )
    sized = Z.choose_building_size(props, hist).select("property_id", F.col("size").alias("_chosen"), "size_method")
    props = materialize(props.join(sized, "property_id").withColumn("size", F.col("_chosen")).drop("_chosen"))
    m2o = materialize(Z.resolve_many_to_one(props.filter(F.col("realid").isNotNull()), hist))
    m2o_rejects = m2o.filter(~F.col("keep")).select("letter", "property_id", F.lit("many_to_one").alias("stage"), "reason")
    spaces = spaces.join(m2o_rejects.select("property_id"), "property_id", "left_anti")
    props = props.join(m2o_rejects.select("property_id"), "property_id", "left_anti")

    avail = R.rollup_availability(spaces)
    lease = R.rollup_lease_metrics(spaces)
    costs = R.rollup_expenses(spaces)
    basis = R.vote_rent_basis(spaces, lease)
    collapsed = R.collapse_to_entity(spaces, avail)
    dates = spaces.groupBy(*ENTITY).agg(F.max("survey_date").alias("survdate"), F.min("subtype").alias("subtype"), F.min("metcode").alias("metcode"), F.min("subid").alias("subid"))
    entity_size = props.groupBy(*ENTITY).agg(F.sum("size").alias("_sum_size"), F.count(F.lit(1)).alias("_n_props"))
    m2o_size = m2o.filter("keep").select(*ENTITY, "entity_size").distinct()
    split = retail_split(lp).join(lp.keys.select("property_id", "entity_id"), "property_id").join(props.select("property_id"), "property_id", "left_semi")
    parts = split.groupBy("entity_id").agg(F.sum("a_size").alias("a_size"), F.sum("n_size").alias("n_size")).withColumn("letter", F.lit("R"))

    main = collapsed.select(*ENTITY, "property_id")
    attrs = props.select(
        "property_id", "realid", "phase", "name", "address", "city", "county", "state", "zip", "fips", "lon", "lat",
        "year_built", "month_built", "year_renovated", "floors", "buildings", "office_size", "retail_center_type",
        "dock_doors", "dockhigh_doors", "drivein_doors", "rail_doors", "ceiling_min", "ceiling_max", "size_method",
    )
    e = (
        main.join(attrs, "property_id", "left")
        .join(dates, ENTITY, "left")
        .join(entity_size, ENTITY, "left")
        .join(m2o_size, ENTITY, "left")
        .join(avail, ENTITY, "left")
        .join(lease, ENTITY, "left")
        .join(costs, ENTITY, "left")
        .join(basis, ENTITY, "left")
        .join(parts, ENTITY, "left")
    )
    docks = F.coalesce("dock_doors", F.lit(0.0)) + F.coalesce("dockhigh_doors", F.lit(0.0)) + F.coalesce("drivein_doors", F.lit(0.0)) + F.coalesce("rail_doors", F.lit(0.0))
    e = e.withColumns(
        {
            "size": F.coalesce(F.col("entity_size"), F.col("_sum_size")),
            "avail": F.col("direct"),
            "docks": F.when(F.coalesce("dock_doors", "dockhigh_doors", "drivein_doors", "rail_doors").isNotNull(), docks),
            "ceiling_avg": F.when(F.col("ceiling_min").isNotNull() & F.col("ceiling_max").isNotNull(), (F.col("ceiling_min") + F.col("ceiling_max")) / 2).otherwise(F.coalesce("ceiling_min", "ceiling_max")),
            "n_avail": F.col("nonanchor_avail"),
            "a_avail": F.col("anchor_avail"),
            "zip": F.when(F.trim(F.split_part(F.col("zip"), F.lit("-"), F.lit(1))).rlike("^[0-9]+$"), F.trim(F.split_part(F.col("zip"), F.lit("-"), F.lit(1)))),
            "fips": F.when(F.trim("fips").rlike("^[0-9]+$"), F.trim("fips")),
        }
    )
    e = R.rebalance_retail_availability(e)
    return e, m2o_rejects, collapsed


def run_commercial(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> CommercialRun:
    """The month's commercial run for all three sectors."""
    ef = entity_feed(spark, root, period)
    history = ef.linked.history
    geo = read_table(spark, root, "geo")
    spaces, rejects, double = month_spaces(ef, geo)
    e, m2o_rejects, collapsed = entity_rows(ef, spaces)
    e = materialize(e)
    # The checks and their findings read these several times.
    newest = materialize(Q.newest_history(ef.linked.newest))
    checked, cross = Q.check_cross_fields(e)
    ranged = Q.check_ranges(checked, ef.ranges)
    checked, structure = Q.check_structure(checked, newest)
    checked, totals = Q.check_size_totals(checked, newest)
    checked, drift = Q.check_drift(checked, ef.latest, ef.period)
    entity_findings = materialize(cross.unionByName(ranged).unionByName(structure).unionByName(totals).unionByName(drift))
    dropped = entity_findings.filter(F.col("action") == "drop_row").select(*ENTITY).distinct()
    dropped_props = e.join(dropped, ENTITY).select("letter", "property_id", F.lit("entity_checks").alias("stage"), F.lit("structure").alias("reason"))
    space_findings = ef.findings.join(ef.screened.select("space_id", "letter", "entity_id"), "space_id").select(
        "letter", "entity_id", "space_id", F.col("metric").alias("rule"), "value", "action"
    )
    outdated = R.check_outdated_listings(ef.screened, R.history_totals(history), e.select(*ENTITY, "direct", "sublet"))
    outdated = outdated.join(ef.screened.select("space_id", "letter"), "space_id").select(
        "letter", "entity_id", "space_id", F.lit("outdated_listing").alias("rule"), F.col("history_total").alias("value"), F.lit("flag").alias("action")
    )
    findings = space_findings.unionByName(_entity_findings(entity_findings)).unionByName(double).unionByName(outdated)
    all_rejects = rejects.unionByName(m2o_rejects).unionByName(dropped_props)
    return CommercialRun(
        ef.period, ef, materialize(checked), all_rejects, findings, collapsed, read_table(spark, root, "snapshots"), read_table(spark, root, "properties"), geo
    )


def month_snapshot(run: CommercialRun) -> DataFrame:
    """The month's accepted entities as snapshot rows, with all history columns that the feed supplies."""
    keys = run.entities.withColumns(
        {
            "period": F.lit(run.period.first_day),
            "linked": F.col("realid").isNotNull(),
            "entity_size": F.col("size"),
            "rent": F.col("ask_rent"),
            "available": F.col("avail"),
        }
    )
    parts = []
    for letter in SECTORS:
        rows = Q.to_history_layout(keys.filter(F.col("letter") == letter), letter, run.period, also=("period", "letter", "entity_id", "property_id", "linked", "entity_size", "rent", "available"))
        parts.append(rows.drop("realid", "size", "avrent", "avail").withColumnsRenamed({"letter": "sector", "entity_size": "size", "rent": "avrent", "available": "avail"}))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def construction_snapshot(run: CommercialRun, earlier: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Snapshot rows of recently completed buildings that the property master has and the feed lacks.

    Buildings in ``earlier`` snapshots or in the survey history are not new. Those that
    later months would remove again as ineligible are left out. ``schema`` is that of the
    month's other snapshot rows, unless given.
    """
    known = materialize(M.suppress_known_buildings(run.master, run.feed.linked.history))
    decided = earlier.select("sector", "property_id").unionByName(run.feed.linked.props.select(F.col("letter").alias("sector"), "property_id"))
    parts = []
    for letter in SECTORS:
        present = decided.filter(F.col("sector") == letter).select("property_id").distinct()
        admitted = M.select_new_construction(run.master, known, present, run.geo, letter, run.period).filter(F.col("reason").isNull())
        parts.append(M.synthesize_construction_rows(admitted, run.master, letter, run.period))
    rows = reduce(DataFrame.unionByName, parts).withColumns({"period": F.lit(run.period.first_day), "linked": F.lit(False)})
    types = {f.name: f.dataType for f in schema or month_snapshot(run).schema}
    rows = rows.select(*[F.col(c).cast(types[c]).alias(c) for c in rows.columns if c in types])
    eligible = M.admission_reason(rows, run.master).filter(F.col("reason").isNull()).select(*rows.columns)
    return first_per_key(eligible, ["sector", "entity_id"], ["property_id"])


def _earlier(run: CommercialRun) -> DataFrame:
    return run.snapshots.filter(F.col("period") < F.lit(run.period.first_day))


def snapshot_store(run: CommercialRun, out_root: str) -> VersionedTable:
    """The versioned snapshot store of the jobs that write to ``out_root``."""
    return VersionedTable(run.entities.sparkSession, f"{out_root}/snapshots", schema_of(month_snapshot(run)))


def write_commercial(run: CommercialRun, out_root: str) -> None:
    """Store the run: snapshot partitions, the full merged history per sector,
    history export per sector and metro, findings and rejects.

    Nothing is written when a stop condition fails. One new version of the
    snapshot store then takes the month, the delivered snapshots of earlier
    periods that it lacks, and the removal of past net-new entities that the
    property master no longer admits. Everything is derived from the delivered
    history and the stored snapshots up to the run's period, so writing a month
    again leaves the same contents."""
    listings = run.feed.spaces
    assert_constant_structurals(run.feed.linked.history)
    for letter in SECTORS:
        assert_can_write(store.stop_conditions(listings, run.feed.linked.history, letter))
    snapshots = snapshot_store(run, out_root)
    stored = snapshots.read()
    missing = _earlier(run).join(stored.select("sector", "period").distinct(), ["sector", "period"], "left_anti")
    failed = M.ineligible_rows(stored.unionByName(missing, allowMissingColumns=True), run.master, run.period)
    before = stored.filter(F.col("period") < F.lit(run.period.first_day)).unionByName(_earlier(run), allowMissingColumns=True)
    built = materialize(construction_snapshot(run, before))
    missing = missing.join(failed, failed.columns, "left_anti")
    month = month_snapshot(run).unionByName(built, allowMissingColumns=True)
    add_month(snapshots, month.unionByName(missing, allowMissingColumns=True), failed)
    snapshots = snapshots.read()
    for letter in SECTORS:
        merged = merge_sector(run.feed.linked.history, snapshots, letter, run.period)
        merged.write.mode("overwrite").parquet(f"{out_root}/merged_history/{letter}/{run.period}")
        rows = run.entities.filter(F.col("letter") == letter)
        Q.to_history_layout(rows, letter, run.period).write.mode("overwrite").parquet(f"{out_root}/history_layout/{letter}/{run.period}")
        export_src = rows.select(
            F.coalesce("realid", "entity_id").alias("realid"),
            F.coalesce("survdate", F.lit(run.period.fifteenth)).alias("survdate"),
            "metcode",
            "avail",
            F.col("ask_rent").alias("avrent"),
        )
        export, _ = store.export_layout(export_src)
        store.write_by_metro(export, f"{out_root}/history/{letter}/{run.period}")
    run.findings.write.mode("overwrite").parquet(f"{out_root}/findings/{run.period}")
    run.rejects.write.mode("overwrite").parquet(f"{out_root}/rejects/{run.period}")


COMMERCIAL_COLUMNS = [
    "sector", "entity_id", "realid", "property_id", "survdate", "metcode", "subid", "subtype", "size",
    "avail", "sublet", "ask_rent", "contract_rent", "expense", "tax", "commission", "free_months", "term_years", "basis",
]


def commercial_entities(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Accepted entity rows of the month for office, industrial and retail."""
    run = run_commercial(spark, root, period)
    return run.entities.withColumn("sector", F.col("letter")).select(*COMMERCIAL_COLUMNS)


def commercial_monthly_update(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD, output: str | None = None) -> DataFrame:
    """Full survey history of office, industrial and retail with the month merged into it.

    With ``output`` the run is also stored there (see ``write_commercial``), and
    the history comes from the snapshots stored there.
    """
    run = run_commercial(spark, root, period)
    if output:
        write_commercial(run, output)
        merged = {letter: spark.read.parquet(f"{output}/merged_history/{letter}/{run.period}") for letter in SECTORS}
    else:
        month = month_snapshot(run).unionByName(construction_snapshot(run, _earlier(run)), allowMissingColumns=True)
        snapshots = materialize(M.eligible_snapshots(_earlier(run).unionByName(month, allowMissingColumns=True), run.master, run.period))
        merged = {letter: merge_sector(run.feed.linked.history, snapshots, letter, run.period) for letter in SECTORS}
    return reduce(DataFrame.unionByName, [rows.withColumn("sector", F.lit(letter)) for letter, rows in merged.items()])


def history_layout_projection(spark: SparkSession, root: str, sector_letter: str = "O", period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """The month's accepted entities of one sector in that sector's history columns."""
    run = run_commercial(spark, root, period)
    return Q.to_history_layout(run.entities, sector_letter.upper(), run.period)


def _checked(spark: SparkSession, root: str, period) -> tuple[CommercialRun, DataFrame]:
    ef = entity_feed(spark, root, period)
    spaces, _ = eligible_spaces(ef, read_table(spark, root, "geo"))
    e, _, _ = entity_rows(ef, materialize(spaces))
    run = CommercialRun(ef.period, ef, materialize(e), spaces.limit(0), spaces.limit(0), spaces.limit(0))
    return run, run.entities


def check_cross_fields(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Cross-field findings per entity (availability caps and inconsistent prices)."""
    _, e = _checked(spark, root, period)
    return Q.check_cross_fields(e)[1]


def check_ranges(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Entity values outside their learned bounds (flag only)."""
    run, e = _checked(spark, root, period)
    return Q.check_ranges(e, run.feed.ranges)


def check_structure(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Structural disagreements of linked entities with their newest history row."""
    run, e = _checked(spark, root, period)
    return Q.check_structure(e, Q.newest_history(run.feed.linked.newest))[1]


def check_size_totals(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Entities dropped for retail parts missing the total or unexplained availability."""
    run, e = _checked(spark, root, period)
    return Q.check_size_totals(e, Q.newest_history(run.feed.linked.newest))[1]


def check_drift(spark: SparkSession, root: str, period: "Period | str" = DEFAULT_PERIOD) -> DataFrame:
    """Entity metrics that moved too fast since their last history observation."""
    run, e = _checked(spark, root, period)
    history = run.feed.linked.history
    latest = H.latest_observation(H.sentinel_to_null(history), ("avail", "avrent", "op_exp", "re_tax", "lse_term", "g_n"), text_metrics=("g_n",))
    return Q.check_drift(e, latest, run.period)[1]
