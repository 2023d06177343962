"""What the survey history shows of each market by quarter, and which of its buildings stand where a property stands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.contracts import SIZE_COLUMN
from rentscope.functions.dates import reporting_period
from rentscope.operators import history as H
from rentscope.sources.tables import read_table

#: Quarters for which a survey counts, its own included.
QUARTERS_VALID = 4
MARKET = ["sector", "metcode", "quarter"]


def market_trend(history: DataFrame) -> DataFrame:
    """Buildings, vacancy, rent and rent growth per sector, metro and quarter.

    A building counts with its newest known availability, and with its newest known rent,
    of the quarter and the three before. Growth compares the mean rents of buildings with
    a rent now and in the market's row a year earlier.
    """
    rows = H.sentinel_to_null(history)
    size = F.lit(None).cast("double")
    for letter, column in SIZE_COLUMN.items():
        size = F.when(F.col("sector") == letter, F.col(column)).otherwise(size)
    rows = rows.select("sector", "metcode", "realid", "survdate", "avail", "avrent", size.alias("size"), F.trunc(reporting_period("survdate"), "quarter").alias("quarter"))
    newest = lambda value, *more: F.max(F.when(F.col(value).isNotNull(), F.struct("survdate", value, *more))).alias(value)
    surveyed = rows.filter("metcode is not null and survdate is not null and (avail is not null or avrent is not null)")
    own = surveyed.groupBy(*MARKET, "realid").agg(newest("avail", "size"), newest("avrent"))
    own = own.select(
        *MARKET, "realid", (F.year("quarter") * 4 + F.quarter("quarter")).alias("number"),
        F.when(F.col("avail").isNotNull(), F.struct("avail.avail", "avail.size")).alias("space"), F.col("avrent.avrent").alias("rent"),
    )
    last = rows.agg(F.max("quarter").alias("last"))
    # At most one row a quarter is left of a building, so windows over buildings stay small.
    building = Window.partitionBy("sector", "metcode", "realid").orderBy("number")
    # A building also counts in later quarters without a survey, while its last one is valid.
    quarters = F.least(F.lit(QUARTERS_VALID), F.lead("number").over(building) - F.col("number"))
    spread = own.withColumn("quarters", quarters).select("*", F.explode(F.sequence(F.lit(0), F.col("quarters") - 1)).alias("later"))
    spread = spread.withColumns({"quarter": F.add_months("quarter", 3 * F.col("later")), "number": F.col("number") + F.col("later")})
    # One row, so it can go to every task.
    spread = spread.join(F.broadcast(last), F.col("quarter") <= F.col("last"))
    valid = lambda value, ago=0: F.last(F.when(F.col("later") == 0, F.col(value)), ignorenulls=True).over(building.rangeBetween(1 - QUARTERS_VALID - ago, -ago))
    now = spread.select("sector", "metcode", "realid", "quarter", valid("space").alias("space"), valid("rent").alias("rent"), valid("rent", 4).alias("then"))
    # Rows without a sector or an id may be of different buildings, so they show no growth.
    then = F.when(F.col("sector").isNotNull() & F.col("realid").isNotNull(), F.col("then")).alias("then")
    now = now.select(*MARKET, "space.*", "rent", then)
    sized = F.col("size") > 0
    return (
        now.groupBy(*MARKET)
        .agg(
            F.count("*").alias("buildings"),
            F.try_divide(F.sum(F.when(sized, F.col("avail"))), F.sum(F.when(sized, F.col("size")))).alias("vacancy"),
            F.avg("rent").alias("rent"),
            (F.try_divide(F.avg(F.when(F.col("then").isNotNull(), F.col("rent"))), F.avg(F.when(F.col("rent").isNotNull(), F.col("then")))) - 1).alias("rent_change"),
        )
    )


def market_quarterly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Vacancy, asking rent and rent growth of every market in every quarter."""
    return market_trend(read_table(spark, root, "survey_history"))


MARKET_QUARTERLY_TREND_SQL = """
with h as (select distinct sector, metcode, realid, survdate, nullif(avail, -1) avail, nullif(avrent, -1) avrent,
    nullif(case sector when 'O' then size when 'I' then ind_size when 'R' then tot_size end, -1) size,
    date_trunc('quarter', survdate + (case when day(survdate) > 15 then interval 1 month else interval 0 month end))::date q from survey_history),
quarters as (select distinct (q + to_months(3 * i))::date as quarter from h, range(4) t(i) where q + to_months(3 * i) <= (select max(q) from h)),
w as (select quarter, h.* from quarters join h on q <= quarter and q > quarter - interval 12 month where metcode is not null),
a as (select * from w where avail is not null qualify row_number() over (partition by sector, metcode, quarter, realid
    order by survdate desc, avail desc, size desc nulls last) = 1),
r as (select * from w where avrent is not null qualify row_number() over (partition by sector, metcode, quarter, realid
    order by survdate desc, avrent desc) = 1),
b as (select sector, metcode, quarter, realid, a.avail, a.size, r.avrent rent from a full join r using (sector, metcode, quarter, realid)),
c as (select b.*, t.rent before from b left join b t on t.sector = b.sector and t.metcode = b.metcode and t.realid = b.realid
    and t.quarter = b.quarter - interval 12 month)
select sector, metcode, quarter, count(*) buildings,
  sum(avail) filter (where size > 0) / nullif(sum(size) filter (where size > 0 and avail is not null), 0) vacancy, avg(rent) rent,
  avg(rent) filter (where before is not null) / nullif(avg(before) filter (where rent is not null), 0) - 1 rent_change
from c group by all
"""


#: Degrees by which a building's coordinates may differ from a property's.
SAME_PLACE = 0.003
_CELL = 0.01


def match_by_place(properties: DataFrame, history: DataFrame) -> DataFrame:
    """History buildings that stand where a property stands.

    A building stands where its newest survey has it. Both sides meet in cells of a
    grid, each property also in the cells next to it that lie within reach.
    """
    newest = history.groupBy("realid").agg(F.max("survdate").alias("survdate"))
    places = history.join(newest, ["realid", "survdate"]).groupBy("realid").agg(F.min(F.struct("x", "y", "propname")).alias("p")).select("realid", "p.*")
    cell = lambda c, by=0.0: F.floor((F.col(c) + by) / _CELL)
    reach = lambda c: F.explode(F.sequence(cell(c, -1.1 * SAME_PLACE), cell(c, 1.1 * SAME_PLACE)))
    near = properties.where("lon is not null and lat is not null").select("property_id", "name", "link_ids", "lon", "lat", reach("lon").alias("cx")).withColumn("cy", reach("lat"))
    close = lambda a, b: F.abs(F.round(F.col(a) - F.col(b), 6)) <= SAME_PLACE
    pairs = near.join(places.select("*", cell("x").alias("cx"), cell("y").alias("cy")), ["cx", "cy"]).where(close("lon", "x") & close("lat", "y"))
    listed = F.array_contains(F.transform(F.split("link_ids", ","), lambda entry: F.trim(entry)), F.col("realid"))
    return pairs.select("property_id", "realid", (F.lower(F.trim("name")) == F.lower(F.trim("propname"))).alias("same_name"), F.coalesce(listed, F.lit(False)).alias("listed"))


def match_buildings_by_place(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of properties and history buildings at one place, to confirm links and to propose missing ones."""
    return match_by_place(read_table(spark, root, "properties"), read_table(spark, root, "survey_history"))


MATCH_BUILDINGS_BY_PLACE_SQL = """
with h as (select realid, x, y, propname from survey_history qualify row_number() over (partition by realid order by survdate desc, x, y, propname) = 1)
select property_id, realid, lower(trim(name)) = lower(trim(propname)) same_name,
  coalesce(list_contains(list_transform(string_split(link_ids, ','), lambda e: trim(e)), realid), false) listed
from properties join h on abs(round(lon - x, 6)) <= 0.003 and abs(round(lat - y, 6)) <= 0.003
"""
