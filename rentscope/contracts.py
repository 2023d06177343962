"""Column contracts of the commercial survey history, per sector.

Each sector's history has a fixed set of columns. Columns of other sectors are
present in the shared table but carry no data for the sector.
"""

from __future__ import annotations

from dataclasses import dataclass

# History columns every sector carries.
_COMMON = (
    "realid survdate metcode subid propname address city county state zip fipscode x y "
    "year month renov type2 op_exp re_tax free_re comm1 comm2 ti1 ti2 rnt_term source"
).split()

# Sector-specific history columns (office O, industrial I, retail R).
_BY_SECTOR = {
    "O": "flrs bldgs status surstat size avail sublet contig avrent c_rent lse_term g_n phase surv_yr surv_qtr".split(),
    "I": (
        "flrs bldgs status surstat ind_size off_size avail sublet contig c_rent lse_term phase "
        "docks ceil_avg lease_own"
    ).split(),
    "R": "type1 tot_size a_size n_size n_avail a_avail n_avrent a_avrent cam surv_yr surv_qtr".split(),
}

HISTORY_COLUMNS = {s: _COMMON + cols for s, cols in _BY_SECTOR.items()}

# Columns a history delivery must have before anything is written.
REQUIRED_HISTORY_COLUMNS = ("realid", "survdate", "metcode", "propname", "address", "city", "county", "state", "x", "y", "year")

# The building-size column of each sector's history.
SIZE_COLUMN = {"O": "size", "I": "ind_size", "R": "tot_size"}

# Text columns that must never be null in a sector's history.
PROFILE_REQUIRED = ("realid", "survdate", "metcode", "state", "type2")

# Text missing spellings in history files.
HISTORY_MISSING_TEXT = ("", "--", "None")



@dataclass(frozen=True)
class HistoryColumn:
    """What holds for one history column.

    ``winner`` says whose value stands when a survey and the history of its
    building disagree: ``history`` (the newest known value), ``feed`` (the newly
    delivered one, on all rows of the building) or ``survey`` (each row keeps its
    own). ``master`` is the same attribute in the property master. A delivered
    value below the row's column ``above`` replaces nothing there.
    """

    name: str
    type: str
    sign: str
    nulls: str
    range: str | None
    winner: str
    master: str | None
    above: str | None


# All history columns: type; sign of numbers; whether nulls are allowed; kind of learned range; who wins;
# column of the property master; column that a new value must exceed. '-' stands for none.
_CONTRACT = """
realid     string  -    no   -      survey   -               -
sector     string  -    no   -      survey   -               -
survdate   date    -    no   -      survey   -               -
metcode    string  -    no   -      history  metro           -
subid      double  pos  yes  -      history  submarket       -
propname   string  -    no   -      feed     name            -
address    string  -    no   -      feed     address         -
city       string  -    no   -      feed     city            -
county     string  -    no   -      feed     county          -
state      string  -    no   -      feed     state           -
zip        double  pos  no   -      feed     zip             -
fipscode   double  pos  no   -      feed     fips            -
x          double  neg  no   -      feed     lon             -
y          double  pos  no   -      feed     lat             -
year       double  pos  yes  min    history  year_built      -
month      double  pos  yes  -      history  month_built     -
renov      double  pos  yes  min    feed     year_renovated  year
flrs       double  pos  yes  -      history  floors          -
bldgs      double  pos  yes  -      history  buildings       -
type1      string  -    yes  -      feed     -               -
type2      string  -    no   -      feed     -               -
status     string  -    no   -      survey   -               -
surstat    string  -    no   -      survey   -               -
size       double  pos  no   1p99p  feed     -               -
ind_size   double  pos  no   1p99p  feed     -               -
off_size   double  pos  yes  -      feed     -               -
tot_size   double  pos  no   1p99p  feed     -               -
a_size     double  pos  yes  -      feed     -               -
n_size     double  pos  yes  -      feed     -               -
avail      double  pos  yes  -      survey   -               -
sublet     double  pos  yes  -      survey   -               -
contig     double  pos  yes  -      survey   -               -
avrent     double  pos  yes  1p99p  survey   -               -
c_rent     double  pos  yes  1p99p  survey   -               -
op_exp     double  pos  yes  1p99p  survey   -               -
re_tax     double  pos  yes  1p99p  survey   -               -
lse_term   double  pos  yes  1p99p  survey   -               -
free_re    double  pos  yes  max    survey   -               -
comm1      double  pos  yes  max    survey   -               -
comm2      double  pos  yes  max    survey   -               -
ti1        double  pos  yes  1p99p  survey   -               -
ti2        double  pos  yes  1p99p  survey   -               -
g_n        string  -    no   -      survey   -               -
rnt_term   string  -    yes  -      survey   -               -
phase      double  -    yes  -      survey   -               -
source     string  -    yes  -      survey   -               -
docks      double  pos  yes  -      feed     -               -
ceil_avg   double  pos  yes  -      feed     -               -
lease_own  string  -    yes  -      survey   -               -
cam        double  pos  yes  1p99p  survey   -               -
n_avail    double  pos  yes  -      survey   -               -
a_avail    double  pos  yes  -      survey   -               -
n_avrent   double  pos  yes  1p99p  survey   -               -
a_avrent   double  pos  yes  1p99p  survey   -               -
surv_yr    double  pos  no   -      survey   -               -
surv_qtr   double  pos  no   -      survey   -               -
"""

HISTORY_CONTRACT = {
    c.name: c for c in (HistoryColumn(*[None if i > 3 and x == "-" else x for i, x in enumerate(line.split())]) for line in _CONTRACT.strip().splitlines())
}


class StopCondition(RuntimeError):
    """Raised when a job must stop before writing anything."""
