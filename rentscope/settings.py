"""Run settings shared by the jobs: the reporting period and sector presets."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Period:
    """A reporting month (Y, M).

    The survey window of period (Y, M) runs from the 16th of M-1 through the
    15th of M; the feed of the period is what was delivered in calendar month M.
    """

    year: int
    month: int

    @classmethod
    def parse(cls, value: "Period | str | tuple[int, int]") -> "Period":
        if isinstance(value, Period):
            return value
        if isinstance(value, tuple):
            return cls(int(value[0]), int(value[1]))
        y, m = str(value).split("-")[:2]
        return cls(int(y), int(m))

    @property
    def first_day(self) -> dt.date:
        return dt.date(self.year, self.month, 1)

    @property
    def fifteenth(self) -> dt.date:
        return dt.date(self.year, self.month, 15)

    def shift(self, months: int) -> "Period":
        idx = self.year * 12 + (self.month - 1) + months
        return Period(idx // 12, idx % 12 + 1)

    @property
    def window_start(self) -> dt.date:
        prev = self.shift(-1)
        return dt.date(prev.year, prev.month, 16)

    @property
    def window_end(self) -> dt.date:
        return self.fifteenth

    def last_day_after(self, months: int) -> dt.date:
        nxt = self.shift(months + 1)
        return nxt.first_day - dt.timedelta(days=1)

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


DEFAULT_PERIOD = Period(2022, 7)
# Learned ranges look back from a fixed anchor month.
RANGE_ANCHOR = Period(2022, 1)
# Live apartment surveys count from this date on.
APARTMENT_CUTOVER = dt.date(2022, 6, 1)


@dataclass(frozen=True)
class SectorPreset:
    """What belongs to one commercial sector."""

    letter: str
    name: str
    categories: tuple[str, ...]
    subcategories: tuple[str, ...]
    space_types: tuple[str, ...]
    use_size: str


# Sector presets: id letter, categories, subcategories and in-sector space types.
SECTORS: dict[str, SectorPreset] = {
    "O": SectorPreset(
        "O",
        "office",
        ("office", "government"),
        ("general", "office", "corporate_facility", "financial"),
        ("office",),
        "office_size",
    ),
    "I": SectorPreset(
        "I",
        "industrial",
        ("industrial", "life_science"),
        ("warehouse_distribution", "warehouse_office", "warehouse_flex"),
        ("industrial", "flex_r_and_d", "life_science"),
        "industrial_size",
    ),
    "R": SectorPreset(
        "R",
        "retail",
        ("retail",),
        (
            "neighborhood_grocery_anchor",
            "neighborhood_center",
            "strip_center_anchored",
            "strip_center",
            "community_specialty",
            "retail",
        ),
        ("retail",),
        "retail_size",
    ),
}

SECTOR_BY_NAME = {p.name: p for p in SECTORS.values()}


def sector(value: str) -> SectorPreset:
    """Look a sector up by letter (O, I, R) or name (office, ...)."""
    v = value.strip()
    if v.upper() in SECTORS:
        return SECTORS[v.upper()]
    return SECTOR_BY_NAME[v.lower()]
