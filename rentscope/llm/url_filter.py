"""Accepts or rejects URLs by rules, and all others by two character models.

URLs that a rule decides are the examples: one variable-order Markov model learns
the accepted ones, one the rejected ones. The difference of their log-likelihoods
per character, against a threshold set on examples that neither model has seen,
decides the URLs without a rule.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.sources.tables import materialize

#: Characters of context at most.
ORDER = 5
#: Sequences with a smaller share of all characters are left to shorter contexts; so each class keeps (ORDER + 1) / SHARE at most.
SHARE = 1e-5
#: Share of each prediction that comes from the next shorter context.
SHORTER = 0.1
#: Sequences that a task counts before it passes them on.
_FLUSH = 500_000
_START, _END = "\x02", "\x03"


@dataclass(frozen=True)
class Rule:
    """Decides URLs whose host is ``host`` or below it and whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith("." + self.host)) & F.col("path").startswith(self.path)


@dataclass
class CharacterModel:
    """Counts of each context with the next character, and of each context."""

    counts: dict[str, int]
    totals: Counter[str] = field(init=False)

    def __post_init__(self) -> None:
        self.totals = Counter()
        for sequence, count in self.counts.items():
            self.totals[sequence[:-1]] += count

    def log_chance(self, sequence: str) -> float:
        """Log-probability of the last character after those before it.

        Every context leaves the same share to the next shorter one, so what neither
        class has seen speaks for neither, however many examples each has.
        """
        chance = 1 / 256
        for k in range(len(sequence) - 1, -1, -1):
            total = self.totals.get(sequence[k:-1], 0)
            if not total:
                break
            chance = (1 - SHORTER) * self.counts.get(sequence[k:], 0) / total + SHORTER * chance
        return math.log(chance)


@dataclass
class UrlModel:
    """Models of accepted and rejected URLs, and the difference from which on a URL is accepted."""

    allow: CharacterModel
    block: CharacterModel
    threshold: float = 0.0

    def difference(self, text: str, known: dict[str, float]) -> float:
        """Log-likelihood as accepted less that as rejected, per character; ``known`` keeps parts for later calls."""
        total = 0.0
        for sequence in sequences(text):
            if (part := known.get(sequence)) is None:
                part = known[sequence] = self.allow.log_chance(sequence) - self.block.log_chance(sequence)
            total += part
        return total / (len(text) + 1)


def sequences(text: str) -> Iterator[str]:
    """Every character, and the end, behind its longest context."""
    padded = _START + text.lower() + _END
    return (padded[max(0, i - ORDER) : i + 1] for i in range(1, len(padded)))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both are empty for null and without ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    host = part(r"(?s)^.*?://([^/?#]*)")
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(r"(?s)^.*?://[^/?#]*([^?#]*)")


def _decided(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    host, path = split_url(F.col("url"))
    longest = sorted(rules, key=lambda r: -len(r.host + r.path))
    choose = lambda value: reduce(lambda rest, r: F.when(r.fits(), value(r)).otherwise(rest), reversed(longest), F.lit(None).cast("string"))
    found = pages.select("page_id", host.alias("host"), path.alias("path"))
    return found.select("*", choose(lambda r: r.host + r.path).alias("rule"), choose(lambda r: r.verdict).alias("verdict"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts every sequence of up to ORDER + 1 characters by class."""
    counts: Counter[tuple[str, str]] = Counter()

    def flush() -> pa.RecordBatch:
        keys = list(counts)
        out = pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()), pa.array(counts.values(), pa.int64())], ["verdict", "sequence", "n"])
        counts.clear()
        return out

    for batch in batches:
        for verdict, text in zip(batch.column("verdict").to_pylist(), batch.column("text").to_pylist()):
            counts.update((verdict, s[k:]) for s in sequences(text) for k in range(len(s)))
            if len(counts) > _FLUSH:
                yield flush()
    yield flush()


def learn(examples: DataFrame) -> UrlModel:
    """Fits both models to the columns ``text`` and ``verdict`` (allow or block).

    All examples count. A tenth of them, by hash, only sets the threshold at which
    the two kinds of errors are rarest together.
    """
    aside = F.pmod(F.xxhash64("text"), F.lit(10)) == 0
    counts = examples.where(~aside).mapInArrow(_count, "verdict string, sequence string, n long").groupBy("verdict", "sequence").agg(F.sum("n").alias("n"))
    counts = materialize(counts)
    totals = counts.where(F.length("sequence") == 1).groupBy("verdict").agg(F.sum("n").alias("total"))
    rows = counts.join(F.broadcast(totals), "verdict").where(F.col("n") >= SHARE * F.col("total")).collect()
    model = UrlModel(*(CharacterModel({r["sequence"]: r["n"] for r in rows if r["verdict"] == verdict}) for verdict in ("allow", "block")))

    found = _differences(examples.where(aside), "text string, verdict string", model)
    steps = found.groupBy(F.round("difference", 2).alias("step")).agg(F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block")).where("step is not null").orderBy("step").collect()
    all_allow, all_block = max(1, sum(s["allow"] for s in steps)), max(1, sum(s["block"] for s in steps))
    lost, stopped, best = 0.0, 0.0, (0.0, 0.0)
    for step, after in pairwise(steps):
        lost, stopped = lost + step["allow"] / all_allow, stopped + step["block"] / all_block
        best = max(best, (stopped - lost, (step["step"] + after["step"]) / 2))
    model.threshold = best[1]
    return model


def _differences(rows: DataFrame, schema: str, model: UrlModel) -> DataFrame:
    """Adds the column ``difference`` for the column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            values = []
            for text in batch.column("text").to_pylist():
                values.append(model.difference(text, known))
                if len(known) > _FLUSH:
                    known.clear()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.float64())], [*batch.schema.names, "difference"])

    return rows.mapInArrow(run, schema + ", difference double")


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Verdict for every page by its ``url``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, else null),
    ``verdict`` (allow or block) and ``difference`` (of the models, per character). A
    null URL, or one without ``://``, has an empty host and path and fits no rule; like
    any other URL without a rule it is decided by the models. Without examples of
    either kind the models favour nothing and the URL is allowed.
    """
    decided = _decided(pages, rules).withColumn("text", F.concat("host", "path"))
    model = learn(decided.where("verdict is not null").select("text", "verdict"))
    scored = _differences(decided, "page_id long, host string, path string, rule string, verdict string, text string", model)
    chosen = F.when(F.col("difference") >= model.threshold, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", chosen).alias("verdict"), "difference")
