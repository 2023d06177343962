"""Scores texts with a probabilistic suffix tree over words.

The chance of each word depends on the longest run of words before it that the tree
keeps as a context. A context of any length is kept if words follow it repeatedly, if
these differ from what follows the next shorter one, and if that one is kept. Words
that rarely or never follow a context share what is left of its chances, in proportion
to their chances after the shorter context and finally to their smoothed frequency.

The tree grows with the corpus, so it is a Spark table, made one context length after
another. Tasks hold only parts of bounded size: the most frequent words and entries,
which save joins, and bit filters, which tell most of what the tables lack.
"""

from __future__ import annotations

import gc
import time
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.words import NON_SPACE, Words, find_words, mix, running_sums, slices, span_hashes, texts_of
from rentscope.sources.tables import materialize

#: Share of all tokens from which on a word's frequency is looked up in the tasks; others are joined.
FREQUENT_SHARE = 1e-6
#: Entries of the tree that are looked up in the tasks; others are joined.
LOOKED_UP = 1 << 20
#: Times that a word must follow a context to have a chance of its own there; fewer say little about other texts.
MIN_FOLLOWING = 5
#: Divergence (natural logarithm) from the next shorter context that a context must show.
MIN_DIVERGENCE = 0.01
#: Observations that the next shorter context counts for, and those taken off each count for luck.
PRIOR = 10.0
DISCOUNT = 1.0
#: Rows up to which one task joins the tables of a level; larger tables are shuffled.
ROWS_IN_ONE_TASK = 500_000

#: Stands for the end of a text; UTF-8 never uses this byte.
LAST_WORD = bytes([0xFD])
_COUNT_BYTES = 8_000_000
#: Tokens of the corpus for each group in which runs are counted.
_GROUP_TOKENS = 1_000_000
#: Tokens of the corpus for each group in which rare words and entries are looked up.
_ASKED_TOKENS = 4_000_000
#: Bytes of text whose documents ask for each rare word or entry once.
_BLOCK_BYTES = 4_000_000
#: Words of 64 bits that a filter has at most.
_SLOTS = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)

_SUMS = pa.schema([("block", pa.int64()), ("texts", pa.binary()), ("sums", pa.binary()), ("doc_id", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64()))])
_ASKED = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("times", pa.binary()), *list(_SUMS)[1:]])


class CommonWords:
    """The frequent words in the order of their hashes, with their number and chance."""

    def __init__(self, words: pa.Array, counts: np.ndarray, tokens: int, distinct: int) -> None:
        hashes = _hashes(words)
        order = np.argsort(hashes)
        self.hashes, self.counts = hashes[order], counts[order]
        self.chances = (self.counts + 0.5) / (tokens + 0.5 * (distinct + 1))
        self.last = int(np.flatnonzero(self.hashes == _hashes(pa.array([LAST_WORD])))[0])

    def numbers(self, words: Words) -> np.ndarray:
        """The number of every word and text end, or -1."""
        at = np.minimum(np.searchsorted(self.hashes, words.hashes), len(self.hashes) - 1)
        number = np.full(len(at) + len(words.first) - 1, self.last)
        number[np.arange(len(at)) + words.text] = np.where(self.hashes[at] == words.hashes, at, -1)
        return number


class BitFilter:
    """Tells which keys a table may have: all that it has, and by chance a few others. Each sets two bits; the size is bounded."""

    def __init__(self, keys: DataFrame, rows: int) -> None:
        """``keys`` has the column ``key`` and so many ``rows``."""
        self.last = min(_SLOTS, 1 << (rows // 4).bit_length()) - 1
        bit = lambda at: F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {at}) & 63 as int))")
        slot = F.col("key").bitwiseAND(F.lit(self.last))
        table = keys.groupBy(slot.alias("slot")).agg(F.bit_or(bit(40).bitwiseOR(bit(46))).alias("bits")).toArrow()
        self.bits = np.zeros(self.last + 1, np.uint64)
        self.bits[table["slot"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        bits = self.bits[keys & np.uint64(self.last)]
        return (bits >> (keys >> np.uint64(40) & np.uint64(63)) & (bits >> (keys >> np.uint64(46) & np.uint64(63))) & np.uint64(1)).astype(bool)


def _gathered(table: DataFrame, rows: int) -> DataFrame:
    """A table of few rows in one partition: merging such tables needs no shuffle."""
    return table.coalesce(1) if rows <= ROWS_IN_ONE_TASK else table


def _merge(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Joins without a broadcast, which would take a level's tables through the driver, again for every level."""
    return left.join(right.hint("merge"), on, how)


def _without_estimate(table: DataFrame) -> DataFrame:
    """The same rows without the size that Spark expects of them.

    Spark multiplies the sizes of joined tables and keeps the product in a checkpoint.
    Each level joins the last one several times, so after some ten levels these numbers
    alone would fill the driver's memory.
    """
    spark, rows = table.sparkSession, table._jdf
    return DataFrame(spark._jsparkSession.createDataFrame(rows.toJavaRDD(), rows.schema()), spark)


def _release(table: DataFrame) -> None:
    """Lets Spark delete shuffles and checkpoints that nothing uses any more: it does so only after Python and then the JVM have collected garbage."""
    gc.collect()
    # The JVM hears only once a second what Python has collected; before that its own collection would free nothing.
    time.sleep(1.2)
    table.sparkSession.sparkContext._jvm.System.gc()


def _before(runs: np.ndarray) -> np.ndarray:
    """For each position the run that ends one word earlier."""
    return np.concatenate([runs[:1], runs[:-1]])


def _longer(runs: np.ndarray) -> np.ndarray:
    """Hashes of the runs with one more word before them: a run is known by its two parts that lack one end."""
    return mix(_before(runs) * _ODD + runs)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and text end, and how many words of its text stand before it."""
    counts = words.counts() + 1
    hashes = np.full(counts.sum(), _hashes(pa.array([LAST_WORD]))[0])
    hashes[np.arange(len(words.hashes)) + words.text] = words.hashes
    return hashes, np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)


def _read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in slices(batches, size=_COUNT_BYTES):
        # Words are found in smaller slices, which takes a fraction of the memory; their hashes are counted together.
        parts = [_tokens(find_words(texts_of(part.column("text")), NON_SPACE)) for part in slices(iter([batch]))]
        yield np.concatenate([hashes for hashes, _ in parts]), np.concatenate([place for _, place in parts])


def _read_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in batch.column("tokens"):
            hashes = np.frombuffer(row.as_buffer(), np.uint64)
            at = np.arange(len(hashes))
            yield hashes, at - np.maximum.accumulate(np.where(hashes == 0, at, -1)) - 1


def _repeated(texts: DataFrame, pairs: BitFilter) -> DataFrame:
    """The tokens that stand in repeated pairs; a zero is wherever others are left out or a pair is not repeated."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, place in _read_texts(batches):
            joined = (place > 0) & pairs(_longer(hashes))
            kept = np.flatnonzero(joined | np.append(joined[1:], False))
            out = np.insert(hashes[kept], np.flatnonzero(~joined[kept]), 0)
            yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["tokens"])

    return texts.mapInArrow(run, "tokens binary")


def count_runs(source: DataFrame, read: Callable, size: int, wanted: Callable, groups: int) -> DataFrame:
    """Runs of ``size`` words that occur MIN_FOLLOWING times: ``key``, ``context`` (without the last word), ``shorter`` (without the first) and ``n``."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, place in read(batches):
            inner = runs
            for _ in range(size - 2):
                inner, runs = runs, _longer(runs)
            at = np.flatnonzero(place >= size - 1)
            context, shorter = _before(runs)[at], runs[at]
            chosen = wanted(context, shorter, inner[at])
            context, shorter = context[chosen], shorter[chosen]
            key, first, n = np.unique(mix(context * _ODD + shorter), return_index=True, return_counts=True)
            group = (key >> np.uint64(20)) % np.uint64(groups)
            # Runs of one context side by side: repeated hashes take less room in the shuffle.
            order = np.lexsort((context[first], group))
            cuts = np.searchsorted(group[order], np.arange(groups + 1, dtype=np.uint64))
            parts = [(g, order[a:b]) for g, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
            blobs = [pa.array([x[i].tobytes() for _, i in parts], pa.binary()) for x in (context[first], shorter[first], n.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([pa.array([g for g, _ in parts], pa.int32()), *blobs], ["part", "context", "shorter", "n"])

    def add(table: pa.Table) -> pa.Table:
        context, shorter, n = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("context", np.uint64), ("shorter", np.uint64), ("n", np.int32)))
        key, first, of = np.unique(mix(context * _ODD + shorter), return_index=True, return_inverse=True)
        total = np.bincount(of, n, len(key)).astype(np.int64)
        often = total >= MIN_FOLLOWING
        return pa.table({"key": key[often].view(np.int64), "context": context[first][often].view(np.int64), "shorter": shorter[first][often].view(np.int64), "n": total[often]})

    dealt = source.mapInArrow(deal, "part int, context binary, shorter binary, n binary")
    return dealt.groupBy("part").applyInArrow(add, "key long, context long, shorter long, n long")


def add_level(runs: DataFrame, shorter: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keeps the contexts that diverge from the next shorter one, and smooths what follows them.

    ``shorter`` has ``key``, ``n`` and ``chance`` (null behind contexts that are not
    kept) of all runs with one word less. Returns the same for ``runs``, and the
    entries of the tree: ``key``, ``value`` and ``n``. An entry for a context, under its
    inverted key, is the factor (log10) for whatever follows it; one for a run is what
    its last word has beyond that.
    """
    known = _merge(runs, shorter.select(F.col("key").alias("context"), F.col("n").alias("total")), "context")
    known = _merge(known, shorter.where("chance is not null").select(F.col("key").alias("shorter"), F.pow(F.lit(10.0), "chance").alias("before")), "shorter")
    known = known.withColumn("after", (F.col("n") - DISCOUNT + PRIOR * F.col("before")) / (F.col("total") + PRIOR))
    left = lambda name: F.greatest(1 - F.sum(name), F.lit(1e-9))
    contexts = known.groupBy("context").agg(F.first("total").alias("total"), left("after").alias("left"), (left("after") / left("before")).alias("rest"), F.sum(F.col("after") * F.log(F.col("after") / F.col("before"))).alias("gain"))
    contexts = materialize(contexts.where(F.col("gain") + F.col("left") * F.log("rest") >= MIN_DIVERGENCE).select("context", "total", F.log10("rest").alias("rest")))
    kept = _merge(known.drop("total"), contexts.drop("total"), "context").select("key", F.log10("after").alias("chance"), (F.log10(F.col("after") / F.col("before")) - F.col("rest")).alias("value"))
    level = materialize(_without_estimate(_merge(runs.select("key", "n"), kept, "key", "left")))
    entries = level.where("chance is not null").select("key", "value", "n").unionByName(contexts.select(F.bitwise_not("context").alias("key"), F.col("rest").alias("value"), F.col("total").alias("n")))
    return level, entries


def learn_tree(texts: DataFrame, words: DataFrame, tokens: int, distinct: int) -> tuple[DataFrame, int, int]:
    """Grows the tree from all texts where ``learnt`` is true, until no longer context is kept.

    Returns its entries (see :func:`add_level`), their number and that of the words in its longest runs.
    """
    level = materialize(_with_chances(words.where(F.col("n") >= MIN_FOLLOWING), tokens, distinct))
    source, read, size, groups = texts.where("learnt").select("text"), _read_texts, 2, tokens // _GROUP_TOKENS + 1
    rows = level.count()
    level = _gathered(level, rows)
    often, found, total = BitFilter(level, rows), [], 0
    wanted = lambda context, shorter, inner, often=often: often(context) & often(shorter)
    while True:
        runs = materialize(count_runs(source, read, size, wanted, groups))
        rows = runs.count()
        level, entries = add_level(_gathered(runs, rows), level)
        level = _gathered(level, rows)
        kept_rows = entries.count()
        if not kept_rows:
            return materialize(reduce(DataFrame.unionByName, found, entries)), total, size - 1
        entries = _gathered(entries, kept_rows)
        found.append(entries)
        total += kept_rows
        often, kept = BitFilter(level, rows), BitFilter(entries, kept_rows)
        _release(level)
        if size == 2:
            source, read = materialize(_repeated(source, often)), _read_repeated
        # A run counts if its last word may get a chance, or if it may be a context itself.
        wanted = lambda context, shorter, inner, often=often, kept=kept: often(shorter) & (often(context) & kept(shorter) | kept(~inner))
        size += 1


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (bytes, A-Z in lower case) and ``n``, its number in documents where ``learnt`` is true; one last word for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(texts_of(batch.column("text")), NON_SPACE)
            learnt = batch.column("learnt").to_numpy(zero_copy_only=False)
            _, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
            counts = np.bincount(word, learnt[words.text], len(first)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([words.strings(first), pa.array(counts)], ["word", "n"])
            yield pa.RecordBatch.from_arrays([pa.array([LAST_WORD]), pa.array([int(learnt.sum())])], ["word", "n"])

    return docs.select("text", "learnt").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _hashes(words: pa.Array) -> np.ndarray:
    texts = texts_of(words)
    return span_hashes(running_sums(texts.data), texts.bounds[:-1], texts.bounds[1:])


def _with_chances(words: DataFrame, tokens: int, distinct: int) -> DataFrame:
    """``key`` (hash), ``n`` and ``chance`` (log10 of the smoothed frequency) of the words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_hashes(batch.column("word")).view(np.int64)), batch.column("n")], ["key", "n"])

    keys = words.select("word", "n").mapInArrow(hashed, "key long, n long")
    return keys.withColumn("chance", F.log10((F.col("n") + 0.5) / (tokens + 0.5 * (distinct + 1))))


def _packed(numbers: np.ndarray) -> bytes:
    """Natural numbers in as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max()))).tobytes()


def _unpacked(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // size}")


def _look_up(docs: DataFrame, common: CommonWords, entries: DataFrame, rows: int, longest: int, groups: int) -> DataFrame:
    """Sums over blocks of documents without their rare words and the rarer entries of the tree.

    The ``keys`` of these follow in rows of their own, dealt to ``groups`` by
    :func:`_part`: each key once for a block, with how many ``times`` it counts there and
    the ``texts`` it counts for.
    """
    may_have = BitFilter(entries, rows)
    sizes = entries.groupBy("n").count().orderBy(F.desc("n")).toArrow()
    fitting = int(np.searchsorted(np.cumsum(sizes["count"].to_numpy()), LOOKED_UP, "right"))
    least = sizes["n"][fitting - 1].as_py() if fitting else None
    table = entries.where(F.col("n") >= F.lit(least)).select("key", "value").toArrow()
    keys, values = _sorted(table["key"], table["value"])

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        words = find_words(texts_of(batch.column("text")), NON_SPACE)
        number, (hashes, place) = common.numbers(words), _tokens(words)
        runs = hashes
        text = np.repeat(np.arange(batch.num_rows, dtype=np.int32), words.counts() + 1)
        base = np.where(number >= 0, np.log10(common.chances[number]), 0)
        known = (number >= 0) & (common.counts[number] > 0)
        rare, open_ = np.flatnonzero(number < 0), np.arange(len(number))
        asked, at = [hashes[rare]], [text[rare]]
        for size in range(2, longest + 1):
            open_ = open_[place[open_] >= size - 1]
            context = ~runs[open_ - 1]
            there = may_have(context)
            open_, context = open_[there], context[there]
            runs = _longer(runs)
            own = runs[open_]
            there = may_have(own)
            asked += [context, own[there]]
            at += [text[open_], text[open_[there]]]
        sums = np.stack([np.bincount(text, x, batch.num_rows) for x in (known, base, base)])
        return np.concatenate(asked), np.concatenate(at), sums, words.counts() + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slices(batches, size=_BLOCK_BYTES):
            found, done = [], 0
            for batch in slices(iter([block])):
                asked, at, sums, counts = read(batch)
                found.append((asked, at + np.int32(done), sums, counts))
                done += batch.num_rows
            key, text, sums, counts = (np.concatenate(x, axis=-1) for x in zip(*found))
            del found
            order = np.argsort(key)
            key, text = key[order], text[order]
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
            key, times = key[first], np.diff(np.append(first, len(key)))
            near = np.searchsorted(keys, key)
            here = keys[near] == key
            sums[2] += np.bincount(text, np.repeat(np.where(here, values[near], 0), times), done)

            text, key, times = text[np.repeat(~here, times)], key[~here], times[~here]
            ends = np.append(0, np.cumsum(times))
            cuts = np.searchsorted(_part(key, groups), np.arange(groups + 1, dtype=np.uint64))
            parts = [(g, a, b) for g, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
            number = block.column("row")[0].as_py()
            asked = [{"part": g, "block": number, "keys": key[a:b].tobytes(), "times": _packed(times[a:b]), "texts": _packed(text[ends[a] : ends[b]])} for g, a, b in parts]
            own = {"part": number % groups, "block": number, "sums": sums.tobytes(), "doc_id": block.column("doc_id").to_pylist(), "n_tokens": counts.tolist()}
            yield pa.RecordBatch.from_pylist([own, *asked], _ASKED)

    schema = "part int, block long, keys binary, times binary, texts binary, sums binary, doc_id array<long>, n_tokens array<long>"
    return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(run, schema)


def _part(key: np.ndarray, groups: int) -> np.ndarray:
    """Deals keys to so many groups, in their order."""
    return (key >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)


def _sorted(key: pa.ChunkedArray, *columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Keys in their order and what belongs to them; a last key stands behind all others, with zeros."""
    keys = key.to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return [np.append(keys[order], np.uint64(2**64 - 1)), *(np.append(x.to_numpy()[order], 0.0) for x in columns)]


def _answer(asked: pa.Table, table: pa.Table) -> pa.Table:
    """Sums over the texts of each block for the keys of one group; the blocks' own rows stay."""
    keys, *columns = _sorted(table["key"], table["known"], table["base"], table["value"])
    out = []
    for row in asked.to_pylist():
        if row["keys"] is not None:
            key = np.frombuffer(row["keys"], np.uint64)
            times = _unpacked(row["times"], len(key))
            near = np.searchsorted(keys, key)
            here = keys[near] == key
            text = _unpacked(row["texts"], int(times.sum()))
            sums = np.stack([np.bincount(text, np.repeat(np.where(here, x[near], 0), times)) for x in columns])
            touched = np.flatnonzero(sums.any(axis=0))
            if not len(touched):
                continue
            row |= {"texts": _packed(touched), "sums": sums[:, touched].tobytes()}
        out.append({name: row[name] for name in _SUMS.names})
    return pa.Table.from_pylist(out, _SUMS)


def _add_up(parts: pa.Table) -> pa.Table:
    """The documents of one block with all their sums."""
    rows = parts.to_pylist()
    own = next(row for row in rows if row["doc_id"] is not None)
    sums = np.frombuffer(own["sums"]).reshape(3, -1).copy()
    for row in rows:
        if row is not own:
            more = np.frombuffer(row["sums"]).reshape(3, -1)
            sums[:, _unpacked(row["texts"], more.shape[1])] += more
    return pa.table({"doc_id": pa.array(own["doc_id"], pa.int64()), "n_tokens": pa.array(own["n_tokens"], pa.int64()), "n_known": sums[0].astype(np.int64), "base_score": sums[1], "score": sums[2]})


def score_texts(docs: DataFrame) -> DataFrame:
    """log10 of the chance of every whole text under a suffix tree learnt from the documents that are not held out.

    Words are runs of anything but ASCII white space, A-Z in lower case; the end of
    each text counts as one more token. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that the learnt documents contain), ``train_tokens``,
    ``base_score`` (the same under smoothed word frequencies alone) and ``score``. A
    null or empty text has only its end. Rows that repeat count each.
    """
    aside = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    texts = docs.select("doc_id", "text", (~aside).alias("learnt"))
    words = materialize(count_words(texts))
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    frequent = (F.col("n") >= FREQUENT_SHARE * tokens) & (F.col("n") > 0) | (F.col("word") == F.lit(LAST_WORD))
    table = words.where(frequent).toArrow().combine_chunks()
    if not len(table):  # no documents
        table = pa.table({"word": pa.array([LAST_WORD]), "n": pa.array([0])})
    common = CommonWords(table["word"].chunk(0), table["n"].to_numpy(), tokens, distinct)
    entries, rows, longest = learn_tree(texts, words, tokens, distinct)
    _release(entries)
    groups = tokens // _ASKED_TOKENS + 1
    found = _look_up(texts, common, entries, rows, longest, groups)

    # Words and entries are both known by their hashes, so one table answers for what the tasks did not look up.
    rare = _with_chances(words.where(~frequent), tokens, distinct).select("key", (F.col("n") > 0).cast("double").alias("known"), F.col("chance").alias("base"), F.col("chance").alias("value"))
    table = rare.unionByName(entries.select("key", F.lit(0.0).alias("known"), F.lit(0.0).alias("base"), "value"))
    table = table.withColumn("part", F.shiftright(F.shiftrightunsigned("key", 32) * groups, 32).cast("int"))
    answers = found.groupBy("part").cogroup(table.groupBy("part")).applyInArrow(_answer, "block long, texts binary, sums binary, doc_id array<long>, n_tokens array<long>")
    sums = answers.groupBy("block").applyInArrow(_add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return sums.select("doc_id", aside.alias("held_out"), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
