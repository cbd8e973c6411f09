"""Periodic runs: stretches of a text that repeat the same few words again and again.

A run is a stretch of words in which words ``period`` apart are equal, at least four periods
and six words long, that no neighbouring word extends.  Its period is the smallest one.

Comparing every pair of places would find them in quadratic time.  Only some places are
compared instead, the same ones wherever the same words stand (a string synchronising set).
At scale w, a place is taken if the smallest hash among the w-word windows that start at it
or up to w words later belongs to the first or the last of them.  That depends on the next
2w words alone, and some place is taken in every w words, so two successive taken places with
equal next 2w words are one period apart.  Scales double from 4, and each finds the periods
from w up to 2w.  Windows inside a run of a quarter of their length or less have equal hashes
and would all be taken; they are left out, and periods below 4 are found by comparing each
word with the few before it.  Every period found is then extended word by word, so hashes
decide only which places are looked at.

Null and empty texts have no words and no runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from roadflow.llm.grams import mixed

REPEATS = 4  # periods in a run, at least; the search relies on no fewer
LEAST_WORDS = 6
FIRST_SCALE = 4
BLOCK_WORDS = 1 << 18  # words searched at once; a longer text is searched whole

RUNS = ArrayType(StructType().add("start", LongType()).add("length", LongType()).add("period", LongType()))
_FACTOR = 0x9E3779B97F4A7C15
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def _stretches(true: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], true, [False]])))
    return edges[::2], edges[1::2]


def _small_periods(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs (start, end, period) with a period below the first scale."""
    found = []
    for period in range(1, FIRST_SCALE):
        starts, ends = _stretches(words[period:] == words[:-period])
        long = ends - starts >= (REPEATS - 1) * period
        for a, b in zip(starts[long].tolist(), ends[long].tolist()):
            if period == 1 or np.any(words[a:a + period] != words[a + 1:a + period + 1]):
                found.append((a, b + period, period))
    return found


def _extended(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``period`` apart are equal."""
    start, end, step = at, at + period, 2 * period
    while end < len(words):
        differ = np.flatnonzero(words[end:end + step] != words[end - period:end + step - period][:len(words) - end])
        if len(differ):
            end += int(differ[0])
            break
        end, step = min(end + step, len(words)), 2 * step
    step = 2 * period
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, step = low, 2 * step
    return start, end


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of ``values[i:i + width + 1]``, ``width`` a power of two."""
    least, size = values, 1
    while size < width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    return np.minimum(least[:-1], values[width:])


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs in a row of texts, given as word numbers with a number of its own behind
    each text.  Rows of (start, length, period) by start, then period; ``longest`` is the
    number of words of the longest text."""
    found = _small_periods(words)
    # A hash for the words of a window: that of its first half times a factor, plus that of its second.
    names, scale = mixed(words.astype(np.uint64) + np.uint64(1)), 1
    while REPEATS * scale <= longest:
        factor = np.uint64(pow(_FACTOR, scale, 1 << 64))
        if scale >= FIRST_SCALE:
            # Windows inside runs of a quarter of their length or less.
            inside = np.zeros(len(names) + 1, np.int64)
            for a, b, period in found:
                if REPEATS * period <= scale <= b - a:
                    inside[a] += 1
                    inside[b - scale + 1] -= 1
            ranks = np.where(np.cumsum(inside[:-1]) > 0, _NEVER, mixed(names))
            least = _window_minimum(ranks, scale)
            taken = np.flatnonzero((least != _NEVER) & ((least == ranks[:-scale]) | (least == ranks[scale:])))
            contexts = names[taken] * factor + names[taken + scale]
            order = np.argsort(contexts, kind="stable")
            same = contexts[order][1:] == contexts[order][:-1]
            first, second = taken[order][:-1][same], taken[order][1:][same]
            near = (second - first >= scale) & (second - first < 2 * scale)
            first, periods = first[near], (second - first)[near]
            order = np.lexsort((first, periods))
            last_period, last_end = 0, 0
            for at, period in zip(first[order].tolist(), periods[order].tolist()):
                if period == last_period and at + period < last_end:
                    continue  # inside the run that was extended just before
                a, b = _extended(words, at, period)
                last_period, last_end = period, b
                if b - a >= REPEATS * period:
                    found.append((a, b, period))
        names = names[:-scale] * factor + names[scale:]
        scale *= 2
    runs = np.array(sorted((a, b - a, period) for a, b, period in found if b - a >= LEAST_WORDS), np.int64)
    return runs.reshape(-1, 3)[np.lexsort((runs[:, 2], runs[:, 0]))] if len(runs) else runs.reshape(-1, 3)


def _words(text: pa.Scalar) -> list[bytes]:
    """Words are separated by ASCII white space."""
    return (text.as_py() or b"").split()


@F.arrow_udf(RUNS)
def runs(texts: pa.Array) -> pa.Array:
    """All periodic runs of each text, by start, then period; words count from 0."""
    out, block, sizes = [], [], []

    def search() -> None:
        ends = np.cumsum(np.array(sizes) + 1)
        numbers = np.zeros(int(ends[-1]), np.int64)
        filled = np.ones(len(numbers), bool)
        filled[ends - 1] = False
        if block:
            numbers[filled] = pc.dictionary_encode(pa.array(block, pa.binary())).indices.to_numpy()
        numbers[ends - 1] = len(block) + np.arange(len(ends))  # equal to no word and to no other text's end
        found = find_runs(numbers, max(sizes))
        text = np.searchsorted(ends, found[:, 0], "right")
        found[:, 0] -= np.append(0, ends)[text]
        rows = [{"start": a, "length": n, "period": p} for a, n, p in found.tolist()]
        stops = np.searchsorted(text, np.arange(len(ends) + 1)).tolist()
        out.extend(rows[a:b] for a, b in zip(stops, stops[1:]))
        block.clear()
        sizes.clear()

    for text in texts.cast(pa.binary()):
        own = _words(text)
        if sizes and len(block) + len(own) > BLOCK_WORDS:
            search()
        block.extend(own)
        sizes.append(len(own))
    if sizes:
        search()
    return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])))


@F.arrow_udf(StringType())
def collapsed(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Each text with every run cut to its first period: a word goes if any run holds it
    behind that run's first period.  The words that stay are joined by single spaces."""
    out = []
    for text, own in zip(texts.cast(pa.binary()), found):
        words = _words(text)
        if own.is_valid and len(own):
            change = np.zeros(len(words) + 1, np.int64)
            for run in own.as_py():
                change[run["start"] + run["period"]] += 1
                change[run["start"] + run["length"]] -= 1
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        out.append(b" ".join(words))
    return pa.array(out, pa.binary()).cast(pa.string())


def run_report(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document its number of runs, its longest run (the first of equally long ones, then
    the one with the smaller period), and checksums of all runs and of the collapsed text."""
    def digest(value: Column) -> Column:
        return F.sha2(value.cast("binary"), 256)

    found = docs.select(key, text, runs(F.col(text)).alias("_runs"))
    longest = F.array_max(F.transform("_runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.array_join(F.transform("_runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (found.select(key, "_runs", longest.alias("_top"), lines.alias("_lines"),
                         collapsed(F.col(text), F.col("_runs")).alias("_rest"))
            .select(key, F.size("_runs").cast("bigint").alias("n_runs"),
                    (-F.col("_top.before")).alias("start"), F.col("_top.length").alias("length"),
                    (-F.col("_top.shorter")).alias("period"),
                    F.floor(1000 * F.col("_top.length") / -F.col("_top.shorter")).alias("exponent_milli"),
                    digest(F.col("_lines")).alias("runs_sha256"), digest(F.col("_rest")).alias("collapsed_sha256")))
