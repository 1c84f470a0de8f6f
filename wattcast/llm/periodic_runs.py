"""Periodic runs: stretches of a text that repeat the same words again and again.

A run has a smallest period q, at least three periods and at least 24 words, and ends
where the next word breaks the period. All runs of a text are found:

1. Periods up to 8 words come from direct comparison of the text with itself, shifted.
2. Longer periods fall into scales, each half as long again as the last. A scale hashes
   windows as long as its longest period and keeps those whose hash is the least of a
   neighbourhood. Inside a run the least hashes recur at exactly the period's distance,
   so two equal ones next to each other seed a run.
3. Each seed is extended word by word in both directions as far as the period holds.

Short texts are joined, with a separator that equals no word, so NumPy handles many at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.tables import bounded, utf8
from wattcast.llm.word_hashes import hash_many, mix

LEAST_WORDS = 24
LEAST_PERIODS = 3
# The longest period found by direct comparison.
SHORT_PERIOD = 8

_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _slide(values: np.ndarray, width: int, least) -> np.ndarray:
    """`least` (np.minimum or np.maximum) over every window of `width` values."""
    size = 1
    while 2 * size <= width:
        values = least(values[:-size], values[size:])
        size *= 2
    return least(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


class _WindowHashes:
    """Hashes of all windows of a text, for widths that only grow."""

    def __init__(self, words: np.ndarray):
        self.width, self.hashes = 1, words

    def of(self, width: int) -> np.ndarray:
        while 2 * self.width <= width:
            self.hashes = self._both(self.hashes, self.width)
            self.width *= 2
        return self._both(self.hashes, width - self.width) if width > self.width else self.hashes

    @staticmethod
    def _both(hashes: np.ndarray, shift: int) -> np.ndarray:
        return mix(hashes[:-shift] * np.uint64(3) + hashes[shift:])


def _short_periods(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    runs = []
    for period in range(1, min(SHORT_PERIOD, longest // LEAST_PERIODS) + 1):
        edges = np.flatnonzero(np.diff(np.concatenate(([False], words[period:] == words[:-period], [False]))))
        length = edges[1::2] - edges[::2] + period
        runs += [(int(s), int(n), period) for s, n in zip(edges[::2], length, strict=True) if n >= max(LEAST_WORDS, LEAST_PERIODS * period)]
    return runs


def _seeds(hashes: np.ndarray, neighbourhood: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose hash is the least of a neighbourhood and recurs, and the distance to the next such place."""
    rim = np.zeros(neighbourhood - 1, dtype=np.uint64)
    least = np.concatenate((rim, _slide(hashes, neighbourhood, np.minimum), rim))
    places = np.flatnonzero(_slide(least, neighbourhood, np.maximum) == hashes)
    places = places[np.argsort(hashes[places], kind="stable")]
    again = hashes[places[1:]] == hashes[places[:-1]]
    return places[:-1][again], np.diff(places)[again]


def _holds_until(words: np.ndarray, at: int, period: int, step: int) -> int:
    """The first place from `at` on, in direction `step`, whose word differs from the one a period later; or the end."""
    size, stop = 64, len(words) - period if step > 0 else -1
    while at != stop:
        part = min(size, abs(stop - at))
        low = at if step > 0 else at - part + 1
        differs = np.flatnonzero(words[low:low + part] != words[low + period:low + part + period])
        if len(differs):
            return low + int(differs[0] if step > 0 else differs[-1])
        at, size = at + step * part, 2 * size
    return stop


def _long_periods(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    runs, low, windows = [], SHORT_PERIOD, _WindowHashes(words)
    while LEAST_PERIODS * (low + 1) <= longest:
        high = low + low // 2
        # A run of three periods has this many windows beyond one period, whatever its period in this scale.
        neighbourhood = (LEAST_PERIODS - 1) * (low + 1) - high + 1
        if len(words) < high + neighbourhood:
            break
        places, periods = _seeds(windows.of(high), neighbourhood)
        fits = (periods > low) & (periods <= high)
        known, until = 0, 0
        for period, place in sorted(zip(periods[fits].tolist(), places[fits].tolist(), strict=True)):
            if period == known and place < until:
                continue
            start, until = _holds_until(words, place, period, -1) + 1, _holds_until(words, place, period, 1)
            known = period
            if until - start >= (LEAST_PERIODS - 1) * period and until + period - start >= LEAST_WORDS:
                runs.append((start, until - start + period, period))
        low = high
    return runs


def word_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs of a sequence of word hashes, as rows of start, length, period, sorted by start and period.

    longest: an upper bound of a run's length.
    """
    longest = len(words) if longest is None else longest
    least: dict[tuple[int, int], int] = {}
    # A run also has every multiple of its period; the smallest counts.
    for start, length, period in _short_periods(words, longest) + _long_periods(words, longest):
        least[start, length] = min(period, least.get((start, length), period))
    return np.array(sorted((start, period, length) for (start, length), period in least.items()), dtype=np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _with_separators(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The words of several texts with a different value after each text."""
    return np.insert(words, bounds[1:], mix(np.arange(1, len(bounds), dtype=np.uint64)) ^ np.uint64(0x5EA))


def _collapsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        texts, counts, found, kept = utf8(batch, "text"), [], [], []
        for first, words, _, bounds in hash_many(texts):
            runs = word_runs(_with_separators(words, bounds), int(np.diff(bounds).max(initial=0)))
            starts = bounds[:-1] + np.arange(len(bounds) - 1)
            text_of = np.searchsorted(starts, runs[:, 0], side="right") - 1
            edges = np.searchsorted(text_of, np.arange(len(bounds)))
            for i in range(len(bounds) - 1):
                own, its_runs = texts[first + i].split(), runs[edges[i]:edges[i + 1]] - [starts[i], 0, 0]
                counts.append(len(own))
                if len(its_runs):
                    covered = np.zeros(len(own) + 1, dtype=np.int64)
                    np.add.at(covered, its_runs[:, 0] + its_runs[:, 2], 1)
                    np.add.at(covered, its_runs[:, 0] + its_runs[:, 1], -1)
                    own = [own[j] for j in np.flatnonzero(np.cumsum(covered)[:-1] == 0)]
                found.append(its_runs)
                kept.append(b" ".join(own))
        offsets = np.concatenate(([0], np.cumsum([len(r) for r in found]))).astype(np.int32)
        values = np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)
        runs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(values[:, i])) for i in range(3)], ["start", "length", "period"])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), runs),
                                          pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "kept_text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_words, runs, kept_text.

    runs lists start (word number from 0), length and period in words, by start and period.
    Of each run the first period stays in kept_text; a word that any run repeats goes. The
    kept words are joined by one space. A null, empty or blank text has no words and no runs. Repeated rows and rows
    without doc_id are treated each on its own. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_collapsed, f"doc_id long, n_words long, runs {_RUNS}, kept_text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one with most periods (the first, then the shortest period, of equals), and digests."""
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("periods"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", *(r[k].cast("string") for k in ("start", "length", "period")))), "\n")
    found = collapse_runs(docs).withColumn("best", F.array_min(ranked))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
                        F.sha2("kept_text", 256).alias("collapsed_sha256"))
