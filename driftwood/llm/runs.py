"""Runs of words that repeat with a period, found once for each rule of a grammar of the texts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run is at least so many words and so many periods long.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words that share one grammar, unless a single text has more.
GROUP_WORDS = 200_000
#: Replacing frequent pairs ends when it shortens the texts by less than this share.
LEAST_GAIN = 0.04
#: Periods that are tried at a time, over all rules.
TRIED_TOGETHER = 1 << 20
#: Texts are compared by two polynomial hashes.
PRIMES, BASES = np.array([[2_147_483_647], [2_147_483_629]]), (1_000_003, 998_244_353)

RUNS = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def grammar(words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Re-Pair over texts that end at ``ends``: for each round, (rule, start, middle, end) of every place of its rules.

    A round replaces neighbours that occur together more than once by one new symbol for each pair; of
    overlapping pairs the more frequent one is replaced.  When few pairs repeat, the symbols left are joined two by
    two until each text is a single one.  ``rule`` numbers the rules of a round from 0.
    """
    symbols, starts = words.astype(np.int64), np.arange(len(words))
    last = np.zeros(len(words), bool)
    last[ends[np.diff(ends, prepend=0) > 0] - 1] = True
    frequent, names = True, int(symbols.max(initial=0)) + 1
    while not last.all():
        pairs = symbols[:-1] << 32 | symbols[1:]
        pairs[last[:-1]] = -1
        if frequent:
            distinct, which, times = np.unique(pairs, return_inverse=True, return_counts=True)
            times[(distinct < 0) | (times < 2)] = 0
            weight = np.where(times[which] > 0, times[which] * len(pairs) + which, 0)
            firsts = np.flatnonzero(np.diff(weight, prepend=-1))
            best = np.pad(weight[firsts], 1)
            best = (best[1:-1] > best[:-2]) & (best[1:-1] > best[2:])
            lengths = np.diff(firsts, append=len(weight))
            # Among equal pairs that overlap, as in "a a a a", every other one is replaced.
            at = np.flatnonzero(np.repeat(best, lengths) & ((np.arange(len(weight)) - np.repeat(firsts, lengths)) % 2 == 0))
            frequent = len(at) > LEAST_GAIN * len(symbols)
            if not len(at):
                continue
        else:
            text_firsts = np.flatnonzero(np.concatenate([[True], last[:-1]]))
            place = np.arange(len(symbols)) - np.repeat(text_firsts, np.diff(text_firsts, append=len(symbols)))
            at = np.flatnonzero((place[:-1] % 2 == 0) & ~last[:-1])
        _, rule = np.unique(pairs[at], return_inverse=True)
        stops = np.append(starts[1:], len(words))
        yield rule, starts[at], starts[at + 1], stops[at + 1]
        symbols[at] = names + rule
        names += int(rule.max()) + 1
        last[at] = last[at + 1]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols, starts, last = symbols[stays], starts[stays], last[stays]


class Comparison:
    """How far two places of a sequence agree, forwards or backwards, from hashes of its prefixes."""

    def __init__(self, words: np.ndarray) -> None:
        powers = np.ones((2, 1), np.int64)
        while powers.shape[1] <= len(words):
            step = np.array([[pow(b, powers.shape[1], int(p))] for b, p in zip(BASES, PRIMES[:, 0])])
            powers = np.hstack([powers, powers * step % PRIMES])
        self.powers = powers
        self.prefix = np.pad(np.cumsum((words + 1) * powers[:, :len(words)] % PRIMES, axis=1) % PRIMES, ((0, 0), (1, 0)))

    def same(self, a: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``a`` equal those ``shift`` further on."""
        b, h = a + shift, self.prefix
        one, other = (h[:, a + length] - h[:, a]) % PRIMES, (h[:, b + length] - h[:, b]) % PRIMES
        return (one * self.powers[:, shift] % PRIMES == other).all(0)

    def reach(self, a: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """The greatest length up to ``most`` at which the words from ``a`` on (or before ``a``) are the same."""
        low, high = np.zeros_like(most), most.copy()
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            fits = self.same(a - middle if back else a, shift, middle)
            low, high = np.where(open_ & fits, middle, low), np.where(open_ & ~fits, middle - 1, high)
        return low


def crossing(words: np.ndarray, compare: Comparison, low: np.ndarray, middle: np.ndarray, high: np.ndarray):
    """(rule, start, end, period) of the runs in ``low``..``high`` of each rule that lie on both sides of ``middle``.

    In a run of four periods that crosses ``middle``, three whole periods begin a multiple of the period before or at
    ``middle``.  So three equal words at such a distance are looked for first.
    """
    tried = np.maximum(high - low, 0) // LEAST_PERIODS
    cuts = np.searchsorted(np.cumsum(tried), np.arange(TRIED_TOGETHER, tried.sum() + TRIED_TOGETHER, TRIED_TOGETHER))
    found = []
    for first, stop in zip([0, *(cuts + 1)], [*(cuts + 1), len(tried)]):
        rule = np.repeat(np.arange(first, min(stop, len(tried))), tried[first:stop])
        if not len(rule):
            continue
        period = np.arange(len(rule)) - np.repeat(np.cumsum(tried[first:stop]) - tried[first:stop], tried[first:stop]) + 1
        b, lo, hi = middle[rule], low[rule], high[rule]
        at = [b + k * period for k in range(-3, 3)]
        inside = [(x >= lo) & (x < hi) for x in at]
        word = [np.take(words, x, mode="clip") for x in at]
        equal = [inside[k] & inside[k + 1] & (word[k] == word[k + 1]) for k in range(5)]
        for k in range(4):
            hit = np.flatnonzero(equal[k] & equal[k + 1])
            x, q = at[k][hit], period[hit]
            start = x - compare.reach(x, q, x - lo[hit], True)
            end = x + q + compare.reach(x, q, hi[hit] - x - q, False)
            run = (end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)) & (start < b[hit]) & (end > b[hit])
            found.append(np.stack([rule[hit], start, end, q])[:, run])
    return smallest_periods(np.hstack(found)) if found else np.zeros((4, 0), np.int64)


def smallest_periods(found: np.ndarray) -> np.ndarray:
    """Of rows (rule, start, end, period) that differ in their period alone, the one with the smallest."""
    found = found[:, np.lexsort(found[::-1])]
    return found[:, np.diff(found[:3], axis=1, prepend=-1).any(0)]


def find_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Columns (start, end, period) of all runs in texts that end at ``ends``, by start, then period.

    Each rule's runs are looked for at the first place where it stands, and carried over to all others.
    """
    compare, found = Comparison(words), []
    for rule, start, middle, end in grammar(words, ends):
        order = np.argsort(rule, kind="stable")
        rule, start, middle, end = (x[order] for x in (rule, start, middle, end))
        firsts = np.flatnonzero(np.diff(rule, prepend=-1))
        places = np.diff(firsts, append=len(rule))
        of, low, high, period = crossing(words, compare, start[firsts], middle[firsts], end[firsts])
        run = np.repeat(np.arange(len(of)), places[of])
        nth = np.arange(len(run)) - np.repeat(np.cumsum(places[of]) - places[of], places[of])
        moved = start[firsts[of[run]] + nth] - start[firsts[of[run]]]
        found.append(np.stack([period[run], low[run] + moved, high[run] + moved]))
    period, start, end = np.hstack(found) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort([-end, start, period])
    period, start, end = period[order], start[order], end[order]
    # A rule sees only its own part of a longer run: parts lie within the whole, which a higher rule has found.
    furthest = np.maximum.accumulate(period * (len(words) + 1) + end)
    whole = np.diff(furthest, prepend=-1) > 0
    _, start, end, period = smallest_periods(np.stack([np.zeros_like(start), start, end, period])[:, whole])
    order = np.lexsort([period, start])
    return np.stack([start, end, period])[:, order]


def _group(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, bytes]]:
    """For each text, its runs as columns (start, length, period) and its words without the repeats."""
    number = defaultdict(count().__next__)
    words = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64)
    ends = np.cumsum([len(text) for text in texts])
    start, end, period = find_runs(words, ends)
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, end, -1)
    stays = np.cumsum(repeats[:-1]) == 0
    cuts = np.searchsorted(start, ends)
    for text, first, last, a, b in zip(texts, ends - [len(t) for t in texts], ends, [0, *cuts], cuts):
        kept = text if a == b else compress(text, stays[first:last])
        yield np.stack([start[a:b] - first, end[a:b] - start[a:b], period[a:b]]), b" ".join(kept)


def _runs(texts: pa.Array) -> pa.Array:
    def groups() -> Iterator[list[list[bytes]]]:
        group, size = [], 0
        for text in texts.cast(pa.binary()):
            group.append((text.as_py() or b"").split())
            size += len(group[-1])
            if size >= GROUP_WORDS:
                yield group
                group, size = [], 0
        if group:
            yield group

    runs, collapsed = [], []
    for group in groups():
        for found, text in _group(group):
            runs.append(found)
            collapsed.append(text)
    offsets = np.cumsum([0, *(r.shape[1] for r in runs)])
    columns = np.hstack(runs) if runs else np.zeros((3, 0), np.int64)
    items = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUN))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items),
                                       pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def word_runs(text: Column) -> Column:
    """struct(runs, collapsed): the stretches of each text whose words repeat with a period, and the text without repeats.

    Words are separated by ASCII white space.  A run (start, length, period) counts words from 0; it is at least six
    words and four periods long, its period is its smallest, and it can't be extended.  ``collapsed`` joins by one
    blank the words that no run repeats.  Null and empty texts have no runs and an empty ``collapsed``.
    """
    return F.arrow_udf(_runs, RUNS)(text)
