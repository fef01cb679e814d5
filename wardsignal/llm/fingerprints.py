"""Document fingerprints by one-permutation MinHash, in column expressions.

The runs of five words of a text are hashed once and fall into ``BINS`` bins by their upper
bits; each bin keeps its smallest hash.  An empty bin takes the value of another one, drawn
anew for every bin (optimal densification).  The fingerprint stores the eight lowest bits of
each bin in hexadecimal.  Two unlike bins agree in those by chance once in 256 times, which
``likeness`` takes out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import WHITE_SPACE

RUN_WORDS = 5
BINS = 128
#: Bins that an empty one asks in turn before it looks at all that have a value.
TURNS = 12
_BIN_SHIFT = 57
_LOWER = 2**_BIN_SHIFT - 1
_STORED = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def run_hashes(text: Column) -> Column:
    """A hash for every run of five words; a shorter text is one run, a text without words has none."""
    inner = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(inner != "", F.transform(F.split(inner, WHITE_SPACE), lambda w: F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))
    run = lambda w, i: F.xxhash64(*[F.get(w, i + k) for k in range(RUN_WORDS)])
    last = lambda w: F.greatest(F.size(w) - RUN_WORDS, F.lit(0))
    return _let(words, lambda w: F.when(F.size(w) > 0, F.transform(F.sequence(F.lit(0), last(w)), lambda i: run(w, i))).otherwise(
        F.array().cast("array<bigint>")))


def fingerprint(text: Column | str) -> Column:
    """The text's fingerprint, two hexadecimal digits per bin; empty for a text without words or NULL."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    bin_of = lambda h: F.shiftright(h, _BIN_SHIFT)
    # The largest hash of every bin joins in, so each bin shows up; where it comes first, the bin is empty.
    ends = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)),
                       lambda b: F.shiftleft(b.cast("long"), _BIN_SHIFT).bitwiseOR(F.lit(_LOWER)))
    is_end = lambda h: h.bitwiseAND(F.lit(_LOWER)) == _LOWER

    def smallest(runs: Column) -> Column:
        return _let(F.sort_array(F.concat(runs, ends)), lambda s: F.filter(
            s, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(s, i - 1)))))

    def filled(bins: Column) -> Column:
        known = F.transform(bins, lambda h: F.when(~is_end(h), h))
        lent = lambda b, i: [F.get(b, F.pmod(F.xxhash64(i, F.lit(turn)), F.lit(BINS)).cast("int")) for turn in range(TURNS)]
        last = lambda b, i: F.array_min(F.transform(
            F.filter(b, F.isnotnull), lambda g: F.struct(F.xxhash64(i, bin_of(g)).alias("turn"), g.alias("value"))))["value"]
        return _let(known, lambda b: F.transform(b, lambda h, i: F.coalesce(h, *lent(b, i), last(b, i))))

    stored = lambda bins: F.array_join(F.transform(bins, lambda h: F.lpad(F.lower(F.hex(F.pmod(h, F.lit(_STORED)))), 2, "0")), "")
    return _let(run_hashes(text), lambda runs: F.when(F.size(runs) > 0, stored(filled(smallest(runs)))).otherwise(F.lit("")))


def likeness(one: Column | str, other: Column | str) -> Column:
    """The estimated similarity of two texts' sets of word runs, from 0 to 1.

    Two fingerprints without words are alike; one without words is unlike any other.
    """
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    bins = lambda f: F.regexp_extract_all(f, F.lit(".."), F.lit(0))
    equal = F.size(F.filter(F.zip_with(bins(one), bins(other), lambda a, b: a == b), lambda same: same))
    by_chance = 1.0 / _STORED
    estimate = (equal / F.lit(float(BINS)) - by_chance) / (1 - by_chance)
    return F.when(one == other, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), estimate))
