"""Order-independent document fingerprints that can be added to and taken from.

A fingerprint is the sum of wide vectors hashed from a text's passages, modulo
powers of two. Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Passages end at line breaks and at sentence ends; together they are the whole text.
PASSAGE_END = r"(?<=\n)|(?<=[.!?] )"
#: Counters of 20 bits, three in each 64-bit number, with a spare bit above each that takes what it carries.
COUNTER, LANE, LANES = 20, 21, 3
#: The lowest bit of each counter, and all of their bits without the spare ones.
ONES = sum(1 << LANE * k for k in range(LANES))
COUNTERS = ONES * (2**COUNTER - 1)
#: Numbers for the bits of one hash (its highest bit is left out), and hashes a passage.
WORDS_PER_HASH = 21
HASHES = 2


def _sums(hashes: Column) -> Column:
    """array<long>: per bit position the number of hashes that have it set, three to a number, each modulo 2**20."""
    start = F.struct(*[F.lit(0).cast("long").alias(f"s{k}") for k in range(WORDS_PER_HASH)])

    def add(total: Column, h: Column) -> Column:
        return F.struct(*[(total[f"s{k}"] + F.shiftrightunsigned(h, k).bitwiseAND(F.lit(ONES))).bitwiseAND(F.lit(COUNTERS))
                          .alias(f"s{k}") for k in range(WORDS_PER_HASH)])

    return F.aggregate(hashes, start, add, lambda t: F.array(*[t[f"s{k}"] for k in range(WORDS_PER_HASH)]))


def _combined(one: Column, other: Column, sign: int) -> Column:
    """Both fingerprints added up (``sign`` 1), or ``other`` taken from ``one`` (-1)."""
    lanes = F.lit(ONES << COUNTER if sign < 0 else 0)  # what a counter borrows
    sums = F.zip_with(one, other, lambda a, b: (a + lanes + sign * b).bitwiseAND(F.lit(COUNTERS)))
    return F.concat(F.array(one[0] + sign * other[0]), F.slice(sums, 2, HASHES * WORDS_PER_HASH))


def with_passages(fingerprint: Column, added: Column) -> Column:
    """The fingerprint of a text after passages with the fingerprint ``added`` joined it, in any order."""
    return _combined(fingerprint, added, 1)


def without_passages(fingerprint: Column, removed: Column) -> Column:
    """The fingerprint of a text after its passages with the fingerprint ``removed`` were deleted."""
    return _combined(fingerprint, removed, -1)


def multiset_fingerprint(text: Column) -> Column:
    """array<long>: number of passages, then the sums of their hash bits.

    Passages can be added and taken away by their own fingerprints alone
    (``with_passages``, ``without_passages``). The same passages in another order
    give the same fingerprint. A null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    passages = F.filter(F.split(text, PASSAGE_END), lambda p: p != "")
    hashes = [F.transform(passages, lambda p: F.xxhash64(p))]
    while len(hashes) < HASHES:
        hashes.append(F.transform(hashes[-1], lambda h: F.xxhash64(h)))
    return F.concat(F.array(F.size(passages).cast("long")), *[_sums(h) for h in hashes])


def likeness(one: Column, other: Column) -> Column:
    """Share of passages that two fingerprints have in common, estimated from them alone (0 to 1).

    Passages held by one text only move each counter difference like coin
    tosses, so its mean square tells how many there are. Equal fingerprints give 1.
    """
    count = one[0] + other[0]
    ahead = one[0] - other[0]

    def squares(total: Column, pair: Column) -> Column:
        apart = (pair["a"] + F.lit(ONES << COUNTER) - pair["b"])
        # Twice the difference less what the longer text is ahead, modulo twice the counter, next to zero.
        steps = [(2 * F.shiftrightunsigned(apart, LANE * k).bitwiseAND(F.lit(2**COUNTER - 1)) - ahead + 2**COUNTER)
                 .bitwiseAND(F.lit(2**(COUNTER + 1) - 1)) - 2**COUNTER for k in range(LANES)]
        return total + reduce(lambda x, y: x + y, [(d * d).cast("double") for d in steps])

    pairs = F.slice(F.zip_with(one, other, lambda a, b: F.struct(a.alias("a"), b.alias("b"))), 2, HASHES * WORDS_PER_HASH)
    apart = F.aggregate(pairs, F.lit(0.0), squares) / (LANES * HASHES * WORDS_PER_HASH)
    return F.when(one == other, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - apart / count)))


def fingerprint_text(fingerprint: Column) -> Column:
    """The fingerprint as lower-case hexadecimal digits, 16 for each number."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
