"""Order MinHash: short fingerprints of texts whose likeness falls with their edit distance.

Plain MinHash sees which shingles a text holds, not their order.  Here every
shingle (a run of five words) also carries its occurrence number, so repeats
count.  Under each of 64 random orders the two smallest numbered shingles are
picked, put back into text order and hashed together.  Two texts agree on an
order when both picked the same shingles standing in the same order, which
insertions, deletions and moved passages all make less likely.

The 64 orders are rotations of one ring of hash values: an order starts at its
own point of the ring and picks the next two shingles, so one sort of a text's
shingles serves all orders.  Everything is a column expression on whole texts;
nothing is shuffled and the memory used is that of one text.

Words are runs of characters other than ``[\\x20\\x09-\\x0D]``, compared as they
are.  A text with fewer than five words is one shingle.  Null, empty and blank
texts share one fingerprint.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
N_ORDERS = 64
PICKED = 2

# A shingle is one number: its hash in the upper 40 bits, its place in the text (from 1) in the lower 24.
# A ring's starting points have place 0.
_PLACE_BITS = 24
_PLACES = (1 << _PLACE_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def _hash_of(shingle: Column) -> Column:
    return F.shiftright(shingle, _PLACE_BITS)


def _shingle(hashed: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftright(hashed, _PLACE_BITS), _PLACE_BITS).bitwiseOR(place)


def _shingles(words: Column, size: int) -> Column:
    """Every run of ``size`` words, or all words if there are fewer."""
    run = lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, size)])
    every = F.transform(words, lambda w, i: _shingle(run(w, i), F.pmod(i, F.lit(_PLACES)) + 1))
    return F.slice(every, 1, F.greatest(F.size(words) - (size - 1), F.lit(1)))


def _number_repeats(ring: Column) -> Column:
    """The sorted ring with every repeat of a shingle moved to a place that depends on its occurrence number."""
    new = lambda found, i: ~_hash_of(F.get(found, i)).eqNullSafe(_hash_of(F.get(found, i - 1)))
    repeats = F.filter(ring, lambda e, i: _hash_of(e) == _hash_of(F.get(ring, i - 1)))

    def numbered(found: Column) -> Column:
        firsts = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: new(found, i))
        moved = lambda e, n: _shingle(F.xxhash64(_hash_of(e), n), e.bitwiseAND(_PLACES))
        group = lambda starts, first, g: F.slice(found, first + 1, F.coalesce(F.get(starts, g + 1), F.size(found)) - first)
        return _let(firsts, lambda starts: F.flatten(F.transform(starts, lambda first, g: F.transform(group(starts, first, g), moved))))

    return _let(
        repeats,
        lambda found: F.when(F.size(found) == 0, ring).otherwise(F.sort_array(F.concat(F.array_except(ring, found), numbered(found)))),
    )


def _picks(ring: Column, picked: int) -> Column:
    """One 16-bit hash for each starting point of the ring, of the shingles picked from there."""
    is_start = lambda e: e.bitwiseAND(_PLACES) == 0
    starts = F.filter(F.transform(ring, lambda e, i: F.when(is_start(e), i)), lambda i: i.isNotNull())

    def pick(closed: Column) -> Column:
        by_place = lambda es: F.sort_array(F.transform(es, lambda e: F.struct(e.bitwiseAND(_PLACES).alias("place"), _hash_of(e).alias("hash"))))
        together = lambda es: F.xxhash64(by_place(es)["hash"])
        # As many shingles precede the n-th starting point (from 0) as its index on the ring less n.
        return F.transform(starts, lambda i, n: F.pmod(together(F.slice(closed, i - n + 1, picked)), F.lit(1 << 16)).cast("int"))

    return _let(F.filter(ring, lambda e: ~is_start(e)), lambda es: _let(F.concat(es, F.slice(es, 1, picked)), pick))


def order_minhash(text: Column | str, shingle_words: int = SHINGLE_WORDS, n_orders: int = N_ORDERS, picked: int = PICKED) -> Column:
    """The fingerprint of a text: an array of ``n_orders`` 16-bit numbers."""
    text = F.col(text) if isinstance(text, str) else text
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")
    starts = F.lit([_start(i, n_orders) for i in range(n_orders)]).cast("array<long>")
    ring = _let(words, lambda ws: F.sort_array(F.concat(_shingles(ws, shingle_words), starts)))
    return _let(_let(ring, _number_repeats), lambda r: _picks(r, picked))


def _start(i: int, n_orders: int) -> int:
    """Starting point of one order: the ring cut evenly, without the bits of a place."""
    return (-(1 << 63) + i * (1 << 64) // n_orders) & ~_PLACES


def fingerprint_text(fingerprint: Column | str) -> Column:
    """A fingerprint as text, four hex digits for each order."""
    fingerprint = F.col(fingerprint) if isinstance(fingerprint, str) else fingerprint
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 4, "0"))), "")


def likeness(left: Column | str, right: Column | str) -> Column:
    """Share of the orders, from 0 to 1, on which two fingerprints agree."""
    agree = F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda same: same)
    return F.size(agree) / F.size(left)
