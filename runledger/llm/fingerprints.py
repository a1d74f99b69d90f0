"""Document fingerprints from closed syncmers, with built-in functions only.

A text is a sequence of words (single characters in scripts without blanks). Of its runs of RUN words,
those whose least inner pair of words, by hash, is the first or the last pair are its anchors.
Whether a run is an anchor depends on its own words alone, so texts that share a passage share the
anchors inside it wherever it stands. The fingerprint holds all anchors with their places, and two
fingerprints are compared by the anchors that lie in the same places to each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN = 5
#: Bits of a place in a text.
_PLACE = 31
#: Between words: white space, or the end of a character of a script without blanks.
_BETWEEN = r"\s+|(?<=[฀-໿⺀-鿿가-힣])"


def _bind(value: Column, body) -> Column:
    """``body`` over a value that is computed once, also where body uses it inside other lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def anchors(text: Column) -> Column:
    """The anchors of a text in order, as structs of ``hash`` and ``at``, the number of the first word.

    A text without such a run has one anchor, its whole sequence of words; so has an empty one.
    Null gives null. Letter case and the kind of white space don't count.
    """

    def from_words(words: Column) -> Column:
        whole = F.array(F.struct(F.xxhash64(words).alias("hash"), F.lit(0).alias("at")))
        pairs = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))
        found = _bind(pairs, lambda p: from_pairs(p, F.size(words)))
        return F.when(F.size(words) < RUN, whole).otherwise(_bind(found, lambda a: F.when(F.size(a) > 0, a).otherwise(whole)))

    def from_pairs(pairs: Column, n: Column) -> Column:
        at = lambda i, k: F.get(pairs, i + k)
        least = lambda i: F.least(*(at(i, k) for k in range(RUN - 1)))
        chosen = F.filter(
            F.sequence(F.lit(0), n - RUN), lambda i: _bind(least(i), lambda x: (x == at(i, 0)) | (x == at(i, RUN - 2)))
        )
        # Every second pair and the last one cover the run's words.
        return F.transform(
            chosen, lambda i: F.struct(F.xxhash64(*(at(i, k) for k in (*range(0, RUN - 2, 2), RUN - 2))).alias("hash"), i.alias("at"))
        )

    return F.when(text.isNotNull(), _bind(F.split(F.trim(F.lower(text)), _BETWEEN, -1), from_words))


def sketch(text: Column) -> Column:
    """All anchors in order, each a number: 31 bits of its hash, a 0 and the 31 bits of its place; null for a null text."""
    return F.transform(
        anchors(text), lambda a: F.shiftleft(F.shiftrightunsigned(a["hash"], 33), _PLACE + 1).bitwiseOR(a["at"].cast("long"))
    )


def _place(anchor: Column) -> Column:
    return anchor.bitwiseAND(F.lit((1 << _PLACE) - 1))


def fingerprint(sketch_: Column) -> Column:
    """A sketch as text: for each anchor eight hexadecimal digits, and one for the words since the one before.

    Four successive runs hold an anchor, so one digit is enough.
    """

    def digits(anchor: Column, i: Column) -> Column:
        since = _place(anchor) - F.when(i > 0, _place(F.get(sketch_, i - 1))).otherwise(0)
        return F.concat(F.lpad(F.lower(F.hex(F.shiftright(anchor, _PLACE + 1))), 8, "0"), F.hex(since))

    return F.array_join(F.transform(sketch_, digits), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of distinct anchors that two sketches' texts have in common in consistent places, from 0 to 1.

    An anchor in both texts counts if it is as far displaced as the common anchor before or after it;
    the starts of the texts count as common. Of equal anchors of a text the first is compared.
    """
    # Sorted by hash, text and place, so common anchors become neighbours.
    both = F.sort_array(F.concat(a, F.transform(b, lambda x: x.bitwiseOR(F.lit(1 << _PLACE)))))
    first = lambda all_: F.filter(
        all_, lambda x, i: (i == 0) | (F.shiftright(x, _PLACE) != F.shiftright(F.get(all_, i - 1), _PLACE))
    )

    def common(once: Column) -> Column:
        def pair(x: Column, i: Column) -> Column:
            other = F.get(once, i + 1)
            same = F.shiftright(x, _PLACE + 1) == F.shiftright(other, _PLACE + 1)
            return F.when(same, F.shiftleft(_place(x), _PLACE + 1).bitwiseOR(_place(other)))

        return F.sort_array(F.array_compact(F.transform(once, pair)))

    moved = lambda pair: _place(pair) - F.shiftright(pair, _PLACE + 1)
    consistent = lambda pairs: F.filter(
        pairs,
        lambda x, i: (moved(x) == F.when(i > 0, moved(F.get(pairs, i - 1))).otherwise(0)) | (moved(x) == moved(F.get(pairs, i + 1))),
    )
    share = lambda once: _bind(F.size(_bind(common(once), consistent)), lambda n: n / (F.size(once) - n))
    return _bind(_bind(both, first), share)
