"""Groups spelling variants: words one letter away from a much more frequent word.

Words are indexed by grams of varying length. A gram starts at every letter and has two letters, or
three where many words hold the first two. One inserted, deleted or replaced letter can affect only the
grams that cover its place; a word within one letter has all others too. So for each place of a word
the lists of all unaffected grams are merged at once: words that share them are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from runledger.llm.storage import bounded_batches, saved

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Words of fewer letters or occurrences are left out.
SHORTEST, LEAST = 6, 5
#: A form is at least so many times as frequent as its variant.
RATIO = 5
#: Two letters that more words hold are told apart by a third.
FREQUENT = 1000
#: Distinct words that a task counts before it passes them on.
_HELD = 200_000


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and its number ``n`` over whole texts, A-Z in lower case; null and empty texts have none."""
    bounded_batches(docs.sparkSession)
    schema = "word string, n long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                # Bytes change only A-Z to lower case.
                counts.update(LETTERS.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > _HELD:
                    yield counted()
        yield counted()

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(run, schema)
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_pairs(words: DataFrame, frequent: int = FREQUENT) -> set[str]:
    """Pairs of neighbouring letters (``^`` and ``$`` mark both ends) in more than ``frequent`` words.

    There are at most 92 * 92 such pairs, whatever the number of words.
    """
    marked = F.concat(F.lit("^"), F.col("word"), F.lit("$"))
    at = F.explode(F.sequence(F.lit(1), F.length("word") + 1))
    pairs = words.select(marked.alias("marked"), at.alias("at")).groupBy(F.substring("marked", F.col("at"), F.lit(2)).alias("pair"))
    return {row.pair for row in pairs.count().where(F.col("count") > frequent).collect()}


def merged_grams(word: str, frequent: set[str]) -> set[str]:
    """For each place where a letter may be changed, removed or added, the grams that this can't affect.

    As grams overlap, they are given as the letters before and after the place that they cover. At most
    one letter beside the place is not covered, so few words have the same.
    """
    s = f"^{word}$"
    n = len(s)
    ends = [min(p + 3, n) if s[p : p + 2] in frequent else p + 2 for p in range(n - 1)]
    found, covered, p = set(), 0, 0
    for place in range(1, n):
        while ends[p] <= place:
            covered, p = ends[p], p + 1
        found.add(f"{s[:covered]} {s[place:]}")  # a letter is added here
        if place < n - 1:
            found.add(f"{s[:covered]} {s[place + 1 :]}")  # the letter here is changed or removed
    return found


def near_words(words: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """For each word (``word``, ``n``) with words one letter away: their number ``n_near`` and ``best``, the
    most frequent of them (``n``, ``word``; ties to the first in code-point order)."""
    pairs = frequent_pairs(words, frequent)
    schema = "grams string, word string, n long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [merged_grams(word.as_py(), pairs) for word in batch.column("word")]
            at = pa.array([i for i, found in enumerate(grams) for _ in found], pa.int32())
            keys = pa.array([g for found in grams for g in found], pa.string())
            yield pa.RecordBatch.from_arrays([keys, batch.column("word").take(at), batch.column("n").take(at)], ["grams", "word", "n"])

    later = W.partitionBy("grams").orderBy("word").rowsBetween(1, W.unboundedFollowing)
    one = F.struct("word", "n")
    candidates = (
        words.select("word", "n")
        .mapInArrow(run, schema)
        .select(one.alias("a"), F.collect_list(one).over(later).alias("others"))
        .select("a", F.explode("others").alias("b"))
    )
    near = candidates.where(F.levenshtein("a.word", "b.word", 1) == 1)
    both = near.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"))
    # A pair can share the grams of several places.
    ranked = F.collect_set(F.struct((-F.col("pair.b.n")).alias("less"), F.col("pair.b.word").alias("word")))
    return (
        both.groupBy(F.col("pair.a.word").alias("word"))
        .agg(ranked.alias("near"))
        .select("word", F.size("near").cast("long").alias("n_near"), F.array_min("near").alias("best"))
        .select("word", "n_near", F.struct((-F.col("best.less")).alias("n"), F.col("best.word").alias("word")).alias("best"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; each round doubles the steps taken."""
    reached = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = saved(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        reached = joined.select("word", "root")
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return reached


def group_variants(docs: DataFrame, text_col: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """Words of SHORTEST letters and LEAST occurrences or more, with the form that each is a variant of.

    ``form`` is the most frequent word one letter away, if it occurs at least RATIO times as often, else
    null; ``form_n`` is its number. ``root`` ends the chain of forms (the word itself without one), and
    ``n_near`` counts all words one letter away. Texts without such words give no rows.
    """
    counted = count_words(docs, text_col)
    words = saved(counted.where((F.length("word") >= SHORTEST) & (F.col("n") >= LEAST)), "words")
    is_form = F.col("best.n") >= RATIO * F.col("n")
    found = words.join(near_words(words, frequent), "word", "left").select(
        "word",
        F.when(is_form, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best.n")).alias("form_n"),
    )
    found = saved(found, "variants")
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
