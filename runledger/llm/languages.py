"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of its letter trigrams (lower case, everything else a blank), hashed
into DIMENSIONS places. Each language has a few centroids, clustered from a bounded sample of
labelled texts. The nearest centroid by cosine names the language; a text much farther from it than
any text of the language that it was learnt from is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W
from pyspark.sql.pandas.types import to_arrow_schema

from runledger.llm.arrays import text_bytes
from runledger.llm.storage import bounded_batches, saved, sent_if_few

DIMENSIONS = 4096
UNKNOWN = "und"
_RUN_BYTES = 1 << 20
#: A text is rejected at this share of the least likeness among the texts of its language.
_REJECT = 0.3
#: Below this many distinct trigrams a text can't come near a centroid: its cosine grows with their root.
_ENOUGH = 200
#: Parts of a language among which its sample is chosen first.
_PARTS = 64

_FOLDED = np.full(256, 0x20, np.uint8)
_FOLDED[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLDED[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLDED[0x80:] = np.arange(0x80, 0x100)


def _folded(data: np.ndarray) -> np.ndarray:
    """Bytes in lower case (Latin letters), with a blank for every ASCII character but letters."""
    out = _FOLDED[data]
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    out[capital] += 0x20
    return out


def trigram_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Runs of rows: how often each hashed trigram occurs in each text. A run holds few long texts."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(int(np.searchsorted(offsets, offsets[first] + _RUN_BYTES, "right")) - 1, first + 1)
        last = min(last, first + 1000)
        total = np.zeros((last - first, DIMENSIONS), np.float32)
        if last == first + 1:  # one text of any length, in pieces
            for a in range(int(offsets[first]), int(offsets[last]), _RUN_BYTES):
                part = data[a : min(a + _RUN_BYTES + 2, int(offsets[last]))]
                total[0] += _count(part, np.zeros(len(part), np.int64), 1)[0]
        else:
            row = np.repeat(np.arange(last - first), np.diff(offsets[first : last + 1]))
            total += _count(data[offsets[first] : offsets[last]], row, last - first)
        yield total
        first = last


def _count(data: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    if len(data) < 3:
        return np.zeros((rows, DIMENSIONS), np.float32)
    letters = _folded(data).astype(np.uint32)
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    code = ((a << 16 | b << 8 | c) * np.uint32(2654435761)) >> np.uint32(20)
    use = (row[:-2] == row[2:]) & (b != 0x20)
    return np.bincount(row[:-2][use] * DIMENSIONS + code[use], minlength=rows * DIMENSIONS).reshape(rows, DIMENSIONS)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _reach(counts: np.ndarray) -> np.ndarray:
    """The share of the usual cosine that a text of so few trigrams can be expected to have."""
    return np.sqrt(np.clip((counts > 0).sum(axis=1), 1, _ENOUGH) / _ENOUGH)


@dataclass
class LanguageModel:
    languages: np.ndarray  # of each centroid
    centroids: np.ndarray
    least: np.ndarray  # likeness below which a text is rejected
    idf: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, cosine and whether the text is rejected, for each row of trigram counts."""
        near = self.vectors(counts) @ self.centroids.T
        best = near.argmax(axis=1)
        cosine = near[np.arange(len(near)), best].astype(np.float64).clip(0, 1)
        return self.languages[best], cosine, cosine / _reach(counts) < self.least[best]


def _clustered(x: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids of unit vectors and each vector's cluster; starts from vectors far apart."""
    centroids = x[:1]
    while len(centroids) < min(k, len(x)):
        centroids = np.vstack([centroids, x[(x @ centroids.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        own = (x @ centroids.T).argmax(axis=1)
        sums = np.stack([x[own == j].sum(axis=0) if (own == j).any() else centroids[j] for j in range(len(centroids))])
        centroids = _unit(sums)
    return centroids, (x @ centroids.T).argmax(axis=1)


def train(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    per_language: int = 200,
    centroids: int = 4,
) -> LanguageModel | None:
    """Learn from at most ``per_language`` texts of each label, chosen by a hash of their id.

    Rows without label or text are left out; rows that repeat id, label and text count once. None if no
    row is left.
    """
    bounded_batches(labelled.sparkSession)
    rows = labelled.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(text_col).alias("text")).where(
        F.col("label").isNotNull() & (F.length("text") > 0)
    )
    rows = rows.withColumn("key", F.xxhash64("id", "label", "text"))
    chosen = rows.select("label", "id", "key", F.pmod("key", F.lit(_PARTS)).alias("part")).distinct()
    for group in (["label", "part"], ["label"]):  # first by part, so that no task sorts a whole language
        turn = F.row_number().over(W.partitionBy(*group).orderBy(F.xxhash64("id"), "key"))
        chosen = chosen.withColumn("turn", turn).where(F.col("turn") <= per_language)
    chosen = sent_if_few(saved(chosen.select("key"), "sample"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.concatenate(list(trigram_counts(batch.column("text"))))
            vectors = pa.array([x.tobytes() for x in np.minimum(counts, 65535).astype(np.uint16)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id").cast(pa.string()), batch.column("label"), vectors], ["id", "label", "counts"])

    # The sample is bounded by the number of languages.
    found = rows.join(chosen, "key", "left_semi").dropDuplicates(["key"]).select("id", "label", "text").mapInArrow(count, "id string, label string, counts binary")
    sample = found.toPandas().sort_values(["label", "id", "counts"])
    if sample.empty:
        return None
    counts = np.stack([np.frombuffer(x, np.uint16) for x in sample["counts"]]).astype(np.float32)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    vectors, labels, reach = _unit(np.log1p(counts) * idf), sample["label"].to_numpy(), _reach(counts)
    names, all_centroids, least = [], [], []
    for name in sorted(set(labels)):
        own = vectors[labels == name]
        centres, cluster = _clustered(own, centroids)
        likeness = (own * centres[cluster]).sum(axis=1) / reach[labels == name]
        # A tiny text may be a centroid of its own, with a likeness beyond 1 that no long text can have.
        names += [name] * len(centres)
        all_centroids += list(centres)
        least += [_REJECT * min(1.0, likeness.min())] * len(centres)
    return LanguageModel(np.array(names, dtype=object), np.stack(all_centroids), np.array(least), idf)


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """The documents with all their columns in ``doc`` (a struct), ``lang_pred``, ``score`` (cosine,
    0 to 1) and ``rejected``.

    A text that is null or has no letter is ``und``, with score 0, and rejected. Without a model every
    text is ``und``, but one with letters isn't rejected. A text too far from all centroids is rejected but keeps the nearest language.
    Whole texts are read; repeated rows get equal results.
    """
    bounded_batches(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("doc"), F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).alias("text"))
    schema = T.StructType(
        [
            rows.schema["doc"],
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("rejected", T.BooleanType()),
        ]
    )
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unknown = batch.column(1).is_null().to_numpy(zero_copy_only=False)
            if model is None:
                languages, cosine, rejected = np.full(len(unknown), UNKNOWN, object), np.zeros(len(unknown)), unknown
            else:
                parts = [model.predict(c) for c in trigram_counts(batch.column(1))]
                languages, cosine, rejected = (np.concatenate(x) for x in zip(*parts))
            languages = np.where(unknown, UNKNOWN, languages)
            out = [pa.array(languages, pa.string()), pa.array(np.where(unknown, 0.0, cosine)), pa.array(unknown | rejected)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *out], schema=arrow)

    return rows.mapInArrow(run, schema)
