"""Language identification with bit-sliced Bloom filters over character n-grams.

All languages share one slot table, with one bit per language in each slot. The bitwise AND of an n-gram's slots gives
the bitmask of all languages that contain it, so a single lookup covers any number of languages.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.llm.tables import read_corpus
from tallylake.llm.texts import (
    arrow_column,
    bounded_slices,
    text_or_empty,
    uniform_hash,
)
from tallylake.operators.frames import all_not_null
from tallylake.storage import materialize

UNDETERMINED = "und"
NGRAM_LENGTHS = (3, 5)
SLOTS_PER_GRAM = 16
_CHARS_AT_ONCE = 1 << 20
# Odd 32-bit multipliers: one for the rolling n-gram hash, and one per Bloom filter hash function.
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLOT_MULTIPLIERS = np.array([0x85EBCA6B, 0xC2B2AE35], np.uint32)
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filters for ``languages``. Each row of ``masks`` stores one byte (eight languages) per slot."""

    languages: Sequence[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def holding(
        cls, languages: Sequence[str], ngram_hashes: Sequence[np.ndarray]
    ) -> LanguageFilter:
        """Build a filter from each language's n-gram hashes."""
        slots = 1 << (SLOTS_PER_GRAM * max([1, *map(len, ngram_hashes)])).bit_length()
        masks = np.zeros(((len(languages) + 7) // 8, slots), np.uint8)
        false_positive_rates = np.zeros(len(languages))
        for index, hashes in enumerate(ngram_hashes):
            occupied_slots = np.unique(_hash_to_slots(hashes, slots))
            masks[index // 8, occupied_slots] |= 1 << index % 8
            false_positive_rates[index] = (len(occupied_slots) / slots) ** len(
                _SLOT_MULTIPLIERS
            )
        return cls(languages, masks, false_positive_rates)

    def identify(self, text: str) -> tuple[str, float]:
        """Return the best-matching language and its n-gram hit rate, corrected for false positives."""
        hits, total = np.zeros((len(self.masks), 8)), 0
        for hashes in iter_ngram_hashes(text):
            matches = reduce(
                np.bitwise_and,
                (
                    self.masks.take(idx, axis=1)
                    for idx in _hash_to_slots(hashes, self.masks.shape[1])
                ),
            )
            for byte_index, masks in enumerate(matches):
                hits[byte_index] += np.bincount(masks, minlength=256) @ _BITS_OF_BYTE
            total += len(hashes)
        if not total or not self.languages:
            return UNDETERMINED, 0.0
        hit_rates = hits.ravel()[: len(self.languages)] / total
        scores = np.maximum(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0.0,
        )
        best = int(scores.argmax())
        return self.languages[best], float(scores[best])


def iter_ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """Yield n-gram hashes of the lowercased letters in bounded chunks, with one separator at each word boundary."""
    codes = _letter_codes().take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    )
    codes = codes[np.concatenate(([True], (codes[1:] | codes[:-1]) != 0))]
    for start in range(0, len(codes), _CHARS_AT_ONCE):
        chunk = codes[start : start + _CHARS_AT_ONCE + max(NGRAM_LENGTHS) - 1]
        rolling_hashes, ngram_hashes = chunk, []
        for length in range(2, max(NGRAM_LENGTHS) + 1):
            rolling_hashes = (
                rolling_hashes[:-1] * _NGRAM_HASH_MULTIPLIER + chunk[length - 1 :]
            )
            if length in NGRAM_LENGTHS:
                ngram_hashes.append(rolling_hashes[:_CHARS_AT_ONCE])
        yield np.concatenate(ngram_hashes)


def train_language_filter(
    labelled: DataFrame,
    docs_per_language: int = 5_000,
    min_rate: float = 1e-5,
    min_affinity: float = 0.3,
) -> LanguageFilter:
    """Train on rows with both ``text`` and ``lang``, sampling up to about ``docs_per_language`` per language.

    An n-gram is added to a language's filter if its relative frequency there is at least ``min_rate``, which caps the
    filter at ``1 / min_rate`` entries, and at least ``min_affinity`` times its frequency in any other language.
    The second rule keeps foreign quotations and shared boilerplate from contaminating a language's filter.
    """
    labelled = labelled.select("doc_id", "lang", "text").filter(all_not_null("lang"))
    doc_counts = sorted(
        labelled.groupBy("lang").count().collect(),
        key=lambda row: (-row["count"], row["lang"]),
    )
    languages = [row["lang"] for row in doc_counts]
    if not languages:
        return LanguageFilter.holding([], [])
    language_index = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    sample_fraction = F.get(
        F.lit([docs_per_language / row["count"] for row in doc_counts]), language_index
    )
    sample = labelled.filter(
        uniform_hash(F.coalesce("doc_id", F.xxhash64("text"))) < sample_fraction
    )
    sample = sample.select(
        language_index.alias("language"), text_or_empty().alias("text")
    )
    partial_counts = sample.mapInArrow(
        _count_ngrams, "language int, gram long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count")),
        "grams",
    )

    totals = dict(counts.groupBy("language").sum("count").collect())
    total = F.get(
        F.lit([float(totals.get(index, 1)) for index in range(len(languages))]),
        F.col("language"),
    )
    rates = counts.withColumn("rate", F.col("count") / total).filter(
        F.col("rate") >= min_rate
    )
    affinity = F.col("rate") / F.max("rate").over(Window.partitionBy("gram"))
    selected = rates.withColumn("affinity", affinity).filter(
        F.col("affinity") >= min_affinity
    )
    language_indices, ngrams = (
        column.to_numpy()
        for column in selected.select("language", "gram").toArrow().columns
    )
    ngrams_by_language = [
        ngrams[language_indices == index].astype(np.uint32)
        for index in range(len(languages))
    ]
    return LanguageFilter.holding(languages, ngrams_by_language)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and a ``score`` from 0 to 1 for each row.

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model is empty. Ties go to
    the language with more training documents. Rows are scored independently, so ids may be null or duplicated.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def identify(texts: pa.Array) -> list[tuple[str, float]]:
        return [broadcast_model.value.identify(text) for text in texts.to_pylist()]

    prediction = arrow_column(
        identify, "lang_pred string, score double", text_or_empty()
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A quarter of the documents are held out from training and flagged."""
    docs = read_corpus(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_filter(docs.filter(~_is_holdout()))
    )
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score"
    )


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


@cache
def _letter_codes() -> np.ndarray:
    """Return a lookup table that maps letter code points to themselves and all others to 0."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return codes * np.char.isalpha(codes.view("U1"))


def _hash_to_slots(hashes: np.ndarray, slots: int) -> np.ndarray:
    return (_SLOT_MULTIPLIERS[:, None] * hashes) >> np.uint32(33 - slots.bit_length())


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in bounded_slices(batch["text"])
    ):
        for language in rows["language"].unique():
            texts = (
                rows["text"].filter(pc.equal(rows["language"], language)).to_pylist()
            )
            hashes = np.concatenate(
                [chunk for text in texts for chunk in iter_ngram_hashes(text)]
            )
            ngrams, counts = np.unique(hashes, return_counts=True)
            columns = {
                "language": pa.repeat(language, len(ngrams)),
                "gram": ngrams.astype(np.int64),
                "count": counts,
            }
            yield pa.record_batch(columns)
