"""Sparse word and stem features for whole texts and for passages of long texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallylake.llm.ordinal_regression import CooMatrix

STEM_LENGTHS = (4, 6)
_SHORT_TEXT_WORDS = 50


@dataclass(frozen=True)
class TermOccurrences:
    """Occurrences of ``terms`` as parallel arrays of text index, word position and term index.

    Terms are lowercased words and their stems, marked by a trailing hyphen. ``lengths`` holds each text's word count.
    """

    rows: np.ndarray
    places: np.ndarray
    columns: np.ndarray
    lengths: np.ndarray
    terms: pa.Array

    @classmethod
    def find(
        cls, texts: pa.Array, vocabulary: list[str] | None = None
    ) -> TermOccurrences:
        """Find occurrences of the ``vocabulary`` terms, or of all terms by default. Texts must not be null."""
        tokens = pc.ascii_split_whitespace(texts)
        lengths = pc.list_value_length(tokens).to_numpy()
        encoded = pc.dictionary_encode(pc.list_flatten(tokens))
        token_indices, terms = _extract_terms(encoded.dictionary)
        feature_names = (
            terms.unique() if vocabulary is None else pa.array(vocabulary, terms.type)
        )
        term_lookup = pa.table(
            {"spelling": token_indices, "column": pc.index_in(terms, feature_names)}
        ).drop_null()

        has_term = np.zeros(len(encoded.dictionary), bool)
        has_term[term_lookup["spelling"].to_numpy()] = True
        matched_indices = np.flatnonzero(has_term[encoded.indices.to_numpy()])
        rows = pc.list_parent_indices(tokens).to_numpy()[matched_indices]
        positions = matched_indices - (np.cumsum(lengths) - lengths)[rows]
        matched_tokens = pa.table(
            {
                "row": rows,
                "place": positions,
                "spelling": encoded.indices.take(matched_indices),
            }
        )
        occurrences = matched_tokens.join(
            term_lookup, "spelling", join_type="inner", use_threads=False
        )
        return cls(
            *(occurrences[name].to_numpy() for name in ("row", "place", "column")),
            lengths,
            feature_names,
        )

    def by_text(self) -> CooMatrix:
        """Return the document-term matrix, with one row per text and one column per term."""
        return self._weighted(self.rows, self.columns, self.lengths)

    def by_passage(self, passage_words: int) -> tuple[CooMatrix, np.ndarray]:
        """Return a feature matrix with one row per passage containing a term, and each passage's text index.

        Only texts longer than ``passage_words`` words have passages: sliding windows of that size with 50% overlap.
        """
        in_long_text = self.lengths[self.rows] > passage_words
        half_window_keys = (
            self.rows[in_long_text] << 32
            | 2 * self.places[in_long_text] // passage_words
        )
        passage_keys, rows = np.unique(
            np.concatenate((half_window_keys, half_window_keys + 1)),
            return_inverse=True,
        )
        columns = np.tile(self.columns[in_long_text], 2)
        return (
            self._weighted(rows, columns, np.full(len(passage_keys), passage_words)),
            passage_keys >> 32,
        )

    def _weighted(
        self, rows: np.ndarray, columns: np.ndarray, lengths: np.ndarray
    ) -> CooMatrix:
        """Build a matrix of square-root term frequencies with sublinear length normalization."""
        n_terms = len(self.terms)
        flat_indices, counts = np.unique(rows * n_terms + columns, return_counts=True)
        rows, columns = np.divmod(flat_indices, max(n_terms, 1))
        length_norm = (1 + lengths / _SHORT_TEXT_WORDS) ** 0.25
        return CooMatrix(
            rows, columns, np.sqrt(counts) / length_norm[rows], (len(lengths), n_terms)
        )


def _extract_terms(tokens: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Extract all words and stems from ``tokens`` as parallel arrays of token index and term."""
    word_lists = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM\pN]+")
    parent_indices = pc.list_parent_indices(word_lists).cast(pa.int32())
    words = pc.list_flatten(word_lists)
    lengths = pc.utf8_length(words).to_numpy()
    token_indices = [parent_indices.filter(lengths > 0)]
    terms = [words.filter(lengths > 0)]
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            words.filter(lengths >= stem_length), 0, stem_length
        )
        token_indices.append(parent_indices.filter(lengths >= stem_length))
        terms.append(pc.utf8_rpad(stems, stem_length + 1, "-"))
    return pa.concat_arrays(token_indices), pa.concat_arrays(terms)
