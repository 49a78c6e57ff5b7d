"""Vectorized extraction of hashed term features from full texts, used by the classifiers."""

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from coverbook.llm.batches import CHUNK_BYTES, slice_by_size, decode_text_chunks

# A term hash and its row index within a chunk are packed into one 64-bit sort key.
TERM_BITS = 44
STEM_SIZES = (4, 5, 6, 7)

_SPACE, _LINE_END, _SYMBOL, _WORD, _IDEOGRAPH = range(5)
_LOWER, _UPPER, _DIGIT = 1, 2, 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_REPEATED_WORD, _REPEATED_PHRASE = 1, 2

# Long texts are processed in chunks that end at a word boundary if there is whitespace nearby.
_CHUNK_PATTERN = re.compile(rf"(?s).{{1,{CHUNK_BYTES}}}\S{{0,256}}")


@dataclass(frozen=True)
class Tokens:
    """Ordered tokens (words, ideographs, symbol runs and newlines), each with its source ``row``."""

    row: np.ndarray
    kind: np.ndarray
    cases: np.ndarray
    start: np.ndarray
    size: np.ndarray
    running_hash: np.ndarray

    def hashes(
        self, selection: np.ndarray | slice, size: int | None = None
    ) -> np.ndarray:
        """Hash the lowercase form of each selected token, or of its first ``size`` characters."""
        start = self.start[selection]
        return (
            self.running_hash[start + (size or self.size[selection])]
            - self.running_hash[start]
        )


@dataclass(frozen=True)
class TermCounts:
    """Sparse term frequencies for a batch of ``rows`` texts, sorted by ``row`` and ``term``."""

    rows: int
    row: np.ndarray
    term: np.ndarray
    count: np.ndarray

    def parts(self, terms_per_part: int) -> Iterator[tuple[slice, "TermCounts"]]:
        """Split into row slices of about ``terms_per_part`` terms, each reindexed from row 0."""
        sizes = np.diff(
            np.searchsorted(self.row, np.arange(self.rows + 1, dtype=self.row.dtype))
        )
        for rows in slice_by_size(sizes, terms_per_part):
            entries = slice(sizes[: rows.start].sum(), sizes[: rows.stop].sum())
            row = self.row[entries] - rows.start
            yield rows, TermCounts(
                rows.stop - rows.start, row, self.term[entries], self.count[entries]
            )


Extractor = Callable[[Tokens], np.ndarray]


def word_terms(tokens: Tokens) -> np.ndarray:
    """Extract words and their prefix stems, which let a model generalise to unseen word forms."""
    word_indices = np.flatnonzero(tokens.kind >= _WORD)
    terms = [_pack_term_keys(tokens.row[word_indices], tokens.hashes(word_indices))]
    for size in STEM_SIZES:
        word_indices = word_indices[tokens.size[word_indices] > size]
        terms.append(
            _pack_term_keys(tokens.row[word_indices], tokens.hashes(word_indices, size))
        )
    return np.concatenate(terms)


def style_terms(tokens: Tokens) -> np.ndarray:
    """Extract tokens, shape unigrams and bigrams, and a marker per word or trigram repetition.

    A word's shape is its mix of lowercase letters, uppercase letters and digits. Shapes and
    repetitions let a model recognise all-caps text, tables or spam made of unseen words.
    """
    row = tokens.row
    shape = (tokens.kind * 8 + tokens.cases).astype(np.uint64)
    shape_bigrams = _pack_term_keys(row[1:], shape[1:] << 8 | shape[:-1])[
        row[1:] == row[:-1]
    ]
    is_word = tokens.kind >= _WORD
    word_rows = row[is_word]
    hashes = tokens.hashes(is_word)
    repeated_word_rows = word_rows[1:][
        (word_rows[1:] == word_rows[:-1]) & (hashes[1:] == hashes[:-1])
    ]
    trigrams = _pack_term_keys(
        word_rows[2:],
        (hashes[:-2] * _HASH_MULTIPLIER + hashes[1:-1]) * _HASH_MULTIPLIER + hashes[2:],
    )
    trigrams = np.sort(trigrams[word_rows[2:] == word_rows[:-2]])
    repeated_phrase_rows = trigrams[1:][trigrams[1:] == trigrams[:-1]] >> TERM_BITS
    repetition_terms = [
        _pack_term_keys(rows, np.full(len(rows), marker, np.uint64))
        for rows, marker in (
            (repeated_word_rows, _REPEATED_WORD),
            (repeated_phrase_rows, _REPEATED_PHRASE),
        )
    ]
    token_terms = _pack_term_keys(row, tokens.hashes(slice(None)))
    return np.concatenate(
        [token_terms, _pack_term_keys(row, shape), shape_bigrams, *repetition_terms]
    )


def count_terms(texts: pa.Array, extract: Extractor) -> Iterator[TermCounts]:
    """Yield term counts for UTF-8 ``texts`` in batches. Each text is counted independently."""
    for _, strings in decode_text_chunks(texts):
        ends = np.cumsum([len(string) + 1 for string in strings])
        chunk_counts = [
            np.unique(
                extract(_tokenize(chunk[0], ends - chunk.start())), return_counts=True
            )
            for chunk in _CHUNK_PATTERN.finditer(" ".join(strings) + " ")
        ]
        keys, counts = map(np.concatenate, zip(*chunk_counts, strict=True))
        if len(chunk_counts) > 1:
            keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse, counts).astype(np.int64)
        yield TermCounts(
            len(strings), keys >> TERM_BITS, keys & (2**TERM_BITS - 1), counts
        )


def _tokenize(chunk: str, text_ends: np.ndarray) -> Tokens:
    code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(np.intp)
    alphabet = np.flatnonzero(np.bincount(code_points))
    char_table = np.zeros((3, alphabet[-1] + 1), np.uint32)
    char_table[:, alphabet] = np.transpose(
        [_classify_character(chr(code)) for code in alphabet]
    )
    kind = char_table[0].astype(np.uint8)[code_points]
    cases = char_table[1].astype(np.uint8)[code_points]
    starts = np.flatnonzero(
        np.r_[True, (kind[1:] != kind[:-1]) | (kind[1:] == _IDEOGRAPH)]
    )
    sizes = np.diff(starts, append=len(code_points))
    char_offsets = np.arange(len(code_points)) - np.repeat(starts, sizes)
    running_hash = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(
        _mix_hashes((char_offsets << 21 | char_table[2][code_points]).view(np.uint64)),
        out=running_hash[1:],
    )
    non_space = np.flatnonzero(kind[starts] != _SPACE)
    cases = np.bitwise_or.reduceat(cases, starts)[non_space]
    starts = starts[non_space]
    tokens_per_text = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    row = np.repeat(np.arange(len(text_ends)), tokens_per_text)
    return Tokens(row, kind[starts], cases, starts, sizes[non_space], running_hash)


def _classify_character(character: str) -> tuple[int, int, int]:
    """Return a character's kind, case flag and lowercase code point."""
    if character.isspace():
        kind = _LINE_END if character == "\n" else _SPACE
    elif unicodedata.category(character)[0] not in "LMN":
        kind = _SYMBOL
    else:
        kind = _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _WORD
    case = _DIGIT if character.isdigit() else _UPPER if character.isupper() else _LOWER
    return kind, case, ord(character.lower()[0])


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> 29
    values *= _HASH_MULTIPLIER
    values ^= values >> 32
    return values


def _pack_term_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return rows << TERM_BITS | (_mix_hashes(hashes) >> 64 - TERM_BITS).view(np.int64)
