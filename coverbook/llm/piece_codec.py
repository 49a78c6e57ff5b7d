"""Per-task encoder and decoder for a SentencePiece model.

An Aho-Corasick automaton over the pieces scans a word once. At each position its output links give
every piece that ends there, and each relaxes that position's best score: Viterbi in a single pass.

Unigram models rank paths by score alone. A BPE encoding is the unique path on which re-merging any
two adjacent pieces reproduces that pair, so for BPE the pass follows only those transitions. In
both cases the ids match the model's reference encoding.
"""

import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from io import BytesIO

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

SPACE = "▁"

# Constants from the model's protobuf schema: field numbers, piece types and model types.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_KIND = 3
_MODEL_KIND = 3
_ADDS_SPACE = 3
_TRIMS_SPACES = 4
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10

# Word segmentations and piece-pair checks are cached; both are cleared at about this total size.
CACHE_BYTES = 128 * 2**20
_WORD_BYTES = 128
_CHARACTER_BYTES = 4
_PAIR_BYTES = 40


class SentencePieceCodec:
    """Encode and decode text with a unigram or BPE model, given the bytes of a ``.model`` file."""

    def __init__(self, model: bytes, memory_bytes: int = CACHE_BYTES):
        processor = SentencePieceProcessor(model_proto=model)
        fields = list(_parse_protobuf_fields(model))
        kinds = [
            dict(_parse_protobuf_fields(payload)).get(_KIND, _NORMAL)
            for n, payload in fields
            if n == _PIECE
        ]
        trainer, normalizer = (
            dict(_parse_protobuf_fields(dict(fields).get(n, b"")))
            for n in (_TRAINER, _NORMALIZER)
        )
        if trainer.get(_MODEL_KIND, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        self._merging = trainer.get(_MODEL_KIND) == _BPE
        self._leading_space = normalizer.get(_ADDS_SPACE, 1) or normalizer.get(
            _TRIMS_SPACES, 1
        )
        self._normalize = processor.normalize
        self._unknown = processor.unk_id()
        pieces = processor.id_to_piece(list(range(len(kinds))))
        self._ids, self._reserved, byte_ids = (
            {
                piece: piece_id
                for piece_id, piece in enumerate(pieces)
                if kinds[piece_id] == kind
            }
            for kind in (_NORMAL, _USER_DEFINED, _BYTE)
        )
        self._byte_ids = {
            int(piece[1:-1], 16): piece_id for piece, piece_id in byte_ids.items()
        }
        self._scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._automaton = self._build_automaton()

        self._words = re.compile(_build_word_pattern(self._ids), re.DOTALL).findall
        longest_first = sorted(map(re.escape, self._reserved), key=len, reverse=True)
        self._reserved_pattern = re.compile(f"({'|'.join(longest_first)})")
        self._memory_bytes = self._free_bytes = memory_bytes
        self._segmented: dict[str, bytes] = {}
        self._may_follow: dict[str, dict[str, bool]] = defaultdict(dict)

        surfaces = [piece.replace(SPACE, " ").encode() for piece in pieces]
        for piece_id, kind in enumerate(kinds):
            if kind in (_UNKNOWN, _CONTROL):
                surfaces[piece_id] = processor.decode([piece_id]).encode()
            elif kind == _BYTE:
                surfaces[piece_id] = bytes.fromhex(pieces[piece_id][3:-1])
        self._surfaces = pa.array(surfaces, pa.binary())

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count of each text."""
        encoded = [self._encode(text) for text in texts]
        return np.concatenate(encoded), np.array([len(ids) for ids in encoded])

    def decode(self, encoded: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Null or out-of-vocabulary ids are treated as unknown."""
        ids = encoded.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        offsets = pc.subtract(encoded.offsets, encoded.offsets[0])
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        prefix = " " if self._leading_space else ""
        return [
            raw.decode(errors="replace").removeprefix(prefix)
            for raw in joined.to_pylist()
        ]

    def _encode(self, text: str) -> np.ndarray:
        normalized = self._normalize(text)
        parts = (
            self._reserved_pattern.split(normalized) if self._reserved else [normalized]
        )
        parts[0::2] = map(self._segment, parts[0::2])
        parts[1::2] = [np.int32(self._reserved[part]).tobytes() for part in parts[1::2]]
        ids = np.frombuffer(b"".join(parts), np.int32)
        if self._byte_ids or not len(ids):
            return ids
        is_unknown = ids == self._unknown
        return ids[np.r_[True, ~(is_unknown[1:] & is_unknown[:-1])]]

    def _build_automaton(self) -> ahocorasick.Automaton:
        # A character that only occurs within longer pieces can still match alone, as unknown.
        unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        automaton = ahocorasick.Automaton()
        for piece, score in (
            dict.fromkeys("".join(self._scores), unknown_score) | self._scores
        ).items():
            automaton.add_word(piece, (piece, len(piece), score))
        automaton.make_automaton()
        return automaton

    def _segment(self, text: str) -> bytes:
        """Return the packed ids of normalised text that contains no reserved pieces."""
        get_cached = self._segmented.get
        return b"".join(
            [get_cached(word) or self._learn(word) for word in self._words(text)]
        )

    def _learn(self, word: str) -> bytes:
        if self._free_bytes < 0:
            self._segmented.clear()
            self._may_follow.clear()
            self._free_bytes = self._memory_bytes
        ids = self._segmented[word] = self._viterbi(word)
        self._free_bytes -= _WORD_BYTES + _CHARACTER_BYTES * len(word) + len(ids)
        return ids

    def _viterbi(self, word: str) -> bytes:
        """Return the best path's packed ids, restarting after any out-of-vocabulary character."""
        best_score = [0.0] * (len(word) + 1)
        last_piece = [""] * (len(word) + 1)
        is_bpe = self._merging
        may_follow = self._may_follow
        for i, (piece, size, score) in self._automaton.iter(word):
            end = i + 1
            if is_bpe:
                if last_piece[end]:
                    continue
                prev_piece = last_piece[end - size]
                is_valid_after = may_follow[piece]
                if prev_piece not in is_valid_after:
                    is_valid_after[prev_piece] = self._survives_merging(
                        prev_piece, piece
                    )
                    self._free_bytes -= _PAIR_BYTES
                if not is_valid_after[prev_piece]:
                    continue
            path_score = best_score[end - size] + score
            if path_score > best_score[end] or not last_piece[end]:
                best_score[end], last_piece[end] = path_score, piece
        ids, end = [], len(word)
        while end:
            piece = last_piece[end] or word[end - 1]
            end -= len(piece)
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids += [
                    self._byte_ids.get(byte, self._unknown)
                    for byte in piece.encode()[::-1]
                ]
        return array("i", reversed(ids)).tobytes()

    def _survives_merging(self, left: str, right: str) -> bool:
        """Check whether running BPE on the characters of two adjacent pieces reproduces them."""
        parts = list(left + right)
        while candidates := [
            (-self._scores[parts[i] + parts[i + 1]], i)
            for i in range(len(parts) - 1)
            if parts[i] + parts[i + 1] in self._scores
        ]:
            _, i = min(candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([left, right] if left else [right])


def _build_word_pattern(pieces: Iterable[str]) -> str:
    """Build a regex that splits text into words at boundaries no piece can span.

    This lets each word be segmented independently and only once. Characters that share a piece
    belong to the same alphabet. A word is a run from one alphabet, plus any leading spaces.
    """
    bodies = [body for piece in pieces if len(body := piece.lstrip(SPACE)) > 1]
    if any(SPACE in body for body in bodies):
        return ".+"
    alphabets = []
    for chars in map(set, bodies):
        if not any(chars <= alphabet for alphabet in reversed(alphabets)):
            merged = chars.union(
                *(alphabet for alphabet in alphabets if alphabet & chars)
            )
            alphabets = [
                *(alphabet for alphabet in alphabets if not alphabet & chars),
                merged,
            ]
    runs = [
        f"[{re.escape(''.join(chars))}]+" for chars in sorted(alphabets, key=len)[::-1]
    ]
    return f"{SPACE}*(?:{'|'.join([*runs, '.'])})"


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf (field number, value) pairs, to read settings the library does not expose."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
            if wire_type
            else read_varint()
        )
