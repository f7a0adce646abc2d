"""A byte-pair encoding (BPE) vocabulary with a backtracking encoder and an offset-table decoder.

A word's encoding is the unique segmentation in which every pair of adjacent tokens is *compatible*:
running BPE on their symbols would produce exactly those two tokens. Merges therefore never need to be
replayed. One Aho-Corasick scan finds the longest token at every position; the encoder tries that token,
then its shorter prefixes, and backtracks when none is compatible. Failed positions are never
retried, so encoding time is linear in the length of the word.
"""

from __future__ import annotations

import json
import math
import string
import struct
from collections.abc import Callable, Hashable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from account_pulse.llm.word_table import WordEncodingCache

TOKEN_ID_DTYPE = np.dtype("<u4")

REMEMBERED_BYTES = 80 * 2**20
REMEMBERED_PAIRS = 300_000

# Vocabulary files map each byte to a printable character: these to themselves, the rest to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {
    0x100 + index: byte
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}
# Offset added to the last byte of a word to form a distinct end-of-word symbol.
_WORD_END = 0x100
# Text without these lead bytes lies below U+0300: it has no combining marks, and all Unicode versions agree on it.
_NON_LATIN_PATTERN = regex.compile(rb"[\xcc-\xff]")

# Preprocessing rules of vocabularies that lowercase text and drop whitespace, so words can be encoded independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_find_pieces = regex.compile(_WORD_PATTERN).findall
# Under those rules no token spans a letter-to-punctuation boundary, except for the punctuation in special tokens.
_LETTER, _MARK = 1, 2
_BYTE_CLASSES = bytes(
    (
        _LETTER
        if char in string.ascii_letters
        else _MARK if char in string.punctuation and char not in "|_" else 0
    )
    for char in map(chr, range(0x100))
)


class _BoundedCache(dict):
    """A cache that computes missing values on demand and is cleared when it reaches ``max_size`` entries."""

    def __init__(self, compute: Callable, max_size: int) -> None:
        self._compute, self._limit = compute, max_size

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self._limit:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class BacktrackingEncoder:
    """Segments a string of symbols into the same tokens as applying BPE merges in rank order."""

    def __init__(
        self, id_to_symbols: dict[int, str], merges: list[tuple[int, int, int]]
    ) -> None:
        """``merges`` holds (left, right, merged) ids in rank order. Every individual symbol must be a token."""
        self._size = vocab_size = max(id_to_symbols) + 1
        self._merge_rank = {
            left * vocab_size + right: rank
            for rank, (left, right, _) in enumerate(merges)
        }
        self._origin = [(-1, token, token) for token in range(vocab_size)]
        reachable = {
            token_text: token
            for token, token_text in id_to_symbols.items()
            if len(token_text) == 1
        }
        for rank, (left, right, merged) in enumerate(merges):
            # A merge is unreachable if an earlier merge always crosses the boundary between its two tokens.
            if (
                id_to_symbols[left] in reachable
                and id_to_symbols[right] in reachable
                and self._seam_holds(left, right, rank)
            ):
                self._origin[merged] = (rank, left, right)
                reachable[id_to_symbols[merged]] = merged

        # Single symbols match everywhere, so the automaton need not report them.
        self._symbols = {
            token_text: token
            for token_text, token in reachable.items()
            if len(token_text) == 1
        }
        matcher = ahocorasick.Automaton()
        self._length = [1] * vocab_size
        self._shorter = [None] * vocab_size
        for token_text, token in reachable.items():
            if len(token_text) > 1:
                matcher.add_word(token_text, token)
                prefixes = (
                    token_text[:end] for end in range(len(token_text) - 1, 0, -1)
                )
                self._length[token] = len(token_text)
                self._shorter[token] = next(
                    reachable[prefix] for prefix in prefixes if prefix in reachable
                )
        matcher.make_automaton()
        self._matches = matcher.iter if len(matcher) else lambda symbols: ()
        self._compatible = _BoundedCache(
            lambda pair: self._seam_holds(*divmod(pair, vocab_size), math.inf),
            REMEMBERED_PAIRS,
        )

    def _seam_holds(self, left: int, right: int, rank_limit: float) -> bool:
        """Check that no merge ranked below ``rank_limit`` crosses the token boundary by undoing merges, latest first."""
        while self._merge_rank.get(left * self._size + right, rank_limit) >= rank_limit:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # When ranks tie, the leftmost merge is applied first.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False

    def encode(self, symbols: str) -> list[int]:
        """Return the token ids for a non-empty string of symbols."""
        lengths = self._length
        next_prefix = self._shorter
        compatible = self._compatible
        vocab_size = self._size
        longest_match = [*map(self._symbols.__getitem__, symbols)]
        # Matches are ordered by end position, so the longest match at each start position is written last.
        for last_index, token in self._matches(symbols):
            longest_match[last_index + 1 - lengths[token]] = token
        tokens = []
        failed_positions = set()
        start = 0
        token = longest_match[0]
        while True:
            end = start + lengths[token]
            if end not in failed_positions and (
                not tokens or compatible[tokens[-1] * vocab_size + token]
            ):
                tokens.append(token)
                if end == len(symbols):
                    return tokens
                start, token = end, longest_match[end]
            elif (token := next_prefix[token]) is None:
                failed_positions.add(start)
                token = tokens.pop()
                start -= lengths[token]


class Vocabulary:
    """A byte-level BPE vocabulary loaded from the JSON format of the ``tokenizers`` library.

    Token ids are packed as little-endian unsigned 32-bit integers. The library is only used to normalise
    and pre-tokenize text where the result depends on its Unicode tables; it is never given the merges.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        validate_tokenizer_spec(spec)
        model = spec["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._word_end = _WORD_END if suffix else 0

        def to_symbols(token: str) -> str:
            symbols = token.removesuffix(suffix).translate(_CODE_POINT_TO_BYTE)
            return self._ended(symbols) if token.endswith(suffix) else symbols

        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._encoder = BacktrackingEncoder(
            {token_id: to_symbols(token) for token, token_id in vocab.items()},
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ],
        )
        self._text_rules = Tokenizer.from_str(
            json.dumps(spec | {"model": model | {"vocab": {}, "merges": []}})
        )
        added_tokens = sorted(self._added, key=len, reverse=True)
        self._split_added = regex.compile(
            f"({'|'.join(map(regex.escape, added_tokens)) or '(?!)'})"
        ).split
        self._by_word = (
            (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and spec["pre_tokenizer"].get("pretokenizers") == _WORD_SPLITTERS
            and all(regex.fullmatch(r"<\|\w+\|>", token) for token in self._added)
        )
        self._words = WordEncodingCache(self._encode_word, REMEMBERED_BYTES)
        self._pieces = _BoundedCache(
            lambda piece: self._encode_piece(piece.translate(_CODE_POINT_TO_BYTE)),
            REMEMBERED_PAIRS,
        )

        # Without a decoder, tokens are output as they appear in the vocabulary file, separated by spaces.
        self._separator = b"" if spec["decoder"] else b" "
        id_to_bytes = {
            i: (
                t.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
                if spec["decoder"]
                else t.encode()
            )
            for t, i in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        entries = [
            id_to_bytes[token_id] + self._separator if token_id in id_to_bytes else b""
            for token_id in range(max(id_to_bytes) + 2)
        ]
        offsets = np.cumsum([0, *map(len, entries)], dtype=np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(entries))]
        self._offset_table = pa.Array.from_buffers(
            pa.large_binary(), len(entries), buffers
        )

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return the packed token ids of each text. No special tokens are added, but any in the text get their ids.

        When words can be encoded independently, each distinct word in the batch is looked up only once.
        """
        if not self._by_word:
            return [self._encode_text(text) for text in texts]
        words = _split_words(texts)
        dict_encoded = words.flatten().view(pa.binary()).dictionary_encode()
        ids = self._words.results(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def decode(self, ids: bytes) -> str:
        """Decode packed token ids to text, including special tokens. Out-of-vocabulary ids are skipped."""
        entries = self._offset_table.take(
            np.minimum(np.frombuffer(ids, TOKEN_ID_DTYPE), len(self._offset_table) - 1)
        )
        joined = (
            entries.buffers()[2][: entries.total_values_length].to_pybytes()
            if ids
            else b""
        )
        return joined.removesuffix(self._separator).decode(errors="replace")

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if "<|" in text or not word.isascii() and _NON_LATIN_PATTERN.search(word):
            return self._encode_text(text)
        lowercased = text.lower()
        pieces = [lowercased] if lowercased.isalpha() else _find_pieces(lowercased)
        return b"".join(
            [self._encode_piece(piece.encode().decode("latin-1")) for piece in pieces]
        )

    def _encode_text(self, text: str) -> bytes:
        normalizer = self._text_rules.normalizer
        pre_tokenizer = self._text_rules.pre_tokenizer
        encoded_parts = []
        for index, segment in enumerate(self._split_added(text)):
            if index % 2:
                encoded_parts.append(struct.pack("<I", self._added[segment]))
            elif segment:
                pieces = pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(segment) if normalizer else segment
                )
                encoded_parts.extend(self._pieces[piece] for piece, _ in pieces)
        return b"".join(encoded_parts)

    def _encode_piece(self, symbols: str) -> bytes:
        tokens = self._encoder.encode(self._ended(symbols))
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def _ended(self, symbols: str) -> str:
        return symbols[:-1] + chr(ord(symbols[-1]) + self._word_end)


def _split_words(texts: Sequence[str]) -> pa.ListArray:
    """Split each text into words. Trailing punctuation is split off, which greatly reduces word cardinality."""
    encoded = [text.encode() + b" " for text in texts]
    joined = b"".join(encoded)
    offsets = np.cumsum([0, *map(len, encoded)])
    byte_classes = np.frombuffer(joined.translate(_BYTE_CLASSES), np.uint8)
    split_points = (
        np.flatnonzero((byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _MARK)) + 1
    )
    delimited = np.insert(np.frombuffer(joined, np.uint8), split_points, ord(" "))
    buffers = [
        None,
        pa.py_buffer(
            (offsets + np.searchsorted(split_points, offsets)).astype(np.int32)
        ),
        pa.py_buffer(delimited),
    ]
    return pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.string(), len(texts), buffers)
    )


def validate_tokenizer_spec(spec: dict) -> None:
    """Raise ``ValueError`` for a spec that this module would encode or decode differently from ``tokenizers``."""
    model = spec["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(spec["pre_tokenizer"]):
        raise ValueError("the tokenizer must be a byte-level BPE")
    unsupported = [option for option in model_options if model.get(option)]
    unsupported += [
        option
        for option in token_options
        if any(token[option] for token in spec["added_tokens"])
    ]
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append("decoder")
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {unsupported}")
