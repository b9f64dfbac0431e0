"""Cached tokenization using a ``tokenizers`` JSON file, several times faster than encoding each text from scratch.

Most words in a corpus are repeats. Texts are split only where the tokenizer's own pre-tokenizer also splits, and
each task caches the token ids of the segments, so the result is identical to encoding the full text. A tokenizer that
is not known to split at those boundaries receives full texts instead.
"""

import hashlib
import json
import os
import re
import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache, cached_property, lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column

from wardledger.errors import UsageError
from wardledger.llm.texts import (
    lengths_to_offsets,
    concat_ranges,
    apply_text_udf,
    utf8_bytes,
)

MAX_CACHED_SEGMENTS = 600_000
MAX_CACHED_SEGMENT_LENGTH = 32

# Texts are split before whitespace that follows non-whitespace, and before punctuation that follows a letter, except
# for punctuation that may appear inside a special token such as <|end_of_text|>.
CUT_SPACES = " \n"
CUT_MARKS = re.sub("[|/_>]", "", string.punctuation)

# The split pattern of word-level BPE vocabularies and the corresponding normalizers.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
WORD_NORMALIZERS = [{"type": "NFC"}, WHITESPACE_NORMALIZER, {"type": "Lowercase"}]

# Matches a segment that both tokenizer types treat as a single word and that is already NFC-normalized.
PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_CODE_POINT = [
    0x100 + UNPRINTABLE_BYTES.index(byte) if byte in UNPRINTABLE_BYTES else byte
    for byte in range(256)
]


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer definition, serialized with each task so that executors do not need a copy of its file."""

    version: str
    definition: str = field(repr=False, compare=False)

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "Tokenizer":
        """Load a JSON file from ``folder`` (default ``$TOKENIZER_DIR``). The version is its stem and content hash."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise UsageError(
                f"name the folder that holds {file_name}, or set TOKENIZER_DIR"
            )
        path = Path(folder, file_name)
        content = path.read_bytes()
        return cls(
            f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}", content.decode()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without adding special tokens, and the offsets that delimit each text."""
        return self._encoder.encode(texts)

    def count(self, text: Column | str) -> Column:
        """Return the token count of the full text, or 0 for null."""
        return apply_text_udf(
            lambda texts: pa.array(np.diff(self.encode(texts)[1])), "bigint", text
        )

    def __reduce__(self) -> tuple:
        """Pickle without the segment cache, so each task builds its own and frees it on completion."""
        return Tokenizer, (self.version, self.definition)

    @cached_property
    def _encoder(self) -> "_Encoder":
        return _Encoder(_get_cached_tokenizer(self.definition))


@lru_cache(maxsize=2)
def _get_cached_tokenizer(definition: str) -> tokenizers.Tokenizer:
    """Return an instance shared by all of a worker's tasks, because each discarded instance leaks a few megabytes."""
    return tokenizers.Tokenizer.from_str(definition)


class _Encoder:
    def __init__(self, tokenizer: tokenizers.Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._normalize_word = _get_word_normalizer(tokenizer)
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = utf8_bytes(texts)
        is_boundary = (
            _find_word_boundaries(content)
            if self._normalize_word
            else np.zeros(len(content) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
        )
        dict_array = segments.dictionary_encode()
        if len(self._known) > MAX_CACHED_SEGMENTS:
            # Evict the newest entries, since the segments seen first tend to be the most frequent.
            self._known = dict(
                islice(self._known.items(), MAX_CACHED_SEGMENTS * 2 // 3)
            )
        get_cached = self._known.get
        encode_segment = self._learn
        encoded = [
            get_cached(segment) or encode_segment(segment)
            for segment in dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        ]
        token_counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        codes = dict_array.indices.to_numpy()
        ids = np.frombuffer(b"".join(encoded), np.uint32)[
            concat_ranges(lengths_to_offsets(token_counts)[codes], token_counts[codes])
        ]
        return (
            ids,
            lengths_to_offsets(token_counts[codes])[
                np.searchsorted(boundaries, text_offsets)
            ],
        )

    def _learn(self, segment: str) -> bytes:
        """Encode an uncached segment. Plain words go straight to the BPE merges, a third of the tokenizer's runtime."""
        if self._normalize_word and PLAIN_WORD_PATTERN.fullmatch(segment):
            byte_level_word = (
                self._normalize_word(segment)
                .encode()
                .decode("latin-1")
                .translate(BYTE_TO_CODE_POINT)
            )
            ids = [token.id for token in self._model.tokenize(byte_level_word)]
        else:
            ids = self._tokenizer.encode(segment, add_special_tokens=False).ids
        encoded = array("I", ids).tobytes()
        if len(segment) <= MAX_CACHED_SEGMENT_LENGTH:
            self._known[segment] = encoded
        return encoded


def _find_word_boundaries(content: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets, including the end, marking where a word-splitting tokenizer always splits."""
    # All characters with the UTF-8 lead byte 0xC3 are letters, except two arithmetic signs. Treat the letters as "aa".
    normalized = content.copy()
    lead_idx = np.flatnonzero(content == 0xC3)
    lead_idx = lead_idx[content[lead_idx + 1] | 0x20 != 0xB7]
    normalized[lead_idx] = normalized[lead_idx + 1] = ord("a")
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = _byte_pair_boundary_table().take(
        normalized[:-1].astype(np.uint16) << 8 | normalized[1:]
    )
    line_starts = np.flatnonzero(is_boundary[:-2] & (content[:-1] == ord("\n"))) + 1
    is_boundary[line_starts] = np.strings.isalpha(normalized[line_starts].view("S1"))
    return is_boundary


@cache
def _byte_pair_boundary_table() -> np.ndarray:
    """Build a lookup table marking the pairs of adjacent bytes that always have a word boundary between them."""
    is_boundary = np.zeros((256, 256), bool)
    whitespace_end_bytes = {
        character.encode()[-1]
        for character in map(chr, range(0x3001))
        if character.isspace()
    }
    is_boundary[
        np.ix_(
            sorted(set(range(256)) - whitespace_end_bytes), list(CUT_SPACES.encode())
        )
    ] = True
    is_boundary[
        np.ix_(list(string.ascii_letters.encode()), list(CUT_MARKS.encode()))
    ] = True
    return is_boundary


def _get_word_normalizer(
    tokenizer: tokenizers.Tokenizer,
) -> Callable[[str], str] | None:
    """Return the tokenizer's pre-merge normalization for plain words, or None if it is not known to split on words."""

    def get_step_configs(component: object, steps_key: str) -> list[dict]:
        config = (
            json.loads(component.__getstate__())
            if component is not None
            else {steps_key: []}
        )
        return config.get(steps_key, [config])

    for token in tokenizer.get_added_tokens_decoder().values():
        if (
            token.lstrip
            or token.rstrip
            or token.single_word
            or not re.fullmatch(r"<[|/\w]+>", token.content)
        ):
            return None
    normalizers = get_step_configs(tokenizer.normalizer, "normalizers")
    match get_step_configs(tokenizer.pre_tokenizer, "pretokenizers"):
        case [
            {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
        ] if not normalizers:
            return str
        case [
            split,
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ]:
            if split == WORD_PRE_TOKENIZER and normalizers == WORD_NORMALIZERS:
                return lambda word: word.lstrip().lower()
    return None
