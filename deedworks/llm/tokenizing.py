"""Tokenize text inside Spark tasks with the ``tokenizers`` library."""

import json
import os
import string
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from deedworks.llm.batches import TextFragments, flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

# Pre-tokenizer regex used by word-level BPE vocabularies.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers whose output is unaffected by splitting the text at word boundaries.
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"

_MEMO_BYTES, _MEMO_ENTRY_BYTES = 96 << 20, 140
_FRAGMENTS_PER_CALL = 256


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))


class Encoder:
    """Caching encoder that matches ``tokenizers`` output without special tokens, truncation or padding.

    Most words repeat, so texts are split at boundaries where the pre-tokenizer is guaranteed to split,
    and each distinct fragment is encoded once per task. Texts are encoded whole if the tokenizer's
    splitting rules are not recognized.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._cuts_words = _splits_on_word_boundaries(config)
        added_token_bytes = set(
            "".join(token["content"] for token in config["added_tokens"]).encode()
        )
        added_token_lead_bytes = {
            token["content"].encode()[0] for token in config["added_tokens"]
        }
        self._solid = ~_build_byte_mask(
            {*_WHITESPACE_LEAD_BYTES, *added_token_lead_bytes}
        )
        self._letter = _build_byte_mask(string.ascii_letters.encode())
        self._mark = _build_byte_mask(
            set(string.punctuation.encode()) - added_token_bytes
        )
        self._suffix = config["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab()
        self._at_border = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            self._at_border[token_id] = (
                token.endswith(self._suffix) if self._suffix else token.startswith("Ġ")
            )
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        data, offsets = flatten_bytes(texts)
        split_mask = np.zeros(len(data), bool)
        if self._cuts_words:
            split_mask[:-1] = (
                (data[:-1] == 0x20) | (data[:-1] == 0x0A)
            ) & self._solid.take(data[1:])
            split_mask[offsets[offsets > 0] - 1] = False
            split_mask[1:] |= self._letter.take(data[:-1]) & self._mark.take(data[1:])
        fragments = TextFragments(data, offsets, split_mask)
        distinct = fragments.distinct.to_numpy(zero_copy_only=False)
        if self._memo_bytes > _MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        self._learn([fragment for fragment in distinct if fragment not in self._memo])
        ids, offsets = fragments.substitute(
            pa.array([self._memo[fragment] for fragment in distinct], pa.binary())
        )
        return ids.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize

    def _learn(self, fragments: list[bytes]) -> None:
        words, non_words = [], []
        for fragment in fragments:
            text = fragment.decode(errors="replace")
            is_plain_word = self._cuts_words and text[0] == " " and text[1:].isalpha()
            (words if is_plain_word else non_words).append((fragment, text))
        for group, encode_fn in (
            (words, self._encode_words),
            (non_words, self._encode_each),
        ):
            for batch in batched(group, _FRAGMENTS_PER_CALL):
                keys, texts = zip(*batch)
                encoded = encode_fn(texts)
                self._memo.update(zip(keys, encoded))
                self._memo_bytes += sum(
                    map(len, [*keys, *encoded])
                ) + _MEMO_ENTRY_BYTES * len(keys)

    def _encode_each(self, texts: tuple[str, ...]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]

    def _encode_words(self, words: tuple[str, ...]) -> list[bytes]:
        """Encode plain words as one string, which is twice as fast, then split at word-boundary tokens."""
        [ids] = self._encode_each(("".join(words),))
        boundaries = (
            np.flatnonzero(self._at_border[np.frombuffer(ids, TOKEN_ID_DTYPE)])
            * TOKEN_ID_DTYPE.itemsize
        )
        if len(boundaries) != len(words):
            return self._encode_each(words)
        offsets = (
            [0, *(boundaries + TOKEN_ID_DTYPE.itemsize).tolist()]
            if self._suffix
            else [*boundaries.tolist(), len(ids)]
        )
        return [ids[start:end] for start, end in pairwise(offsets)]


def _build_byte_mask(byte_values) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _splits_on_word_boundaries(config: dict) -> bool:
    """Check that the tokenizer always splits before a word's leading whitespace and at letter-punctuation boundaries."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if config["model"].get("dropout") or any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["normalized"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    ):
        return False
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return normalizer is None
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
            return pattern == _WORD_PATTERN and all(
                step in _LOCAL_NORMALISERS for step in steps
            )
    return False
