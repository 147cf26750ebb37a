"""Encode text as token ids with a trained `tokenizers` vocabulary."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import partial
from pathlib import Path

from tokenizers import Tokenizer

ID_BYTES = 4

_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 40

# Preprocessing used by a word-level tokenizer: lowercase, drop whitespace, and split letters,
# digits and punctuation. With these steps, encoding word by word matches encoding the full text.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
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

# Matches lowercase Latin-1 letters followed by ASCII punctuation other than the apostrophe.
_PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")

# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_BYTE_TO_UNICODE = {
    byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])
}


class TextEncoder:
    """Encodes UTF-8 text as little-endian 32-bit token ids, followed by `end_id`.

    The tokenizer file is read on construction and serialised with the encoder, so executors don't
    need a local copy. Word-level tokenizers use a per-word cache, which produces the same ids many
    times faster.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end = end_id.to_bytes(ID_BYTES, "little")
        self._whole = self._words = None

        config = json.loads(self._definition)
        self._special = [
            token["content"].encode().lower() for token in config["added_tokens"]
        ]
        self._is_word_level = (
            config["normalizer"]
            == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
            and config["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
            and not any(token["normalized"] for token in config["added_tokens"])
        )

    def encode(self, text: bytes) -> bytes:
        if self._whole is None:
            self._load()
        lowered = text.lower()
        if self._is_word_level and not any(token in lowered for token in self._special):
            return b"".join(map(self._words.__getitem__, lowered.split())) + self._end
        return self._whole(text) + self._end

    def _load(self) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._whole, self._words = partial(
            _encode_to_bytes, tokenizer
        ), _WordTokenCache(tokenizer)


def load_default_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the default encoder from `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    return TextEncoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        2,
    )


def _encode_to_bytes(tokenizer: Tokenizer, text: bytes) -> bytes:
    decoded = text.decode(errors="replace")
    (encoding,) = tokenizer.encode_batch_fast([decoded], add_special_tokens=False)
    return array("I", encoding.ids).tobytes()


class _WordTokenCache(dict):
    """Bounded cache of token ids by word. There is no eviction, as frequent words appear early.

    Normalisation and pre-tokenization cost far more than BPE merging, so they are skipped for
    plain words, which don't need them.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():
            ids = self._merged(word.decode())
        elif not (match := _PLAIN_WORD.fullmatch(word.decode(errors="replace"))):
            ids = _encode_to_bytes(self._tokenizer, word)
        elif all(match.groups()):
            ids = self[word[: -len(match[2])]] + self[word[-len(match[2]) :]]
        else:
            ids = self._merged(word.decode("latin-1").translate(_BYTE_TO_UNICODE))
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def _merged(self, pre_token: str) -> bytes:
        return array("I", [token.id for token in self._merge(pre_token)]).tobytes()
