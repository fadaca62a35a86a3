"""Token ids of a lower-casing BPE vocabulary with word ends, cached by word.

The vocabulary's file is one that the ``tokenizers`` library reads: text is
NFC-normalised and lower-cased, white space only separates words, and merges run
inside a word. So a text's ids are those of its words in a row, and each
distinct word needs encoding once.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from functools import lru_cache
from pathlib import Path

import regex
import tiktoken
from tokenizers import Tokenizer

_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: White space to str.split(), ordinary characters to the vocabulary's own splitting.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WORD_END = b"\xff"
_MOST_WORDS = 300_000


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    shifted = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}


class _Words(dict):
    """Word to the bytes of its ids (unsigned 32-bit, little-endian), encoded when first asked for."""

    def __init__(self, merges: tiktoken.Encoding, library: Tokenizer):
        self.merges, self.library = merges, library

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _MOST_WORDS:
            self.clear()
        if not word.isascii() and any(unicodedata.category(c) == "Cn" for c in word):
            # Characters newer than Python's tables may be letters to the library, or not.
            self[word] = found = array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes()
            return found
        # Lower-casing is by character: no special form for a sigma at the word's end.
        plain = word.lower() if word.isascii() else unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        ids = array("I")
        for piece in [plain] if plain.isalpha() else _PIECES.findall(plain):
            ids.extend(self.merges._encode_single_piece(piece.encode("utf-8", "replace") + _WORD_END))
        self[word] = found = ids.tobytes()
        return found


class WordTokenizer:
    """Encodes whole texts with the vocabulary in ``data``, the content of its JSON file."""

    def __init__(self, data: str):
        self.library = Tokenizer.from_str(data)
        self.library.encode_special_tokens = True
        special = {t["content"] for t in json.loads(data)["added_tokens"]}
        alphabet, ranks = _byte_alphabet(), {}
        for token, i in json.loads(data)["model"]["vocab"].items():
            if token not in special:
                ends = token.endswith("</w>")
                ranks[bytes(alphabet[c] for c in token.removesuffix("</w>")) + _WORD_END * ends] = i
        self.words = _Words(tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}), self.library)

    def encode(self, text: str) -> bytes:
        """Ids of the text, without special tokens, as unsigned 32-bit little-endian integers."""
        if _SEPARATORS.search(text):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.words.__getitem__, text.split()))


@lru_cache(maxsize=2)
def load(data: str) -> WordTokenizer:
    """The tokenizer of a file's content; a worker process keeps it, and its words, between tasks."""
    return WordTokenizer(data)


def read_vocabulary(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")
