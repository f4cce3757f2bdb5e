"""Token ids of whole texts, with each distinct word encoded once.

A byte-level BPE splits a text before it merges bytes, and no token runs from a
visible character into the white space behind it.  A text can therefore be cut
in front of its white space and the cuts encoded apart, with the same ids as
the whole.  Texts repeat their words, so dictionaries answer for most cuts and
the tokenizer only sees new ones.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: White space as the tokenizer splits at it: Python's \s without the separators 1C to 1F.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CUT = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_SIGNS = (",", ".")
#: The characters that stand for bytes in the model: printable Latin-1 for itself, the others from 256 on.
_PRINTABLE = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
_BYTE_SIGNS = "".join(
    chr(b if b in _PRINTABLE else 256 + b - sum(p < b for p in _PRINTABLE)) for b in range(256)
)
_SPACES_MEET = re.compile(f"[{_SPACE}][{_SPACE}]")


def default_tokenizer() -> str:
    """Path of the byte-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _Known(dict):
    """Ids of the cuts seen so far, each standing behind ``before``.

    ``limit`` bounds the memory: a full dictionary is emptied and fills again,
    which changes the speed and never the ids.
    """

    def __init__(self, tokenizer: Tokenizer, before: str, limit: int) -> None:
        super().__init__()
        self._tokenizer, self._before, self._limit = tokenizer, before, limit
        self._merge, self._before_signs = tokenizer.model.tokenize, before.translate(_BYTE_SIGNS)
        self._signs = {sign: self._encoded(sign) for sign in _SIGNS}

    def __missing__(self, cut: str) -> bytes:
        if cut[-1:] in _SIGNS and cut[-2:-1].isalpha():  # a token never joins a letter and a sign
            ids = self[cut[:-1]] + self._signs[cut[-1]]
        elif cut.isalpha() and (cut.isascii() or max(cut) < "\u0250"):  # letters are one piece, so the model can answer
            signs = cut if cut.isascii() else cut.encode().decode("latin-1").translate(_BYTE_SIGNS)
            ids = array("I", [token.id for token in self._merge(self._before_signs + signs)]).tobytes()
        else:
            ids = self._encoded(self._before + cut)
        if len(cut) <= 64:
            if len(self) >= self._limit:
                self.clear()
            self[cut] = ids
        return ids

    def _encoded(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class TextEncoder:
    """Encodes texts to their ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, max_known: int = 300_000) -> None:
        tokenizer = Tokenizer.from_file(path)
        self._alone = _Known(tokenizer, "", max_known // 4)
        self._spaced = _Known(tokenizer, " ", max_known)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; a missing text is empty."""
        if not text:
            return b""
        alone, spaced = self._alone.__getitem__, self._spaced.__getitem__
        if _SPACES_MEET.search(text):
            return b"".join(map(alone, _CUT.findall(text)))
        lines = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            lines.append(b"".join([alone(first), *map(spaced, rest)]))
        return alone("\n").join(lines)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of this Python process, which tasks that follow one another share with all it has seen."""
    return TextEncoder(path)
