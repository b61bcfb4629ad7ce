"""Token ids of whole texts.

``TokenEncoder`` reads a tokenizer file and encodes each distinct word once.
Its tokenizers split a text at white space before they merge
bytes, so the ids of a text are the ids of its words put together.  A corpus
repeats its words, and looking a word up is several times cheaper than merging
its bytes again.  A text whose white space or special tokens make the split
depend on more than single words goes to the tokenizer whole.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

END_ID = 1  # closes every document
END_BYTES = np.array([END_ID], "<u4").tobytes()

# Words kept per worker (about 200 MB); past it the table is started afresh.
TABLE_WORDS = 1_300_000

# Separators that str.split knows but the tokenizers count as symbols.
SYMBOL_SEPARATORS = "\x1c\x1d\x1e\x1f"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default in ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizer folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class WordTable(dict):
    """Ids of words as bytes, each encoded when it is first looked up.

    Both tokenizers merge letters apart from signs, so a word with a sign at
    its end is put together from the two and takes no room of its own.  Some
    letters gain a mark when a tokenizer lower-cases them, as İ does, and the
    mark then merges with the sign; such words stay whole.
    """

    def __init__(self, tokenizer, before: str = ""):
        self.tokenizer, self.before = tokenizer, before
        self.signs = {sign: self._ids(sign) for sign in ".,;:!?"}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        sign = self.signs.get(word[-1:])
        if sign and word[:-1].isalpha() and word[:-1].lower().isalpha():
            return self[word[:-1]] + sign
        if len(self) >= TABLE_WORDS:
            self.clear()
        found = self[word] = self._ids(self.before + word)
        return found


class TokenEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, as the tokenizer file gives them."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = WordTable(self.tokenizer)
        self.words_after_blank = WordTable(self.tokenizer, " ")
        line_end = self._whole("a\nb")[4:-4]
        self.line_end = line_end  # empty where the tokenizer drops white space

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a null text has none."""
        if not text:
            return b""
        if any(s in text for s in self.special) or any(s in text for s in SYMBOL_SEPARATORS):
            return self._whole(text)
        words = text.split()
        if not self.line_end:
            return b"".join(map(self.words.__getitem__, words))
        # Runs of white space, and white space of other kinds, are tokens of their own.
        if text.replace("\n", " ").split(" ") != words:
            return self._whole(text)
        encoded = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            encoded.append(self.words[first] + b"".join(map(self.words_after_blank.__getitem__, rest)))
        return self.line_end.join(encoded)


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """One encoder per worker and tokenizer file, so that its word tables last across tasks."""
    return TokenEncoder(path)
