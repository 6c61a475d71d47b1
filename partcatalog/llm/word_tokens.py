"""Token ids of whole texts, with each distinct word encoded once.

For tokenizers that drop white space and never join characters across it, the
ids of a text are the ids of its words in order.  Natural text repeats its
words, so a bounded memo of encoded words replaces most of the encoding work.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from partcatalog.llm.texts import Memo

# Words remembered per Python worker (up to twice as many).
MEMO_WORDS = 600_000
# Below this code point, text is composed already and lower-casing is one to one.
PLAIN_LETTERS = "İ"
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The content of a tokenizer file for all executors (a fixed few MB)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def byte_letters() -> dict[int, int]:
    """Byte-level tokenizers write bytes as printable characters: printable
    Latin-1 bytes stand for themselves, the others follow from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class WordTokens(Memo):
    """Maps the bytes of a word to its token ids (little-endian uint32 bytes)."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(self._encode_word, MEMO_WORDS)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.letters = byte_letters()

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        core = text.rstrip(PUNCTUATION)
        if core and core.isalpha() and max(core) < PLAIN_LETTERS:
            if len(core) < len(text):
                return self[core.lower().encode()] + self[text[len(core) :].encode()]
            if (lowered := core.lower()) != core:
                return self[lowered.encode()]
            shown = core if core.isascii() else word.decode("latin-1").translate(self.letters)
            return np.array([t.id for t in self.model.tokenize(shown)], "<u4").tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        """Token ids of a whole text as little-endian uint32 bytes."""
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """One memo per Python worker and vocabulary, kept between tasks."""
    return WordTokens(tokenizer_json)
