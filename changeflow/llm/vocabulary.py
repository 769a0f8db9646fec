"""Byte-level merge tokenizers, read from the JSON files of the tokenizers library."""

from __future__ import annotations

import json
import os

import tiktoken
from tokenizers import Tokenizer

#: Characters with the Unicode property White_Space, as the inside of a regular expression's brackets.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: How byte-level tokenizers cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The faster library fails on longer runs of white space than this, so longer texts take the other one.
LONG_TEXT = 100_000


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class ByteTokenizer:
    """Ids and bytes of a byte-level vocabulary.

    ``special`` tells whether the names of special tokens inside a text stand
    for those tokens; otherwise they are plain text.
    """

    def __init__(self, model: bytes, special: bool = False):
        self.model, self.special = model, special
        self._fast = None

    def __getstate__(self):
        return {"model": self.model, "special": self.special, "_fast": None}

    def _ready(self):
        if self._fast is None:
            plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
            values = {chr(b): b for b in plain}
            values |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in values.values())}
            source = json.loads(self.model)
            names = {token["content"]: token["id"] for token in source["added_tokens"]}
            ranks = {bytes(map(values.__getitem__, token)): i for token, i in source["model"]["vocab"].items()
                     if token not in names}
            self._tokens = [b""] * (max([*ranks.values(), *names.values()]) + 1)
            for token, i in [*ranks.items(), *((name.encode(), i) for name, i in names.items())]:
                self._tokens[i] = token
            self._slow = Tokenizer.from_str(self.model.decode())
            self._slow.encode_special_tokens = not self.special
            self._fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=names)
        return self._fast

    @property
    def tokens(self) -> list[bytes]:
        """The bytes that each id stands for."""
        self._ready()
        return self._tokens

    def encode(self, text: str) -> list[int]:
        fast = self._ready()
        if len(text) > LONG_TEXT:
            return self._slow.encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all") if self.special else fast.encode_ordinary(text)

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        return list(map(self.encode, texts))
