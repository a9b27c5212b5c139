"""Token ids of whole texts for a byte-level BPE vocabulary in a tokenizer JSON file."""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np

# The split pattern of the byte-level vocabulary.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

LONG_GAP = 10_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the file: printable bytes stand
    for themselves, the others for the letters from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TextEncoder:
    """Encodes texts without adding special tokens.

    The vocabulary runs in ``tiktoken``, which is several times faster. Texts that hold the
    string of a special token go through ``tokenizers``, which maps it to its id, and so do
    texts with very long runs of white space, which overflow the other's stack.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self.special = [t["content"] for t in stored["added_tokens"]]
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in stored["model"]["vocab"].items() if token not in self.special}
        self.plain = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                                       mergeable_ranks=ranks, special_tokens={})
        self.full = Tokenizer.from_file(path)
        self.long_gap = re.compile(r"\s{%d}" % LONG_GAP)

    def encode(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special) or self.long_gap.search(text):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.plain.encode_ordinary(text), "<u4")


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and tokenizer file."""
    return TextEncoder(path)
