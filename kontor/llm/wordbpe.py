"""Byte-pair encoding with word ends, cut first at byte pairs that no token holds."""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from kontor.llm.tokens import byte_letters

LETTERS_PER_BLOCK = 1_000_000
CACHED_BYTES = 64
LETTER, NUMBER, SPACE, OTHER = range(4)


def letter_kinds() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for each code point."""
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, runs in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        kinds[np.frombuffer("".join(regex.findall(runs, every)).encode("utf-32-le"), np.uint32)] = kind
    return kinds


def word_starts(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where a word, or white space between words, begins in a text of code points.

    Runs of letters and runs of other signs are words, and so is every digit. An apostrophe
    by itself before s, t, m, d, re, ve or ll forms a word with these letters.
    """
    starts = np.append(True, (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER))
    at = np.flatnonzero((codes == ord("'")) & starts)
    at = at[at + 1 < len(codes)]
    first, second = codes[at + 1], np.append(codes, 0)[at + 2]
    one = np.isin(first, [ord(c) for c in "stmd"])
    two = ((np.isin(first, [ord("r"), ord("v")]) & (second == ord("e")))
           | ((first == ord("l")) & (second == ord("l"))))
    starts[at[one | two] + 1] = False
    ends = np.append(at[one] + 2, at[two] + 3)
    starts[ends[ends < len(codes)]] = True
    return starts


class WordEncoder:
    """Gives texts the ids that the ``tokenizers`` library gives them with the same file.

    Two bytes that stand side by side in no token can never be merged, so every word falls
    apart between them, and each fragment has the same ids alone as in its word. A block of
    text is cut at all these places at once, and each distinct fragment is encoded once.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.kinds = letter_kinds()
        self.bytes = byte_letters()
        self.letters = {b: c for c, b in self.bytes.items()}
        vocabulary, end = stored["model"]["vocab"], stored["model"]["end_of_word_suffix"]
        self.inside = np.zeros(1 << 16, bool)
        for token in vocabulary:
            codes = np.array([self.bytes[c] for c in token.removesuffix(end)])
            self.inside[codes[:-1] << 8 | codes[1:]] = True

        # The last fragment of a word ends with the word-end mark, the others have none.
        self.last = library.model
        stored["model"]["end_of_word_suffix"] = None
        self.inner = Tokenizer.from_str(json.dumps(stored)).model
        self.cached_ids = functools.lru_cache(300_000)(self.fragment_ids)

        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.special_text = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        names = {i: t for t, i in (vocabulary | self.special).items()}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())

    def fragment_ids(self, fragment: bytes, is_last: bool) -> tuple[int, ...]:
        model = self.last if is_last else self.inner
        return tuple(t.id for t in model.tokenize("".join(map(self.letters.__getitem__, fragment))))

    def encode_words(self, data: np.ndarray, starts: np.ndarray, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of UTF-8 text, and for each the byte at which its fragment begins.

        ``starts`` marks the bytes at which words begin, ``blank`` those between words.
        """
        cuts = starts.copy()
        cuts[1:] |= ~self.inside[data[:-1].astype(np.uint16) << 8 | data[1:]]
        begin = np.flatnonzero(cuts)
        offsets = np.append(begin, len(data))
        pieces = pa.Array.from_buffers(pa.binary(), len(begin), [
            None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        kept = ~blank[begin]
        codes = (pieces.indices.to_numpy() * 2 + np.append(starts, True)[offsets[1:]])[kept]

        distinct = pieces.dictionary.to_pylist()
        used = np.flatnonzero(np.bincount(codes, minlength=2 * len(distinct)))
        found = [(self.cached_ids if len(distinct[c >> 1]) <= CACHED_BYTES else self.fragment_ids)(
            distinct[c >> 1], bool(c & 1)) for c in used.tolist()]
        table = np.fromiter(chain.from_iterable(found), np.int32)
        counts, first = np.zeros((2, 2 * len(distinct)), np.int64)
        counts[used] = [len(ids) for ids in found]
        first[used] = np.cumsum(counts[used]) - counts[used]

        n = counts[codes]
        place = np.arange(n.sum()) + np.repeat(first[codes] - np.cumsum(n) + n, n)
        return table[place], np.repeat(begin[kept], n)

    def encode_lowered(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of normalized text, and the letter at which the fragment of each begins."""
        data = np.frombuffer(text.encode(), np.uint8)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kinds = self.kinds[codes]
        is_letter = (data & 0xC0) != 0x80
        letter = np.cumsum(is_letter) - 1
        starts = np.zeros(len(data), bool)
        starts[is_letter] = word_starts(codes, kinds)
        ids, begin = self.encode_words(data, starts, (kinds == SPACE)[letter])
        return ids, letter[begin]

    def encode_unknown(self, text: str) -> np.ndarray:
        """The ids of a text with characters that Python's tables do not know yet: the
        library's own rules find the words."""
        words = [bytes(map(self.bytes.__getitem__, letters)) for letters, _ in
                 self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]
        data = np.frombuffer(b"".join(words), np.uint8)
        starts = np.zeros(len(data), bool)
        starts[np.cumsum([0, *map(len, words)])[:-1]] = True
        return self.encode_words(data, starts, np.zeros(len(data), bool))[0]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and the number of ids of each."""
        split = [self.special_text.split(t) if any(s in t for s in self.special) else [t] for t in texts]
        parts = list(chain.from_iterable(split))
        given = {}
        for at, part in enumerate(parts):
            if part in self.special:
                given[at] = np.array([self.special[part]], np.int32)
            elif not part.isascii() and any(unicodedata.category(c) == "Cn" for c in set(part)):
                given[at] = self.encode_unknown(part)
            if at in given:
                parts[at] = ""

        # The library lower-cases a final sigma like any other. A blank ends every part.
        lowered = [unicodedata.normalize("NFC", p).replace("Σ", "σ").lower() for p in parts]
        ends = np.cumsum([len(p) + 1 for p in lowered])
        text = " ".join([*lowered, ""])
        blocks, counts, at = [np.zeros(0, np.int32)], np.zeros(len(parts), np.int64), 0
        while at < len(text):
            end = text.find(" ", at + LETTERS_PER_BLOCK) + 1 or len(text)
            ids, letter = self.encode_lowered(text[at:end])
            blocks.append(ids)
            counts += np.bincount(np.searchsorted(ends, letter + at, "right"), minlength=len(parts))
            at = end
        ids = np.concatenate(blocks)
        if given:
            before = (np.cumsum(counts) - counts)[list(given)]
            ids = np.insert(ids, np.repeat(before, [len(g) for g in given.values()]), np.concatenate([*given.values()]))
            counts[list(given)] = [len(g) for g in given.values()]
        owner = np.repeat(np.arange(len(texts)), [len(s) for s in split])
        return ids, np.bincount(owner, counts, len(texts)).astype(np.int64)


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process and tokenizer file."""
    return WordEncoder(path)


def blocks_of(rows: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    """Slices of whole rows with sizes of about ``LETTERS_PER_BLOCK`` in total."""
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64) // LETTERS_PER_BLOCK
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(rows)]
    return (rows.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def encode_texts(text: Column, tokenizer: str) -> Column:
    """The token ids of whole texts as ``array<int>``, without added special tokens.

    Strings of special tokens in a text become their ids. A null or empty text, and one of
    white space alone, has no ids. ``tokenizer`` is a path that every executor can open.
    """
    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        encode = word_encoder(tokenizer).encode
        ids, counts = zip(*(encode([t or "" for t in block.to_pylist()])
                            for block in blocks_of(texts, pc.binary_length(texts))))
        ends = np.cumsum([0, *np.concatenate(counts)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(ids))

    return encoded(text)


def decode_ids(ids: Column, tokenizer: str) -> Column:
    """The text of token ids of this vocabulary: the tokens as the file spells them, with one
    blank between, as the library decodes them.

    White space and letter case are lost in encoding, so this is no exact inverse. Null ids
    give null, and no ids an empty text.
    """
    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        names = word_encoder(tokenizer).names

        def joined(block: pa.Array) -> pa.Array:
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(block), 0).to_pylist()])
            return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), names.take(block.flatten()),
                                                           mask=block.is_null()), " ")

        return pa.concat_arrays([joined(block) for block in blocks_of(lists, pc.list_value_length(lists))])

    return decoded(ids)
