"""Exact token ids of long texts, encoding each distinct word once per Python worker.

A tokenizer whose pre-tokenizer never joins text across a single space gives
a text the same ids as its space-separated words one after another. Words
repeat, so a bounded table of encoded words saves most of the work. Other
tokenizers encode the whole text.
"""

from __future__ import annotations

import os
import re
import struct
import sys
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer

#: Bytes that a worker's encoded words may take before it starts afresh, and what a word takes besides its text and ids.
MOST_BYTES, BYTES_PER_WORD = 200 << 20, 100

#: A space between two characters that are not white space.
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_definition(path: str) -> str:
    """The tokenizer file's text, which is sent to the tasks so that executors need no copy."""
    return Path(path).read_text(encoding="utf-8")


#: White space beside other white space or at either end, and white space other than spaces and line feeds.
WIDE_SPACE = re.compile(r"\s\s|^\s|\s\Z|[^\S \n]")

#: Marks that a pre-tokenizer keeps apart from the word before them, as one run.
MARKS = "!#$%&*,.:;?"


class Letters(dict):
    """How a tokenizer's model spells each Latin letter, looked up when first met."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        letter, normalizer = chr(code), self.tokenizer.normalizer
        if normalizer is not None:
            letter = normalizer.normalize_str(letter)
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)
        if code >= 0x250 or len(parts) != 1:
            raise ValueError("not a letter that stands for itself")
        self[code] = parts[0][0]
        return self[code]


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without added special tokens."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        splitter, self.model = self.tokenizer.pre_tokenizer, self.tokenizer.model
        self.by_word = splitter is not None and len(splitter.pre_tokenize_str("a b, c")) == 4
        #: Whether a space leaves a mark in the ids; if not, white space only separates words.
        self.keeps_spaces = bool(self._whole(" "))
        self.words: dict[str, bytes] = {}
        self.held = 0  # bytes that the words take
        self.letters = Letters(self.tokenizer)
        self.space = splitter.pre_tokenize_str(" a")[0][0][:-1] if self.by_word and self.keeps_spaces else ""
        self.tails: dict[str, bytes] = {}
        self.newline = self._whole("\n")

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _spelled(self, word: str) -> str | None:
        """A word of plain Latin letters as the model spells it; None for any other word."""
        if not word.isalpha():
            return None
        try:
            return word.translate(self.letters)
        except ValueError:
            return None

    def _word(self, word: str, space: str) -> bytes:
        """The ids of a word that follows ``space``: one space, or nothing."""
        stem = word.rstrip(MARKS)
        tail = word[len(stem) :]
        if tail and tail not in self.tails:
            self.tails[tail] = self._whole(tail)
        if tail and space and stem[-1:].isalnum() and stem in self.words:  # other marks would join the tail's run
            return self.words[stem] + self.tails[tail]
        spelled = self._spelled(stem)
        if spelled is None:
            return self._whole(space + word)
        ids = [token.id for token in self.model.tokenize(self.space + spelled if space else spelled)]
        return struct.pack(f"<{len(ids)}I", *ids) + (self.tails[tail] if tail else b"")

    def _learn(self, words: list[str]) -> None:
        if self.held > MOST_BYTES:
            self.words.clear()
            self.tails.clear()
            self.held = 0
        missing = set(words).difference(self.words)
        space = " " if self.keeps_spaces else ""
        for w in missing:
            if self.keeps_spaces and w[:1] == "\n":  # the first word of a line
                self.words[w] = self.newline + self._word(w[1:], "")
            else:
                self.words[w] = self._word(w, space)
            self.held += sys.getsizeof(w) + sys.getsizeof(self.words[w]) + BYTES_PER_WORD

    def encode(self, text: str) -> bytes:
        """The ids of one text."""
        if not self.by_word:
            return self._whole(text)
        if not self.keeps_spaces:
            words = text.replace("\n", " ").split(" ")
            self._learn(words)
            return b"".join(map(self.words.__getitem__, words))
        if WIDE_SPACE.search(text):
            # Only a single space between words is a cut that leaves the ids as they are.
            first, *rest = SINGLE_SPACE.split(text)
        else:
            first, *rest = text.replace("\n", " \n").split(" ")
        self._learn(rest)
        return self._whole(first) + b"".join(map(self.words.__getitem__, rest))


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per worker and tokenizer."""
    return WordEncoder(definition)
