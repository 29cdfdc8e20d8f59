"""Exact, cached encoding of texts with a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
import re
from array import array
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from tokenizers.pre_tokenizers import ByteLevel, Split

TOKENIZER_FILE = "byte_bpe_50k.json"
CACHED_WORDS = 500_000
OTHER_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]


def _shown_bytes() -> dict[int, str]:
    """The character by which byte-level tokenizers write each byte of UTF-8."""
    starts = [*range(0x800), *range(0x800, 0xD800, 0x800), 0xE000, 0xF000, *range(0x10000, 0x110000, 0x10000)]
    sample = "".join(map(chr, starts))  # has every byte that occurs in UTF-8
    [(shown, _)] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(sample)
    return dict(zip(sample.encode(), shown))


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with the tokenizer file at ``path``.

    A byte-level tokenizer without normalizer or prefix space never merges
    across the start of a white-space run, or from a letter into a full stop
    or comma. So the ids of a text in which words are one space or line break
    apart are those of its words, each with what precedes it. Only words not
    met before go through the tokenizer, those of letters only straight through
    its merges. Other texts, and all texts of any other tokenizer, are encoded
    whole.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = tokenizers.Tokenizer.from_file(path)
        made = json.loads(tokenizer.to_str())
        splits = made["pre_tokenizer"] or {}
        self.tokenizer = tokenizer
        self.newline, *more = tokenizer.encode("\n", add_special_tokens=False).ids or [-1]
        self.cuts = (
            splits.get("type") == "ByteLevel" and splits["use_regex"] and not splits["add_prefix_space"] and not made["normalizer"] and not more
        )
        self.odd = OTHER_SPACES + [t["content"] for t in made["added_tokens"]]
        self.line = np.array([max(self.newline, 0)], "<u4").tobytes()
        self.merges = tokenizers.Tokenizer(tokenizer.model)
        self.shown = _shown_bytes()
        self.merges.pre_tokenizer = Split(self.shown[ord("\n")], "isolated")
        self.marks = {mark: self._encode([mark])[0] for mark in ".,"}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @staticmethod
    def shared(path: str) -> TextEncoder:
        """This Python process's encoder for ``path``.

        Workers serve many tasks, each with its own copy of this module, so
        the encoder is kept with the tokenizers library.
        """
        kept = vars(tokenizers).setdefault("_text_encoders", {})
        if path not in kept:
            kept[path] = TextEncoder(path)
        return kept[path]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _spaced(self, text: str) -> str | None:
        """``text`` after a line break, with a space between its words; null if it has to be encoded whole.

        A word that began a line still begins with the line break. Two line
        breaks before a word are never merged; longer runs of white space are.
        """
        spaced = ("\n" + text).replace("\n", " \n")
        whole = (
            not self.cuts or "  " in spaced or spaced.endswith((" ", "\n \n")) or "\n\n\n" in text or "\n\n " in text
            or any(map(text.__contains__, self.odd))
        )
        return None if whole else spaced[1:]

    def _learn(self, words: list[str]) -> None:
        """Make the ids of all ``words`` known, each after a space unless it begins with a line break.

        A full cache starts anew but still looks into what it held before, so
        words in regular use stay and rare ones go.
        """
        kept = list(filter(self.older.__contains__, words))
        self.known.update(zip(kept, map(self.older.__getitem__, kept)))
        new = set(words).difference(kept)
        marked = [w for w in new if w[-1] in self.marks and w[-2:-1].isalnum()]
        if marked:
            new.difference_update(marked)
            self._learn([*new, *{w[:-1] for w in marked}.difference(self.known, new)])
            self.known.update((w, self.known[w[:-1]] + self.marks[w[-1]]) for w in marked)
            return
        spaced = [w for w in new if w.isalpha()]
        begun = [w for w in new if w[0] == "\n" and w[1:].isalpha()]
        ids = self._encode_letters([*map(" ".__add__, spaced), *(w[1:] for w in begun)])
        self.known.update(zip(spaced, ids))
        self.known.update((w, self.line + i) for w, i in zip(begun, ids[len(spaced) :]))
        new.difference_update(spaced, begun)
        lines = [w for w in new if w[0] != "\n"]
        if lines:
            self.known.update(zip(lines, self._encode_lines(self.tokenizer, " " + "\n ".join(lines))))
        rest = list(new.difference(lines))
        self.known.update(zip(rest, self._encode(rest)))

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters only, with or without a space before them.

        The tokenizer never cuts such words before it merges their bytes, so
        they go to its merges directly, with bytes written as these expect them.
        """
        if not words:
            return []
        shown = "\n".join(words).encode().decode("latin-1").translate(self.shown)
        return self._encode_lines(self.merges, shown)

    def _encode_lines(self, tokenizer: tokenizers.Tokenizer, lines: str) -> list[bytes]:
        """Ids of each line of a text, which is faster than a call for each."""
        found = tokenizer.encode_batch_fast([lines], add_special_tokens=False)
        ids = np.array(found[0].ids, "<u4")
        ends, raw = 4 * np.flatnonzero(ids == self.newline), ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *(ends + 4).tolist()], [*ends.tolist(), len(raw)])]

    def _encode_spaced(self, texts: list[str]) -> list[bytes]:
        """Ids of texts as ``_spaced`` gives them, without the line break that they begin with."""
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        coded = split.flatten().dictionary_encode()
        words, place = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        ids = list(map(self.known.get, words))
        self._learn([w for w, i in zip(words, ids) if i is None])
        ids = [self.known[w] if i is None else i for w, i in zip(words, ids)]
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        table = pa.LargeListArray.from_arrays(np.r_[0, np.cumsum(size)], np.frombuffer(b"".join(ids), "<u4"))
        raw = memoryview(table.take(coded.indices).flatten().to_numpy()).cast("B")
        ends = 4 * np.r_[0, np.cumsum(size[place])][split.offsets.to_numpy() - split.offsets[0].as_py()]
        return [bytes(raw[a + 4 : b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, without special tokens added; null counts as empty."""
        spaced = [self._spaced(text or "") for text in texts]
        cut = [s is not None for s in spaced]
        quick = iter(self._encode_spaced(list(compress(spaced, cut))) if any(cut) else [])
        whole = iter(self._encode([t or "" for t, c in zip(texts, cut) if not c]))
        return [next(quick if c else whole) for c in cut]
