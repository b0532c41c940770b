"""Fast exact tokenisation of large corpora with a `tokenizers` vocabulary file.

Both supported families split a text at white space, and letters from the punctuation behind them,
before merging.  So a text's ids are the ids of such pieces one after another.  Corpora repeat their
words, so each worker encodes a piece once; after that, whole batches of pieces are looked up together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space and format characters other than space and line feed could tie words together, and
#: special tokens start with "<|".  Texts with any of them are encoded in one go.
UNUSUAL = (
    r"[\t\x0b\f\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200f}\x{2028}-\x{202f}\x{205f}-\x{206f}\x{3000}\x{feff}]|<\|"
)
#: Stands between words while a batch is split; texts that have it are unusual.
MARK = "\x1f"
#: A letter and the punctuation behind it.
WORD_END = r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-/:-@\[-`{-~])"
#: A word of these letters behind at most one space is one piece to the model, letter by letter.
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PLAIN_WORD = re.compile(f" ?[{LETTERS}]+")
REMEMBERED_BYTES = 100 << 20
BATCH_BYTES = 8 << 20


def runs(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...``, ``sizes[i]`` numbers for each i, one after another."""
    first, sizes = first[sizes > 0], sizes[sizes > 0]
    ends = np.cumsum(sizes)
    steps = np.ones(ends[-1] if len(ends) else 0, dtype=np.int64)
    steps[ends - sizes] = first
    steps[ends[:-1]] -= first[:-1] + sizes[:-1] - 1
    return np.cumsum(steps, out=steps)


class Encoder:
    """Turns texts into token ids, remembering the ids of words it has met."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.symbols = str.maketrans({c: self.as_symbols(c) for c in " " + LETTERS})
        self.forget()

    def forget(self) -> None:
        """Start with no words: ``ids[ends[i]:ends[i + 1]]`` are the ids of ``words[i]``."""
        self.words, self.ids, self.ends = pa.array([], pa.large_string()), np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def as_symbols(self, text: str) -> str:
        """The text as the model sees it: normalised, and in the symbols of its vocabulary."""
        normalizer = self.tokenizer.normalizer
        normal = normalizer.normalize_str(text) if normalizer else text
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def whole(self, text: str) -> list[int]:
        """The ids of any text, by the library's whole procedure."""
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def word(self, word: str) -> list[int]:
        """The ids of one word; a plain one's come straight from the model."""
        if PLAIN_WORD.fullmatch(word):
            return [token.id for token in self.model.tokenize(word.translate(self.symbols))]
        return self.whole(word)

    def learn(self, words: pa.Array) -> None:
        """Encode new words and remember them."""
        found = [self.word(word) for word in words.to_pylist()]
        ends = self.ends[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64)
        self.words = pa.concat_arrays([self.words, words])
        self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids], dtype="<u4")])
        self.ends = np.concatenate([self.ends, ends])

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Each word's position among the remembered ones, after learning those that are new."""
        if self.words.nbytes + self.ids.nbytes + self.ends.nbytes > REMEMBERED_BYTES:
            self.forget()
        found = pc.index_in(words, value_set=self.words)
        new = found.is_null()
        positions = found.fill_null(0).to_numpy().copy()
        if found.null_count:
            fresh = words.filter(new).dictionary_encode()
            positions[new.to_numpy(zero_copy_only=False)] = len(self.words) + fresh.indices.to_numpy()
            self.learn(fresh.dictionary)
        return positions

    def joined(self, positions: np.ndarray) -> np.ndarray:
        """The ids of the remembered words at these positions."""
        first = self.ends[positions]
        return self.ids[runs(first, self.ends[positions + 1] - first)]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each whole text as unsigned 32-bit integers; null counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        unusual = pc.match_substring_regex(texts, UNUSUAL)
        marked = pc.if_else(unusual, "", texts)
        for space in " \n":
            marked = pc.replace_substring(marked, space, MARK + space)
        for space in " \n":  # a run of white space belongs to one word
            marked = pc.replace_substring(marked, space + MARK, space)
        marked = pc.replace_substring_regex(marked, WORD_END, rf"\1{MARK}\2")
        split = pc.split_pattern(marked, MARK)
        positions = self.look_up(split.values)
        bounds = split.offsets.to_numpy()
        encoded = [self.joined(positions[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        for i in np.flatnonzero(unusual.to_numpy(zero_copy_only=False)):
            encoded[i] = np.array(self.whole(texts[i].as_py()), dtype="<u4")
        return encoded


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def encode_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows with the ids of their ``text``, a few megabytes of text at a time."""
    encode = encoder(path).encode
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        window = (np.cumsum(sizes) - sizes) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(window)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end > start:
                rows = batch.slice(start, end - start)
                yield rows, encode(rows["text"])
                pa.default_memory_pool().release_unused()  # freed columns otherwise stay with the worker


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
