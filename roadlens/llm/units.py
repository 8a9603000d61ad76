"""Encode texts word by word, each distinct word of a task's texts once."""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count, islice
from string import ascii_lowercase, ascii_uppercase

import numpy as np

# Unicode white space, as the tokenizers' patterns read it.
WHITE = r"\t-\r \x85\xa0  -     　"
UNIT = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
WORD = re.compile(f"[^{WHITE}]+")
# A tokenizer that cuts texts between words never joins what stands on both sides of such a place.
WORD_END = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")
ENDINGS = ".,;:!?"
BYTE_SPACE = "Ġ"  # a space in the vocabulary of a byte-level tokenizer


def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file, without padding or truncation, single-threaded as Spark runs the tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


class WordMemo:
    """Values of whole texts put together from those of their words.

    ``words`` splits a text, and ``cut`` finds places where a long one may be
    split before that, so a text is never held as one list. ``learn`` gives a
    dict of new words' values; words of about ``limit`` characters in all, each
    counted as a hundred more, are remembered. Then all are forgotten but those
    of the texts at hand. ``join`` puts the values of a text's words, or of its
    blocks, together.
    """

    def __init__(self, words: re.Pattern, cut: re.Pattern, learn: Callable[[set[str]], dict], join: Callable,
                 limit: int = 45_000_000, block: int = 1 << 21) -> None:
        self.words, self.cut, self.learn, self.join, self.limit, self.block = words, cut, learn, join, limit, block
        self.known: dict[str, object] = {}
        self.held = 0

    def _blocks(self, texts: Iterable[str]) -> Iterator[tuple[list[str], int, bool]]:
        for text in texts:
            at = 0
            while len(text) - at > self.block and (place := self.cut.search(text, at + self.block)):
                yield self.words.findall(text, at, place.start()), place.start() - at, False
                at = place.start()
            yield self.words.findall(text, at), len(text) - at, True

    def _values(self, blocks: list[tuple[list[str], bool]]) -> Iterator[tuple[object, bool]]:
        needed = set().union(*(words for words, _ in blocks))
        new = needed - self.known.keys()
        size = sum(map(len, new)) + 100 * len(new)
        if self.held + size > self.limit:
            self.known = {word: self.known[word] for word in needed - new}
            self.held = sum(map(len, self.known)) + 100 * len(self.known)
        self.held += size
        self.known.update(self.learn(new))
        for words, last in blocks:
            yield self.join(map(self.known.__getitem__, words)), last

    def encode(self, texts: Iterable[str]) -> Iterator:
        """The value of each text, in order."""
        def values() -> Iterator[tuple[object, bool]]:
            held, size = [], 0
            for words, length, last in self._blocks(texts):
                held.append((words, last))
                size += length
                if size >= self.block:
                    yield from self._values(held)
                    held, size = [], 0
            if held:
                yield from self._values(held)

        parts = []
        for value, last in values():
            parts.append(value)
            if last:
                yield self.join(parts) if len(parts) > 1 else value
                parts = []


class Tokens(list):
    """The token ids of one word, cut out of the encoding of several; read like an encoding of its own."""

    @property
    def ids(self) -> list[int]:
        return self


def encode_lines(tokenizer, units: list[str], opening: frozenset[int], size: int = 100) -> Iterator[tuple[str, Tokens]]:
    """Each unit with its tokens, encoded ``size`` units at a time.

    Every unit begins with its only space, and ``opening`` has the tokens that
    begin with one, so these show where a unit starts. Lines that do not come
    apart into their units are left out.
    """
    lines = [units[k:k + size] for k in range(0, len(units), size)]
    for line, encoding in zip(lines, tokenizer.encode_batch_fast(["".join(line) for line in lines], add_special_tokens=False)):
        ids = encoding.ids
        starts = [k for k, token in enumerate(ids) if token in opening]
        if len(starts) == len(line):
            for unit, start, end in zip(line, starts, [*starts[1:], len(ids)]):
                yield unit, Tokens(ids[start:end])


def tokenizer_memo(path: str, keep: Callable, join: Callable) -> WordMemo:
    """Encodings of whole texts by a tokenizer file.

    The result equals encoding each text at once for tokenizers that cut every
    text where a word ends and white space begins, whatever stands around it,
    and again between a Latin letter and closing punctuation; both the
    byte-level and the word-end BPE patterns do. ``keep`` makes of an encoding
    what is kept of it. Where a space begins a token, as in byte-level BPE, words
    after one are encoded many at a time.
    """
    tokenizer = load_tokenizer(path)
    opening = frozenset(n for token, n in tokenizer.get_vocab().items() if token.startswith(BYTE_SPACE))

    def learn(units: set[str]) -> dict:
        spaced = [unit for unit in units if unit[0] == " " and not unit[1:2].isspace() and len(unit) > 1] if opening else []
        done = {unit: keep(tokens) for unit, tokens in encode_lines(tokenizer, spaced, opening)}
        parts = {}
        for unit in units - done.keys():
            word = unit.rstrip(ENDINGS)
            split = 0 < len(word) < len(unit) and word[-1] < "\u0100" and word[-1].isalpha()
            parts[unit] = (word, unit[len(word):]) if split else (unit,)
        pieces = list({p for ps in parts.values() for p in ps})
        known = dict(zip(pieces, map(keep, tokenizer.encode_batch_fast(pieces, add_special_tokens=False))))
        return done | {unit: join(map(known.__getitem__, ps)) for unit, ps in parts.items()}

    return WordMemo(UNIT, WORD_END, learn, join)


class WordIds:
    """Token ids of whole texts put together from those of their words, for word-end tokenizers that drop white space and case.

    Each word has a number, so a text takes one look-up a word and one pass over
    arrays. A word is encoded once, whatever its case or closing punctuation.
    Words of about ``limit`` characters in all, each counted as a hundred more,
    are remembered; then the less frequent half is forgotten. About ``block``
    characters of text are done at once.
    """

    def __init__(self, tokenizer, limit: int = 160_000_000, block: int = 1 << 22) -> None:
        self.tokenizer, self.limit, self.block = tokenizer, limit, block
        vocabulary = tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[n for token, n in vocabulary.items() if token.endswith(tokenizer.model.end_of_word_suffix)]] = True
        self.numbers = defaultdict(count().__next__)
        self.starts = self.lengths = self.seen = np.zeros(0, np.int64)
        self.ids, self.held = np.zeros(0, "<u4"), 0

    @staticmethod
    def fits(tokenizer) -> bool:
        """Whether the tokenizer marks words' ends, cuts texts at white space, gives it no tokens, and lower-cases letters."""
        ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        return bool(getattr(tokenizer.model, "end_of_word_suffix", None) and tokenizer.normalizer is not None
                    and tokenizer.normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
                    and ids(" \t\n.\u3000 a  .") == ids(".") + ids("a") + ids("."))

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joined(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a run of known words, and where those of each word end."""
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[numbers] - ends + lengths, lengths)
        return self.ids[places + np.arange(len(places))], ends

    def _store(self, numbers: list[int], ids: np.ndarray, ends: np.ndarray) -> None:
        self.lengths[numbers] = np.diff(ends, prepend=0)
        self.starts[numbers] = len(self.ids) + ends - self.lengths[numbers]
        self.ids = np.concatenate([self.ids, ids])

    def _forget(self) -> None:
        """Keep the words seen more often than half of all."""
        kept = np.flatnonzero(self.seen > np.median(self.seen))
        words = list(self.numbers)
        words = [words[k] for k in kept.tolist()]
        self.ids, ends = self._joined(kept)
        self.lengths, self.seen = self.lengths[kept], self.seen[kept]
        self.starts = ends - self.lengths
        self.numbers = defaultdict(count(len(words)).__next__, zip(words, range(len(words))))
        self.held = sum(map(len, words)) + 100 * len(words)

    def _learn(self) -> None:
        """Find the ids of the words that were given a number since the last time."""
        known, numbers = len(self.starts), self.numbers
        since = lambda n: list(islice(reversed(numbers), len(numbers) - n))[::-1]
        # Words of Latin letters are encoded in lines, as each has one token that ends a word; others may have more.
        latin = lambda word: word.isalpha() and (word.isascii() or max(word) < "\u0130")
        plain_words, others, made, halves = {}, {}, [], []
        new = since(known)
        for number, word in enumerate(new, known):
            stem = word.rstrip(ENDINGS)
            plain = stem.lower() if stem.isascii() and stem.isalpha() else stem
            if plain != word and stem and stem[-1] < "\u0100" and stem[-1].isalpha():
                made.append(number)
                halves += numbers[plain], numbers[word[len(stem):]]
            else:
                (plain_words if latin(word) else others)[number] = word
        for number, word in enumerate(since(known + len(new)), known + len(new)):
            (plain_words if latin(word) else others)[number] = word
            new.append(word)
        self.held += sum(map(len, new)) + 100 * len(new)
        self.starts, self.lengths, self.seen = (np.pad(a, (0, len(new))) for a in (self.starts, self.lengths, self.seen))
        if plain_words:
            words = list(plain_words.values())
            ids = np.concatenate(self._encoded([" ".join(words[k:k + 500]) for k in range(0, len(words), 500)]))
            self._store(list(plain_words), ids, np.flatnonzero(self.closing[ids]) + 1)
        if others:
            parts = self._encoded(list(others.values()))
            self._store(list(others), np.concatenate(parts), np.cumsum([len(p) for p in parts]))
        if made:
            ids, ends = self._joined(np.array(halves))
            self._store(made, ids, ends[1::2])
            self.seen += np.bincount(halves, minlength=len(self.seen))

    def _blocks(self, texts: Iterable[str]) -> Iterator[list[tuple[str, bool]]]:
        """Texts, or parts of long ones, of about ``block`` characters in all; the flag says that a text ends."""
        held, size = [], 0
        for text in texts:
            at = 0
            while len(text) - at > self.block and (place := WORD_END.search(text, at + self.block)):
                yield [*held, (text[at:place.start()], False)]
                held, size, at = [], 0, place.start()
            held.append((text[at:], True))
            size += len(text) - at
            if size >= self.block:
                yield held
                held, size = [], 0
        if held:
            yield held

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers, in order."""
        parts = []
        for block in self._blocks(texts):
            if self.held > self.limit:
                self._forget()
            numbers, ends = array("q"), []
            for text, _ in block:
                # Python also splits at four control characters that are no white space to a tokenizer.
                words = WORD.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
                numbers.extend(map(self.numbers.__getitem__, words))
                ends.append(len(numbers))
            self._learn()
            places = np.frombuffer(numbers, np.int64)
            self.seen += np.bincount(places, minlength=len(self.seen))
            ids, word_ends = self._joined(places)
            raw, start = ids.tobytes(), 0
            for (_, last), end in zip(block, np.concatenate([[0], 4 * word_ends])[ends].tolist()):
                parts.append(raw[start:end])
                start = end
                if last:
                    yield b"".join(parts)
                    parts = []
