"""Undo leetspeak, spacing and repetition with a noisy-channel model.

A disguised word is read as a lattice: every character stands for itself, for
letters that look like it, or for nothing. Between spaced-out letters a word may
end. A Viterbi search picks the path that the character model of the corpus and
the costs of the disguise make most likely. Known words stay as they are, and
their frequencies tell where the words of spaced-out text end.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache
from string import ascii_lowercase

import numpy as np

from migrawatch.llm import arrays

# What a writer may have meant by a character.
LOOKS_LIKE = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou",
}
SIGNS = "0123456789@$!|+*"
_PLAIN = [str.maketrans({sign: letters[at] for sign, letters in LOOKS_LIKE.items()}) for at in (0, -1)]
# Costs in nats, next to the character model's.
REPLACED, DROPPED, DOUBLED, REPEATED = 0.5, 15.0, 3.0, 0.2
# The code, letter and cost of each of these meanings, and of letters that stand for themselves.
_MEANINGS = {sign: [(ord(x) - 96, x, REPLACED) for x in letters] for sign, letters in LOOKS_LIKE.items()}
_MEANINGS |= {letter: [(ord(letter) - 96, letter, 0.0)] for letter in ascii_lowercase}
# What it costs to take a sign before or after a word as it stands.
USUAL_SIGNS, USUAL, UNUSUAL = "!*|", 0.5, 4.0
# An unknown word among spaced-out letters, and each letter of it.
UNKNOWN, UNKNOWN_LETTER = 12.0, 3.3
# Longer words are seldom seen twice and are not kept.
LONGEST_KEPT = 60
# Longer words are judged one by one.
LONGEST_TOGETHER = 30
# The readings of so many words are kept before starting afresh.
READINGS = 1_000_000

BORDER, OTHER, SYMBOLS = 0, 27, 28
_CODES = np.full(256, BORDER, np.int64)
_CODES[ord("a") : ord("z") + 1] = np.arange(1, 27)
_CODES[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_CODES[128:] = OTHER

IS_LETTER = arrays.byte_set((ord("a"), ord("z")), (ord("A"), ord("Z")), (0x80, 0xFF))
_IS_SIGN = np.zeros(256, bool)
_IS_SIGN[np.frombuffer(SIGNS.encode(), np.uint8)] = True
_IS_MARK = arrays.byte_set((ord("a"), ord("z"))) | _IS_SIGN

_SIGN, _MARK = f"[{re.escape(SIGNS)}]", f"[a-z{re.escape(SIGNS)}]"
_SIGNED = re.compile(rf"(?<!{_MARK})(?=[a-z]*+{_SIGN})(?={_SIGN}*+[a-z]){_MARK}++")
_SPACED = re.compile(rf"(?<![^\W_])(?<!{_MARK}){_MARK}(?:[ .,_\-]{{1,2}}{_MARK}(?![^\W_])){{2,}}")
_STRETCHED = re.compile(r"(?<![^\W\d_])[^\W\d_]*?([^\W\d_])\1[^\W\d_]*+")


def count_trigrams(texts: arrays.Texts) -> np.ndarray:
    """Counts of three letters in a row, with word borders, for all texts together."""
    codes = np.concatenate([[BORDER], _CODES[texts.data], [BORDER, BORDER]])
    return np.bincount(
        (codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], minlength=SYMBOLS**3
    )


def character_model(counts: np.ndarray) -> np.ndarray:
    """Costs (negative log-probabilities) of a letter after two others, from trigram counts."""
    three = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(float)
    three[:, BORDER, BORDER] = 0
    one = three.sum((0, 1)) + 1
    two = three.sum(0) + 2 * one / one.sum()
    two /= two.sum(1, keepdims=True)
    three = three + 5 * two
    return -np.log(three / three.sum(2, keepdims=True))


def catching_up(model: np.ndarray) -> np.ndarray:
    """How much a path in one context (row) may lose to a path in another (column) from there on.

    Two paths share their context after two more letters. One that lies further
    behind than these letters can make up for will never be the best.
    """
    letters = range(1, OTHER)
    first, second = np.divmod(np.arange(SYMBOLS**2), SYMBOLS)
    costs = model.reshape(-1, SYMBOLS)
    # A border costs nothing after another one.
    border, last = np.where(second, costs[:, BORDER], 0.0), np.where(second, second, first)
    after = lambda letter, codes: (model[:, None, letter, codes] - model[None, :, letter, codes]).max(2)
    lost = border[:, None] - border + np.maximum(after(BORDER, letters), 0.0)[np.ix_(last, last)]
    for letter in letters:
        later = after(letter, range(OTHER))[np.ix_(second, second)]
        np.maximum(lost, costs[:, None, letter] - costs[:, letter] + later, out=lost)
    return lost + 1e-9


def spaced_out(texts: arrays.Texts) -> np.ndarray:
    """Which texts hold three lone letters or signs in a row."""
    found = np.zeros(len(texts), bool)
    words = arrays.find_words(texts, ~_IS_MARK)
    lone = words.starts[words.ends - words.starts == 1]
    near = np.diff(lone) <= 3
    found[np.searchsorted(texts.offsets, lone[2:][near[1:] & near[:-1]], side="right") - 1] = True
    return found


def unusual_words(texts: arrays.Texts) -> arrays.Words:
    """Runs of letters and signs that hold both, or a letter that follows itself.

    All characters outside ASCII count as letters here.
    """
    words, data = arrays.find_words(texts, ~(_IS_MARK | IS_LETTER)), texts.data
    again = np.zeros(len(data) + 1, bool)
    # Longer characters repeat at the distance of their length.
    for size, first in ((1, ord("a")), (2, 0xC0), (3, 0xE0), (4, 0xF0)):
        again[1:-size] |= (data[size:] == data[:-size]) & (data[size:] >= first)
    again, signs = (np.concatenate([[0], np.cumsum(found)]) for found in (again[1:], _IS_SIGN[data]))
    count = signs[words.ends] - signs[words.starts]
    mixed = (count > 0) & (count < words.ends - words.starts)
    return arrays.pick_words(words, mixed | (again[words.ends] > again[words.starts]))


def replace_words(texts: arrays.Texts, words: arrays.Words, new: list[bytes]) -> arrays.Texts:
    """``texts`` with a new word in place of each of the given ones."""
    data, parts, at = texts.data.tobytes(), [], 0
    for start, end, word in zip(words.starts.tolist(), words.ends.tolist(), new):
        parts += data[at:start], word
        at = end
    parts.append(data[at:])
    grown = np.array([len(word) for word in new], np.int64) - (words.ends - words.starts)
    moved = np.concatenate([[0], np.cumsum(grown)])[words.first]
    return arrays.Texts(np.frombuffer(b"".join(parts), np.uint8), texts.offsets + moved)


class Restorer:
    """Restores disguised words.

    ``model`` comes from :func:`character_model`; ``words`` holds the counts of known words.
    """

    def __init__(self, model: np.ndarray, words: dict[str, int] | None = None):
        total = sum((words or {}).values())
        self.words = {word: math.log(total / count) for word, count in (words or {}).items()}
        self.longest = max(map(len, self.words), default=0)
        self.costs = model
        self.known = np.sort(arrays.hashes_of([word.encode() for word in self.words]))
        # By the hash of a word; none for words that stay as they are.
        self.readings: dict[int, bytes | None] = {}
        self.model = model.reshape(-1, SYMBOLS).tolist()
        self.reach = [memoryview(costs) for costs in catching_up(model)]
        self.decode_kept = lru_cache(maxsize=100_000)(self.decode)

    def decode(self, word: str) -> str:
        """The likeliest reading of ``word``, in which blanks stand between spaced-out letters."""
        # By context, the cost of the best path and its letters, the last one first, as nested pairs.
        paths: dict[int, tuple[float, tuple | None]] = {BORDER: (0.0, None)}
        together = word.replace(" ", "")
        inner = range(len(together) - len(together.lstrip(SIGNS)), len(together.rstrip(SIGNS)))
        at = -1
        for character in word:
            new: dict[int, tuple[float, tuple | None]] = {}
            sign = math.inf
            if character == " ":
                new.update(paths)
                options, skip = [(BORDER, " ", 0.0)], math.inf
            else:
                options = _MEANINGS.get(character, [])
                at += 1
                if at not in inner:
                    sign = USUAL if character in USUAL_SIGNS else UNUSUAL
                skip = DROPPED
                if at and together[at - 1] == character:
                    stretched = character * 3 in (together[max(0, at - 2) : at + 1], together[at - 1 : at + 2])
                    skip = REPEATED if stretched else DOUBLED
            for context, (cost, text) in paths.items():
                costs, second = self.model[context], context % SYMBOLS
                for code, letter, extra in options:
                    if code or second:
                        total, state = cost + costs[code] + extra, second * SYMBOLS + code
                        if state not in new or total < new[state][0]:
                            new[state] = (total, (text, letter))
                if sign < math.inf:
                    state = second * SYMBOLS if second else context
                    total = cost + sign + (costs[BORDER] if second else 0.0)
                    if state not in new or total < new[state][0]:
                        new[state] = (total, (text, character))
                if skip < math.inf and (context not in new or cost + skip < new[context][0]):
                    new[context] = (cost + skip, text)
            paths = new
            if ahead := [(cost, context) for context, (cost, text) in new.items() if text]:
                least, first = min(ahead)
                reach = self.reach[first]
                paths = {context: path for context, path in new.items() if path[0] <= least + reach[context]}
        ends = [(cost + (self.model[at][BORDER] if at % SYMBOLS else 0.0), text) for at, (cost, text) in paths.items() if text]
        if not ends:
            return word
        text, letters = min(ends, key=lambda end: end[0])[1], []
        while text:
            text, letter = text
            letters.append(letter)
        return "".join(reversed(letters)).rstrip(" ")

    def split(self, letters: str) -> str:
        """The likeliest words that ``letters`` consist of."""
        best = [(0.0, 0)]
        for end in range(1, len(letters) + 1):
            best.append(min(
                (best[start][0] + self.words.get(letters[start:end], UNKNOWN + UNKNOWN_LETTER * (end - start)), start)
                for start in range(max(0, end - self.longest), end)
            ))
        found, end = [], len(letters)
        while end:
            start = best[end][1]
            found.append(letters[start:end])
            end = start
        return " ".join(reversed(found))

    def _read(self, found: re.Match) -> str:
        if found[0].strip(USUAL_SIGNS) in self.words:
            return found[0]
        for table in _PLAIN:
            if (plain := found[0].translate(table)) in self.words:
                return plain
        word = re.sub(r"[ .,_\-]+", " ", found[0])
        if not re.search("[a-z]", word):
            return found[0]
        if not word.isascii():
            return re.sub(r"(.)\1\1+", r"\1", word)
        read = self.decode_kept(word) if len(word) <= LONGEST_KEPT else self.decode(word)
        return self.split(read.replace(" ", "")) if " " in word and self.words else read

    def plain_is_best(self, words: list[bytes]) -> np.ndarray:
        """Whether ``decode`` leaves each word of equally many letters from a to z as it is.

        The same search as in ``decode`` for many words at once, without their readings.
        Without signs, a path is known by the places of the last two letters it kept.
        """
        letters = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1).astype(np.int64) - 96
        size = letters.shape[1]
        same = np.zeros((len(words), size + 1), bool)
        same[:, 1:size] = letters[:, 1:] == letters[:, :-1]
        dropped = np.full((len(words), size), DROPPED)
        dropped[same[:, :size]] = DOUBLED
        # The second of two equal letters is part of a longer run if the pair before or behind it is equal too.
        longer = same[:, :size] & same[:, 1:]
        longer[:, 1:] |= same[:, 1:size] & same[:, : size - 1]
        dropped[longer] = REPEATED
        skipped = np.concatenate([np.zeros((len(words), 1)), np.cumsum(dropped, axis=1)], axis=1)

        costs = self.costs.ravel()
        codes = np.pad(letters, ((0, 0), (1, 1)), constant_values=BORDER)
        # best[last][:, i]: the cheapest path that kept the letters at i and last; place 0 is the border.
        best, contexts = [np.zeros((len(words), 1))], [np.zeros((len(words), 1), np.int64)]
        for new in range(1, size + 2):
            code = codes[:, new, None]
            ways = [
                (best[last] + costs[contexts[last] + code]).min(1) + skipped[:, new - 1] - skipped[:, last]
                for last in range(new)
            ]
            best.append(np.stack(ways, axis=1))
            contexts.append((codes[:, :new] * SYMBOLS + code) * SYMBOLS)
        before = np.pad(codes, ((0, 0), (1, 0)), constant_values=BORDER)
        plain = self.costs[before[:, :-2], codes[:, :-1], codes[:, 1:]].sum(1)
        # The first way keeps no letter at all.
        return plain <= best[-1][:, 1:].min(1) + 1e-9

    def read_words(self, texts: arrays.Texts, keys: list[int], starts: list[int], ends: list[int]) -> None:
        """Keep the readings of words in ``texts``, which ``keys`` tell apart."""
        if len(self.readings) > READINGS:
            self.readings.clear()
        data, by_length, others = texts.data.tobytes(), {}, []
        for key, start, end in zip(keys, starts, ends):
            if key not in self.readings:
                word = data[start:end]
                together = word.isalpha() and len(word) <= LONGEST_TOGETHER
                (by_length.setdefault(len(word), []) if together else others).append((key, word))
        for group in by_length.values():
            for low in range(0, len(group), 2000):
                part = group[low : low + 2000]
                stays = self.plain_is_best([word for _, word in part]).tolist()
                self.readings.update((key, None) for (key, _), same in zip(part, stays) if same)
                others += [pair for pair, same in zip(part, stays) if not same]
        for key, word in others:
            read = self._restore_words(word.decode()).encode()
            self.readings[key] = None if read == word else read

    def restore_all(self, texts: list[str]) -> list[str]:
        """``restore`` for many texts. Each word is read once, wherever it stands."""
        texts = [text.lower() for text in texts]
        flat = arrays.texts_from([text.encode() for text in texts])
        if len(spaced := np.flatnonzero(spaced_out(flat))):
            for at in spaced.tolist():
                texts[at] = _SPACED.sub(self._read, texts[at])
            flat = arrays.texts_from([text.encode() for text in texts])
        words = unusual_words(flat)
        hashes = arrays.word_hashes(flat, words)
        unknown = ~arrays.find_sorted(self.known, hashes)[1]
        words, hashes = arrays.pick_words(words, unknown), hashes[unknown]
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        self.read_words(flat, keys, words.starts[first].tolist(), words.ends[first].tolist())
        new = [self.readings[key] for key in keys]
        for key, word in zip(keys, new):
            if word is not None and len(word) > LONGEST_KEPT:
                del self.readings[key]
        changed = np.array([word is not None for word in new], bool)[back]
        words = arrays.pick_words(words, changed)
        flat = replace_words(flat, words, [new[at] for at in back[changed].tolist()])
        return [raw.decode() for raw in flat.raw()]

    def restore(self, text: str) -> str:
        """Lower-cased ``text`` with disguised words in plain letters."""
        return self._restore_words(_SPACED.sub(self._read, text.lower()))

    def _restore_words(self, text: str) -> str:
        return _STRETCHED.sub(self._read, _SIGNED.sub(self._read, text))
