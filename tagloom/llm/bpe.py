"""Byte-pair encoding and decoding as a streaming transducer.

A word is read symbol by symbol.  Text that follows can only change the
tokens near the end of what has been read: it takes a chain of merges, each
of lower priority than the one before, to carry its effect one symbol
further left.  The longest such chain in the merge list bounds that reach.
Tokens that end further back than this *lookahead* are final, are emitted at
once and forgotten, so memory stays constant however long a word is.

The parts that words are cut into repeat, so each task remembers the tokens of
recent ones, up to a fixed number.  Where only token ids are wanted, the short ones that are
new in a group of texts may instead be merged side by side in numpy, with the same result.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame

from tagloom.llm.rows import map_texts

#: Parts of words whose tokens a task remembers.
REMEMBERED_PARTS = 600_000
#: Symbols read at a time within one word.
BLOCK = 256
#: Bytes of text that are cut into parts before their tokens are looked up.
SPLIT_AT_ONCE = 2_000_000
#: Tokens turned back into text at a time.
TOKENS_AT_ONCE = 50_000
_NEVER = 1 << 40
#: Longest part of a word, in bytes, that is merged together with others.
SHORT = 48
#: Characters from here on are left to the tokenizer library's own tables, which are of another Unicode version.
_RARE = 0x530
_HAS_RARE = re.compile(f"[^\x00-{chr(_RARE - 1)}]")
#: White space as the vocabulary file's patterns know it.
_SPACE = regex.compile(r"\p{White_Space}+")


def byte_alphabet() -> list[str]:
    """The character that stands for each byte: itself if printable in Latin-1, else one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def _word_pattern(pattern: str) -> re.Pattern | regex.Pattern:
    """The pattern with its character classes spelled out for characters before ``_RARE``, which matches faster."""
    if "\\" in re.sub(r"\[[^\]]*\]", "", pattern):
        return regex.compile(pattern)  # a class outside of brackets
    letters = sorted({c for i in range(_RARE) for c in chr(i) + chr(i).lower()})

    def spell(found: re.Match) -> str:
        return "".join(re.escape(c) for c in letters if regex.match(found.group(), c))

    return re.compile(re.sub(r"\\p\{\w+\}|\\s", spell, pattern))


class Merges:
    """The merge list of a vocabulary file, as token ids, with its sufficient lookahead."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.words = _word_pattern(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ", 1)) for m in model["merges"]]
        self.rank: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, (a, b) in enumerate(pairs):
            self.rank[self.ids[a], self.ids[b]] = rank
            self.merged.append(self.ids[a + b])
        self.lookahead = _longest_reach(pairs)
        letters = byte_alphabet()
        self.symbol = [self.ids[c] for c in letters]
        self.last_symbol = [self.ids[c + self.suffix] for c in letters]
        self.tokens: list[str] = [""] * (max([*self.ids.values(), *self.special.values()]) + 1)
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        self.length = [len(t.removesuffix(self.suffix)) if self.suffix else len(t) for t in self.tokens]
        self.table = PairTable([(self.ids[a], self.ids[b]) for a, b in pairs])

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge the leftmost pair of highest priority until no pair is left."""
        get, merged = self.rank.get, self.merged
        ranks = [get(p, _NEVER) for p in zip(symbols, symbols[1:])]
        while ranks:
            best = min(ranks)
            if best == _NEVER:
                break
            i = ranks.index(best)
            symbols[i : i + 2] = [merged[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = get((symbols[i - 1], symbols[i]), _NEVER)
            if i < len(ranks):
                ranks[i] = get((symbols[i], symbols[i + 1]), _NEVER)
        return symbols

    def encode_word(self, word: bytes) -> Iterator[int]:
        """The tokens of one word, each as soon as nothing that follows can change it."""
        start, end = 0, len(word)
        read = min(end, BLOCK + self.lookahead)
        while read < end:
            kept = read - self.lookahead
            for token in self.merge([self.symbol[b] for b in word[start:read]]):
                if start + self.length[token] > kept:
                    break
                yield token
                start += self.length[token]
            read = min(end, max(read, start + self.lookahead) + BLOCK)
        if start < end:
            yield from self.merge([*(self.symbol[b] for b in word[start : end - 1]), self.last_symbol[word[-1]]])


    def merge_many(self, parts: list[bytes]) -> list[bytes]:
        """The token ids of many short parts of words, each as little-endian 32-bit numbers."""
        out: list[bytes] = [b""] * len(parts)
        order = sorted(range(len(parts)), key=lambda i: len(parts[i]))
        first, last = np.array(self.symbol, np.uint16), np.array(self.last_symbol, np.uint16)
        for at in range(0, len(order), 4096):
            rows = order[at : at + 4096]
            size = np.fromiter((len(parts[i]) for i in rows), np.int64, len(rows))
            text = np.frombuffer(b"".join([parts[i] for i in rows]), np.uint8)
            ends = np.cumsum(size)
            flat = first[text]
            flat[ends - 1] = last[text[ends - 1]]
            symbols = np.full((len(rows), int(size[-1]) + 1), PairTable.NONE, np.uint16)
            symbols[np.arange(symbols.shape[1]) < size[:, None]] = flat
            for i, ids in zip(*self._merge_rows(symbols, np.array(rows)), strict=True):
                out[i] = ids
        return out

    def _merge_rows(self, symbols: np.ndarray, rows: np.ndarray) -> tuple[list[int], list[bytes]]:
        """In each round, every row merges its leftmost pair of highest priority, so all rows shrink by one."""
        merged, none = np.array(self.merged, np.uint16), PairTable.NONE
        done, found = [], []
        ranks = self.table.rank(symbols[:, :-1], symbols[:, 1:])
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), none, np.uint16)
            over = best == none
            if over.any():
                ended = symbols[over]
                filled = ended != none
                stops = np.cumsum(filled.sum(1)) * 4
                flat = ended[filled].astype("<u4").tobytes()
                done += rows[over].tolist()
                found += [flat[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist())]
                going = ~over
                symbols, ranks, rows, at, best = symbols[going], ranks[going], rows[going], at[going], best[going]
                if not len(rows):
                    break
            n, width = symbols.shape
            each, columns = np.arange(n), np.arange(width - 1)
            symbols[each, at] = merged[best]
            symbols = np.take_along_axis(symbols, columns + (columns > at[:, None]), 1)
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= at[:, None]), 1)
            right = at < width - 2
            ranks[each[right], at[right]] = self.table.rank(symbols[each[right], at[right]], symbols[each[right], at[right] + 1])
            left = at > 0
            ranks[each[left], at[left] - 1] = self.table.rank(symbols[each[left], at[left] - 1], symbols[each[left], at[left]])
        return done, found


class PairTable:
    """Priorities of token pairs, for many pairs at once: hash tables, each for what collided in the one before."""

    NONE = 0xFFFF

    def __init__(self, pairs: list[tuple[int, int]]):
        if len(pairs) >= self.NONE or max(map(max, pairs), default=0) >= self.NONE:
            raise ValueError("the vocabulary has more tokens than 16 bits can number")
        keys = np.array([a << 16 | b for a, b in pairs], np.uint32)
        left, self.levels = np.arange(len(keys)), []
        while len(left):
            bits = 20 if not self.levels else 16
            factor = np.uint32(2654435761 + 2 * len(self.levels))
            slot = (keys[left] * factor) >> np.uint32(32 - bits)
            _, chosen = np.unique(slot, return_index=True)
            known, ranks = np.full(1 << bits, 0xFFFFFFFF, np.uint32), np.full(1 << bits, self.NONE, np.uint16)
            known[slot[chosen]], ranks[slot[chosen]] = keys[left[chosen]], left[chosen]
            self.levels.append((factor, np.uint32(32 - bits), known, ranks))
            left = np.delete(left, chosen)

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a.astype(np.uint32) << np.uint32(16) | b
        out = np.full(key.shape, self.NONE, np.uint16)
        for factor, shift, known, ranks in self.levels:
            slot = (key * factor) >> shift
            hit = known[slot] == key
            out[hit] = ranks[slot[hit]]
        return out


def _longest_reach(pairs: list[tuple[str, str]]) -> int:
    """Characters left of a boundary that text right of it can affect, at most.

    Going through the merges by priority, ``reach[s]`` is the longest stretch before
    the boundary that earlier merges can have affected and that begins with symbol
    ``s``.  A merge (left, right) extends such a stretch by ``left`` if ``right``
    begins with ``s``, or starts one if ``right`` lies beyond the boundary.
    """
    reach: dict[str, int] = {}
    for left, right in pairs:
        before = max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), before + len(left))
    return max(reach.values(), default=0)


class TextEncoder(dict):
    """Token ids, as little-endian 32-bit numbers, of the parts that texts are cut into.

    All parts go through the transducer, or with ``side_by_side`` only those longer than ``SHORT`` bytes.
    """

    def __init__(self, vocabulary: str, side_by_side: bool = False, remembered: int = REMEMBERED_PARTS):
        from tokenizers import Tokenizer

        super().__init__()
        self.side_by_side = side_by_side
        self.merges, self.remembered = Merges(vocabulary), remembered
        self.rare: dict[str, list[str]] = {}
        self.library = Tokenizer.from_str(vocabulary)
        self.byte_of = {c: b for b, c in enumerate(byte_alphabet())}
        marks = sorted(self.merges.special, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None

    def split(self, text: str) -> list[str | int]:
        """The parts of a text that are merged separately, normalised; ids of special tokens as they are."""
        if self.specials and "<" in text and len(found := self.specials.split(text)) > 1:
            special = self.merges.special
            return [p for x in found for p in ([special[x]] if x in special else self.split(x))]
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
            if _HAS_RARE.search(text):
                words = _SPACE.split(text)
                return [p for w in words for p in (self._split_rare(w) if _HAS_RARE.search(w) else self.split(w))]
            # Lower-case letter by letter: a capital sigma that ends a word has no form of its own here.
            text = text.replace("Σ", "σ")
        return self.merges.words.findall(text.lower())

    def _split_rare(self, word: str) -> list[str]:
        if word not in self.rare:
            if len(self.rare) >= self.remembered // 4:
                self.rare.clear()
            of, text = self.byte_of, self.library.normalizer.normalize_str(word)
            self.rare[word] = [bytes(map(of.__getitem__, p)).decode() for p, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]
        return self.rare[word]

    def learn(self, parts: set[str | int]) -> None:
        """Encode the parts not yet remembered, all together."""
        new = parts.difference(self)
        if len(self) + len(new) > self.remembered:
            self.clear()
            new = parts
        short = []
        for part in new:
            if isinstance(part, int):
                self[part] = part.to_bytes(4, "little")
            elif len(plain := part.encode()) <= SHORT and self.side_by_side:
                short.append((part, plain))
            else:
                self[part] = np.fromiter(self.merges.encode_word(plain), "<u4").tobytes()
        self.update(zip([p for p, _ in short], self.merges.merge_many([b for _, b in short]), strict=True))

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The token ids of each text; what is new in a group of texts is learned at once."""
        group: list[list[str | int]] = []
        size = 0
        for i, text in enumerate(texts):
            group.append(self.split(text.decode()))
            size += len(text)
            if size >= SPLIT_AT_ONCE or i == len(texts) - 1:
                self.learn(set().union(*group))
                for parts in group:
                    yield b"".join(map(self.__getitem__, parts))
                group, size = [], 0


class Decoder:
    """Turns token ids into text, piece by piece.

    The vocabulary file names no decoder, so its text is the tokens' own
    characters with a space between them; the only state is whether a token has come.
    """

    def __init__(self, merges: Merges):
        self.tokens, self.begun = merges.tokens, False

    def feed(self, ids: Iterable[int]) -> str:
        text = " ".join(map(self.tokens.__getitem__, ids))
        if text and self.begun:
            text = " " + text
        self.begun = self.begun or bool(text)
        return text


class ByteDecoder:
    """Turns token ids into readable text, piece by piece.

    Tokens become bytes and bytes become characters; what is left of a character
    whose bytes are split over tokens waits for the next piece.
    """

    def __init__(self, merges: Merges):
        import codecs

        of = {c: b for b, c in enumerate(byte_alphabet())}
        end = merges.suffix
        self.bytes = [
            t.encode()
            if t in merges.special
            else bytes(of[c] for c in (t.removesuffix(end) if end else t)) + b" " * bool(end and t.endswith(end))
            for t in merges.tokens
        ]
        self.text = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        return self.text.decode(b"".join(map(self.bytes.__getitem__, ids)), last)


_ENCODERS: dict[tuple[int, bool], TextEncoder] = {}


def encoder(vocabulary: str, side_by_side: bool = False) -> TextEncoder:
    """The encoder of a vocabulary file's content; a Python worker keeps one from task to task."""
    key = hash(vocabulary), side_by_side
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(vocabulary, side_by_side)
    return _ENCODERS[key]


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_and_decode(docs: DataFrame, vocabulary_file: str, keys: list[str]) -> DataFrame:
    """Encode every text and decode the ids again; return digests of both.

    Adds ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one space) and
    ``decoded_sha256``.  A null or empty text has no tokens.  The vocabulary file is
    read where the job is started and sent to the tasks (its size doesn't depend on
    the data).
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    def make():
        encode = encoder(shared.value)
        numbers = list(map(str, range(len(encode.merges.tokens))))

        def digest(texts: list[bytes]) -> dict[str, list]:
            counts, ids_of, text_of = [], [], []
            for found in encode.encode(texts):
                count, ids_sum, text_sum, decoder = 0, hashlib.sha256(), hashlib.sha256(), Decoder(encode.merges)
                for at in range(0, len(found), 4 * TOKENS_AT_ONCE):
                    ids = np.frombuffer(found[at : at + 4 * TOKENS_AT_ONCE], "<u4").tolist()
                    ids_sum.update((" " * bool(count) + " ".join(map(numbers.__getitem__, ids))).encode())
                    text_sum.update(decoder.feed(ids).encode())
                    count += len(ids)
                counts.append(count)
                ids_of.append(ids_sum.hexdigest())
                text_of.append(text_sum.hexdigest())
            return {"n_tokens": counts, "ids_sha256": ids_of, "decoded_sha256": text_of}

        return digest

    return map_texts(docs, keys, make, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def token_ids(docs: DataFrame, vocabulary_file: str, keys: list[str]) -> DataFrame:
    """Every text's token ids as ``ids``, a binary column of little-endian 32-bit numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    def make():
        encode = encoder(shared.value, side_by_side=True)

        return lambda texts: {"ids": list(encode.encode(texts))}

    return map_texts(docs, keys, make, "ids binary")
