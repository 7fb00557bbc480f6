"""Token ids of whole texts from a tokenizer file, encoding each distinct word once.

Tokenizers that drop white space encode every word by itself, so the ids of a
text are those of its words in a row. Words, without case and punctuation where
these do not matter, are kept in a bounded table per worker, which makes
encoding a lookup for all but new words. Any other tokenizer encodes whole texts.
"""

from __future__ import annotations

import json
import os
import string
import struct
from collections.abc import Iterator
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Texts whose ids show whether words are encoded by themselves.
_PROBES = ("One two", "one  two\n\tthree.", "it's 12 o'clock - isn't it ?", "a b\r\n\r\nc ", " x é, ü")
# Words encoded in one go; more only make the joined texts longer.
_JOINED_WORDS = 50
# Texts whose words are held at once, in bytes.
_GROUP_BYTES = 4 << 20
_PUNCTUATION = string.punctuation.encode()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """The tokenizer's JSON, read where the job starts so that executors need no copy of the file."""
    return Path(path).read_text(encoding="utf-8")


def without_normalizer(definition: str) -> Tokenizer:
    """The tokenizer for texts that its normalizer would leave as they are."""
    return Tokenizer.from_str(json.dumps({**json.loads(definition), "normalizer": None}))


class WordEncoder:
    """Encodes UTF-8 texts to little-endian 32-bit ids, without added special tokens."""

    _loaded: dict[int, WordEncoder] = {}

    def __init__(self, definition: str, capacity: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.capacity = capacity
        # Words or parts of them in use, and those of an earlier time, which are taken over when they occur again.
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        whole = self._ids([p.encode() for p in _PROBES])
        self.by_word = whole == [b"".join(self._ids(p.encode().split())) for p in _PROBES]
        # Special tokens as they may stand in a text; words that hold one are encoded as they are.
        self.marks = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.plain = self.tokenizer
        self.lowers = self.parts_tails = self.joins_letters = False
        if self.by_word and self.tokenizer.normalizer and self.tokenizer.pre_tokenizer:
            normalize, pieces = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
            kept = string.ascii_lowercase + string.digits + string.punctuation
            self.lowers = normalize(kept + string.ascii_uppercase) == kept + string.ascii_lowercase
            # A letter or digit never shares a piece with the punctuation behind it, and pieces are encoded one by one.
            ends = (letter + mark for letter in string.ascii_lowercase + string.digits for mark in string.punctuation)
            self.parts_tails = self.lowers and all([p for p, _ in pieces(end)] == list(end) for end in ends)
            # Letters in any order are one piece, which the model can encode without looking for pieces.
            pairs = "".join(a + b for a in string.ascii_lowercase for b in string.ascii_lowercase)
            self.joins_letters = self.lowers and [p for p, _ in pieces(pairs)] == [pairs]
        if self.lowers:
            self.plain = without_normalizer(definition)
            self.plain.no_padding()
            self.plain.no_truncation()

    @classmethod
    def of(cls, definition: str) -> WordEncoder:
        """The worker's encoder for this definition; its word table outlives a task."""
        key = hash(definition)
        if key not in cls._loaded:
            cls._loaded = {key: cls(definition)}
        return cls._loaded[key]

    def _ids(self, texts: list[bytes]) -> list[bytes]:
        found = []
        for start in range(0, len(texts), 5_000):
            part = [t.decode("utf-8") for t in texts[start : start + 5_000]]
            for encoding in self.tokenizer.encode_batch_fast(part, add_special_tokens=False):
                ids = encoding.ids
                found.append(struct.pack(f"<{len(ids)}I", *ids))
        return found

    def _ids_by_word(self, tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
        """Ids of each word. Words are encoded as one text, and each token goes to the word where it starts."""
        found = []
        for at in range(0, len(words), _JOINED_WORDS):
            text = b" ".join(words[at : at + _JOINED_WORDS]).decode("utf-8")
            encoding = tokenizer.encode(text, add_special_tokens=False)
            ids = np.array(encoding.ids, "<u4").tobytes()
            word_starts = list(accumulate((len(w) + 1 for w in text.split(" ")), initial=0))
            token_starts = np.array([start for start, _ in encoding.offsets], np.int64)
            bounds = (4 * np.searchsorted(token_starts, word_starts)).tolist()
            found += [ids[a:b] for a, b in pairwise(bounds)]
        return found

    def _encode(self, parts: set[bytes]) -> dict[bytes, bytes]:
        """Ids of words or parts of words that are not in the table."""
        plain = [part for part in parts if part and self.lowers and part.isascii()]
        solid = [part for part in plain if part.isalpha()] if self.joins_letters else []
        found = dict(zip(solid, map(self._ids_of_piece, solid), strict=True))
        plain = [part for part in plain if part not in found]
        found.update(zip(plain, self._ids_by_word(self.plain, plain), strict=True))
        found[b""] = b""
        other = list(parts.difference(found))
        found.update(zip(other, self._ids_by_word(self.tokenizer, other), strict=True))
        return found

    def _ids_of_piece(self, piece: bytes) -> bytes:
        ids = [token.id for token in self.plain.model.tokenize(piece.decode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, parts: set[bytes]) -> None:
        """Make sure that the table holds all these parts."""
        new = parts.difference(self.known)
        if len(self.known) + len(new) > self.capacity // 2:
            self.older, self.known, new = self.known, {}, parts
        found = {part: self.older[part] for part in new & self.older.keys()}
        found.update(self._encode(new.difference(found)))
        self.known.update(found)

    def _lookup(self, words: list[bytes]) -> list[bytes]:
        """Ids of each of these distinct words. Many differ only in case and punctuation from others, and share their ids."""
        lower = list(map(bytes.lower, words)) if self.lowers else words
        stems = [word.rstrip(_PUNCTUATION) for word in lower] if self.parts_tails else lower
        # Behind other characters than ASCII letters and digits, punctuation may belong to a longer piece.
        stems = [stem if stem and stem[-1] < 128 else word for stem, word in zip(stems, lower, strict=True)]
        tails = [word[len(stem) :] for stem, word in zip(stems, lower, strict=True)]
        text = b" ".join(words).lower()
        marks = [mark for mark in self.marks if mark in text]
        marked = [k for k, word in enumerate(words) if any(mark in word.lower() for mark in marks)] if marks else []
        for k in marked:
            stems[k] = tails[k] = b""
        self._learn({b"", *stems, *tails})
        known = self.known
        found = [known[stem] + known[tail] if tail else known[stem] for stem, tail in zip(stems, tails, strict=True)]
        for k, ids in zip(marked, self._ids_by_word(self.tokenizer, [words[k] for k in marked]), strict=True):
            found[k] = ids
        return found

    def _groups(self, texts: list[bytes]) -> Iterator[tuple[list[bytes], list[bytes], np.ndarray, np.ndarray]]:
        """A few texts at a time: their distinct words, the ids of these, which word stands at each place, and each text's places.

        White space at either end of a text gives an empty word there.
        """
        ends = list(accumulate(map(len, texts)))
        at = 0
        while at < len(texts):
            start, limit = at, (ends[at - 1] if at else 0) + _GROUP_BYTES
            at += 1
            while at < len(texts) and ends[at] <= limit:
                at += 1
            split = pc.ascii_split_whitespace(pa.array(texts[start:at], pa.binary()).view(pa.string()))
            places = split.values.dictionary_encode()
            words = places.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
            yield words, self._lookup(words), places.indices.to_numpy(), split.offsets.to_numpy()

    def word_ids(self, texts: list[bytes]) -> Iterator[list[bytes]]:
        """Per text, the ids of each word in order. Only for tokenizers that encode word by word."""
        for words, ids, places, bounds in self._groups(texts):
            for start, end in pairwise(bounds.tolist()):
                yield [ids[k] for k in places[start:end].tolist() if words[k]]

    def _joined_ids(self, texts: list[bytes]) -> Iterator[bytes]:
        for _, ids, places, bounds in self._groups(texts):
            joined = pa.array(ids, pa.large_binary()).take(pa.array(places))
            _, offsets, data = joined.buffers()
            if data is None:
                yield from [b""] * (len(bounds) - 1)
                continue
            ends = np.frombuffer(offsets, np.int64, len(joined) + 1)[bounds].tolist()
            data = memoryview(data)
            yield from (bytes(data[start:end]) for start, end in pairwise(ends))

    def text_ids(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each whole text."""
        return self._joined_ids(texts) if self.by_word else iter(self._ids(texts))
