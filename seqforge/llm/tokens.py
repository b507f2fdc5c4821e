"""Token ids of whole texts with a public tokenizer file, at the speed of a word cache.

A tokenizer of this kind cuts a text into words before it looks up pieces, and a word's ids do not
depend on its neighbours.  So each distinct word is encoded once per worker by the ``tokenizers``
library, and a text's ids are the joined ids of its words.  Texts with white space other than single
spaces and line breaks between words, on which the library's cuts are less simple, are encoded whole;
so are texts with a zero character.

Some tokenizers drop white space and write all letters small.  For them a word has the same ids wherever it
stands and however it is written, so far fewer words are to be learnt.
"""

from __future__ import annotations

import json
import os
import re
from itertools import islice

import numpy as np

#: Words kept per worker before it forgets the half that it learnt last.
CACHE_WORDS = 600_000
#: White space other than the space and the line break.
_ODD_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
#: Letters at the start of a word that end before an ASCII character which is no letter: the
#: library always cuts there.
_HEAD = re.compile("[ \n]?[a-zA-ZÀ-ÖØ-öø-ÿ]+(?=[\x00-\x40\x5b-\x60\x7b-\x7f]|$)")

#: Byte-level tokenizers write each byte as one visible letter: printable ones as themselves, the others
#: as the letters from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_LETTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(0x100) if b not in _PRINTABLE)}
_BREAK = chr(_LETTERS[ord("\n")])

#: Settings of tokenizers that drop white space and write all letters small.
_FOLDING = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "behavior": "Removed", "invert": True, "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
#: Characters outside Latin scripts and their punctuation.  Only without them is a text surely the same
#: whether its letters are made small before or after accents are joined to them.
_OTHER_SCRIPT = re.compile("[^\x00-\u012f\u0131-\u02ff\u2010-\u2027\u20ac]")


class WordEncoder:
    """Encodes texts to little-endian ids of ``dtype``; special strings are ordinary text."""

    def __init__(self, path: str, dtype: str = "<u4"):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = dtype
        self.forget()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        suffix = settings["model"].get("end_of_word_suffix")
        self.folds = bool(suffix) and all(settings.get(k) == v for k, v in _FOLDING.items())
        if self.folds:
            self.byte_level = self._plain(path)
            self.byte_level.normalizer = None
            pieces = self.byte_level.get_vocab()
            # Which ids end a word.
            self.closing = np.zeros(max(pieces.values()) + 1, dtype=bool)
            self.closing[[i for piece, i in pieces.items() if piece.endswith(suffix)]] = True
            return
        # A text that stands between words when many are encoded at once, and its one id.
        self.mark = " !"
        ids = self._ids(["a", "a !", "a ! a"])
        if [len(i) for i in ids] != [1, 2, 3]:
            raise ValueError(f"{path}: an exclamation mark is no id of its own")
        self.mark_id = ids[1][1]
        cuts = settings.get("pre_tokenizer") or {}
        self.byte_level = None
        if not settings.get("normalizer") and cuts.get("type") == "ByteLevel" and cuts.get("use_regex", True):
            self.byte_level = self._plain(path)
            # Which ids begin with the space before a word.
            pieces = self.byte_level.get_vocab()
            self.opening = np.zeros(max(pieces.values()) + 1, dtype=bool)
            self.opening[[i for piece, i in pieces.items() if piece[0] == chr(_LETTERS[ord(" ")])]] = True

    @staticmethod
    def _plain(path: str):
        """The byte-level tokenizer without its costly search for words."""
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        plain = Tokenizer.from_file(path)
        plain.encode_special_tokens = True
        plain.pre_tokenizer = WhitespaceSplit()
        return plain

    def forget(self) -> None:
        """Release all words."""
        self.words, self.heads = {}, {"": b""}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _bytes(self, ids) -> bytes:
        return np.asarray(ids, dtype=self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        if self.folds:
            if any(c in text for c in _ODD_SPACE):
                return self._bytes(self._ids([text])[0])
            if text.isascii() or not _OTHER_SCRIPT.search(text):
                text = text.lower()
            return self._join(text.replace("\n", " ").split(" "))
        if ("  " in text or "\n\n" in text or " \n" in text or "\n " in text
                or text[-1:] in (" ", "\n", "") or text[0] in " \n" or "\0" in text
                or any(c in text for c in _ODD_SPACE)):
            return self._bytes(self._ids([text])[0])
        # A word is kept with the line break before it, or without the space before it; the first
        # one, with neither, gets a zero character.
        return self._join(("\0" + text).replace("\n", " \n").split(" "))

    def _join(self, found: list[str]) -> bytes:
        """The ids of words in a row."""
        ids = list(map(self.words.get, found))
        if None in ids:
            # Frequent words are met early, so the first half serves most texts to come.
            if len(self.words) > CACHE_WORDS:
                self.words = dict(islice(self.words.items(), CACHE_WORDS // 2))
            if len(self.heads) > CACHE_WORDS:
                self.heads = dict(islice(self.heads.items(), CACHE_WORDS // 2))
            new = dict.fromkeys(w for w, known in zip(found, ids) if known is None)
            self._learn(list(new))
            ids = [self.words[w] if known is None else known for w, known in zip(found, ids)]
        return b"".join(ids)

    def _learn(self, words: list[str]) -> None:
        heads = self.heads
        if self.folds:
            self._learn_folded(words)
            return
        parts = []
        for word in words:
            plain = word[1:] if word[0] == "\0" else word if word[0] == "\n" else " " + word
            match = _HEAD.match(plain)
            cut = match.end() if match else 0
            parts.append((word, plain[:cut], plain[cut:]))
        new = list(dict.fromkeys(h for _, h, _ in parts if h not in heads))
        self._learn_heads([h for h in new if h[0] == " "])
        alone = [h for h in new if h[0] != " "]
        alone += dict.fromkeys(r for _, _, r in parts if r not in heads)
        for text, ids in zip(alone, self._ids(alone)):
            heads[text] = self._bytes(ids)
        for word, head, rest in parts:
            self.words[word] = heads[head] + heads[rest]

    def _learn_folded(self, words: list[str]) -> None:
        """Words without white space, each cut into its letters, written small, and the rest."""
        heads, parts = self.heads, []
        for word in words:
            match = _HEAD.match(word)
            cut = match.end() if match else 0
            parts.append((word, word[:cut].lower(), word[cut:]))
        new = list(dict.fromkeys(h for _, h, _ in parts if h not in heads))
        if new:
            joined = " ".join(new)
            if not joined.isascii():
                joined = " ".join(h.encode().decode("latin-1").translate(_LETTERS) for h in new)
            ids = self._plain_ids(joined)
            ends = (np.flatnonzero(self.closing[ids]) + 1).tolist()
            for head, start, end in zip(new, [0, *ends], ends):
                heads[head] = ids[start:end].tobytes()
        rests = list(dict.fromkeys(r for _, _, r in parts if r not in heads))
        for text, ids in zip(rests, self._ids(rests)):
            heads[text] = self._bytes(ids)
        for word, head, rest in parts:
            self.words[word] = heads[head] + heads[rest]

    def _plain_ids(self, written: str) -> np.ndarray:
        """The ids of words with spaces between them, whose bytes are written as letters."""
        found = self.byte_level.encode_batch_fast([written], add_special_tokens=False)[0]
        return np.asarray(found.ids, dtype=self.dtype)

    def _learn_heads(self, heads: list[str]) -> None:
        """Encode many words of letters, each after a space, in one call and cut the ids between them."""
        if self.byte_level is not None:
            written = "\n".join(heads).encode().decode("latin-1").translate(_LETTERS)
            ids = self._plain_ids(written.replace(_BREAK, " "))
            starts = np.flatnonzero(self.opening[ids]).tolist()
            for head, start, end in zip(heads, starts, [*starts[1:], len(ids)]):
                self.heads[head] = ids[start:end].tobytes()
            return
        ids = np.asarray(self._ids([self.mark.join([*heads, ""])])[0], dtype=self.dtype)
        start = 0
        for head, end in zip(heads, np.flatnonzero(ids == self.mark_id).tolist()):
            self.heads[head] = ids[start:end].tobytes()
            start = end + 1


_encoders: dict[tuple[str, str], WordEncoder] = {}


def encoder(path: str, dtype: str = "<u4") -> WordEncoder:
    """The encoder of this worker process, with the words it has learnt so far."""
    if (path, dtype) not in _encoders:
        _encoders[path, dtype] = WordEncoder(path, dtype)
    return _encoders[path, dtype]


def forget_words() -> None:
    """Release the words of all encoders of this worker process, before other work needs the memory."""
    for known in _encoders.values():
        known.forget()
