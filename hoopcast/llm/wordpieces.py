"""Token ids of whole texts, each distinct word encoded once per worker.

Encoding a word costs far more than looking it up, and words repeat.  Both
kinds of vocabulary used here end a token at every single space between two
visible characters, so a text's ids are those of its words in turn.  They also
keep a run of letters apart from the marks after it, so a plain word goes
straight to the vocabulary's merge model.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

from tokenizers import Tokenizer, models

BETWEEN = re.compile(r"(?<=\S) (?=\S)")
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^`{|}~"
"""ASCII marks that a vocabulary never joins to the letters before them (an apostrophe may be joined)."""
LATIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
SPELLING = dict(zip([b for b in range(256) if b not in _VISIBLE], range(256, 512)))
"""How byte-level vocabularies write bytes: visible ones as they are, the others as characters from 256 on."""
REMEMBERED = 300_000
"""Words, and runs of letters, that a worker remembers at most; of the letters as many more that were used before."""


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file, in the folder TOKENIZER_DIR names unless one is given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Letters(dict):
    """Runs of letters, in the vocabulary's spelling -> ids as bytes.  When full, only those used since the last time stay."""

    def __init__(self, model: models.Model):
        super().__init__()
        self.model, self.older = model, {}

    def __missing__(self, letters: str) -> bytes:
        ids = self.older.get(letters) or array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[letters] = ids
        return ids


class _Words(dict):
    """word -> ids as bytes, after a space or not; a new word is put together from its letters and marks."""

    def __init__(self, encoder: TextEncoder, space: str):
        super().__init__()
        self.encoder, self.space, self.spelt_space = encoder, space, space.translate(SPELLING)

    def __missing__(self, word: str) -> bytes:
        encoder, letters = self.encoder, word.rstrip(MARKS)
        if letters.isascii() and letters.isalpha():
            ids = encoder.letters[self.spelt_space + (letters.lower() if encoder.lower else letters)]
            if len(letters) < len(word):
                ids += encoder.first[word[len(letters):]]
        else:
            ids = self.other(word, letters)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def other(self, word: str, letters: str) -> bytes:
        encoder = self.encoder
        if self.space and (not word or word[0].isspace() or word[-1].isspace()):
            raise LookupError("white space of more than one space")
        if LATIN.fullmatch(letters):
            spelt = (letters.lower() if encoder.lower else letters).encode().decode("latin-1").translate(SPELLING)
            ids = encoder.letters[self.spelt_space + spelt]
            return ids + encoder.first[word[len(letters):]] if len(letters) < len(word) else ids
        lines = word.split("\n") if encoder.kept else []
        if len(lines) > 1 and all(line and not line[0].isspace() and not line[-1].isspace() for line in lines):
            return self[lines[0]] + b"".join([encoder.line + encoder.first[line] for line in lines[1:]])
        return array("I", encoder.plain.encode(self.space + word, add_special_tokens=False).ids).tobytes()


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids, those that ``Tokenizer.encode`` gives without added tokens.

    ``spaces``: "dropped" for vocabularies that ignore white space, "kept" for
    those whose words carry the space before them.
    """

    def __init__(self, path: str, spaces: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.controls = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.plain = Tokenizer.from_file(path)  # for words: lower-casing may have made them look like control tokens
        self.plain.encode_special_tokens = True
        rules = self.tokenizer.normalizer
        self.lower = rules is not None and rules.normalize_str("A") == "a"
        self.kept = {"kept": True, "dropped": False}[spaces]
        self.letters, self.line = _Letters(self.tokenizer.model), self.whole("\n")
        self.first = _Words(self, "")
        self.later = _Words(self, " ") if self.kept else self.first

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    @staticmethod
    def latin(text: str) -> bool:
        """Whether lower-casing may come before the vocabulary's own normalisation: no marks that combine with letters."""
        try:
            text.encode("latin-1")
            return True
        except UnicodeEncodeError:
            return False

    def encode(self, text: str) -> bytes:
        if any(control in text for control in self.controls):
            return self.whole(text)
        if self.lower and self.latin(text):  # capitals would only make more words to remember
            text = text.lower()
        if not self.kept:
            return b"".join(map(self.first.__getitem__, text.replace("\n", " ").split(" ")))
        words = text.split(" ")
        try:
            if words[0] and not words[0][-1].isspace():
                return self.first[words[0]] + b"".join(map(self.later.__getitem__, words[1:]))
        except LookupError:
            pass
        first, *rest = BETWEEN.split(text)
        return self.whole(first) + b"".join([self.whole(" " + w) if w[0].isspace() or w[-1].isspace() else self.later[w]
                                             for w in rest])


@functools.cache
def encoder(path: str, spaces: str) -> TextEncoder:
    """This process's encoder for a vocabulary file; it keeps its words between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path, spaces)
