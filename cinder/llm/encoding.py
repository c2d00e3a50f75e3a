"""Token ids of whole texts, exactly as the tokenizer gives them, with repeated words encoded once.

A byte-pair tokenizer first splits a text into pretokens and encodes each on its own. Cutting a text
where such a split always falls therefore changes no id, and lets every worker process remember the
ids of the pieces it meets again. Worker processes live on after a job, and so does what they remember:
pieces met only once and very long ones are not kept.

Most pieces met for the first time are plain words. Each is a single pretoken, so the tokenizer's model
encodes it directly, without normalizing and splitting it again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable

import numpy as np

SPACE = "\t-\r \x85\xa0  -     　"
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A word of Latin letters up to white space or an ASCII sign; both kinds of vocabulary split there, so "tea",
#: "tea," and "tea's" share a piece.
WORD = f"[{LETTERS}]+(?![^{SPACE}\\x00-/:-@[-`{{-\\x7f])"
PLAIN_WORD = re.compile(f" ?[{LETTERS}]+")
#: Pieces of a byte-level vocabulary keep one leading space; longer white space stays with its run.
SPACED_PIECES = re.compile(f" ?{WORD}| ?[^{SPACE}]+|[{SPACE}]+(?= [^{SPACE}])|[{SPACE}]+[^{SPACE}]*")
#: A vocabulary that drops white space needs the words alone.
WORD_PIECES = re.compile(f"{WORD}|[^{SPACE}]+")
REMEMBERED_PIECES = 150_000
REMEMBERED_LENGTH = 64
_MARKS = 1 << 21

_encoders: dict[tuple[str, str], TextEncoder] = {}


class _Known(dict[str, bytes]):
    """Ids by piece; a piece that is missing is encoded, stored and listed as new."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.new: list[str] = []

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.encode(piece)
        self.new.append(piece)
        return ids

    def take_new(self) -> list[str]:
        """The pieces stored since the last call."""
        new, self.new = self.new, []
        return new


class TextEncoder:
    """Encodes texts with one tokenizer file; special token strings in a text are ordinary text."""

    def __init__(self, path: str, pieces: re.Pattern[str]):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.pieces = pieces
        self.spelling = {ord(c): self._spelled(c) for c in map(chr, range(256)) if PLAIN_WORD.fullmatch(c)}
        self.spelling[ord(" ")] = self._spelled(" a").removesuffix(self._spelled("a"))
        self.known = _Known(self._encode_piece)
        self.met = bytearray(_MARKS)  # by hash: was such a piece met before

    def _spelled(self, word: str) -> str:
        """A word as the model's vocabulary writes it."""
        if self.tokenizer.normalizer:
            word = self.tokenizer.normalizer.normalize_str(word)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word))

    def _encode_piece(self, piece: str) -> bytes:
        if PLAIN_WORD.fullmatch(piece):
            ids = [token.id for token in self.model.tokenize(piece.translate(self.spelling))]
        else:
            ids = self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids
        return array("I", ids).tobytes()

    def encode(self, texts: Iterable[str | None], end_id: int) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers, followed by ``end_id``."""
        end = np.array([end_id], "<u4").tobytes()
        ids = []
        for text in texts:
            found = map(self.known.__getitem__, self.pieces.findall(text or ""))
            ids.append(np.frombuffer(b"".join(found) + end, "<u4"))
            self._forget(self.known.take_new())
        return ids

    def _forget(self, new: list[str]) -> None:
        """Drop new pieces that are long or met for the first time, and all once the memory is full."""
        for piece in new:
            mark = hash(piece) % _MARKS
            if not self.met[mark] or len(piece) > REMEMBERED_LENGTH or len(self.known) > REMEMBERED_PIECES:
                del self.known[piece]
                self.met[mark] = 1


def text_encoder(path: str, pieces: re.Pattern[str]) -> TextEncoder:
    """The worker process's encoder for a tokenizer file, loaded at its first use."""
    key = (path, pieces.pattern)
    if key not in _encoders:
        _encoders[key] = TextEncoder(path, pieces)
    return _encoders[key]


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
