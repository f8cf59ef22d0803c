"""Token ids of whole texts, with a word cache in front of the tokenizer."""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space that neither follows a visible character nor leads one: only then
# does a byte-level tokenizer's split of white space look across the space.
LOOSE_SPACE = re.compile(r" (?!\S)(?<!\S )")
# Parts that stay apart in such a split: a word of Latin letters with the space
# before it, a run of ASCII signs other than an apostrophe, a single line break.
PLAIN_PARTS = re.compile(r" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+|[!-&(-/:-@\[-`{-~]+|\n")
PLAIN_WORD = re.compile(r" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+")
# Memory for known pieces, and what one takes besides its characters and ids.
CACHE_BYTES = 80 << 20
PIECE_BYTES = 180
# Characters of text that are encoded together.
SLICE_CHARS = 4_000_000


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder(dict):
    """Encodes texts with a byte-level BPE file of the tokenizers library.

    Such a tokenizer never lets a token cross from a visible character into a
    following space, so texts are cut there and every distinct piece is
    encoded once. A text with loose runs of spaces, or with the literal text
    of a special token, is encoded in one go. The ids are those that the
    library gives for the whole text.

    Known pieces take CACHE_BYTES at most. When half of that is new, the older
    half goes, but for the pieces that were met again since.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = self.tokenizer.model.tokenize
        self.ids = [pack("<I", i) for i in range(self.tokenizer.get_vocab_size())]
        # The letter that a byte-level tokenizer writes for each byte of plain parts.
        letters = {}
        for char in map(chr, (10, *range(32, 127), *range(0xC0, 0x250))):
            letters |= zip(char.encode(), self.split(char)[0][0])
        self.letters = "".join(letters.get(byte, "\ufffe") for byte in range(256))
        self.older: dict[str, bytes] = {}
        self.used = 0

    def __missing__(self, piece: str) -> bytes:
        found = self.older.get(piece)
        if found is None:
            found = self._encode_piece(piece)
        self.used += PIECE_BYTES + len(piece) + len(found)
        if self.used > CACHE_BYTES // 2:
            self.older, self.used = dict(self), 0
            self.clear()
        self[piece] = found
        return found

    def _encode_piece(self, piece: str) -> bytes:
        if PLAIN_WORD.fullmatch(piece):
            words = [piece]
        else:
            words = PLAIN_PARTS.findall(piece)
            if "\n" in piece and len(words) > 1 and "".join(words) == piece and "\n\n" not in piece:
                return b"".join(map(self.__getitem__, words))
        if "".join(words) == piece and "\n\n" not in piece:
            words = [charmap_decode(word.encode(), "strict", self.letters)[0] for word in words]
        else:
            words = [word for word, _ in self.split(piece)]
        return b"".join([self.ids[t.id] for word in words for t in self.merge(word)])

    def encode(self, text: str | None) -> bytes:
        """Ids of a text (null: none) as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if LOOSE_SPACE.search(text) or self.special.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        head, *rest = text.split(" ")
        return self[head] + b"".join(map(self.__getitem__, map(" ".__add__, rest)))

    def encode_each(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """``encode`` for many texts, in order. Some SLICE_CHARS of them at a
        time are cut into pieces together, and each distinct piece is looked up
        once."""
        held, size = [], 0
        for text in texts:
            if text and size + len(text) > SLICE_CHARS:
                yield from self._encode_slice(held)
                held, size = [], 0
            held.append(text or "")
            size += len(held[-1])
        yield from self._encode_slice(held)

    def _encode_slice(self, texts: list[str]) -> Iterator[bytes]:
        apart = {i for i, t in enumerate(texts) if len(t) > SLICE_CHARS or "\0" in t or LOOSE_SPACE.search(t) or self.special.search(t)}
        marked = pa.array(["" if i in apart else t.replace(" ", "\0 ") for i, t in enumerate(texts)], pa.string())
        pieces = pc.split_pattern(marked, "\0")
        words = pieces.flatten().dictionary_encode()
        known = list(map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)))
        sizes = np.array([len(k) // 4 for k in known], np.int64)
        codes = words.indices.to_numpy()
        # Where each piece's ids start among those of all distinct pieces, and in the slice.
        n = sizes[codes]
        ends = np.cumsum(n)
        total = int(ends[-1]) if len(ends) else 0
        from_known = np.repeat((np.cumsum(sizes) - sizes)[codes] - ends + n, n) + np.arange(total)
        ids = np.frombuffer(b"".join(known), "<u4")[from_known]
        bounds = np.concatenate([[0], ends])[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]
        for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            yield self.encode(texts[i]) if i in apart else ids[start:end].tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder for each tokenizer file and Python worker."""
    return TextEncoder(path)
