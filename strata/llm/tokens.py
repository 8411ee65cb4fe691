"""Token ids of texts, encoding each distinct word once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from strata.llm.text_arrays import text_slices

MARK = "\x01"


class TextEncoder:
    """Encodes texts with a tokenizer file of the `tokenizers` library.

    Most words of a corpus are repeats. With a tokenizer that drops white space, a text's ids are
    its words' ids in a row, so words are encoded once and the first `remembered` of them kept;
    later ones are kept only while their batch of texts is encoded. Other tokenizers encode every
    text as a whole. Ids are the same either way. They come as little-endian unsigned 32-bit
    integers in a `bytes` object.
    """

    def __init__(self, path: str, remembered: int = 1_000_000) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.remembered = remembered
        self.words: dict[bytes, bytes] = {}
        self.mark = self._whole(MARK)
        probe = ("one", "two's", MARK, "three")
        self.by_word = (len(self.mark) == 4 and all(
            self._whole(space.join(probe)) == b"".join(map(self._whole, probe)) for space in (" ", "\n\n", "\t \r\n")))
        # A tokenizer that ignores case needs one entry for all spellings of a word, but its special
        # tokens are told apart by case.
        letters = "abcdefghijklmnopqrstuvwxyz"
        self.any_case = all(self._whole(x.upper()) == self._whole(x) for x in (letters, *letters, "it's"))
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _words(self, text: bytes) -> list[bytes]:
        small = text.lower() if self.any_case else text
        return (text if any(token in small for token in self.special) else small).split()

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words together, told apart by a mark that no word among them contains."""
        plain = [w for w in words if MARK.encode() not in w]
        for w in set(words).difference(plain):
            self.words[w] = self._whole(w.decode())
        for k in range(0, len(plain), 500):
            part = plain[k:k + 500]
            raw = self._whole(f" {MARK} ".join(w.decode() for w in part))
            cuts = np.flatnonzero(np.frombuffer(raw, "<u4") == np.frombuffer(self.mark, "<u4")[0])
            if len(cuts) != len(part) - 1:  # a word's own ids hold the mark's id
                self.words.update((w, self._whole(w.decode())) for w in part)
                continue
            bounds = [-1, *cuts.tolist(), len(raw) // 4]
            self.words.update((w, raw[4 * a + 4:4 * b]) for w, a, b in zip(part, bounds, bounds[1:]))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each of some UTF-8 texts."""
        if not self.by_word:
            return [self._whole(text.decode()) for text in texts]
        split = [self._words(text) for text in texts]
        new = set().union(*split).difference(self.words)
        self._learn(list(new))
        out = [b"".join(map(self.words.__getitem__, words)) for words in split]
        if len(self.words) > self.remembered:
            for word in new:
                del self.words[word]
        return out

    def encode_column(self, column: pa.Array, limit: int = 4_000_000) -> Iterator[bytes]:
        """The ids of each text of an Arrow column, encoded about `limit` bytes at a time."""
        for _, _, data, bounds in text_slices(column, limit):
            raw = data.tobytes()
            yield from self.encode([raw[a:b] for a, b in pairwise(bounds.tolist())])


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept by each Python worker between tasks."""
    return TextEncoder(path)
