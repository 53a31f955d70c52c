"""Public tokenizers as small picklable encoders that a job sends to its executors.

Both work on whole texts and return token ids as 32-bit integers. Names of special tokens inside a
text are ordinary text.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import sentencepiece
import tiktoken

from touchline.llm.byte_pairs import Vocabulary

#: The split pattern published with the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = "▁"


class ByteTokens:
    """Byte-level BPE with the ranks of a .tiktoken file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("byte_tokens", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        self._ranks = ranks

    @classmethod
    def read(cls, path: str) -> ByteTokens:
        return cls(Vocabulary.read(path).ranks)

    def __reduce__(self) -> tuple:
        return ByteTokens, (self._ranks,)

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=())


class PieceTokens:
    """A sentencepiece BPE model that puts a space before each text.

    No piece of such a model reaches from a character to the space behind it, so words can be encoded
    on their own, with the spaces before them.
    """

    def __init__(self, model: bytes):
        self._model = model
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self._pieces.id_to_piece(i) for i in range(self._pieces.get_piece_size())]
        if any(_SPACE in name.lstrip(_SPACE) for name in names):
            raise ValueError("the model has pieces that reach over the end of a word")
        self._bytes = [bytes([int(name[3:5], 16)]) if self._pieces.is_byte(i) else name.replace(_SPACE, " ").encode()
                       for i, name in enumerate(names)]
        self.lengths = np.array([len(b) for b in self._bytes], np.int64)

    @classmethod
    def read(cls, path: str) -> PieceTokens:
        with open(path, "rb") as model:
            return cls(model.read())

    def __reduce__(self) -> tuple:
        return PieceTokens, (self._model,)

    def encode(self, words: list[str]) -> list[list[int] | None]:
        """Ids of each word; None if their bytes are not those of a space and the word."""
        found = [ids if word else [self._pieces.piece_to_id(_SPACE)]
                 for word, ids in zip(words, self._pieces.encode(words, num_threads=1))]
        of = self._bytes.__getitem__
        if b"".join(map(of, chain.from_iterable(found))) == f" {' '.join(words)}".encode():
            return found
        # Some characters are changed by the model's normalisation.
        return [ids if b"".join(map(of, ids)) == b" " + word.encode() else None for word, ids in zip(words, found)]
