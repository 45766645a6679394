"""Token ids of whole Arrow text columns.

Tokenizers that part words first never join text across the border between a
word and the white space after it.  So texts are cut there, and between a
letter and a punctuation mark if the tokenizer parts these too.  Each different
piece is tokenized once per worker, and the ids are put together again.  The
result equals that of tokenizing whole texts, in a fraction of the time.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rinkspark.llm.jaccard_join import ranges
from rinkspark.llm.text import SPACES, byte_class, pieces

#: Pieces and ids of more bytes than this are forgotten, except those of the text at hand.
REMEMBERED_BYTES = 24 << 20
#: Pieces that are tokenized in one call, which bounds memory.
BLOCK_PIECES = 5_000

#: New pieces are tokenized as one text, each followed by this mark, which is one token to most tokenizers.  That takes
#: white space before a piece, none at its end, and no mark in it.
MARK, JOINED = " 0", "^[ \\n][^0]*[!-/1-~À-ÿ]$"

#: ASCII bytes that no tokenizer takes for white space.
_PRINTED = byte_class((0x21, 0x7E))
_LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A))
#: Punctuation that can end a word.  An apostrophe can also go on with it.
_PUNCTUATION = sorted(set(string.punctuation) - {"'"})
#: First byte of the two-byte letters from A with grave to y with diaeresis.
_LATIN = 0xC3


class Encoder:
    """Tokenizes columns of texts by a tokenizer given as JSON text.  Names of special tokens in a text are ordinary text."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.word_ends = np.zeros(256, dtype=bool)
        parts = self.tokenizer.pre_tokenizer
        # Added tokens that aren't special are found before words are parted.
        if parts and all(token.special for token in self.tokenizer.get_added_tokens_decoder().values()):
            self.word_ends[[ord(c) for c in _PUNCTUATION if len(parts.pre_tokenize_str("a" + c)) == 2]] = True
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else None
        #: Remembered pieces; the ids of the i-th are ids[ends[i]:ends[i + 1]].
        self.known = pa.array([], pa.large_string())
        self.ends, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def joined_ids(self, block: pa.Array) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of pieces and their counts, from one text with a mark after each piece; None if the marks don't tell."""
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(block)], block), pa.scalar(MARK, block.type))[0].as_py() + MARK
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        marks = np.flatnonzero(ids == self.mark)
        return (np.delete(ids, marks), np.diff(marks, prepend=-1) - 1) if len(marks) == len(block) else None

    def single_ids(self, block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces and their counts."""
        found = [part.ids for part in self.tokenizer.encode_batch_fast(block.to_pylist(), add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, counts.sum()), counts

    def remember(self, new: pa.Array, joined: bool) -> None:
        """Tokenize pieces that are not known yet; ``joined`` says that they can stand in one text, parted by marks."""
        ids, counts = [self.ids], [np.diff(self.ends)]
        for start in range(0, len(new), BLOCK_PIECES):
            block = new.slice(start, BLOCK_PIECES)
            block_ids, block_counts = (self.joined_ids(block) if joined else None) or self.single_ids(block)
            ids.append(block_ids)
            counts.append(block_counts)
        self.known = pa.concat_arrays([self.known, new])
        self.ids, self.ends = np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(counts))])

    def forget_except(self, kept: np.ndarray) -> None:
        """Forget all pieces but those at the given places."""
        starts, stops = self.ends[kept], self.ends[kept + 1]
        self.known, self.ids = self.known.take(pa.array(kept)), self.ids[ranges(starts, stops)]
        self.ends = np.concatenate([[0], np.cumsum(stops - starts)])

    def places(self, found: pa.Array) -> np.ndarray:
        """Where different pieces of text stand among the remembered ones, after tokenizing the new ones."""
        at = pc.index_in(found, value_set=self.known)
        if self.known.nbytes + self.ends.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            # Frequent words are among those of the text at hand.
            self.forget_except(np.asarray(at.drop_null()))
            at = pc.index_in(found, value_set=self.known)
        places = np.asarray(at.fill_null(-1)).astype(np.int64)
        joined = np.asarray(pc.match_substring_regex(found, JOINED)) & (self.mark is not None)
        for some, can_join in ((joined, True), (~joined, False)):
            some &= places < 0
            places[some] = len(self.known) + np.arange(np.count_nonzero(some))
            self.remember(found.filter(pa.array(some)), can_join)
        return places

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null or empty text has none."""
        for _, data, offsets in pieces(column):
            if not len(data):
                yield from (np.zeros(0, np.uint32) for _ in offsets[1:])
                continue
            cut = np.zeros(len(data) + 1, dtype=bool)
            cut[1:-1] = _PRINTED[data[:-1]]
            cut[2:-1] |= data[:-2] == _LATIN
            cut[:-1] &= SPACES[data]
            cut[1:-1] |= _LETTERS[data[:-1]] & self.word_ends[data[1:]]
            cut[offsets] = True
            cuts = np.flatnonzero(cut)
            parts = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
            coded = parts.dictionary_encode()
            places = self.places(coded.dictionary)[np.asarray(coded.indices)]
            starts, stops = self.ends[places], self.ends[places + 1]
            ids = self.ids[ranges(starts, stops)]
            before = np.concatenate([[0], np.cumsum(stops - starts)])[np.searchsorted(cuts, offsets)]
            for low, high in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
                yield ids[low:high]


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> Encoder:
    """The encoder of this worker, which later tasks use again with all that it remembers."""
    return Encoder(tokenizer_json)
