"""Token ids of whole texts from a vocabulary file of the tokenizers library.

Words repeat, and so do their letters and the punctuation around them. Each distinct part of a word
is encoded once and its ids are reused. That gives the same ids as encoding the whole text: these
vocabularies never merge across the start of a word or of a run of letters, and a text where a space
is followed by more white space, or ends it, is encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_PARTS = 2_000_000
LIBRARY_PARTS = 400_000  # fewer, as the library encodes new parts fast
ENCODED_AT_ONCE = 20_000
SPACE_THEN_GAP = r" ([\s\pZ\x{85}\x{1c}-\x{1f}]|$)"
# Characters that are letters in every version of Unicode. Words are only cut beside these.
LETTER = r"[A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{24f}\x{410}-\x{44f}\x{3041}-\x{3096}\x{4e00}-\x{9fa5}\x{ac00}-\x{d7a3}]"
AFTER_LETTERS = rf"({LETTER})([\x00-\x1f!-@\[-`{{-\x7f])"
# An apostrophe may belong to the letters after it, and white space to what stands before it.
BEFORE_LETTERS = rf"([!-&(-@\[-`{{-~]\n?|  \n)({LETTER})"


def take_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs `values[start:start + length]`, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def cut_words(words: pa.Array) -> pa.ListArray:
    """Parts of each word: runs of letters, with the space before them, and what stands between."""
    # A word has one space at most, its first character, so two spaces mark a cut.
    marked = pc.replace_substring_regex(words, AFTER_LETTERS, r"\1  \2")
    return pc.split_pattern(pc.replace_substring_regex(marked, BEFORE_LETTERS, r"\1  \2"), "  ")


Encoded = tuple[np.ndarray, np.ndarray]


@lru_cache(maxsize=1)
def library_encoder(vocabulary: str) -> WordEncoder:
    """Encoder for a vocabulary file of the tokenizers library; special tokens count as text.

    A worker process keeps it, with the parts of words it knows, from one task to the next.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    id_type = np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32

    def encode(texts: pa.Array) -> Encoded:
        part = texts.to_numpy(zero_copy_only=False).tolist()
        found = [e.ids for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), id_type, lengths.sum()), lengths

    return WordEncoder(encode, id_type, LIBRARY_PARTS)


class WordEncoder:
    """Encodes Arrow arrays of texts; holds at most `max_parts` parts of words besides those of one array.

    When there are more, only parts that came again stay: most others are numbers and misspellings.
    `encode` gives the ids of all texts of an array and how many each text has.
    """

    def __init__(self, encode: Callable[[pa.Array], Encoded], id_type: type, max_parts: int = MAX_PARTS):
        self.encode_texts = encode
        self.id_type = id_type
        self.max_parts = max_parts
        self.parts = pa.array([], pa.string())
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.id_type)
        self.again = np.zeros(0, bool)

    def _forget_rare(self) -> None:
        """Keep the parts that came again since the last time, or none if these are too many as well."""
        kept = np.flatnonzero(self.again)
        if len(kept) > self.max_parts // 2:
            kept = kept[:0]
        self.parts = self.parts.take(pa.array(kept))
        self.ids = take_runs(self.ids, self.starts[kept], self.lengths[kept])
        self.lengths = self.lengths[kept]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.again = np.zeros(len(kept), bool)

    def _encode_whole(self, texts: pa.Array) -> Encoded:
        parts = [self.encode_texts(texts.slice(k, ENCODED_AT_ONCE)) for k in range(0, len(texts), ENCODED_AT_ONCE)]
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([lengths for _, lengths in parts])

    def _known(self, parts: pa.Array) -> np.ndarray:
        """Number of each distinct part in the store, after encoding those that are new."""
        place = pc.index_in(parts, value_set=self.parts)
        new = place.is_null()
        self.again[place.drop_null().to_numpy()] = True
        if place.null_count:
            fresh = parts.filter(new)
            ids, lengths = self._encode_whole(fresh)
            numbers = np.arange(len(self.parts), len(self.parts) + len(fresh), dtype=np.int32)
            place = pc.replace_with_mask(place, new, pa.array(numbers))
            self.parts = pa.concat_arrays([self.parts, fresh])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids])
            self.again = np.append(self.again, np.zeros(len(fresh), bool))
        return place.to_numpy(zero_copy_only=False)

    def _encode_words(self, words: pa.Array) -> Encoded:
        cut = cut_words(words)
        parts = cut.flatten().dictionary_encode()
        place = self._known(parts.dictionary)[parts.indices.to_numpy()]
        lengths = self.lengths[place]
        return take_runs(self.ids, self.starts[place], lengths), np.add.reduceat(lengths, cut.offsets.to_numpy()[:-1])

    def _encode_by_word(self, texts: pa.Array) -> Encoded:
        split = pc.split_pattern(texts, " ")
        offsets = split.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        encoded = split.flatten().dictionary_encode()
        # A text's first word has no space before it; all others carry theirs.
        heads = encoded.dictionary.take(encoded.indices.take(pa.array(offsets[:-1]))).dictionary_encode()
        spaced = pc.binary_join_element_wise("", encoded.dictionary, " ")
        word_ids, word_lengths = self._encode_words(pa.concat_arrays([spaced, heads.dictionary]))
        place = encoded.indices.to_numpy().copy()
        place[offsets[:-1]] = heads.indices.to_numpy() + len(spaced)
        lengths = word_lengths[place]
        ids = take_runs(word_ids, (np.cumsum(word_lengths) - word_lengths)[place], lengths)
        return ids, np.add.reduceat(lengths, offsets[:-1])

    def encode(self, texts: pa.Array) -> Encoded:
        """Ids of all texts one after the other, and the number of ids of each text."""
        if len(self.parts) > self.max_parts:
            self._forget_rare()
        whole = pc.match_substring_regex(texts, SPACE_THEN_GAP).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._encode_by_word(texts) if len(texts) else (np.zeros(0, self.id_type), np.zeros(0, np.int64))
        ids, lengths = self._encode_whole(texts.filter(pa.array(whole)))
        rest_ids, rest = self.encode(texts.filter(pa.array(~whole)))
        order = np.empty(len(texts), np.int64)
        order[np.concatenate([np.flatnonzero(whole), np.flatnonzero(~whole)])] = np.arange(len(texts))
        lengths = np.concatenate([lengths, rest])
        starts = np.cumsum(lengths) - lengths
        return take_runs(np.concatenate([ids, rest_ids]), starts[order], lengths[order]), lengths[order]

    def encode_closed(self, texts: pa.Array, end_id: int) -> Encoded:
        """As `encode`, with `end_id` after every text."""
        ids, lengths = self.encode(texts)
        return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
