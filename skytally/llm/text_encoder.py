"""Text encoding with the `tokenizers` library, using a cache to avoid re-encoding words."""

from enum import Enum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skytally.llm.batches import TokenizedTexts, lengths_to_offsets, split_words

# Precomposed Latin letters, then punctuation that cannot start a suffix or special token.
_PLAIN_WORD = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{}]*$"
_PUNCTUATION = '!"#$%&()*+,./:;=?@'
_CACHED_WORD_BYTES = 16 * 2**20
_WORDS_PER_CALL = 256


class ReuseLevel(Enum):
    """Which encodings to cache. Each level is faster but assumes more about the tokenizer."""

    NOTHING = "right for any tokenizer"
    WORDS = "for one that drops white space and merges nothing across it"
    BARE_WORDS = "for one that also ignores case and parts letters from punctuation"


class TextEncoder:
    def __init__(self, tokenizer_json: str, reuse: ReuseLevel, special_as_text: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._reuse = reuse
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._reuse is ReuseLevel.NOTHING:
            encodings = (
                self._tokenizer.encode(t.as_py(), add_special_tokens=False)
                for t in texts
            )
            return pa.array(
                [np.uint32(enc.ids) for enc in encodings], self._word_ids.type
            )
        words = split_words(texts.cast(pa.string()))
        if self._reuse is ReuseLevel.WORDS:
            return self._through_cache(words)
        return words.expand(
            self._through_cache(split_words(_normalize_plain_words(words.distinct)))
        )

    def _through_cache(self, words: TokenizedTexts) -> pa.ListArray:
        indices = words.rows_in(self._words)
        misses = words.distinct.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses.slice(i, _WORDS_PER_CALL)
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        all_words = pa.concat_arrays([self._words, misses])
        token_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_words, batches)]
        )
        # Frequent words tend to appear early, so a full cache does not evict entries.
        end_offsets = np.frombuffer(all_words.buffers()[1], np.int32)[
            1 : len(all_words) + 1
        ]
        n_cached = end_offsets.searchsorted(_CACHED_WORD_BYTES)
        self._words, self._word_ids = all_words[:n_cached], token_ids[:n_cached]
        return words.expand(token_ids.take(indices))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(np.int64(encoding.word_ids), minlength=len(words))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.uint32(encoding.ids)
        )


def _normalize_plain_words(words: pa.Array) -> pa.Array:
    """Normalize plain words, e.g. `Word,` to `word ,`, and leave all others unchanged."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD.format(_PUNCTUATION))
    letters = pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION))
    punctuation = pc.utf8_ltrim(
        words, "".join(filter(str.isalpha, map(chr, range(256))))
    )
    return pc.if_else(
        is_plain, pc.binary_join_element_wise(letters, punctuation, " "), words
    )
