"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from earmark.llm.workers import as_list

_PROBE_TEXT = "It's a  probe,\n\tof 2 LINES:\r\ncafé ΟΔΟΣ 東京 "
_SEPARATOR = b" ~ "
_WORDS_PER_CALL = 32
_MAX_CACHE_BYTES = 16 << 20


class Encoder:
    """Encodes texts as packed little-endian token ids: uint16 if the vocabulary fits, otherwise uint32.

    Set ``by_word`` if the tokenizer drops whitespace and encodes each word independently. Each
    distinct word is then encoded once and cached, which is several times faster. Raises ``ValueError``
    if the tokenizer violates this assumption on a probe text.
    """

    def __init__(self, tokenizer_file: str, eos_id: int, by_word: bool = False):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(self._definition)
        self.dtype = np.dtype(
            "<u2" if max(eos_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self._end = np.array([eos_id], self.dtype).tobytes()
        self._by_word = by_word
        self._mark_ids = tokenizer.encode(
            _SEPARATOR.decode(), add_special_tokens=False
        ).ids
        self._known_words = self._known_ids = pa.array([], pa.binary())
        text_ids, *word_ids = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in [_PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        if by_word and text_ids != list(chain.from_iterable(word_ids)):
            raise ValueError(f"{tokenizer_file} does not encode word by word")

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text with the EOS id appended. Fastest on batches of a few megabytes."""
        if not self._by_word:
            return [self._ids([text]).tobytes() + self._end for text in texts]
        documents = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = documents.flatten().view(pa.binary()).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        encoded = pc.binary_join(pa.ListArray.from_arrays(documents.offsets, ids), b"")
        return [packed + self._end for packed in as_list(encoded)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, calling the tokenizer only for cache misses."""
        n_cached = len(self._known_words)
        if self._known_words.nbytes + self._known_ids.nbytes > _MAX_CACHE_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            n_cached //= 2
        dict_encoded = pa.concat_arrays(
            [self._known_words[:n_cached], words]
        ).dictionary_encode()
        new_ids = pa.array(
            self._encode_words(as_list(dict_encoded.dictionary[n_cached:])), pa.binary()
        )
        self._known_words, self._known_ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._known_ids[:n_cached], new_ids]
        )
        return self._known_ids.take(dict_encoded.indices[n_cached:])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _load_tokenizer(self._definition)

    def _ids(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return the concatenated token ids of the texts."""
        batches = ([text.decode(errors="replace")] for text in texts)
        encodings = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)[0]
            for batch in batches
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.dtype
        )

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode words in delimited batches to reduce per-call overhead, then split the ids on the separator."""
        delimited_texts = (
            _SEPARATOR.join([*batch, b""]) for batch in batched(words, _WORDS_PER_CALL)
        )
        ids = self._ids(delimited_texts)
        ends = np.flatnonzero(np.isin(ids, self._mark_ids)) * ids.itemsize
        if len(ends) == len(words):
            packed = ids.tobytes()
            return [
                packed[start:end]
                for start, end in zip(
                    [0, *(ends + ids.itemsize).tolist()], ends.tolist()
                )
            ]
        # A word's own encoding contains the separator id, so bisect to isolate it.
        if len(words) == 1:
            return [self._ids(words).tobytes()]
        return self._encode_words(words[: len(words) // 2]) + self._encode_words(
            words[len(words) // 2 :]
        )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
