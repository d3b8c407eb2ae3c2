"""Tokenization with the ``tokenizers`` library, caching token ids so each distinct word is encoded only once."""

import json
import string
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pagetrail.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    flatten_text_bytes,
    slice_texts_by_bytes,
)
from pagetrail.llm.shingles import WHITE_SPACE, find_word_spans
from pagetrail.llm.word_table import WordTable, build_word_keys

MAX_CACHED_PIECES = 500_000
_SLICE_BYTES = 2**19
_ID_LIST_TYPE = pa.list_(pa.int32())
_TEXTS_PER_CALL = 256
_WORDS_PER_CHAIN = 32
_WORD_END = "</w>"
# Code point offset that marks a word's last character. The model's own alphabet lies entirely below it.
_LAST_CHARACTER = 0x1000
_LATIN_LETTERS = string.ascii_letters + "".join(
    char for char in map(chr, range(0xC0, 0x100)) if char.isalpha()
)
# ASCII punctuation, excluding the characters used in special tokens.
_PUNCTUATION = set(string.punctuation) - set("<|>")
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))
_IS_UPPERCASE = np.isin(np.arange(256), list(string.ascii_uppercase.encode()))
_IS_LETTER = np.isin(np.arange(256), list(_LATIN_LETTERS.encode()))
# UTF-8 lead byte shared by all the non-ASCII Latin letters above.
_LATIN_LEAD_BYTE = 0xC3
# Config of tokenizers that lowercase their input, drop whitespace and split after each run of letters.
_WORDWISE_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class TextEncoder:
    """Encodes whole texts, without adding special tokens, truncating or padding."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._definition = tokenizer.to_str()

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling; executors rebuild them."""
        cached = {
            name
            for name in vars(self)
            if isinstance(getattr(type(self), name, None), cached_property)
        }
        return {name: value for name, value in vars(self).items() if name not in cached}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @staticmethod
    def from_file(path: str) -> "TextEncoder":
        """Return the fastest encoder that produces the same ids as the tokenizer at ``path``."""
        tokenizer = Tokenizer.from_file(path)
        return (
            WordEncoder(tokenizer)
            if WordEncoder.suits(tokenizer)
            else TextEncoder(tokenizer)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null."""
        parts = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].fill_null("").to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(parts)


class WordEncoder(TextEncoder):
    """Caches token ids per word, for tokenizers that encode each word independently."""

    def __init__(self, tokenizer: Tokenizer, cache_size: int = MAX_CACHED_PIECES):
        super().__init__(tokenizer)
        self._max_known = cache_size
        # The byte-level model represents each byte as a separate character.
        ((byte_level_chars, _),) = tokenizer.pre_tokenizer.pre_tokenize_str(
            _LATIN_LETTERS
        )
        self._spelling = np.arange(256, dtype="<u2")
        self._spelling[list(_LATIN_LETTERS.encode())] = list(map(ord, byte_level_chars))
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(_WORD_END)
            ]
        ] = True
        self._definition = _add_word_end_aliases(self._definition)

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        config = json.loads(tokenizer.to_str())
        added = [token["content"] for token in config["added_tokens"]]
        return (
            (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALISERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORDWISE_PRE_TOKENIZERS
            and config["model"].get("end_of_word_suffix") == _WORD_END
            and all(
                token.startswith("<")
                and _PUNCTUATION.isdisjoint(token)
                and token.split() == [token]
                for token in added
            )
        )

    @cached_property
    def _known(self) -> WordTable:
        return WordTable(self._max_known)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        parts = [
            self._encode_slice(texts[rows])
            for rows in slice_texts_by_bytes(texts, _SLICE_BYTES)
        ]
        return pa.concat_arrays([pa.array([], _ID_LIST_TYPE), *parts])

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_text_bytes(texts)
        data, starts, lengths = _split_into_pieces(data, offsets)
        keys = build_word_keys(data, starts, lengths)
        word_indices = self._known.find(keys)
        misses = np.flatnonzero(word_indices == 0)
        if len(misses):
            miss_bytes = data[concat_ranges(starts[misses], lengths[misses])]
            uncached = (
                to_binary_array(miss_bytes, lengths_to_offsets(lengths[misses]))
                .view(pa.string())
                .dictionary_encode()
            )
            encoded = self._encode_pieces(uncached.dictionary)
            dict_indices = uncached.indices.to_numpy()
            new_keys = np.empty_like(keys[: len(encoded)])
            new_keys[dict_indices] = keys[misses]
            word_indices[misses] = self._known.add(
                new_keys, encoded.values.to_numpy(), encoded.offsets.to_numpy()
            )[dict_indices]
        ids, id_offsets = self._known.ids_of(word_indices)
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(starts, offsets)].astype(np.int32), ids
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        only_letters = pc.match_substring_regex(
            pieces, f"^[{_LATIN_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        parts = [
            super().encode(pieces.filter(~only_letters)),
            self._merge(pc.utf8_lower(pieces.filter(only_letters))),
        ]
        indices = (
            np.where(
                only_letters,
                len(parts[0]) + np.cumsum(only_letters),
                np.cumsum(~only_letters),
            )
            - 1
        )
        return pa.concat_arrays(parts).take(indices)

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Encode lowercase alphabetic words directly with the model, concatenating them to cut per-word overhead."""
        data, offsets = flatten_text_bytes(words)
        code_points = self._spelling[data]
        boundaries = np.append(offsets[:-1:_WORDS_PER_CHAIN], len(data))
        code_points[offsets[1:] - 1] += _LAST_CHARACTER
        # The model already treats the end of each concatenated chunk as the end of a word.
        code_points[boundaries[1:] - 1] -= _LAST_CHARACTER
        text = code_points.tobytes().decode("utf-16-le")
        bare_tokenizer = Tokenizer(self._tokenizer.model)
        encodings = bare_tokenizer.encode_batch_fast(
            [text[start:stop] for start, stop in pairwise(boundaries.tolist())]
        )
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        lengths = np.diff(np.flatnonzero(self._ends_word[token_ids]), prepend=-1)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), token_ids
        )


def _add_word_end_aliases(tokenizer_json: str) -> str:
    """Add a vocabulary alias for each end-of-word character, so it can appear at any position in the input."""
    config = json.loads(tokenizer_json)
    vocabulary = config["model"]["vocab"]
    word_end_tokens = [token for token in vocabulary if token[1:] == _WORD_END]
    vocabulary.update(
        {
            chr(ord(token[0]) + _LAST_CHARACTER): vocabulary[token]
            for token in word_end_tokens
        }
    )
    # Pin special token ids: any missing from the model's vocabulary would be renumbered after the aliases.
    vocabulary.update(
        {token["content"]: token["id"] for token in config["added_tokens"]}
    )
    return json.dumps(config)


def _split_into_pieces(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return normalised bytes with the same token ids, and the starts and lengths of independently encodable pieces.

    Pieces are words. To improve the cache hit rate, they are also split where punctuation follows a letter, and
    the first letter is lowercased unless the next character could combine with it.
    """
    starts, stops = find_word_spans(data, offsets, WHITE_SPACE)
    uppercase_starts = starts[_IS_UPPERCASE.take(data.take(starts))]
    normalised = data.copy()
    normalised[
        uppercase_starts[data.take(uppercase_starts + 1, mode="clip") < 0x80]
    ] += ord("a") - ord("A")
    punct_offsets = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
    )
    prev_bytes = data.take(punct_offsets - 1, mode="clip")
    lead_bytes = data.take(punct_offsets - 2, mode="clip")
    split_offsets = punct_offsets[
        _IS_LETTER[prev_bytes]
        & ((prev_bytes < 0x80) | (lead_bytes == _LATIN_LEAD_BYTE))
    ]
    starts, stops = (
        np.sort(np.concatenate([bounds, split_offsets]), kind="stable")
        for bounds in (starts, stops)
    )
    return normalised, starts, stops - starts
