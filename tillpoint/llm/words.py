"""Word-level encoding of text columns with public tokenisers, vectorised over Arrow batches.

A word is a run of characters other than ASCII white space.  Tokenisers that never merge across white
space give a text the concatenation of its words' ids, so each distinct word is encoded once per Python
worker and texts are put together from a table of packed ids.  Memory stays bounded: texts are taken in
slices, and the table starts afresh once it holds ``MAX_WORDS`` words.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_WORDS = 600_000
SLICE_BYTES = 4 << 20


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """``(first row, part)`` for consecutive parts of about ``max_bytes``; a null text becomes empty.

    A longer text forms a part of its own and stays whole.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield a, texts.slice(a, b - a)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Word codes of all texts in a row, each text's offsets into them, and the distinct words by code."""
    lists = pc.ascii_split_whitespace(texts)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(full, dtype=np.int64)])
    coded = flat.filter(pa.array(full)).dictionary_encode()
    return coded.indices.to_numpy(), before[offsets - offsets[0]], coded.dictionary


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i] - 1`` of all ranges in a row."""
    ends = np.cumsum(lengths, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total, dtype=np.int64)


class WordIds:
    """Ids of words, remembered in packed arrays."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], vocabulary: int):
        self.encode = encode
        self.dtype = np.dtype("<u2") if vocabulary <= 1 << 16 else np.dtype("<u4")
        self._reset()

    def _reset(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.dtype)

    def _add(self, words: pa.Array) -> None:
        new = self.encode(words.to_pylist())
        lengths = np.fromiter(map(len, new), np.int64, len(new))
        flat = np.fromiter((i for ids in new for i in ids), self.dtype, int(lengths.sum()))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, flat])
        self.words = pa.concat_arrays([self.words, words])

    def lookup(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's ids start in ``self.ids``, and how many there are."""
        if len(self.words) > MAX_WORDS:
            self._reset()
        found = pc.index_in(words, value_set=self.words)
        if found.null_count:
            new = pc.is_null(found)
            at = pc.fill_null(found, 0).to_numpy().astype(np.int64)
            at[new.to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(found.null_count)
            self._add(words.filter(new))
        else:
            at = found.to_numpy().astype(np.int64)
        return self.starts[at], self.lengths[at]

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(first row, ids, offsets)`` per slice; row ``first + i`` has ``ids[offsets[i]:offsets[i + 1]]``."""
        for first, part in slices(texts):
            codes, rows, words = split_words(part)
            starts, lengths = self.lookup(words)
            per_word = lengths[codes]
            before = np.concatenate([[0], np.cumsum(per_word)])
            yield first, self.ids[spread(starts[codes], per_word)], before[rows]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: Lower-case letters that Unicode normalisation leaves as they are.
PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: Characters that a word may end in.
MARKS = ".,;:!?*%&$#"


def _lowercases_and_splits_letters(tok) -> bool:
    """Whether a word of letters reaches the model whole, in lower case, and apart from what follows it."""
    spec = json.loads(tok.to_str())
    kinds = [x["type"] for key, part in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))
             for x in (spec[key] or {}).get(part, [])]
    return kinds == ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] and (
        spec["pre_tokenizer"]["pretokenizers"][0]["pattern"].get("Regex", "").endswith(
            r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"))


@lru_cache(maxsize=4)
def json_tokenizer(path: str) -> WordIds:
    """The ids that ``tokenizers`` gives, without added special tokens; one instance per Python worker.

    Plain words, with or without punctuation after them, go straight to the library's model where the
    vocabulary's own normalisation and splitting would hand it the same letters; that is twice as fast.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer, pre_tokenizers

    tok = Tokenizer.from_file(path)

    def whole(words: list[str]) -> list[list[int]]:
        return [e.ids for e in tok.encode_batch_fast(words, add_special_tokens=False)]

    if not _lowercases_and_splits_letters(tok):
        return WordIds(whole, tok.get_vocab_size())
    in_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    as_bytes = {ord(c): in_bytes.pre_tokenize_str(c)[0][0] for c in PLAIN_LETTERS}
    plain = re.compile(f"[{PLAIN_LETTERS}]+").fullmatch
    marks: dict[str, list[int]] = {"": []}
    model = tok.model

    def encode(words: list[str]) -> list[list[int]]:
        known: dict[str, list[int]] = {}
        out: list[list[int]] = []
        rest = []
        for i, word in enumerate(words):
            word = word.lower()
            core = word.rstrip(MARKS)
            mark = word[len(core):]
            if mark not in marks:
                marks[mark] = whole([mark])[0]
            ids = known.get(core)
            if ids is None and plain(core):
                ids = known[core] = [t.id for t in model.tokenize(core if core.isascii() else core.translate(as_bytes))]
            if ids is None:
                rest.append(i)
            out.append(ids + marks[mark] if ids else [])
        for i, ids in zip(rest, whole([words[i] for i in rest])):
            out[i] = ids
        return out

    return WordIds(encode, tok.get_vocab_size())


@lru_cache(maxsize=4)
def piece_tokenizer(path: str) -> tuple[WordIds, np.ndarray]:
    """A ``sentencepiece`` model's ids of single words, and which ids are byte-fallback pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    is_byte = np.fromiter((model.is_byte(i) for i in range(size)), bool, size)
    return WordIds(lambda words: model.encode(words, num_threads=1), size), is_byte
