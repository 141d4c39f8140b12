"""Conversations as training examples: formatted text, token ids, and a mask of the tokens to learn from.

A conversation is rendered whole, turn by turn, as

    <|im_start|>role<|im_sep|>text<|im_end|>

and encoded once.  The marks are added to the vocabulary as special tokens, so no token reaches across one.  The
encoder says which characters every token covers, and a binary search over the turns' sorted character spans
tells which tokens lie in a text that the model shall learn to write.

Control strings inside roles and texts must not act as marks.  They get a backslash after their first character,
and those that have backslashes there already get one more, so ``unescape`` gives back the same text.

Turns are ordered by number, then role and text; every row is a turn, repeated ones too, and a missing number comes
first.  Null roles and texts are empty.  Rows without a conversation id form a conversation together.  One
conversation is one example, so it must fit in a task's memory.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm import words

START, SEPARATOR, END = MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
TURN = re.compile("(.*?)".join(map(re.escape, MARKS)), re.DOTALL)
#: Characters encoded at once.
AT_ONCE = 1 << 20


@lru_cache(maxsize=4)
def chat_tokenizer(path: str):
    """The vocabulary in ``path`` with the marks as special tokens, and the pattern of all its control strings."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import AddedToken, Tokenizer

    tok = Tokenizer.from_file(path)
    tok.add_special_tokens([AddedToken(m, normalized=False, special=True) for m in MARKS])
    controls = sorted(t.content for t in tok.get_added_tokens_decoder().values() if len(t.content) > 1)
    return tok, re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in controls))


def escape(text: str, controls: re.Pattern) -> str:
    return controls.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str, controls: re.Pattern) -> str:
    return controls.sub(lambda m: m[0].replace("\\", "", 1), text)


def render(turns: list[tuple[str, str]], learn: Sequence[str], controls: re.Pattern) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the character spans of the texts to learn from, in order."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, text = f"{START}{escape(role, controls)}{SEPARATOR}", escape(text, controls)
        at += len(head)
        if role in learn and text:
            spans.append((at, at + len(text)))
        at += len(text) + len(END)
        parts += head, text, END
    return "".join(parts), spans


def inside(tokens: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which ``tokens`` (first character, end) lie in one of ``spans``, which are sorted and apart."""
    if not spans:
        return np.zeros(len(tokens), bool)
    starts, ends = np.array(spans).T
    span = np.searchsorted(starts, tokens[:, 0], side="right") - 1
    return (span >= 0) & (tokens[:, 1] <= ends[span])


def format_conversations(turns: DataFrame, *, tokenizer: str, learn: Sequence[str] = ("assistant",)) -> DataFrame:
    """``(conv_id, text, token_ids, loss_mask)`` per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``tokenizer`` is a byte-level vocabulary file of the ``tokenizers`` library; ``learn`` names the roles whose
    texts the loss is taken over.
    """
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    whole = (turns.select(F.col("conv_id").cast("long"), F.struct("turn", *texts).alias("turn"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok, controls = chat_tokenizer(tokenizer)

        def encoded(ids: list[int | None], rendered: list[tuple[str, list]]) -> pa.RecordBatch:
            found = tok.encode_batch([text for text, _ in rendered], add_special_tokens=False)
            masks = [inside(np.array(e.offsets).reshape(-1, 2), spans) for e, (_, spans) in zip(found, rendered)]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([text for text, _ in rendered], pa.string()),
                 pa.array([e.ids for e in found], pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                names=["conv_id", "text", "token_ids", "loss_mask"])

        for batch in batches:
            ids, rendered, size = [], [], 0
            for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(conv_id)
                rendered.append(render([(t["role"], t["text"]) for t in turns.as_py()], learn, controls))
                size += len(rendered[-1][0])
                if size > AT_ONCE:
                    yield encoded(ids, rendered)
                    ids, rendered, size = [], [], 0
            if ids:
                yield encoded(ids, rendered)

    return whole.mapInArrow(formatted, "conv_id long, text string, token_ids array<int>, loss_mask array<boolean>")


def learned_texts(ids: np.ndarray, mask: np.ndarray, tok, controls: re.Pattern) -> list[str]:
    """The texts under a conversation's loss mask, decoded from its tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return [unescape(tok.decode(ids[a:b].tolist(), skip_special_tokens=False), controls) for a, b in edges.reshape(-1, 2)]


def conversation_digests(formatted: DataFrame, *, tokenizer: str) -> DataFrame:
    """Lengths and checksums of what ``formatted`` holds: the turns read from the text, the learned part from the tokens."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok, controls = chat_tokenizer(tokenizer)
        for batch in batches:
            rows = []
            for text, ids, mask in zip(*(batch.column(c) for c in ("text", "token_ids", "loss_mask"))):
                text = text.as_py()
                turns = [unescape(part, controls) for turn in TURN.findall(text) for part in turn]
                learned = "".join(learned_texts(ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False), tok, controls))
                rows.append((len(turns) // 2, _sha256("".join(f"{part}\n" for part in turns)), len(learned), _sha256(learned), len(text)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *(pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())))], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return formatted.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Checksums of all conversations as formatted for training on the assistant's texts."""
    tokenizer = words.tokenizer_file("byte_bpe_50k.json")
    return conversation_digests(format_conversations(turns, tokenizer=tokenizer), tokenizer=tokenizer)
