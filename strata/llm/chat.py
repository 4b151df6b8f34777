"""Chat formatting on the level of tokens, with a loss mask over assistant texts.

Roles and texts are encoded each on their own and joined by reserved ids, which no text
can produce.  As plain text a turn reads ``<|turn|>role<|text|>text<|end|>``; where a
role or text contains one of these control strings, a backslash marks it as content.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CONTROLS = ("<|turn|>", "<|text|>", "<|end|>")
VOCABULARY = "byte_bpe_50k.json"
TRAINED_ROLE = "assistant"
# Longer texts are encoded in pieces of about this many characters.  They end where white
# space follows a word: no token reaches across, so the ids are those of the whole text.
CHARS_AT_ONCE = 1 << 15

_CONTROL = "(?:" + "|".join(re.escape(c) for c in CONTROLS) + ")"
_TO_ESCAPE = re.compile(rf"(?<!\\)(\\*)({_CONTROL})")
_ESCAPED = re.compile(rf"(?<!\\)((?:\\\\)*)\\({_CONTROL})")
_PIECE = re.compile(rf".{{{CHARS_AT_ONCE}}}.*?\S(?=[ \n])|.+", re.S)


def escape(text: str) -> str:
    """Put a backslash before every control string and double those that stood there."""
    return _TO_ESCAPE.sub(r"\1\1\\\2", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


class ChatTemplate:
    """Turns chat turns into ids and masks, and back."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings are ordinary text here
        first = self._tokenizer.get_vocab_size()
        self.turn, self.text, self.end = range(first, first + len(CONTROLS))

    def _encode(self, content: str) -> list[int]:
        safe = escape(content)
        pieces = self._tokenizer.encode_batch(_PIECE.findall(safe), add_special_tokens=False)
        return [i for e in pieces for i in e.ids]

    def format(self, role: str | None, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a turn, and the mask of those that count for the loss."""
        head, body = self._encode(role or ""), self._encode(text or "")
        ids = np.array([self.turn, *head, self.text, *body, self.end], dtype=np.int32)
        steps = np.zeros(len(ids), dtype=np.int8)
        if role == TRAINED_ROLE:  # up after the text marker, down at the end marker
            steps[len(head) + 2] += 1
            steps[-1] -= 1
        return ids, np.cumsum(steps, dtype=np.int8).astype(bool)

    def decode(self, ids: np.ndarray) -> str:
        """Encoded content as it stands in the formatted text, still escaped."""
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def read(self, ids: np.ndarray) -> tuple[str, str, int]:
        """Role, text and length in characters of a formatted turn."""
        split = int(np.flatnonzero(ids == self.text)[0])
        role, text = self.decode(ids[1:split]), self.decode(ids[split + 1 : -1])
        return unescape(role), unescape(text), len(role) + len(text) + sum(map(len, CONTROLS))


@lru_cache(maxsize=1)
def chat_template(path: str) -> ChatTemplate:
    """The template of a worker process."""
    return ChatTemplate(path)


def format_turns(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """``conv_id, turn, place, ids, loss_mask`` for every row of ``turns``.

    A conversation's training sequence is its rows in the order of ``turn`` and
    ``place``; null turn numbers come first, and
    rows that share one have a fixed order.  Every turn
    is formatted where it is read, so a conversation of any length needs no more memory
    than one of its turns.  Null roles and texts count as empty.
    """

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        template = chat_template(tokenizer_path)
        for part in parts:
            made = [template.format(role, text) for role, text in zip(part["role"], part["text"], strict=True)]
            yield part[["conv_id", "turn", "place"]].assign(ids=[ids for ids, _ in made], loss_mask=[mask for _, mask in made])

    place = F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    rows = turns.select("conv_id", "turn", place.alias("place"), "role", "text")
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInPandas(batches, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, place long, ids array<int>, loss_mask array<boolean>")


def read_conversations(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Digests of every conversation, read back from its formatted turns.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn,
    ``loss_sha256`` and ``loss_chars`` the text under the loss mask, ``formatted_chars``
    the length of the formatted text.  Turns stream through in order, so the longest
    conversation needs no more memory than a batch.
    """

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        template = chat_template(tokenizer_path)
        conv, turns, loss, counts = None, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

        def row() -> pd.DataFrame:
            n, loss_chars, chars = counts
            values = [conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]
            return pd.DataFrame([values], columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        for part in parts:
            done = []
            for conv_id, ids, mask in zip(part["conv_id"], part["ids"], part["loss_mask"], strict=True):
                if conv_id != conv:
                    if conv is not None:
                        done.append(row())
                    conv, turns, loss, counts = conv_id, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                role, text, chars = template.read(np.asarray(ids))
                learned = unescape(template.decode(np.asarray(ids)[np.asarray(mask, dtype=bool)]))
                turns.update(f"{role}\n{text}\n".encode())
                loss.update(learned.encode())
                counts = [counts[0] + 1, counts[1] + len(learned), counts[2] + chars]
            if done:
                yield pd.concat(done)
        if conv is not None:
            yield row()

    kind = formatted.schema["conv_id"].dataType.simpleString()
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "place")
    return ordered.mapInPandas(
        batches, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read them back; ``TOKENIZER_DIR`` names the vocabulary folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return read_conversations(format_turns(turns, path), path)
