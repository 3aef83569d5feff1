"""Chat conversations as token ids with a loss mask.

Every turn is built from token pieces: the role line and the text are encoded
apart from each other and set between reserved ids, which no text can produce.
Control strings that occur in a text are escaped with a backslash, reversibly, so
the formatted text can be split again by its marks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagekit.llm.word_tokens import load_tokenizer

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
_CONTROL = re.compile(r"<(\\*)\|(im_start|im_end)\|>")
_ESCAPED = re.compile(r"<\\(\\*)\|(im_start|im_end)\|>")


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1|\2|>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|\2|>", text)


def escape_role(role: str) -> str:
    """A role must also stay on its line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role), flags=re.S)


def formatted_turns(turns: DataFrame, tokenizer: str, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each turn: ``conv_id``, ``place``, ``token_ids``, ``loss_mask``, ``first_token``.

    A conversation's token sequence is its turns' in order of ``place``; rows with equal
    turn numbers follow by role and text, nulls first.  ``first_token`` is the number of
    tokens before the turn.  The mask covers what assistants say, without marks.  Ids
    from the vocabulary's size on are reserved for the two marks.  ``tokenizer``: path of
    a lossless byte-level tokenizers file.  Null roles and texts count as empty.  A long
    conversation stays a row for each turn.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_tokenizer(tokenizer)
        model.encode_special_tokens = True  # spelt out in a text they are ordinary text
        size = model.get_vocab_size()
        end = model.encode("\n").ids
        for batch in batches:
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            heads = [x.ids for x in model.encode_batch([escape_role(r) + "\n" for r in roles], add_special_tokens=False)]
            bodies = [x.ids for x in model.encode_batch([escape(t) for t in texts], add_special_tokens=False)]
            ids = [np.array([size, *h, *b, size + 1, *end], np.int32) for h, b in zip(heads, bodies)]
            first = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)
            said = first[:-1] + 1 + np.array([len(h) for h in heads], np.int64)
            learn = np.array([r == "assistant" for r in roles], np.int64)
            edge = np.zeros(first[-1] + 1, np.int64)
            np.add.at(edge, said, learn)
            np.add.at(edge, said + np.array([len(b) for b in bodies], np.int64), -learn)
            cuts = pa.array(first, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("place"), pa.ListArray.from_arrays(cuts, pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))),
                 pa.ListArray.from_arrays(cuts, pa.array(np.cumsum(edge[:-1]) > 0))],
                names=["conv_id", "place", "token_ids", "loss_mask"],
            )

    in_order = Window.partitionBy(conv_id).orderBy(turn, role, text)
    rows = turns.withColumn("__place", F.row_number().over(in_order).cast("long")).select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col("__place").alias("place"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    built = rows.mapInArrow(build, "conv_id long, place long, token_ids array<int>, loss_mask array<boolean>")
    before = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return built.withColumn("first_token", F.coalesce(F.sum(F.size("token_ids").cast("long")).over(before), F.lit(0)))


def conversation_digests(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Read formatted turns back and sum up each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text, line break
    for each turn), ``loss_chars`` and ``loss_sha256`` of the text under the mask, and
    ``formatted_chars``.  Turns pass in order, one at a time, so memory doesn't grow with
    a conversation.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_tokenizer(tokenizer)
        size = model.get_vocab_size()
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        now, state = None, None

        def row() -> list:
            return [now, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]

        for batch in batches:
            done = []
            for conv, ids, mask in zip(batch.column("conv_id").to_pylist(), batch.column("token_ids"), batch.column("loss_mask")):
                if state is None or conv != now:
                    if state is not None:
                        done.append(row())
                    now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                close = int(np.flatnonzero(ids == size + 1)[0])
                role, _, text = model.decode(ids[1:close].tolist(), skip_special_tokens=False).partition("\n")
                learnt = unescape(model.decode(ids[mask].tolist(), skip_special_tokens=False))
                state[0] += 1
                state[1].update(f"{unescape_role(role)}\n{unescape(text)}\n".encode())
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += len(OPEN) + len(role) + 1 + len(text) + len(CLOSE) + len(model.decode(ids[close + 1 :].tolist()))
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*done) if done else [[]] * 6)), schema=schema)
        if state is not None:
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(row()))), schema=schema)

    kinds = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
    schema = pa.schema(list(kinds.items()))
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "token_ids", "loss_mask")
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
