"""Conversations as training texts, assembled column by column.

A turn becomes ``<|im_start|>role``, a new line, its text, ``<|im_end|>`` and a new line. Control
strings inside texts get a backslash after their first character, one more than they had, so they
can't open or close a turn and are restored exactly. For all turns of a batch at once, segment
lengths give offsets, and numpy copies every header and text to its place in one Arrow buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: What chat templates use to mark turns: ``<|...``, ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]``.
CONTROL = r"\||/?s>|/?INST\]"
TRAINED_ROLE = "assistant"
SCHEMA = "conv_id long, text string, loss array<struct<start:long,end:long>>"


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, text, loss) from ``turns`` (conv_id, turn, role, text; others ignored).

    Turns follow each other by ``turn``, null first, then by role and text, so that repeated turn
    numbers have a fixed order; repeated rows all stay. A null role or text is empty. ``loss`` has
    the code points of each assistant text, the end not included. A null conv_id is one conversation.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts")).mapInArrow(_assemble, SCHEMA)


def formatted_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from the formatted conversations of ``turns``.

    Per conversation: conv_id, n_turns, turns_sha256 (of role, new line, text and new line for each
    turn), loss_chars and loss_sha256 (code points and digest of the texts under the loss mask, as
    they were) and formatted_chars.
    """
    return formatted_conversations(turns).mapInArrow(
        _read_back,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def escape(texts: pa.Array) -> pa.Array:
    """Texts in which no control string is left."""
    return pc.replace_substring_regex(texts, rf"([<\[])(\\*)({CONTROL})", r"\1\\\2\3")


def unescape(text: str) -> str:
    return re.sub(rf"([<\[])\\(\\*)(?={CONTROL})", r"\1\2", text)


def parse(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = []
    for part in text.split(OPEN)[1:]:
        role, _, body = part.removesuffix(CLOSE).partition("\n")
        turns.append((unescape(role).replace("\\n", "\n").replace("\\b", "\\"), unescape(body)))
    return turns


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roles, texts = batch.column("roles"), batch.column("texts")
        turn_of = np.concatenate([[0], np.cumsum(pc.list_value_length(roles).to_numpy(zero_copy_only=False), dtype=np.int64)])
        role, text = roles.flatten(), escape(texts.flatten())
        # A role is one line: its backslashes and line ends are spelt out.
        spelt = pc.replace_substring(pc.replace_substring(role, "\\", "\\b"), "\n", "\\n")
        header = pc.binary_join_element_wise(pa.scalar(OPEN), escape(spelt), pa.scalar("\n"), "")
        close = pa.array([CLOSE] * len(text), pa.string())
        data, ends = _interleaved([header, text, close])
        offsets = np.concatenate([[0], ends])[turn_of * 3]
        formatted = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(offsets), pa.py_buffer(data))

        chars = np.stack([pc.utf8_length(x).to_numpy() for x in (header, text, close)], 1).astype(np.int64)
        until = np.cumsum(chars.ravel()).reshape(-1, 3)
        before = np.repeat(np.concatenate([[0], until[:, 2]])[turn_of[:-1]], np.diff(turn_of))
        trained = pc.equal(role, TRAINED_ROLE).to_numpy(zero_copy_only=False).astype(bool)
        spans = pa.StructArray.from_arrays(
            [pa.array((until[:, 0] - before)[trained]), pa.array((until[:, 1] - before)[trained])], ["start", "end"]
        )
        masks = np.concatenate([[0], np.cumsum(trained)])[turn_of].astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), formatted.cast(pa.string()), pa.ListArray.from_arrays(masks, spans)], ["conv_id", "text", "loss"]
        )


def _interleaved(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """The strings of the columns row by row, end to end, and where each one ends."""
    lengths = np.stack([pc.binary_length(c).to_numpy() for c in columns], 1).astype(np.int64)
    ends = np.cumsum(lengths.ravel())
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    starts = (ends - lengths.ravel()).reshape(lengths.shape)
    for k, column in enumerate(columns):
        if not lengths[:, k].any():
            continue
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
        source = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        shift = starts[:, k] - (offsets[:-1] - offsets[0])
        out[np.arange(len(source)) + np.repeat(shift, lengths[:, k])] = source
    return out, ends


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss")), strict=True):
            turns = parse(text)
            trained = "".join(unescape(text[s["start"] : s["end"]]) for s in loss)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((conv, len(turns), _sha256(whole), len(trained), _sha256(trained), len(text)))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = list(zip(*rows, strict=True)) if rows else [[]] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
