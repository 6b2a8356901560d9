"""Format conversations as training text with typed content parts.

A turn holds an ordered list of parts: text, images, audio and documents.  A
visitor flattens them: text is escaped, anything else becomes a numbered
placeholder, with a record of the attachment and of the tokens that it expands
to.  Output is one row per turn, so a conversation of any length never has to
fit into one row; a conversation's training text is its pieces in turn order.

A turn reads ``<turn ROLE>`` newline, content, ``</turn>`` newline.  Inside roles
and texts, ``\\`` ``<`` ``>`` are written ``\\b`` ``\\l`` ``\\g``, so no text can
end a turn, begin one or fake a placeholder, and reading restores it exactly.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: One content part.  ``width`` and ``height`` are pixels, ``seconds`` the length
#: of audio, ``pages`` those of a document.
PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1200

_PLACEHOLDER = re.compile(r"<(?:image|audio|document|unknown) \d+>")
_TURN = re.compile(r"<turn ([^<>]*)>\n(.*)</turn>\n", re.DOTALL)
_FORMATTED = ("conv_id long, turn long, role string, formatted string, loss_begin int, loss_stop int, "
              "attachments array<struct<position:int,kind:string,uri:string,tokens:int>>, attachment_tokens long")


def escape(text: str) -> str:
    return text.replace("\\", "\\b").replace("<", "\\l").replace(">", "\\g")


def unescape(text: str) -> str:
    return text.replace("\\l", "<").replace("\\g", ">").replace("\\b", "\\")


class PartVisitor:
    """Flattens the parts of one turn in order."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict | None) -> None:
        kind = (part or {}).get("kind")
        getattr(self, f"visit_{kind}", self.visit_unknown)(part or {})

    def visit_text(self, part: dict) -> None:
        self.pieces.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        patches = [math.ceil((part[side] or 0) / PATCH_PIXELS) for side in ("width", "height")]
        self._attach("image", part, max(1, patches[0] * patches[1]))

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, max(1, math.ceil((part["seconds"] or 0) * AUDIO_TOKENS_PER_SECOND)))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, max(1, part["pages"] or 0) * TOKENS_PER_PAGE)

    def visit_unknown(self, part: dict) -> None:
        self._attach("unknown", part, 0)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self.pieces.append(f"<{kind} {len(self.attachments)}>")
        self.attachments.append({"position": len(self.attachments), "kind": kind, "uri": part.get("uri"), "tokens": tokens})


def format_turn(role: str | None, parts: list[dict] | None) -> tuple[str, int, int, list[dict]]:
    """A turn's text, the characters in it that are content, and attachments."""
    visitor = PartVisitor()
    for part in parts or []:
        visitor.visit(part)
    head, content = f"<turn {escape(role or '')}>\n", "".join(visitor.pieces)
    return f"{head}{content}</turn>\n", len(head), len(head) + len(content), visitor.attachments


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, without placeholders."""
    role, content = _TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(_PLACEHOLDER.sub("", content))


def text_parts(turns: DataFrame) -> DataFrame:
    """Turns whose content is plain text, in the form of parts."""
    return turns.select("conv_id", "turn", "role", F.array(F.struct(
        F.lit("text").alias("kind"), F.col("text"), *(F.lit(None).cast(t).alias(c) for c, t in (
            ("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))))).alias("parts"))


def format_turns(turns: DataFrame) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of
    ``PART``), one output row per input row.

    ``loss_begin`` and ``loss_stop`` bound the characters of ``formatted`` that a
    model learns to write: the content of assistant turns, else nothing.  Null
    roles and texts are empty; unknown kinds of parts become placeholders
    without tokens.  Further columns are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles = batch.column("role").to_pylist()
            done = [format_turn(role, parts) for role, parts in zip(roles, batch.column("parts").to_pylist(), strict=True)]
            learns = [role == "assistant" for role in roles]
            yield pa.record_batch({
                "conv_id": batch.column("conv_id"), "turn": batch.column("turn"), "role": batch.column("role"),
                "formatted": pa.array([d[0] for d in done], pa.string()),
                "loss_begin": pa.array([d[1] * own for d, own in zip(done, learns, strict=True)], pa.int32()),
                "loss_stop": pa.array([d[2] * own for d, own in zip(done, learns, strict=True)], pa.int32()),
                "attachments": pa.array([d[3] for d in done], pa.list_(pa.struct([("position", pa.int32()), ("kind", pa.string()), ("uri", pa.string()), ("tokens", pa.int32())]))),
                "attachment_tokens": pa.array([sum(a["tokens"] for a in d[3]) for d in done], pa.int64())})

    typed = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("parts").cast(f"array<{PART}>"))
    return typed.mapInArrow(run, _FORMATTED)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation: number of turns,
    SHA-256 of role and text of all turns, length and SHA-256 of the text under
    the loss mask, and length of the formatted text.

    Turns are read in the order of turn, role and text, one at a time, so a very
    long conversation needs no more memory than a short one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, started = None, False
        n = chars = learned = 0
        turns, loss = hashlib.sha256(), hashlib.sha256()
        for batch in batches:
            rows = []
            for conv, text, begin, stop in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_begin", "loss_stop")), strict=True):
                if started and conv != held:
                    rows.append((held, n, turns.hexdigest(), learned, loss.hexdigest(), chars))
                    n = chars = learned = 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                held, started = conv, True
                role, content = read_turn(text)
                turns.update(f"{role}\n{content}\n".encode())
                masked = unescape(_PLACEHOLDER.sub("", text[begin:stop]))
                loss.update(masked.encode())
                n, chars, learned = n + 1, chars + len(text), learned + len(masked)
            yield _digest_rows(rows)
        if started:
            yield _digest_rows([(held, n, turns.hexdigest(), learned, loss.hexdigest(), chars)])

    return (formatted.select("conv_id", "turn", "role", "formatted", "loss_begin", "loss_stop").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "formatted")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all conversations of a folder, as formatted."""
    return conversation_digests(format_turns(text_parts(spark.read.parquet(f"{folder}/conversations.parquet"))))
