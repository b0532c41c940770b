"""Chat transcripts as training text, with attachments and a loss mask.

A turn's content is a list of typed parts.  A visitor flattens them in order: text is copied, and
every image, audio clip or document becomes a numbered placeholder whose reference and expanded
token count are recorded.  Each turn is written as

    <turn role="assistant">
    text
    </turn>

Where a text itself holds one of the control strings, a backslash is put before it.  Backslashes that
a text has before any control string, its own or a placeholder, are doubled, so that an odd number
marks text and reading undoes it exactly.  The loss mask covers the texts of assistant turns.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm.storage import materialise, read_table

LEARNED_ROLE = "assistant"
PARTS = "array<struct<type:string,text:string,ref:string,size:long>>"
FORMATTED = "conv_id long, turn long, formatted string, loss_start int, loss_end int, attachments array<struct<type:string,ref:string,tokens:long>>"
CONTROL = re.compile(r"(\\*)<(?=/?(?:turn|image|audio|document)\b)")
TURN = re.compile(r'<turn role="([^"]*)">\n(.*)\n</turn>\n', re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash before each control string and double those in front of it."""
    return CONTROL.sub(r"\1\1\\<", text) if "<" in text else text


def unescape(text: str) -> str:
    return CONTROL.sub(lambda found: "\\" * (len(found[1]) // 2) + "<", text) if "<" in text else text


class PartVisitor:
    """Flattens one turn's parts; ``visit`` picks the method named after a part's type."""

    #: Bytes of an image tile, milliseconds of sound and characters of a page's text per token.
    PER_TOKEN = {"image": 784, "audio": 40, "document": 4}

    def __init__(self) -> None:
        #: Texts at even places, placeholders at odd ones.
        self.pieces: list[str] = [""]
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type'] or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self.pieces[-1] += part["text"] or ""

    def _attach(self, part: dict) -> None:
        tokens = -(-int(part["size"] or 0) // self.PER_TOKEN[part["type"]])
        self.attachments.append({"type": part["type"], "ref": part["ref"], "tokens": tokens})
        self.pieces += [f"<{part['type']} {len(self.attachments)}>", ""]

    visit_image = visit_audio = visit_document = _attach

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"unknown content part: {part['type']}")

    def body(self) -> str:
        """The flattened content; neighbouring texts are escaped as one."""
        texts = [escape(text) for text in self.pieces[::2]]
        before = [text + "\\" * (len(text) - len(text.rstrip("\\"))) for text in texts[:-1]]
        return "".join(text + placeholder for text, placeholder in zip(before, self.pieces[1::2])) + texts[-1]


def format_turn(role: str | None, parts: list[dict]) -> tuple[str, int, int, list[dict]]:
    """A turn's text, where the loss mask starts and ends in it, and its attachments."""
    visitor = PartVisitor()
    for part in parts:
        visitor.visit(part)
    head, body = f'<turn role="{html.escape(role or "")}">\n', visitor.body()
    end = len(head) + (len(body) if role == LEARNED_ROLE else 0)
    return f"{head}{body}\n</turn>\n", len(head), end, visitor.attachments


def read_turn(formatted: str) -> tuple[str, str]:
    """The role and text of a formatted turn; placeholders stay as they are."""
    found = TURN.fullmatch(formatted)
    return html.unescape(found[1]), unescape(found[2])


def format_chats(turns: DataFrame) -> DataFrame:
    """Format every turn of every conversation.

    ``turns`` needs ``conv_id``, ``turn`` and ``role``, and either ``parts`` (typed content, see
    ``PARTS``) or ``text``.  Null roles and texts count as empty.  A conversation's transcript is
    its ``formatted`` rows in order of ``turn``, which keeps very long ones in many rows.
    """
    if "parts" not in turns.columns:
        nothing = F.lit(None)
        part = F.struct(F.lit("text").alias("type"), F.col("text"), nothing.cast("string").alias("ref"), nothing.cast("long").alias("size"))
        turns = turns.withColumn("parts", F.array(part).cast(PARTS))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [format_turn(r, [] if p is None else p) for r, p in zip(batch["role"], batch["parts"])]
            out = batch[["conv_id", "turn"]].astype("Int64")
            yield out.assign(**{k: [d[i] for d in done] for i, k in enumerate(("formatted", "loss_start", "loss_end", "attachments"))})

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "parts")
    return rows.mapInPandas(run, FORMATTED)


def describe_chats(formatted: DataFrame) -> DataFrame:
    """What formatted transcripts hold, read back from them, per conversation.

    Turns stream through in order, so a conversation of any length needs little memory.  Returns
    ``n_turns``, ``turns_sha256`` over role, line feed, text and line feed of each turn,
    ``loss_chars`` and ``loss_sha256`` over the unescaped text under the loss mask, and
    ``formatted_chars``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        frame = lambda rows: pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})
        done, current, state = [], object(), None
        close = lambda: done.append((current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))
        for batch in batches:
            ids = batch["conv_id"].astype("Int64").astype(object).where(batch["conv_id"].notna(), None)
            for conv_id, text, start, end in zip(ids, batch["formatted"], batch["loss_start"], batch["loss_end"]):
                if state is None or conv_id != current:
                    if state:
                        close()
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, content = read_turn(text)
                learned = unescape(text[start:end])
                state[0] += 1
                state[1].update(f"{role}\n{content}\n".encode("utf-8", "surrogatepass"))
                state[2] += len(learned)
                state[3].update(learned.encode("utf-8", "surrogatepass"))
                state[4] += len(text)
            if done:
                yield frame(done)
                done.clear()
        if state:
            close()
            yield frame(done)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    rows = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").mapInPandas(run, schema)


def format_and_describe(turns: DataFrame) -> DataFrame:
    """Store the formatted transcripts and describe what was stored."""
    return describe_chats(materialise(format_chats(turns), "formatted-chats"))


def corpus_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format and describe all conversations."""
    return format_and_describe(read_table(spark, folder, "conversations"))
