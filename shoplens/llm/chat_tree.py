"""Chat formatting that writes turns shared by several conversations only once.

Conversations with the same first turns sort next to each other.  Walking
through them in that order visits a tree of turns depth first, so each turn is
emitted when it first appears, with the position its tokens have inside a
conversation and the intervals of earlier output that are its ancestors, which
are all it may attend to.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.rows import map_rows

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SEGMENT = re.compile(r"(?s)<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n\Z")


def escape(text: str) -> str:
    """Put one more backslash between every ``<`` and ``|``, so no control string remains."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line: backslashes and line breaks are written as ``\\\\`` and ``\\n``."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_chats(turns: DataFrame, measure: Callable[[str], int] = len,
                 trained_role: str = "assistant") -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows into packs of shared turns.

    A pack is one sorted range of conversations.  It has a row for each turn of
    its tree and, behind a conversation's last turn, a row with ``conv_id``:

    * ``pack, start`` - the pack and the place of the first token in it,
    * ``position, length`` - the position id of the first token, and their number,
    * ``attends`` - intervals of the pack that hold the turn's ancestors,
    * ``text`` - the formatted turn; null in rows that name a conversation,
    * ``loss_start, loss_end`` - characters of ``text`` under the loss mask.

    ``measure`` counts tokens (characters unless a tokenizer's length is given).
    Turns are ordered by ``turn``, then role and text; repeated rows stay.  Null
    roles and texts are empty, and a null ``conv_id`` is one conversation.  A
    first turn that very many conversations share is written once per pack, so
    its conversations spread over many tasks.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    chats = chats.select(
        "conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"),
        F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("path"))
    packs = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (chats.repartitionByRange(packs, "path", "conv_id")
                    .sortWithinPartitions("path", "conv_id").drop("path"))

    def start():
        pack, end, open_turns = TaskContext.get().partitionId(), 0, []

        def emit(conv_id, roles, texts):
            nonlocal end
            turns = list(zip(roles, texts))
            shared = 0
            while (shared < min(len(turns), len(open_turns))
                   and open_turns[shared][0] == turns[shared]):
                shared += 1
            del open_turns[shared:]
            for role, text in turns[shared:]:
                head, body = f"{OPEN}{escape_role(role)}\n", escape(text)
                segment = f"{head}{body}{CLOSE}\n"
                length = measure(segment)
                position, attends = open_turns[-1][1:] if open_turns else (0, [])
                loss = (len(head), len(head) + len(body)) if role == trained_role else (0, 0)
                yield None, pack, end, position, length, attends, segment, *loss
                if attends and attends[-1][1] == end:
                    attends = [*attends[:-1], (attends[-1][0], end + length)]
                else:
                    attends = [*attends, (end, end + length)]
                open_turns.append(((role, text), position + length, attends))
                end += length
            yield conv_id, pack, end, open_turns[-1][1], 0, open_turns[-1][2], None, 0, 0

        return emit

    return map_rows(ordered, "conv_id long, pack int, start long, position long, length long, "
                    "attends array<struct<from: long, to: long>>, text string, "
                    "loss_start int, loss_end int", start)


def read_chats(formatted: DataFrame) -> DataFrame:
    """Rebuild every conversation from the packs and sum it up.

    The digests are of role and text, each followed by a line break, and of the
    text under the loss mask.  A task walks through a pack with the running
    digests of the open turns, so nothing is held but the current branch.
    """
    ordered = formatted.repartition("pack").sortWithinPartitions(
        "pack", "start", F.col("text").isNotNull())

    def start():
        current, branch = None, []

        def read(conv_id, pack, start, position, length, attends, text, loss_start, loss_end):
            nonlocal current
            if pack != current:
                current = pack
                branch[:] = [(0, 0, hashlib.sha256(), 0, hashlib.sha256(), 0)]
            while branch[-1][0] != position:
                branch.pop()
            _, n, turns, loss_chars, loss, chars = branch[-1]
            if text is None:
                yield conv_id, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars
                return
            role, body = SEGMENT.match(text).groups()
            turns, loss = turns.copy(), loss.copy()
            turns.update(f"{unescape_role(role)}\n{unescape(body)}\n".encode())
            trained = unescape(text[loss_start:loss_end])
            loss.update(trained.encode())
            branch.append((position + length, n + 1, turns, loss_chars + len(trained), loss,
                           chars + len(text)))

        return read

    return map_rows(ordered, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                    "loss_sha256 string, formatted_chars long", start)
