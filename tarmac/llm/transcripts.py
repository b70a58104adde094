"""Recover who speaks in a transcript and render its turns in one format.

A text may hold several speakers: every line that starts with a speaker marker may begin a
new turn.  A hidden Markov model decides: the roles are hidden, and what shows are the
marker and the shape of the lines up to the next one.  Its tables are counted from turns
with a known role.  Roles are the likeliest sequence (Viterbi), and neighbouring lines of a
text with one speaker are joined again.  Long conversations are cut into
blocks; each block first reports the best score between any two roles at its ends, the
ends are settled along the conversation, and then every block is decoded on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import cut_lineage, read_table

ROLES = ["system", "user", "assistant"]
#: Speaker markers in front of a turn, by role.
MARKERS = {"system": "system|instructions?", "user": "user|human|question|q|customer",
           "assistant": "assistant|ai|bot|answer|a|agent"}
MARKED = r"[\[<*#|]*+[ \t]*+(?:{})[ \t]*+[\]>*|]*+[ \t]*+:\s*[*]*\s*"
MARKER = r"(?i)^\s*+" + MARKED
#: A line break in front of a line with a marker.
NEW_SPEAKER = r"(?i)\n(?=[ \t]*+" + MARKED.format("|".join(MARKERS.values())) + ")"
#: How often a speaker is expected under the marker of another one.
WRONG_MARKER = 0.0001
BLOCK_TURNS = 1000


def observation(text: Column) -> Column:
    """Small number for what shows of a turn: marker, length class, question, line breaks."""
    marker = F.lit(0)
    for number, role in enumerate(ROLES, start=1):
        marker = F.when(text.rlike(MARKER.format(MARKERS[role])), number).otherwise(marker)
    size = F.least(F.floor(F.log2(F.length(text) + 1)), F.lit(15))
    seen = ((marker * 16 + size) * 2 + text.contains("?").cast("int")) * 2 + text.contains("\n").cast("int")
    return F.coalesce(seen, F.lit(0)).cast("int")


SHAPES = 64
SYMBOLS = (len(ROLES) + 1) * SHAPES


def in_blocks(turns: DataFrame) -> DataFrame:
    """``turns`` with ``place``, which rises in the order of conversation, turn and text, and ``block``.

    A block never has more than ``BLOCK_TURNS`` rows, whatever the turn numbers are.
    """
    order = ["conv_id", "turn", "text", "_tie"]
    placed = (turns.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(*order).sortWithinPartitions(*order).drop("_tie")
              .withColumn("place", F.monotonically_increasing_id()))
    return cut_lineage(placed).withColumn("block", F.expr(f"place div {BLOCK_TURNS}"))


def learn_roles(turns: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log chances of a role after another (last row: at the start), and of each observation.

    What precedes the first turn of a block is left out, unless the conversation begins there.
    """
    index = F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")) - 1
    along = Window.partitionBy("conv_id", "block").orderBy("place")
    known = in_blocks(turns).withColumns({"now": index, "seen": observation(F.col("text"))}).withColumn(
        "before", F.when(F.row_number().over(along) > 1, F.lag("now").over(along))
        .when(F.col("place") % BLOCK_TURNS > 0, len(ROLES)))
    steps, shapes = np.ones((len(ROLES) + 1, len(ROLES))), np.full((len(ROLES), SHAPES), 0.1)
    markers = np.full((len(ROLES), len(ROLES) + 1), WRONG_MARKER)
    markers[:, 0] = 1
    markers[range(len(ROLES)), range(1, len(ROLES) + 1)] = 1
    for row in known.where("now >= 0").groupBy("before", "now", "seen").count().collect():  # few distinct values
        shapes[row["now"], row["seen"] % SHAPES] += row["count"]
        if row["before"] is not None and row["before"] >= 0:
            steps[row["before"], row["now"]] += row["count"]
    shows = np.log(markers)[:, :, None] + np.log(shapes / shapes.sum(1, keepdims=True))[:, None, :]
    return np.log(steps / steps.sum(1, keepdims=True)), shows.reshape(len(ROLES), SYMBOLS)


def best_path(scores: list[np.ndarray], start: np.ndarray, end: int | None = None) -> list[int]:
    """States of the best path; ``scores[i][a, b]`` is gained by going from a to b in step i."""
    total, back = start, []
    for step in scores:
        reach = total[:, None] + step
        back.append(reach.argmax(axis=0))
        total = reach.max(axis=0)
    path = [int(total.argmax()) if end is None else end]
    for came in reversed(back):
        path.append(int(came[path[-1]]))
    return path[::-1]


def recover_roles(turns: DataFrame, steps: np.ndarray, shows: np.ndarray) -> DataFrame:
    """conv_id, turn, part, text and ``speaker``, the likeliest role.

    A text with one speaker stays one row, with part 0.  Others give a row for each change of
    speaker; ``part`` rises within the text.  Turns are read in the order of turn, then text;
    null turns come first.  Rows with a null conversation form one conversation.
    """
    width = len(ROLES) + 1  # the last state stands for the start of a conversation
    moves = np.full((width, width), -1e9)
    moves[:, :-1] = steps
    shown = np.vstack([shows, np.zeros(SYMBOLS)])

    @F.arrow_udf("array<double>")
    def spans(blocks: pa.Array) -> pa.Array:
        out = []
        for seen in blocks.to_pylist():
            total = np.where(np.eye(width, dtype=bool), 0, -1e9)
            for symbol in seen:
                total = (total[:, :, None] + moves).max(axis=1) + shown[:, symbol]
            out.append(total.ravel())
        return pa.array(out, pa.list_(pa.float64()))

    @F.arrow_udf("array<int>")
    def ends(blocks: pa.Array) -> pa.Array:
        start = np.append(np.full(width - 1, -1e9), 0)
        return pa.array([best_path([np.reshape(s, (width, width)) for s in listed], start)
                         for listed in blocks.to_pylist()], pa.list_(pa.int32()))

    @F.arrow_udf("array<struct<speaker:string,part:int>>")
    def roles(blocks: pa.Array, parts: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
        out = []
        for seen, own, a, b in zip(*(column.to_pylist() for column in (blocks, parts, first, last))):
            start = np.full(width, -1e9)
            start[a] = 0
            found: list[dict] = []
            for part, state in zip(own, best_path([moves + shown[:, x] for x in seen], start, b)[1:]):
                same = part and found[-1]["speaker"] == ROLES[state]
                found.append({"speaker": ROLES[state], "part": found[-1]["part"] if same else part})
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("speaker", pa.string()), ("part", pa.int32())])))

    pieces = F.coalesce(F.split("text", NEW_SPEAKER), F.array(F.lit(None)))
    lines = in_blocks(turns.select("conv_id", "turn", "text")).select(
        "conv_id", "block", "place", "turn", F.posexplode(pieces).alias("part", "text"))
    blocks = cut_lineage(lines.select("conv_id", "block", F.struct(
        "place", "part", "turn", "text", observation(F.col("text")).alias("seen")).alias("t"))
        .groupBy("conv_id", "block").agg(F.array_sort(F.collect_list("t")).alias("turns"))
        .withColumn("span", spans("turns.seen")))
    along = (blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "span"))).alias("b"))
             .withColumn("ends", ends("b.span"))
             .select("conv_id", F.explode(F.arrays_zip(
                 F.col("b.block").alias("block"), F.slice("ends", F.lit(1), F.size("b")).alias("first"),
                 F.slice("ends", F.lit(2), F.size("b")).alias("last"))).alias("e"))
             .select(F.col("conv_id").alias("c"), F.col("e.block").alias("k"), "e.first", "e.last"))
    joined = blocks.join(along, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("k")))
    found = (joined.withColumn("speakers", roles("turns.seen", "turns.part", "first", "last"))
             .select("conv_id", F.explode(F.arrays_zip("turns", "speakers")).alias("r")))
    # Each place is one text, so these groups are small.
    return (found.groupBy("conv_id", "r.turns.place", "r.turns.turn", "r.speakers.part", "r.speakers.speaker")
            .agg(F.array_sort(F.collect_list(F.struct("r.turns.part", "r.turns.text"))).alias("lines"))
            .select("conv_id", "turn", "part", F.when(F.col("lines")[0]["text"].isNotNull(), F.array_join("lines.text", "\n"))
                    .alias("text"), "speaker"))


def render_turn(speaker: Column, text: Column) -> Column:
    """``<|role|>``, the text without its speaker marker, ``<|end|>``; one per line."""
    marker = MARKER.format("|".join(MARKERS.values()))
    return F.concat(F.lit("<|"), speaker, F.lit("|>\n"),
                    F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), marker, "")), F.lit("\n<|end|>\n"))


def conversation_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recovered speaker and canonical rendering of every turn of every conversation."""
    turns = read_table(spark, tables_dir, "conversations")
    found = recover_roles(turns, *learn_roles(turns))
    return found.select("conv_id", "turn", "part", "speaker", render_turn(F.col("speaker"), F.col("text")).alias("rendered"))
