"""Rearrange texts for training a model to fill in the middle, and put them back together.

A text is cut at two places into prefix, middle and suffix.  A mark goes in front of each
part, and the parts change places within the same buffer: two neighbouring blocks swap when
each is reversed and then both together.  The same swaps undo it, so every text comes back
exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Of a hundred texts, how many are rearranged, and how many of these start with the suffix.
REARRANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
#: Bytes that are looked at or swapped at a time.
PIECE_BYTES = 1 << 20

ARRANGED = "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>"


def unit_starts(data: np.ndarray, low: int, high: int) -> np.ndarray:
    """Where units start between two places: runs of ASCII letters, and every other character."""
    piece = data[max(low - 1, 0):high]
    letter = (piece | 32) - np.uint8(97) < 26
    start = (piece & 0xC0) != 0x80  # not inside a character
    start[1:] &= ~(letter[1:] & letter[:-1])
    return low + np.flatnonzero(start[1:] if low else start)


def scan_cuts(data: np.ndarray, draws: tuple[int, int]) -> tuple[int, int, int]:
    """Number of units, and the places where the smaller and the larger drawn number of them end."""
    pieces = range(0, len(data), PIECE_BYTES)
    counts = [len(unit_starts(data, low, low + PIECE_BYTES)) for low in pieces]
    n, places = sum(counts), []
    for units in sorted(draw % (n + 1) for draw in draws):
        place = len(data)
        if units < n:
            ends = np.cumsum(counts)
            piece = int(np.searchsorted(ends, units, "right"))
            low = pieces[piece]
            place = int(unit_starts(data, low, low + PIECE_BYTES)[units - (ends[piece] - counts[piece])])
        places.append(place)
    return n, *places


def reverse(buffer: bytearray, low: int, high: int) -> None:
    """Turn round the bytes between two places, a piece from each end at a time."""
    while high - low > 1:
        size = min(PIECE_BYTES, (high - low) // 2)
        left = buffer[low:low + size][::-1]
        buffer[low:low + size] = buffer[high - size:high][::-1]
        buffer[high - size:high] = left
        low, high = low + size, high - size


def swap_blocks(buffer: bytearray, low: int, middle: int, high: int) -> None:
    """Exchange the blocks low:middle and middle:high."""
    reverse(buffer, low, middle)
    reverse(buffer, middle, high)
    reverse(buffer, low, high)


def arrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """The text cut at two places, with marks; ``psm`` starts with the prefix, ``spm`` with the suffix."""
    buffer = bytearray(text)
    for place, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[place:place] = mark
    suffix = second + len(PREFIX) + len(MIDDLE)
    swap_blocks(buffer, first + len(PREFIX) if form == "psm" else 0, suffix, len(buffer))
    return buffer


def restore(output: bytes, form: str | None) -> bytearray:
    """The text that :func:`arrange` was given; other forms are texts as they are."""
    buffer = bytearray(output)
    if form not in ("psm", "spm"):
        return buffer
    start, moved = (buffer.index(SUFFIX), MIDDLE) if form == "psm" else (0, PREFIX)
    swap_blocks(buffer, start, buffer.index(moved, start), len(buffer))
    middle = buffer.index(MIDDLE)
    suffix = buffer.index(SUFFIX, middle)
    for place in (suffix, middle, 0):
        del buffer[place:place + 3]
    return buffer


def _characters(data: np.ndarray) -> int:
    return sum(int(np.count_nonzero((data[i:i + PIECE_BYTES] & 0xC0) != 0x80)) for i in range(0, len(data), PIECE_BYTES))


def draw_and_arrange(key: str, text: bytes, seed: str = "1") -> tuple[int, str, int | None, int | None, bytes]:
    """n, form, prefix_chars, middle_chars and output of one text, drawn by a hash of seed and key."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    first, second, rearranged, suffix_first = (int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))
    data = np.frombuffer(text, np.uint8)
    n, low, high = scan_cuts(data, (first, second))
    if not text or rearranged % 100 >= REARRANGED_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    form = "spm" if suffix_first % 100 < SUFFIX_FIRST_PERCENT else "psm"
    return n, form, _characters(data[:low]), _characters(data[low:high]), arrange(text, low, high, form)


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", arranged: str = "arranged",
                   seed: str = "1") -> DataFrame:
    """``docs`` with a struct column: n, form, prefix_chars, middle_chars, output.

    n is the number of units between which a text may be cut: runs of ASCII letters, and
    every other character.  The cuts and the form depend on the key alone.  Null and empty
    texts, texts that hold a mark, and one in ten of the others stay as they are, with form
    ``plain`` and no part sizes.  A null key counts as an empty one.  An existing column of
    that name is replaced.
    """
    @F.arrow_udf(ARRANGED)
    def work(keys: pa.Array, texts: pa.Array) -> pa.Array:
        rows = [draw_and_arrange(k.as_py() or "", (t.as_py() or "").encode(), seed) for k, t in zip(keys, texts)]
        n, form, prefix, middle, output = zip(*rows) if rows else ((),) * 5
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
             pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
            ["n", "form", "prefix_chars", "middle_chars", "output"])

    # Declared as not repeatable, so that Spark runs it once however many columns use the result.
    return docs.withColumn(arranged, work.asNondeterministic()(F.col(key).cast("string"), F.col(text)))


def restore_texts(docs: DataFrame, arranged: str = "arranged", text: str = "restored") -> DataFrame:
    """``docs`` with the texts that :func:`fill_in_middle` rearranged; null texts come back empty."""
    @F.arrow_udf("string")
    def work(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([restore((o.as_py() or "").encode(), f.as_py()) for o, f in zip(outputs, forms)],
                        pa.binary()).cast(pa.string())

    return docs.withColumn(text, work(F.col(arranged).output, F.col(arranged).form))


def document_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut and arranged, with digests of the result and of the text rebuilt from it."""
    docs = restore_texts(fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text")))
    return docs.select("doc_id", "arranged.n", "arranged.form", "arranged.prefix_chars", "arranged.middle_chars",
                       F.sha2("arranged.output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
