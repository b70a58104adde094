"""Byte-level BPE encoding by a lazily built transducer, and streaming decoding.

The encoder reads a piece of text byte by byte.  Its state holds every place where
a token under way may have started, with the tokens of the encoding up to there.
Whatever these have in common is settled and leaves as output.  States and steps are worked out when a text
first needs them and are then looked up, as in a lazily determinised automaton.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import threading
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import read_table

#: Pieces of text that are encoded separately.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: States that are remembered; beyond, steps of pieces that aren't long are worked out each time.
MOST_STATES = 1 << 15
LONG_PIECE = 256
#: Encoded pieces, and checked pairs of tokens, that are remembered.  Every Python worker has its
#: own, so that they take up memory once for each core.
MOST_PIECES = 1 << 18
#: Pieces, or tokens, handled at a time in long texts.
STREAM_ITEMS = 1 << 18
#: Seconds without work after which a worker frees its encoder, so that later stages have the memory.
IDLE_SECONDS = 5


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class Transducer:
    """Encodes byte strings with remembered states and steps.

    A state is the last settled token and, for each place where a token under way may have
    started, the bytes since then (a node of the vocabulary's prefix tree) with the
    unsettled tokens before it.  The last of these places is the end of what was read.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.tree: dict[int, int] = {}  # 256 * node + byte: next node
        self.token_at: list[int | None] = [None]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                after = self.tree.setdefault(node << 8 | byte, len(self.token_at))
                if after == len(self.token_at):
                    self.token_at.append(None)
                node = after
            self.token_at[node] = rank
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.forget()

    def forget(self) -> None:
        self.states: list[tuple] = [(None, ((0, ()),))]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}

    def halves_of(self, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        if rank not in self.halves:
            self.halves[rank] = self._halves(self.bytes_of[rank])
        return self.halves[rank]

    def _halves(self, token: bytes) -> tuple[int, int] | None:
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, i = min((self.ranks.get(a + b, 1 << 40), i)
                       for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def may_follow(self, left: int, right: int) -> bool:
        """Whether an encoding can hold the two tokens side by side.

        Undoes the merges of both, latest first.  If at some moment the parts that
        touch would have merged before the next merge was due, the two tokens
        never come to stand side by side.
        """
        known = self.neighbours.get((left, right))
        if known is not None:
            return known
        a, b, due = left, right, (1 << 40, 0)
        while True:
            joined = self.ranks.get(self.bytes_of[a] + self.bytes_of[b])
            if joined is not None and (joined, 0) < due:
                known = False
                break
            inner_a, inner_b = self.halves_of(a), self.halves_of(b)
            if inner_a is None and inner_b is None:
                known = True
                break
            if inner_b is None or (inner_a is not None and a > b):
                due, a = (a, 0), inner_a[1]  # of equal ranks the left merge comes first
            else:
                due, b = (b, 1), inner_b[0]
        self.neighbours[left, right] = known
        return known

    def advance(self, settled: int | None, begun: Iterable[tuple[int, tuple[int, ...]]],
                byte: int) -> list[tuple[int, tuple[int, ...]]]:
        """The places where a token may have started after one more byte."""
        tree, token_at, neighbours = self.tree, self.token_at, self.neighbours
        going, best = [], None
        for node, before in begun:
            node = tree.get(node << 8 | byte)
            if node is None:
                continue
            going.append((node, before))
            if best is None and (token := token_at[node]) is not None:
                left = before[-1] if before else settled
                fits = left is None or neighbours.get((left, token))
                if fits or (fits is None and self.may_follow(left, token)):
                    best = (*before, token)
        going.append((0, best))
        return going

    def step(self, number: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Next state and settled tokens; worked out once for each state and byte."""
        settled, begun = self.states[number]
        going = self.advance(settled, begun, byte)
        first, common = going[0][1], 0
        while common < len(first) and all(b[common:common + 1] == first[common:common + 1] for _, b in going):
            common += 1
        if common:
            settled = first[common - 1]
            going = [(node, before[common:]) for node, before in going]
        state = (settled, tuple(going))
        after = self.numbers.setdefault(state, len(self.states))
        if after == len(self.states):
            self.states.append(state)
        self.steps[number << 8 | byte] = found = (after, first[:common])
        return found

    def encode(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.neighbours) > MOST_PIECES:
            self.neighbours.clear()
        if len(self.states) > 2 * MOST_STATES:  # after very long pieces
            self.forget()
        out: list[int] = []
        number, steps = 0, self.steps
        for at, byte in enumerate(piece):
            found = steps.get(number << 8 | byte)
            if found is None:
                if len(self.states) >= MOST_STATES and len(piece) <= LONG_PIECE:
                    settled, begun = self.states[number]
                    for byte in piece[at:]:
                        begun = self.advance(settled, begun, byte)
                    return [*out, *begun[-1][1]]
                found = self.step(number, byte)
            number, settled = found
            if settled:
                out += settled
        return [*out, *self.states[number][1][-1][1]]


class Pieces(dict):
    """Encoding of each piece met so far, as packed 32-bit ids."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.transducer = Transducer(ranks)
        self.packed = [i.to_bytes(4, "little") for i in range(max(ranks.values(), default=0) + 1)].__getitem__
        self.split = regex.compile(SPLIT)

    def __missing__(self, piece: str) -> bytes:
        ids = b"".join(map(self.packed, self.transducer.encode(piece.encode())))
        if len(piece) <= 64 and len(self) < MOST_PIECES:  # common pieces come early
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        if len(text) <= STREAM_ITEMS:
            return b"".join(map(self.__getitem__, self.split.findall(text)))
        pieces = (m.group() for m in self.split.finditer(text))
        return b"".join(iter(lambda: b"".join(map(self.__getitem__, islice(pieces, STREAM_ITEMS))), b""))


class KeptEncoder:
    """The encoder of a Python worker: kept between tasks, freed when no text came for a while."""

    def __init__(self):
        self.version, self.pieces, self.alarm = "", None, None

    def get(self, version: str, ranks: Callable[[], dict[bytes, int]]) -> Pieces:
        if self.alarm:
            self.alarm.cancel()
        pieces = self.pieces if self.version == version else None
        if pieces is None:
            self.version, self.pieces = version, None
            self.pieces = pieces = Pieces(ranks())
        return pieces

    def rest(self) -> None:
        self.alarm = threading.Timer(IDLE_SECONDS, self.free)
        self.alarm.daemon = True
        self.alarm.start()

    def free(self) -> None:
        self.pieces = None


_kept = KeptEncoder()


def decode_stream(ids: Iterable[int], tokens: list[bytes], items: int = STREAM_ITEMS) -> Iterator[str]:
    """Text of a stream of ids, as soon as its characters are complete.

    Bytes that form no character become U+FFFD, as do cut characters at the end.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    ids = iter(ids)
    while part := b"".join(map(tokens.__getitem__, islice(ids, items))):
        yield machine.decode(part)
    yield machine.decode(b"", final=True)


def _token_list(ranks: dict[bytes, int]) -> list[bytes]:
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``docs`` with a binary column of token ids (little-endian, 32 bits each).

    A null or empty text has no ids.  An existing column of that name is replaced.
    """
    ranks = read_ranks(ranks_path)  # one vocabulary
    version = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    from tarmac.llm import bpe  # by its name, so that tasks share what the worker keeps

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        encode = bpe._kept.get(version, lambda: shared.value).encode
        ids = pa.array([encode(t.as_py() or "") for t in texts], pa.binary())
        bpe._kept.rest()
        return ids

    # Declared as not repeatable, so that Spark runs it once however many columns use the result.
    return docs.withColumn(tokens, encoded.asNondeterministic()(F.col(text)))


def decode_tokens(docs: DataFrame, ranks_path: str, tokens: str = "tokens", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of a column written by :func:`encode_texts`; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(_token_list(read_ranks(ranks_path)))

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        table = shared.value
        return pa.array(["".join(decode_stream(np.frombuffer(i.as_py() or b"", "<u4").tolist(), table))
                         for i in ids], pa.string())

    return docs.withColumn(text, decoded(F.col(tokens)))


def document_tokens(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    The vocabulary is the multilingual byte-level one in the folder TOKENIZER_DIR
    unless a path is given.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    both = decode_tokens(encode_texts(docs, ranks_path), ranks_path)
    return both.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                       F.sha2("tokens", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
