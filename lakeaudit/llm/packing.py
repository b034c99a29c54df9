"""Pack tokenized documents into training sequences: vector best-fit over three capacities.

Every sequence has room for tokens, for documents, and for attention cost: the sum of
squared lengths, which is what attention within each document takes.  A piece goes where
what is left afterwards is smallest, or where it points the same way as what is free.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeaudit.llm.batches import map_texts
from lakeaudit.llm.storage import store

TOKENS = 2048
PER_SHARD = 8192
END = 0
# How the vocabulary's tokenizer splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs of white space that would exhaust the pattern's stack.
LONG = 100_000
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG)


def read_ranks(path: str | None = None) -> bytes:
    """The byte-level vocabulary's rank file; by default the 50k one in the tokenizer folder."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@functools.lru_cache(1)
def byte_encoder(ranks: bytes) -> Callable[[str], np.ndarray]:
    """The function from a text to its ids; strings of special tokens are ordinary text."""
    import tiktoken

    by_token = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    split, whole = (
        tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=by_token, special_tokens={}).encode_to_numpy for p in (PATTERN, r"[\s\S]+")
    )

    def encode(text: str) -> np.ndarray:
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= LONG else ():
            # The last space before a word belongs to the word.
            end = run.end() - (run.end() < len(text))
            parts += [split(text[at : run.start()]), whole(text[run.start() : end])]
            at = end
        return np.concatenate([*parts, split(text[at:])]) if parts else split(text)

    return encode


def cut_documents(docs: DataFrame, ranks: bytes, tokens: int = TOKENS) -> DataFrame:
    """Tokenize every whole text, end it with id 0, and cut what is longer than a sequence.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's
    ids before it), ``length`` and ``ids`` (little-endian unsigned 32-bit numbers).  Only a
    first piece can be shorter than a sequence.  A null or empty text is one piece holding
    the end alone; repeated rows give repeated pieces.
    """

    def make():
        encode = byte_encoder(ranks)

        def cut(texts: list[str]) -> dict:
            pieces = []
            for text in texts:
                ids = np.append(encode(text), END).astype("<u4")
                first = (len(ids) - 1) % tokens + 1
                pieces.append([ids[:first].tobytes()] + [ids[i : i + tokens].tobytes() for i in range(first, len(ids), tokens)])
            return {"pieces": pieces}

        return cut

    cut = map_texts(docs, make, "pieces array<binary>").select(
        "doc_id", (F.octet_length(F.col("pieces")[0]) / 4).cast("bigint").alias("first"), F.posexplode("pieces").alias("piece", "ids")
    )
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * tokens)
    return cut.select("doc_id", "piece", start.cast("bigint").alias("start"), (F.octet_length("ids") / 4).cast("bigint").alias("length"), "ids")


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int], weights: tuple[float, float, float], rule: str) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each piece, longest pieces first.

    ``capacity`` holds a sequence's tokens, documents and attention cost.  Of the sequences
    with room for all three, ``"norm"`` takes the one whose weighted remainder is shortest,
    ``"dot"`` the one whose free room has the largest weighted product with the piece's needs.
    """
    whole = np.array(capacity, np.float64)
    free = np.empty((1024, 3))  # of the sequences still open
    number = np.empty(1024, np.int64)
    opened = n = 0
    into, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    scale = np.array(weights) / whole**2
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, lengths[i] ** 2], np.float64)
        if (need > whole).any():
            raise ValueError(f"a piece of {lengths[i]} tokens exceeds an empty sequence")
        fits = np.flatnonzero((free[:n] >= need).all(1))
        if len(fits):
            room = free[fits]
            score = -(((room - need) ** 2) @ scale) if rule == "norm" else room @ (need * scale)
            at = fits[score.argmax()]
        else:
            if n == len(free):
                free, number = np.concatenate([free, np.empty_like(free)]), np.concatenate([number, np.empty_like(number)])
            at, n = n, n + 1
            free[at], number[at] = whole, opened
            opened += 1
        into[i], offset[i] = number[at], whole[0] - free[at, 0]
        free[at] -= need
        if free[at].min() <= 0:  # nothing fits any more: the last open one takes its place
            n -= 1
            free[at], number[at] = free[n], number[n]
    return into, offset


def pack_pieces(
    pieces: DataFrame,
    tokens: int = TOKENS,
    documents: int = TOKENS,
    attention: int = TOKENS**2,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
    rule: str = "norm",
    per_shard: int = PER_SHARD,
) -> DataFrame:
    """Give every row a ``sequence_id`` and its ``offset`` there, without gaps.

    ``pieces`` has ``length`` and any other columns, which stay.  By default only tokens
    limit a sequence; fewer ``documents`` or less ``attention`` bound what a batch costs.
    Rows are dealt in turn to shards of about ``per_shard``, whatever they hold, and each
    shard fills sequences of its own, so it leaves less than one sequence's room unused
    more than packing all at once would.
    """
    pieces = store(pieces)
    shards = max(1, pieces.count() // per_shard)
    dealt = pieces.withColumn("_shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards)))

    def pack(rows: pa.Table) -> pa.Table:
        into, offset = best_fit(rows["length"].to_numpy(), (tokens, documents, attention), weights, rule)
        into += rows["_shard"][0].as_py() << 32
        return rows.drop_columns("_shard").append_column("sequence_id", pa.array(into)).append_column("offset", pa.array(offset))

    fields = StructType([*pieces.schema.fields]).add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("_shard").applyInArrow(pack, fields)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves, from packed pieces that still hold their ``ids``:
    ``sequence_id``, ``ids`` end to end, and where each document starts."""
    row = F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(row.alias("rows")).select(
        "sequence_id", F.unhex(F.array_join("rows.ids", "")).alias("ids"), F.col("rows.offset").alias("starts")
    )


def pack_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids instead of them.

    Returns per piece ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.
    """
    pieces = cut_documents(docs, ranks).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces)
