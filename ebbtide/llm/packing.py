"""Packing tokenized documents into sequences of fixed length.

Documents are cut into full sequences and a rest.  How the rests share
sequences is a cutting-stock problem over their lengths only: a linear program
whose columns (patterns of lengths that fit one sequence) are found by a
knapsack.  The patterns are then filled with the actual pieces in ranked order.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.llm.tables import read_table, row_blocks, text_udf, written

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
#: The program stops when it can save no more than this share of sequences, or
#: not even one.
LP_GAP = 0.0002
ROWS_PER_BLOCK = 20_000


#: How byte-level vocabularies split a text before they join bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _ranks(vocabulary: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of the byte sequences and of the added tokens in the file."""
    with open(vocabulary, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    hidden = [b for b in range(256) if b not in set(shown)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
    return {bytes(map(byte_of.get, t)): n for t, n in stored["model"]["vocab"].items() if t not in special}, special


@lru_cache(maxsize=1)
def byte_pair_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The encoding of a byte-level vocabulary, a ``tokenizers`` JSON file.

    Its ids rank the merges, which is all that is needed to encode faster.  A
    process keeps one encoding for all its tasks, so that it never holds two."""
    ranks, special = _ranks(vocabulary)
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut the token ids of every document into pieces of ``sequence_tokens``
    and a rest.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (binary, 4 bytes little-endian each) and
    ``doc_tokens``.  Every document ends in one ``END_OF_DOCUMENT`` id, so a
    null or empty text is one piece of length 1.  ``tokenizer_file`` must be
    readable on every executor."""

    @text_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = byte_pair_encoding(tokenizer_file)
        for texts in batches:
            ids = (np.array([*encoding.encode(t or "", allowed_special="all"), END_OF_DOCUMENT], "<u4") for t in texts)
            yield pd.Series([i.tobytes() for i in ids])

    step = sequence_tokens
    total = (F.length("_ids") / 4).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(step).cast("long"))
    piece = F.substring(F.col("_ids"), (F.col("start") * 4 + 1).cast("int"), F.lit(step * 4))
    return (
        docs.select("doc_id", encode("text").alias("_ids"))
        .withColumn("doc_tokens", total)
        .withColumn("start", F.explode(starts))
        .select(
            "doc_id",
            "start",
            F.least(F.lit(step).cast("long"), F.col("doc_tokens") - F.col("start")).alias("length"),
            piece.alias("ids"),
            "doc_tokens",
        )
    )


def _best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: item i has size i + 1 and worth ``values[i]``."""
    sizes = len(values)
    best, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        top = min(room, sizes)
        worth = values[:top] + best[room - 1 :: -1][:top]
        at = int(worth.argmax())
        best[room], pick[room] = worth[at], at
        if best[room - 1] > best[room]:
            best[room], pick[room] = best[room - 1], -1
    pattern, room = np.zeros(sizes), capacity
    while room > 0:
        if pick[room] < 0:
            room -= 1
        else:
            pattern[pick[room]] += 1
            room -= pick[room] + 1
    return float(best[capacity]), pattern


def _greedy_columns(demand: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A first basis: bins filled largest first, each pattern used until one of
    its sizes runs out.  That size is its row, which makes the basis regular."""
    left = demand.astype(float)
    basis, amounts = np.zeros((len(sizes), len(sizes))), np.zeros(len(sizes))
    while (left > 0).any():
        column, room = np.zeros(len(sizes)), capacity
        while (fitting := np.flatnonzero((left > 0) & (sizes <= room))).size:
            k = fitting[-1]
            column[k] = room // sizes[k]
            room -= int(column[k]) * sizes[k]
        used = np.flatnonzero(column)
        row = used[(left[used] / column[used]).argmin()]
        amount = left[row] / column[row]
        left[used] = np.where(used == row, 0, np.maximum(left[used] - amount * column[used], 1e-9))
        basis[:, row], amounts[row] = column, amount
    return basis, amounts


def cutting_patterns(demand: np.ndarray, gap: float = LP_GAP) -> list[tuple[int, dict[int, int]]]:
    """Patterns that cut all items from as few bins as the program finds.

    ``demand[i]`` items have size i + 1; a bin has size ``len(demand)``.
    Returns (bins, {size: items in each bin}) with every item cut exactly
    once.  Column generation by the revised simplex method: the knapsack prices
    a new pattern against the dual values, until the program can save neither a
    whole bin nor the share ``gap`` of them.  Each price also bounds the fewest
    bins possible.  Patterns are priced halfway between the current dual values
    and those of the best bound, which takes far fewer rounds; where that finds
    nothing new, closer to the current ones.  Solutions are rounded down; what
    remains, less than a bin per pattern, is packed largest first."""
    capacity = len(demand)
    sizes = np.flatnonzero(demand) + 1
    left = demand.astype(int).copy()
    needed = demand[sizes - 1]
    patterns: Counter = Counter()
    basis, amounts = _greedy_columns(needed, sizes, capacity)
    inverse = np.linalg.inv(basis)
    duals = inverse.sum(axis=0)
    # Without a better bound, no bin holds more than its size.
    steady, least, pull = sizes / capacity, needed @ sizes / capacity, 0.5
    while sizes.size:
        values = np.full(capacity, -1.0)
        values[sizes - 1] = pull * steady + (1 - pull) * duals
        worth, column = _best_pattern(values, capacity)
        priced, column = values[sizes - 1], column[sizes - 1]
        if needed @ priced > least * worth:
            steady, least = priced / worth, needed @ priced / worth
        if amounts.sum() - least < max(1, gap * least):
            break
        if duals @ column <= 1 + 1e-9:
            if pull == 0:
                break
            pull = pull / 2 if pull > 0.01 else 0
            continue
        pull = 0.5
        change = inverse @ column
        ratio = np.full(len(sizes), np.inf)
        np.divide(np.maximum(amounts, 0), change, out=ratio, where=change > 1e-9)
        out = int(ratio.argmin())
        amounts -= ratio[out] * change
        amounts[out] = ratio[out]
        basis[:, out] = column
        pivot = inverse[out] / change[out]
        duals = duals - (change.sum() - 1) * pivot
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
    for column, amount in zip(basis.T.astype(int), amounts, strict=True):
        cut = {int(sizes[k]): int(column[k]) for k in np.flatnonzero(column)}
        bins = min([int(amount + 1e-6), *(int(left[s - 1]) // c for s, c in cut.items())])
        if bins > 0:
            patterns[tuple(cut.items())] += bins
            for s, c in cut.items():
                left[s - 1] -= bins * c
    while left.any():
        room, cut = capacity, {}
        while room and (fitting := np.flatnonzero(left[:room])).size:
            size = int(fitting[-1]) + 1
            cut[size] = min(int(left[size - 1]), room // size)
            left[size - 1] -= cut[size]
            room -= cut[size] * size
        patterns[tuple(sorted(cut.items()))] += 1
    return [(bins, dict(p)) for p, bins in patterns.items()]


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (tokens before the piece
    in its sequence, gapless from 0).

    ``pieces`` needs ``doc_id``, ``start`` and ``length`` between 1 and
    ``sequence_tokens``; all its columns are kept.  It is read twice, so pass
    a stored table.  Only the counts per length, at most ``sequence_tokens``
    numbers, reach the driver.  Pieces of one length are ranked in hashed
    blocks whose starts are running sums, so a length that a third of all
    pieces share is spread over many tasks.  An empty table gives an empty
    result."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    demand = np.zeros(sequence_tokens, int)
    for s, n in counts.items():
        demand[s - 1] = n

    slots, first, used = [], 0, Counter()
    for bins, pattern in cutting_patterns(demand):
        for s, each in pattern.items():
            slots.append((s, used[s], used[s] + bins * each, each, first))
            used[s] += bins * each
        first += bins
    spark = pieces.sparkSession
    ranges = spark.createDataFrame(slots, "_s long, _from long, _to long, _each long, _first long")

    blocks = row_blocks(sum(counts.values()), ROWS_PER_BLOCK)
    block = F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks)).cast("int")
    sized = pieces.withColumns({"_size": F.col("length"), "_block": block})
    earlier = Window.partitionBy("_s2").orderBy("_b2").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sized.groupBy(F.col("_size").alias("_s2"), F.col("_block").alias("_b2"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_s2", "_b2", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    order = Window.partitionBy("_size", "_block").orderBy("doc_id", "start")
    ranked = (
        sized.withColumn("_row", F.row_number().over(order))
        .join(starts, (F.col("_size") == F.col("_s2")) & (F.col("_block") == F.col("_b2")))
        .withColumn("_rank", F.col("_before") + F.col("_row") - 1)
    )
    # The ranges come from the patterns: at most a few per length.
    placed = ranked.join(
        F.broadcast(ranges),
        (F.col("_size") == F.col("_s")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")),
    ).withColumn("sequence_id", F.expr("_first + (_rank - _from) div _each"))
    inside = (
        Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    )
    return placed.select(
        *pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset")
    )


def packed_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place of every piece of every document, with a CRC-32 of its ids."""
    pieces = token_pieces(docs, tokenizer_file, sequence_tokens)
    stored = written(
        pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), "pieces"
    )
    return pack_pieces(stored, sequence_tokens)


def training_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: ``ids`` in place order (binary) and ``tokens``.
    ``packed`` is the result of ``pack_pieces`` on pieces that keep ``ids``;
    a sequence holds at most its fixed number of tokens."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts["ids"], F.lit(b""), lambda whole, ids: F.concat(whole, ids)).alias("ids"),
        F.sum("length").alias("tokens"),
    )


def packed_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with the byte-pair
    vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_documents(read_table(spark, source_dir, "documents"), tokenizer_file)
