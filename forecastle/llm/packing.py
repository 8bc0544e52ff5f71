"""Packing of tokenised documents into sequences of a fixed length.

A grouping genetic algorithm works on whole sequences: crossover injects well-filled sequences
of one solution into another, drops the sequences that would hold a document twice, and places
the displaced documents by best fit. Pieces are dealt into blocks of a bounded size. Several
islands evolve solutions for each block as separate tasks, and each hands its best solutions
to the next island between epochs.

Only lengths take part in the search. The pieces stay in a table and are joined with their
places at the end.
"""

from __future__ import annotations

import functools
import random
import zlib
from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecastle.llm.bpe import SPLIT_PATTERN
from forecastle.llm.common import stored, text_rows

PIECES_PER_BLOCK = 8192
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 12
POPULATION = 4
ELITES = 2

Solution = list[int]  # the sequence of each piece


LONG_BLANK_CHARS = 100_000
LONG_BLANK = regex.compile(rf"\s{{{LONG_BLANK_CHARS},}}")


@functools.lru_cache(maxsize=2)
def _tokenizer(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {b64decode(a): int(b) for a, b in (line.split() for line in rank_file.splitlines() if line)}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of ``text``. Very long blanks overflow the tokenizer's splitting, so they are encoded apart.

    The last character of a blank belongs to the word after it."""
    ids, start = [], 0
    for blank in LONG_BLANK.finditer(text) if len(text) >= LONG_BLANK_CHARS else ():
        end = blank.end() - (blank.end() < len(text))
        ids += tokenizer.encode_ordinary(text[start : blank.start()])
        ids += tokenizer._encode_single_piece(text[blank.start() : end])
        start = end
    return ids + tokenizer.encode_ordinary(text[start:])


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but for the first, if it must be shorter."""
    first = n % capacity or min(n, capacity)
    return [(0, first), *((at, capacity) for at in range(first, n, capacity))]


def tokenised_pieces(
    docs: DataFrame, rank_path: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The pieces of every document: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document is the ids of its whole text and then ``end_id``; only one longer than
    ``capacity`` is cut. The checksum is of the ids as little-endian unsigned 32-bit numbers.
    """
    with open(rank_path, "rb") as file:
        rank_file = file.read()
    rows = text_rows(docs, id_col, text_col)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(rank_file)
        for batch in batches:
            rows, columns = [], ([], [], [], [])
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*encode(tokenizer, text), end_id], "<u4")
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    rows.append(row)
                    for column, value in zip(columns, (piece, start, length, zlib.crc32(ids[start : start + length]))):
                        column.append(value)
            piece, start, length, crc = columns
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(rows, pa.int64())),
                    pa.array(piece, pa.int32()),
                    *(pa.array(c, pa.int64()) for c in (start, length, crc)),
                ],
                names=["id", "piece", "start", "length", "ids_crc32"],
            )

    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(tokenise, f"id {kind}, piece int, start long, length long, ids_crc32 long")


class Sequences:
    """Open sequences by free space, for best-fit placement."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.with_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.free_sizes = 0  # bit n is set if a sequence has n places free
        self.count = 0

    def open(self, free: int) -> int:
        self.count += 1
        self.offer(self.count - 1, free)
        return self.count - 1

    def offer(self, sequence: int, free: int) -> None:
        if free:
            self.with_free[free].append(sequence)
            self.free_sizes |= 1 << free

    def place(self, length: int) -> int:
        """Put a piece where it leaves the least space; open a sequence if it fits nowhere."""
        fitting = self.free_sizes >> length
        if not fitting:
            return self.open(self.capacity - length)
        free = length + (fitting & -fitting).bit_length() - 1
        sequence = self.with_free[free].pop()
        if not self.with_free[free]:
            self.free_sizes ^= 1 << free
        self.offer(sequence, free - length)
        return sequence


def best_fit(lengths: list[int], order: list[int], capacity: int) -> Solution:
    """Place all pieces in the given order."""
    sequences, solution = Sequences(capacity), [0] * len(lengths)
    for i in order:
        solution[i] = sequences.place(lengths[i])
    return solution


def fills(lengths: np.ndarray, solution: Solution) -> np.ndarray:
    return np.bincount(solution, weights=lengths)


def fitness(lengths: np.ndarray, solution: Solution, capacity: int) -> tuple[int, float]:
    """Fewer sequences first, then more uneven ones: space in one place is of more use."""
    filled = fills(lengths, solution)
    return -len(filled), float(((filled / capacity) ** 2).sum())


def crossover(lengths: np.ndarray, a: Solution, b: Solution, capacity: int, rng: random.Random) -> Solution:
    """``a`` with a share of the best-filled sequences of ``b``, and what they displace placed anew."""
    of_a, of_b = np.array(a), np.array(b)
    filled = fills(lengths, b)
    well_filled = np.argsort(-filled, kind="stable")[: max(1, len(filled) // 2)]
    injected = np.zeros(len(filled), bool)
    injected[rng.sample(well_filled.tolist(), max(1, len(well_filled) // 2))] = True
    taken = injected[of_b]
    broken = np.zeros(of_a.max() + 1, bool)
    broken[of_a[taken]] = True
    stays = ~broken[of_a]
    child = np.full(len(a), -1)
    _, child[taken] = np.unique(of_b[taken], return_inverse=True)
    n = int(injected.sum())
    if stays.any():
        _, numbers = np.unique(of_a[stays], return_inverse=True)
        child[stays] = numbers + n
    placed = child >= 0
    sequences = Sequences(capacity)
    for used in np.bincount(child[placed], weights=lengths[placed]).astype(int).tolist():
        sequences.open(capacity - used)
    displaced = np.flatnonzero(~placed)
    for i in displaced[np.argsort(-lengths[displaced], kind="stable")].tolist():
        child[i] = sequences.place(int(lengths[i]))
    return child.tolist()


def evolve(lengths: list[int], solutions: list[Solution], capacity: int, seed: int) -> list[Solution]:
    """The best solutions after some generations, starting from the given ones and fresh ones.

    Ends after the first generation in which a solution needs no more sequences than the total
    length asks for.
    """
    rng, sizes = random.Random(seed), np.array(lengths)
    least = -(-int(sizes.sum()) // capacity)
    population = list(solutions)
    while len(population) < 2 or len(population) < POPULATION and not any(max(s) < least for s in population):
        # Longest first, more loosely so with every further solution.
        blur = len(population) * 0.1
        order = sorted(range(len(lengths)), key=lambda i: -lengths[i] * (1 + blur * rng.random()))
        population.append(best_fit(lengths, order, capacity))
    population.sort(key=lambda s: fitness(sizes, s, capacity), reverse=True)
    for generation in range(GENERATIONS):
        if generation and max(population[0]) < least:
            break
        a, b = rng.sample(population, 2)
        population.append(crossover(sizes, a, b, capacity, rng))
        population.sort(key=lambda s: fitness(sizes, s, capacity), reverse=True)
        population = population[:POPULATION]
    return population[:ELITES]


def offsets(lengths: list[int], solution: Solution) -> list[int]:
    """Each piece's place in its sequence, in the order of the pieces."""
    used, found = [0] * (max(solution) + 1), []
    for length, sequence in zip(lengths, solution, strict=True):
        found.append(used[sequence])
        used[sequence] += length
    return found


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` is a stored table with ``id``, ``piece`` and ``length`` (1 to ``capacity``).
    """
    spark = pieces.sparkSession
    full = pieces.where(F.col("length") == capacity).withColumns(
        {"sequence_id": F.monotonically_increasing_id() * 2 + 1, "offset": F.lit(0).cast("long")}
    )
    partial = pieces.where(F.col("length") < capacity)
    n_blocks = max(1, -(-partial.count() // PIECES_PER_BLOCK))
    in_block = Window.partitionBy("block").orderBy(F.desc("length"), "id", "piece", "start", "ids_crc32")
    # Dealt by row number, so that rows which repeat an id and text do not gather in one block.
    dealt = F.xxhash64(F.monotonically_increasing_id())
    partial = stored(
        partial.withColumn("block", F.pmod(dealt, F.lit(n_blocks)).cast("int")).withColumn(
            "place", F.row_number().over(in_block) - 1
        ),
        "packing",
    )
    islands = (
        partial.groupBy("block")
        .agg(F.array_sort(F.collect_list(F.struct("place", "length"))).alias("pieces"))
        .select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "pieces.length")
        .withColumn("solutions", F.array().cast("array<array<int>>"))
    )

    def run_epoch(epoch: int, islands: DataFrame) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    lengths, solutions = list(map(int, row.length)), [list(map(int, s)) for s in row.solutions]
                    solutions = evolve(lengths, solutions, capacity, hash((epoch, row.block, row.island)))
                    yield pd.DataFrame(
                        {"block": [row.block], "island": [row.island], "length": [lengths], "solutions": [solutions]}
                    )

        # The rows are few and small but take long, so they are not to be merged into few tasks.
        tasks = min(n_blocks * ISLANDS, int(spark.conf.get("spark.sql.shuffle.partitions")))
        return stored(islands.repartition(tasks, "block", "island").mapInPandas(run, islands.schema), "packing")

    islands = run_epoch(0, islands)
    for epoch in range(1, EPOCHS):
        migrants = islands.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("solutions").alias("new"))
        merged = islands.join(migrants, ["block", "island"]).withColumn("solutions", F.concat("solutions", "new")).drop("new")
        islands = run_epoch(epoch, merged)

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                lengths, solution = list(map(int, row.length)), list(map(int, row.solution))
                yield pd.DataFrame(
                    {
                        "block": row.block,
                        "place": range(len(solution)),
                        "sequence": solution,
                        "offset": offsets(lengths, solution),
                    }
                )

    best = islands.groupBy("block").agg(
        F.min_by(F.struct("length", F.col("solutions")[0].alias("solution")), F.array_max(F.col("solutions")[0])).alias("best")
    )
    places = best.select("block", "best.length", "best.solution").mapInPandas(
        settle, "block int, place int, sequence long, offset long"
    )
    packed = partial.join(places, ["block", "place"]).withColumn(
        "sequence_id", (F.shiftleft(F.col("block").cast("long"), 24) + F.col("sequence")) * 2
    )
    columns = [*pieces.columns, "sequence_id", "offset"]
    return full.select(columns).unionByName(packed.select(columns))


def pack_documents(
    docs: DataFrame,
    rank_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: its tokens' place in the document and in a sequence.

    Columns: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset``. ``rank_path`` is a ``.tiktoken`` rank file on the driver. A null text counts as
    empty and is a document of one token. Repeated rows are packed one by one. An empty table
    gives an empty result; further columns are ignored.
    """
    return pack(stored(tokenised_pieces(docs, rank_path, capacity, end_id, id_col, text_col), "packing"), capacity)
