"""Near duplicates by SimHash fingerprints and pivot distance tables.

A fingerprint sums up a text's word shingles in 64 bits; texts whose fingerprints differ in
few bits are near duplicates. Candidates come from tables of Hamming distances to reference
fingerprints (pivots). The 64 bits are cut into blocks. Two fingerprints that differ in at
most ``max_bits`` bits agree on all but ``max_bits`` blocks, so in at least one choice of the
other blocks their distances to every pivot, taken over those blocks only, are the same. One
table per choice holds these distances as its key. Fingerprints that share a key are then
compared: pairs whose distances to the full pivots differ by more than ``max_bits`` are
discarded, and the rest are verified bit by bit.

Equal fingerprints are one row throughout, and a group's links form a tree instead of all its
pairs, so a large group of copies costs no more than its number of texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastle.llm.common import per_text, stored, text_rows
from forecastle.llm.components import connected_components

SEED = 42
# Reference fingerprints. Distances over up to 64 bits take 7 bits, so 8 fill a table's key.
PIVOTS = [xxhash.xxh64_intdigest(f"pivot {i}", SEED) for i in range(8)]
# Runs of equal keys up to this length compare all their members with each other.
SMALL_RUN = 64
# Fingerprint variants that the search of a longer run holds at once.
VARIANTS_AT_ONCE = 8_000_000


def fingerprint(text: str, words_per_shingle: int) -> int:
    """SimHash of a text: a bit is set if it is set in over half of its shingles' hashes.

    Letters A-Z count as lower case and words end at ASCII white space. A text with fewer
    words than a shingle is hashed whole; one without words has the fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) <= words_per_shingle:
        shingles: Iterator[bytes] = iter((b" ".join(words),))
        count = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle)), strict=False))
        count = len(words) - words_per_shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), "<u8", count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, 65536):
        bits = np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """One row per input row: ``id`` and ``fingerprint``, the 64 bits as a signed long."""

    def compute(texts: list[str]) -> dict[str, pa.Array]:
        values = np.array([fingerprint(text, words_per_shingle) for text in texts], np.uint64)
        return {"fingerprint": pa.array(values.view(np.int64))}

    return per_text(text_rows(docs, id_col, text_col), "fingerprint long", compute)


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def table_keys(value: Column, max_bits: int) -> Column:
    """The keys of a fingerprint in every pivot distance table, as an array of structs."""
    n_blocks = max_bits + 3
    edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    keys = []
    for table, chosen in enumerate(itertools.combinations(blocks, n_blocks - max_bits)):
        mask = F.lit(signed(sum(chosen)))
        distances = F.lit(0).cast("long")
        for i, pivot in enumerate(PIVOTS):
            distance = F.bit_count(value.bitwiseXOR(F.lit(signed(pivot))).bitwiseAND(mask)).cast("long")
            distances = distances.bitwiseOR(F.shiftleft(distance, 7 * i))
        keys.append(F.struct(F.lit(table).alias("table"), distances.alias("distances")))
    return F.array(*keys)


def close_pairs(values: np.ndarray, runs: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints among short runs; ``runs`` numbers each value's run."""
    to_pivots = np.stack([np.bitwise_count(values ^ np.uint64(p)) for p in PIVOTS], axis=1).astype(np.int8)
    left, right = [], []
    for step in range(1, SMALL_RUN):
        a = np.flatnonzero(runs[:-step] == runs[step:]) if len(runs) > step else []
        if not len(a):
            break
        a = a[np.abs(to_pivots[a] - to_pivots[a + step]).max(axis=1) <= max_bits]
        a = a[np.bitwise_count(values[a] ^ values[a + step]) <= max_bits]
        left.append(a)
        right.append(a + step)
    none = np.empty(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def ball(values: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Each value with up to ``radius`` of its 64 bits flipped, one choice of bits at a time."""
    for r in range(radius + 1):
        for bits in itertools.combinations(range(64), r):
            yield values ^ np.uint64(sum(1 << b for b in bits))


def links_of_long_run(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the values that differ in at most ``max_bits`` bits, without comparing all pairs.

    Values that close share a variant: one flips up to half of the bits, rounded down, the
    other the rest. All owners of a variant are close to each other, so a chain connects them.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    n_variants = sum(1 for _ in ball(values[:0], near))
    passes = -(-n_variants * len(values) // VARIANTS_AT_ONCE)
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for part in range(passes):  # each pass takes the variants of one remainder
        found = [(v[k], k) for v in ball(values, near) for k in [np.flatnonzero(v % np.uint64(passes) == part)]]
        variants, owners = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(variants, kind="stable")
        variants, owners = variants[order], owners[order]
        same = np.flatnonzero(variants[1:] == variants[:-1])
        left.append(owners[same])
        right.append(owners[same + 1])
        for flipped in ball(values, far) if far > near and len(variants) else ():
            at = np.minimum(np.searchsorted(variants, flipped), len(variants) - 1)
            hit = np.flatnonzero(variants[at] == flipped)
            left.append(hit)
            right.append(owners[at[hit]])
    return np.concatenate(left), np.concatenate(right)


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest member of each group of linked nodes, beside each of its other members."""
    nodes, position = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = position[: len(left)], position[len(left) :]
    label = np.arange(len(nodes))
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        for end in (a, b):
            np.minimum.at(label, before[end], low)
            np.minimum.at(label, end, low)
        label = label[label]
        if (label == before).all():
            break
    other = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[label[other]], nodes[other]


def link_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links between rows of ``distinct`` (``node``, ``fingerprint``) that are close enough.

    The links (``a``, ``b``) connect what the close pairs connect, with at most one link per
    row, table and task.
    """

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: pd.DataFrame | None = None
        for batch in itertools.chain(batches, [None]):
            parts = [x for x in (rest, batch) if x is not None and len(x)]
            if not parts:
                continue
            rows = pd.concat(parts)
            keys = rows[["table", "distances"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            if batch is not None:  # the last run may go on in the next batch
                rest, rows = rows.iloc[starts[-1] :], rows.iloc[: starts[-1]]
                starts = starts[:-1]
            if not len(starts):
                continue
            nodes, values = rows["node"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
            sizes = np.diff(np.r_[starts, len(rows)])
            run = np.repeat(np.arange(len(starts)), sizes)
            short = np.flatnonzero((sizes[run] > 1) & (sizes[run] <= SMALL_RUN))
            a, b = close_pairs(values[short], run[short], max_bits)
            left, right = [nodes[short[a]]], [nodes[short[b]]]
            for k in np.flatnonzero(sizes > SMALL_RUN):
                own = slice(starts[k], starts[k] + sizes[k])
                a, b = links_of_long_run(values[own], max_bits)
                left.append(nodes[own][a])
                right.append(nodes[own][b])
            a, b = spanning_links(np.concatenate(left), np.concatenate(right))
            yield pd.DataFrame({"a": a, "b": b})

    return (
        distinct.select("node", "fingerprint", F.explode(table_keys(F.col("fingerprint"), max_bits)).alias("key"))
        .select("key.table", "key.distances", "node", "fingerprint")
        .repartition("table", "distances")
        .sortWithinPartitions("table", "distances")
        .mapInPandas(link, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_shingle: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """One row per input row: ``id``, ``fingerprint`` and ``component_id``.

    Rows are linked if their fingerprints differ in at most ``max_bits`` bits (0 to 4), and
    ``component_id`` is the smallest id that can be reached over links. Texts without words,
    null ones included, have the fingerprint zero and are linked like any other. Ids must be
    whole numbers; rows with a null id are left out. Rows that repeat an id each get a row.
    An empty table gives an empty result; further columns are ignored.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4")
    prints = stored(fingerprints(docs.where(F.col(id_col).isNotNull()), id_col, text_col, words_per_shingle), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").cast("long").alias("node")), "simhash")
    components = connected_components(link_fingerprints(distinct, max_bits))
    of_print = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(of_print, "fingerprint").select("id", "fingerprint", "component_id")
