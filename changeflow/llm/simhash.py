"""Near-duplicate documents by SimHash fingerprints, searched with pivot distances."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.components import connected_components
from changeflow.llm.texts import map_texts, stored

HASH_SEED = 42
PIVOTS = 16
#: Shingles whose bits are held unpacked at once, so a very long text needs little memory.
SHINGLE_BLOCK = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed integer.

    A-Z are lower-cased, words are runs without ASCII white space, and every
    shingle counts as often as it occurs.  A text with fewer words than a
    shingle is one shingle; a text without words (or null) has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for start in range(0, total, SHINGLE_BLOCK):
        part = words[start:start + SHINGLE_BLOCK + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(df: DataFrame, text: str = "text", shingle_words: int = 3,
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (bigint), the SimHash of the whole text."""
    return map_texts(df, text, {"fingerprint": "bigint"},
                     lambda texts: [[text_fingerprint(t, shingle_words) for t in texts]], keep)


def pivot_table(values: np.ndarray) -> np.ndarray:
    """Hamming distances of fingerprints to the reference fingerprints, one row per reference."""
    pivots = np.array([xxhash.xxh64_intdigest(str(i), HASH_SEED) for i in range(PIVOTS)], np.uint64)
    return np.bitwise_count(values[None, :] ^ pivots[:, None]).astype(np.int8)


def close_pairs(block: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of one block whose fingerprints differ in at most ``distance`` bits.

    Hamming distance is a metric, so two close fingerprints are about equally
    far from any reference.  Rows are ordered by the first reference and
    compared with the following ones while that coordinate allows it; the
    largest difference over all references discards most of those pairs, and
    the bits of the survivors are compared.
    """
    table = pivot_table(values)
    order = np.lexsort((table[0], block))
    block, values, table = block[order], values[order], table[:, order]
    left, right = [], []
    near, step = np.arange(len(values)), 1
    while len(near):
        near = near[near + step < len(values)]
        other = near + step
        within = (block[near] == block[other]) & (table[0, other] - table[0, near] <= distance)
        near, other = near[within], other[within]
        kept = np.abs(table[:, near] - table[:, other]).max(axis=0, initial=0) <= distance
        a, b = near[kept], other[kept]
        same = np.bitwise_count(values[a] ^ values[b]) <= distance
        left.append(order[a[same]])
        right.append(order[b[same]])
        step += 1
    return np.concatenate(left or [[]]).astype(np.int64), np.concatenate(right or [[]]).astype(np.int64)


def _chained(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """The least position that each of ``size`` rows reaches over the pairs."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _links(distance: int):
    """Links within blocks: one to the first row that a row is connected to, never all pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            key, bits = (table.column(i).to_numpy() for i in (0, 1))
            # The last block may go on in the next batch.
            change = np.flatnonzero((key[1:] != key[:-1]) | (bits[1:] != bits[:-1])) + 1
            cut = int(change[-1]) if len(change) else 0
            held = table.slice(cut)
            if cut:
                yield linked(table.slice(0, cut))
        if held is not None and held.num_rows:
            yield linked(held)

    def linked(table: pa.Table) -> pa.RecordBatch:
        key, bits, values, rep = (table.column(i).to_numpy() for i in range(4))
        block = np.cumsum(np.r_[False, (key[1:] != key[:-1]) | (bits[1:] != bits[:-1])])
        left, right = close_pairs(block, values.view(np.uint64), distance)
        first = _chained(left, right, len(rep))
        moved = np.flatnonzero(first != np.arange(len(rep)))
        return pa.RecordBatch.from_arrays([pa.array(rep[moved]), pa.array(rep[first[moved]])], ["src", "dst"])

    return run


def fingerprint_links(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """Links (src, dst) that connect all fingerprints within ``distance`` bits.

    ``distinct`` has one row per ``fingerprint`` with a ``representative``.
    The 64 bits are cut into ``distance + 4`` segments.  Two close fingerprints
    agree in four of them at least, so they meet in the block of such a choice
    of four; within blocks, pivot distances find the close pairs.
    """
    cuts = [round(64 * i / (distance + 4)) for i in range(distance + 5)]
    segments = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(c) for c in combinations(segments, 4)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])
    rows = distinct.select(F.explode(keys).alias("k"), "fingerprint", "representative")
    rows = rows.select("k.choice", "k.bits", "fingerprint", "representative")
    rows = rows.repartition("choice", "bits").sortWithinPartitions("choice", "bits")
    return rows.mapInArrow(_links(distance), "src bigint, dst bigint")


def near_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text",
                    shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked at ``distance`` or fewer differing bits.

    Returns one row per input row: ``id``, ``fingerprint`` (bigint) and
    ``component_id``, the least id reachable over such links, the row's own
    included.  Texts without words have fingerprint 0 and are linked like any
    other.  Rows with a null id get the group of their fingerprint, or null if
    no row in it has an id; rows that share an id count as one document.
    """
    source = df.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    marked = stored(fingerprints(source, "text", shingle_words, keep=["id"]), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("representative")), "distinct")
    groups = connected_components(fingerprint_links(distinct.where("representative is not null"), distance))
    named = (distinct.join(groups, distinct.representative == groups.node, "left")
             .select("fingerprint", F.coalesce("component", "representative").alias("component_id")))
    return marked.join(named, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")


def drop_near_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text",
                         shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Keep one row of each group: the one with the group's least id.

    All columns stay.  Rows with a null id are kept; of rows that share an id,
    all stay or go together.
    """
    found = near_duplicates(df, id, text, shingle_words, distance)
    copies = found.where(F.col(id) != F.col("component_id")).select(F.col(id).alias("_copy")).distinct()
    return df.join(copies, df[id] == copies["_copy"], "left_anti")
