"""Near-duplicate texts by SimHash fingerprints and deletion-variant signatures.

Two 64-bit fingerprints that differ in at most three bits agree in one of their
two halves but for one bit. So each fingerprint is indexed by every half with
one bit left out, 64 signatures in all, and equal signatures give the pairs to
verify. Copies share a fingerprint and are grouped before. Where many different
fingerprints share a signature, they are compared in blocks, and only the links
that connect them are passed on, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import forest, in_blocks, join_counted, whole_groups
from ledgerline.operators.graph import components
from ledgerline.operators.sequence import materialise


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles: each bit is that of more than half of their hashes.

    Words are runs without ASCII white space, A to Z in lower case. Repeated
    shingles count each time. A text with fewer words is one shingle, and one
    without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    last = (ends[shingle - 1 :] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, last)])
    bits = np.zeros(64, np.int64)
    table = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    for first in range(0, len(table), 1 << 16):
        bits += np.unpackbits(table[first : first + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(table)).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """(id, print) per row, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, print bigint")


def signatures() -> Column:
    """All 64 signatures of ``print``: the number of the bit left out, above the rest of the half that it is in."""

    def variants(half: Column, low: int) -> Column:
        bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("bigint"), i - low)
        number = lambda i: F.shiftleft(i.cast("bigint"), 32)
        return F.transform(F.sequence(F.lit(low), F.lit(low + 31)), lambda i: half.bitwiseAND(F.bitwise_not(bit(i))).bitwiseOR(number(i)))

    return F.concat(variants(F.col("print").bitwiseAND(F.lit((1 << 32) - 1)), 0), variants(F.shiftrightunsigned("print", 32), 32))


def near_links(prints: DataFrame, most_bits: int = 3) -> DataFrame:
    """Links (a, b) between different values of ``print`` that connect all within ``most_bits`` bits, at most 3."""
    if not 0 <= most_bits <= 3:
        raise ValueError("one bit left out in one of two halves finds distances of up to 3 bits")
    index = prints.select(F.explode(signatures()).alias("signature"), "print")
    # The index is dealt out once; only the few signatures that fingerprints share go on.
    counted = index.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("signature")))
    shared = materialise(counted.where("_n > 1"), "shared-signatures")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, at in whole_groups(batches, ["signature"]):
            prints, a, b = table["print"].to_numpy(), [], []
            for start, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                own = prints[start:end].view(np.uint64)
                links = start + forest(np.bitwise_count(own[:, None] ^ own[None, :]) <= most_bits)
                a.append(prints[links[:, 0]])
                b.append(prints[links[:, 1]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return in_blocks(shared, ["signature"], "print").mapInArrow(run, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """Per row of ``docs`` its fingerprint and the smallest key that it is linked to, directly or not.

    Texts are linked if their fingerprints differ in at most ``most_bits``
    bits. NULL and empty texts have fingerprint 0 and are linked like any
    others; so are repeated rows. An empty table gives an empty result.
    """
    rows = materialise(fingerprints(docs, key, text, shingle), "fingerprints")
    copies = materialise(rows.groupBy("print").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")), "distinct-fingerprints")
    roots = components(materialise(near_links(copies, most_bits), "near-fingerprints"))
    linked = materialise(copies.join(roots.withColumnRenamed("node", "print"), "print"), "linked-fingerprints")
    classes = materialise(linked.groupBy("root").agg(F.min("least").alias("component"), F.count(F.lit(1)).alias("n")), "fingerprint-classes")
    named = join_counted(linked.select("root", "print", F.col("n").alias("rows")), classes, "root").select("print", "component", F.col("rows").alias("n"))
    alone = copies.join(linked, "print", "left_anti").select("print", F.col("least").alias("component"), "n")
    found = join_counted(rows, materialise(named.union(alone), "fingerprint-components"), "print")
    return found.select(F.col("id").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))
