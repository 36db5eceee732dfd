"""Near-duplicate texts by SimHash fingerprints, found by meeting in the middle.

A fingerprint has 64 bits, taken by majority over the hashes of a text's word shingles.
Two fingerprints that differ in at most 2r bits have a value between them that differs
from either in at most r.  So every fingerprint emits all its variants within r bits, and
fingerprints that share a variant are linked.

There are 2,081 variants for r = 2, too many to shuffle one by one.  They are dealt out by
their leading bits: a fingerprint goes to each group of variants it can reach, once, and
makes its variants of that group there.  Equal fingerprints are compared as one.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar.llm.blocks import distinct
from revstar.llm.components import connected_components, spanning_links, stored
from revstar.llm.words import find_words, text_slices

SEED = 42
GROUP_VARIANTS = 2_000_000  # variants that a task makes at a time, about


def fingerprints(texts: pa.ChunkedArray, shingle: int) -> np.ndarray:
    """The fingerprint of each text: bit i is set if it is set in over half the hashes."""
    found = [np.zeros(0, np.uint64)]
    for _, _, data, offsets in text_slices(texts):
        words = find_words(data, offsets, lower=True).joined()
        counts = words.counts()
        # A text with fewer words than a shingle has one, of all its words.
        many = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
        firsts = np.cumsum(many) - many
        starts = np.arange(many.sum()) + np.repeat(words.first[:-1] - firsts, many)
        lasts = np.minimum(starts + shingle, np.repeat(words.first[1:], many)) - 1
        held, digest = words.data.tobytes(), xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(held[a:b], SEED) for a, b in
                              zip(words.starts[starts].tolist(), words.ends[lasts].tolist())),
                             dtype=np.uint64, count=len(starts))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = np.zeros(len(counts), dtype=np.uint64)
        full = np.flatnonzero(many)
        if len(full):
            sums = np.add.reduceat(bits, firsts[full], axis=0, dtype=np.int32)
            own[full] = np.packbits(2 * sums > many[full, None], axis=1, bitorder="little").view(np.uint64).ravel()
        found.append(own)
    return np.concatenate(found)


def flips(bits: range, radius: int) -> np.ndarray:
    """Every mask that flips exactly ``radius`` of these bits."""
    return np.array([sum(1 << i for i in some) for some in combinations(bits, radius)], dtype=np.uint64)


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``distance`` bits apart.

    ``prints`` has one column ``print`` of distinct fingerprints as signed longs.  Fingerprints
    that share a variant are each linked to one of them, not to one another.

    With an odd distance of 2r - 1, two that are r bits from a variant may be one bit too far
    apart.  So all are linked to one that is at most r - 1 bits from it, which is near to each;
    any two near fingerprints share a variant that is so close to one of them.
    """
    radius = (distance + 1) // 2
    total = prints.count() * sum(comb(64, r) for r in range(radius + 1))
    lead = max(4, min(24, int(np.ceil(np.log2(max(total, 1) / GROUP_VARIANTS + 1)))))
    lead = max(lead, int(np.ceil(np.log2(4 * int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))))))
    tail = 64 - lead

    def deal(batches):
        masks = np.concatenate([flips(range(tail, 64), r) for r in range(radius + 1)])
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            groups = ((own[:, None] ^ masks) >> np.uint64(tail)).ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(groups.astype(np.int32)), pa.array(np.repeat(own, len(masks)).view(np.int64))],
                names=["lead", "print"])

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        own = table["print"].to_numpy().view(np.uint64)
        lead_bits = np.uint64(key[0].as_py() << tail)
        used = np.bitwise_count((own ^ lead_bits) >> np.uint64(tail))
        variants, makers = [], []
        for left in range(radius + 1):
            reach = own[used <= radius - left]
            moved = (reach & np.uint64((1 << tail) - 1)) | lead_bits
            masks = flips(range(tail), left)
            variants.append((moved[:, None] ^ masks).ravel())
            makers.append(np.repeat(reach, len(masks)))
        variants, makers = np.concatenate(variants), np.concatenate(makers)
        met = np.sort(variants)
        met = met[1:][met[1:] == met[:-1]]  # the few variants made more than once
        at = np.minimum(np.searchsorted(met, variants), max(len(met) - 1, 0))
        shared = met[at] == variants if len(met) else np.zeros(len(variants), dtype=np.bool_)
        variants, makers = variants[shared], makers[shared]
        far = np.bitwise_count(variants ^ makers) > distance - radius
        order = np.lexsort((makers, far, variants))
        variants, makers = variants[order], makers[order]
        firsts = distinct(variants)
        hubs = np.repeat(makers[firsts], np.diff(np.append(firsts, len(variants)))) if len(firsts) else makers
        near = (hubs != makers) & (np.bitwise_count(hubs ^ makers) <= distance)
        a, b = spanning_links(hubs[near], makers[near])
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (prints.mapInArrow(deal, "lead int, print long").groupBy("lead")
            .applyInArrow(meet, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint every text and name its group of near-duplicates.

    Returns a row per input row: ``id``, ``fingerprint`` (a signed long) and ``component_id``,
    the smallest id reachable over links between fingerprints that differ in at most
    ``distance`` bits.  Letters A-Z are read as a-z.  Null and empty texts have fingerprint 0
    and link like others; repeated rows each come back.  A null id is never a group's name
    unless the group has no other id.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(fingerprints(pa.chunked_array([batch.column(1)]), shingle).view(np.int64))],
                names=["id", "fingerprint"])

    own = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                 .mapInArrow(scan, f"id {id_type}, fingerprint long"), "fingerprints")
    groups = stored(own.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "groups")
    parts = connected_components(near_links(groups.select(F.col("fingerprint").alias("print")), distance))
    # Groups of equal fingerprints that are linked take the smallest id of all.
    part = F.coalesce("component", "fingerprint")
    named = groups.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("part", part)
    least = stored(named.groupBy("part").agg(F.min("first_id").alias("component_id")), "names")
    names = stored(named.join(least, "part").select("fingerprint", "component_id"), "members")
    return own.join(names, "fingerprint").select("id", "fingerprint", "component_id")


def document_groups(spark, source_dir: str) -> DataFrame:
    """Fingerprint of each document in hexadecimal, and the near-duplicate group it belongs to."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicates(docs, "doc_id", "text").select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")
