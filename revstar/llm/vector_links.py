"""Near-duplicate vectors by cross-polytope hashing.

A table rotates a vector pseudorandomly (three rounds of sign flips and a fast Hadamard
transform) and takes the nearest corner of the cross-polytope, that is the coordinate of
largest size and its sign; three such corners name a bucket.  A vector also enters the
buckets in which one corner is its second best (multiprobe).  Two vectors at cosine 0.98
miss each other in one table with probability 0.13, and in all eight with about 1e-7.

Whatever meets in a bucket is verified by cosine in double precision.  Equal vectors are
hashed once, with their number.  Links found join vectors into components; how many links
a vector has is then counted within its component, block by block, so no list of pairs
is ever written.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revstar.llm.components import connected_components, spanning_links, stored
from revstar.llm.words import mix

TABLES, CORNERS = 8, 3
CELL_ROWS = 1024  # vectors of one group that a task compares with as many others
TASK_ROWS = 16384  # rows of cells that a task is given, with a vector each


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Rows of doubles, scaled to length 1."""
    rows = np.stack([np.frombuffer(x.as_py(), dtype=np.float64) for x in vectors])
    return rows / np.sqrt((rows * rows).sum(axis=1))[:, None]


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, whose length is a power of two."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        rows = rows.reshape(len(pairs), size)
        half *= 2
    return rows


def bucket_keys(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Keys of all buckets each row enters: a column for each table and probe."""
    size = 1 << max(1, int(np.ceil(np.log2(rows.shape[1]))))
    rows = np.pad(rows, ((0, 0), (0, size - rows.shape[1])))
    signs = np.random.default_rng(7)
    keys = []
    for table in range(TABLES):
        best = []
        for _ in range(CORNERS):
            turned = rows
            for _ in range(3):
                turned = hadamard(turned * signs.choice([-1.0, 1.0], size=size))
            top = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            best.append(2 * top + (np.take_along_axis(turned, top, axis=1) > 0))
        for second in [None, *range(CORNERS)]:
            key = mix(labels.astype(np.uint64) * np.uint64(2 * TABLES) + np.uint64(table))
            for corner, found in enumerate(best):
                key = mix(key + found[:, int(corner == second)].astype(np.uint64))
            keys.append(key)
    return np.stack(keys, axis=1)


def in_cells(rows: DataFrame, group: str, node: str) -> DataFrame:
    """Deal the rows of each group into cells, so that every two of them meet in a cell.

    A group of up to ``CELL_ROWS`` is one cell.  A larger one is cut into chunks, and each
    two chunks make a cell, so no task compares a whole group however large it is.  Groups
    of one row are left out.  Adds ``cell``, ``chunk``, which is -1 where a chunk meets itself, and
    ``part``: whole cells that one task takes, about ``TASK_ROWS`` rows at any size of the input.
    """
    chunks = F.ceil(F.col("size") / CELL_ROWS).cast("int")
    sizes = stored(rows.groupBy(group).agg(F.count("*").alias("size")).where("size > 1"), "sizes")
    total = sizes.agg(F.sum(F.col("size") * chunks)).first()[0] or 0
    parts = max(4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // TASK_ROWS))
    own, other = F.pmod(F.xxhash64(node), F.col("chunks")).cast("int"), F.col("other")
    return (rows.join(sizes.withColumn("chunks", chunks), group)
            .withColumn("chunk", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .select(node, F.when(F.col("chunk") == other, -1).otherwise(F.col("chunk")).alias("chunk"),
                    F.xxhash64(group, F.least("chunk", other), F.greatest("chunk", other)).alias("cell"))
            .withColumn("part", F.pmod("cell", F.lit(parts))))


def compared(cells: DataFrame, vectors: DataFrame, work, schema: str) -> DataFrame:
    """Give ``work`` the rows of each cell: nodes, chunks, copies and unit vectors."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        cell = table["cell"].to_numpy()
        cuts = np.append(np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), len(cell))
        node, chunk, copies = (table[c].to_numpy() for c in ("node", "chunk", "copies"))
        found = [work(node[a:b], chunk[a:b], copies[a:b], unit_rows(table["vector"][a:b]))
                 for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1]
        names = [x.split()[0] for x in schema.split(", ")]
        return pa.table({x: np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)])
                         for i, x in enumerate(names)})

    return cells.join(vectors.select("node", "copies", "vector"), "node").groupBy("part").applyInArrow(run, schema)


def link_vectors(vectors: DataFrame, id_col: str, vector_col: str, label: Column, least: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    Returns a row per input row: ``id``, ``n_links`` (other rows linked to it directly),
    ``component_id`` (the smallest id reachable over links) and ``kept`` (whether that is its
    own).  Rows without a label, and vectors that are null, empty, zero or hold a null or a
    number that isn't finite, link with nothing.  Vectors of different lengths don't link.
    Repeated rows are linked like other equal vectors.
    """
    doubles = F.col(vector_col).cast("array<double>")
    sound = (F.size(doubles) > 0) & F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x)
                                             & (F.abs(x) < float("inf"))) & F.exists(doubles, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), label.alias("label"), doubles.alias("values"),
                          F.coalesce(sound & label.isNotNull(), F.lit(False)).alias("sound"))
    apart = rows.where("not sound").select("id", F.lit(0).cast("long").alias("n_links"),
                                           F.col("id").alias("component_id"))
    same = ["label", "values"]
    kinds = stored(rows.where("sound").groupBy(*same).agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
                   .withColumn("node", F.monotonically_increasing_id()), "kinds")

    def scan(batches):
        for batch in batches:
            held = [np.asarray(x.as_py()).tobytes() for x in batch["values"]]
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["copies"], pa.array(held, pa.binary()), batch["group"]],
                names=["node", "copies", "vector", "group"])

    # Vectors of different lengths are kept apart like those of different labels.
    plain = stored(kinds.select("node", "copies", "values", F.xxhash64("label", F.size("values")).alias("group"))
                   .mapInArrow(scan, "node long, copies long, vector binary, group long"), "vectors")

    def hashed(batches):
        for batch in batches:
            lengths = np.array([len(x.as_py()) for x in batch["vector"]])
            for length in np.unique(lengths):
                own = batch.filter(pa.array(lengths == length))
                keys = bucket_keys(unit_rows(own["vector"]), own["group"].to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own["node"].to_numpy(), keys.shape[1])), pa.array(keys.ravel().view(np.int64))],
                    names=["node", "bucket"])

    def links(node, chunk, copies, unit):
        a, b = np.nonzero(np.triu(unit @ unit.T >= least, 1))
        return spanning_links(node[a], node[b])

    def counts(node, chunk, copies, unit):
        near = unit @ unit.T >= least
        np.fill_diagonal(near, False)
        if chunk[0] >= 0:
            near &= chunk[:, None] != chunk
        return node, near @ copies

    buckets = stored(plain.mapInArrow(hashed, "node long, bucket long"), "buckets")
    joined = connected_components(compared(in_cells(buckets, "bucket", "node"), plain, links, "a long, b long"))
    joined = stored(joined, "components")
    near = (compared(in_cells(joined, "component", "node"), plain, counts, "node long, n long")
            .groupBy("node").agg(F.sum("n").alias("n")))
    own = kinds.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = stored(own.groupBy("component").agg(F.min("first_id").alias("component_id")), "names")
    facts = stored(own.join(names, "component").join(near, "node", "left")
                   .select(*same, "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
                   "facts")
    linked = rows.where("sound").join(facts, same).select("id", "n_links", "component_id")
    return linked.unionByName(apart).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, within each label."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return link_vectors(vectors, "vec_id", "embedding", F.col("label")).withColumnRenamed("id", "vec_id")
