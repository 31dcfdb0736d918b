"""Near-duplicate documents found by SetSketch registers and confirmed on full shingle sets.

1. Every document becomes the set of its distinct five-word shingles, and the set a
   sketch: each register holds the exponentially spaced, truncated minimum of one hash
   function over the set, so similar sets agree in many registers. Documents with
   equal sets form one class, known by a 64-bit hash of the set.
2. Groups of registers are bands. Classes that agree in a band meet in a bucket. There
   the likelihood of all their registers together tells whether a similarity near the
   limit is plausible; other pairs end here, inside the task that compares them.
3. The shingle sets of the remaining pairs are compared in full. First buckets are cut
   into small cells, and each class is compared with its most similar partners there,
   which joins most groups. Then only pairs between different groups can still matter.
   All of them are compared: a large bucket becomes a grid of cells in which its rows
   meet those outside its largest group, so that many tasks share the work.
4. Connected components of the confirmed links give every document its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.staging import stage
from dimforge.llm.words import WORD
from dimforge.operators.components import component_of
from dimforge.sources.tables import read_table

WORDS = 5
SIMILAR_PERCENT = 85
REGISTERS = 512
BAND = 4
BANDS = 16
#: Each register value stands for hashes this many times smaller than the one before.
BASE = 1.1
OFFSET = 17
#: Standard deviations below the limit at which the estimate still sends a pair to the full comparison.
MARGIN = 4.0
FIRST_PARTNERS = 3
#: Rows of a bucket that are compared with one another in the first pass, and on each side of a cell in the second.
FIRST_CELL = 256
CELL = 1024
_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 1 << 31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, REGISTERS, np.uint32)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles; a shorter text is one shingle, one without words none.

    ``bytes.lower`` and ``bytes.split`` change A-Z only and part words at ASCII white space only.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.array([xxhash.xxh3_64_intdigest(t) for t in tokens], np.uint64)
    width = min(WORDS, len(hashes))
    keys = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        keys = (keys ^ hashes[k:len(hashes) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return np.unique(keys)


def sketch(keys: np.ndarray) -> np.ndarray:
    """One byte for each register; sketches of parts merge by their maximum."""
    low = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    short = (keys >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 128):
        hashes = short[start:start + 128, None] * _FACTORS
        hashes += _SHIFTS
        np.minimum(low, hashes.min(axis=0), out=low)
    exponential = -np.log1p(-(low + 0.5) / 2.0**32)
    return np.clip(np.floor(OFFSET - np.log(exponential) / np.log(BASE)), 0, 255).astype(np.uint8)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t.as_py()) for t in batch["text"]]
        rows = [sketch(s) if len(s) else np.zeros(REGISTERS, np.uint8) for s in sets]
        yield pa.RecordBatch.from_pydict({
            "id": batch["id"], "row": batch["row"], "n": pa.array([len(s) for s in sets], pa.int64()),
            "node": pa.array(np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)),
            "registers": pa.array([r.tobytes() for r in rows], pa.binary())})


def _plausible(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, limit: float) -> np.ndarray:
    """Whether the likeliest similarity, given the registers of both sets together and their sizes, is over ``limit``.

    The log-likelihood of the similarity is concave, so the sign of its slope at
    ``limit`` tells on which side the maximum lies.
    """
    u = size_a / (size_a + size_b)
    shrink, scale = (BASE - 1) / BASE, np.log(BASE)
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    x, y = np.maximum(u - (1 - u) * limit, 1e-9), np.maximum((1 - u) - u * limit, 1e-9)
    p, q = -np.log1p(-shrink * x) / scale, -np.log1p(-shrink * y) / scale
    dp = -(1 - u) * shrink / scale / (1 - shrink * x)
    dq = -u * shrink / scale / (1 - shrink * y)
    equal = a.shape[1] - above - below
    return above * dp / p + below * dq / q - equal * (dp + dq) / (1 - p - q) > 0


SCHEMA = pa.schema([("cell", pa.int64()), ("bucket", pa.int64()), ("side", pa.int32()), ("node", pa.int64()), ("group", pa.int64()),
                    ("n", pa.int64()), ("registers", pa.binary())])


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that hold every cell whole; rows come sorted by cell."""
    rest = pa.Table.from_batches([], SCHEMA)
    for batch in batches:
        rows = pa.concat_tables([rest, pa.Table.from_batches([batch]).cast(SCHEMA)])
        cell = rows["cell"].to_numpy()
        cut = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
        if cut:
            yield rows.slice(0, cut)
        rest = rows.slice(cut)
    yield rest


def _candidates(batches: Iterator[pa.RecordBatch], percent: int, best: int | None) -> Iterator[pa.RecordBatch]:
    """Plausible pairs of different groups that share a cell, and in how many registers they agree; rows come sorted by cell and node.

    With ``best``, only that many of the most similar partners before a row in its
    cell; else all of them. Rows of one side, unless it is 0, are not compared.
    """
    similar = percent / 100
    limit = similar - MARGIN * (similar * (1 - similar) / REGISTERS) ** 0.5
    for rows in _whole_cells(batches):
        cell, bucket, side, node, group, size = (rows[c].to_numpy() for c in SCHEMA.names[:-1])
        registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
        partner = np.zeros((len(cell), best or 0), np.int64)
        likeness = np.full(partner.shape, -1)
        left = np.arange(len(cell) - 1)
        for step in range(1, len(cell)):
            # Rows whose cell reaches ``step`` places further on; ever fewer remain.
            left = left[left + step < len(cell)]
            left = left[cell[left] == cell[left + step]]
            if not len(left):
                break
            for a in np.array_split(left, len(left) // 10_000 + 1):
                b = a + step
                fits = (group[a] != group[b]) & ((side[a] == 0) | (side[a] != side[b])) & (
                    np.minimum(size[a], size[b]) * 100 >= percent * np.maximum(size[a], size[b]))
                a, b = a[fits], b[fits]
                same = registers[a] == registers[b]
                # A pair counts in the first of the bands that it shares, unless partners are ranked.
                first = same[:, :BANDS * BAND].reshape(-1, BANDS, BAND).all(axis=2).argmax(axis=1) == bucket[a] >> 32
                first |= best is not None
                a, b, alike = a[first], b[first], same[first].sum(axis=1)
                good = _plausible(registers[a], registers[b], size[a], size[b], limit)
                a, b, alike = a[good], b[good], alike[good]
                if best is None:
                    yield pa.RecordBatch.from_pydict({"a": np.minimum(node[a], node[b]), "b": np.maximum(node[a], node[b]), "alike": alike})
                else:
                    worst = likeness[b].argmin(axis=1)
                    better = alike > likeness[b, worst]
                    a, b, worst, alike = a[better], b[better], worst[better], alike[better]
                    partner[b, worst], likeness[b, worst] = node[a], alike
        if best is not None:
            b, place = np.nonzero(likeness >= 0)
            yield pa.RecordBatch.from_pydict({"a": partner[b, place], "b": node[b], "alike": likeness[b, place]})


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    last, first = None, None
    for batch in batches:
        keep = []
        for a, x, y in zip(batch["a"].to_pylist(), batch["text_a"], batch["text_b"]):
            if a != last:
                last, first = a, shingles(x.as_py())
            second = shingles(y.as_py())
            both = len(np.intersect1d(first, second, assume_unique=True))
            keep.append(100 * both >= percent * (len(first) + len(second) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verify(pairs: DataFrame, owners: DataFrame, source: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough; ``owners`` tells the ``row`` of ``source`` that stands for a node."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(owners, "node")
    texts = stage(source.select("row", "text").join(wanted, "row").select("node", "text").dropDuplicates(["node"]), "duplicate-texts")
    first = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    both = first.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return stage(both.select("a", "b", "text_a", "text_b").mapInArrow(
        partial(_confirmed, percent=percent), "a long, b long"), "duplicate-links")


def _first_cells(members: DataFrame) -> DataFrame:
    """Members of buckets with a cell each; large buckets are cut into many."""
    part = F.pmod(F.xxhash64("node", "bucket"), F.ceil(F.col("rows") / FIRST_CELL))
    return members.select("node", F.col("node").alias("group"), "bucket", F.xxhash64("bucket", part).alias("cell"), F.lit(0).alias("side"))


def _grid_cells(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of buckets that hold several groups, so placed that all rows of different groups share a cell.

    A large bucket has a row of cells for each part of its members and a column for each part of those
    outside its largest group. The former stand on side 1 of all cells of their row, the latter on side 2 of their column.
    """
    grouped = stage(members.select("node", "bucket").join(groups, "node"), "duplicate-members-grouped")
    sizes = grouped.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("rows"))
    buckets = stage(sizes.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("rows").alias("rows"), F.max(F.struct("rows", "group")).alias("largest")).where("groups > 1").select(
        "bucket", F.col("largest.group").alias("main"), F.ceil(F.col("rows") / CELL).alias("height"),
        F.ceil((F.col("rows") - F.col("largest.rows")) / CELL).alias("width")), "duplicate-mixed-buckets")
    rows = grouped.join(buckets, "bucket")
    part = lambda parts: F.pmod(F.xxhash64("node"), F.col(parts)).cast("int")
    along = lambda parts: F.sequence(F.lit(0), (F.col(parts) - 1).cast("int"))
    cell = lambda side, x, y: F.struct(F.lit(side).alias("side"), F.xxhash64("bucket", x, y).alias("cell"))
    low, high = F.transform(along("width"), lambda y: cell(1, part("height"), y)), F.transform(along("height"), lambda x: cell(2, x, part("width")))
    cells = F.when(F.col("height") == 1, F.array(cell(0, F.lit(0), F.lit(0)))).when(F.col("group") == F.col("main"), low).otherwise(F.concat(low, high))
    return rows.select("node", "group", "bucket", F.explode(cells).alias("at")).select("node", "group", "bucket", "at.*")


def _row(id: str, text: str) -> Column:
    """What tells a document from others: a hash of id and text."""
    return F.when(F.col(id).isNotNull(), F.xxhash64(id, text))


def _grouped(docs: DataFrame, id: str, text: str, percent: int) -> DataFrame:
    """``id``, ``row``, ``n`` and ``component`` of every document; the component is NULL without an id or words."""
    source = docs.select(F.col(id).alias("id"), _row(id, text).alias("row"), F.col(text).alias("text"))
    sketches = stage(source.mapInArrow(_sketched, source.select("id", "row").schema.add("n", "long").add("node", "long").add("registers", "binary")),
                     "duplicate-sketches")
    present = sketches.where("n > 0 and row is not null")
    classes = stage(present.groupBy("node").agg(F.min(F.struct("row", "n", "registers")).alias("c")).select(
        "node", "c.*"), "duplicate-classes")

    # A band's number and its registers, one byte each, make the bucket's key.
    value = lambda i: F.conv(F.hex(F.substring("registers", 1 + i * BAND, BAND)), 16, 10).cast("long")
    keys = F.explode(F.array(*(F.lit(i << 32) + value(i) for i in range(BANDS)))).alias("bucket")
    shared = stage(classes.select(keys).groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1"), "duplicate-buckets")
    members = stage(classes.select("node", keys).join(shared, "bucket"), "duplicate-members")
    owners = classes.select("node", "row")

    def candidates(placed: DataFrame, best: int | None) -> DataFrame:
        meeting = placed.join(classes.select("node", "n", "registers"), "node").select(*SCHEMA.names)
        return meeting.repartition("cell").sortWithinPartitions("cell", "node").mapInArrow(
            partial(_candidates, percent=percent, best=best), "a long, b long, alike long").where("a != b")

    # A class has a few partners in each band at most; the best of them all are compared.
    partners = F.slice(F.sort_array(F.collect_set(F.struct("alike", "a")), asc=False), 1, FIRST_PARTNERS)
    nearest = candidates(_first_cells(members), FIRST_PARTNERS).groupBy("b").agg(partners.alias("p")).select(F.explode("p.a").alias("a"), "b")
    links = _verify(stage(nearest, "duplicate-candidates"), owners, source, percent)
    nodes = members.select("node").distinct()
    groups = stage(component_of(links, nodes).withColumnRenamed("component", "group"), "duplicate-groups")
    rest = candidates(_grid_cells(members, groups), None).select("a", "b").distinct()
    links = links.unionByName(_verify(stage(rest, "duplicate-candidates"), owners, source, percent))
    of_class = stage(classes.select("node").join(component_of(links, nodes), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")), "duplicate-components")
    return sketches.join(of_class, "node", "left").select(
        "id", "row", "n", F.when((F.col("n") > 0) & F.col("row").isNotNull(), F.col("component")).alias("component"))


def group_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked if their shingle sets share ``similar_percent`` of their union
    at least. ``component_id`` is the smallest id that links reach, and ``kept`` marks the
    document with that id. Texts without words are linked with nothing. Rows that share an id are
    documents of their own. Rows without an id take no part:
    their ``component_id`` is NULL and they are kept. A pair at a limit of 85% fails to meet in
    any band with a chance of about one in 100,000, at 80% of one in 7,000; more similar pairs are surer.
    """
    grouped = stage(_grouped(docs, id, text, similar_percent), "duplicates-grouped")
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    found = F.coalesce("component_id", "id")
    return grouped.join(smallest, "component", "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), found.alias("component_id"),
        F.coalesce(F.col("id") == found, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text",
                         similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the smallest id.

    Rows that share an id are documents of their own. Rows without an id or words all stay.
    """
    grouped = _grouped(docs, id, text, similar_percent).where("component is not null")
    best = grouped.groupBy("component").agg(F.min(F.struct("id", "row")).alias("best")).select("best.row")
    rows = docs.select(F.struct("*").alias("doc"), _row(id, text).alias("row"))
    alone = F.col("row").isNull() | ~F.coalesce(F.col(f"doc.{text}").rlike(WORD), F.lit(False))
    repeat = F.row_number().over(Window.partitionBy("row").orderBy(F.xxhash64("doc")))
    chosen = rows.where(~alone).join(best, "row", "left_semi").withColumn("repeat", repeat).where("repeat = 1")
    return chosen.select("doc.*").unionByName(rows.where(alone).select("doc.*"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it is the one to keep."""
    return group_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
