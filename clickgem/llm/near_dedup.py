"""Near-duplicate documents by HyperMinHash signatures, confirmed on full shingle sets.

A document's set holds its distinct runs of five lower-cased words (a shorter text counts
as one run). Two documents are linked if their sets' Jaccard similarity is 0.75 or more,
and linked documents form groups.

1. Each set is signed: for every one of 128 hash functions, a 16-bit register keeps the
   leading-zero count and the first mantissa bits of the smallest hash.
2. Documents with equal sets are one class, represented by its smallest id. Classes that
   agree on any of 32 bands of four registers are compared on all registers, inside the
   tasks; the share of equal registers, less the share that agrees by chance, estimates
   their similarity.
3. Every class proposes the most similar class before it. Proposals are confirmed on the
   sets themselves, and linked classes are joined into components.
4. Classes of different components that share a band and may still reach the limit meet
   once more with their texts, and the sets are compared inside the tasks. Only links come
   out, so a large group of copies makes no more rows than it has members.

Of simulated pairs right at the limit, 12 of 288,000 with 4 shingles in all were missed, as
they share no band, and none of 167,000 with 100 or 200. Nothing is capped: a band shared by very many
classes is compared in blocks spread over tasks.

Texts that are null or hold no word have an empty set and are linked with nothing. Rows
without an id are not linked either and have no component. Repeated rows are one class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgem.llm.text import hash_runs, hash_words, mix, per_batch, texts
from clickgem.llm.workspace import Workspace
from clickgem.operators.components import connected_components

SHINGLE = 5
SIMILAR_PERCENT = 75

REGISTERS = 128
BAND = 4
BANDS = REGISTERS // BAND
MANTISSA_BITS = 10

# Estimates this far (five standard deviations) under the limit are still confirmed.
MARGIN = 5 * (0.75 * 0.25 / REGISTERS) ** 0.5
# Sets up to this size are confirmed whatever the estimate: theirs scatter more, and comparing them is cheap.
SMALL = 64
# Members of one band that a task compares at once.
BLOCK = 2048

_FACTORS = (mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = (mix(np.arange(1001, REGISTERS + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def shingles(text: bytes) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles."""
    words = hash_words(text, lower=True)
    return np.unique(hash_runs(words, min(SHINGLE, len(words)))) if len(words) else words


def registers(found: np.ndarray) -> np.ndarray:
    """For each hash function the smallest 32-bit hash as leading zeros (6 bits) and mantissa bits."""
    least = np.full(REGISTERS, np.iinfo(np.uint32).max, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 512):
        np.minimum(least, (short[start:start + 512] * _FACTORS[:, None] + _OFFSETS[:, None]).min(1), out=least)
    # A double's own exponent and mantissa are the two parts.
    bits = np.maximum(least, np.uint32(1)).astype(np.float64).view(np.int64)
    zeros = 31 - ((bits >> 52) - 1023)
    return (zeros << MANTISSA_BITS | (bits >> (52 - MANTISSA_BITS)) & ((1 << MANTISSA_BITS) - 1)).astype(np.uint16)


def estimate(equal: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers.

    Two different minima share a register if they fall into the same mantissa step. The
    expected share of that follows from the sets' sizes: minima of n hashes are
    exponentially distributed and a step is 0.72 / 2**MANTISSA_BITS of the value on average.
    """
    chance = 0.7213 / (1 << MANTISSA_BITS) * size_a * size_b / (size_a + size_b) ** 2
    return (equal - chance) / (1 - chance)


def versions(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Columns ``id, version, text``; the version tells apart texts that share an id."""
    return docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))


def sign(docs: DataFrame) -> DataFrame:
    """Columns ``id, version, n_shingles, digest`` (of the set) ``, signature`` of every version."""

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, digests, signatures = [], [], []
        for t in texts(batch, "text"):
            found = shingles(t)
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()))
            signatures.append(registers(found).tobytes())
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("version"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
            ["id", "version", "n_shingles", "digest", "signature"])

    return docs.mapInArrow(per_batch(convert), "id long, version long, n_shingles long, digest binary, signature binary")


def band_members(classes: DataFrame, space: Workspace) -> DataFrame:
    """Columns ``band, number, members, id``: the classes in each band value that several share."""
    width = 2 * BAND
    bands = classes.select("id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring("signature", i * width + 1, F.lit(width))))).alias("number", "band"))
    bands = space.store(bands, "bands")
    shared = bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = space.store(bands.join(shared, "band").select("band", "number", "members", "id"), "members")
    space.drop("bands")
    return members


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of rows sorted by cell, in pieces that end where a cell ends."""
    kept = None
    for batch in batches:
        if not batch.num_rows:
            continue
        now = {name: column.to_numpy(zero_copy_only=False) for name, column in zip(batch.schema.names, batch.columns)}
        if kept:
            now = {k: np.concatenate((kept[k], now[k])) for k in now}
        done = int(np.searchsorted(now["cell"], now["cell"][-1]))
        if done:
            yield {k: v[:done] for k, v in now.items()}
        kept = {k: v[done:] for k, v in now.items()}
    if kept:
        yield kept


def likely_pairs(rows: dict[str, np.ndarray], signatures: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers ``a > b`` and estimates of pairs in a cell that may reach the limit.

    A pair shows up in the lowest band that it shares, and only if its components differ.
    """
    cell, sizes, part, side, number = (rows[k] for k in ("cell", "n_shingles", "component", "side", "number"))
    bands = signatures.view(np.uint64)
    a = np.arange(len(cell))
    for step in range(1, len(cell)):
        a = a[a >= step]
        a = a[cell[a] == cell[a - step]]
        if not len(a):
            return
        b = a - step
        fits = (part[a] != part[b]) & ((side[a] == 0) | (side[a] != side[b]))
        fits &= np.minimum(sizes[a], sizes[b]) * 100 >= np.maximum(sizes[a], sizes[b]) * SIMILAR_PERCENT
        x, y = a[fits], b[fits]
        first = (bands[x] == bands[y]).argmax(1) == number[x]
        x, y = x[first], y[first]
        likely = estimate((signatures[x] == signatures[y]).sum(1) / REGISTERS, sizes[x], sizes[y])
        close = (likely >= SIMILAR_PERCENT / 100 - MARGIN) | (np.maximum(sizes[x], sizes[y]) <= SMALL)
        if close.any():
            yield x[close], y[close], likely[close]


def _signatures(rows: dict[str, np.ndarray]) -> np.ndarray:
    return np.frombuffer(b"".join(rows["signature"]), np.uint16).reshape(-1, REGISTERS)


def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most similar earlier class of each class in a cell: ``a, b, likely``."""
    for rows in whole_cells(batches):
        best, partner = np.zeros(len(rows["id"])), np.full(len(rows["id"]), -1)
        for a, b, likely in likely_pairs(rows, _signatures(rows)):
            better = likely > best[a]
            best[a[better]], partner[a[better]] = likely[better], b[better]
        a = np.flatnonzero(partner >= 0)
        yield pa.RecordBatch.from_pydict({"a": rows["id"][a], "b": rows["id"][partner[a]], "likely": best[a]})


def still_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of cells that may have a link to another component."""
    for rows in whole_cells(batches):
        open_ = np.zeros(len(rows["id"]), bool)
        for a, b, _ in likely_pairs(rows, _signatures(rows)):
            open_[a] = open_[b] = True
        yield pa.RecordBatch.from_pydict({k: rows[k][open_] for k in ("cell", "number", "side", "id", "component")})


def link_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between components, found on the full sets; one is enough to join two in a cell."""
    for rows in whole_cells(batches):
        sets = [shingles(t.encode()) for t in rows.pop("text")]
        rows["n_shingles"] = np.array(list(map(len, sets)))
        joined: dict[tuple[int, int], int] = {}
        links = []

        def root(x: tuple[int, int]) -> tuple[int, int]:
            while x in joined:
                x = joined[x]
            return x

        for pairs in likely_pairs(rows, np.stack([registers(s) for s in sets])):
            for a, b in zip(*map(np.ndarray.tolist, pairs[:2])):
                one, other = (root((int(rows["cell"][i]), int(rows["component"][i]))) for i in (a, b))
                if one != other and similar(sets[a], sets[b]):
                    joined[max(one, other)] = min(one, other)
                    links.append((int(rows["component"][a]), int(rows["component"][b])))
        yield pa.RecordBatch.from_pydict({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})


def cells(members: DataFrame) -> DataFrame:
    """Columns ``id, cell, number, side``: where the members of bands are compared.

    A band with more than ``BLOCK`` members is cut into blocks, and each pair of blocks is a
    cell of its own, so no task holds more than two blocks of a band.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    return (
        members.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("id", F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "number",
                # In a cell of two blocks only pairs across them count.
                F.signum(F.col("block") - F.col("other")).cast("int").alias("side"))
    )


def by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell", "id")


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sets reach the limit."""
    both = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * both >= SIMILAR_PERCENT * (len(one) + len(other) - both)


def confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets reach the limit; ``sets`` has ``id, text``."""

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        last, known, linked = None, None, []
        for t, u in zip(texts(batch, "text"), texts(batch, "other")):
            if u != last:
                last, known = u, shingles(u)
            linked.append(similar(shingles(t), known))
        return batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (
        pairs.join(sets.toDF("a", "text"), "a").join(sets.toDF("b", "other"), "b")
        .select("a", "b", "text", "other").mapInArrow(per_batch(convert), "a long, b long")
    )


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, ``n_shingles, component_id, kept``.

    ``component_id`` is the smallest id of the document's group and ``kept`` marks the
    document that has it.
    """
    space = Workspace(docs.sparkSession, "near_duplicates")
    docs = versions(docs, doc_id, text)
    signed = space.store(sign(docs), "signed")
    # Rows with one digest have one set, so any row's size and signature are the class's.
    classes = space.store(
        signed.where("n_shingles > 0 and id is not null").groupBy("digest")
        .agg(F.min(F.struct("id", "version")).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
        .select("first.id", "first.version", "digest", "n_shingles", "signature", F.col("first.id").alias("component")), "classes")
    members = band_members(classes, space)
    wanted = classes.join(members.select("id").distinct(), "id").select("id", "version")
    sets = space.store(docs.join(wanted, ["id", "version"]).groupBy("id").agg(F.first("text").alias("text")), "sets")

    compared = cells(members)
    proposed = (
        by_cell(compared.join(classes.select("id", "n_shingles", "signature", "component"), "id"))
        .mapInArrow(propose, "a long, b long, likely double").groupBy("a").agg(F.max_by("b", F.struct("likely", "b")).alias("b"))
    )
    found = connected_components(confirm(proposed, sets), lambda df, name: space.store(df, f"proposed_{name}"))
    joined = space.store(
        classes.drop("component").join(found.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", F.coalesce("component", "id")), "joined")

    mixed = (
        members.join(joined.select("id", "component"), "id").groupBy("band")
        .agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    )
    rest = cells(members.join(mixed, "band", "left_semi")).join(joined.select("id", "n_shingles", "signature", "component"), "id")
    rest = by_cell(rest).mapInArrow(still_open, "cell long, number int, side int, id long, component long")
    bridges = by_cell(rest.join(sets, "id")).mapInArrow(link_in_cells, "a long, b long")
    merged = connected_components(bridges, lambda df, name: space.store(df, f"merged_{name}"))
    groups = joined.join(merged.toDF("component", "whole"), "component", "left").select(
        "digest", F.coalesce("whole", "component").alias("component_id"))
    group = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (
        signed.select("id", "n_shingles", "digest").join(groups, "digest", "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), group))
        .select(F.col("id").alias(doc_id), "n_shingles", "component_id",
                F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without all but one document of each group; repeated ids count once."""
    dropped = near_duplicates(docs, doc_id, text).where("not kept").select(doc_id)
    with_id = docs.where(F.col(doc_id).isNotNull()).join(dropped, doc_id, "left_anti").dropDuplicates([doc_id])
    return with_id.select(docs.columns).union(docs.where(F.col(doc_id).isNull()))
