"""Documents linked by the Jaccard similarity of their word shingles, exactly.

1. Shingle hashes are counted over the corpus.  Only a document that shares
   enough of its shingles with any other can have a partner; the others are
   done.  Equal sets are represented by one of them.
2. Sets meet in groups: first by the least of their shared hashes under a few
   mixings, which finds most links cheaply; then by every rare shared shingle
   in which a pair at the threshold must agree, but only where a group still
   spans several components.
3. Within a group a signature tree finds the pairs to compare.  Its nodes
   hold the OR of their sets' token bitmaps and the range of their sizes; two
   trees are walked together, and node pairs whose greatest possible overlap
   is too small, or which are linked already, are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.llm.components import components
from plantlake.llm.words import from_low48, hash_part, low48, mixed, slices, split_words, window_hashes
from plantlake.sources import table_path

WIDTH = 5
FANOUT = 8
GROUP = 512
TOKENS_PER_PART = 1_500_000
NO_ID = -(1 << 63)
PACKED = "part int, slice bigint, tokens binary, rows binary, counts binary, ids binary, sigs binary"
PACKED_TYPES = pa.schema([("part", pa.int32()), ("slice", pa.int64()), *[(c, pa.binary()) for c in ("tokens", "rows", "counts", "ids", "sigs")]])


def required(a, b):
    """Least intersection of sets of sizes ``a`` and ``b`` with a Jaccard similarity of 0.8."""
    return -(-4 * (a + b) // 9)


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words has one, for all its words."""
    w = split_words(texts, lower=True)
    words = w.hashes()[w.codes]
    whole = window_hashes(words, width)
    out = []
    for a, b in zip(w.starts[:-1], w.starts[1:], strict=True):
        out.append(np.unique(whole[a : b - width + 1]) if b - a >= width else window_hashes(words[a:b], int(b - a)) if b > a else whole[:0])
    return out


def _per_row(rows: np.ndarray, n: int) -> bytes:
    """Ascending row numbers as a count per row, which compresses to little."""
    return np.bincount(rows, minlength=n).astype("u4").tobytes()


def _pack(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in slices(batch):
                sets = shingle_sets(piece.column("text"))
                sizes = np.array([len(s) for s in sets], "u4")
                tokens = np.concatenate(sets)
                rows = np.repeat(np.arange(len(sets)), sizes)
                part = hash_part(tokens, parts)
                order = np.argsort(part, kind="stable")
                ends = np.cumsum(np.bincount(part, minlength=parts))
                sigs = np.array([mixed(s).sum(dtype="u8") for s in sets], "u8")
                ids = piece.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("i8")
                out = [(at % parts, at, None, None, sizes.tobytes(), ids.tobytes(), sigs.tobytes())]
                for p, (a, b) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
                    if b > a:
                        out.append((p, at, low48(tokens[order[a:b]]), _per_row(rows[order[a:b]], len(sets)), None, None, None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), PACKED_TYPES.types, strict=True)], schema=PACKED_TYPES)
                at += 1

    return run


def _count(table: pa.Table) -> pa.Table:
    """Of one part of the hash space, the tokens that several documents hold, with their number, by slice."""
    has = table.column("tokens").is_valid()
    heads, blobs = table.filter(pa.compute.invert(has)), table.filter(has)
    out = [heads]
    if blobs.num_rows:
        token_blobs, row_blobs = blobs.column("tokens").to_pylist(), blobs.column("rows").to_pylist()
        tokens = from_low48(b"".join(token_blobs), blobs.column("part")[0].as_py())
        order = np.argsort(tokens)
        ordered = tokens[order]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        holders = np.diff([*first, len(ordered)])
        count = np.empty(len(tokens), "u4")
        count[order] = np.repeat(holders, holders)
        found, a = [], 0
        for at, blob, per_row in zip(blobs.column("slice").to_pylist(), token_blobs, row_blobs, strict=True):
            n = len(blob) // 6
            keep = np.flatnonzero(count[a : a + n] > 1)
            if len(keep):
                per_row = np.frombuffer(per_row, "u4")
                rows = np.repeat(np.arange(len(per_row)), per_row)[keep]
                # the count only orders tokens, so a common upper end does no harm
                found.append((0, at, tokens[a + keep].tobytes(), _per_row(rows, len(per_row)), np.minimum(count[a + keep], 65535).astype("u2").tobytes(), None, None))
            a += n
        if found:
            out.append(pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), PACKED_TYPES.types, strict=True)], schema=PACKED_TYPES))
    return pa.concat_tables([t.cast(PACKED_TYPES) for t in out])


SETS = "uid bigint, doc_id bigint, n bigint, sig bigint, shared binary"


def _unpack(table: pa.Table) -> pa.Table:
    """Documents of one slice; ``shared`` lists a possible partner's tokens, rarest first, and is null without any."""
    has = table.column("tokens").is_valid()
    head, blobs = table.filter(pa.compute.invert(has)).to_pylist()[0], table.filter(has)
    sizes, ids, sigs = (np.frombuffer(head[c], t) for c, t in (("counts", "u4"), ("ids", "i8"), ("sigs", "i8")))
    tokens, counts = (np.frombuffer(b"".join(blobs.column(c).to_pylist()), t) for c, t in (("tokens", "u8"), ("counts", "u2")))
    row_blobs = [np.frombuffer(b, "u4") for b in blobs.column("rows").to_pylist()]
    rows = np.concatenate([np.repeat(np.arange(len(b)), b) for b in row_blobs] or [np.empty(0, "i8")])
    n_shared = np.bincount(rows, minlength=len(sizes)).astype("i8")
    possible = (n_shared > 0) & (5 * n_shared >= 4 * sizes.astype("i8"))
    keep = possible[rows]
    tokens, rows, counts = tokens[keep], rows[keep], counts[keep]
    tokens = tokens[np.lexsort((tokens, counts, rows))]
    ends = np.cumsum(np.where(possible, n_shared, 0))
    shared = [tokens[a:b].tobytes() if ok else None for a, b, ok in zip([0, *ends[:-1]], ends, possible, strict=True)]
    uid = (head["slice"] << 20) + np.arange(len(sizes))
    return pa.table({"uid": uid, "doc_id": pa.array(ids, mask=ids == NO_ID), "n": sizes.astype("i8"), "sig": sigs, "shared": pa.array(shared, pa.binary())})


def tree_pairs(bits: np.ndarray, sizes: np.ndarray, excess: np.ndarray, groups: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of sets that may be similar and are in different groups, by walking the signature tree against itself.

    ``excess`` says how many more tokens than marked bits a set has: at most so
    many tokens can hide behind the common bits of two sets.
    """
    levels = [(bits, sizes, sizes, excess, groups, groups)]
    while len(levels[-1][0]) > FANOUT:
        b, lo, hi, ex, g0, g1 = levels[-1]
        cut = np.arange(0, len(b), FANOUT)
        levels.append((np.bitwise_or.reduceat(b, cut), np.minimum.reduceat(lo, cut), np.maximum.reduceat(hi, cut), np.maximum.reduceat(ex, cut), np.minimum.reduceat(g0, cut), np.maximum.reduceat(g1, cut)))
    i, j = np.triu_indices(len(levels[-1][0]))
    for depth in range(len(levels) - 1, -1, -1):
        b, lo, hi, ex, g0, g1 = levels[depth]
        open_ = (5 * hi[i] >= 4 * lo[j]) & (5 * hi[j] >= 4 * lo[i]) & ~((g0[i] == g1[j]) & (g1[i] == g0[j]))
        i, j = i[open_], j[open_]
        most = np.concatenate([np.bitwise_count(b[i[k : k + 4096]] & b[j[k : k + 4096]]).sum(axis=1, dtype="i8") for k in range(0, len(i), 4096)] or [np.empty(0, "i8")])
        near = most + np.minimum(ex[i], ex[j]) >= required(lo[i], lo[j])
        i, j = i[near], j[near]
        if depth:
            step = np.arange(FANOUT)
            ci = (i[:, None, None] * FANOUT + step[None, :, None] + 0 * step[None, None, :]).ravel()
            cj = (j[:, None, None] * FANOUT + 0 * step[None, :, None] + step[None, None, :]).ravel()
            below = len(levels[depth - 1][0])
            inside = (ci < below) & (cj < below) & (ci <= cj)
            i, j = ci[inside], cj[inside]
    keep = i != j
    return zip(i[keep].tolist(), j[keep].tolist(), strict=True)


def bitmap_width(size: int) -> int:
    """Bits for sets of up to ``size`` tokens: 4 to 8 for each."""
    return max(64, 1 << (int(size).bit_length() + 2))


def bitmap(tokens: np.ndarray, width: int) -> np.ndarray:
    marks = np.zeros(width, bool)
    marks[(tokens & np.uint64(width - 1)).astype("i8")] = True
    return np.packbits(marks).view("u8")


LINKS = "a bigint, b bigint"


def _link(table: pa.Table) -> pa.Table:
    """Links that join the components of one group's similar sets (a spanning forest, not all pairs)."""
    tokens = [np.sort(np.frombuffer(b, "u8")) for b in table.column("shared").to_pylist()]
    ids, sizes, comps = (table.column(c).to_numpy().astype("i8") for c in ("set_id", "n", "comp"))
    order = np.lexsort(([int(t[0] >> np.uint64(1)) for t in tokens], sizes))
    tokens, ids, sizes, comps = [tokens[k] for k in order], ids[order], sizes[order], comps[order]
    width = bitmap_width(int(sizes.max()))
    bits = np.stack([bitmap(t, width) for t in tokens])
    excess = np.array([len(t) for t in tokens]) - np.bitwise_count(bits).sum(axis=1, dtype="i8")
    root = {c: c for c in comps.tolist()}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = []
    for i, j in tree_pairs(bits, sizes, excess, comps):
        a, b = find(comps[i]), find(comps[j])
        if a != b and 9 * len(np.intersect1d(tokens[i], tokens[j], assume_unique=True)) >= 4 * (sizes[i] + sizes[j]):
            root[max(a, b)] = min(a, b)
            links.append((ids[i], ids[j]))
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


MARKS = "set_id bigint, level int, n bigint, excess bigint, bits binary"


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bitmaps by size level (powers of two).  A set little above a power also has one for the level below,
    so two sets whose sizes allow a link always meet in a level."""
    for batch in batches:
        rows = []
        for set_id, n, blob in zip(batch.column("set_id").to_pylist(), batch.column("n").to_pylist(), batch.column("shared").to_pylist(), strict=True):
            tokens, top = np.frombuffer(blob, "u8"), n.bit_length() - 1
            for level in [top, top - 1] if top and 4 * n <= 5 << top else [top]:
                bits = bitmap(tokens, bitmap_width((2 << level) - 1))
                rows.append((set_id, level, n, len(tokens) - int(np.bitwise_count(bits).sum()), bits.tobytes()))
        if rows:
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["set_id", "level", "n", "excess", "bits"])


def _candidates(table: pa.Table) -> pa.Table:
    """Pairs of one group that its signature tree leaves to be compared."""
    ids, sizes, excess, comps = (table.column(c).to_numpy() for c in ("set_id", "n", "excess", "comp"))
    order = np.lexsort((comps, sizes))
    bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), "u8").reshape(len(ids), -1)[order]
    ids = ids[order]
    i, j = np.array(list(tree_pairs(bits, sizes[order], excess[order], comps[order])), "i8").reshape(-1, 2).T
    return pa.table({"a": np.minimum(ids[i], ids[j]), "b": np.maximum(ids[i], ids[j])})


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [
            9 * len(np.intersect1d(np.frombuffer(x, "u8"), np.frombuffer(y, "u8"), assume_unique=True)) >= 4 * (n + m)
            for x, y, n, m in zip(*(batch.column(c).to_pylist() for c in ("tokens_a", "tokens_b", "size_a", "size_b")), strict=True)
        ]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _keys(kind: str):
    """Narrow rows (key, set_id): the least hashes under three mixings, or the rare tokens a partner must share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [], []
            for set_id, n, blob in zip(batch.column("set_id").to_pylist(), batch.column("n").to_pylist(), batch.column("shared").to_pylist(), strict=True):
                t = np.frombuffer(blob, "u8")
                if kind == "least":
                    k = np.array([mixed(t + np.uint64(s)).min() for s in (1, 2, 3)], "u8")
                else:  # unshared tokens come first in the order and use up their part of the prefix
                    k = t[: len(t) - -(-4 * n // 5) + 1]
                keys.append(k)
                owners.append(np.full(len(k), set_id))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view("i8")), pa.array(np.concatenate(owners).astype("i8"))], names=["key", "set_id"])

    return run


def _blocks(keyed: DataFrame, whole: bool) -> DataFrame:
    """(key, x, y, set_id, comp): groups of (key, set_id, comp) that span several components.

    Shingles of one passage have the same holders; one group stands for all of
    them.  A group of more than ``GROUP`` sets is split into blocks.  Blocks are
    compared within themselves, and with each other where ``whole``.
    """
    holders = F.struct(F.bit_xor(F.xxhash64("set_id")), F.bit_xor(F.xxhash64("set_id", F.lit(1))))
    groups = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("comp").alias("lo"), F.max("comp").alias("hi"), holders.alias("holders")).filter("lo <> hi")
    groups = groups.groupBy("holders", "size").agg(F.min("key").alias("key"))
    met = keyed.join(groups.select("key", F.ceil(F.col("size") / GROUP).cast("int").alias("blocks")), "key")
    met = met.withColumn("block", F.pmod(F.xxhash64("key", "set_id"), F.col("blocks")).cast("int"))
    if whole:
        met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    else:
        met = met.withColumn("other", F.col("block"))
    return met.select("key", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "set_id", "comp")


def similar_documents(docs: DataFrame) -> DataFrame:
    """(uid, doc_id, n_shingles, component_id) for every row of ``docs``.

    Rows are linked when their sets of 5-word shingles, without case of A-Z,
    have a Jaccard similarity of 0.8 or more; ``component_id`` is the least
    ``doc_id`` reachable over links.  Shingles are compared by 64-bit hashes.
    Texts without words, null texts included, are linked with nothing.  A row
    with a null id takes part like any other; its component is null if it has
    no partner with an id.  ``uid`` tells rows apart that repeat an id.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, size // 6 // TOKENS_PER_PART)
    packed = rows.mapInArrow(_pack(parts), PACKED)
    everything = packed.groupBy("part").applyInArrow(_count, PACKED).groupBy("slice").applyInArrow(_unpack, SETS).checkpoint()
    possible = everything.filter("shared is not null")
    distinct = possible.groupBy("n", "sig").agg(F.min("uid").alias("set_id"), F.min("doc_id").alias("least_id")).checkpoint()
    sets = possible.select(F.col("uid").alias("set_id"), "n", "shared")
    keys = lambda kind: sets.mapInArrow(_keys(kind), "key bigint, set_id bigint").join(distinct.select("set_id"), "set_id", "left_semi")

    first = _blocks(keys("least").distinct().withColumn("comp", F.col("set_id")), whole=False)
    links = first.join(sets, "set_id").groupBy("key", "x", "y").applyInArrow(_link, LINKS).checkpoint()
    roots = components(links)
    rare = keys("rare").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select("key", "set_id", F.coalesce("root", "set_id").alias("comp"))
    pairs = _blocks(rare, whole=True).join(sets.mapInArrow(_bitmaps, MARKS), "set_id").groupBy("key", "level", "x", "y").applyInArrow(_candidates, LINKS).distinct()
    side = lambda x: sets.select(F.col("set_id").alias(x), F.col("n").alias(f"size_{x}"), F.col("shared").alias(f"tokens_{x}"))
    more = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_confirmed, LINKS).checkpoint()
    if not more.isEmpty():
        roots = components(links.union(more))
    placed = distinct.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least_ids = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    by_set = placed.join(least_ids, "root").select(F.col("n").alias("_n"), F.col("sig").alias("_sig"), "component_id")
    linked = possible.join(by_set, (F.col("n") == F.col("_n")) & (F.col("sig") == F.col("_sig"))).select("uid", "doc_id", F.col("n").alias("n_shingles"), "component_id")
    return linked.union(everything.filter("shared is null").select("uid", "doc_id", "n", "doc_id"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones: that with the least id.

    Repeated rows of an id count as copies, of which one is kept.  Rows with
    a null id are kept, since nothing tells which of them a decision means.
    """
    kept = similar_documents(docs).filter("doc_id = component_id").select("doc_id").distinct()
    named = docs.filter("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.union(docs.filter("doc_id is null")).select(*docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-identical texts that each document belongs to."""
    return similar_documents(spark.read.parquet(table_path(root, "documents"))).select("doc_id", "n_shingles", "component_id")
