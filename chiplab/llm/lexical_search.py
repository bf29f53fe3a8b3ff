"""Ranked lexical search in K2-treaps over grids of terms and documents.

Documents are dealt into blocks. In a block's grid, a cell (term, document) holds the term's impact on the document's
score. The grid is a compressed quadtree: four bits for each node say which of its quadrants hold any cell, and each
quadrant stores how far its largest impact lies below that of its parent. A query follows one row path for each of its
terms. The paths descend jointly, best first, over ranges of documents: the weighted sum of their maxima bounds every
score in a range, so ranges below the worst of the best scores found so far are never opened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chiplab.llm.store import stored
from chiplab.llm.text import ALPHANUMERIC, slices, utf8, words

POSTINGS = "doc_ids array<long>, sizes binary, terms binary, documents binary, columns binary, counts binary"
INDEX = "doc_ids array<long>, n_documents long, terms binary, documents binary, masks binary, drops binary"
OPENED_AT_ONCE = 16  # ranges that each query opens in one step
PAIRS_A_ROUND = 4_000_000
BLOCKS_A_FILE = 8


def _spread(x: np.ndarray) -> np.ndarray:
    """The bits of 32-bit numbers at the even places of 64-bit ones."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


def build_treap(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(masks, drops) of the quadtree over cells with positive impacts, level by level from the root.

    ``masks`` has a byte for each inner node. ``drops`` has, for each node, its parent's maximum less its own; the root's
    is negative: less its own maximum. Cells are the nodes of the last level.
    """
    height = max(1, int(max(rows.max(initial=0), columns.max(initial=0))).bit_length())
    codes = _spread(rows) << np.uint64(1) | _spread(columns)
    order = np.argsort(codes)
    codes, high = codes[order], impacts[order]
    masks, drops = [], []
    for _ in range(height):
        parents = codes >> np.uint64(2)
        starts = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]]) if len(codes) else np.zeros(0, np.int64)
        bits = np.uint8(1) << (codes & np.uint64(3)).astype(np.uint8)
        above = np.maximum.reduceat(high, starts) if len(codes) else high
        masks.append(np.bitwise_or.reduceat(bits, starts) if len(codes) else bits)
        drops.append(np.repeat(above, np.diff(np.r_[starts, len(codes)])) - high)
        codes, high = parents[starts], above
    return np.concatenate(masks[::-1]), np.concatenate([-high, *drops[::-1]])


@dataclass
class Treap:
    """A quadtree ready for search: nodes are numbered level by level from the root."""

    masks: np.ndarray
    first_child: np.ndarray
    maxima: np.ndarray
    height: int

    @classmethod
    def load(cls, masks: np.ndarray, drops: np.ndarray) -> Treap:
        counts = _ONES[masks]
        first = 1 + np.cumsum(counts) - counts
        maxima, height, start, stop = -drops.astype(np.int64), 0, 0, min(1, len(masks))
        while start < len(masks):
            children = slice(stop, stop + int(counts[start:stop].sum()))
            maxima[children] += np.repeat(maxima[start:stop], counts[start:stop])
            start, stop, height = stop, children.stop, height + 1
            if stop == len(drops):
                break
        return cls(masks, first, maxima, height)


_ONES = np.array([bin(x).count("1") for x in range(16)], dtype=np.int64)


class Best:
    """The ``k`` best documents of every query so far: highest score first, then smallest id."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.query, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.ones(n_queries, dtype=np.int64)  # no lower score can enter

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        query, score, doc = (np.r_[a, b] for a, b in ((self.query, query), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.k - 1
        self.least[query[last]] = score[last]
        kept = place < self.k
        self.query, self.score, self.doc = query[kept], score[kept], doc[kept]


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of the ranges [start, start + size), one range after the other."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())


def search_treap(treap: Treap, ids: np.ndarray, query: np.ndarray, row: np.ndarray, weight: np.ndarray, best: Best) -> None:
    """Add the block's best documents (numbered ``ids`` by column) for row paths (query, row, weight), sorted by query."""
    if not len(query) or not len(treap.masks):
        return
    # Open ranges of documents: query, level, first column >> (height - level), bound, and where its paths lie.
    heads = np.flatnonzero(np.r_[True, query[1:] != query[:-1]])
    owner, level, place = query[heads], np.zeros(len(heads), np.int64), np.zeros(len(heads), np.int64)
    size = np.diff(np.r_[heads, len(query)])
    start, node = heads, np.zeros(len(query), np.int64)
    bound = np.add.reduceat(weight * treap.maxima[0], heads)
    while len(owner):
        order = np.lexsort((-level, -bound, owner))
        turn = np.empty(len(order), np.int64)
        turn[order] = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        chosen = turn < OPENED_AT_ONCE
        at = np.flatnonzero(chosen)
        paths = _ranges(start[at], size[at])
        of = np.repeat(np.arange(len(at)), size[at])
        nodes, rows, weights = node[paths], row[paths], weight[paths]
        below = rows >> (treap.height - 1 - level[at][of]) & 1
        new = []
        for side in (0, 1):
            quadrant = 2 * below + side
            masks = treap.masks[nodes].astype(np.int64)
            there = masks >> quadrant & 1 == 1
            child = (treap.first_child[nodes] + _ONES[masks & (1 << quadrant) - 1])[there]
            if len(child):
                parent = of[there]
                heads = np.flatnonzero(np.r_[True, parent[1:] != parent[:-1]])
                above, w = at[parent[heads]], weights[there]
                new.append((owner[above], level[above] + 1, 2 * place[above] + side,
                            np.add.reduceat(w * treap.maxima[child], heads), np.diff(np.r_[heads, len(child)]),
                            child, rows[there], w))
        kept = ~chosen
        parts = [(owner[kept], level[kept], place[kept], bound[kept], size[kept], start[kept])]
        base, more = len(node), []
        for o, l, p, b, n, child, r, w in new:
            done = l == treap.height
            best.add(o[done], b[done], ids[p[done]])
            on = np.repeat(~done, n)
            o, l, p, b, n = (x[~done] for x in (o, l, p, b, n))
            parts.append((o, l, p, b, n, base + np.cumsum(n) - n))
            more.append((child[on], r[on], w[on]))
            base += int(n.sum())
        node, row, weight = (np.concatenate(x) for x in zip((node, row, weight), *more))
        owner, level, place, bound, size, start = (np.concatenate(x) for x in zip(*parts))
        open_ = bound >= best.least[owner]
        owner, level, place, bound, size, start = (x[open_] for x in (owner, level, place, bound, size, start))
        if len(node) > 2 * size.sum() + 100_000:
            used = _ranges(start, size)
            node, row, weight, start = node[used], row[used], weight[used], np.cumsum(size) - size


def _postings(docs: DataFrame) -> DataFrame:
    """Term counts of each block of documents; ``documents`` has the number of documents that hold each term."""
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                hashes, places = words(*utf8(part.column("text")), ALPHANUMERIC)
                sizes = np.diff(places)
                terms, row = np.unique(hashes, return_inverse=True)
                cells, counts = np.unique(row * part.num_rows + np.repeat(np.arange(part.num_rows), sizes), return_counts=True)
                documents = np.bincount(cells // part.num_rows, minlength=len(terms))
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in (
                    (part.column("doc_id").to_pylist(), pa.list_(pa.int64())), (sizes.astype("<i8").tobytes(), pa.binary()),
                    (terms.astype("<u8").tobytes(), pa.binary()), (documents.astype("<i4").tobytes(), pa.binary()),
                    ((cells % part.num_rows).astype("<i4").tobytes(), pa.binary()), (counts.astype("<i4").tobytes(), pa.binary()))],
                    names=["doc_ids", "sizes", "terms", "documents", "columns", "counts"])

    return docs.mapInArrow(run, POSTINGS)


def _blocks(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch one by one, binary values as views of its memory."""
    for k in range(batch.num_rows):
        yield {name: x[k].as_buffer() if pa.types.is_binary(x.type) else x[k].values
               for name, x in zip(batch.schema.names, batch.columns) if name != "n_documents"}


def _totals(postings: DataFrame) -> tuple[int, int]:
    """(documents with a term, their terms with repeats)."""
    def run(batches):
        for batch in batches:
            sizes = [np.frombuffer(x.as_buffer(), "<i8") for x in batch.column("sizes")]
            yield pa.RecordBatch.from_arrays([pa.array([np.count_nonzero(x) for x in sizes], pa.int64()),
                                              pa.array([x.sum() for x in sizes], pa.int64())], names=["n", "l"])

    return tuple(x or 0 for x in postings.select("sizes").mapInArrow(run, "n long, l long").agg(F.sum("n"), F.sum("l")).first())


def build_index(docs: DataFrame, length_share: int = 90, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stored index of all rows: one treap for every block of a few MB of text.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z count as lower case, and terms
    are told apart by 64-bit hashes. A term with ``tf`` occurrences in a document of ``n`` terms has the impact
    (10^9 tf) div (1000 tf + 8 m), where m is 100 for a document of average length, ``length_share`` % of it in proportion
    to n. Null and empty texts have no terms and are never found; repeated rows are documents of their own.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    postings = stored(_postings(docs), "postings", BLOCKS_A_FILE)
    n_documents, n_terms = _totals(postings)

    def run(batches):
        for batch in batches:
            for block in _blocks(batch):
                read = lambda name, kind: np.frombuffer(block[name], kind)
                # Python's integers, as the product can exceed 64 bits.
                m = np.array([100 - length_share + length_share * n * n_documents // n_terms if n else 0
                              for n in read("sizes", "<i8").tolist()], dtype=np.int64)
                columns, tf = read("columns", "<i4"), read("counts", "<i4").astype(np.int64)
                terms, documents = read("terms", "<u8"), read("documents", "<i4")
                # Terms that begin in the same document become neighbours: their cells share most of their nodes.
                order = np.lexsort((-documents, columns[np.cumsum(documents) - documents]))
                row = np.empty(len(order), dtype=np.int64)
                row[order] = np.arange(len(order))
                masks, drops = build_treap(np.repeat(row, documents), columns,
                                           1_000_000_000 * tf // (1000 * tf + 8 * m[columns]))
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in (
                    (block["doc_ids"].to_pylist(), pa.list_(pa.int64())), (np.count_nonzero(m), pa.int64()), (terms[order].tobytes(), pa.binary()),
                    (documents[order].tobytes(), pa.binary()), (masks.tobytes(), pa.binary()), (drops.astype("<i4").tobytes(), pa.binary()))],
                    names=["doc_ids", "n_documents", "terms", "documents", "masks", "drops"])

    return stored(postings.mapInArrow(run, INDEX), "treaps", BLOCKS_A_FILE)


def _terms(items: DataFrame) -> DataFrame:
    """The distinct (item_id, term) of all items."""
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                hashes, places = words(*utf8(part.column("text")), ALPHANUMERIC)
                owner = pa.array(np.repeat(np.arange(part.num_rows), np.diff(places)))
                yield pa.RecordBatch.from_arrays([part.column("item_id").take(owner), pa.array(hashes.view(np.int64))],
                                                 names=["item_id", "term"])

    return items.mapInArrow(run, "item_id long, term long").distinct()


def _rows(own: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row of each wanted term among a block's own terms, and whether it is there."""
    if not len(own):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    order = np.argsort(own)
    row = order[np.minimum(np.searchsorted(own, wanted, sorter=order), len(own) - 1)]
    return row, own[row] == wanted


def _documents_of(index: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How many documents hold each of the wanted terms."""
    shared = index.sparkSession.sparkContext.broadcast(wanted)

    def run(batches):
        total = np.zeros(len(shared.value), dtype=np.int64)
        for batch in batches:
            for terms, documents in zip(batch.column("terms"), batch.column("documents")):
                row, there = _rows(np.frombuffer(terms.as_buffer(), "<u8"), shared.value)
                total[there] += np.frombuffer(documents.as_buffer(), "<i4")[row[there]]
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["place", "n"])

    found = index.select("terms", "documents").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    found, out = found.toPandas(), np.zeros(len(wanted), dtype=np.int64)
    out[found["place"].to_numpy(dtype=np.int64)] = found["n"].to_numpy(dtype=np.int64)
    return out


def search(index: DataFrame, items: DataFrame, k: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``k`` best documents for every item, fewer where fewer hold any of its terms.

    A score sums weight times impact over the item's distinct terms; a term in df of N documents weighs
    floor(1000 ln((2 N + 2) / (2 df + 1))). Equal scores go to the smaller id. Rows with the same id are one item; items
    without terms find nothing. Items are searched in rounds of about PAIRS_A_ROUND terms, so what executors hold of them
    is bounded.
    """
    spark = index.sparkSession
    items = items.select(F.col(id_col).cast("long").alias("item_id"), F.col(text_col).alias("text"))
    asked = stored(_terms(items), "asked")
    rounds = asked.count() // PAIRS_A_ROUND + 1
    n_documents = index.agg(F.sum("n_documents")).first()[0] or 0
    found = [_search_round(index, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == r).toPandas(), n_documents, k)
             for r in range(rounds)]
    everywhere = found[0]
    for more in found[1:]:
        everywhere = everywhere.unionByName(more)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = everywhere.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _search_round(index: DataFrame, asked, n_documents: int, k: int) -> DataFrame:
    """The best documents of each task's blocks for the given (item_id, term)."""
    asked = asked.sort_values(["item_id", "term"])
    query, names = asked["item_id"].factorize(use_na_sentinel=False)
    names = [None if x != x else int(x) for x in names.tolist()]
    wanted, term = np.unique(asked["term"].to_numpy(dtype=np.int64).view(np.uint64), return_inverse=True)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1)))
                        for n in _documents_of(index, wanted).tolist()], dtype=np.int64)
    shared = index.sparkSession.sparkContext.broadcast((names, query.astype(np.int64), wanted, term, weights))

    def run(batches):
        names, query, wanted, term, weights = shared.value
        best = Best(len(names), k)
        for batch in batches:
            for block in _blocks(batch):
                row, there = _rows(np.frombuffer(block["terms"], "<u8"), wanted)
                used = np.flatnonzero((there & (weights > 0))[term])
                # A null id comes before all others among equals.
                ids = np.array([-(1 << 63) if x is None else x for x in block["doc_ids"].to_pylist()], dtype=np.int64)
                treap = Treap.load(np.frombuffer(block["masks"], np.uint8), np.frombuffer(block["drops"], "<i4"))
                search_treap(treap, ids, query[used], row[term[used]], weights[term[used]], best)
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[q] for q in best.query.tolist()], pa.int64()),
             pa.array([None if x == -(1 << 63) else x for x in best.doc.tolist()], pa.int64()), pa.array(best.score)],
            names=["item_id", "doc_id", "score"])

    return index.select("doc_ids", "terms", "masks", "drops").mapInArrow(run, "item_id long, doc_id long, score long")
