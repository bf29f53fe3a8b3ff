"""Best-fit packing of documents into fixed-length training sequences by a grouping genetic algorithm.

Documents are encoded and, where longer than a sequence, cut into pieces. Pieces are dealt into blocks of
bounded size; several islands evolve packings of the same block. A packing is a list of bins. Crossover puts
the well-filled bins of one parent into the other, removes bins that hold the same pieces, and places the
displaced pieces by best fit. The first packings place pieces in random order; crossover closes their gaps. After each epoch every island receives its neighbours' best packings.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chiplab.llm.encoding import broadcast_tokenizer, encoder
from chiplab.llm.store import stored
from chiplab.llm.text import slices

PIECES = "doc_id long, copy long, piece int, start long, length long, ids_crc32 long"


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """One row per piece of each document's ids, which end with ``end_id``; ``copy`` tells repeated rows apart."""
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches):
        encode = encoder(definition.value).encode
        for batch in batches:
            for part in slices(batch):
                rows = []
                docs_ids = part.column("doc_id").to_pylist()
                copies = part.column("copy").to_pylist()
                for doc, copy, ids in zip(docs_ids, copies, encode([t or "" for t in part.column("text").to_pylist()])):
                    ids += end
                    for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[start:start + 4 * capacity]
                        rows.append((doc, copy, k, start // 4, len(piece) // 4, zlib.crc32(piece)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64(), pa.int64(), pa.int32()] + [pa.int64()] * 3)],
                    names=["doc_id", "copy", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("copy"),
                       F.col(text_col).alias("text")).mapInArrow(run, PIECES)


class Packer:
    """Packings of one block: lists of bins, each a list of item numbers."""

    def __init__(self, lengths: list[int], capacity: int, rng: random.Random):
        self.lengths, self.capacity, self.rng = lengths, capacity, rng

    def best_fit(self, bins: list[list[int]], items: list[int]) -> list[list[int]]:
        """``bins`` with ``items`` added in their order, each into the fullest bin that still takes it."""
        by_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        open_rooms = 0  # bit r is set where a bin with room r exists
        for b, held in enumerate(bins):
            room = self.capacity - sum(map(self.lengths.__getitem__, held))
            by_room[room].append(b)
            open_rooms |= 1 << room
        for item in items:
            n = self.lengths[item]
            fits = open_rooms >> n
            if fits:
                room = n + (fits & -fits).bit_length() - 1
                b = by_room[room].pop()
                if not by_room[room]:
                    open_rooms ^= 1 << room
                bins[b].append(item)
            else:
                room, b = self.capacity, len(bins)
                bins.append([item])
            by_room[room - n].append(b)
            open_rooms |= 1 << (room - n)
        return bins

    def fill(self, held: list[int]) -> int:
        return sum(map(self.lengths.__getitem__, held))

    def fitness(self, bins: list[list[int]]) -> tuple[int, int]:
        """Fewer bins are better; among equals, squared fills prefer full bins beside nearly empty ones."""
        return -len(bins), sum(self.fill(b) ** 2 for b in bins)

    def longest_first(self, items: Iterable[int]) -> list[int]:
        return sorted(items, key=self.lengths.__getitem__, reverse=True)

    def first(self) -> list[list[int]]:
        """A packing by best fit of the items in random order."""
        order = list(range(len(self.lengths)))
        self.rng.shuffle(order)
        return self.best_fit([], order)

    def cross(self, a: list[list[int]], b: list[list[int]]) -> list[list[int]]:
        """``b`` with a random half of ``a``'s well-filled bins injected whole."""
        full = [held for held in a if self.fill(held) >= 0.999 * self.capacity]
        injected = [list(held) for held in full if self.rng.random() < 0.5]
        taken = {x for held in injected for x in held}
        kept, displaced = [], []
        for held in b:
            if taken.isdisjoint(held):
                kept.append(list(held))
            else:
                displaced += [x for x in held if x not in taken]
        # The emptiest quarter is dissolved too: best fit needs short pieces to close the gaps that long ones leave.
        kept.sort(key=self.fill)
        for held in kept[:len(kept) // 4]:
            displaced += held
        return self.best_fit(injected + kept[len(kept) // 4:], self.longest_first(displaced))

    def evolve(self, population: list[list[list[int]]], generations: int) -> list[list[list[int]]]:
        """The population after so many crossovers, best packing first; a child replaces the worst if it is better."""
        ranked = sorted(population, key=self.fitness, reverse=True)
        floor = -(-sum(self.lengths) // self.capacity)
        for _ in range(generations):
            if len(ranked[0]) == floor:
                break
            a, b = self.rng.sample(range(len(ranked)), 2)
            child = self.cross(ranked[a], ranked[b])
            if self.fitness(child) > self.fitness(ranked[-1]):
                ranked[-1] = child
                ranked.sort(key=self.fitness, reverse=True)
        return ranked


def _numbers(bins: list[list[int]], n: int) -> list[int]:
    """The bin number of each item."""
    out = [0] * n
    for b, held in enumerate(bins):
        for item in held:
            out[item] = b
    return out


def _bins(numbers: list[int]) -> list[list[int]]:
    out: list[list[int]] = [[] for _ in range(max(numbers) + 1)]
    for item, b in enumerate(numbers):
        out[b].append(item)
    return [held for held in out if held]


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, block_pieces: int = 4096,
         islands: int = 2, epochs: int = 2, generations: int = 16, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) of every piece of every row.

    Each document's ids (by the ``tokenizers`` file at the path ``tokenizer``, then ``end_id``) form one piece if
    they fit into ``capacity`` tokens, else pieces of ``capacity`` tokens and a rest. A sequence holds whole pieces
    side by side from offset 0. Null and empty texts are the end id alone; repeated rows are packed each; other
    columns are ignored. Full pieces fill a sequence by themselves; the others are packed in blocks of about
    ``block_pieces``, so no task's memory grows with the input.
    """
    rows = stored(pieces(docs, tokenizer, capacity, end_id, id_col, text_col), "pieces")
    full, part = rows.where(F.col("length") == capacity), rows.where(F.col("length") < capacity)
    n_blocks = max(1, round(part.count() / block_pieces))
    item = F.struct("copy", "piece", "doc_id", "start", "length", "ids_crc32")
    blocks = stored(part.groupBy(F.pmod(F.xxhash64("copy", "piece"), F.lit(n_blocks)).alias("block"))
                    .agg(F.sort_array(F.collect_list(item)).alias("items")), "blocks")

    def evolve(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                rng = random.Random(f"{row['block']} {row['island']} {row['epoch']}")
                packer = Packer(row["lengths"], capacity, rng)
                population = [_bins(x) for x in row["elites"] or []]
                while len(population) < 3:
                    population.append(packer.first())
                best = packer.evolve(population, generations)[:2]
                out.append([_numbers(x, len(row["lengths"])) for x in best])
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("island"), pa.array(out, pa.list_(pa.list_(pa.int32())))],
                names=["block", "island", "elites"])

    lengths = blocks.select("block", F.col("items.length").alias("lengths"))
    spread = lengths.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
    elites = None
    for epoch in range(epochs):
        state = spread.withColumn("epoch", F.lit(epoch))
        if elites is None:
            state = state.withColumn("elites", F.lit(None).cast("array<array<int>>")).repartition("block", "island")
        else:
            # Migration: an island starts from its own elites and those of the island before it.
            moved = elites.select("block", F.explode(F.array("island", (F.col("island") + 1) % islands)).alias("island"),
                                  "elites")
            moved = moved.groupBy("block", "island").agg(F.flatten(F.sort_array(F.collect_list("elites"))).alias("elites"))
            state = state.join(moved, ["block", "island"])
        elites = stored(state.mapInArrow(evolve, "block long, island int, elites array<array<int>>"), "elites")
    fewest = (elites.withColumn("bins", F.col("elites")[0])
              .groupBy("block").agg(F.min_by("bins", F.struct(F.array_max("bins"), "island")).alias("bins")))

    sequence = Window.partitionBy("block", "bin").orderBy("copy", "piece")
    placed = (blocks.join(fewest, "block")
              .select("block", F.explode(F.arrays_zip("items", "bins")).alias("x"))
              .select("block", "x.items.*", F.col("x.bins").cast("long").alias("bin"))
              .withColumn("sequence_id", F.col("bin") * n_blocks + F.col("block"))
              .withColumn("offset", F.sum("length").over(sequence) - F.col("length")))
    alone = full.withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return placed.select(columns).unionByName(alone.select(columns))
