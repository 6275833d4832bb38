"""Best-fit packing of documents into fixed-length sequences by a grouping genetic algorithm.

Documents are tokenised and, where longer than a sequence, cut into whole sequences and one
shorter first piece.  The shorter pieces are dealt into blocks of some thousands.  Several
islands pack each block: a genome is a list of bins; crossover injects whole well-filled bins
of another genome, removes the bins that held the same pieces, and puts the displaced pieces
back by best fit.  After an epoch each island's best genome migrates to the next island, and
at the end the best island packs the block.  Blocks and islands are rows and groups of Spark
tables, so any number of documents is packed side by side.

Defined cases: a NULL or empty text is one piece holding the end token; repeated rows are
packed each; an empty table gives no rows.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.llm.tables import written
from storewise.llm.tokens import tokenizer

SEQUENCE = 2048
END = b"\x00\x00\x00\x00"
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

Bin = tuple[int, list[int]]  # tokens held, pieces


def cut_pieces(docs: DataFrame, tokenizer_dir: str, sequence: int = SEQUENCE) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): token pieces of every document."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizer(tokenizer_dir).encode
        for batch in batches:
            rows = []
            for i, text in enumerate(batch["text"]):
                ids = encode(text or "") + END
                n = len(ids) // 4
                edges = [0, *range(n % sequence or sequence, n + 1, sequence)]
                rows += [(i, k, a, b - a, crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            table = np.array(rows, dtype="int64").reshape(-1, 5)
            out = pd.DataFrame(table, columns=["at", "piece", "start", "length", "ids_crc32"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").take(table[:, 0]).to_numpy(dtype=object))
            yield out.drop(columns="at")

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(cut, _PIECES)


def best_fit(pieces: list[int], size: np.ndarray, bins: list[Bin], capacity: int) -> list[Bin]:
    """Put ``pieces``, largest first, each into the fullest bin that still takes it."""
    free: list[tuple[int, int]] = sorted((capacity - held, i) for i, (held, _) in enumerate(bins) if held < capacity)
    out = [(held, list(inside)) for held, inside in bins]
    for p in sorted(pieces, key=lambda p: (-size[p], p)):
        need = int(size[p])
        at = bisect_left(free, (need, -1))
        if at < len(free):
            left, i = free.pop(at)
            out[i][1].append(p)
        else:
            left, i = capacity, len(out)
            out.append((0, [p]))
        out[i] = (capacity - left + need, out[i][1])
        if left > need:
            insort(free, (left - need, i))
    return out


def fitness(bins: list[Bin], capacity: int) -> tuple[int, float]:
    """Fewer bins first; among equals, fuller ones."""
    return -len(bins), sum((held / capacity) ** 2 for held, _ in bins)


def crossover(mother: list[Bin], father: list[Bin], size: np.ndarray, capacity: int,
              chance: np.random.Generator) -> list[Bin]:
    """Inject well-filled bins of ``father`` into ``mother`` and refit what they displace."""
    order = sorted(father, key=lambda b: -b[0])
    full = order[:max(1, len(order) // 2)]
    injected = [full[i] for i in np.flatnonzero(chance.random(len(full)) < 0.5)] or full[:1]
    taken = {p for _, inside in injected for p in inside}
    kept, displaced = list(injected), []
    for held, inside in mother:
        if taken.isdisjoint(inside):
            kept.append((held, inside))
        else:
            displaced += [p for p in inside if p not in taken]
    return _loosened(kept, displaced, size, capacity, chance)


def _loosened(bins: list[Bin], displaced: list[int], size: np.ndarray, capacity: int,
              chance: np.random.Generator) -> list[Bin]:
    """Best fit after the emptiest bins are opened too, so that their pieces find new places."""
    order = sorted(bins, key=lambda b: -b[0])
    cut = max(1, len(order) - int(chance.integers(1, 2 + len(order) // 20)))
    return best_fit(displaced + [p for _, inside in order[cut:] for p in inside], size, order[:cut], capacity)


def evolve(size: np.ndarray, genomes: list[list[Bin]], capacity: int, children: int, seed: int) -> list[Bin]:
    """The best genome after ``children`` crossovers in a small population."""
    chance = np.random.default_rng(seed)
    floor = -(-int(size.sum()) // capacity)
    everything = list(range(len(size)))
    genomes = genomes or [best_fit(everything, size, [], capacity)]
    while len(genomes) < 4 and len(genomes[0]) > floor:  # variants that start from some bins of the first
        some = [b for b in genomes[0] if chance.random() < 0.5]
        inside = {p for _, held in some for p in held}
        genomes.append(best_fit([p for p in everything if p not in inside], size, some, capacity))
    population = sorted(genomes, key=lambda g: fitness(g, capacity), reverse=True)
    for _ in range(children):
        if len(population[0]) <= floor:  # nothing can be better
            break
        a, b = chance.choice(len(population), 2, replace=False)
        population.append(crossover(population[min(a, b)], population[max(a, b)], size, capacity, chance))
        population = sorted(population, key=lambda g: fitness(g, capacity), reverse=True)[:4]
    return population[0]


def _epoch(capacity: int, children: int, turn: int):
    """Evolve one island; ``own`` and ``guest`` name each piece's bin in the two elite genomes."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        size, genomes = rows["length"].to_numpy(), []
        for column in ("own", "guest"):
            if rows[column].notna().all():
                bins: dict[int, Bin] = {}
                for p, (b, n) in enumerate(zip(rows[column].astype(int), size)):
                    held, inside = bins.setdefault(b, (0, []))
                    inside.append(p)
                    bins[b] = (held + int(n), inside)
                genomes.append(list(bins.values()))
        block, island = map(int, key)
        best = evolve(size, genomes, capacity, children, seed=turn * 1_000_003 + block * 31 + island)
        bin_of, offset = np.empty(len(rows), "int64"), np.empty(len(rows), "int64")
        for b, (_, inside) in enumerate(best):
            bin_of[inside] = b
            offset[inside] = np.r_[0, np.cumsum(size[inside])[:-1]]
        return pd.DataFrame({"block": block, "island": island, "row": rows["row"], "length": size, "bin": bin_of,
                             "offset": offset, "bins": len(best)})

    return run


def pack(pieces: DataFrame, sequence: int = SEQUENCE, block_pieces: int = 6_000, islands: int = 2, epochs: int = 2,
         children: int = 6) -> DataFrame:
    """``pieces`` (row: a unique long, length) with sequence_id and offset.

    Whole sequences stand alone; blocks hold about ``block_pieces`` of the others.
    """
    small = pieces.where(F.col("length") < sequence).select("row", "length")
    blocks = small.count() // block_pieces + 1
    spread = max(1, blocks * islands)
    state = small.select(
        F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
        "row", "length", F.lit(None).cast("long").alias("own"), F.lit(None).cast("long").alias("guest"))
    for turn in range(epochs):
        packed = written(
            state.repartition(spread, "block", "island").groupBy("block", "island").applyInPandas(
                _epoch(sequence, children, turn),
                "block long, island int, row long, length long, bin long, offset long, bins long"), "packing")
        guests = packed.select(((F.col("island") + 1) % islands).alias("island"), "row", F.col("bin").alias("guest"))
        state = packed.select("block", "island", "row", "length", F.col("bin").alias("own")).join(guests, ["island", "row"])
    best = packed.groupBy("block").agg(F.min(F.struct("bins", "island"))["island"].alias("island"))
    placed = packed.join(best, ["block", "island"]).select(
        "row", (F.col("block") * (1 << 24) + F.col("bin")).alias("_sequence"), F.col("offset").alias("_offset"))
    return pieces.join(placed, "row", "left").withColumns({
        "sequence_id": F.coalesce("_sequence", -1 - F.col("row")), "offset": F.coalesce("_offset", F.lit(0)).cast("long"),
    }).drop("_sequence", "_offset")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of ``docs``
    (doc_id, text).

    ``tokenizer_dir`` holds the tokenizer's rank file; by default it is TOKENIZER_DIR.
    """
    pieces = cut_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], sequence)
    numbered = written(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    return pack(numbered, sequence).drop("row")
