"""Document fingerprints from closed syncmers.

A stretch of 24 characters is an anchor if the smallest hash of its 8-character substrings
lies at its beginning or end.  That depends on the stretch alone, so a passage has the same
anchors wherever it stands, and no more than 16 characters lie between two of them.  A fingerprint
lists, for each anchor in order, the distance from the one before and a 24-bit hash.  Two
fingerprints are compared by the longest run of anchors that both hold in the same order; each
matched anchor stands for the characters since the one before.

Defined cases: NULL and empty texts have an empty fingerprint, like only to itself; a text
without an anchor, as very short ones, has one for the whole text; a stretch repeated without a
break is one anchor that stands for at most 255 characters.
"""

from __future__ import annotations

from binascii import a2b_base64, b2a_base64
from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANCHOR, INNER = 24, 8
STEP = 1 << 16  # characters hashed at once
_BASE = 0x9E3779B97F4A7C15  # odd multiplier of the rolling hash
_HASH = (1 << 24) - 1


def _joined(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Hashes of substrings from those of their left and right parts, the right one ``width`` long."""
    return left[:len(right)] * np.uint64(pow(_BASE, width, 1 << 64)) + right


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def anchors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 24-bit hash of every closed syncmer in an array of code points."""
    starts, hashes = [np.empty(0, "i8")], [np.empty(0, "u4")]
    for at in range(0, len(points) - ANCHOR + 1, STEP):
        part = points[at:at + STEP + ANCHOR - 1].astype("u8") + np.uint64(1)
        two = _joined(part, part[1:], 1)
        four = _joined(two, two[2:], 2)
        eight = _joined(four, four[4:], 4)
        inner = least = _mixed(eight)
        for width in (1, 2, 4, 8):
            least = np.minimum(least[:-width], least[width:])
        last = inner[ANCHOR - INNER:]
        least = np.minimum(least[:len(last)], last)
        chosen = np.flatnonzero((inner[:len(last)] == least) | (last == least))
        sixteen = _joined(eight, eight[8:], 8)
        whole = _mixed(_joined(sixteen, eight[16:], 8)[chosen])
        starts.append(chosen + at)
        hashes.append((whole >> np.uint64(40)).astype("u4"))
    return np.concatenate(starts), np.concatenate(hashes)


def fingerprints(texts: list[str]) -> list[str]:
    """Fingerprints in base64: four bytes for an anchor, its distance in the highest."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    ends = np.cumsum([len(t) for t in texts], dtype="i8")
    starts, hashes = anchors(points)
    owner = np.searchsorted(ends, starts, side="right")
    whole = starts + ANCHOR <= ends[owner] if len(starts) else np.empty(0, bool)  # within one text
    starts, hashes, owner = starts[whole], hashes[whole], owner[whole]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])][:len(starts)]
    starts, hashes, owner = starts[new], hashes[new], owner[new]
    before = np.r_[0, starts[:-1] + 1][:len(starts)]
    gaps = np.minimum(starts + 1 - np.maximum(before, np.r_[0, ends][owner]), 255)
    records = (gaps.astype("<u4") << np.uint32(24)) | hashes
    edges = np.searchsorted(owner, np.arange(len(texts) + 1))
    out = []
    for text, a, b in zip(texts, edges, edges[1:]):
        if a == b and text:
            short = xxhash.xxh32_intdigest(text.encode("utf-8", "surrogatepass")) & _HASH
            record = np.array([min(len(text), 255) << 24 | short], "<u4").tobytes()
        else:
            record = records[a:b].tobytes()
        out.append(b2a_base64(record, newline=False).decode())
    return out


def _chain(left: list[int], right: list[int]) -> tuple[list[int], list[int]]:
    """Places of a long common subsequence; an anchor's n-th use is matched with its n-th one."""
    common = set(left).intersection(right)
    if not common:
        return [], []
    uses = defaultdict(list)
    for j in range(len(right) - 1, -1, -1):
        if right[j] in common:
            uses[right[j]].append(j)
    pairs = [(i, uses[h].pop()) for i, h in enumerate(left) if uses.get(h)]
    tails, ends, before = [], [], []  # least end of a run of each length, its pair, each pair's predecessor
    for n, (_, j) in enumerate(pairs):
        at = bisect_left(tails, j)
        tails[at:at + 1], ends[at:at + 1] = [j], [n]
        before.append(ends[at - 1] if at else -1)
    chosen, n = [], ends[-1]
    while n >= 0:
        chosen.append(pairs[n])
        n = before[n]
    return [i for i, _ in chosen], [j for _, j in chosen]


def likeness(left: str, right: str) -> float:
    """Share of both texts' characters that matched anchors stand for, 0 to 1."""
    if left == right:
        return 1.0
    a, b = (np.frombuffer(a2b_base64(x), "<u4") for x in (left, right))
    if not len(a) or not len(b):
        return 0.0
    n = min(len(a), len(b))
    differ = (a[:n] ^ b[:n]) & _HASH != 0
    same = int(differ.argmax()) if differ.any() else n  # a common beginning is always matched
    i, j = _chain((a[same:] & _HASH).tolist(), (b[same:] & _HASH).tolist())
    a, b = a >> 24, b >> 24
    held = a[:same].sum() + b[:same].sum() + a[same:][i].sum() + b[same:][j].sum()
    return float(held / (a.sum() + b.sum()))


def compare_texts(rows: DataFrame, text: str, *others: str) -> DataFrame:
    """``rows`` plus ``prints`` and ``near``: the fingerprints of ``text`` and ``others``, and how like
    the text each of the others is."""
    @F.pandas_udf("prints array<string>, near array<double>")
    def compared(table: pd.DataFrame) -> pd.DataFrame:
        columns = [[t or "" for t in table[c]] for c in table]
        known: dict[str, str] = {}
        size, some = 0, []
        for t in dict.fromkeys(t for column in columns for t in column):
            some.append(t)
            size += len(t)
            if size >= 16 * STEP:
                known.update(zip(some, fingerprints(some)))
                size, some = 0, []
        known.update(zip(some, fingerprints(some)))
        prints = [[known[t] for t in row] for row in zip(*columns)]
        return pd.DataFrame({"prints": prints, "near": [[likeness(own, x) for x in more] for own, *more in prints]})

    texts: Column = F.struct(*[F.col(c).alias(f"t{i}") for i, c in enumerate((text, *others))])
    kept = rows.drop("prints", "near")
    # Declared so that the two results don't run the function twice.
    return kept.select("*", compared.asNondeterministic()(texts).alias("_compared")).select(
        *kept.columns, "_compared.prints", "_compared.near")
