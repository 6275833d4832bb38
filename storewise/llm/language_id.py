"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds labelled text.  A document is read from left to
right in the longest phrases that occur in that text; the language that needs the fewest
phrases, weighted by the information one phrase carries (log2 of the labelled text's
length), wins.  All characters of all documents are read: numpy advances thousands of
segments at once through the automata.  Letters are spelt as UTF-8 bytes, which serves every
script, and an automaton stores only the transitions that it has, about a megabyte a language.

Defined cases: NULL, empty and letterless texts are ``und`` with score 0; ties go to the
language first in alphabetical order; without labelled text everything is ``und``.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
TEXTS_PER_LANGUAGE, BYTES_PER_LANGUAGE = 200, 60_000  # of the labelled sample
SEGMENT = 512  # bytes of letters parsed on their own; a cut adds at most one phrase per language
BATCH_CHARS = 1_500_000
BYTE = 256
WINDOW = 512  # places looked at together when transitions are laid out

_models: dict[int, "Languages"] = {}


def labelled_sample(labelled: DataFrame, texts: int = TEXTS_PER_LANGUAGE, size: int = BYTES_PER_LANGUAGE) -> DataFrame:
    """(lang, text): whole labelled texts, at most ``texts`` distinct ones and ``size`` bytes of each
    language.

    Texts are taken in order of their hash, those that fit, so copies count once and the choice
    doesn't depend on the row order.  Only a language without a shorter text gets one
    beyond ``size``, its shortest.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("text_hash"))
    long = F.col("bytes") > size
    order = Window.partitionBy("lang").orderBy(long, F.when(long, F.col("bytes")), "text_hash")
    listed = known.groupBy("lang", "text_hash").agg(F.max(F.octet_length("text")).alias("bytes")).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= texts)
    chosen, used = [], defaultdict(int)
    for r in sorted(listed.collect(), key=lambda r: (r.lang, r.rank)):
        if r.lang not in used or used[r.lang] + r.bytes <= size:
            chosen.append((r.lang, r.text_hash))
            used[r.lang] += r.bytes
    taken = labelled.sparkSession.createDataFrame(chosen, "lang string, text_hash long")
    return known.join(F.broadcast(taken), ["lang", "text_hash"]).groupBy("lang", "text_hash").agg(
        F.first("text").alias("text")).select("lang", "text")


def _automaton(codes: list[int]) -> list[dict[int, int]]:
    """Suffix automaton of ``codes``: for every state, the next state by symbol."""
    nexts, link, length = [{}], [-1], [0]
    last = 0
    for c in codes:
        new = len(nexts)
        nexts.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in nexts[p]:
            nexts[p][c] = new
            p = link[p]
        if p >= 0:
            q = nexts[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                twin = len(nexts)
                nexts.append(dict(nexts[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and nexts[p].get(c) == q:
                    nexts[p][c] = twin
                    p = link[p]
                link[q] = link[new] = twin
        last = new
    return nexts


def _laid_out(nexts: list[dict[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """The automaton as one table in which the states' transitions lie between each other.

    A state is a place in the table.  Its transition by a symbol, if it has one, lies that many
    places on and names the state it belongs to, in the high half, and the next one.  Also
    returns where each symbol leads from the start; the last entry is the start itself.
    """
    room = 3 * sum(map(len, nexts)) + len(nexts) + 4 * BYTE + WINDOW
    free, unused = np.ones(room, bool), np.ones(room, bool)
    place = np.zeros(len(nexts), "i8")
    single = defaultdict(list)
    at, width = 0, 0
    for state in sorted(range(len(nexts)), key=lambda s: -len(nexts[s])):
        symbols = list(nexts[state])
        if len(symbols) < 2:
            single[symbols[0] if symbols else -1].append(state)
            continue
        if len(symbols) != width:
            at, width = 0, len(symbols)
        while True:
            fits = unused[at:at + WINDOW].copy()
            for c in symbols:
                fits &= free[at + c:at + c + WINDOW]
            first = int(fits.argmax())
            if fits[first]:
                break
            at += WINDOW
        place[state] = at + first
        unused[at + first] = False
        free[[at + first + c for c in symbols]] = False
    for c, states in single.items():
        places = np.flatnonzero(unused[:room - BYTE] & free[c:room - BYTE + c] if c >= 0 else unused)[:len(states)]
        place[states] = places
        unused[places] = False
        if c >= 0:
            free[places + c] = False
    table = np.full(int(max(place.max(), np.flatnonzero(~free).max(initial=0))) + BYTE, -1, "i8")
    for state, following in enumerate(nexts):
        own = int(place[state])
        for c, to in following.items():
            table[own + c] = own << 32 | int(place[to])
    start = np.full(BYTE + 1, place[0])
    for c, to in nexts[0].items():
        start[c] = place[to]
    return table, start


@cache
def _spelling() -> np.ndarray:
    """Up to four bytes for each character: a letter's UTF-8 in lower case, 0 for all else."""
    spelt = bytearray(4 * 0x110000)
    for point in range(0x110000):
        c = chr(point)
        if c.isalpha():
            letter = c.lower()[0].encode()
            spelt[4 * point:4 * point + len(letter)] = letter
    return np.frombuffer(spelt, "<u4")


def spell(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the letters of all texts in a row, runs of other characters as one 0, and each
    text's end."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    codes = _spelling()[points].view("u1").reshape(-1, 4)
    keep = codes != 0
    keep[1:, 0] |= codes[:-1, 0] != 0
    ends = np.cumsum([len(t) for t in texts])
    return codes[keep], np.r_[0, np.cumsum(keep.sum(axis=1))][ends]


def learn(sample: DataFrame) -> list[tuple[str, int, bytes, bytes]]:
    """(lang, letters, table, start) of every language of ``sample``; each is built in a task of its own."""
    def build(table: pd.DataFrame) -> pd.DataFrame:
        codes, _ = spell(sorted(table["text"]))
        automaton, start = _laid_out(_automaton(codes.tolist()))
        return pd.DataFrame({"lang": [table["lang"].iloc[0]], "letters": [len(codes)],
                             "automaton": [automaton.tobytes()], "start": [start.tobytes()]})

    built = sample.groupBy("lang").applyInPandas(build, "lang string, letters long, automaton binary, start binary")
    return sorted((r.lang, r.letters, bytes(r.automaton), bytes(r.start)) for r in built.collect())


class Languages:
    """The automata of all languages."""

    def __init__(self, learned: list[tuple[str, int, bytes, bytes]]):
        self.names = [lang for lang, *_ in learned]
        self.bits = [math.log2(letters + 2) for _, letters, *_ in learned]
        self.automata = [(np.frombuffer(table, "i8"), np.frombuffer(start, "i8")) for *_, table, start in learned]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases each text needs in each language (texts x languages), and its letters."""
        codes, ends = spell(texts)
        begins = np.r_[0, ends[:-1]]
        count = -(-(ends - begins) // SEGMENT)
        owner = np.repeat(np.arange(len(texts)), count)
        at = begins[owner] + SEGMENT * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))
        size = np.minimum(SEGMENT, ends[owner] - at)
        order = np.argsort(-size, kind="stable")
        owner, at, size = owner[order], at[order], size[order]
        active = np.searchsorted(-size, -np.arange(1, SEGMENT + 1), side="right")
        states = [np.full(len(at), start[BYTE]) for _, start in self.automata]
        found = [np.ones(len(at), "i4") for _ in self.automata]
        for step in range(int(size.max(initial=0))):
            n = active[step]
            symbols = codes[at[:n] + step]
            for (table, start), state, phrase in zip(self.automata, states, found):
                to = table.take(state[:n] + symbols)
                ends_here = to >> 32 != state[:n]
                phrase[:n] += ends_here
                state[:n] = np.where(ends_here, start.take(symbols), to & 0xFFFFFFFF)
        total = np.stack([np.bincount(owner, f, len(texts)) for f in found], axis=1)
        letters = np.r_[0, np.cumsum(codes != 0)]
        return total, letters[ends] - letters[begins]

    def identify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        total, letters = self.phrases(texts)
        bits = total * np.array(self.bits)
        best = bits.argmin(axis=1)
        ranked = np.sort(bits, axis=1)
        rival = ranked[:, 1] if len(self.names) > 1 else 2 * ranked[:, 0] + 1
        score = np.where(letters > 0, 1 - ranked[:, 0] / np.maximum(rival, 1e-9) / 2, 0.0)
        return [self.names[b] if n else UNKNOWN for b, n in zip(best, letters)], score


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= BATCH_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` (with a ``text``) plus ``lang_pred`` and ``lang_score`` (0 to 1: how far the
    best language is ahead of the next).

    ``labelled`` has text and lang; a bounded sample of it is learned and sent to the tasks.
    """
    learned = learn(labelled_sample(labelled))
    shared = docs.sparkSession.sparkContext.broadcast(learned)
    key = hash(tuple(learned))

    @F.pandas_udf("lang_pred string, lang_score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if key not in _models:
            _models.clear()
            _models[key] = Languages(shared.value)
        for batch in batches:
            names, scores = [], []
            for chunk in _chunks([t or "" for t in batch]):
                lang, score = _models[key].identify(chunk)
                names += lang
                scores += score.tolist()
            yield pd.DataFrame({"lang_pred": pd.Series(names, dtype="object"), "lang_score": pd.Series(scores, dtype="float64")})

    # Declared so that a later filter on the result doesn't run the function a second time.
    identified = identified.asNondeterministic()
    kept = docs.drop("lang_pred", "lang_score")
    return kept.select("*", identified("text").alias("_language")).select(
        *kept.columns, "_language.lang_pred", "_language.lang_score")
