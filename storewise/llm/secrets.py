"""Secret scanning: known token shapes, and values judged by what guessing them costs.

Three shapes are always reported: assignments to credential names, access key ids and long
hex strings.  Besides, a value that stands where a credential is stated (``pwd: ...``,
``Authorization: Bearer ...``) is a secret if guessing it is expensive.  The cost is that of
the cheapest split into common words, dates, repeats, keyboard walks and brute-force spans,
found by dynamic programming.  The words are common parts of passwords and those of the
corpus itself, so prose is cheap in any language.

Defined cases: a NULL text is empty and has no spans; repeated rows get equal results; values
of any length cost time linear in their length.
"""

from __future__ import annotations

import math
import re
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewise.llm.tables import text_key

SHAPES = ("assign", "access", "hex")
KINDS = (*SHAPES, "value")
_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_NAMED = ("passw", "secret", "token", "api")
# Further places where a credential is stated.  Settings join names by underscores.  The value is
# looked at, not consumed, so that it can hold the next name; a name alone is no value.
_NAME = (r"(?<![a-z0-9])(?:password|passwd|passphrase|passcode|pwd|secret|token|api[_-]?key|private[_-]?key|credentials?|bearer)"
         r"""["']?""")
_STATED = rf"{_NAME}(?:\x20*(?:[:=]|\bis\b)|\x20)"
# A comma or semicolon belongs to the value if neither a space nor the next setting follows.
_VALUE = r"""[^\s"'<>,;]++(?:[,;](?![\w.-]*[=:])[^\s"'<>,;]++)*+"""
_CONTEXT = re.compile(rf"""(?ai){_STATED}(?=\x20*["']?(?!{_STATED})({_VALUE}))""")
_GIVEN = re.compile(rf"""(?a){_NAME}\x20*[:=]\x20*["']?({_VALUE})""")
MIN_LENGTH = 6
_LINK = re.compile(r"(?i)(?:https?|ftp)://[^@=]*$")  # without a user or parameters
_CONTEXT_NAMES = ("passw", "passphrase", "passcode", "pwd", "secret", "token", "credential", "bearer",
                  *(f"{word}{joint}key" for word in ("api", "private") for joint in ("", "_", "-")))
_HINTS = ("pass", "pwd", "secret", "token", "credential", "bearer", "key")  # one is in each of them
MIN_COST = 9.0  # log10 of guesses

# Common parts of passwords, most frequent first.
WORDS = """password admin welcome qwerty letmein monkey dragon master login princess sunshine shadow football baseball
superman batman secret hello freedom whatever trustno hunter summer winter spring autumn love pass test user root guest
default changeme example sample dummy token placeholder your my the key value none null true false string
passphrase passcode credential credentials private bearer and that this with for from was were are not you can will must
should have has been which when where what who before after about again also always because being between both could
different does during each either every following found general given however itself later never nothing often only other
others people please rather really same several should since some something still such than their them then there these
they thing things those through today tomorrow tonight together under until used using very want while without within
would yesterday account accounts access address based authentication authorization authenticated changed changing change
code codes correct create created database different empty encrypted encryption entered enter entry error expired expires
field fields file files forgotten generated generator hash hashed hashes hidden incorrect invalid known length login long
longer management manager managers message missing needed number numbers optional parameter phrase policy policies protected
protection provided provider recovery required requirements requirement reset security sent server service services set
settings share shared sharing short stored storage stolen strength strong stronger system text type unknown update updated
user users valid validation variable weak words written ing ers tion able ment ness less""".split()
_LENGTHS = (3, 20)  # of words
_WORD_COST = {w: math.log10(i + 2) for i, w in reversed(list(enumerate(WORDS)))}
_PLAIN = str.maketrans("430157@$!", "aeolstasi")
_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_STEPS = {pair for row in _ROWS for a, b in zip(row, row[1:]) for pair in (a + b, b + a)}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                   r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:(?:19|20)\d\d|\d\d)")

_DATE_LENGTHS = (4, 6, 7, 8, 10)


def guess_cost(value: str, words: dict[str, float] = _WORD_COST) -> float:
    """log10 of the guesses that the cheapest split of ``value`` needs; ``words`` has those of words."""
    low, n = value.lower(), len(value)
    plain = low.translate(_PLAIN)
    best = [0.0] + [math.inf] * n

    def reach(end: int, cost: float) -> None:
        if cost < best[end]:
            best[end] = cost

    repeat = walk = 0  # ends of the repeat and the walk that cover the current place
    for i in range(n):
        here = best[i]
        c = value[i]
        reach(i + 1, here + (1.0 if c.isdigit() else 1.4 if c.isalpha() and c == low[i] else 1.7))
        for j in range(i + _LENGTHS[0], min(n, i + _LENGTHS[1]) + 1):
            cost = min(words.get(low[i:j], math.inf), words.get(plain[i:j], math.inf) + 0.3)
            if cost < math.inf:
                reach(j, here + cost + (0.3 if value[i:j] != low[i:j] else 0))
        if repeat <= i:
            repeat = i + 1
            while repeat < n and value[repeat] == c:
                repeat += 1
        if walk <= i + 1:
            walk = i + 1
            while walk < n and low[walk - 1:walk + 1] in _STEPS:
                walk += 1
        for whole, base in ((repeat, 1.4), (walk, 1.7)):
            for end in (*range(i + 3, min(whole, i + _LENGTHS[1] + 1)), whole):
                if end - i >= 3:
                    reach(end, here + base + math.log10(end - i))
        if c.isdigit():
            for length in _DATE_LENGTHS:
                if i + length <= n and _DATE.fullmatch(value, i, i + length):
                    reach(i + length, here + (2.1 if length == 4 else 4.3))
    return best[n]


def _stated_words(text: str | None) -> list[str]:
    """Words of the values that ``text`` gives to credential names."""
    low = (text or "").lower()
    if not any(name in low for name in _CONTEXT_NAMES):
        return []
    return [w for m in _GIVEN.finditer(low) for w in re.split(r"[\W\d_]+", m[1]) if _LENGTHS[0] <= len(w) <= _LENGTHS[1]]


def word_costs(docs: DataFrame) -> dict[str, float]:
    """log10 of each common word's rank in ``docs``, with the common parts of passwords.

    A word is common if at least two different texts hold it and it occurs once in 2000 texts
    or more often, which bounds the list for any number of texts.  What is stated as a credential
    doesn't count, and neither does such a value found elsewhere, unless it is ten times as
    frequent there: a leaked password is no word.
    """
    @F.pandas_udf("array<string>")
    def stated(texts: pd.Series) -> pd.Series:
        return pd.Series([_stated_words(t) for t in texts], dtype="object")

    texts = docs.select("text", F.lower("text").alias("low"))
    named = reduce(Column.__or__, [F.col("low").contains(name) for name in _HINTS])  # spares most texts the pattern
    unstated = F.lower(F.regexp_replace("text", rf"""(?i){_STATED}\x20*["']?{_VALUE}""", " "))
    words = texts.select(text_key(F.col("text")).alias("text_hash"), F.explode(
        F.split(F.when(named, unstated).otherwise(F.col("low")), r"[^\p{L}]+")).alias("word"))
    leaked = docs.select(F.lit(None).cast("long").alias("text_hash"), F.explode(stated("text")).alias("word"))
    # Counted together: beside the hashes of texts, NULL marks a stated value.
    counts = words.where(F.length("word").between(*_LENGTHS)).unionByName(leaked).groupBy("word").agg(
        F.count("text_hash").alias("n"), (F.min("text_hash") != F.max("text_hash")).alias("shared"),
        F.count("word").alias("all"))
    common = counts.where(
        F.col("shared") & (F.col("n") >= docs.count() / 2000) & (F.col("n") >= 10 * (F.col("all") - F.col("n")))
    ).select("word", "n").collect()
    ranked = sorted(common, key=lambda r: (-r.n, r.word))
    costs = {r.word: math.log10(i + 2) for i, r in enumerate(ranked)}
    return costs | {w: min(c, costs.get(w, c)) for w, c in _WORD_COST.items()}


def find_spans(text: str | None, words: dict[str, float] = _WORD_COST) -> list[tuple[int, int, str]]:
    """(start, end, kind) sorted by start and kind, in code points, end exclusive."""
    if not text:
        return []
    low = text.lower()
    found = [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    if any(name in low for name in _NAMED):
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if any(name in low for name in _CONTEXT_NAMES):
        for m in _CONTEXT.finditer(text):
            start, end = m.span(1)
            known = any(s <= start and end <= e for s, e, _ in found)
            if end - start >= MIN_LENGTH and not known and not _LINK.match(m[1]) and guess_cost(m[1], words) >= MIN_COST:
                found.append((start, end, "value"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` (with a ``text``) plus ``secrets``: an array of (start, end, kind)."""
    words = docs.sparkSession.sparkContext.broadcast(word_costs(docs))

    @F.pandas_udf("array<struct<start: long, end: long, kind: string>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "end": e, "kind": k} for s, e, k in find_spans(t, words.value)] for t in texts],
                         dtype="object")

    kept = docs.drop("secrets")
    return kept.select("*", spans("text").alias("secrets"))


def masked(text: str | None, mark: str = "<secret>", words: dict[str, float] = _WORD_COST) -> str | None:
    """``text`` with every span replaced by ``mark``; overlapping spans become one."""
    spans = find_spans(text, words)
    if not spans:
        return text
    out, at = [], 0
    end = -1
    for s, e, _ in spans:
        if s >= end:
            out += [text[at:s], mark]
        end = at = max(end, e)
    return "".join([*out, text[at:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked."""
    words = docs.sparkSession.sparkContext.broadcast(word_costs(docs))

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(t, words=words.value) for t in texts], dtype="object")

    return docs.withColumn("text", clean("text"))
