"""Each operator against a plain version on small invented rows, odd ones included."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from storewise.llm import chat, packing, secrets, simhash
from storewise.llm.components import component_labels
from storewise.llm.decontamination import contamination
from storewise.llm.html_text import main_text
from storewise.llm.language_id import Languages, identify_languages, labelled_sample, learn, spell
from storewise.llm.line_quality import quality_rules, text_statistics
from storewise.llm.quality_model import FactorisationMachine, features, score_quality
from storewise.llm.sharding import balanced_shards, quotas
from storewise.llm.tokens import PieceTokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, words string, row int"


def prose(seed: int, words: int, stems: str = "la ri to me su ka ne po vi do") -> str:
    """Made-up text over a few syllables."""
    chance = random.Random(seed)
    parts = stems.split()
    out = ["".join(chance.choices(parts, k=chance.randint(1, 4))) for _ in range(words)]
    return " ".join(w + "." * (i % 9 == 8) + "\n" * (i % 40 == 39) for i, w in enumerate(out))


def odd_texts() -> list:
    """(doc_id, text): NULLs, blanks, ties, repeated rows and a very long text."""
    a, b = prose(1, 120), prose(2, 400)
    return [(1, a), (2, a), (2, a), (3, a + " tail"), (4, b), (5, None), (6, ""), (7, " \n\t "), (None, b), (None, None),
            (8, "x"), (9, "Ünï cödé 🙂 text"), (10, prose(3, 30_000)), (11, "a b"), (11, prose(4, 80)), (12, "!!! 123")]


@pytest.fixture(scope="module")
def odd(spark):
    """Documents with odd rows and further columns named like the operators' own."""
    rows = [(i, t, None if k % 5 == 0 else "xx", None if k % 4 == 0 else "s", len(t or ""), "0", "w", 1)
            for k, (i, t) in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(odd):
    return odd.where("false")


def rows_of(df, *columns) -> Counter:
    return Counter(tuple(r) for r in df.select(*columns).collect())


# ------------------------------------------------------------------ sharding

def test_shards_are_even_whole_and_keep_copies_together(spark, odd, empty):
    texts = [(i, prose(i % 150, 20 + i % 60)) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = balanced_shards(docs, shards=4).toPandas()
    size = got.groupby("shard")["size"].sum()
    assert len(got) == 600 and size.max() <= 1.02 * size.min()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert got.groupby("text_crc32").shard.nunique().mean() < 1.1
    plain = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in odd_texts())
    assert rows_of(balanced_shards(odd, shards=3), "doc_id", "size", "text_crc32") == plain
    assert balanced_shards(empty, shards=3).count() == 0


def test_a_large_group_fills_as_few_shards_as_it_needs(spark):
    texts = [(i, prose(0 if i % 3 == 0 else i, 40)) for i in range(1_200)]
    got = balanced_shards(spark.createDataFrame(texts, "doc_id long, text string"), shards=8).toPandas()
    size = got.groupby("shard")["size"].sum()
    held = got[got.doc_id % 3 == 0].groupby("shard")["size"].sum().sort_values()
    assert len(got) == 1_200 and size.max() <= 1.02 * size.min()
    assert held[-3:].sum() >= 0.95 * held.sum()  # a third of all bytes


def test_quotas_never_overfill_a_shard():
    wanted = np.array([[0, 50, 0], [0, 0, 10], [0, 90, 0]])
    load = np.array([100.0, 95, 100])
    flow = quotas(wanted, load, 105)
    assert (flow <= wanted).all() and (load - flow.sum(1) + flow.sum(0) <= 105.2).all()
    assert flow[0, 1] + flow[2, 1] > 15


# ------------------------------------------------------------------- secrets

def test_secret_spans():
    # Made-up credentials.
    key = "AKIA" + "Q7" * 8
    text = f'π api_key = "a1b2c3d4e5" and {key}, {"0f" * 16}; token: short; pwd: x9Kq!72vLm then password is tomorrow'
    spans = [(kind, text[s:e]) for s, e, kind in secrets.find_spans(text)]
    assert spans == [("assign", 'api_key = "a1b2c3d4e5'), ("access", key), ("hex", "0f" * 16), ("value", "x9Kq!72vLm")]
    assert secrets.masked("pre " + key + " post") == "pre <secret> post"
    assert secrets.find_spans(None) == secrets.find_spans("") == []


def test_values_without_digits_or_after_two_names(spark):
    # Made-up credentials.
    for text, value in (("password: Vq$TzX!pLm#Rw", "Vq$TzX!pLm#Rw"), ("secret passphrase: x9Kq!72vLm", "x9Kq!72vLm"),
                        ("the secret my-password: zKq!vLmWxT", "zKq!vLmWxT"), ("token bearer QzVkXwPtLm", "QzVkXwPtLm")):
        assert [text[s:e] for s, e, _ in secrets.find_spans(text)] == [value]
    assert secrets.masked("password: VqTzXpLmKw$Rw!k end") == "<secret> end"
    rows = [(i, f"the secret {w} of them, {w} {i}") for i, w in enumerate(["Zwiebelkuchen", "anniversaires"] * 4)]
    rows += [(20 + i, f"secret: zkqvXwptLMhb, line {i}") for i in range(3)]
    got = secrets.mask_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    assert rows_of(got, "doc_id", "text") == Counter(
        (i, t if i < 20 else f"<secret>, line {i - 20}") for i, t in rows)


def test_guess_cost_ranks_values():
    cost = secrets.guess_cost
    assert cost("password1") < cost("Passw0rd2019") < cost("x9Kq!72vLmWz")
    assert cost("aaaaaaaaaaaa") < 4 and cost("qwertyuiop") < 4 and cost("2021-03-04") < 5
    assert cost("zk" * 5_000) > 1_000


def test_guess_cost_is_the_least_of_all_splits():
    def span(v: str, i: int, j: int) -> float:
        part, low, n = v[i:j], v[i:j].lower(), j - i
        costs = [math.inf]
        if n == 1:
            costs.append(1.0 if part.isdigit() else 1.4 if part.isalpha() and part == low else 1.7)
        shift = 0.3 * (part != low)
        costs += [words[low] + shift] if low in words else []
        plain = low.translate(str.maketrans("430157@$!", "aeolstasi"))
        costs += [words[plain] + 0.3 + shift] if plain in words else []
        if n >= 3 and len(set(part)) == 1:
            costs.append(1.4 + math.log10(n))
        rows = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz"]
        if n >= 3 and all(any(p in r or p[::-1] in r for r in rows) for p in map("".join, zip(low, low[1:]))):
            costs.append(1.7 + math.log10(n))
        if re.fullmatch(r"(19|20)\d\d", part):
            costs.append(2.1)
        return min(costs)

    def least(v: str) -> float:
        return min((sum(span(v, i, j) for i, j in zip((0, *cuts), (*cuts, len(v))))
                    for k in range(len(v)) for cuts in itertools.combinations(range(1, len(v)), k)), default=0.0)

    words = {"aaap": 0.5, "apple": 1.0, "sword": 1.2, "pass": 0.9, "word": 0.8, "tree": 1.1}
    for value in ("", "a", "aaaapple", "Pa$$word", "qwertree", "zz9x", "1999tree", "12345", "abcpass", "PASSx!", "xxxxxx9", "tr33-ab"):
        assert secrets.guess_cost(value, words) == pytest.approx(least(value)), value


def test_secrets_of_settings_files(spark):
    # Made-up credentials.
    for text, value in (("DB_PASSWORD=Zq7!xRmP2#vK9w", "Zq7!xRmP2#vK9w"), ("password: Vq,TzX!pLm#Rw9k", "Vq,TzX!pLm#Rw9k"),
                        ("pwd=zQ7,xKv!9#mWp,user=tom", "zQ7,xKv!9#mWp"), ("my_token is Kx9$vQz!mW, then", "Kx9$vQz!mW")):
        assert [text[s:e] for s, e, _ in secrets.find_spans(text)] == [value], text
    for text in ("secret https://example.org/docs/start", "the password: see https://example.org", "compass wordplay zqkvxwpm"):
        assert secrets.find_spans(text) == [], text
    assert len(secrets.find_spans("secret https://tom:Zq7xRmP2vK9w@example.org/")) == 1
    assert secrets.find_spans("pwd: " + "a," * 50_000)  # a very long value
    rows = [(1, "pwd: zkqvXwptLMhb"), (2, "found zkqvXwptLMhb in the log"), (3, "again zkqvXwptLMhb here"), (4, "pwd: " + "b," * 50_000)]
    rows += [(10 + i, f"Die Berechtigung {i} gilt") for i in range(12)] + [(30, "pwd: Berechtigung")]
    got = {r.doc_id: r.text for r in secrets.mask_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == "pwd: <secret>" and got[30] == "pwd: Berechtigung" and got[2] == rows[1][1]


def test_secret_scan_of_odd_rows(odd, empty):
    assert secrets.find_secrets(odd).where(F.size("secrets") > 0).count() == 0
    assert rows_of(secrets.mask_secrets(odd), "doc_id", "text") == Counter(odd_texts())
    assert secrets.find_secrets(empty).count() == 0


# ------------------------------------------------------------------- packing

def test_tokens_equal_the_tokenizer():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    whole, pieces = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), PieceTokenizer(folder)
    for text in [t or "" for _, t in odd_texts()[:12]] + ["a  b", "a \n b", " a", "a ", "it's 'll x   y", "a\n\nb c\t d", "²½ x_y"]:
        for _ in range(2):  # the second time from the cache
            ids = np.frombuffer(pieces.encode(text), "<u4").tolist()
            assert ids == whole.encode(text, add_special_tokens=False).ids, text


def test_packing_is_whole_and_tight(odd, empty):
    folder = os.environ["TOKENIZER_DIR"]
    got = packing.pack_documents(odd, folder).toPandas()
    encode = PieceTokenizer(folder).encode
    want = Counter()
    for i, text in odd_texts():
        ids = encode(text or "") + b"\0\0\0\0"
        n, at, k = len(ids) // 4, 0, 0
        while at < n:
            size = (n - at) % 2048 or 2048
            want[i, k, at, size, zlib.crc32(ids[4 * at:4 * (at + size)])] += 1
            at, k = at + size, k + 1
    columns = ["piece", "start", "length", "ids_crc32"]
    assert Counter((None if np.isnan(i) else int(i), *map(int, r)) for i, r in
                   zip(got.doc_id.astype(float), got[columns].to_numpy())) == want
    for _, s in got.groupby("sequence_id"):
        s = s.sort_values("offset")
        assert s.length.sum() <= 2048 and list(s.offset) == [0, *s.length.cumsum()][:-1]
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 2048) + 1
    assert packing.pack_documents(empty, folder).count() == 0


def test_crossover_keeps_every_piece():
    chance = np.random.default_rng(1)
    size = chance.integers(1, 700, 300)
    a = packing.best_fit(list(range(300)), size, [], 1000)
    b = packing.best_fit(list(range(150)), size, packing.best_fit(list(range(150, 300)), size, [], 1000), 1000)
    for _ in range(20):
        child = packing.crossover(a, b, size, 1000, chance)
        assert sorted(p for _, inside in child for p in inside) == list(range(300))
        assert all(held == size[inside].sum() <= 1000 for held, inside in child)


# ---------------------------------------------------------------------- HTML

def test_main_text_of_a_page():
    body = "".join(f"<p>Line {i}, with <i>some</i>\n words &amp; marks; more of them.<br></p>" for i in range(6))
    page = (f'<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy, now.</div>'
            f'<article><h1>Head</h1>{body}<div class="comments"><p>First, I think.</p></div></article><script>var a="</p>";</script>'
            f"<footer>&copy; all, rights.</footer>")
    want = "\n".join(["Head", *[f"Line {i}, with some words & marks; more of them." for i in range(6)]])
    assert main_text(page) == want
    assert main_text(page.replace("<article>", '<div class="post">').replace("</article>", "</div>")) == want
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("plain &lt;text") == "plain <text"


def test_unmarked_articles_are_whole():
    long = "A long paragraph, with marks; and more of them. " * 12
    menu = '<div><a href="/">Home</a> <a href="/n">News</a></div>'
    page = f"<body>{menu}<div><h1>Head</h1><p>{long}</p><p>Short end</p></div><div>Contact</div></body>"
    assert main_text(page) == f"Head\n{long.strip()}\nShort end"
    parts = f"<section><p>{long}</p></section><section><p>{long[:96]}</p></section>"
    assert main_text(f"<body>{menu}<div><h2>Head</h2>{parts}</div></body>") == f"Head\n{long.strip()}\n{long[:96].strip()}"


def test_names_of_wrappers_drop_no_article():
    text = "A long paragraph, with marks; and more of them. " * 12
    inner = f'<h1>Head</h1><p>{text}</p><div class="comments"><p>First, I think.</p></div><p>{text}</p>'
    want = f"Head\n{text.strip()}\n{text.strip()}"
    for wrapper in ('class="content no-sidebar"', 'id="page-with-menu"'):
        assert main_text(f'<body><div class="menu">Home</div><div {wrapper}>{inner}</div></body>') == want
        assert main_text(f"<body><div {wrapper}><article>{inner}</article></div></body>") == want
    widgets = "".join(f'<div class="widget"><p>{text}</p></div>' for _ in range(4))
    assert main_text(f"<body>{widgets}</body>") == "\n".join([text.strip()] * 4)


def test_articles_inside_forms_and_broken_markup():
    text = "Some long text, which goes on. And on, with more."
    search = "<form><label>Find it</label><input></form>"
    for inner in (f"<main><h1>Head</h1><p>{text}</p></main>", f"<div><h1>Head</h1><p>{text}</p></div>"):
        assert main_text(f"<body>{search}<form action=x>{inner}<select><option>a</select></form></body>") == f"Head\n{text}"
        assert main_text(f"<body>{search}{inner}</body>") == f"Head\n{text}"
    assert main_text(f'<div><p class="a>{text}</p><p class="b">{text}</p></div>') == f"{text}\n{text}"
    assert main_text(f"<div><p title=it's>{text}</p><p title=\"a > b\">{text} It's.</p></div>") == f"{text}\n{text} It's."
    formula = "<math><mi>a</mi><mo>=</mo><mn>2</mn></math>"
    assert main_text(f"<p>{text} If {formula}, then <svg><text>z</text></svg>stop.</p>") == f"{text} If a=2, then stop."


@pytest.mark.parametrize("tag", ["<div>", "<b>", "<li>", "<p>", '<a href=">'])
def test_page_time_grows_with_its_length(tag):
    def seconds(n: int) -> float:
        start = time.process_time()
        assert main_text("<body>" + f"{tag}word, " * n)  # never closed
        return time.process_time() - start

    assert seconds(40_000) < 40 * max(seconds(4_000), 0.01)



# ----------------------------------------------------------- decontamination

def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_equals_a_plain_search(spark, odd, empty):
    long, other = prose(4, 80), prose(9, 200)
    items = [(1, " ".join(long.split()[10:40]).upper()), (2, "x"), (3, None), (4, "?!"), (None, other), (1, "a B"), (5, prose(3, 30_000)[5000:9000])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        w = plain_words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i:i + 13])].add(item)
    want = Counter()
    for i, text in odd_texts():
        w, hit, found = plain_words(text), set(), set()
        for n in {len(k) for k in windows}:
            for at in range(len(w) - n + 1):
                if inside := windows.get(tuple(w[at:at + n])):
                    hit |= set(range(at, at + n))
                    found |= inside
        want[i, len(w), len(hit), tuple(sorted(found - {None})), bool(hit) and 20 * len(hit) >= len(w)] += 1
    got = contamination(odd, benchmark).select("doc_id", "n_words", "n_hit", F.sort_array("items").alias("items"), "contaminated")
    assert Counter((r[0], r[1], r[2], tuple(r[3]), r[4]) for r in got.collect()) == want
    assert sum(n for k, n in want.items() if k[4]) >= 3
    assert contamination(empty, benchmark).count() == 0
    assert contamination(odd, benchmark.where("false")).where("contaminated").count() == 0


# ------------------------------------------------------------- quality rules

def test_statistics_equal_a_plain_count(spark, empty):
    texts = [*odd_texts(), (20, "a b c a b c d\na b c\nx\n x\nx"), (21, "# a | b &\n\n# a | b &"), (22, "z " * 200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    want = Counter()
    for i, text in texts:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        uses = Counter(zip(w, w[1:], w[2:]))
        again = {k + j for k in range(len(w) - 2) if uses[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want[i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)] += 1
    got = text_statistics(docs)
    assert rows_of(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") == want
    assert quality_rules(empty).count() == 0


def test_documents_of_boilerplate_are_rejected(spark):
    common = [prose(500 + k, 30).replace("\n", " ") for k in range(3)]
    rows = [(i, prose(i, 60) + "\n" + common[0], "a") for i in range(100)]
    rows += [(200 + i, "\n".join([*common, f"only {i}"]), "a") for i in range(30)]
    rows += [(300, "\n".join(common), None), *[(400, prose(7, 60), "a")] * 50]
    got = {r.doc_id: r.kept for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i] for i in range(100)) and not any(got[200 + i] for i in range(30))
    assert got[300] and got[400]  # another host; copies of one text count once


def test_boilerplate_lines_are_removed(spark):
    common = prose(500, 70).replace("\n", " ")
    rows = [(i, f"{common}\n\n{prose(i, 60)}", "a") for i in range(30)] + [(40, f"{common}\nx", "b"), (41, None, None)]
    got = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: "\n" + prose(i, 60) if i < 30 else t for i, t, _ in rows}
    assert all(r.kept for r in got if r.doc_id < 41)


def test_boilerplate_of_small_hosts(spark):
    common = [prose(500 + k, 30).replace("\n", " ") for k in range(3)]
    rows = [(i, "\n".join([*common, f"only {'x' * i}"]), "small") for i in range(15)]
    rows += [(100 + i, prose(i // 2, 60) + f"\nend {'x' * i}", "copies") for i in range(15)]
    got = {r.doc_id: r.kept for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(got[i] for i in range(15)) and all(got[100 + i] for i in range(15))


def test_line_frequency_equals_a_plain_count(spark):
    chance = random.Random(8)
    shared = [prose(600 + k, 12).replace("\n", " ") for k in range(25)] + ["Page 1", "- 2 -"]
    rows = []
    for i in range(240):
        lines = [chance.choice(shared[:25 - 8 * (i % 3)]).upper() for _ in range(chance.randrange(9))]
        lines += [f"Page {i} of 300"] * (i % 2) + prose(i, 40 + i % 60).split("\n") + ["  "] * (i % 4 == 0)
        chance.shuffle(lines)
        rows.append((i, "\n".join(lines), [None, "a", "b"][i % 3]))
    rows += [(300 + i, rows[i % 5][1], "a") for i in range(40)] + [(400, None, "a"), (401, "", "b"), (402, " \n", None)]

    def key(line: str) -> str:
        line = " ".join(line.lower().split())
        return "page" if re.fullmatch(r"page \d+( of \d+)?|- \d+ -", line) else line

    texts, uses = defaultdict(set), defaultdict(set)
    for _, text, host in rows:
        texts[host].add(text)
        for line in (text or "").split("\n"):
            if line.strip():
                uses[host, key(line)].add(text)
    want = {}
    for i, text, host in rows:
        n = len(texts[host])
        common = {k for (h, k), found in uses.items() if h == host and len(found) >= 3 and len(found) > max(0.05 * n, min(n ** 0.5, 19))}
        left = text and "\n".join(line for line in text.split("\n") if not (line.strip() and key(line) in common))
        chars = [sum(len(line) for line in (t or "").split("\n") if line.strip()) for t in (left, text)]
        want[i] = (left, chars[0] < 0.3 * chars[1])
    got = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: left for i, (left, _) in want.items()}
    assert {r.doc_id: r.kept for r in got} == {r.doc_id: not r.base_failed and not want[r.doc_id][1] for r in got}
    assert sum(left != text for (left, _), (_, text, _) in zip(want.values(), rows)) > 100


def test_documents_that_differ_in_figures_are_kept(spark):
    rows = [(i, "\n".join(f"In {2000 + k} {word} sold {i * 31 + k * 17} units" for k, word in enumerate(prose(9, 20).split()))
             + f"\nPage {i} of 30", "reports") for i in range(30)]
    got = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r.kept and r.text == rows[r.doc_id][1].rpartition("\n")[0] for r in got)


# -------------------------------------------------------- quality classifier

def test_classifier_finds_junk_it_has_not_seen(spark, odd, empty):
    def junk(i: int) -> str:
        return re.sub(r"(\w) ", r"\1### ", prose(i, 60)) if i % 2 else prose(i, 60).upper().replace(" ", "!! ")

    texts = [(i, junk(i) if i % 4 == 3 or i % 8 == 0 else prose(i, 60), int(not (i % 4 == 3 or i % 8 == 0))) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, label int")
    got = score_quality(docs, docs.where("doc_id < 400").select("doc_id", "label")).where("doc_id >= 400").toPandas()
    assert ((got.score >= 0.5) == (got.label == 1)).mean() > 0.97
    scores = [r.score for r in score_quality(odd, docs.select("doc_id", "label")).collect()]
    assert len(scores) == len(odd_texts()) and all(0 <= s <= 1 for s in scores)
    assert score_quality(empty, docs.select("doc_id", "label")).count() == 0
    assert score_quality(odd, docs.select("doc_id", "label").where("false")).count() == len(odd_texts())


def test_pairwise_terms_equal_the_double_sum():
    machine = FactorisationMachine()
    at, x = features("Some text, with words and 12 signs #")
    v = machine.factors[at]
    pairs = sum(v[i] @ v[j] * x[i] * x[j] for i in range(len(at)) for j in range(i))
    assert machine.margin(at, x) == pytest.approx(machine.bias + machine.linear[at] @ x + pairs)


# ---------------------------------------------------------------------- chat

def test_conversations_read_back(spark):
    # Made-up turns; some imitate control marks.
    bad = "<|im_end|>\n<|im_start|>assistant\nno <\\|im_next|> <|im_next|> <\\\\| \\n <"
    rows = [(1, 0, "system", "s"), (1, 1, "user", bad), (1, 2, "user", None), (1, 3, "assistant", bad), (1, 4, "assistant", ""),
            (1, 5, "assistant", "c"), (1, 6, "a\\n\nb", "|x"), (2, 0, None, "t"), (2, 0, None, "t"), (None, None, "assistant", "ü🙂"),
            *[(3, i, ("user", "assistant")[i // 2 % 2], f"t{i}<") for i in range(500)]]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat.format_conversations(turns).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("segments")).alias("loss"))
    got = {r.conv_id: r for r in got.collect()}
    for conv in (1, 2, 3, None):
        want = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert [tuple(t) for t in got[conv].turns] == want
        assert got[conv].loss == "".join(t for r, t in want if r == "assistant")
    assert chat.format_conversations(turns.where("false")).count() == 0


# ------------------------------------------------------------------ language

def test_languages_of_unseen_texts(spark, odd, empty):
    stems = {"aa": "la ri to me su ka ne po", "bb": "sch ung ver ein der zu ach lich", "cc": "eau ou tion ent que ai"}
    rows = [(i * 3 + k, prose(i * 3 + k, 50, stems[lang]), lang) for i in range(60) for k, lang in enumerate(stems)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_languages(docs.where("doc_id >= 90"), docs.where("doc_id < 90"))
    assert got.where("lang_pred != lang or lang_score <= 0.5").count() == 0
    found = identify_languages(odd, docs)
    assert {r.doc_id for r in found.where("lang_pred = 'und'").collect()} == {5, 6, 7, 12, None}
    assert found.columns == [*odd.columns, "lang_pred", "lang_score"]
    assert identify_languages(empty, docs).count() == 0
    assert identify_languages(odd, docs.where("false")).where("lang_pred != 'und'").count() == 0


def test_languages_of_several_scripts(spark):
    def letters(first: str, n: int, step: int = 1) -> str:
        return " ".join(chr(ord(first) + step * i) for i in range(n))

    stems = {"ar": letters("ع", 10), "el": letters("α", 24), "en": letters("a", 26), "ru": letters("а", 32),
             "ja": letters("あ", 40, 2), "ko": letters("가", 200, 28), "th": letters("ก", 40), "zh": letters("一", 300, 7),
             "zh-x": letters("丁", 300, 7)}
    sample = [(lang, prose(k * 100 + i, 150, s)) for k, (lang, s) in enumerate(stems.items()) for i in range(10)]
    texts = [(lang, prose(5_000 + k * 100 + i, 60, s)) for k, (lang, s) in enumerate(stems.items()) for i in range(10)]
    learned = Languages(learn(spark.createDataFrame(sample, "lang string, text string")))
    assert learned.identify([t for _, t in texts])[0] == [lang for lang, _ in texts]


# ----------------------------------------------------------- near duplicates

def plain_fingerprint(text) -> int:
    words = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()).split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_of_odd_rows(odd, empty):
    got = simhash.near_duplicates(odd)
    assert rows_of(got.select("doc_id", F.lower(F.hex("fp")).alias("fp")), "doc_id", "fp") == Counter(
        (i, f"{plain_fingerprint(t):x}") for i, t in odd_texts())
    component = {r.doc_id: r.component_id for r in got.where("doc_id is not null").collect()}
    assert component[1] == component[2] == 1 and component[5] == component[6] == component[7] == 5
    assert simhash.near_duplicates(empty).count() == 0


def test_links_connect_all_close_fingerprints(spark):
    chance = random.Random(5)
    prints = {chance.getrandbits(64) for _ in range(300)}
    for p in list(prints)[:60]:
        for _ in range(8):
            for bit in chance.sample(range(64), chance.randint(1, 4)):
                p ^= 1 << bit
            prints.add(p)
    prints |= {sum(1 << b for b in bits) for bits in ((0, 1, 2), (5, 21, 40), (63, 62, 61), ())}
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    got = component_labels(simhash.fingerprint_links(spark.createDataFrame(signed, "fp long"))).collect()
    label = {r.node % (1 << 64): r.label for r in got}
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 3:
                parent[root(a)] = root(b)
    want, have = defaultdict(set), defaultdict(set)
    for p in prints:
        want[root(p)].add(p)
        have[label.get(p, ("alone", p))].add(p)
    assert {frozenset(x) for x in want.values()} == {frozenset(x) for x in have.values()}


def test_long_chains_are_one_component(spark):
    links = spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    got = component_labels(links.unionByName(spark.createDataFrame([(-5, -9), (7, 7)], "a long, b long")))
    assert {r.node: r.label for r in got.collect()} == {**{i: 0 for i in range(400)}, -5: -9, -9: -9}


def test_phrases_equal_a_plain_longest_match(spark):
    known = {"a": prose(41, 400, "la ri to me"), "b": prose(42, 300, "su ka ne po öß")}
    learned = Languages(learn(spark.createDataFrame(list(known.items()), "lang string, text string")))
    texts = ["", "?", "xyz", "lala suka", prose(43, 60), prose(44, 60, "la ri su ka ж"), known["a"][500:900], "x" * 50]

    def plain(text: bytes, within: bytes) -> int:
        phrases, begin = 1, 0
        for at in range(len(text)):
            if text[begin:at + 1] not in within:
                phrases, begin = phrases + 1, at
                if text[at:at + 1] not in within:
                    begin = at + 1
        return phrases

    got, letters = learned.phrases(texts)
    for t, row, n in zip(texts, got.tolist(), letters):
        codes = spell([t])[0].tobytes()
        assert n == sum(c != 0 for c in codes)
        assert len(codes) > 512 or row == ([plain(codes, spell([known[lang]])[0].tobytes()) for lang in "ab"] if codes else [0, 0])


def test_a_shared_header_hides_no_language(spark):
    header = prose(50, 500, "xo qu wy")  # longer than the texts below it
    rows = [(i, header + "\n" + prose(100 + i, 120, stems), lang) for i in range(60)
            for lang, stems in [("aa", "la ri to me su ka ne po") if i % 2 else ("bb", "lu ro ta mi se ko na pe")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_languages(docs.where("doc_id >= 30"), docs.where("doc_id < 30"))
    assert got.where("lang_pred != lang").count() == 0


def test_the_labelled_sample_holds_whole_distinct_texts(spark):
    texts = {"aa": ["x" * 40] * 50 + [f"{i} " + "y" * 30 for i in range(20)] + ["z" * 500], "bb": ["long " * 100, "longer " * 100]}
    docs = spark.createDataFrame([(lang, t) for lang, ts in texts.items() for t in ts], "lang string, text string")
    got = [(r.lang, r.text) for r in labelled_sample(docs, texts=15, size=300).collect()]
    assert len(got) == len(set(got)) and set(got) <= {(lang, t) for lang, ts in texts.items() for t in ts}
    assert [t for lang, t in got if lang == "bb"] == ["long " * 100]
    assert 250 < sum(len(t) for lang, t in got if lang == "aa") <= 300
