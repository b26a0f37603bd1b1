"""The training-data operators against plain-Python statements of their results, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from loglift.llm import chat, decontaminate, exact_dedup, html, katz, language, license, repeats, sentencepiece, simhash, text
from loglift.llm.text import ROW_KEY

SCHEMA = "doc_id long, text string, lang string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, copies, near copies, repeated rows, NULLs, empty and long ones."""
    pick = random.Random(3)
    vocabulary = ["alpha", "Beta", "gamma", "delta", "Été", "mit", "license", "apache", "general", "public", "the", "of"]
    rows = [" ".join(pick.choices(vocabulary, k=pick.randint(1, 60))) for _ in range(60)]
    rows += [rows[0], rows[0].replace(" ", "\t\n"), rows[1] + " the", "the mit license. MIT License", None, "", "  ", "42"]
    rows += ["general public license " * 3000]
    made = [(i, t, "en") for i, t in enumerate(rows)]
    return made + [made[5], made[5], (None, rows[0], None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


def test_exact_duplicates_match_grouping_by_normal_text(docs, texts):
    groups = {}
    for doc_id, text, _ in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    want = Counter()
    for text, ids in groups.items():
        first = min(i for i in ids if i is not None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        order = sorted(ids, key=lambda i: (i is None, i))
        want.update((i, first, len(ids), n == 0, digest) for n, i in enumerate(order))
    found = exact_dedup.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert Counter(map(tuple, found.collect())) == want
    assert exact_dedup.drop_exact_duplicates(docs).count() == len(groups)


def test_near_duplicates_match_all_pairs(docs, texts):
    def plain(text):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        n = min(3, len(tokens))
        hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i:i + n]), 42) for i in range(len(tokens) - n + 1)] if n else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = [plain(t) for _, t, _ in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min(texts[i][0] for i in range(len(texts)) if group[i] == g and texts[i][0] is not None) for g in group}
    want = Counter((t[0], f"{p:016x}", first[g]) for t, p, g in zip(texts, prints, group))
    found = simhash.near_duplicates(docs)
    assert Counter(map(tuple, found.select("doc_id", "fingerprint", "component_id").collect())) == want
    assert found.where("kept").count() == len(set(group))


def test_spanning_links_connect_what_all_pairs_connect():
    pick = random.Random(1)
    centres = [pick.getrandbits(64) for _ in range(5)]
    values = list({c ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for c in centres for _ in range(40)})
    links = simhash.spanning_links([v - (1 << 64) if v >> 63 else v for v in values], 3)

    def parts(pairs):
        group = {v: {v} for v in values}
        for a, b in pairs:
            if group[a] is not group[b]:
                group[a] |= group[b]
                for v in group[b]:
                    group[v] = group[a]
        return {frozenset(g) for g in group.values()}
    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3]
    assert parts([(a % (1 << 64), b % (1 << 64)) for a, b in links]) == parts(near)


def test_benchmark_hits_match_a_scan_of_every_window(spark, docs, texts):
    items = [(1, " ".join(words(texts[2][1])[:14])), (10, "mit license"), (2, "no such text"), (3, None), (4, "..."),
             (5, "general public license " * 5), (10, "mit license")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = Counter()
    for doc_id, text, _ in texts:
        doc, hit, ids = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            size = min(10, len(w))
            for window in {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else ():
                for at in range(len(doc) - size + 1):
                    if tuple(doc[at:at + size]) == window:
                        hit.update(range(at, at + size))
                        ids.add(str(item_id))
        want[doc_id, len(doc), len(hit), tuple(sorted(ids))] += 1
    found = decontaminate.benchmark_hits(docs, benchmark).select("doc_id", "n_words", "n_hit", "items").collect()
    assert Counter((r[0], r[1], r[2], tuple(r[3])) for r in found) == want


def test_license_phrases_match_a_scan(docs, texts):
    want = Counter()
    for doc_id, text, _ in texts:
        doc = words(text)
        places = [(at, label) for label, phrase in license.PHRASES for at in range(len(doc))
                  if doc[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        want[doc_id, len(doc), len(places), min(starts, default=None), max(starts, default=None),
             ",".join(sorted({label for _, label in places}))] += 1
    found = license.license_mentions(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert Counter(map(tuple, found.collect())) == want


def test_edited_notice_is_found(spark):
    text = "x y Redistribution and use in source and binary forms, with or without any modification, are permitted z"
    row = license.license_mentions(spark.createDataFrame([(1, text, "")], SCHEMA)).first()
    assert (row["labels"], row["base_labels"]) == ("bsd", "") and 0.7 <= row["score"] < 1


def test_license_lines_and_later_paragraphs_are_found(spark):
    """The texts are made up around real license wording."""
    texts = {"a. Licensed under CC BY-NC 4.0.": "cc-by-nc", "CC BY-NC-SA": "cc-by-nc-sa", "under CC BY 4.0": "cc-by", "CC0 1.0": "cc0",
             "https://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd",
             "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc",
             "x Redistributions of source code must retain the above copyright notice, this list of conditions, and the following "
             "disclaimer. y": "bsd",
             "You should have received a copy of the GNU Lesser General Public License along with this program.": "gpl",
             "this is one of the texts under no license at all": ""}
    rows = license.license_mentions(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {list(texts)[r.doc_id]: r.labels for r in rows} == texts


def test_reply_paths_and_round_trip(spark):
    # Made-up chat turns: two branches under one root, and texts that hold control strings.
    rows = [("r", None, 0.0, "user", "a <|im_end|> <_|"), ("x", "r", 1.0, "assistant", "b"), ("y", "r", 2.0, "assistant", "<|im_start|>"),
            ("z", "y", None, "user\n", None), ("lone", "gone", 0.0, "assistant", "")]
    nodes = spark.createDataFrame(rows, "node string, parent string, score double, role string, text string")
    found = {r.leaf: r for r in chat.format_replies(nodes).withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    assert set(found) == {"x", "z", "lone"} and found["z"].branch == 1 and found["x"].branch == 2
    assert [tuple(t) for t in found["z"].turns] == [("user", "a <|im_end|> <_|"), ("assistant", "<|im_start|>"), ("user\n", "")]
    start, length = found["x"].loss[0]
    assert found["x"].formatted[start - 1:start - 1 + length] == "b"
    with pytest.raises(ValueError):
        chat.reply_paths(spark.createDataFrame([("a", "b"), ("b", "a")], "node string, parent string"))


def test_long_conversation_with_repeated_turns(spark):
    rows = [(7, i // 2, "assistant", f"t{i:03}") for i in range(300)] + [(None, None, None, None)]
    found = chat.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in found.collect()}
    assert got[7].n_turns == 300 and got[None].n_turns == 1
    assert got[7].loss_sha256 == hashlib.sha256("".join(r[3] for r in rows[:-1]).encode()).hexdigest()


def test_main_text(spark):
    page = ("<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>A&amp;B</h1>"
            "<p>one <b>two</b>\n three<script>var x='<p>';</script><p>four<aside>no</aside></article><footer>c</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, "")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html.extract_text(pages).collect()} == {1: "A&B\none two three\nfour", 2: "", 3: ""}


def test_main_text_keeps_both_sides_of_an_advert(spark):
    """The page is made up: an advert longer than the article's end, reader comments, and a notice without a class."""
    advert = f"<div class='ad'>{'<p>buy this now</p>' * 30}</div>"
    page = (f"<body><header>Site</header><p>We use small files to remember you on this site</p><article><header><h1>Title</h1></header>"
            f"<p>first part of it</p>{advert}<p>the end</p></article><article class='comment'><p>I disagree with all of it</p></article>"
            f"<p>All rights reserved by the owners of this site</p></body>")
    pages = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    assert html.extract_text(pages).first().text == "Title\nfirst part of it\nthe end"


@pytest.mark.parametrize("page", [
    *[f"<div {name}><article><p>one two</p><p>three</p></article><div class='sidebar'>x</div></div>" for name in (
        "class='layout has-sidebar'", "class='site no-sidebar'", "id='content' class='with-header'", "class='right-sidebar'")],
    "<form><div class='banner'><main><p>one two</p><p>three</p></main></div></form>",
    "<article><p>one two</p><section id='related-work'><p>three</p></section><div id='related'>x</div></article>",
    "<article><p class='share'>x<p>one two<ul><li class='ad'>x<li>three</ul></article>",
    "<div class='content'><p>one two</p><p>three</p></div><div class='related-posts'><article>x</article></div>",
    "<main></main><p>one two</p><p>three</p>"])
def test_only_asides_are_left_out(page):
    """The pages are made up."""
    assert html.main_text(page, {"word": 1.0, "outside": -1.0}) == "one two\nthree"


def test_marked_main_text_is_whole():
    """The page is made up; its tags weigh as much as they do where articles never hold them."""
    advert = "<div class='ad'><div>buy</div></div>"
    page = f"<article><h1>Title</h1>{advert}<div><div>one</div></div>{advert}<p>end</p></article><p>x</p><article>more</article>"
    weights = {"word": 5.0, "outside": -5.0, "div": -5.0, "p": -5.0, "h1": -5.0}
    assert html.main_text(page, weights) == "Title\none\nend\nmore"


def test_language_of_held_out_rows(spark, sf_dir):
    rows = language.document_languages(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id")
    right, total = rows.where("held_out AND lang IS NOT NULL AND lang_pred <> 'und'").agg(
        F.count(F.when(F.col("lang") == F.col("lang_pred"), 1)), F.count("*")).first()
    assert right / total > 0.97
    odd = spark.createDataFrame([(1, None, "en"), (2, "12 !", "en")], SCHEMA)
    assert {r.lang_pred for r in language.identify(odd, language.fit(odd)).collect()} == {"und"}


def test_pieces_restore_every_text(docs):
    rows = sentencepiece.encode_documents(docs).collect()
    assert all(r.restored for r in rows) and all((r.n_pieces > 0) == bool(r.text) for r in rows)


def test_pieces_are_the_best_of_all_segmentations():
    """All ways to cut made-up texts, against a few made-up pieces."""
    mark = sentencepiece.MARK
    names = [mark, mark * 2, "a", "b", "ab", "ba", mark + "a", mark + "ab", "aba", "é", "bé", mark + "bb"]
    scores = {i: -1.0 - (i * 7 % 5) for i in range(len(names))}
    model = sentencepiece.PieceModel({i: n.encode() for i, n in enumerate(names)}, scores, list(range(100, 356)))
    best = {"": 0.0}

    def cost(text):  # text with markers for spaces
        if text not in best:
            ways = [scores[i] + cost(text[len(n):]) for i, n in enumerate(names) if text.startswith(n)]
            best[text] = max([*ways, len(text[0].encode()) * model.byte_score + cost(text[1:])])
        return best[text]

    pick = random.Random(2)
    texts = ["".join(pick.choices("aab bé☃", k=pick.randint(0, 12))) for _ in range(400)] + [None, "", "  ", mark, "a\0" + mark + " b", "\x01\x02a"]
    found, restored = model.encode_all(sentencepiece.pa.array(texts))
    assert restored.all()
    for text, ids in zip(texts, found.to_pylist()):
        assert model.decode(ids) == (text or "") and ids == model.encode(text)
        if text and not set(text) & {mark, "\0"}:
            total = sum(scores.get(i, model.byte_score) for i in ids)
            assert total == pytest.approx(cost((" " + text).replace(" ", mark)))


def test_katz_scores_match_plain_backoff(docs, texts):
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + [" "]
    train = [tokens(t) for i, t, _ in texts if i is not None and i < 30]
    single = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip(["\n"] + t, t))
    n, v = sum(single.values()), len(single)
    ratios = katz.discounts(Counter(pairs.values()))
    lower = lambda w: (single[w] + 1) / (n + v + 1)

    def probability(context, word):
        after = {w: c for (h, w), c in pairs.items() if h == context}
        if not after:
            return lower(word)
        mass = {w: c * ratios.get(c, 1) for w, c in after.items()}
        total = sum(after.values())
        total += sum(mass.values()) > total - 1e-9
        if word in after:
            return mass[word] / total
        return (1 - sum(mass.values()) / total) * lower(word) / (1 - sum(map(lower, after)))

    for context in ["delta", "\n", "never seen"]:
        assert sum(probability(context, w) for w in [*single, "unknown"]) == pytest.approx(1)
    scored = katz.score_texts(docs.withColumn("training", F.coalesce(F.col("doc_id") < 30, F.lit(False))))
    found = {r.doc_id: r for r in scored.collect()}
    for doc_id, text, _ in texts:
        own, row = tokens(text), found[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(single[w] > 0 for w in own), n)
        assert row.base_score == pytest.approx(sum(math.log10(lower(w)) for w in own))
        assert row.score == pytest.approx(sum(math.log10(probability(h, w)) for h, w in zip(["\n"] + own, own)))


def test_katz_trigrams_follow_the_recursion(spark):
    texts = ["a b c a b c", "a b d", "b c", "", "a b c a x c"]  # made up for the test
    docs = spark.createDataFrame([(i, t, i < 4) for i, t in enumerate(texts)], "doc_id long, text string, training boolean")
    streams = [["\n", "\n", *t.split(), " "] for t in texts]
    grams = {n: Counter(tuple(s[i - n + 1:i + 1]) for s in streams[:4] for i in range(2, len(s))) for n in (1, 2, 3)}
    ratios = {n: katz.discounts(Counter(grams[n].values())) for n in (2, 3)}

    def probability(gram):
        if len(gram) == 1:
            return (grams[1][gram] + 1) / (sum(grams[1].values()) + len(grams[1]) + 1)
        after = {g: c for g, c in grams[len(gram)].items() if g[:-1] == gram[:-1]}
        if not after:
            return probability(gram[1:])
        mass = {g: c * ratios[len(gram)].get(c, 1) for g, c in after.items()}
        total = sum(after.values())
        total += sum(mass.values()) > total - 1e-9
        if gram in after:
            return mass[gram] / total
        return (1 - sum(mass.values()) / total) * probability(gram[1:]) / (1 - sum(probability(g[1:]) for g in after))

    for row in katz.score_texts(docs, order=3).collect():
        s = streams[row.doc_id]
        assert row.score == pytest.approx(sum(math.log10(probability(tuple(s[i - 2:i + 1]))) for i in range(2, len(s))))


def test_katz_tables_stay_small(spark, monkeypatch, tmp_path):
    """Made-up texts of many words: two bytes a token beside the vocabulary, and two numbers for each context."""
    monkeypatch.setattr(text, "scratch_path", lambda _, name: str(tmp_path / name))
    pick = random.Random(8)
    rows = [(i, " ".join(f"w{int(20000 * pick.random() ** 3)}" for _ in range(500)), True) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean").coalesce(1)
    n_tokens = katz.score_texts(docs).agg(F.sum("n_tokens")).first()[0]
    assert n_tokens == 400 * 501
    n_words = len({word for _, row, _ in rows for word in row.split()})
    assert sum(part.stat().st_size for part in (tmp_path / "chunks").glob("*.parquet")) < 2 * n_tokens + 8 * n_words
    contexts = spark.read.parquet(str(tmp_path / "contexts-2"))
    assert contexts.where(F.size("amounts") != 2 * F.size("first")).count() == 0 < contexts.count()


def scan_of_every_window(rows) -> Counter:
    seen, want = set(), Counter()
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        removed = [False] * len(data)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                removed[at:at + 100] = [True] * 100
            seen.add(data[at:at + 100])
        kept = bytes(b for b, gone in zip(data, removed) if not gone)
        spans = sum(gone and not (i and removed[i - 1]) for i, gone in enumerate(removed))
        want[doc_id, len(data), sum(removed), spans, hashlib.sha256(kept).hexdigest()] += 1
    return want


def test_repeats_match_a_scan_of_every_window(spark):
    pick = random.Random(5)
    noise = lambda n: "".join(pick.choices("abcdé \n", k=n))
    shared, other = noise(260), noise(130)
    rows = [noise(400), noise(50) + shared + noise(70), shared[30:200] + other + noise(20), other + shared[:140] + other,
            "x" * 500, "ab" * 200, "x" * 130, None, "", noise(99), shared]
    rows = [(i, t) for i, t in enumerate(rows)] + [(3, rows[3]), (None, rows[1])]
    want = scan_of_every_window(rows)
    found = repeats.repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, found.drop(ROW_KEY, "kept").collect())) == want


def test_repeats_are_found_across_chunks_and_buckets(spark, monkeypatch):
    """Made-up texts from few passages, in small chunks that share their questions among many buckets."""
    monkeypatch.setattr(repeats, "BUCKET", 512)
    pick = random.Random(6)
    passages = ["".join(pick.choices("abcdefgh ", k=pick.randint(20, 150))) for _ in range(12)]
    rows = [(i, "".join(pick.choices(passages, k=pick.randint(0, 6)))) for i in pick.sample(range(1000), 60)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = repeats.repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"))
        assert Counter(map(tuple, found.drop(ROW_KEY, "kept").collect())) == scan_of_every_window(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(empty).drop(ROW_KEY).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert decontaminate.benchmark_hits(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert license.license_mentions(empty).count() == 0
    assert repeats.repeated_bytes(empty).count() == 0
    assert language.identify(empty, language.fit(empty)).count() == 0
    assert katz.score_texts(empty.withColumn("training", F.lit(True))).count() == 0
