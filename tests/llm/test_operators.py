"""Each operator against brute force, an exact round trip or held-out rows.

All texts, identifiers and conversations here are made up for the tests.
"""

import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlens.llm.chat import escape_text, format_conversations, read_trained_texts, read_turns, unescape_text
from fundlens.llm.decontamination import contamination
from fundlens.llm.near_duplicates import near_duplicates
from fundlens.llm.page_text import extract_articles
from fundlens.llm.personal_data import base_spans, find_personal_data, mask_personal_data
from fundlens.llm.pieces import decode_pieces, encode_pieces
from fundlens.llm.token_counts import token_count
from fundlens.llm.top_k import top_k
from fundlens.llm.toxicity import DECISION, ToxicityModel, _score_bins, _threshold, toxicity_score, train_toxicity
from fundlens.llm.url_filter import judge_urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " ", "a", "Σ İ é́ 日本 😀\x00\t<|endoftext|> it's", "word " * 30_000]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], DOCS)


def _texts(n, seed=1):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    return [" ".join(rng.choices(words, k=rng.randint(5, 90))) for _ in range(n)]


def test_near_duplicates_match_brute_force(spark):
    texts, rng = _texts(60), random.Random(2)
    for base in range(8):
        for _ in range(12):
            words = texts[base].split()
            words[rng.randrange(len(words))] = "changed" * rng.randint(1, 3)
            texts.append(" ".join(words))
    texts += texts[:5] + ODD
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in range(len(root))):
            break
    got = {r.doc_id: r for r in near_duplicates(_docs(spark, texts), words=3, percent=85).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == root


def test_a_large_group_of_near_copies_needs_few_comparisons(spark, monkeypatch):
    from fundlens.llm import near_duplicates as module

    seen, links = [], module._links

    def counted(cells, percent, exact):
        seen.append(cells.count() if exact else 0)
        return links(cells, percent, exact)

    monkeypatch.setattr(module, "_links", counted)
    monkeypatch.setattr(module, "BLOCK_ROWS", 32)
    rng, words = random.Random(6), [f"w{i}" for i in range(200)]
    texts = [" ".join(words)]
    for _ in range(2000):
        copy = words.copy()
        copy[rng.randrange(200)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    # A chain: each link is similar to the one before, the last one no longer to the first.
    for i in range(1, 9):
        texts.append(" ".join([f"y{k}" for k in range(6 * i)] + words[6 * i :]))
    got = near_duplicates(_docs(spark, texts)).select("component_id").distinct().collect()
    assert [r.component_id for r in got] == [0]
    assert sum(seen) < 5 * len(texts)


def test_no_documents_have_no_groups(spark):
    assert near_duplicates(_docs(spark, ["x"]).limit(0)).count() == 0


def test_contamination_finds_whole_windows_and_short_items(spark):
    long_item = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame(
        [(1, long_item), (2, "Just Three-words"), (3, None), (4, "")], "item_id long, text string"
    )
    docs = _docs(spark, [f"x y {long_item.upper()} z", "so: just three words!", long_item[:40], *ODD])
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination(docs, items).collect()}
    assert got[0] == (23, 20, ["1"], True)
    assert got[1] == (4, 3, ["2"], True)
    assert got[2][1:] == (0, [], False)
    assert got[3] == got[4] == (0, 0, [], False)
    assert contamination(docs, items.where("item_id > 2")).where("contaminated").count() == 0


def test_top_k_matches_brute_force(spark):
    rng = random.Random(3)
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(8)]) for i in range(300)]
    vectors[7] = (7, vectors[6][1])  # a tie
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got = top_k(frame, frame.where("vec_id % 100 = 0"), k=5).collect()
    whole = {r.vec_id: [int(x * 1024 // 1) for x in r.embedding] for r in frame.where("vec_id < 300").collect()}
    for q in (0, 100, 200):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == scores
    assert len(got) == 15


def test_url_rules_equal_trying_every_rule(spark):
    """Every URL against every rule in plain Python, with hosts of up to 3,000 labels."""
    rules = [("com", "/", "allow"), ("b.com", "/x", "block"), ("a.b.com", "/", "allow"), ("", "/", "block"),
             ("c.a.b.com", "/xy", "block"), ("org", "", "block")]
    hosts = ["com", "b.com", "xb.com", "a.b.com", "c.a.b.com", "z.c.a.b.com", "org", "b.org", "net", "", "com.",
             ".com", "a..b.com", "s." * 3000 + "b.com"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/x", "/xy/z", "/y?x")]

    def expected(url):
        host, _, path = url[len("http://"):].split("?")[0].partition("/")
        path = url[len("http://") + len(host):].split("?")[0]
        fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return max(fits)[2:] if fits else (None, "allow")

    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.url: (r.rule, r.verdict) for r in judge_urls(frame, listed).collect()}
    assert got == {u: expected(u) for u in urls}
    assert judge_urls(frame.limit(0), listed).collect() == []
    assert {r.verdict for r in judge_urls(frame, listed.limit(0)).collect()} == {"allow"}


def test_longest_listed_url_wins(spark):
    listed = spark.createDataFrame(
        [("com", "/", "allow"), ("a.com", "/x", "block"), ("www.a.com", "/x", "allow")],
        "host string, path string, verdict string",
    )
    urls = ["http://A.com/xy?q", "https://www.a.com/x", "http://b.com", "http://ba.com/x", "no host", None, "http://c.org/"]
    got = {r.url: (r.rule, r.verdict) for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), listed).collect()}
    assert got["http://A.com/xy?q"] == ("a.com/x", "block")
    assert got["https://www.a.com/x"] == ("www.a.com/x", "allow")
    assert got["http://ba.com/x"] == ("com/", "allow")
    assert got["http://b.com"] == got["no host"] == got[None] == got["http://c.org/"] == (None, "allow")


def test_best_branch_is_formatted_and_read_back(spark):
    rows = [("t", 1, None, 1.0, "user", "a </turn> b"), ("t", 2, 1, 0.1, "assistant", "bad"),
            ("t", 3, 1, 0.9, "assistant", "<turn:x>\n<\\/turn>"), ("t", 4, 3, 0.9, "user", None),
            ("u", 5, 99, None, None, "alone")]
    messages = spark.createDataFrame(rows, "tree string, id long, parent long, score double, role string, text string")
    out = format_conversations(messages).select(
        "tree", read_turns(F.col("formatted")).alias("t"), read_trained_texts(F.col("formatted"), F.col("loss_spans")).alias("l")
    )
    got = {r.tree: ([tuple(x) for x in r.t], r.l) for r in out.collect()}
    assert got["t"] == ([("user", "a </turn> b"), ("assistant", "<turn:x>\n<\\/turn>"), ("user", "")], ["<turn:x>\n<\\/turn>"])
    assert got["u"] == ([("", "alone")], [])


def test_escaping_is_reversible(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(["<", "\\", "/", "turn", ":", ">", "\n", "a"], k=12)) for _ in range(400)]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("e", escape_text(F.col("t")))
    assert frame.where(unescape_text(F.col("e")) != F.col("t")).count() == 0
    assert frame.where(F.col("e").rlike("</?turn")).count() == 0


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = _texts(30) + ODD
    library = Tokenizer.from_file(file)
    expected = [len(library.encode(t or "", add_special_tokens=False)) for t in texts]
    got = _docs(spark, texts).select("doc_id", token_count(F.col("text"), file).alias("n")).collect()
    assert [r.n for r in sorted(got)] == expected


def test_pieces_equal_the_library_and_decode(spark):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = _texts(30) + ODD
    expected = SentencePieceProcessor(model_file=file).encode([t or "" for t in texts])
    encoded = _docs(spark, texts).select("doc_id", encode_pieces(F.col("text"), file).alias("p"))
    got = sorted(encoded.select("doc_id", "p.*", decode_pieces(F.col("p.ids"), file).alias("back")).collect())
    assert [r.ids for r in got] == expected
    assert all(r.round_trip for r in got)
    assert [r.back for r in got] == [t or "" for t in texts]


def test_identifiers_are_found_by_form_and_by_context(spark):
    text = "mail a.b@c.de, call +1 (555) 010-2030 from 10.0.0.1 or 999.1.1.1 with 4539578763621486"
    assert [(k, text[a:b]) for k, a, b in base_spans(text)] == [
        ("email", "a.b@c.de"), ("ip", "10.0.0.1"), ("card", "4539578763621486"), ("phone", "+1 (555) 010-2030")]
    texts = [f"please write to user{i}@mail.example now" for i in range(40)] + ["please write to jdoe_77x now", *ODD]
    docs = _docs(spark, texts)
    spans = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert [tuple(s) for s in spans[40]] == [("identifier", 16, 24)]
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[0] == "please write to [EMAIL] now" and masked[40] == "please write to [IDENTIFIER] now"
    assert [masked[41 + i] for i in range(len(ODD))] == ODD


def test_toxicity_is_learnt_and_held_out_rows_are_told_apart(spark):
    texts = [t + (" grumble" + "xyz"[i % 3] if i % 4 == 0 else "") for i, t in enumerate(_texts(400))] + ODD
    docs = _docs(spark, texts)
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    scored = docs.withColumn("score", toxicity_score(F.col("text"), train_toxicity(docs, labels))).collect()
    held = [r for r in scored if 300 <= r.doc_id < 400]
    assert sum((r.score >= DECISION) == (r.doc_id % 4 == 0) for r in held) >= 95
    assert all(0 <= r.score <= 1 for r in scored)
    empty = train_toxicity(docs, labels.limit(0))
    assert docs.where(toxicity_score(F.col("text"), empty) >= DECISION).count() == 0


def test_toxicity_thresholds_suit_all_labels_in_their_natural_proportion(spark):
    # Made-up labels: a tenth is toxic and says "mutter", half of it "grumble" too; 30% of the rest say "mutter".
    rng, rows = random.Random(5), []
    for i, text in enumerate(_texts(3000)):
        toxic = rng.random() < 0.1
        words = " mutter" * (toxic or rng.random() < 0.3) + " grumble" * (toxic and rng.random() < 0.5)
        rows.append((i, text + words, ["de", "en"][i % 2], int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = train_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), max_rows=200)
    # Of the toxic rows in the sample only 25 train no weights, too few for both languages.
    assert set(model.thresholds) == {"de", "en"}
    chosen = docs.where(toxicity_score(F.col("text"), model) >= DECISION).select("text", "toxic").collect()
    assert sum(r.toxic for r in chosen) >= 0.8 * len(chosen)
    assert sum("grumble" in r.text for r in chosen) >= 0.8 * sum("grumble" in r[1] for r in rows)


@pytest.mark.parametrize("host", ["http://one.example/", None])
def test_articles_leave_the_template_out(spark, host):
    page = ("<html><head><title>T</title></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div><article>"
            "<h1>Head {0}</h1><p>Tom &amp; <b>Ann</b>\n {0}<p>Second text {0}, with enough words</article>"
            "<div id=comments><p>Me too</p></div><script>var x='<p>';</script><footer>&copy; Site</footer></body></html>")
    rows = [(i, host and host + str(i), page.format(i)) for i in range(5)] + [(8, host, None), (9, host, "")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_articles(frame).collect()}
    assert got[3] == "Head 3\n\nTom & Ann 3\n\nSecond text 3, with enough words"
    assert got[8] == got[9] == ""


def _articles(spark, pages):
    rows = [(i, f"http://one.example/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_title_and_lead_outside_an_inner_body_are_kept(spark):
    page = ("<body><article id=post-{0}><h1>Head {0}</h1><div class=lead>Lead {0}</div><div class=body><p>"
            + "Many words {0} " * 30 + "</p></div></article></body>")
    for i, text in enumerate(_articles(spark, [page.format(i) for i in range(6)])):
        assert text.split("\n\n")[:2] == [f"Head {i}", f"Lead {i}"]
        assert text.count(f"Many words {i}") == 30


@pytest.mark.parametrize("copies", [1, 2])
def test_blocks_that_all_pages_repeat_are_left_out_whatever_their_name(spark, copies):
    page = ("<body class='post-{0}'><article><h1>Head {0}</h1><div class=werbung><p>Buy this now</p></div><p>{0} text with words</p>"
            "<div class=disclaimer>A long note that is the same on every page of this host</div></article></body>")
    pages = [page.format(i) for i in range(6) for _ in range(copies)]
    assert _articles(spark, pages) == [f"Head {i}\n\n{i} text with words" for i in range(6) for _ in range(copies)]


def test_copies_of_one_article_are_no_template(spark):
    page = "<title>One</title><article><h1>Head of the article</h1><p>The same long text of one article</p><p>Copy {0}</p></article>"
    assert _articles(spark, [page.format(i) for i in range(6)]) == [
        f"Head of the article\n\nThe same long text of one article\n\nCopy {i}" for i in range(6)]


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><body><article><h1>Head {0}</h1><p>Text {0}</p></article></body></html>",
    "<title>T</title><head>Head {0}<p>Text {0}</p>",
    "<body class='has-sidebar'><article><h1>Head {0}</h1><p>Text {0}</p></article><div class='sidebar-left'>Side {0}</div></body>",
    "<body><main id=comments><article class='post no-comments'><h1>Head {0}</h1><p>Text {0}</p></article></main>"
    "<div class='user-comments'><p>Me too {0}</p></div></body>",
])
@pytest.mark.parametrize("pages", [1, 6])
def test_open_heads_and_telling_names_hide_no_article(spark, page, pages):
    assert _articles(spark, [page.format(i) for i in range(pages)]) == [f"Head {i}\n\nText {i}" for i in range(pages)]


def test_headings_that_all_articles_share_are_kept(spark):
    page = ("<body><article><h1>Cake {0}</h1><p>About cake {0}</p><h2>Ingredients</h2><ul><li>Flour {0}</li></ul><h2>Method</h2>"
            "<p>Bake {0}</p><div><h3>Our newest book</h3><p>Buy it now</p></div><h2>The end</h2></article></body>")
    assert _articles(spark, [page.format(i) for i in range(6)]) == [
        f"Cake {i}\n\nAbout cake {i}\n\nIngredients\n\nFlour {i}\n\nMethod\n\nBake {i}" for i in range(6)]


def test_toxicity_thresholds_are_found_among_certain_scores(spark):
    docs = spark.createDataFrame([(i, f"some words {i}", "en", i % 2) for i in range(8)], "_id long, text string, lang string, _label int")
    model = ToxicityModel.new(1)
    model.bias = 40.0  # every score is rounded to 1
    bins = _score_bins(docs.drop("_label"), docs.select("_id", "_label"), pa.array([0]), model)
    assert sum(b["count"] for b in bins) == 8 and {b["high"] for b in bins} == {1.0}
    assert 0 < _threshold(bins) < 1


def test_copies_of_queries_are_never_broadcast(spark, capsys):
    vectors = spark.createDataFrame([(i, [0.5, i / 7]) for i in range(20)], "vec_id long, embedding array<float>")
    top_k(vectors, vectors.where("vec_id < 3")).explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan
