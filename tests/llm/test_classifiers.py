"""Language, quality and main-text decisions, and exact top-k search."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from partcatalog.llm import html_text, language_id, pu_quality, quality_rules, top_vectors


@pytest.fixture(scope="module")
def corpus(spark, medium_dir):
    return spark.read.parquet(f"{medium_dir}/documents.parquet")


def test_languages_of_held_out_documents(corpus, odd_docs, no_docs):
    profiles = language_id.learn_profiles(corpus.where("doc_id % 4 != 0"), sample=150)
    held_out = corpus.where("doc_id % 4 = 0 and n_chars > 200")
    found = language_id.identify_languages(held_out, profiles).join(corpus.select("doc_id", "lang"), "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100
    assert right > 0.97
    odd = {r.doc_id: r for r in language_id.identify_languages(odd_docs, profiles).collect()}
    assert [(odd[i].lang_pred, odd[i].score) for i in (3, 4, 5)] == [("und", 0.0)] * 3
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert language_id.learn_profiles(no_docs) == {}
    assert language_id.identify_languages(no_docs, profiles).count() == 0


def test_ngrams_are_counted_over_the_whole_text(monkeypatch):
    monkeypatch.setattr(language_id, "STEP", 7)
    text = "Abba, ab 1 ba!\nÄb abab"
    padded = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    plain = Counter(c for c in padded if c != " ")
    plain.update(padded[i : i + 2] for i in range(len(padded) - 1))
    plain.update(padded[i : i + 3] for i in range(len(padded) - 2) if padded[i + 1] != " ")
    _, counts = language_id.ngrams(text)
    assert sorted(counts.tolist()) == sorted(plain.values())


def test_quality_of_held_out_documents(spark, medium_dir, corpus, odd_docs):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    model = pu_quality.learn_quality(corpus, labels, F.col("doc_id") % 3 != 1)
    scored = pu_quality.score_quality(corpus, model).join(labels, "doc_id").where("doc_id % 3 = 1")
    right = scored.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    odd = pu_quality.score_quality(odd_docs, model).collect()
    assert len(odd) == odd_docs.count()
    assert all(0 <= r.score <= 1 for r in odd)


def test_quality_without_labels(corpus, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = pu_quality.learn_quality(corpus, labels, F.lit(True))
    assert {r.score for r in pu_quality.score_quality(corpus.limit(5), model).collect()} == {0.5}


def plain_statistics(text: str) -> tuple[int, int, int, int, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)


def test_quality_rules(spark, corpus, odd_docs, no_docs):
    docs = odd_docs.unionByName(corpus.limit(300), allowMissingColumns=True)
    texts = [r.text or "" for r in docs.collect()]
    rows = quality_rules.quality_report(docs).collect()
    found = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows]
    assert found == [plain_statistics(t) for t in texts]
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert quality_rules.quality_report(no_docs).count() == 0


def test_words_are_counted_in_one_way(spark):
    """No-break spaces do not separate words."""
    good = "The old mill by the river was turned into a museum. "
    text = good * 6 + "\nAll rights reserved by\u00a0the\u00a0owner\u00a0of\u00a0this\u00a0page.\n" + "and so\u00a0it went on. " * 4
    row = quality_rules.quality_report(spark.createDataFrame([(1, text)], "doc_id long, text string"), min_words=5).first()
    cleaned, before, after = quality_rules.clean_lines(text)
    assert before == row.n_words
    assert row.lost_words == before - after == 4


@pytest.mark.parametrize(
    ("line", "fault"),
    [
        ("A plain sentence of a few words ends here.", None),
        ("Home | News | Shop | Contact", "navigation"),
        ("BUY THIS NOW!! IT IS VERY CHEAP!!", "shouting"),
        ("some### words&&& are%%% marked***", "symbols"),
        ("All rights reserved.", "boilerplate"),
        ("go go go go go go go go", "repetition"),
        ("a b c d e f g h i j k l m n o p q r s t u v w x y z", "punctuation"),
    ],
)
def test_line_rules(line, fault):
    assert quality_rules.line_fault(line) == fault


def test_a_notice_in_a_long_line_costs_only_its_sentence():
    prose = "The old mill by the river was turned into a small museum. " * 12
    line = prose + "Read our privacy policy here. " + prose.strip()
    cleaned, before, after = quality_rules.clean_lines(line + "\nSee the terms of service.")
    assert cleaned == (prose + prose).strip()
    assert before - after == 10
    assert quality_rules.line_fault("All rights reserved by the owner of this page and " + "of others " * 20) == "boilerplate"


PAGE = """<!doctype html><html><head><title>No</title><script>if (a < b) x = "</p>";</script></head><body>
<header><a href="/">Shop name</a></header><nav><ul><li><a href="/a">Menu one</a><li><a href="/b">Menu two</a></ul></nav>
<article><header><h1>Old bridges</h1></header><p>The   first bridge was built of stone &amp; wood,\n and it still stands.
<p>A second one <a href="/x">followed soon</a> after, further down the river near the mill.</p>
<div class="share-buttons">Tell your friends about this page</div>
<p>Both are open to walkers all year.</p><form><label>Mail</label><input name="m"></form></article>
<section id="comments"><p>I walked there last year and it was lovely, thank you for the long text about it.</p></section>
<aside>Other pages that you may like to read as well</aside><!-- note --><footer>&copy; 2020 Somebody</footer>"""


def test_main_text(spark):
    rows = [(1, "u", PAGE, 0), (2, None, None, 0), (3, "u", "", 0), (None, "u", "<div><b>unclosed <p", 0), (1, "u", PAGE, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = html_text.extract_main_text(pages).collect()
    assert found[0].text == (
        "Old bridges The first bridge was built of stone & wood, and it still stands."
        " A second one followed soon after, further down the river near the mill. Both are open to walkers all year."
    )
    assert [r.text for r in found[1:3]] == ["", ""]
    assert found[4] == found[0]


STORY = "The first bridge was built of stone and wood, and it still stands near the old mill by the river. " * 3


@pytest.mark.parametrize(
    "page",
    [
        "<body><div class='content-sidebar-wrap'><article><p>{}</p></article><div class='sidebar'>Other pages</div></div>",
        "<body><div class='sidebar-layout'><main><p>{}</p></main></div>",
        "<body><div class='page has-sidebar'><p>{}</p></div>",
        "<body><form><p>{}</p><label>Mail</label><select><option>One</select><button>Send</button></form>",
        "<head><title>No</title><meta name='a'><body><p>{}</p>",
        "<head><title>No</title><p>{}</p>",
        "<body><article><p>{}</p></article><div class='comments'><article><p>I walked there last year and liked it.</p></article></div>",
    ],
)
def test_main_text_inside_wrappers(page):
    assert html_text.main_text(page.format(STORY), html_text.trained_tree()) == STORY.strip()


LAST = "Both of them are open to walkers all year, and a guide tells visitors about the history of the valley."
LINKS = "<a href='/a'>Walks</a> <a href='/b'>Maps</a> <a href='/c'>Contact</a>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<article><p>{STORY}</p><p>{LAST}</p><div>{LINKS}</div></article>", f"{STORY}{LAST}"),
        (f"<div><p>{STORY}</p><p>{LAST}</p></div><div>{LINKS}</div>", f"{STORY}{LAST}"),
        (f"<div><p>{LAST}</p></div><div>{LINKS}</div>", LAST),
        (f"<div>{LINKS}</div><div><p>{STORY}</p></div>", STORY.strip()),
        (f"<article><p>{STORY}</p><form><p>{LAST}</p><input name='m'></form></article>", STORY.strip()),
        (f"<article><h2>Old bridges</h2><p>{STORY}</p></article>", f"Old bridges {STORY}".strip()),
        (f"<h2>Old bridges</h2><p>{STORY}</p><div>Impressum</div>", f"Old bridges {STORY}".strip()),
    ],
    ids=["linked-footer", "menu-after-text", "menu-after-short-text", "menu-in-div", "form-in-article", "heading", "heading-without-article"],
)
def test_words_and_links_decide(page, text):
    assert html_text.main_text(page, html_text.trained_tree()) == text


def test_tree_asks_for_words_and_links_of_the_block():
    def tests(node):
        return set() if node.low is None else {node.feature} | tests(node.low) | tests(node.high)

    tree = html_text.trained_tree()
    assert {1, 4} <= tests(tree)
    for before, after in [(0, 1), (1, 0), (1, 1)]:  # linked neighbours change nothing for long text
        assert tree.judge([3, 60, 3, before, 0.1, after, 0, 0])
        assert not tree.judge([60, 60, 60, before, 0.9, after, 0, 1])


def test_main_text_of_no_and_of_long_pages(spark):
    schema = "page_id long, url string, html string"
    assert html_text.extract_main_text(spark.createDataFrame([], schema)).count() == 0
    long = "<article>" + f"<p>{STORY}</p>" * 5000 + "</article>"
    found = html_text.extract_main_text(spark.createDataFrame([(1, "u", long)], schema)).first().text
    assert found == " ".join([STORY.strip()] * 5000)


def test_top_inner_products(spark, monkeypatch):
    monkeypatch.setattr(top_vectors, "VECTOR_BLOCK", 700)
    monkeypatch.setattr(top_vectors, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(1)
    data = rng.normal(0, 0.3, (1500, 8)).round(1)  # coarse values give many ties
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(i, [9.0] * 8) for i in (3, 100)] + [(4, data[4].tolist())]  # repeated ids
    rows += [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8), (2004, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = vectors.select("vec_id", top_vectors.whole_numbers(F.col("embedding"), 1024).alias("vector"))
    found: dict[int, list] = {}
    for r in top_vectors.top_inner_products(whole, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    numbers = np.vstack((np.floor(1024 * data).astype(np.int64), np.zeros((1, 8), np.int64)))
    ids = np.array([*range(1500), 2004])
    assert set(found) == set(range(0, 1500, 100))
    for query in found:
        scores = numbers @ numbers[query]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:10]
        assert found[query] == [(int(ids[i]), int(scores[i])) for i in best]
