"""Page text, quality, toxicity and near copies on made-up rows."""

import itertools
import random
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cellarlake.llm import near_copies, quality_classifier, quality_rules, toxicity
from cellarlake.llm.html_text import main_text, with_main_text

PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body>
<div class="menu"><a href=/>Home</a></div><div id="cookie-notice">We use cookies, ok?</div>
<div class="content"><h2>T&eacute;st</h2><p>First <a href=x>link</a>, and
 some   more words,<br>yes.<p>Second part, rather short.</p><form><label>Mail</label></form>
<div class="comments"><p>Nice article, really, thanks a lot for writing it.</p></div></div>
<aside>Side, bar, text.</aside><footer>&copy; us</footer></body></html>"""


def test_page_text_is_the_article(spark):
    assert main_text(PAGE) == ("Tést\nFirst link, and some more words, yes.\n"
                               "Second part, rather short.")
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "plain"), (3, "plain"),
                                   (4, "<ul><li><a>only links</a></ul>")], "text int, html string")
    got = sorted((r.html or "", r.text, r.n_chars) for r in with_main_text(pages).collect())
    assert got == [("", "", 0), ("", "", 0), ("<ul><li><a>only links</a></ul>", "", 0),
                   ("plain", "plain", 5), ("plain", "plain", 5)]


@pytest.mark.parametrize("paragraphs", [2, 40])
def test_page_text_has_what_stands_round_a_body_of_any_length(paragraphs):
    part = "Some words, of an article, that goes on. " * 4
    body, lines = f"<p>{part}</p>" * paragraphs, [part.strip()] * paragraphs
    article = (f"<article><h1>Title</h1><div class=body>{body}</div><section><p>Short.</p>"
               "</section></article><div>Legal</div>")
    assert main_text(article).split("\n") == ["Title", *lines, "Short."]
    post = f"<div><h2><a href=x>Title</a></h2><p>Intro.</p><div>{body}</div></div><div>Legal</div>"
    assert main_text(post).split("\n") == ["Title", "Intro.", *lines]
    items = f"<li>{part}</li>" * paragraphs
    assert main_text(f"<div><p>Before.</p><ul>{items}</ul><p>After.</p></div>").split("\n") == [
        "Before.", *lines, "After."]


def test_page_text_keeps_sections_named_after_their_titles():
    page = """<article class="post has-sidebar"><h2 id="related-work">Related work</h2><p>One, two.</p>
<section id="search-methods"><h2 id="search">Search</h2><p id="comment">We looked, and found.</p></section>
<div class="social-history"><p>Lives alone, with a cat.</p></div>
<div id="related-stories"><a href=a>Other story</a></div><div class="share-buttons">Tell all</div>
<div class="post-comments"><p>Nice, thanks, a lot.</p></div></article>"""
    for html in (page, page.replace("article", "div")):
        assert main_text(html).split("\n") == [
            "Related work", "One, two.", "Search", "We looked, and found.",
            "Lives alone, with a cat."]


def test_page_text_inside_a_frame_round_the_page():
    part = "Some words, of an article, that goes on. " * 4
    page = f"<h1>Title</h1><p>{part}</p><p>{part}</p><div class=sidebar><p>Side, bar.</p></div>"
    want = ["Title", part.strip(), part.strip()]
    for tag in ("form", 'div class="container right-sidebar"', 'div class="header-fixed"'):
        html = f"<body><{tag}><input><label>Find</label>{page}<button>Go</button></{tag.split()[0]}>"
        assert main_text(html).split("\n") == want
    # A form beside the article is none, however long.
    aside = f"<form><p>{part * 30}</p></form>"
    assert main_text(f"<body><div>{page}</div>{aside}").split("\n") == want


def test_page_text_of_deeply_nested_elements_takes_time_in_proportion():
    html = "<div>" * 100_000 + "<p>One, two, three.</p><b>x</b>" * 1000
    started = time.process_time()
    assert main_text(html).count("One, two, three.") == 1000
    assert time.process_time() - started < 20


def test_counts_of_the_quality_rules():
    run = "a b c d e f g h"
    text = f"{run}\n#1\n{run}\n\n{run} é"
    assert quality_rules.base_counts(text) == (26, 27, 1, 1, 24)
    rng = random.Random(3)
    for _ in range(300):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 30))]
        runs = [tuple(words[i:i + 4]) for i in range(len(words) - 3)]
        covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(4)}
        assert quality_rules.repeated_words(words, 4) == len(covered)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose, symbol junk, and prose with one of two abusive stems."""
    rng, rows = random.Random(5), []
    for i in range(400):
        words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8)))
                 for _ in range(60)]
        junk, toxic = i % 4 == 0, i % 5 == 0
        if junk:
            words = [w + "***" for w in words]
        if toxic:
            words[rng.randrange(60)] = rng.choice(["grobix", "zwackel"]) + rng.choice(["", "en", "s"])
        rows.append((i, " ".join(words) + ".", int(not junk), int(toxic)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int")


def test_classifiers_are_right_on_held_out_documents(labelled):
    good = quality_classifier.document_quality(labelled, labelled).join(labelled, "doc_id")
    assert good.where("held_out").agg(F.avg(F.expr("int(predicted = quality)"))).first()[0] > 0.95
    bad = toxicity.document_toxicity(labelled, labelled).join(labelled, "doc_id")
    assert bad.where("held_out").agg(F.avg(F.expr("int(predicted = toxic)"))).first()[0] > 0.9
    kept = quality_rules.document_quality_rules(labelled, labelled).join(labelled, "doc_id")
    assert kept.agg(F.avg(F.expr("int(kept = (quality = 1))"))).first()[0] > 0.95


def test_rules_learn_from_documents_that_were_filtered_out(spark, labelled, tmp_path):
    labelled.write.parquet(f"{tmp_path}/documents.parquet")
    known = labelled.where("doc_id < 300")
    known.write.parquet(f"{tmp_path}/labels.parquet")
    left = labelled.where("quality = 1 OR doc_id >= 300")
    kept = corpus_pipeline.keep_by_rules(spark, left, str(tmp_path))
    assert kept.where("quality = 1").count() > 280 and kept.where("quality = 0").count() < 3


def test_scores_do_not_depend_on_how_rows_are_stored(labelled):
    """Learnt from the same rows in another order, all verdicts are the same."""
    moved = labelled.repartition(7, "text")
    for score in (quality_rules.document_quality_rules, quality_classifier.document_quality,
                  toxicity.document_toxicity):
        assert sorted(score(labelled, labelled).collect()) == sorted(score(moved, moved).collect())


def test_a_junk_tail_is_told_from_the_text_before_it(spark):
    # Made-up prose above the same notices, and pages of symbols.
    rng, tail = random.Random(8), ["[x] ACCEPT * ALL", "(c) 2016 | LEGAL | TERMS #1", "^ TOP ^"]

    def prose():
        return [" ".join(rng.choice(["some", "plain", "words", "here", "again"]) + rng.choice("abc")
                         for _ in range(12)) + "." for _ in range(6)]
    rows = [(i, "\n".join(prose() + tail if i % 3 else ["*** ### " * 12] * 3), int(i % 3 > 0))
            for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    field = quality_rules.train_line_field(docs, docs)
    share = quality_rules.with_quality_rules(docs.where("quality = 1"), field).select(
        F.min("content_share"), F.max("content_share"), F.min(F.col("kept").cast("int"))).first()
    assert 0.7 < share[0] <= share[1] < 1 and share[2] == 1


def test_best_line_labels_equal_trying_all():
    rng = np.random.default_rng(3)
    field = quality_rules.LineField()
    field.state, field.step = rng.normal(size=field.state.shape), rng.normal(size=(2, 2)) * 3
    for n in range(1, 9):
        lines = rng.integers(0, len(field.state), (n, quality_rules.STATISTICS))
        local = field.state[lines].sum(1)

        def total(labels):
            return sum(local[i, y] for i, y in enumerate(labels)) + sum(
                field.step[a, b] for a, b in zip(labels, labels[1:]))
        best = max(itertools.product([0, 1], repeat=n), key=total)
        assert field.content(lines).astype(int).tolist() == list(best)


def test_very_long_texts_are_learnt_from_in_seconds():
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 72, (n, quality_rules.STATISTICS)) for n in (1_000_000, 50, 3)]
    started = time.process_time()
    quality_rules.LineField().fit(texts, [np.arange(len(t)) % 2 for t in texts], rounds=2)
    assert time.process_time() - started < 60


def test_odd_texts_have_scores_without_labels(odd, labelled):
    none = labelled.limit(0)
    assert odd.count() == quality_classifier.document_quality(odd, none).where("score = 0.5").count()
    assert odd.count() == toxicity.document_toxicity(odd, none).where("score = 0").count()
    failed = quality_rules.document_quality_rules(odd, none).where("base_failed")
    assert failed.count() == odd.count()


def _fingerprint(text):
    words = [w.lower() for w in (text or "").encode().split()]
    runs = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_brute_force(spark):
    rng, texts = random.Random(2), [None, "", "ONE two", "one TWO", "x"]
    for _ in range(12):  # made-up texts, each with copies that change one word
        words = [str(rng.randrange(10 ** 6)) for _ in range(300)]
        for _ in range(6):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(300)] = "changed"
    rows = [(100 - i, t) for i, t in enumerate(texts)]
    prints = {i: _fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in rows:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
                 for i in prints}
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: (r.fingerprint, r.component_id)
           for r in near_copies.near_copy_groups(df).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    left = near_copies.drop_near_copies(df.unionAll(df))
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(group.values()))


def test_near_copies_without_rows_or_ids(odd):
    assert near_copies.near_copy_groups(odd.limit(0)).count() == 0
    left = near_copies.drop_near_copies(odd)
    assert left.columns == odd.columns
    assert left.where("doc_id IS NULL").count() == 1 and left.where("doc_id IN (8, 9)").count() == 1


def test_different_texts_that_share_an_id_stay(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(50)) for w in "abc")
    rows = [(1, one), (1, two), (1, two), (2, two), (2, three), (None, three)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = near_copies.drop_near_copies(df)
    assert sorted(map(tuple, left.collect())) == [(1, one), (1, two), (2, three)]
