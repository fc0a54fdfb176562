"""Page text of awkward pages, repeated passages against brute force, and the whole corpus pipeline."""

import os
import random
import tempfile
import time
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from gradebook.llm import html_extraction, statistics

SAID = "this is what the page says in one whole sentence of its own"
SCHEMA = "page_id long, url string, html string"


def text_of(page):
    return html_extraction.unique_texts([html_extraction.blocks(page)])[0]


def test_names_that_only_mention_a_part_of_the_page_keep_their_text():
    menu = "<div class='site-header'>Shop</div><div class=sidebar>Links</div>"
    for outer in ("<div class='no-sidebar'>{}</div>", "<div class='page has-sidebar'>{}</div>", "<body class='single comments-open'>{}",
                  "<article class='post comments-open'>{}</article>", "<div class=content-sidebar>{}</div>"):
        assert text_of(f"<html>{menu}{outer.format(f'<p>{SAID}</p>')}") == SAID, outer


def test_a_teaser_is_not_the_article():
    assert text_of(f"<main><p>{SAID}</p><p>{SAID}</p></main><article class=card>Read more</article>") == f"{SAID} {SAID}"
    pages = [html_extraction.blocks(f"<div>{SAID}</div><article>Page {n}</article>") for n in range(6)]
    lead = html_extraction.blocks(f"<article><p>{SAID}</p><p>and more</p></article>")
    assert html_extraction.unique_texts([*pages, lead])[-1] == f"{SAID} and more"


def test_malformed_tags():
    assert text_of(f"""<p class="x"">{SAID}</p>""") == SAID
    assert text_of(f"<p title='a > b'>{SAID}<p") == SAID
    deep = "<div>" * 2000 + f"<article>{SAID}</article>" + "</div>" * 2000 + "<p>and a footnote of the page"
    assert text_of(deep) == SAID


@pytest.mark.parametrize("piece", ["<a '", "<a b='", "<p", "<!--", "< ", "&", "<b>", "<div>", "<p class=ad>", "a=\"", "<script>", "w" * 50])
def test_time_grows_with_the_length_of_a_page(piece):
    start = time.process_time()
    html_extraction.blocks(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 30


def test_suffixes_are_in_order():
    draw = random.Random(3)
    for _ in range(40):
        texts = [[draw.randint(1, 3) for _ in range(draw.randint(1, 25))] for _ in range(draw.randint(1, 5))]
        code = np.array([c for t in texts for c in t], np.uint64)
        end = np.repeat(np.cumsum([len(t) for t in texts]), [len(t) for t in texts])
        order, shared = html_extraction.sorted_suffixes(code, end)
        found = [code[i:end[i]].tolist() for i in order]
        assert found == sorted(found) and sorted(order) == list(range(len(code)))
        assert shared.tolist() == [0, *(len(os.path.commonprefix([a, b])) for a, b in zip(found, found[1:]))]


def test_repeated_passages_equal_a_brute_force_search(spark, monkeypatch):
    """Passages of any length on five pages of a host go; the parts that hosts are sorted in don't matter."""
    monkeypatch.setattr(html_extraction, "PAGES_AT_ONCE", 7)
    draw, run = random.Random(8), html_extraction.RUN
    vocabulary = [f"w{i}" for i in range(400)]
    passages = [draw.choices(vocabulary, k=draw.randint(5, 40)) for _ in range(12)]
    rows, words = [], {}
    for i in range(60):
        words[i] = [w for _ in range(draw.randint(0, 5)) for w in (*draw.choice(passages), *draw.choices(vocabulary, k=draw.randint(0, 9)))]
        rows.append((i, f"http://{'large' if i % 3 else 'small'}.example/{i}", f"<div>{' '.join(words[i])}</div>"))
    pages = Counter((i % 3 > 0, r) for i, w in words.items() for r in {tuple(w[k:k + run]) for k in range(len(w) - run + 1)})
    got = {r.page_id: r.text for r in html_extraction.extract(spark.createDataFrame(rows, SCHEMA)).collect()}
    gone = 0
    for i, w in words.items():
        covered = {k + j for k in range(len(w) - run + 1) if pages[i % 3 > 0, tuple(w[k:k + run])] >= html_extraction.MIN_PAGES for j in range(run)}
        gone += len(covered)
        assert got[i] == " ".join(x for k, x in enumerate(w) if k not in covered), i
    assert len(got) == 60 and gone > 200


def words_of(draw, count):
    return " ".join("".join(draw.choices("abcdeorstn", k=draw.randint(2, 7))) for _ in range(count))


def test_rules_learn_from_documents_that_earlier_stages_removed(spark):
    """Made-up documents, the bad ones full of symbols. Only good ones and two missed bad ones reach the stage."""
    draw, root = random.Random(6), tempfile.mkdtemp(prefix="corpus-")
    texts = [words_of(draw, 60) if i % 2 else " ".join(w + "%%#" for w in words_of(draw, 60).split()) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "en", "src1", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    kept = corpus_pipeline.apply_rules(spark, docs.where("doc_id % 2 = 1 or doc_id in (10, 20)"), root)
    assert {r.doc_id for r in kept.select("doc_id").collect()} == set(range(1, 400, 2))
    whole = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in whole.select("doc_id").collect()} <= set(range(1, 400, 2)) and whole.count() > 150
    assert {"ids", "starts", "ends"} <= set(whole.columns)


def test_rules_join_labels_with_counts_instead_of_texts(spark, monkeypatch):
    """Made-up documents. Joined with the labels, every labelled text would be shuffled."""
    root, plans, count = tempfile.mkdtemp(prefix="corpus-"), [], statistics.document_counts
    docs = spark.createDataFrame([(i, words_of(random.Random(i), 30)) for i in range(20)], "doc_id long, text string")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")

    def watched(read):
        plans.append(read._jdf.queryExecution().sparkPlan().toString())
        return count(read)

    monkeypatch.setattr(statistics, "document_counts", watched)
    corpus_pipeline.apply_rules(spark, docs, root)
    assert len(plans) == 1 and "Join" not in plans[0]
