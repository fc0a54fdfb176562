"""Corpus operators against plain Python versions, on small made-up texts with odd rows among them."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from gradebook.llm import (fingerprints, html_extraction, licences, mixing, near_dedup, prediction, quality_classifier,
                           quality_rules, sentencepieces, statistics, token_counts)
from gradebook.llm.components import components
from gradebook.llm.texts import stage, utf8

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "a", "\n\n", " x\ny\nx\n x", "é à\x0bb c", "日本語 😀\x00b", "same same", "same same", "w " * 3000]
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, epoch string"


def prose(count, words=60, seed=3):
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeorstn", k=draw.randint(2, 7))) for _ in range(900)]
    return [" ".join(draw.choices(vocabulary, k=words)) + ".\n" + " ".join(draw.choices(vocabulary, k=9)) for _ in range(count)]


def documents(spark, texts):
    """Documents whose other columns clash with names of results, or are null."""
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", f"src{i % 3}", "x", None) for i, t in enumerate(texts)], SCHEMA)


def by_key(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_counts_follow_their_definitions(spark):
    texts = ODD + prose(20) + ["one two three four five six seven eight nine " * 2]
    got = by_key(statistics.document_counts(documents(spark, texts)))
    for i, text in enumerate(t or "" for t in texts):
        w = WORD.findall(text)
        seen, repeated_lines = set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                repeated_lines += line in seen
                seen.add(line)
        runs = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        covered = {j for k in range(len(w) - 7) if runs[tuple(w[k:k + 8])] > 1 for j in range(k, k + 8)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words, got[i].n_distinct_words) == (
            len(w), sum(map(len, w)), repeated_lines, len(covered), len(set(w))), text[:40]


def labelled(spark):
    good = prose(150)
    bad = [" ".join(w + "%%%" for w in t.split()) for t in prose(150, seed=5)]
    docs = documents(spark, ODD + good + bad)
    first = len(ODD)
    marks = [(i, 1) for i in range(first, first + 150)] + [(i, 0) for i in range(first + 150, first + 300)] + [(0, None)]
    return docs, spark.createDataFrame(marks, "doc_id long, quality int"), first


def test_classifier_on_rows_kept_from_training(spark):
    docs, labels, _ = labelled(spark)
    counts = statistics.document_counts(docs)
    out = quality_classifier.held_out(F.col("doc_id"))
    model = quality_classifier.fit(counts.where(~out), labels)
    scored = quality_classifier.score(counts, model)
    assert scored.where("score between 0 and 1").count() == docs.count()
    judged = scored.where(out).join(labels.where("quality is not null"), "doc_id")
    assert judged.where("predicted = quality").count() >= 0.95 * judged.count()
    assert quality_classifier.keep_good(docs, model).columns == docs.columns
    blank = quality_classifier.fit(counts, labels.limit(0))
    assert {r.score for r in quality_classifier.score(counts, blank).collect()} == {0.5}


def test_isotonic_pools_falling_neighbours():
    assert quality_classifier.isotonic(np.array([0.0, 3, 1, 4]), np.array([2.0, 4, 4, 4])).tolist() == [0, 0.5, 0.5, 1]


def test_rules_and_trees(spark):
    docs, labels, first = labelled(spark)
    model = quality_rules.fit(statistics.document_counts(docs), labels)
    got = by_key(quality_rules.judge(docs, model))
    assert all(got[i].base_failed and not got[i].kept for i in range(first))
    assert sum(got[i].kept for i in range(first, first + 150)) >= 145
    assert sum(got[i].kept for i in range(first + 150, first + 300)) <= 5
    kept = quality_rules.keep_good(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in got if got[i].kept}


def test_training_sample_is_bounded_and_ordered(spark):
    rows = spark.range(5000).withColumnRenamed("id", "doc_id")
    got = [r.doc_id for r in quality_rules.first_by_hash(rows, "doc_id", 100).collect()]
    assert sorted(got) == sorted(r.doc_id for r in rows.orderBy(F.xxhash64("doc_id")).limit(100).collect())
    assert quality_rules.first_by_hash(rows, "doc_id", 9000).count() == 5000
    assert quality_rules.first_by_hash(rows.limit(0), "doc_id", 10).count() == 0


def test_trees_keep_their_direction():
    draw = np.random.default_rng(1)
    x = draw.uniform(size=(2000, 2))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) + draw.normal(0, 0.2, 2000) > 0.6).astype(float)
    trees = quality_rules.grow(x, y, np.array([1, 0]))
    line = trees.score(np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5)]))
    assert (np.diff(line) >= -1e-12).all() and line[-1] > 0.8 > 0.2 > line[0]


def test_fingerprints_of_edits(spark):
    texts = ODD + prose(30)
    full = [t or "" for t in texts]
    got = by_key(fingerprints.compare_edits(documents(spark, texts)))
    for i, text in enumerate(full):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + full[(i + 1) % len(full)][:cut]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(text)
    assert len({got[i].fingerprint for i in range(len(full))}) == len(set(full))
    assert all(got[i].near_edited > got[i].near_next for i in range(len(ODD), len(full) - 1))
    assert fingerprints.compare_edits(documents(spark, [])).count() == 0


def test_fingerprints_without_a_key(spark):
    texts = prose(12)
    docs = documents(spark, texts)
    odd = docs.withColumn("doc_id", F.when(F.col("doc_id") != 3, F.col("doc_id")))
    got, plain = by_key(fingerprints.compare_edits(odd)), by_key(fingerprints.compare_edits(docs.where("doc_id <> 3")))
    assert {k: v for k, v in got.items() if k is not None} == plain and len(got) == 12
    assert got[None].fingerprint == fingerprints.encoded(fingerprints.fingerprints([texts[3]]))[0]
    assert got[None].near_next == 0 and got[None].n_chars == len(texts[3])


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    a, b, c, d = prose(4)
    rows = [(1, a), (1, a), (None, b), (None, b), (None, c), (2, d), (3, ""), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert Counter(map(tuple, got.collect())) == Counter([(1, a), (None, b), (None, c), (2, d), (3, "")])


def test_fingerprints_add_and_subtract():
    whole, turned, part = fingerprints.encoded(fingerprints.fingerprints(["a b c d\ne\nf g", "f g\na b c d\ne", "a b c d\nf g"]))
    assert whole == turned != part
    assert fingerprints.changed(whole, removed=["e"]) == part and fingerprints.changed(part, added=["e"]) == whole


def test_likeness_of_a_text_that_repeats_one_sentence():
    text = "one sentence says the same again. " * 40_000
    whole = fingerprints.fingerprints([text])
    assert fingerprints.likeness(whole, fingerprints.fingerprints([text[:len(text) * 3 // 4] + prose(1)[0]]))[0] > 0.9
    coded = fingerprints.encoded(whole)[0]
    assert all((a == b).all() for a, b in zip(whole, fingerprints.decoded(coded), strict=True))
    short = fingerprints.encoded(fingerprints.fingerprints(["a b c d"]))[0]
    assert fingerprints.changed(fingerprints.changed(coded, added=["a b c d"]), removed=[text]) == short and len(short) < len(coded)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_grouping_ends_once_all_links_are_direct(spark, monkeypatch):
    written = []
    monkeypatch.setattr("gradebook.llm.components.stage", lambda df, job: written.append(job) or stage(df, job))
    got = components(spark.createDataFrame([(1, 0), (0, 2), (3, 0), (5, 4)], "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(0, 0), (1, 0), (2, 0), (3, 0), (4, 4), (5, 4)]
    assert len(written) == 2  # The links themselves and a single pass.


def test_search_for_near_duplicates_is_planned_apart_from_their_comparison(spark, monkeypatch):
    """In one plan, the search's conditions multiply with every join, and planning takes hundreds of megabytes."""
    plans = []

    def noted(df, job):
        if job == "likely-links":
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stage(df, job)

    monkeypatch.setattr(near_dedup, "stage", noted)
    text = prose(1)[0]
    got = by_key(near_dedup.near_duplicates(documents(spark, [text, text + " more", *prose(3, seed=5)])))
    assert [got[i].component_id for i in range(5)] == [0, 0, 2, 3, 4]
    assert len(plans) == near_dedup.LEADER_ROUNDS + 1 and not any("Window" in plan for plan in plans)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_against_all_pairs(spark, size):
    draw = random.Random(4)
    texts = ODD + prose(25)
    for base in prose(3, words=50, seed=9):  # Groups of copies with a few words changed.
        for _ in range(25):
            w = base.split()
            for _ in range(draw.randint(0, 4)):
                w[draw.randrange(len(w))] = f"new{draw.randrange(999)}"
            texts.append(" ".join(w).upper() if draw.random() < 0.2 else " ".join(w))
    sets = []
    for t in texts:
        w = [x.lower() for x in WORD.findall(t or "")]
        sets.append(set(zip(*(w[k:] for k in range(size)), strict=False)) or ({tuple(w)} if w else set()))
    parent = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((parent[a], parent[b]))
            parent = [low if p == high else p for p in parent]
    got = by_key(near_dedup.near_duplicates(documents(spark, texts), words=size))
    assert {i: (got[i].n_shingles, got[i].component_id, got[i].kept) for i in got} == {
        i: (len(sets[i]), parent[i], parent[i] == i) for i in range(len(texts))}


def test_sets_of_documents_too_unlike_to_link_are_not_gathered(spark, monkeypatch):
    """Made-up texts that share two thirds of their words meet in many lists, but none of their sets should travel."""
    written = []

    def stage(df, job):
        done = near_dedup_stage(df, job)
        if "shingles" in df.columns and job != "shingle-sets":
            written.append(done.count())
        return done

    near_dedup_stage = near_dedup.stage
    monkeypatch.setattr(near_dedup, "stage", stage)
    texts = [" ".join(f"w{k}" if k < 320 else f"w{k}x{i}" for k in range(400)) for i in range(12)]
    got = by_key(near_dedup.near_duplicates(documents(spark, texts), words=1))
    assert all(r.kept and r.n_shingles == 400 for r in got.values()) and len(got) == 12
    assert sum(written) == 0


def test_long_near_duplicates_close_to_the_limit(spark):
    """Sets of 150,000 shingles, of which 80% or one less are shared; chance would add about four to them."""
    rows = 150_000
    common = rows * 8 // 9 + 1  # 100 * common >= 80 * (2 * rows - common)
    assert 100 * common >= 80 * (2 * rows - common) and 100 * (common - 1) < 80 * (2 * rows - common + 1)
    texts = [" ".join(f"{name}{k}" for k in range(rows)) for name in ("a", "c")]
    texts += [" ".join(f"{name}{k}" if k < kept else f"b{k}" for k in range(rows)) for name, kept in (("a", common), ("c", common - 1))]
    got = by_key(near_dedup.near_duplicates(documents(spark, texts), words=1))
    assert [got[i].component_id for i in range(4)] == [0, 1, 0, 3]


def whole_trie(texts):
    gram, count = np.unique(prediction._grams(*utf8(pa.array(texts, pa.string())))[0], return_counts=True)
    parts = []
    for order in range(prediction.ORDER + 1):
        own, place = np.unique(gram & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
        parts.append((own, np.full(len(own), order), np.bincount(place, count)))
    return prediction.build_trie(*map(np.concatenate, zip(*parts, strict=True)))


def test_next_symbols_add_up_to_one():
    trie = whole_trie(prose(40))
    for context in (b"abcd", b"st n", b"\xfe\xfe\xfe\xfe", b"zzzz"):
        runs = np.array([int.from_bytes(context + bytes([s]), "big") for s in range(256)], np.uint64)
        assert abs((10 ** trie.steps(runs)).sum() - 1) < 1e-9


def test_language_scores(spark):
    texts = ODD + prose(60)
    docs = documents(spark, texts)
    got = by_key(prediction.score_documents(docs, F.col("doc_id") % 4 != 0, most=300))
    full = whole_trie([t for i, t in enumerate(texts) if i % 4]).score(*utf8(pa.array(texts)))
    assert [got[i].score for i in range(len(texts))] == pytest.approx(full.tolist())
    fold = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + [None]
    learned = Counter(w for i, t in enumerate(texts) if i % 4 for w in fold(t))
    total = sum(learned.values())
    for i, text in enumerate(texts):
        w = fold(text)
        base = sum(np.log10((learned[x] + 0.1) / (total + 0.1 * (len(learned) + 1))) for x in w)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(w), sum(x in learned for x in w), total)
        assert abs(got[i].base_score - base) < 1e-6 * max(1, abs(base)) and got[i].score < 0
    held = [i for i in range(len(ODD), len(texts)) if i % 4 == 0]
    noise = by_key(prediction.score_documents(documents(spark, texts + ["#q7 Zx!" * 60]), F.col("doc_id") < len(texts)))
    assert min(got[i].score / len(texts[i]) for i in held) > noise[len(texts)].score / 420
    assert by_key(prediction.score_documents(docs, F.lit(False)))[3].score == pytest.approx(-2 * np.log10(256))


def test_language_scores_with_missing_and_repeated_ids(spark):
    docs = documents(spark, prose(12))
    odd = docs.select(F.when(F.col("doc_id") > 2, F.least("doc_id", F.lit(5))).alias("doc_id"), "text")
    scores = ("n_tokens", "n_known", "base_score", "score")
    want, got = (sorted(tuple(round(r[c], 6) for c in scores) for r in prediction.score_documents(d, F.lit(True), most=2).collect())
                 for d in (docs, odd))
    assert got == want


@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
def test_pieces_match_the_library(rule):
    with open(MODEL, "rb") as file:
        model = file.read()
    if rule:  # The same pieces behind a normaliser that maps characters and trims white space.
        from sentencepiece import sentencepiece_model_pb2 as messages
        proto = messages.ModelProto.FromString(model)
        mapped = messages.ModelProto.FromString(sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        proto.normalizer_spec.precompiled_charsmap = mapped.normalizer_spec.precompiled_charsmap
        proto.normalizer_spec.remove_extra_whitespaces = True
        model = proto.SerializeToString()
    codec = sentencepieces.Codec(model)
    texts = ODD + prose(10) + ["  a  b ", "▁a▁ ▁", "ﬁne ① ㌔ Å　がﾞ ½ ", "x\t\ty", "<s> </s> <0x0A>"]
    for text, found in zip(texts, codec.encode(texts), strict=True):
        assert found.ids == codec.library.encode(text or "")
        assert (found.start <= found.end).all() and (np.diff(found.start) >= 0).all()
        if not rule and found.ids:
            assert found.start[0] == 0 and found.end[-1] == len(text.encode())


def test_encoded_documents(spark):
    texts = ODD + prose(5)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    docs = documents(spark, texts)
    checks, full = by_key(sentencepieces.round_trips(docs, MODEL)), by_key(sentencepieces.encode(docs, MODEL))
    for i, text in enumerate(texts):
        ids = [*library.encode(text or ""), library.eos_id()]
        assert full[i].ids == ids and full[i].text == text and checks[i].n_tokens == len(ids)
        assert checks[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert checks[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
        assert checks[i].covered_bytes == len((text or "").encode())


def test_tokens_by_section(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = ODD + prose(5) + ["a\n\n\nb\n"]
    got = by_key(token_counts.section_tokens(documents(spark, texts), ranks))
    for i, text in enumerate(texts):
        lines = (text or "").splitlines(keepends=True) if "\x0b" not in (text or "") else [text]
        assert sum(got[i].section_tokens) == got[i].n_tokens and len(got[i].section_tokens) == max(1, len(lines))
    ends, cuts = np.array([2, 5, 6]), np.array([3, 6])
    assert token_counts.attribute(ends, cuts).tolist() == [2, 1] and token_counts.attribute(ends, cuts, "last").tolist() == [1, 2]


def test_budgets_flow_to_siblings_first():
    leaves = {("a", "x"): 10.0, ("a", "y"): 90.0, ("b", "z"): 100.0}
    got = mixing.leaf_budgets(100, leaves, {("a",): 0.5, ("b",): 0.5, ("a", "x"): 0.5, ("a", "y"): 0.5})
    assert got == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    assert mixing.leaf_budgets(180, leaves, {("a",): 0.9, ("b",): 0.1})[("b", "z")] == 80


def test_mixed_sources(spark):
    docs = documents(spark, ODD + prose(400, words=20))
    levels, weights = [F.col("source")], {("src0",): 0.6, ("src1",): 0.2, ("src2",): 0.2}
    mixed = mixing.mix(docs, levels, weights, budget=6000, epochs=2)
    assert mixed.columns == docs.columns
    tokens = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count("text")).alias("n")).collect()}
    assert all(6000 * w <= tokens[s] <= 6000 * w + 3000 for (s,), w in weights.items())
    assert mixed.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    whole = mixing.mix(docs, levels, weights, budget=1e9)
    assert whole.count() == docs.count()
    assert mixing.mix(docs.limit(0), levels, weights).count() == 0


def test_only_excess_text_is_left_out(spark):
    """Documents at their weights come back whole; otherwise short sources repeat and only the long one is cut."""
    text = "one two three four five"
    docs = spark.createDataFrame([(i, text, "a" if i < 300 else "b" if i < 400 else None) for i in range(450)],
                                 "doc_id long, text string, source string")
    fitting = mixing.mix(docs, [F.col("source")], {("a",): 0.75, ("b",): 0.25}, epochs=2)
    assert sorted((r.doc_id, r.epoch) for r in fitting.collect()) == [(i, 1) for i in range(450)]
    even = mixing.mix(docs, [F.col("source")], {("a",): 0.5, ("b",): 0.5}, epochs=2)
    assert {r.source: r["count"] for r in even.groupBy("source").count().collect()} == {"a": 200, "b": 200, None: 50}
    assert even.where("source = 'b'").groupBy("doc_id").count().where("count = 2").count() == 100


def page(body, menu="<nav><ul><li>Home</li></ul></nav>"):
    return f"<!DOCTYPE html><html><head><title>T</title><script>var t='</p>';</script></head><body>{menu}{body}<footer>f</footer></body></html>"


def test_article_text():
    body = ("<header>Site</header><article><h1>Tea &amp; milk</h1><p><b>One\n two<br>three<p>four<!-- x --><div class='ad'>buy<div>now</div></div>"
            "<section id=comments><p>Nice!</p></section><form>mail</form></article><aside>more</aside>")
    assert html_extraction.blocks(page(body)) == [(2, "Tea & milk"), (2, "One two three"), (2, "four")]
    assert html_extraction.blocks(page("<p>plain &eacute;</p><div role='navigation'>x</div>")) == [(0, "plain é")]
    assert html_extraction.blocks(None) == html_extraction.blocks("") == html_extraction.blocks("<nav>a") == []


def test_left_out_elements_end_without_their_end_tag():
    cases = ["<p class=ad>Buy<p>Text", "<div><p class=ad>Buy</div>Text", "<ul><li class=ad>Buy<li>Text</ul>",
             "<dl><dt class=ad>Buy<dd>Text</dl>", "<table><tr class=ad><td>Buy<tr><td>Text</table>",
             "<table><tr><td class=ad>Buy<td>Text</table>", "<p class=ad>Buy<b>now</b><ul><li>Text</ul>",
             "<ul><li class=ad>Buy<ul><li>now<li>here</ul><li>Text</ul>", "<div><span class=ad>Buy</div>Text",
             "<div class=ad>Buy<p>now<p>here</div>Text"]
    for body in cases:
        assert html_extraction.blocks(page(f"<article>{body}</article>")) == [(2, "Text")], body
    assert html_extraction.blocks("<head><title>T</title><body>Text") == [(0, "Text")]


def test_names_made_from_headings_stay():
    said = "this part of the article says something in a whole sentence"
    kept = ["<h2 id=related-work>{}</h2>", "<section id=search-algorithms>{}</section>", "<section id=social-history>{}</section>",
            "<section id=search><p>{}</p></section>", "<h2><span id=search>{}</span></h2>", "<div class=social-history>{}</div>"]
    for body in kept:
        assert html_extraction.blocks(page(f"<article>{body.format(said)}</article>")) == [(2, said)], body
    gone = ["<div class=related-posts>{}</div>", "<section id=related><a href=x>{}</a></section>", "<section id=promo>Buy now</section>",
            "<div id=comments>{}</div>", "<div class='box socialShare'>{}</div>"]
    for body in gone:
        assert html_extraction.blocks(page(f"<article>{body.format(said)}<p>End</article>")) == [(2, "End")], body


def test_text_that_a_host_repeats_is_removed(spark):
    shared = "all prices on this site include tax and free delivery worldwide"
    own = prose(12, words=30)
    rows = [(i, "http://Shop.example/p", page(f"<div>{shared}</div><div>{t}</div>")) for i, t in enumerate(own)]
    rows += [(20, None, None), (21, "http://other.example", page(f"<div>{shared}</div>")), (22, "not a url", "")]
    got = by_key(html_extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert all(got[i].text == " ".join(t.split()) for i, t in enumerate(own))
    assert (got[20].text, got[21].text, got[22].n_chars) == ("", shared, 0)


def test_repeated_text_is_counted_over_the_whole_host(spark):
    """A notice on a few of a large host's pages goes from all of them, and stays on hosts with fewer of it."""
    notice = "this shop is closed on public holidays and on every second monday"
    own = prose(1300, words=12)
    rows = [(i, "http://large.example/p" if i < 1296 else "http://small.example/p",
             page((f"<div>{notice}</div>" if i % 100 == 0 or i >= 1296 else "") + f"<div>{t}</div>")) for i, t in enumerate(own)]
    got = by_key(html_extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert all(got[i].text == (f"{notice} " if i >= 1296 else "") + " ".join(t.split()) for i, t in enumerate(own))


def test_only_text_repeated_outside_articles_is_removed():
    """A passage quoted by every article stays; a line of the page frame goes, also where an article has it."""
    quoted, frame = "to be or not to be that is the question", "sign up today and never miss another one of our offers"
    own = prose(10, words=20)
    pages = [page(f"<div>{frame}</div><article><p>{quoted}</p><p>{t}</p><p>{frame}</p></article>") for t in own]
    got = html_extraction.unique_texts([html_extraction.blocks(p) for p in pages])
    assert got == [f"{quoted} {' '.join(t.split())}" for t in own]


def test_licences(spark):
    texts = ODD + ["Some text.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.\nmore",
                   "This work is licensed under the GNU General Public License, version 2.", "Licensed under CC BY-NC 3.0.",
                   "My driving license was lost in the rain."] + prose(40)
    docs = documents(spark, texts)
    got = by_key(licences.scan(docs, licences.fit(spark, docs)))
    first = len(ODD)
    assert [got[first + k].families for k in range(5)] == [["mit"], ["apache"], ["gpl"], ["cc-by-nc"], []]
    assert got[first].licences[0].line == 1 and got[first + 4].licences[0].family == "unknown"
    assert not any(got[i].licences for i in got if not first <= i < first + 5)


def test_wrapped_licence_texts(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer."""
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    both = "Licensed under the MIT License\nLicensed under the Apache License, Version 2.0"
    texts = [mit, bsd, gpl, f"Copyright (c) 2020 A. Person\n\n{mit}", f"Tea is\nold. {gpl}\nMore tea\nis here.", both]
    docs = documents(spark, texts + prose(40))
    got = by_key(licences.scan(docs, licences.fit(spark, docs)))
    assert [got[k].families for k in range(len(texts))] == [["mit"], ["bsd"], ["gpl"], ["mit"], ["gpl"], ["apache", "mit"]]
    assert [e.line for e in got[3].licences if e.family == "mit"] == [2] and got[4].licences[0].line == 1


def test_short_and_foreign_licence_notices(spark):
    notices = {"Released under GPLv3.": "gpl", "Distributed under GPL-3.0-or-later.": "gpl", "MIT-Lizenz": "mit",
               "Released under MIT.": "mit", "Dieses Programm steht unter der MIT-Lizenz.": "mit", "Publié sous licence Apache 2.0.": "apache",
               "Este trabajo se publica bajo la licencia CC BY-SA 4.0.": "cc-by-sa", "Alle Rechte vorbehalten.": "all-rights-reserved",
               "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl"}
    others = ["Er kam mit einer Lizenz zum Angeln.", "Sie fuhr mit dem Zug."]
    docs = documents(spark, [*notices, *others, *prose(40)])
    got = by_key(licences.scan(docs, licences.fit(spark, docs)))
    assert {text: got[k].families for k, text in enumerate(notices)} == {text: [family] for text, family in notices.items()}
    assert [e.family for e in got[len(notices)].licences] == ["unknown"] and not got[len(notices) + 1].licences
    every = [p for own in licences.NOTICES.values() for p in own]
    assert not spark.createDataFrame([(p,) for p in every], "p string").where(~licences.signed(F.col("p"))).collect()


def test_licences_with_other_conditions(spark):
    notices = {"Licensed under CC BY-ND 4.0.": "cc-by-nd", "This text is licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
               "Released under the Eclipse Public License 2.0.": "epl", "Licensed under the European Union Public License 1.2.": None,
               "This project is not licensed under the MIT License.": None, "Dieses Werk steht nicht unter der MIT-Lizenz.": None,
               "Licensed under CC BY 4.0.": "cc-by", "Released under the GNU Lesser General Public License, version 3.": "lgpl"}
    docs = documents(spark, list(notices) + prose(40))
    got = by_key(licences.scan(docs, licences.fit(spark, docs)))
    assert [got[i].families for i in range(len(notices))] == [[f] if f else [] for f in notices.values()]
