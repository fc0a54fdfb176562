"""Byte-level BPE, tokenizer alignment and integer k-means against plain Python versions, on small made-up rows."""

import hashlib
import json
import math
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from gradebook.llm import alignment, byte_pairs, centroids, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
BYTE_LEVEL = os.path.join(FOLDER, "byte_bpe_50k.json")
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [None, "", " ", "a", "\n\n", " x\ny  \n x", "Größe é à\x0bb c", "日本語 😀\x00b", "same same", "same same", "it's <|endoftext|> <s> ok",
         "word " * 3000, " " * 1500 + "x", "a" + "\n" * 2000, "x" + "　" * 1200 + "y  z", "▁mark", "two  spaces", "end ", "The cat sat on the mat."]


def prose(count, seed=1):
    draw = random.Random(seed)
    pool = "The their Straße naïve 12 1234 don't we'll it's end. (a) ... ünü 東京 tokens tokenization Unhappily".split()
    return ["".join(draw.choice(pool) + draw.choice([" ", " ", " ", "\n", ", "]) for _ in range(40)).strip() for _ in range(count)]


def documents(spark, texts):
    """Documents with columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], "doc_id long, text string, n_a string, links string")


def sha(content):
    return hashlib.sha256(content).hexdigest()


def library():
    with open(RANKS, "rb") as file:
        return tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(file.read()),
                                 special_tokens={})


def test_byte_pairs_equal_the_library(spark):
    texts, plain = TEXTS + prose(30), library()
    got = {r.doc_id: r for r in byte_pairs.round_trips(documents(spark, texts), RANKS).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(t or "" for t in texts):
        ids = plain.encode_ordinary(text)
        assert tuple(got[i])[1:] == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text.encode())), text[:30]
    encoded = byte_pairs.encode(documents(spark, texts), RANKS, ids="links")
    back = byte_pairs.decode(encoded, RANKS, ids="links")
    assert {r.doc_id: bytes(r.content).decode() for r in back.collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert byte_pairs.round_trips(documents(spark, texts).limit(0), RANKS).count() == 0


def test_long_texts_are_cut_where_the_pattern_ends_a_match():
    plain, draw = library(), random.Random(4)
    with open(RANKS, "rb") as file:
        short = byte_pairs.ByteCodec(byte_pairs.read_ranks(file.read()), part_chars=50)
    for _ in range(300):
        text = "".join(draw.choice(["a", "word", "'s", " ", "  ", "\n", "\x1c", "\x85", "\u2003", "7", "!", "é", " " * 1001, "　" * 1000])
                       for _ in range(draw.randint(1, 120))) + "." * 1000
        assert short.encode(text).tolist() == plain.encode_ordinary(text)


def test_runs_that_the_library_cannot_split():
    with open(RANKS, "rb") as file:
        own = byte_pairs.codec(file.read())
    gap = 2_000_000
    for text in (" " * gap + "x", "x" + "\n" * gap, "a" * gap):
        ids = own.encode(text)
        assert own.decode(ids.tolist()) == text.encode()
    # A run of white space is one match but for its last character.
    assert own.encode(" " * gap + "x")[-1] == own.encode(" x")[0]


def test_section_tokens_of_a_very_long_gap(spark):
    rows = spark.createDataFrame([(0, "x\n" + " " * 1_200_000 + "y")], "doc_id long, text string")
    got = token_counts.section_tokens(rows, RANKS).first()
    assert got.n_tokens == sum(got.section_tokens) > 2


def plain_alignment(text, first, second):
    """Groups and links by comparing every token with every other."""
    if not text:
        return [], []
    letters = alignment._written_bytes()
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
         for i in second.encode(text) for p in [second.id_to_piece(i)]]
    if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == b" " + text.encode():
        return [], []
    ends = [list(np.cumsum([len(x) for _, x in side])) for side in (a, b)]
    shared = sorted(set(ends[0]) & set(ends[1]))
    groups = [tuple([i for (i, x), e in zip(side, own) if low < e <= high] for side, own in zip((a, b), ends))
              for low, high in zip([0, *shared], shared)]
    return groups, [(x[0], y[0]) for x, e in zip(a, ends[0]) for y, f in zip(b, ends[1]) if e == f]


def test_alignment_equals_a_pair_by_pair_one(spark):
    texts = TEXTS + prose(25)
    first = tokenizers.Tokenizer.from_file(BYTE_LEVEL)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    plain = [plain_alignment(t, first, second) for t in texts]
    counts = Counter(link for _, links in plain for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    got = {r.doc_id: r for r in alignment.score_links(documents(spark, texts), BYTE_LEVEL, PIECES).collect()}
    assert len(got) == len(texts) and sum(map(bool, (g for g, _ in plain))) > 30
    for i, (groups, links) in enumerate(plain):
        r = got[i]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (*(sum(len(g[k]) for g in groups) for k in (0, 1)), len(groups), len(links)), texts[i]
        assert r.groups_sha256 == (sha(written.encode()) if groups else "")
        assert (r.count_sum, r.n_best) == (sum(counts[x] for x in links), sum(counts[x] == most[x[1]] for x in links))
    assert alignment.score_links(documents(spark, texts).limit(0), BYTE_LEVEL, PIECES).count() == 0


def test_overlaps_hold_every_pair_that_shares_a_byte():
    draw = random.Random(9)
    for _ in range(30):
        sides = []
        for _ in range(2):
            doc, end = [], []
            for d in range(3):
                cuts = sorted(draw.sample(range(1, 12), draw.randint(0, 5))) + [12]
                doc += [d] * len(cuts)
                end += [12 * d + c for c in cuts]
            sides.append(alignment.Tokens(np.array(doc), np.array([0, *end[:-1]]), np.array(end), np.zeros(len(end))))
        a, b = sides
        wanted = [(i, j) for i in range(len(a.end)) for j in range(len(b.end)) if a.start[i] < b.end[j] and b.start[j] < a.end[i]]
        assert [tuple(x) for x in alignment.overlaps(a, b).itertuples(index=False)] == wanted


def test_every_possible_link_is_found_at_its_place():
    own = alignment.Aligner(*alignment._read(BYTE_LEVEL, PIECES))
    first, second = np.divmod(own.links, len(own.second))
    assert (own.link_places(first, second) == np.arange(len(own.links))).all()
    assert (own.twin[first] == second).sum() > 10_000


def test_byte_level_vocabulary_equals_the_rank_file():
    with open(RANKS, "rb") as ranks, open(BYTE_LEVEL, "rb") as vocabulary:
        content = vocabulary.read()
        assert alignment.byte_level_ranks(content) == byte_pairs.read_ranks(ranks.read())
    changed = json.loads(content)
    changed["model"]["merges"].reverse()
    try:
        alignment.byte_level_ranks(json.dumps(changed).encode())
    except ValueError:
        return
    raise AssertionError("merges in another order than the ids must be refused")


def plain_clusters(rows, count, rounds):
    kept = [(k, [math.floor(64 * x) for x in v]) for k, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) and abs(x) < 1e5 for x in v)]
    chosen = sorted((x for x in kept if x[0] is not None), key=lambda x: (sha(f"1:{x[0]}".encode()), x[1]))[:count]
    centres = [v for _, v in chosen]

    def place():
        return [min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centres)) for _, v in kept]

    for _ in range(rounds):
        where = [n for _, n in place()]
        for n in set(where):
            own = [v for (_, v), w in zip(kept, where) if w == n]
            centres[n] = [sum(x) // len(own) for x in zip(*own)]
    found = place()
    inertia = Counter()
    for d, n in found:
        inertia[n] += d
    return sorted(((k, n, d, inertia[n], sum(inertia.values()), sha(",".join(map(str, centres[n])).encode()))
                   for (k, _), (d, n) in zip(kept, found)), key=str)


def test_clusters_equal_a_plain_version(spark):
    draw = random.Random(2)
    rows = [(i, [draw.gauss(i % 5, 0.3) for _ in range(64)]) for i in range(150)]
    rows += [(i, rows[0][1]) for i in range(150, 200)]
    rows += [(200, None), (201, []), (202, [0.5] * 63), (203, [None] + [0.0] * 63), (204, [math.nan] * 64), (205, [math.inf] * 64),
             (206, [1e300] * 64), (7, rows[3][1]), (None, [0.1] * 64), (None, [-900.0] * 64)]
    table = spark.createDataFrame([(k, v, "x") for k, v in rows], "vec_id long, embedding array<double>, cluster string").repartition(7)
    for count, rounds in ((16, 3), (300, 1)):
        got = centroids.cluster_vectors(table, count=count, rounds=rounds)
        assert sorted(map(tuple, got.collect()), key=str) == plain_clusters(rows, count, rounds)
    empty = centroids.cluster_vectors(table.where(F.size("embedding") == 63))
    assert empty.count() == 0 and empty.columns == got.columns
