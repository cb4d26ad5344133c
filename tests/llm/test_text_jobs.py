"""Text preparation jobs against plain Python versions, other libraries and planted cases.  All texts are made up."""

import glob
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ripple.llm import (byte_bpe, decontamination, language_id, main_text, near_duplicates, nearest_vectors,
                        repeated_passages, resharding, text_likelihood, token_counts)
from ripple.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", "  \n\t", "one", "one", "Two words", "é́ \x1c\x85　 😀 <|endoftext|> it's", "1234 !!"]


def made_up(seed, words, vocabulary=3000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" + "." * (rng.random() < 0.1) for _ in range(words)]


@pytest.fixture(scope="module")
def texts():
    """Unrelated texts, chains of copies with ever more changes, shared passages, and odd texts."""
    rng = random.Random(3)
    out = [" ".join(made_up(i, rng.randrange(5, 300))) for i in range(60)]
    base = made_up("base", 200)
    for step in range(40):
        if step % 4:
            base[rng.randrange(len(base))] = f"changed{step}"
        out.append(("\n" if step % 2 else " ").join(base))
    passage = " ".join(made_up("passage", 60))
    out += [f"{' '.join(made_up(i, 40))} {passage}  {' '.join(made_up(-i - 1, 30))}" for i in range(12)]
    return out + ["again and again " * 400, "again and again " * 400] + ODD


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, x, None, 1) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key int").repartition(3)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def folded(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates(documents, texts, nothing, size, percent):
    sets = []
    for text in texts:
        w = WORD.findall(folded(text))
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if x == high else x for x in group]
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates.near_duplicates(documents, size, percent).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}
    assert near_duplicates.near_duplicates(nothing, size, percent).count() == 0


def test_shingles_that_few_share_are_compared_first(spark):
    """In one star all documents share shingle 1, which the hub lacks, and shingle 50, which it has."""
    stars = spark.createDataFrame([(i, 0, 10, [1, 100 + i], [50]) for i in range(1, 6)] + [(7, 9, 10, [], [50, 51])],
                                  "src long, dst long, n long, outside array<long>, inside array<long>")
    got = sorted(map(tuple, near_duplicates._needed(stars, 80).select("src", "dst", "n", "outside", "at", "shingle").collect()))
    assert got == [row for i in range(1, 6) for row in ((i, 0, 10, 2, 0, 100 + i), (i, 0, 10, 2, 1, 1), (i, 0, 10, 2, 2, 50))] \
        + [(7, 9, 10, 0, 0, 50), (7, 9, 10, 0, 1, 51)]


def test_repeated_passages(documents, texts, nothing):
    window = 35
    found = [WORD.findall(x or "") for x in texts]
    often = Counter(tuple(w[i:i + window]) for w in found for i in range(len(w) - window + 1))
    digests = {r.doc_id: r for r in repeated_passages.remove_repeats(documents, window, digest=True).collect()}
    kept = {r.doc_id: r.kept_text for r in repeated_passages.remove_repeats(documents, window).collect()}
    for i, w in enumerate(found):
        cut = {k for j in range(len(w) - window + 1) if often[tuple(w[j:j + window])] > 1 for k in range(j, j + window)}
        rest = [x for k, x in enumerate(w) if k not in cut]
        assert tuple(digests[i]) == (i, len(w), len(cut), hashlib.sha256(" ".join(rest).encode()).hexdigest())
        assert WORD.findall(kept[i]) == rest
        assert cut or kept[i] == (texts[i] or "")
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_first_occurrence_of_repeated_passages_stays(documents, texts):
    window, seen = 35, set()
    kept = {r.doc_id: r for r in repeated_passages.remove_repeats(documents, window, keep_first=True).collect()}
    for i, w in enumerate(WORD.findall(x or "") for x in texts):
        cut = set()
        for j in range(len(w) - window + 1):
            passage = tuple(w[j:j + window])
            cut |= set(range(j, j + window)) if passage in seen else set()
            seen.add(passage)
        assert WORD.findall(kept[i].kept_text) == [x for k, x in enumerate(w) if k not in cut]
        assert (kept[i].n_words, kept[i].n_removed) == (len(w), len(cut))


def test_benchmark_passages_with_and_without_edits(spark, nothing):
    items = [" ".join(made_up(f"item{i}", 30)) for i in range(20)]
    rng = random.Random(1)
    rows = []
    for i, item in enumerate(items):
        changed = list(item)
        for _ in range(len(item) * (i % 4) // 100):  # up to 3 per cent of the characters
            at = rng.randrange(len(changed))
            changed[at:at + 1] = rng.choice(["", "x", changed[at] + "y"])
        rows.append((i, f"{' '.join(made_up(i, 50))}\n{''.join(changed).upper().replace(' ', '  ')} {' '.join(made_up(i, 9))}"))
    rows += [(100 + i, " ".join(made_up(i + 500, 200))) for i in range(30)]
    rows += [(200, items[0][:len(items[0]) // 2]), (201, None), (202, ""), (203, "short one")]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "short one"), (5, items[5])],
                                      "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in decontamination.benchmark_passages(docs, benchmark).collect()]
    assert sorted(x[:2] for x in got) == [(i, i) for i in range(20)]
    assert {i: edits for i, _, edits in got if i % 4 == 0} == dict.fromkeys(range(0, 20, 4), 0)
    assert decontamination.benchmark_passages(nothing, benchmark).count() == 0
    assert decontamination.benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_language_of_held_out_texts(spark, nothing):
    parts = {"en": "th er ing the and tion of", "fr": "é eau x les que oi une", "de": "sch ein und ch der ung"}
    rng = random.Random(2)
    rows = []
    for i in range(600):
        lang = rng.choice(list(parts))
        words = ("".join(rng.choices(parts[lang].split(), k=rng.randrange(1, 4))) for _ in range(40))
        rows.append((i, " ".join(words), lang))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(documents.filter("doc_id < 400"))
    got = language_id.predict(documents.filter("doc_id >= 400"), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.99 * len(got) and all(0 <= r.score <= 1 for r in got)
    strange = ["Это русский текст, который никто не размечал. " * 3, "これは日本語の文章です。誰も分類していません。" * 3,
               "the thering 4111 1111 1111 1111 and 9f8e7d6c5b4a 0123456789 of the tion", "it", None]
    strange = spark.createDataFrame(list(enumerate(strange)), "doc_id long, text string")
    kept = language_id.predict(strange, model, reject=True).filter("lang_pred != 'und'")
    assert {r.doc_id for r in kept.collect()} == {2, 3}
    assert language_id.predict(strange, model).filter("lang_pred = 'und'").count() == 1
    odd = spark.createDataFrame([(i, x, "und", 0.5) for i, x in enumerate(ODD)], "doc_id long, text string, lang_pred string, score double")
    found = {r.doc_id: r.lang_pred for r in language_id.predict(odd, model).collect()}
    assert [found[i] == "und" for i in range(len(ODD))] == [not re.search(r"[^\W\d_]", x or "") for x in ODD]
    assert language_id.predict(nothing, model).count() == 0
    assert {r.lang_pred for r in language_id.predict(odd, language_id.fit(nothing)).collect()} == {"und"}


def test_tokens_equal_other_libraries(documents, texts, nothing):
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.json")
    other = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(documents, path).collect()}
    assert got == {i: (len((x or "").encode()), len(other.encode(x or "", add_special_tokens=False).ids))
                   for i, x in enumerate(texts)}
    path = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    other = tiktoken.Encoding("other", pat_str=token_counts.SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    for r in byte_bpe.encode_texts(documents, path).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == other.encode_ordinary(text)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert token_counts.count_tokens(nothing, os.path.join(folder, "byte_bpe_50k.json")).count() == 0
    assert byte_bpe.encode_texts(nothing, path).count() == 0


def test_long_pieces_are_joined_as_if_encoded_at_once():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    other = tiktoken.Encoding("other", pat_str=token_counts.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder, rng = byte_bpe.Encoder(ranks), random.Random(5)
    for _ in range(200):
        piece = "".join(rng.choices("abcdeéntriosh", k=rng.randrange(1, 800)))
        assert list(encoder[piece]) == other.encode_ordinary(piece)


def test_likelihood(spark, documents, texts, nothing):
    held_out = {i for i in range(len(texts)) if i % 5 == 0}
    rows = documents.withColumn("held_out", documents.doc_id % 5 == 0)
    tokens = [[*WORD.findall(folded(x)), None] for x in texts]
    counts = Counter(x for i, w in enumerate(tokens) if i not in held_out for x in w)
    total = sum(counts.values())
    for r in text_likelihood.score_texts(rows).collect():
        w = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(x in counts for x in w), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w))
        assert r.score < 0
    assert text_likelihood.score_texts(rows.limit(0)).count() == 0
    assert text_likelihood.score_texts(rows.withColumn("held_out", rows.doc_id >= 0)).count() == len(texts)


@pytest.mark.parametrize("sent", [1, 300, 4_000_000])
def test_rare_contexts_count(documents, texts, monkeypatch, sent):
    monkeypatch.setattr(text_likelihood, "NODES", sent)

    def codes(some):
        data = [(x or "").encode() for x in some]
        return text_likelihood._contexts(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))[0]

    learned = codes(x for i, x in enumerate(texts) if i % 5)
    model = text_likelihood.ByteModel(
        [np.unique(learned & np.uint64((1 << 8 * (n + 1)) - 1), return_counts=True) for n in range(5)])
    for r in text_likelihood.score_texts(documents.withColumn("held_out", documents.doc_id % 5 == 0)).collect():
        assert math.isclose(r.score, model.score(codes([texts[r.doc_id]])).sum(), rel_tol=1e-6)


def test_byte_probabilities_sum_to_one():
    data = np.frombuffer(b"abracadabra and alakazam", np.uint8)
    codes = text_likelihood._contexts(data, np.array([0, 11, 24]))[0]
    tables = [np.unique(codes & np.uint64((1 << 8 * (n + 1)) - 1), return_counts=True) for n in range(5)]
    model = text_likelihood.ByteModel(tables)
    for context in (b"abra", b"zzzz", b"xbra", b"kaza", b"\xff\xff\xff\xff"):
        every = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert math.isclose((10 ** model.score(every)).sum(), 1, rel_tol=1e-6)


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [x.tolist() for x in rng.normal(size=(900, 8))]
    vectors[100:160] = [vectors[7]] * 60  # equal vectors are ordered by id
    vectors[3:7] = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest(table, table.filter("vec_id % 20 = 0"), 20).collect()
    usable = [i for i in range(900) if i not in range(3, 7)]
    for query in range(0, 900, 20):
        if query not in usable:
            continue
        score = {i: float(np.einsum("d,d->", vectors[query], vectors[i])) for i in usable if i != query}
        want = sorted(score, key=lambda i: (-round(score[i], 12), i))[:20]
        mine = sorted((r.rank, r.vec_id) for r in got if r.query_id == query)
        assert mine == list(enumerate(want, 1))
    assert nearest_vectors.nearest(table.limit(0), table.limit(0)).count() == 0
    relaxed = nearest_vectors.nearest(table, table.filter("vec_id % 20 = 0"), 20, factor=1.2).collect()
    assert len({(r.query_id, r.vec_id) for r in relaxed} & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(got)


def test_equal_shards_move_few_bytes(spark, documents, nothing, tmp_path):
    old = documents.withColumn("old_shard", (documents.doc_id % 9 % 4).cast("int"))
    placed = resharding.reshard(old, 6)
    rows = placed.collect()
    by_shard = Counter(r.shard for r in rows)
    assert len(rows) == documents.count() and max(by_shard.values()) - min(by_shard.values()) <= 1 and len(by_shard) == 6
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(6) for i in range(by_shard[s])]
    surplus = sum(max(0, n - len(rows) // 6 - 1) for n in Counter(r.old_shard for r in rows).values())
    moved = [r for r in rows if r.shard != r.old_shard]
    assert surplus <= len(moved) <= surplus + 4
    for shard in range(4):
        stay = [r.size for r in rows if r.old_shard == r.shard == shard]
        assert not stay or max([0, *(r.size for r in moved if r.old_shard == shard)]) <= min(stay)
    affected = resharding.rewrite_shards(old, placed, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == sum(by_shard[s] for s in affected)
    assert resharding.reshard(nothing.withColumn("old_shard", documents.key), 6).count() == 0


def test_changed_shards_are_written(spark, odd):
    def folders():
        return set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/ripple/shards-*"))

    before = folders()
    rows = resharding.balanced_shards(spark, odd).collect()
    (folder,) = folders() - before
    changed = {x for r in rows if r.shard != r.old_shard for x in (r.shard, r.old_shard)}
    documents = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()}
    written = {r.doc_id: (r.shard, r.slot, r.text) for r in spark.read.parquet(folder).collect()}
    assert written == {r.doc_id: (r.shard, r.slot, documents[r.doc_id]) for r in rows if r.shard in changed}
    assert sorted(r.doc_id for r in rows) == sorted(documents)


def test_cheapest_flow_is_found():
    arcs = [("s", "a", 3, 0.0), ("s", "b", 2, 0.0), ("a", "t", 2, 1.0), ("a", "b", 2, 0.5), ("b", "t", 3, 2.0)]
    flow = resharding.min_cost_flow(arcs, "s", "t")
    assert flow[:2] == [3, 2] and sum(n * cost for n, (*_, cost) in zip(flow, arcs)) == 8.5


def test_main_text_without_boilerplate(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body class="has-sidebar">
      <header><a href="/">Home</a></header><nav><ul><li><a href="/a">Menu</a></ul></nav><!-- <p>no</p> -->
      <div class="cookie-notice">We use cookies</div>
      <main><article><h1>Fish &amp; chips</h1><p>First <b>bold</b>
      text&nbsp;here<br>goes on.<p>Second.</p><div class="ad">Buy</div><ul><li>one<li>two</ul><form>Name <input></form>
      </article><section id="comments"><p>Nice post, thank you so much for writing all of this down for us.</p></section></main>
      <aside>More</aside><footer>&copy; all of us</footer></body></html>"""
    want = "Fish & chips\n\nFirst bold text here goes on.\n\nSecond.\n\none\n\ntwo"
    assert main_text.main_text(page) == want
    divs = "<body><div><a href=x>a</a> <a href=y>b</a></div><div id=text><p>" + "word " * 50 + "</p><p>end</p></div></body>"
    assert main_text.main_text(divs) == ("word " * 50).strip() + "\n\nend"
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", "plain"), (6, "u", "<div>" * 3000 + "deep")]
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("", 0), 4: ("", 0), 5: ("plain", 5), 6: ("deep", 4)}


def test_main_text_of_pages_that_mark_no_article():
    text = [("word%d " % i * 40).strip() for i in range(8)]
    menu = "<div><a href=x>Home page</a> <a href=y>All of our other pages</a></div>"
    inner = "".join(f"<p>{x}</p>" for x in text[:5])
    page = f"<body>{menu}<div><h1>A headline</h1><div>{inner}</div></div><div>(c) us</div></body>"
    assert main_text.main_text(page) == "\n\n".join(["A headline", *text[:5]])
    sections = [text[:3], text[3:5], text[5:]]
    page = "".join(f"<div><h2>Part {i}</h2>{''.join(f'<p>{x}</p>' for x in part)}</div>" for i, part in enumerate(sections))
    want = [x for i, part in enumerate(sections) for x in (f"Part {i}", *part)]
    assert main_text.main_text(f"<body>{menu}<div>{page}</div>{menu}</body>") == "\n\n".join(want)


def test_main_text_keeps_subjects_that_sound_like_page_parts():
    page = ("<body><article><h1>Title</h1><p>The text begins here.</p><div class='share-price'>Prices rose.</div>"
            "<p id='search-methods'>How we searched.</p><section class='related-work'>Earlier work.</section>"
            "<p>A <label>word</label> within.</p><div class='share-buttons'>Share</div><div class='ad'>Buy</div>"
            "<section class='comments'>Nice!</section></article></body>")
    assert main_text.main_text(page) == "\n\n".join(
        ["Title", "The text begins here.", "Prices rose.", "How we searched.", "Earlier work.", "A word within."])


def test_edits_equal_a_plain_alignment():
    rng = random.Random(9)
    pairs = []
    for _ in range(150):
        passage = [rng.randrange(4) for _ in range(rng.randrange(13, 40))]
        copy = list(passage)
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(copy))
            copy[at:at + 1] = rng.choice([[], [9], [copy[at], 9]])
        pairs.append((passage, copy))
    points = np.array([x for _, copy in pairs for x in (8, 8, 8, *copy, 8, 8, 8)], np.uint32)
    ends = np.cumsum([len(copy) + 6 for _, copy in pairs])
    low = ends - [len(copy) + 6 for _, copy in pairs]
    table = np.zeros((len(pairs), 40), np.uint32)
    for row, (passage, _) in zip(table, pairs):
        row[:len(passage)] = passage
    got = decontamination.edits(points, low, ends, low + 3, table, np.array([len(p) for p, _ in pairs]), 3)
    for (passage, copy), found in zip(pairs, got.tolist()):
        last = [0] * (len(copy) + 7)  # the part may begin anywhere
        for i, point in enumerate(passage, 1):
            row = [i]
            for j, other in enumerate([8, 8, 8, *copy, 8, 8, 8], 1):
                row.append(min(last[j - 1] + (point != other), last[j] + 1, row[-1] + 1))
            last = row
        assert found == min(min(last), 4)
