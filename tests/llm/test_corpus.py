"""Corpus operators on small made-up rows, against brute force, exact round trips or held-out labels."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from roadlens.llm import direct_codes, host_reputation, latent_search, line_templates, near_vectors, pieces, queries, shards, simhash, token_counts, toxicity, units
from roadlens.llm.components import connected_components
from roadlens.llm.units import load_tokenizer, tokenizer_memo

DOCS = "doc_id long, text string, component long, shard string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(seed=1, n=60, words=40):
    """Made-up texts, with odd ones: null, empty, blank, repeated and very short."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 8))) for _ in range(300)]
    made = [" ".join(rnd.choice(vocabulary) for _ in range(rnd.randint(1, words))) + "." for _ in range(n)]
    return [*made, None, "", " \n\t", made[0], made[0], "x", "Ünï ▁ 🎉\n\nend  "]


def documents(spark, values):
    return spark.createDataFrame([(k, t, 7, "clash") for k, t in enumerate(values)], DOCS)


def roots_of(n, linked):
    root = list(range(n))
    find = lambda k: k if root[k] == k else find(root[k])
    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(k) for k in range(n)]


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 200)]
    random.Random(2).shuffle(links)
    got = dict(connected_components(spark.createDataFrame(links + [(5, None)], "u long, v long")).collect())
    assert got == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 130)}}


@pytest.mark.parametrize("size", [8, 1024])
def test_fingerprints_within_the_distance_are_linked(spark, size):
    rnd = random.Random(3)
    prints = {0, -1}
    for _ in range(25):
        at = rnd.getrandbits(64)
        prints |= {(at ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 5)))) - (1 << 63) for _ in range(8)}
    prints = sorted(prints)
    near = [(i, j) for i in range(len(prints)) for j in range(i) if ((prints[i] ^ prints[j]) & (2 ** 64 - 1)).bit_count() <= 3]
    links = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), size=size)
    got = dict(connected_components(links).collect())
    assert [got.get(p, p) for p in prints] == [prints[r] for r in roots_of(len(prints), near)]


def test_near_duplicate_texts(spark):
    values = texts()
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, values)).collect()}
    assert [got[k].component_id for k in (0, 63, 64)] == [0, 0, 0]
    assert [(got[k].fingerprint, got[k].component_id) for k in (60, 61, 62)] == [(0, 60)] * 3
    assert simhash.near_duplicates(documents(spark, values).limit(0)).count() == 0


def test_vectors_against_all_cosines(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 16))
    vectors = [(c + rng.standard_normal(16) * s).tolist() for c in centres for s in (0, 0, 0.02, 0.05, 0.1)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = [(k, v, "x") for k, v in enumerate(vectors + odd)]
    found = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string"), size=4).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    roots = roots_of(len(unit), [(i, j) for i, j in zip(*np.nonzero(near)) if i != j])
    assert [found[k].n_links for k in range(len(rows))] == [*(near.sum(axis=1) - 1), *[0] * len(odd)]
    assert [found[k].component_id for k in range(len(rows))] == [*roots, *range(len(unit), len(rows))]


def test_pairs_just_above_the_cosine_are_all_linked(spark):
    rng = np.random.default_rng(11)
    one, other = np.linalg.qr(rng.standard_normal((1000, 64, 2)))[0].transpose(2, 0, 1)
    vectors = np.concatenate([one, 0.951 * one + np.sqrt(1 - 0.951 ** 2) * other])
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    assert {(r.vec_id % 1000, r.component_id, r.n_links) for r in near_vectors.near_vectors(rows).collect()} == {(k, k, 1) for k in range(1000)}


def test_vectors_travel_as_stored_with_the_keys_of_earlier_tables(spark, monkeypatch):
    dealt, tiled = [], near_vectors.tiled
    monkeypatch.setattr(near_vectors, "tiled", lambda rows, *rest: dealt.append(rows) or tiled(rows, *rest))
    vectors = [[1.0, 0.1], [1.0, 0.1], [1.0, 0.2], [0.1, -1.0], [3.0, 0.3, 0.1], None, [], [0.0, 0.0], [None, 1.0]]
    rows = [*enumerate(vectors), (2, [1.0, 0.2]), (None, [1.0, 0.1])]
    for kind in ("float", "double"):
        found = near_vectors.near_vectors(spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>")).collect()
        linked = [(r.vec_id, r.n_links, r.component_id) for r in found if r.n_links]
        assert sorted(linked) == [(0, 3, 0), (1, 3, 0), (2, 3, 0), (2, 3, 0)] and len(found) == len(rows)
        assert dict(dealt[-1].dtypes)["vector"] == f"array<{kind}>"
        assert dealt[-1].where("size(keys) <> table").isEmpty()


def test_shards_have_the_smallest_capacity_and_keep_copies(spark):
    values = texts(n=400) + ["copy " * 4000] * 3
    placed = shards.with_slots(shards.with_shards(documents(spark, values), 6), ["doc_id"]).collect()
    slots, of_text, size = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in placed:
        slots[r.shard].append(r.slot)
        of_text[r.text].add(r.shard)
        size[r.shard] += len((r.text or "").encode()) + 1
    assert len(placed) == len(values) and set(slots) == set(range(6)) and all(len(s) == 1 for s in of_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    others = sorted(size.values())[:-1]
    assert others[-1] - others[0] < 400
    assert shards.with_shards(documents(spark, []), 6).count() == 0


def test_repeated_lines_are_dropped_after_their_first_document(spark):
    page = "page 12 of 30 was printed by the office on monday"
    values = [f"own words of the first text\n{page}\nshort", f"{page.replace('12', '7')}\nanother text has other words\nshort",
              page.replace("monday", "friday"), None, "", "x\n" * 50 + page]
    got = {r.doc_id: (r.text, r.dropped_lines, r.shard) for r in line_templates.drop_repeated_lines(documents(spark, values)).collect()}
    assert got == {0: (values[0], 0, "clash"), 1: ("another text has other words", 2, "clash"), 2: ("", 1, "clash"),
                   3: (None, 0, "clash"), 4: ("", 0, "clash"), 5: ("x\n" * 49 + "x", 1, "clash")}


def test_short_lines_are_dropped_too_and_blank_ones_stay(spark):
    values = ["All rights reserved.\n\n \t\n\u00a0\nPage 3\none two", "first\n\n \t\n\u00a0\nAll rights reserved.\nPage 14\none three"]
    got = {r.doc_id: (r.text, r.dropped_lines) for r in line_templates.drop_repeated_lines(documents(spark, values)).collect()}
    assert got == {0: (values[0], 0), 1: ("first\n\n \t\n\u00a0\none three", 2)}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_give_the_whole_texts_tokens(name):
    rnd = random.Random(5)
    values = [t or "" for t in texts()] + ["".join(rnd.choice("ab é'st,.;<|endoftext|> \n\t\x1c\xa0Σİ1²ß") for _ in range(50)) for _ in range(500)]
    memo = tokenizer_memo(tokenizer(name), lambda e: np.array(e.ids, "<u4").tobytes(), b"".join)
    memo.block = 64
    whole = load_tokenizer(tokenizer(name)).encode_batch(values, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in memo.encode(values)] == [e.ids for e in whole]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("limit", [0, 2_000, 10 ** 9])
def test_ids_of_words_are_those_of_whole_texts(name, limit):
    rnd = random.Random(7)
    # Made-up texts of odd characters: special strings, control characters, combining marks and unusual white space.
    odd = ["ab", "AB", "é", "É", "e\u0301", "'S", "'t", ".", "...", ",", "!?", "<|endoftext|>", "<|ENDOFTEXT|>", " ", "  ", "\n", "\t", "\x1c", "\x1f", "\x85", "\xa0",
           "\u3000", "Σ", "ς", "İ", "1", "²", "ß", "\u0301", "\u0338", "…", "\0", "🎉", "中"]
    values = [t or "" for t in texts()] + ["".join(rnd.choices(odd, k=rnd.randint(1, 60))) for _ in range(1500)]
    memo = direct_codes.id_memo.__wrapped__(tokenizer(name))
    memo.block, memo.limit = 64, limit
    whole = load_tokenizer(tokenizer(name)).encode_batch(values, add_special_tokens=False)
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in memo.encode(values)] == [e.ids for e in whole]
    assert list(memo.encode([])) == []


def test_a_word_is_encoded_once_whatever_its_case_and_ending(monkeypatch):
    encoded = []

    class Recorder:
        def __init__(self, path):
            self.inner = load_tokenizer(path)

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def encode_batch_fast(self, batch, **options):
            encoded.extend(batch)
            return self.inner.encode_batch_fast(batch, **options)

    for module in (units, direct_codes):
        monkeypatch.setattr(module, "load_tokenizer", Recorder, raising=False)
    memo = direct_codes.id_memo.__wrapped__(tokenizer("word_bpe_49k.json"))
    list(memo.encode(["The fox saw the\tfox. THE FOX, the fox!", "Fox?"]))
    list(memo.encode(["fox: Fox;"]))
    assert " ".join(encoded).lower().split().count("fox") == 1


def test_words_after_a_space_are_encoded_many_at_a_time(monkeypatch):
    sizes = []
    model = load_tokenizer(tokenizer("byte_bpe_50k.json"))

    class Recorder:
        get_vocab = model.get_vocab

        def encode_batch_fast(self, batch, **options):
            sizes.append(len(batch))
            return model.encode_batch_fast(batch, **options)

    monkeypatch.setattr(units, "load_tokenizer", lambda path: Recorder())
    # Made-up words, some with marks, other alphabets or a special string.
    values = [" ".join(f"{x}{chr(97 + k % 26)}{k}" for k in range(300)) for x in ("ab", "É", "中", "don't.", "<|endoftext|>")]
    assert list(tokenizer_memo("", len, sum).encode(values)) == [len(e.ids) for e in model.encode_batch(values, add_special_tokens=False)]
    assert sum(sizes) < 40


def test_a_full_memo_keeps_the_words_of_the_texts_at_hand():
    learned = []
    memo = units.WordMemo(units.UNIT, units.WORD_END, lambda new: learned.append(new) or {word: len(word) for word in new}, sum, limit=450, block=3)
    assert list(memo.encode(["a b", "c c", "a d", "b b"])) == [3, 3, 3, 3]
    assert learned == [{"a", " b"}, {"c", " c"}, {" d"}, {"b", " b"}]


def test_spliced_chunks_count_like_whole_texts(spark):
    values = texts(words=400) + ["unbroken" * 200, "a" * 150 + " b c", "  " * 300 + "x"]
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(documents(spark, values), tokenizer("byte_bpe_50k.json"), chunk=100, overlap=20).collect()}
    model = load_tokenizer(tokenizer("byte_bpe_50k.json"))
    assert got == {k: (len((t or "").encode()), len(model.encode(t or "").ids)) for k, t in enumerate(values)}


def test_token_file_round_trip_and_single_tokens(spark, tmp_path):
    values, path = texts(), str(tmp_path / "tokens")
    direct_codes.write_tokens(documents(spark, values), path, tokenizer("word_bpe_49k.json"), end_id=2, segment_tokens=100)
    rows = sorted(direct_codes.read_documents(spark, path).collect(), key=lambda r: r.doc_id)
    model = load_tokenizer(tokenizer("word_bpe_49k.json"))
    assert [r.ids for r in rows] == [model.encode(t or "", add_special_tokens=False).ids + [2] for t in values]
    ids = [i for r in rows for i in r.ids]
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]
    assert [direct_codes.token_at(spark, path, k) for k in (0, 99, len(ids) - 1)] == [ids[k] for k in (0, 99, len(ids) - 1)]
    big = np.array([0, 255, 256, 65_536, 2 ** 32 - 1] * 400, np.uint32)
    levels = direct_codes.encode_levels(big)
    assert (direct_codes.decode_levels(levels) == big).all() and all(direct_codes.read_id(levels, k) == big[k] for k in range(len(big)))


def test_pieces_have_the_best_score_and_decode_exactly(spark):
    words = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "b": -2.5, "ab": -3.0, "ba": -2.2, "▁ab": -4.5, "aba": -6.0}
    ids = {w: 256 + k for k, w in enumerate(words)}
    vocabulary = pieces.make_pieces(ids, np.array([0.0] * 256 + list(words.values())), [bytes([b]) for b in range(256)] + [w.replace("▁", " ").encode() for w in words], list(range(256)))
    rnd = random.Random(6)
    for word in {" " * rnd.randint(0, 2) + "".join(rnd.choice("ab") for _ in range(rnd.randint(1, 9))) for _ in range(60)}:
        best = [0.0] + [-np.inf] * len(word)
        for a in range(len(word)):
            for b in range(a + 1, len(word) + 1):
                best[b] = max(best[b], best[a] + words.get(word[a:b].replace(" ", "▁"), -np.inf))
        found = np.frombuffer(pieces.best_pieces([word], vocabulary)[0], "<i4")
        assert vocabulary.scores[found].sum() == pytest.approx(best[-1])
    values = texts()
    real = pieces.load_pieces(tokenizer("piece_bpe_32k.model"))
    rows = pieces.decode_documents(pieces.encode_documents(documents(spark, values), real), real, text_col="back").collect()
    assert [r.back for r in rows] == values


def test_hosts_lean_on_their_domain_and_rules_decide_first(spark):
    rows = [(f"http://bad{k % 5}.spam.org/{k}", 1) for k in range(60)] + [(f"https://h{k % 7}.fine.org/{k}", 0) for k in range(200)]
    rows += [("http://new.spam.org/x?y", None), ("HTTP://New.Fine.org", None), ("http://www.example.com/en/a#b", None), ("http://example.com/en/", None), (None, None), ("no url", None)]
    judged = host_reputation.judge_urls(spark.createDataFrame(rows, "url string, bad int"), host_reputation.F.col("bad"),
                                        [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")])
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert got["http://new.spam.org/x?y"] == ("new.spam.org", "/x", None, "block")
    assert got["HTTP://New.Fine.org"] == ("new.fine.org", "", None, "allow")
    assert got["http://www.example.com/en/a#b"] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert got["http://example.com/en/"][2:] == ("example.com/en/", "block")
    assert got[None] == got["no url"] == ("", "", None, "allow")


def test_pages_get_the_labels_of_documents_that_open_with_their_heading(spark):
    values = ["Short line\nand more text", 'Salt & "pepper" on <all> of the tables in the old house by the sea', "one long line " * 9, "Not labelled\nx"]
    headings = ["Short line", "Salt &amp; &quot;pepper&quot; on &lt;all&gt; of the tables i", ("one long line " * 9)[:60], "Not labelled", "Short line and more text"]
    pages = spark.createDataFrame([(k, "http://a.org/", f"<body><h1>{h}</h1></body>") for k, h in enumerate(headings)], "page_id long, url string, html string")
    labels = spark.createDataFrame([(0, 0, 0), (1, 1, 1), (2, 1, 0)], "doc_id long, quality int, toxic int")
    got = {r.page_id: r.bad for r in queries.labelled_pages(pages, documents(spark, values), labels).collect()}
    assert got == {0: 1, 1: 1, 2: 0, 3: None, 4: None}


def test_chain_on_held_out_labels(spark):
    values = texts(seed=7, n=600, words=60)
    rnd = random.Random(8)
    toxic = [rnd.random() < 0.3 and bool(t) for t in values]  # the insult is invented
    values = [f"{t} grobblewort{rnd.choice('abc')}" if bad else t for t, bad in zip(values, toxic)]
    docs = documents(spark, values)
    labels = spark.createDataFrame([(k, int(k % 2), int(bad)) for k, bad in enumerate(toxic) if k < 400], "doc_id long, odd int, toxic int")
    scored = toxicity.score(docs, toxicity.fit_chain(docs, labels, ["odd", "toxic"])).collect()
    right = [(r.chances.toxic > 0.5) == toxic[r.doc_id] for r in scored if r.doc_id >= 400]
    assert sum(right) >= 0.98 * len(right)


def test_benchmark_passages_are_found_and_clean_texts_left(spark):
    values = [t for t in texts(seed=9, n=80, words=90) if t and len(t.split()) > 20]
    items = [" ".join(f"q{k}w{j}" if j % 3 else "the" for j in range(30)) for k in range(5)]
    changed = items[1].split()
    changed[4] = changed[9] = changed[13] = "other"
    leaks = {1: f"{values[0]} {items[0].upper()} {values[1]}", 2: f"{values[2]} {' '.join(changed)}", 3: " ".join(items[2].split()[:9])}
    docs = documents(spark, [leaks.get(k, v) for k, v in enumerate(values)] + [None, ""])
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    found = latent_search.find_passages(docs, benchmark, block=3)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 0), (2, 1)}
    assert latent_search.find_passages(docs, benchmark.limit(0)).count() == 0


def test_the_driver_gets_the_latent_basis_once(spark, monkeypatch):
    passages = latent_search.benchmark_passages([(k, text, None) for k, text in enumerate(texts(seed=3)) if text], 8)
    idf = np.arange(len(passages.words) + 1) % 5 + 0.5
    frame, received = type(spark.range(1)), []
    collect = frame.collect

    def counted(df):
        rows = collect(df)
        received.extend(len(value) for row in rows for value in row)
        return rows

    monkeypatch.setattr(frame, "collect", counted)
    basis = latent_search.latent_basis(spark, passages, idf, rank=8)
    assert received == [basis.nbytes]
    matrix = np.stack([np.bincount(ids, minlength=len(idf)) * idf for ids in passages.ids])
    assert np.allclose(basis.T @ basis, np.eye(8))
    assert np.sum((matrix @ basis) ** 2) >= 0.99 * np.sum(np.linalg.svd(matrix, compute_uv=False)[:8] ** 2)


def test_one_document_of_each_group_stays_whatever_their_ids(spark):
    a, b, c, d, e = texts(seed=12, n=5)[:5]
    rows = [(1, a, "x"), (1, a, "y"), (2, a, "x"), (None, a, "x"), (None, b, "x"), (None, b, "x"), (None, c, "x"), (3, d, "x"), (3, e, "x")]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([rows[0], rows[4], rows[6], rows[7], rows[8]], key=str)


def test_leaking_documents_go_whatever_their_ids(spark, tmp_path):
    passage = " ".join(f"w{j}" for j in range(30))
    spark.createDataFrame([(0, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"begin {passage} end"), (None, "clean without an id"), (1, passage), (1, "clean with the same id"), (2, None)]
    left = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert {tuple(r) for r in left} == {rows[1], rows[3], rows[4]} and len(left) == 3


def brute_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        above, row = row, [0]
        for k, y in enumerate(b):
            row.append(above[k] + 1 if x == y else max(above[k + 1], row[-1]))
    return row[-1]


def test_common_subsequences():
    rnd = random.Random(10)
    for _ in range(200):
        a, b = ([rnd.randint(1, 5) for _ in range(rnd.randint(0, 20))] for _ in range(2))
        assert latent_search.common_length(a, b) == brute_common(a, b)


def test_owners_under_a_listed_suffix_do_not_share_a_reputation(spark):
    # Hosts made up for the test: under gov.in, one owner's pages are bad and another's have no labels.
    rows = [("a.bad.gov.in", 1)] * 30 + [("b.other.gov.in", None)] + [(f"h{k}.com", 0) for k in range(30)]
    outcomes = spark.createDataFrame(rows, "host string, bad int")
    rate = lambda *lists: {r.host: r.rate for r in host_reputation.host_reputations(outcomes, *lists).collect()}
    apart, together = rate(["gov.in"]), rate([])
    assert apart["a.bad.gov.in"] > 0.8 and together["b.other.gov.in"] > apart["b.other.gov.in"]
    domain = host_reputation.registered_domain(host_reputation.F.col("host"), ["gov.in"])
    assert {r[0] for r in outcomes.where("host LIKE '%gov.in'").select(domain).collect()} == {"bad.gov.in", "other.gov.in"}
