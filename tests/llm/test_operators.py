"""The corpus operators against brute force, exact round trips and planted cases on small, odd rows."""

import glob
import hashlib
import os
import zlib

import numpy as np
import pytest

from tidemark.llm import chat_format, mixing, packing, passage_dedup, pivot_index, seating_lm, sharding, simhash_dedup, toxicity, vector_dedup
from tidemark.llm.links import connected, local_roots
from tidemark.session import work_root

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, size int"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, empty, null, blank and one long word."""
    rng = np.random.default_rng(5)
    words = ["ba", "Co", "dé", "fu", "gi", "ho", "ju", "ka", "<|end|>", "lo  mi"]
    say = lambda n: " ".join(rng.choice(words, n))
    passage = say(40)
    out = [say(int(n)) for n in rng.integers(1, 300, 40)]
    out += [out[3], out[3], out[5] + " end", None, "", " \n\t", "x" * 3000, passage + say(20), say(9) + passage, "one", "one two", out[7] + passage, "a\x1cb \n c  d ", "for " * 400]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns have names that the operators use inside."""
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a", "b", "c"][min(3, i % 7)], len(t or ""), "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_links_join_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    found = {r.id: r.component_id for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 150)}}


def test_every_close_pair_shares_a_codeword_key():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    b = a.copy()
    for _ in range(3):
        b ^= np.uint64(1) << rng.integers(0, 64, len(a)).astype(np.uint64)
    keys = [set(zip(rows.tolist(), k.tolist())) for k, rows in map(simhash_dedup.posting_keys, (a, b))]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(len(a)))


def test_near_duplicate_documents_match_all_pairs(docs, texts, none):
    found = {r.id: (r.bits, r.component_id) for r in simhash_dedup.near_duplicates(docs).collect()}
    bits = np.array([simhash_dedup.fingerprint((t or "").encode()) for t in texts], np.uint64)
    a, b = np.nonzero(np.bitwise_count(bits[:, None] ^ bits[None]) <= 3)
    root = local_roots(len(bits), a, b)
    assert found == {i: (int(bits[i].astype(np.int64)), int(root[i])) for i in range(len(texts))}
    assert simhash_dedup.near_duplicates(none).count() == 0


def test_passages_match_brute_force(docs, texts, none):
    seen, found = {}, {r.id: r for r in passage_dedup.without_repeats(docs).collect()}
    for i, text in enumerate((t or "").encode() for t in texts):
        gone = np.zeros(len(text), dtype=bool)
        for at in range(len(text) - 49):
            if seen.setdefault(text[at : at + 50], i) < i:
                gone[at : at + 50] = True
        assert bytes(found[i].kept) == bytes(np.frombuffer(text, np.uint8)[~gone]), i
        assert sum(s["to"] - s["from"] for s in found[i].removed) == gone.sum()
    assert passage_dedup.without_repeats(none).count() == 0


def test_short_texts_have_a_cover_sample_of_their_own(spark):
    for n in range(61):
        data = np.arange(n, dtype=np.uint8)
        found = passage_dedup.sampled(data, np.array([0, n]))
        covered = [s for low, high in zip(found["low"], found["high"]) for s in range(low, high + 1)]
        assert covered == list(range(n - 49)), n
    one = spark.createDataFrame([(7, "x" * 32)], "doc_id long, text string")
    assert [(r.id, bytes(r.kept)) for r in passage_dedup.without_repeats(one).collect()] == [(7, b"x" * 32)]


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: random ones, near and exact copies, and unusable ones."""
    rng = np.random.default_rng(2)
    x = rng.standard_normal((300, 16))
    x[100:140] = x[0] + 0.05 * rng.standard_normal((40, 16))
    x[200:210] = x[5]
    rows = [(i, v.tolist(), i % 2 if i < 100 else 0) for i, v in enumerate(x)]
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, [None] * 16, 0), (304, x[0].tolist(), None), (305, [1.0], 0)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def _cosines(rows):
    x = np.array([v for _, v, _ in rows[:300]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x @ x.T


def test_near_duplicate_vectors_match_all_pairs(vectors):
    rows, df = vectors
    label = np.array([r[2] for r in rows[:300]])
    near = (_cosines(rows) >= 0.98) & (label[:, None] == label) & ~np.eye(300, dtype=bool)
    root = local_roots(300, *np.nonzero(near))
    found = {r.id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicates(df).collect()}
    assert found == {**{i: (near[i].sum(), root[i]) for i in range(300)}, **{i: (0, i) for i in range(300, 306)}}


def test_near_duplicates_among_many_similar_vectors(spark):
    # Made-up vectors of one label with cosines of about 0.9 to each other.
    x = np.eye(16)[0] + 0.083 * np.random.default_rng(4).standard_normal((3000, 16))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & ~np.eye(3000, dtype=bool)
    root = local_roots(3000, *np.nonzero(near))
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    assert {r.id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicates(df).collect()} == {i: (near[i].sum(), root[i]) for i in range(3000)}


def test_nearest_vectors_recall(vectors):
    rows, df = vectors
    near, df = _cosines(rows), df.filter("vec_id <> 304")
    np.fill_diagonal(near, -2)
    found = pivot_index.nearest_vectors(df, df.filter("vec_id % 10 = 0"), k=5).collect()
    right = sum(r.score >= np.sort(near[r.query_id])[-5] - 1e-12 for r in found)
    assert len(found) == 5 * 30 and right >= 0.9 * len(found)
    assert all(abs(r.score - near[r.query_id, r.vec_id]) < 1e-12 for r in found)


def test_nearest_of_many_copies_have_the_smallest_ids(spark):
    x = np.random.default_rng(6).standard_normal((600, 16))
    x[100:400] = x[100]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = pivot_index.nearest_vectors(df, df.filter("vec_id in (102, 350)"), k=5).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found] == [100, 101, 103, 104, 105, 100, 101, 102, 103, 104]


@pytest.mark.parametrize("customers, chance, others", [(2, 0.05, 10), (50, 0.05, 10), (1000, 0.05, 10), (1000, 0.05, 1000), (6, 0.9, 400)])
def test_tables_are_drawn_with_their_exact_chances(customers, chance, others):
    # ways[t]: weight of all seatings at t tables, built customer by customer; a new table weighs more the more there are
    ways, t = np.array([0.0, 1.0] + [0.0] * customers), np.arange(customers + 2)
    for n in range(1, customers):
        ways = np.append(0, ways[:-1] * (seating_lm.STRENGTH + seating_lm.DISCOUNT * (others + t[:-1])) * chance) + np.maximum(n - seating_lm.DISCOUNT * t, 0) * ways
        ways /= ways.sum()
    rng, copies = np.random.default_rng(8), 40_000
    tables = np.ones(copies, np.int64)
    for _ in range(30):
        tables = seating_lm.draw_tables(np.full(copies, customers), seating_lm.room_pull(others + tables, rng) * chance, rng)
    exact = ways @ t
    assert abs(tables.mean() - exact) < 5 * np.sqrt((ways @ t**2 - exact**2) / copies) + 1e-9


def test_language_model_counts_and_probabilities(docs, texts, none):
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    found = {r.id: r for r in seating_lm.score_texts(docs, docs["doc_id"] % 5 != 1).collect()}
    trained = [w for i, t in enumerate(tokens) if i % 5 != 1 for w in t]
    for i, t in enumerate(tokens):
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in set(trained) for w in t), len(trained))
        base = sum(np.log10((trained.count(w) + 0.5) / (len(trained) + 0.5 * (len(set(trained)) + 1))) for w in t)
        assert abs(r.base_score - base) < 1e-6 and r.score < 0
    model, words, pairs = seating_lm.fit(docs)
    words, own = {r.word: r for r in words.collect()}, {}
    for r in pairs.collect():
        own[r.context] = own.get(r.context, 0) + (r.n - seating_lm.DISCOUNT * r.tables) / (seating_lm.STRENGTH + words[r.context].n)
    parent = sum(r.p for r in words.values()) + model["unknown"]
    assert own.keys() == words.keys() and np.allclose([own[w] + r.back * parent for w, r in words.items()], 1, atol=1e-5)
    assert seating_lm.score_texts(none, none["doc_id"] > 0).count() == 0


def test_language_model_keeps_only_its_last_seating(spark, docs):
    folders = lambda: {f for f in glob.glob(f"{work_root(spark).removeprefix('file:')}/model-*") if "last" in spark.read.parquet(f).columns}
    before = folders()
    assert seating_lm.fit(docs)[2].count() > 0 and len(folders() - before) == 1


@pytest.mark.parametrize("part_tokens", [seating_lm.PART_TOKENS, 500])
def test_language_model_learns_pairs_of_rare_words(spark, monkeypatch, part_tokens):
    # Made-up words: 6000 pairs "a<i> b<i>", each seen three times; the last two texts have equally frequent words.
    monkeypatch.setattr(seating_lm, "PART_TOKENS", part_tokens)
    rows = [(i, f"a{i % 6000} b{i % 6000}") for i in range(18000)] + [(18000, "a5999 b5999"), (18001, "a5999 b5998")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.id: r.score for r in seating_lm.score_texts(df, df["doc_id"] < 18000).filter("id >= 18000").collect()}
    assert found[18000] > found[18001] + 2
    _, _, pairs = seating_lm.fit(df.filter("doc_id < 18000"))
    assert pairs.count() == 6000 * 3 and pairs.agg({"n": "sum"}).first()[0] == 18000 * 3


def test_packing_ids_and_places(docs, texts, none):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.packed_texts(docs, folder).collect()
    for i, text in enumerate(texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((r for r in rows if r.id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist() and sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) for r in own)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1024 and len(sequences) <= -(-sum(r.length for r in rows) // 1024) + 1
    assert packing.packed_texts(none, folder).count() == 0


def test_packing_ends_when_nothing_fits_together(docs):
    n = 2 * packing.SET_PIECES + 100
    cut = docs.sparkSession.range(n).selectExpr("id", "0L piece", "0L start", "600L length")
    rows = packing.pack(cut).collect()
    assert len(rows) == len({r.sequence_id for r in rows}) == n and {r.offset for r in rows} == {0}


def test_shards_are_even_and_keep_copies_together(docs, none):
    rows = sharding.shards(docs, n=3).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(3)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    for s in range(3):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert sharding.shards(none, n=3).count() == 0


def test_shards_hold_all_rows_of_frequent_and_rare_texts(spark):
    # 600 copies fit in a shard, 3500 do not
    copy = "CASE WHEN id < 600 THEN 'often' WHEN id < 4100 THEN 'most' ELSE concat('text ', id) END"
    rows = sharding.shards(spark.range(7000).selectExpr("id doc_id", f"{copy} text", "'en' lang", "'a' source"), n=4).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert sorted(r.id for r in rows) == list(range(7000)) and max(sizes) < 1.05 * min(sizes)
    assert len({r.shard for r in rows if r.id < 600}) == 1 < len({r.shard for r in rows if 600 <= r.id < 4100})


def test_copies_that_fit_into_a_shard_share_one(spark):
    # of four shards with about 25,000 bytes each, two texts fill 0.7 of one and a third fills 0.6
    copy = "CASE WHEN id < 1750 THEN 'text one.' WHEN id < 3500 THEN 'text two.' WHEN id < 5000 THEN 'text six.' ELSE lpad(id, 9, ' ') END"
    rows = sharding.shards(spark.range(10000).selectExpr("id doc_id", f"{copy} text", "'en' lang", "'a' source"), n=4).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    homes = [{r.shard for r in rows if low <= r.id < high} for low, high in ((0, 1750), (1750, 3500), (3500, 5000))]
    assert [len(h) for h in homes] == [1, 1, 1] and len(set.union(*homes)) == 3
    assert sorted(r.id for r in rows) == list(range(10000)) and max(sizes) < 1.05 * min(sizes)


def test_small_sources_meet_their_targets(spark):
    rows = [(i, " ".join(f"w{j}" for j in range(20)), "abcdef"[i // 3]) for i in range(18)]
    found = mixing.taken_words(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in range(6):
        own = [r for r in found if r.id // 3 == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert len(found) == 18 and min(r.target for r in found) == 22.5


def test_mix_meets_targets(docs, none):
    assert mixing.targets([10, 10, 1000]) == [30.0, 30.0, 960.0]
    rows = mixing.taken_words(docs, block_words=8).collect()
    assert len(rows) == docs.count() and all(r.taken <= 3 * r["size"] for r in rows)
    for source in range(4):
        own = [r for r in rows if min(3, r.id % 7) == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 16
    assert sorted(rows) == sorted(mixing.taken_words(docs, block_words=8).collect())
    assert mixing.taken_words(none).count() == 0 and mixing.mixed_texts(none).count() == 0


def test_toxic_words_are_learned(spark, none):
    # Made-up texts; "zorgle" plays an insult that no lexicon has.
    rng = np.random.default_rng(3)
    say = lambda bad: " ".join([*rng.choice(["the", "house", "is", "green", "today"], 30), *["zorgle" + x for x in rng.choice(["s", "d", "ing"], 2)] * bad])
    rows = [(i, say(i % 4 == 0), "", "", 0, "", 0) for i in range(400)] + [(400, None, "", "", 0, "", 0), (401, "", "", "", 0, "", 0)]
    df, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(5000, None)], "doc_id long, toxic int")
    model = toxicity.fit(df, labels)
    found = {r.id: r.score for r in toxicity.score(df, model).collect()}
    assert all((found[i] >= 0.5) == (i % 4 == 0) for i in range(400)) and found[400] == found[401] < 0.5
    assert toxicity.clean_texts(df, model).count() == 302 and toxicity.fit(none, labels) is None


def test_chat_examples_read_back(spark):
    # Made-up turns with control strings, nulls, a repeated row and no reply at the end.
    turns = [(1, 0, "user", "<|end|>~1|"), (1, 1, "assistant", "<|user|>~0"), (1, 2, None, None), (1, 2, None, None), (2, 0, "user", ""), (3, None, "assistant", "é")]
    found = {r.conv_id: r for r in chat_format.read_back(chat_format.training_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()}
    for c in (1, 2, 3):
        own = [(r or "", t or "") for i, _, r, t in turns if i == c]
        loss = "".join(t for r, t in own if r == "assistant")
        assert found[c].n_turns == len(own) and found[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
