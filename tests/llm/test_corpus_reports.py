"""Collocations, manifest and benchmark passages against plain versions, on made-up rows with odd ones among them."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidemark.llm import benchmark_overlap, collocations, merkle_manifest


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(3)
    words, ends = ["a", "A", "b", "cd", "é", "x_y", "Zz", "12"], [" ", "  ", ". ", "\t", "\n"]
    texts = [rng.choice(ends).join(rng.choice(words) for _ in range(rng.choice([0, 1, 3, 40, 200]))) for _ in range(250)]
    texts += [None, "", " .,", texts[3], texts[3], "A b cd " * 3000]
    return [(i, t, rng.choice(["s0", "s0", "s1", "é", None]), rng.choice(["en", "de", None])) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, made_up):
    """With extra columns named like those that the operators add."""
    df = spark.createDataFrame(made_up, "doc_id long, text string, source string, lang string")
    return df.selectExpr("*", "1 as n", "2 as at", "3 as row", "4 as hash", "5 as digest", "6 as path")


def plain_collocations(rows, min_count, first, longest=5):
    f, n, found = Counter(), Counter(), {}
    for _, text, _, lang in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                f.update((lang or "und", *words[at : at + size]) for at in range(len(words) - size + 1))
    often = {p: a for p, a in f.items() if len(p) > 2 and a >= min_count}
    inside = {(p[0], *p[i:j]) for p, a in often.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1) if (i, j) != (1, len(p)) and a >= often[(p[0], *p[i:j])]}
    for p in often.keys() - inside:
        parts = [(f[p[:k]], f[(p[0], *p[k:])]) for k in range(2, len(p))]
        score, _, left, right = min((1000 * often[p] * n[p[0]] // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
        found.setdefault(p[0], []).append((-score, -often[p], " ".join(p[1:]).encode(), left, right))
    return {(g, i, p.decode(), -a, x, y, n[g], -s) for g in found for i, (s, a, p, x, y) in enumerate(sorted(found[g])[:first], 1)}


@pytest.mark.parametrize("shard_words", [500, 1_000_000])
def test_collocations_match_plain_counts(docs, made_up, monkeypatch, shard_words):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard_words)
    for min_count in (1, 20):
        found = collocations.collocations(docs, min_count=min_count, first=300).collect()
        assert {tuple(r) for r in found} == plain_collocations(made_up, min_count, 300)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_collocation_scores_are_exact_beyond_64_bits(spark):
    a, n, left, right = 10**12 + 7, 10**13 + 9, 10**12 + 11, 10**12 + 13
    cast = lambda v: f"cast({v} as decimal(19, 0))"
    assert spark.sql(f"select (1000 * ({cast(a)} * {cast(n)})) div ({cast(left)} * {cast(right)})").first()[0] == 1000 * a * n // (left * right)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    paths, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 3, len(nodes))) for at in range(0, len(nodes), 3)]
        for run in runs:
            for j in run:
                for i in own[j]:
                    paths[i] += [nodes[other] for other in run if other != j]
        nodes, own = [digest(*(nodes[j] for j in run)) for run in runs], [[i for j in run for i in own[j]] for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("depth", [1, 2, 6])
def test_manifest_matches_a_plain_tree(docs, made_up, monkeypatch, depth):
    monkeypatch.setattr(merkle_manifest, "DEPTH", depth)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 3**depth)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, text, source, _ in made_up:
        groups.setdefault(source, []).append((i, digest(field(i), field(text))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for _, leaf in groups[s]]) for s in names]
    root, above = plain_tree([t[0] for t in trees])
    want = {i: (leaf, subroot, root, "".join(path + up)) for s, (subroot, paths), up in zip(names, trees, above) for (i, leaf), path in zip(groups[s], paths)}
    rows = docs.withColumn("digest", merkle_manifest.field_digest(["doc_id", "text"])).withColumn("other", F.sha2("digest", 256))
    found = merkle_manifest.manifest(rows, "digest", carry=["other"])
    path = F.col("path")
    found = found.select("id", "leaf", "subroot", "root", merkle_manifest.siblings(path), merkle_manifest.folded(F.col("leaf"), path), merkle_manifest.folded(F.col("other"), path)).collect()
    assert {r[0]: tuple(r[1:5]) for r in found} == want and len(found) == len(made_up)
    assert all(r[5] == root and r[6] != root for r in found)
    assert merkle_manifest.manifest(rows.limit(0), "digest").count() == 0


def plain_hits(rows, items, window):
    words_of = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))
    passages, found = {}, {}
    for item, text in items:
        words = words_of(text)
        for at in range(max(len(words) - window, 0) + 1 if words else 0):
            passages.setdefault(tuple(words[at : at + window]), set()).add("" if item is None else str(item))
    for i, text, *_ in rows:
        words, hit, having = words_of(text), set(), set()
        for size in {len(p) for p in passages}:
            for at in range(len(words) - size + 1):
                if owners := passages.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    having |= owners
        found[i] = (words, hit, sorted(having))
    return found


@pytest.mark.parametrize("block_bytes", [200, 1 << 21])
def test_benchmark_hits_match_plain_search(spark, docs, made_up, block_bytes):
    rng = random.Random(5)
    items = [(i, " ".join(rng.choice(["a", "B", "é", "12", "x"]) for _ in range(rng.choice([0, 1, 4, 5, 6, 12, 30])))) for i in range(40)]
    items += [(None, "é é é a"), (3, None), (7, items[2][1]), items[5], items[5]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_overlap.benchmark_hits(docs, benchmark, window=5, block_bytes=block_bytes).collect()
    want, texts = plain_hits(made_up, items, 5), {r[0]: r[1] for r in made_up}
    assert len(found) == len(made_up)
    for r in found:
        words, hit, having = want[r.id]
        assert r.n_words == len(words) and r["items"] == having
        assert {w for s in r.spans for w in range(s.first_word, s.end_word)} == hit
        for s in r.spans:  # bytes of the original text
            cut = (texts[r.id]).encode()[s["from"] : s["to"]].decode()
            assert re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(cut)) == words[s.first_word : s.end_word]
    assert benchmark_overlap.benchmark_hits(docs.limit(0), benchmark).count() == 0
    assert benchmark_overlap.benchmark_hits(docs, benchmark.limit(0)).filter("size(spans) > 0").count() == 0
