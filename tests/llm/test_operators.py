"""Corpus operators against brute force on small invented tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheetwise.llm import mixing, packing, quality, recipes, suffixes, token_files, url_filter, word_graph
from sheetwise.llm.near_copies import near_copies
from sheetwise.llm.neighbours import GraphSettings, nearest_vectors, neighbour_graph
from sheetwise.llm.tokens import default_tokenizer
from sheetwise.sources.tables import read_table

SCHEMA = "doc_id long, text string, source string, keep_id long, kept string"


def invented_texts() -> dict[int, str | None]:
    """Made-up documents: copies, near copies, shared passages, stutter, empty, null and long texts."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeè", k=rng.randint(1, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=90))
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one two", 4: "ONE  two", 5: "One\ttwo", 6: "x " * 900}
    for doc in range(7, 60):
        body = rng.choices(words, k=rng.choice([5, 60, 300]))
        texts[doc] = " ".join(body[:30]) + "\n" + (passage + " " if doc % 5 == 0 else "") + " ".join(body[30:])
    for doc in range(60, 80):
        near = (texts[doc - 40] or "").split(" ")
        near[rng.randrange(len(near))] = "changed"
        texts[doc] = texts[doc - 40] if doc % 3 else " ".join(near)
    texts[80] = " ".join(rng.choices(words, k=40_000))
    return texts


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(doc, text, None if doc == 9 else f"s{doc % 3 and 1}", 7, "clash") for doc, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame) -> dict:
    return {row["doc_id"]: tuple(row)[1:] for row in frame.collect()}


def test_exact_copies(docs, texts, empty):
    plain = {doc: re.sub(r"[ \t-\r]+", " ", text or "") for doc, text in texts.items()}
    groups = Counter(plain.values())
    first = {text: min(d for d in plain if plain[d] == text) for text in groups}
    assert by_id(recipes.exact_copies(docs)) == {
        doc: (first[t], groups[t], first[t] == doc, hashlib.sha256(t.encode()).hexdigest()) for doc, t in plain.items()}
    assert recipes.exact_copies(empty).count() == 0


def test_near_copies(docs, texts, empty):
    sets = {}
    for doc, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {doc: doc for doc in sets}

    def root(doc):
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    assert by_id(near_copies(docs)) == {doc: (len(s), root(doc), root(doc) == doc) for doc, s in sets.items()}
    assert near_copies(empty).count() == 0


def test_near_copies_plan_few_shuffles_at_once(docs, monkeypatch):
    """Spark's driver starts all shuffles of a plan together and keeps each one's tasks in memory."""
    shuffles, checkpoint = [], type(docs).checkpoint

    def counted(frame, *args, **kwargs):
        shuffles.append(frame._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return checkpoint(frame, *args, **kwargs)

    monkeypatch.setattr(type(docs), "checkpoint", counted)
    near_copies(docs)
    assert max(shuffles) <= 12, shuffles


def test_repeated_words_go(docs, texts, empty):
    seen, expected = set(), {}
    for doc, text in sorted(texts.items()):
        words = (text or "").split()
        gone = np.zeros(len(words), dtype=bool)
        for i in range(len(words) - 19):
            gone[i:i + 20] |= (window := tuple(words[i:i + 20])) in seen
            seen.add(window)
        expected[doc] = (len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    assert by_id(word_graph.without_repeats(docs)) == expected
    assert word_graph.without_repeats(empty).count() == 0


@pytest.mark.parametrize("most_branches", [300, 0])
def test_repeated_bytes_go(docs, texts, most_branches):
    spans = suffixes.repeated_spans(docs.select(F.col("doc_id").alias("doc"), "text"), 100, 32, most_branches).collect()
    data = {doc: (text or "").encode() for doc, text in texts.items()}
    counts = Counter(b[i:i + 100] for b in data.values() for i in range(len(b) - 99))
    expected = {(doc, i) for doc, b in data.items() for i in range(len(b) - 99) if counts[b[i:i + 100]] > 1}
    assert {(s["doc"], s["start"] + i) for s in spans for i in range(s["size"])} == expected


def test_kept_bytes_of_odd_tables(docs, texts, empty):
    kept = by_id(suffixes.without_repeated_bytes(docs))
    assert set(kept) == set(texts) and kept[0] == (0, 0, 0, b"")
    assert all(size - removed == len(rest) for size, removed, _, rest in kept.values())
    assert suffixes.without_repeated_bytes(empty).count() == 0


def test_suffix_order_is_sorted():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 3, 4, 5, 10, 31, 200):
        for letters in (1, 2, 5):
            text = rng.integers(1, letters + 1, size)
            assert suffixes.suffix_order(text).tolist() == sorted(range(size), key=lambda i: text[i:].tolist())


def token_ids(texts) -> dict[int, bytes]:
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {doc: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4").tobytes()
            for doc, text in texts.items()}


def test_token_files_round_trip(spark, docs, texts, empty, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/full", block_tokens=3000, table_tokens=9000)
    expected, start = {}, 0
    for doc, ids in sorted(token_ids(texts).items()):
        expected[doc] = (start, len(ids) // 4, ids)
        start += len(ids) // 4
    assert by_id(token_files.read_token_files(spark, f"{tmp_path}/full")) == expected
    token_files.write_token_files(empty, f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_decoding_from_a_checkpoint():
    tokens = np.random.default_rng(2).zipf(1.3, 70_001) % 5000
    coder = token_files.Coder.from_counts(np.bincount(tokens))
    stream, marks = coder.encode(tokens, every=16)
    for first in (0, 1, 4096, 69_999, 70_001):
        assert (coder.decode(stream, marks, len(tokens), first) == tokens[first:]).all()


def test_packing_keeps_every_piece(docs, texts, empty):
    ids = token_ids(texts)
    places = packing.packed_texts(docs).collect()
    sequences: dict[int, list] = {}
    for p in places:
        part = ids[p["doc_id"]][4 * p["start"]:4 * (p["start"] + p["length"])]
        assert p["ids"] == part and p["length"] == len(part) // 4 <= 4096
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert sum(p["length"] for p in places) == sum(len(i) // 4 for i in ids.values())
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    assert packing.packed_texts(empty).count() == 0


def test_packed_checksums_are_those_of_the_ids(spark, odd):
    ids = token_ids({row["doc_id"]: row["text"] for row in read_table(spark, odd, "documents").dropDuplicates(["doc_id"]).collect()})
    places = packing.packed_documents(spark, odd).dropDuplicates(["doc_id", "piece"]).collect()
    assert {p["doc_id"] for p in places} == set(ids)
    for p in places:
        assert p["ids_crc32"] == zlib.crc32(ids[p["doc_id"]][4 * p["start"]:4 * (p["start"] + p["length"])])


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_holds_all_three_limits(rule):
    lengths = np.random.default_rng(4).integers(1, 100, 500)
    capacity = packing.Capacity(tokens=100, documents=5, attention=4000 + 99 * 99, rule=rule)
    numbers = packing.best_fit(lengths, capacity)
    assert np.bincount(numbers, lengths).max() <= 100 and np.bincount(numbers).max() <= 5
    assert np.bincount(numbers, lengths ** 2).max() <= capacity.attention


def test_schedule_stays_within_one_block():
    shares = mixing.blocks_per_cycle({"a": 0.6, "b": 0.3, "c": 0.07, "d": 0.03}, 100)
    counts = dict.fromkeys(shares, 0)
    for now, source in enumerate(mixing.schedule(shares), start=1):
        counts[source] += 1
        assert all(abs(counts[s] - now * shares[s] / 100) < 1 for s in shares)


def test_mix_uses_every_document(docs, texts, empty):
    plan = mixing.mix_plan(docs, {"": 1, "s0": 2, "s1": 3}, block_size=2000, cycle=60, bucket_rows=10).collect()
    assert {row["doc_id"] for row in plan} == set(texts)
    assert len({(row["slot"], row["source"]) for row in plan}) == len({row["slot"] for row in plan})
    assert mixing.mix_plan(empty).count() == 0
    assert mixing.mixed(docs).columns == docs.columns


def test_long_documents_fill_all_their_blocks(spark):
    # Made-up texts: one source of few long texts beside one of many short texts, equal in volume.
    rows = [(i, "a" * 50_000, "long") for i in range(20)] + [(100 + i, "b" * 500, "short") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(docs, block_size=1000, bucket_rows=300).orderBy("slot").collect()
    assert len(plan) == len(rows)
    volume = {"long": 0, "short": 0}
    for row in plan:
        volume[row["source"]] += 50_000 if row["source"] == "long" else 500
        assert abs(volume["long"] - volume["short"]) <= 50_000 + 2 * 1000


def test_small_sources_do_not_repeat_with_the_length_of_the_mix(spark):
    # Made-up texts: 3,000 blocks of one source, and single short documents without a source or with a rare one.
    rows = [(i, "a" * 1000, "large") for i in range(3000)] + [(5000, "b" * 900, None), (5001, None, "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    uses = Counter(row["doc_id"] for row in mixing.mix_plan(docs, block_size=1000).collect())
    assert set(uses) == {row[0] for row in rows} and uses[5001] == 1
    assert uses[5000] <= 3 and all(uses[i] == 1 for i in range(3000))


def test_true_weights_hold_over_a_long_schedule():
    weights = {"a": 0.61234, "b": 0.3, "c": 0.08761, "d": 0.00005}
    counts = dict.fromkeys(weights, 0)
    for now, source in enumerate(mixing.schedule(mixing.blocks_per_cycle(weights, 10**12), 50_000), start=1):
        counts[source] += 1
        assert all(abs(counts[s] - now * w) < 1 + 1e-6 for s, w in weights.items())


def test_stretches_scheduled_apart_hold_the_weights(spark):
    weights = {"a": 0.61234, "b": 0.3, "c": 0.08761, "d": 0.00005}
    shares = mixing.blocks_per_cycle(weights, 10**12)
    length, counts = mixing.stretch_counts(shares, 30_000, most=40, least=100)
    assert length == 750 and all(sum(c[n] for c in counts.values()) == length for n in range(40))
    plan = mixing.slot_plan(spark, length, list(counts.values())).orderBy("slot").toPandas()
    assert plan["slot"].tolist() == list(range(30_000))
    for number, weight in enumerate(weights.values()):
        mine = (plan["number"] == number).to_numpy()
        assert plan["block"][mine].tolist() == list(range(mine.sum()))
        off = np.abs(np.cumsum(mine) - weight * np.arange(1, 30_001))
        assert off.max() < 2 and off[length - 1::length].max() < 1 + 1e-6


def test_training_matches_a_plain_loop():
    settings, rng = quality.FtrlSettings(bits=6, epochs=3), random.Random(4)
    examples = [(np.array(rng.choices(range(64), k=rng.randint(0, 12)), dtype=np.int64), rng.randint(0, 1)) for _ in range(60)]
    sums, squares = [0.0] * 65, [0.0] * 65

    def weight(at: int) -> float:
        if abs(sums[at]) <= settings.l1:
            return 0.0
        step = (settings.smoothing + squares[at] ** 0.5) / settings.rate + settings.l2
        return (math.copysign(settings.l1, sums[at]) - sums[at]) / step

    for places, label in examples * settings.epochs:
        values = {at: n / len(places) ** 0.5 for at, n in Counter(places.tolist()).items()} | {64: 1.0}
        now = {at: weight(at) for at in values}
        wrong = 1 / (1 + math.exp(-sum(now[at] * values[at] for at in values))) - label
        for at, value in values.items():
            slope = wrong * value
            sums[at] += slope - ((squares[at] + slope**2) ** 0.5 - squares[at] ** 0.5) / settings.rate * now[at]
            squares[at] += slope**2
    assert np.allclose(quality.ftrl(examples, settings), [weight(at) for at in range(65)])


def test_quality_on_unseen_documents(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdef", k=5)) for _ in range(3000)]
    # Made-up labels: 0 for texts that end every word with symbols.
    rows = [(i, " ".join(w + "&&&" * (i % 2) for w in rng.choices(words, k=50)), 1 - i % 2) for i in range(400)]
    table = spark.createDataFrame([*rows, (400, None, None), (401, "", None)], "doc_id long, text string, quality int")
    model = quality.fit_quality(table.select("doc_id", "text"), table.filter("doc_id < 300").select("doc_id", "quality"))
    scores = by_id(model.score(table))
    assert all((scores[i][0] >= 0.5) == (i % 2 == 0) for i in range(300, 400))
    assert scores[400] == scores[401] and 0 <= scores[400][0] <= 1


def test_page_rules_and_templates(spark):
    urls = {1: "https://WWW.Example.com/en/1", 2: "http://a.example.com/en/2?x", 3: "https://b.com/x", 4: "https://c.net/es/1#t",
            5: "https://c.net/de/1", 6: "com/en/", 7: None, 8: "x://c.net"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_pages(pages).collect()}
    assert found[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[2] == ("a.example.com", "/en/2", "example.com/en/", "block")
    assert found[3][2:] == ("com/", "allow") and found[4][2:] == ("net/es/", "block")
    assert found[5][2] is None and found[6][:3] == found[7][:3] == ("", "", None) and found[8][:2] == ("c.net", "")
    assert url_filter.judge_pages(pages.limit(0)).count() == 0


def test_templates_reach_deep_segments(spark):
    # Made-up addresses: only the sixth segment tells the blocked pages from the others.
    rules = (("a.org/1/2/3/4/5/bad/1", "block"), ("a.org/1/2/3/4/5/good/1", "allow"))
    urls = [f"http://a.org/1/2/3/4/5/{kind}/{n}/x" for kind in ("bad", "good") for n in (*range(100, 200), *range(900, 910))]
    urls += ["http://a.org" + "/long" * 300, "http://a.org/", "http://b.org//"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_pages(pages, rules).collect()
    assert len(found) == len(urls)
    assert all((r["verdict"] == "block") == ("/bad/" in r["path"]) for r in found)


def test_added_columns_may_have_any_name(spark):
    names = ["slot", "id", "document", "turn", "loose", "group", "piece", "a.b"]
    rows = [(n, "text " * n, "s", *range(len(names))) for n in range(1, 30)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    assert sorted(map(tuple, mixing.mixed(docs).collect())) == rows
    packed = packing.pack(docs.withColumn("length", F.col("doc_id")), packing.Capacity(tokens=40, attention=1600))
    assert packed.columns == [*docs.columns, "length", "sequence_id", "offset"]
    assert sorted(tuple(r)[:len(docs.columns)] for r in packed.collect()) == rows


def test_neighbour_lists_fill_up(spark):
    vectors = np.random.default_rng(9).standard_normal((400, 8)).astype(np.float32)
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, point array<float>")
    settings = GraphSettings()
    sizes = neighbour_graph(points, settings).groupBy("node").count().collect()
    assert len(sizes) == 400 and all(r["count"] == settings.degree for r in sizes)


def test_neighbours_against_all_pairs(spark):
    vectors = np.random.default_rng(6).standard_normal((600, 8)).astype(np.float32)
    vectors[500:540] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8), (603, [None] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found: dict[int, list[int]] = {}
    for row in nearest_vectors(table, F.col("vec_id") % 20 == 0, 10, GraphSettings(leaf=100)).orderBy("rank").collect():
        found.setdefault(row["query_id"], []).append(row["vec_id"])
    hits = 0
    for query, near in found.items():
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        hits += len(set(near) & set(np.lexsort((np.arange(600), -scores))[:10].tolist()))
    assert len(found) == 30 and hits >= 0.9 * 300
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_neighbours_in_a_skewed_table(spark):
    # Made-up vectors of length 1: a third lie close together, and one more is a hundred times as long.
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((6000, 16))
    vectors[:2000] = vectors[0] + 0.05 * vectors[:2000]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[5999] *= 100
    vectors = vectors.astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    hits = 0
    for row in nearest_vectors(table, F.col("vec_id") % 60 == 0, 10, GraphSettings(leaf=50, trees=4)).collect():
        scores = vectors.astype(float) @ vectors[row["query_id"]].astype(float)
        scores[row["query_id"]] = -np.inf
        hits += row["score"] >= np.sort(scores)[-10] - 1e-9
    assert hits >= 0.95 * 1000
