"""Filter audit, source divergence and sharding against brute force on small invented tables with odd rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest

from sheetwise.llm import divergence, filter_audit, sharding

SCHEMA = "doc_id long, text string, lang string, source string, shard string, term string, part int"


def invented_documents() -> list[tuple]:
    """Made-up documents that fail every mix of filters: copies, capitals, symbols, stutter, empty and null values."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeèß", k=rng.randint(1, 12))) for _ in range(300)]
    texts: list[str | None] = [None, "", " \n\t ", "A", "&", "x " * 70, "ABC " * 80, "one\ttwo\x0bthree"]
    for n in range(120):
        body = " ".join(rng.choices(words[:rng.choice([20, 300])], k=rng.choice([10, 49, 50, 200])))
        texts.append(body.upper() if n % 7 == 0 else body + " #1" if n % 5 == 0 else body)
    texts += [texts[i] for i in range(0, 120, 3)]
    return [(i, text, None if i % 11 == 0 else rng.choice(["en", "de"]), None if i % 13 == 0 else rng.choice(["a", "b", "è"]),
             "clash", "clash", 1) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return invented_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def fails(text: str, seen_before: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
              "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": seen_before}
    return {letter for letter, failed in checks.items() if failed}


def test_every_step_of_every_order(spark, docs, rows):
    labels = [(i, i % 3 % 2, int(i % 4 == 0)) for i in range(0, len(rows), 2)] + [(4, 0, 1), (None, 1, 1)]
    quality, toxic = {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    seen: set[str] = set()
    judged = defaultdict(list)
    for i, text, _, source, *_ in rows:
        judged[source or ""].append((i, fails(text or "", (text or "") in seen)))
        seen.add(text or "")
    expected, shapley = {}, Counter()
    for part, members in judged.items():
        for order in permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order, start=1):
                gone = [i for i, failed in left if letter in failed]
                left = [(i, failed) for i, failed in left if letter not in failed]
                shapley[part, letter] += len(gone)
                failing = [failed for _, failed in members if letter in failed]
                expected[part, "".join(order), step] = (len(left), len(gone), len(failing) - len(gone), failing.count({letter}),
                                                        len(quality & set(gone)), len(toxic & set(gone)))
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.order_audit(filter_audit.failed_filters(docs, table), "ABCDE").collect()
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in found} == expected
    assert all(r["shapley"] == shapley[r["part"], r["filter_order"][r["step"] - 1]] for r in found)
    assert filter_audit.order_audit(filter_audit.failed_filters(docs.limit(0), table), "ABCDE").count() == 0


def test_shapley_weights_share_out_everything():
    rng = random.Random(1)
    for filters in (2, 3, 5):
        value = [0, *(rng.randrange(1000) for _ in range((1 << filters) - 1))]
        shares = [sum(row[i] * v for row, v in zip(filter_audit.shapley_weights(filters), value, strict=True)) for i in range(filters)]
        exact = [0] * filters
        for order in permutations(range(filters)):
            gone = 0
            for i in order:
                exact[i] += value[gone | 1 << i] - value[gone]
                gone |= 1 << i
        assert shares == exact


@pytest.mark.parametrize("slice_bytes", [1 << 20, 300])
def test_terms_are_counted_as_by_hand(docs, rows, slice_bytes):
    expected: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])
    for _, text, lang, source, *_ in rows:
        terms = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
        for term, n in terms.items():
            counts = expected[lang or "", source or "", term]
            counts[0] += n
            counts[1] += 1
    found = divergence.term_counts(docs.na.fill(""), slice_bytes).collect()
    assert {tuple(r)[:3]: [r["n"], r["docs"]] for r in found} == expected


def test_terms_are_ranked_in_byte_order():
    rng = random.Random(2)
    # Made-up terms with common beginnings, some of which end where others go on.
    terms = [("ab" * 20)[:rng.randint(1, 33)] + rng.choice(["", "", "a", "é"]) for _ in range(500)]
    data = " ".join(terms).encode()
    sizes = np.array([len(t.encode()) for t in terms])
    starts = np.cumsum(sizes + 1) - sizes - 1
    ranks = divergence.term_order(np.frombuffer(data + bytes(8), dtype=np.uint8), starts, sizes)
    places = sorted(t.encode() for t in terms)
    assert ranks.tolist() == [places.index(t.encode()) for t in terms]


def test_divergence_of_sources(docs, rows):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    expected = set()
    for lang, source in counts:
        kept = [t for t, n in in_docs[lang].items() if n >= 10]

        def shares(parts, kept=kept):
            total = sum(c[t] for c in parts for t in kept)
            return {t: 1 + 10**9 * (sum(c[t] for c in parts) + 2) // (total + 2 * len(kept)) for t in kept}

        def distance(p, q, kept=kept):
            return {t: (p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept}

        own = shares([counts[lang, source]])
        whole = shares([c for (where, _), c in counts.items() if where == lang])
        apart = {other: sum(distance(own, shares([counts[lang, other]])).values())
                 for where, other in counts if where == lang and other != source}
        more = {t: v for t, v in distance(own, whole).items() if counts[lang, source][t] and own[t] > whole[t]}
        for part, values, most in (("pair", apart, None), ("term", more, 10)):
            order = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
            expected |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(order, start=1)}
    assert {tuple(r) for r in divergence.source_divergence(docs, slice_cells=200).collect()} == expected
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_stay_exact_beyond_64_bits(spark):
    # Invented counts of a corpus with trillions of terms.
    table = spark.createDataFrame([(4 * 10**12, 9 * 10**12 + 7, 11)], "n long, total long, terms long")
    exact = 1 + Fraction(10**9 * (4 * 10**12 + 2), 9 * 10**12 + 7 + 22).__floor__()
    assert table.select(divergence.term_share("n", "total")).first()[0] == exact


def check_shards(found, rows, shards, most_apart):
    sizes, slots = Counter({s: 0 for s in range(shards)}), defaultdict(list)
    for r in found:
        sizes[r["shard"]] += len((r["text"] or "").encode()) + 8
        slots[r["shard"]].append(r["slot"])
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter((row[0], row[1]) for row in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(sizes) == set(range(shards))
    assert max(sizes.values()) - min(sizes.values()) <= most_apart


@pytest.mark.parametrize("piece_bytes", [64 << 20, 500])
def test_shards_of_equal_size(docs, rows, piece_bytes):
    longest = max(len((row[1] or "").encode()) + 8 for row in rows)
    found = sharding.sharded(docs, 5, piece_bytes=piece_bytes)
    assert found.columns == ["doc_id", "text", "lang", "source", "term", "part", "shard", "slot"]
    check_shards(found.collect(), rows, 5, 2 * longest)
    assert sharding.sharded(docs.limit(0), 5).count() == 0


def test_shards_with_a_large_group_of_copies(spark):
    # Made-up texts: a third of the documents are copies, and some ids repeat.
    rows = [(i, "copy" * 30 if i % 3 == 0 else "text %d" % i * (i % 9)) for i in range(6000)] + [(7, "text 7" * 7)] * 3 + [(None, None)]
    found = sharding.sharded(spark.createDataFrame(rows, "doc_id long, text string"), 24).collect()
    check_shards(found, rows, 24, 500)
    where = defaultdict(set)
    for r in found:
        where[r["text"]].add(r["shard"])
    assert sum(len(s) > 1 for s in where.values()) <= 23


def test_document_digests_of_shards(spark, tiny):
    found = sharding.document_shards(spark, tiny).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in found} == {
        i: (len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in texts.items()}
    assert {(r["law"], r["grown_shard"]) for r in found} == {("bytes", None)}
