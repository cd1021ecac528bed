"""Each stage of the corpus pipeline on small made-up documents with odd rows, and the whole of it."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sheetwise.llm.tokens import default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_rows() -> list[tuple]:
    """Clean texts, junk, exact and near copies, a repeated row, and rows with nulls; none of it is real."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(3000)]
    texts: dict[int, str | None] = {n: " ".join(rng.choices(words, k=60)) for n in range(200)}
    texts |= {200 + n: " ".join(f"$$ {word.upper()} ##" for word in rng.choices(words, k=60)) for n in range(100)}
    texts |= {300: texts[0], 301: "\t" + texts[1].replace(" ", "\n"), 302: texts[2] + " end", 303: "new " + texts[302 - 300]}
    texts |= {304: None, 305: "", 306: " \n ", 307: "two words", 308: " ".join(rng.choices(words, k=9000))}
    rows = [(n, text, None if n % 50 == 7 else "en", None if n % 40 == 3 else f"s{n % 3}", None) for n, text in texts.items()]
    return [*rows, rows[5]]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = [(n, int(n < 200), 0) for n in range(300) if n % 2] + [(None, 1, 0), (9000, None, None), (1, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(frame) -> Counter:
    return Counter(row["doc_id"] for row in frame.select("doc_id").collect())


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer())


def encoded(text: str | None) -> list[int]:
    """The ids of a whole text with the end id."""
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 1]


def packed_ids(packed) -> dict[int, tuple[list[int], int]]:
    """The ids of each packed document and how often it was packed; checks that sequences have no gaps and hold 4096 ids at most."""
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in packed.collect():
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        ids = memoryview(bytes(row["ids"])).cast("I").tolist()
        assert len(ids) == row["length"]
        documents[row["doc_id"]].append((row["start"], ids))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    found = {}
    for doc, pieces in documents.items():
        starts = Counter(start for start, _ in pieces)
        assert len(set(starts.values())) == 1
        whole = [token for _, piece in sorted(dict(pieces).items()) for token in piece]
        found[doc] = (whole, starts[0])
    return found


def test_junk_goes_and_clean_documents_stay(spark, docs, folder):
    kept = corpus_pipeline.keep_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    found = ids(kept)
    assert set(range(200)) <= set(found) and found[5] == 2
    assert not set(range(200, 300)) & set(found)


def test_first_of_equal_texts_stays(spark, docs, folder, rows):
    kept = corpus_pipeline.keep_first_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    # A null text equals an empty one; 306 holds one space, which no other text does.
    assert set(ids(kept)) == {row[0] for row in rows} - {300, 305}


def test_one_near_copy_stays(spark, docs, folder, rows):
    kept = corpus_pipeline.keep_one_near_copy(spark, docs, folder)
    assert kept.columns == docs.columns
    assert set(ids(kept)) == {row[0] for row in rows} - {300, 301, 302, 303}


def test_mix_holds_every_row(spark, docs, folder, rows):
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns
    found = Counter(map(tuple, mixed.collect()))
    assert set(found) == set(rows) and all(found[row] >= n for row, n in Counter(rows).items())


def test_sequences_hold_whole_texts(spark, docs, folder, rows):
    found = packed_ids(corpus_pipeline.pack_sequences(spark, docs, folder))
    assert found == {row[0]: (encoded(row[1]), 2 if row[0] == 5 else 1) for row in rows}


def test_all_stages_in_order(spark, folder, rows):
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality classifier", "exact dedup", "near dedup", "source mixing", "sequence packing"]
    found = packed_ids(corpus_pipeline.run(spark, folder))
    texts = {row[0]: row[1] for row in rows}
    assert set(range(200)) <= set(found) and not set(range(200, 304)) & set(found)
    assert all(found[doc][0] == encoded(texts[doc]) for doc in found)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
