"""Periodic runs, manifest, packing and the pipeline against plain versions, on made-up rows with odd cases."""

import hashlib
import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest

from rinkspark.llm import best_fit, merkle, packing, periodic_runs, pseudonyms, tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, length string, place string"
TOKENIZERS = {packing.pack_documents: "byte_bpe_50k.json", best_fit.pack_best_fit: "word_bpe_49k.json"}


@pytest.fixture(scope="module")
def rows():
    """Documents with null, empty, repeated and very long texts, null ids and columns named like the operators' own."""
    chance = random.Random(5)
    words = ["the", "The", "ice", "Über", "café", "  ", "\n", "puck", "don't", "2024", "ß", " ", "日本", "<|endoftext|>"]
    texts = [" ".join(chance.choices(words, k=chance.randrange(60))) for _ in range(40)]
    texts += [None, "", " \n", "a " * 30_000, " " * 100_000, "abc" * 20_000, "one two " * 9 + "end"]
    found = [(i, t, "en", chance.choice(["web", "books", "é", "", None]), len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return [*found, found[3], (None, "no id", None, "web", None, None, None), (None, "no id", None, "web", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_runs(words):
    found = []
    for lag in range(1, len(words) // 4 + 1):
        at = 0
        while at + lag < len(words):
            stop = at
            while stop + lag < len(words) and words[stop] == words[stop + lag]:
                stop += 1
            run = words[at:stop + lag]
            if len(run) >= max(6, 4 * lag) and not any(run[p:] == run[:-p] for p in range(1, lag)):
                found.append((at, len(run), lag))
            at = stop + 1
    return sorted(found)


def test_runs_match_plain_search():
    chance = random.Random(1)
    for _ in range(3000):
        words = chance.choices("abcde"[:chance.choice([1, 2, 3, 5])], k=chance.randrange(70))
        if len(words) > 8:
            start = chance.randrange(len(words))
            period = chance.randrange(1, len(words) // 3 + 1)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        assert periodic_runs.find_runs(words) == plain_runs(words)


def test_run_report_over_odd_rows(docs, rows):
    found = sorted((str(r.doc_id), r.n_runs, r.length, r.exponent_milli) for r in periodic_runs.run_report(docs).collect())
    expected = []
    for row in rows:
        words = (row[1] or "").encode().split()
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else plain_runs(words)
        longest = min(((-length, start, period) for start, length, period in runs), default=None)
        expected.append((str(row[0]), len(runs), *((-longest[0], 1000 * -longest[0] // longest[2]) if longest else (None, None))))
    assert found == sorted(expected)
    collapsed = {r.doc_id: r.collapsed for r in periodic_runs.with_runs(docs).collect()}
    assert (collapsed[43], collapsed[46], collapsed[40]) == ("a", "one two end", "")


@pytest.mark.parametrize("block_levels", [1, 2, 8])
def test_manifest_proofs_lead_to_the_root(spark, block_levels):
    """The root is that of a tree built in one piece; a changed leaf does not lead there."""
    hashed = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    sources = {"": 1, "=a": 2, "=b": 40, "=c": 27}
    leaves = [(s, i, hashed([s, str(i)])) for s, n in sources.items() for i in range(n)]

    def root(nodes):
        while len(nodes) > 1:
            nodes = [hashed(nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        return nodes[0]

    subroots = {s: root([leaf for source, _, leaf in leaves if source == s]) for s in sources}
    top = root([subroots[s] for s in sorted(sources)])
    table = spark.createDataFrame(leaves, "source_key string, doc_id long, leaf string").repartition(4)
    proofs = merkle.with_proofs(table, block_levels)
    proved = proofs.select("source_key", "subroot", "root", merkle.folded_root(proofs.leaf, proofs.proof).alias("folded"),
                           merkle.folded_root(proofs.root, proofs.proof).alias("changed")).collect()
    assert len(proved) == len(leaves)
    assert all(r.root == r.folded == top != r.changed and r.subroot == subroots[r.source_key] for r in proved)


def test_manifest_of_odd_rows(docs, rows):
    from pyspark.sql import functions as F
    received = docs.withColumn("received_text", F.when(F.col("doc_id") == 5, "changed").otherwise(F.col("text")))
    checked = merkle.check_received(received).collect()
    assert len(checked) == len(rows) and len({r.root for r in checked}) == 1
    assert [r.doc_id for r in checked if not r.verified] == [5]


@pytest.mark.parametrize("file", TOKENIZERS.values())
def test_each_word_is_tokenized_once_per_worker(file, monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as opened:
        encoder = tokens.shared_encoder(opened.read())
        opened.seek(0)
        assert tokens.shared_encoder(opened.read()) is encoder
    # Made-up words, numbers and marks.
    texts = ["Zorbel quandry, it's 10 (über) fünf,\n\n  drei: x.y0 0 00 'tis a's,s ", "", None, "0", "é, ×, ×× a×, ½0 ٠ ０ 0",
             "they'll-'ll a<|endoftext|>b \u00a0 c\u0301,\u0338 d=\u0338 e\u3000 f", " \t\r\n ", "a\x000 \x0b0,b"]
    whole = [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == whole
    known = len(encoder.known)
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts[::-1]))] == whole[::-1]
    assert len(encoder.known) == known == len(encoder.known.unique())
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 0)
    for text, ids in zip(texts, whole, strict=True):
        assert next(encoder.encode(pa.array([text], pa.string()))).tolist() == ids
    assert len(encoder.known) < known


@pytest.mark.parametrize("pack", TOKENIZERS)
def test_packed_ids_are_those_of_whole_texts(docs, rows, pack):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZERS[pack])
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    packed = pack(docs, path).collect()
    sequences, texts = {}, {}
    for r in packed:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts.setdefault(r.doc_id, []).append((r.start, ids))
    capacity = 2048 if pack is packing.pack_documents else 4096
    for pieces in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(pieces)]).tolist()
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= capacity
    for doc_id, text, *_ in rows:
        if doc_id in (3, None):
            continue
        whole = [i for _, ids in sorted(texts[doc_id]) for i in ids]
        assert whole == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    if pack is best_fit.pack_best_fit:
        assert len(sequences) <= -(-sum(r.length for r in packed) // capacity) + 1


def test_plan_needs_no_more_sequences_than_best_fit_in_falling_order():
    chance = random.Random(2)
    for _ in range(300):
        lengths = [min(64, int(chance.paretovariate(0.4))) for _ in range(chance.randrange(1, 150))]
        gaps = []
        for length in sorted(lengths, reverse=True):
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is not None:
                gaps.remove(gap)
            gaps.append((64 if gap is None else gap) - length)
        assert best_fit.Plan({n: lengths.count(n) for n in lengths}, 64).sequences <= len(gaps)


@pytest.mark.parametrize("letters", [3, 24, 25, 200, 7000, 1_000_000])
def test_long_values_are_permuted_whole(letters):
    """Made-up secrets; no part stays readable, and the key undoes the permutation."""
    chance = random.Random(letters)
    value = "".join(chance.choices(pseudonyms.LOWER, k=letters))
    hidden = pseudonyms.Permuter(b"key").symbols(value, pseudonyms.LOWER, "secret")
    assert pseudonyms.Permuter(b"key", undo=True).symbols(hidden, pseudonyms.LOWER, "secret") == value
    assert letters < 200 or sum(a == b for a, b in zip(value, hidden)) < 0.1 * letters


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert periodic_runs.run_report(empty).count() == 0
    assert merkle.check_received(empty.withColumn("received_text", empty.text)).count() == 0
    for pack, file in TOKENIZERS.items():
        assert pack(empty, os.path.join(os.environ["TOKENIZER_DIR"], file)).count() == 0


def test_pipeline_packs_what_its_stages_keep(spark, docs, tmp_path):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
    import corpus_pipeline
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.where("length > 0").count() > 40
