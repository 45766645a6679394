"""Text operators against brute force on small made-up tables with odd rows."""

import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rinkspark.llm import fingerprints, jaccard_join, licenses, mixing, pseudonyms, quality, sharding, toxicity, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, row string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: near copies, repeated rows, null and empty texts, null ids, a column named row."""
    chance = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(40):
        text = [chance.choice(words) for _ in range(chance.choice([3, 6, 40, 90, 200]))]
        rows.append((i, " ".join(text), "en", chance.choice(["web", "books", None]), "x"))
        for copy in range(chance.choice([0, 0, 3])):
            near = list(text)
            for _ in range(chance.choice([0, 1, 3])):
                near[chance.randrange(len(near))] = "changed"
            rows.append((100 + 10 * i + copy, " ".join(near), "en", "web", "y"))
    rows += [(7, None, None, None, None), (8, "", "en", "web", "x"), rows[0], rows[0], (None, "one two three", "en", "web", "x")]
    longest = max((r[1] or "" for r in rows), key=len)
    alone = " ".join(f"alone{i}" for i in range(60))
    rows += [(None, text, "en", "web", "x") for text in (longest + " changed", alone, alone + " changed")]
    return spark.createDataFrame(rows, SCHEMA).cache()


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_similar_groups_match_brute_force(docs, width, percent):
    rows = docs.collect()
    sets = [shingles(r.text, width) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    expected = sorted((str(r.doc_id), len(s), str(lowest[g])) for r, s, g in zip(rows, sets, group))
    found = jaccard_join.similar_groups(docs, width, percent).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == expected
    kept = jaccard_join.without_near_copies(docs, width, percent)
    assert kept.columns == docs.columns
    filled = {g for g, s in zip(group, sets) if s}
    assert kept.count() == len(filled) + sum(not s for s in sets)


def test_join_sets_connects_all_similar_sets():
    random_ = np.random.default_rng(1)
    base = random_.integers(0, 2 ** 63, 60).astype(np.uint64)
    sets = [np.unique(np.where(random_.random(60) < 0.08, random_.integers(0, 2 ** 63, 60).astype(np.uint64), base))
            for _ in range(80)]

    def roots(links):
        group = list(range(len(sets)))
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return [group.index(g) for g in group]

    every = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b))]
    assert roots(jaccard_join.join_sets(sets, 85)) == roots(every)


def test_mix_reaches_targets(docs):
    measured = mixing.measure(docs)
    taken = mixing.taken_words(measured, mixing.mixing_plan(measured, mixing.cycled_weights(measured))).toPandas()
    assert len(taken) == docs.count()
    assert (taken.taken <= 3 * taken["size"]).all()
    for (_, target), rows in taken.groupby(["source_size", "target"]):
        assert abs(rows.taken.sum() - target) <= 3


def test_small_weighted_sources_are_filled_to_their_caps(spark):
    sources = spark.createDataFrame([("=a", 10, 1.0), ("=b", 20, 2.0), ("=c", 1000, None)],
                                    "source_key string, source_size long, weight double")
    assert {r.source_key: r.target for r in mixing.fill(sources).collect()} == {"=a": 30, "=b": 60, "=c": 0}


def test_machine_learns_a_pair_of_terms():
    """Only documents with both terms are toxic, which no sum of single weights can tell from one very frequent term."""
    chance = np.random.default_rng(2)
    terms = [np.unique(np.concatenate([np.flatnonzero(chance.random(2) < 0.5), chance.integers(2, 60, 5)])).astype(np.uint64)
             for _ in range(1500)]
    toxic = np.array([float(0 in t and 1 in t) for t in terms])
    machine = toxicity.fit(terms, toxic, epochs=20)
    known = [toxicity.find_terms(machine.terms, t) for t in terms]
    scores = np.array([toxicity.raw_scores(machine, k, np.zeros(1, int))[0][0] for k in known])
    assert ((scores > 0) == toxic).mean() > 0.97


def test_machine_learns_frequent_terms():
    """Half of the made-up documents are toxic, each by one of three frequent terms; another frequent term tells nothing."""
    chance = np.random.default_rng(6)
    toxic = (np.arange(1200) % 2).astype(float)
    terms = [np.unique(np.concatenate([[0], chance.integers(1, 4, 1) if label else [], chance.integers(10, 200, 5)])).astype(np.uint64)
             for label in toxic]
    machine = toxicity.fit(terms, toxic)
    known = [toxicity.find_terms(machine.terms, t) for t in terms]
    scores = np.array([toxicity.raw_scores(machine, k, np.zeros(1, int))[0][0] for k in known])
    assert ((scores > 0) == toxic).mean() > 0.97


def test_fit_needs_little_memory_beside_its_documents():
    """Made-up documents of 16 MB; their terms are copied once, and the places of known ones take half as much."""
    chance = np.random.default_rng(4)
    terms = [np.unique(chance.integers(0, 20_000, 1000)).astype(np.uint64) for _ in range(2000)]
    tracemalloc.start()
    try:
        toxicity.fit(terms, (np.arange(2000) % 2).astype(float), epochs=0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 1.5 * sum(t.nbytes for t in terms)


def test_components_shuffle_three_times_a_round(spark, monkeypatch):
    """A chain, a ring and a star, with repeated links, links of nodes to themselves and negative ids."""
    plans, write = [], jaccard_join.written

    def watched(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, label)

    monkeypatch.setattr(jaccard_join, "written", watched)
    links = ([(i, i + 1) for i in range(-20, 0)] + [(100 + i, 100 + (i + 1) % 7) for i in range(7)]
             + [(250, i) for i in range(200, 250)] + [(250, 200), (5, 5)])
    found = jaccard_join.components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: -20 for i in range(-19, 1)} | {i: 100 for i in range(101, 107)} | {i: 200 for i in range(201, 251)}
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected
    assert max(plan.count("Exchange hashpartitioning") for plan in plans) == 3


def test_toxicity_scores_odd_rows(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.learn(docs, labels)).toPandas()
    assert len(scored) == docs.count() and scored.score.between(0, 1).all()


@pytest.mark.parametrize("value", ["4111 1111 1111 1111", "2021-03-04", "10.1.2.3", "555-123-4567", "jo.doe@mail.example.org"])
def test_pseudonyms_keep_format(value):
    """The values are made up for the test."""
    permuter = pseudonyms.Permuter(b"key")
    text, counts = pseudonyms.pseudonymise(f"see {value} now, {value}", permuter)
    first, second = re.fullmatch(r"see (.*) now, (.*)", text).groups()
    assert first == second != value and sum(counts.values()) == 2
    assert re.sub(r"\d+", "0", first) == re.sub(r"\d+", "0", value) or "@" in first


@pytest.mark.parametrize("text", ['token = "{}"', 'TOKEN = "{}"', "Token={}", "PASSWORD={}"])
def test_secrets_are_found_after_key_words_in_any_case(text):
    """The secret is made up for the test."""
    value = "9233A8EC51B07D46"
    new, counts = pseudonyms.pseudonymise(text.format(value), pseudonyms.Permuter(b"key"))
    assert value not in new and counts == {"secret": 1}


@pytest.mark.parametrize("text", [
    "4111111111111112", "4111 1111 1111 1112", "10 20 30 40 50 60 70", "10 20 30 40 50 60 71", "5 10 15 20 25 30 35 40 45"])
def test_numbers_that_are_no_cards_stay(text):
    """Made-up numbers with a wrong check digit, and rows of small figures, one of which has a right one."""
    assert pseudonyms.pseudonymise(f"see {text} now", pseudonyms.Permuter(b"key")) == (f"see {text} now", {})


@pytest.mark.parametrize(("text", "value", "kind"), [
    ("12 4111 1111 1111 1111 35", "4111 1111 1111 1111", "card"), ("4111-1111-1111-1111 7 8", "4111-1111-1111-1111", "card"),
    ("555-123-4567 20215", "555-123-4567", "phone"), ("20215 555 123 4567", "555 123 4567", "phone"),
    ("123-45-6789 20215", "123-45-6789", "ssn")])
def test_private_numbers_beside_figures_are_found(text, value, kind):
    """The numbers are made up for the test."""
    new, counts = pseudonyms.pseudonymise(text, pseudonyms.Permuter(b"key"))
    before, after = text.split(value)
    assert new.startswith(before) and new.endswith(after) and value not in new and counts == {kind: 1}


def test_permutation_is_one_to_one():
    permuter = pseudonyms.Permuter(b"key")
    assert sorted(permuter.permute(i, 1000, "kind") for i in range(1000)) == list(range(1000))


@pytest.mark.parametrize("shared", [0, 25_000])
def test_fingerprints_tell_long_texts_apart(shared):
    """Texts of 50,000 different made-up words each, of which some are in both."""
    one = " ".join(f"w{i}" for i in range(50_000))
    other = " ".join(f"w{i}" for i in range(50_000 - shared, 100_000 - shared))
    a, b, again = fingerprints.fingerprints([one, other, one])
    assert a == again
    assert fingerprints.likeness(a, b) == pytest.approx(shared / (100_000 - shared), abs=0.13 if shared else 0.03)


def test_fingerprints_estimate_weighted_similarity():
    """Repeated words weigh more; the estimate does not depend on the texts drawn together."""
    chance = random.Random(4)
    pairs = [[" ".join(chance.choices([f"w{i}" for i in range(30)], k=200)) for _ in range(2)] for _ in range(60)]
    errors = []
    for a, b in pairs:
        x, y = Counter(a.split()), Counter(b.split())
        prints = fingerprints.fingerprints([a, "", b])
        assert prints == [fingerprints.fingerprints([a])[0], b"", fingerprints.fingerprints([b])[0]]
        errors.append(fingerprints.likeness(prints[0], prints[2]) - (x & y).total() / (x | y).total())
    assert abs(np.mean(errors)) < 0.03


def test_notices_with_typing_errors(spark):
    texts = [(1, "Under the MIT License."), (2, "the apache licnse applies"), (3, None), (4, "limit licensed")]
    found = {r.doc_id: {h.label: h.edits for h in r.hits} for r in
             licenses.find_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found[1] == {"mit": 0} and found[2]["apache"] == 1 and found[3] == {} and found[4] == {}


def test_longest_url_rule_wins(spark):
    urls = [(1, "http://www.Example.com/en/a"), (2, "http://a.example.com/en/?q"), (3, "no host"), (4, None)]
    judged = {r.row.page_id: (r.rule, r.verdict) for r in
              url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string")).collect()}
    assert judged == {1: ("www.example.com/en/", "allow"), 2: ("example.com/en/", "block"), 3: (None, "allow"), 4: (None, "allow")}


def test_cutoffs_hold_their_limit():
    assert quality.at_most(0, 100, 0.01) == pytest.approx(0.99 ** 100)
    assert quality.lowest_cutoff([0] * quality.STEPS, 100, 0.01, 0.05) == 1.0
    assert quality.lowest_cutoff([0] * quality.STEPS, 1000, 0.01, 0.05) == 0.0


def test_shards_are_level(spark):
    rows = spark.range(1000).selectExpr(
        "id as doc_id", "if(id % 3 = 0, '=a', '') as source_key", "id as size", "id as text_crc32")
    placed = sharding.assign_shards(rows, 7).toPandas()
    assert placed.groupby("shard").size().agg(["min", "max"]).tolist() == [142, 143]
    assert placed[placed.source_key == "=a"].groupby("shard").size().between(46, 49).all()


def test_notices_by_comparing_all_words():
    """Made-up words around exact notices: every place is found, as by comparing each run of words."""
    random = np.random.default_rng(3)
    vocabulary = ["mit", "license", "apache", "general", "public", "it", "cc", "by", "bsd", "word"]
    finder = licenses.NoticeFinder(licenses.NOTICES)
    for _ in range(200):
        words = list(random.choice(vocabulary, random.integers(0, 60)))
        found = [(h["first_word"], h["phrase"]) for h in finder.find(licenses.plain_words(" ".join(words))) if h["edits"] == 0]
        wanted = [(i, n.phrase) for n in licenses.NOTICES for i in range(len(words))
                  if words[i:i + len(n.phrase.split())] == n.phrase.split()]
        assert sorted(found) == sorted(wanted)


def test_names_of_licenses_are_not_guessed():
    labels = lambda text: {h["label"] for h in licenses.NoticeFinder(licenses.NOTICES).find(licenses.plain_words(text))}
    assert labels("you need an IT license here") == set()
    assert labels("under the MIT licence") == {"mit"}
    assert labels("Permission is hereby granted, free of charge, to any persn obtaining a\ncopy of this software") == {"mit"}


def test_many_notices_take_proportional_time():
    finder = licenses.NoticeFinder(licenses.NOTICES)
    seconds = []
    for notices in (5_000, 40_000):
        words = licenses.plain_words("the apache licnse and mit license " * notices)
        start = time.perf_counter()
        hits = finder.find(words)
        seconds.append(time.perf_counter() - start)
        assert len(hits) == 2 * notices and hits[-1]["first_word"] == 6 * notices - 2
    assert seconds[1] < 20 * seconds[0]


def test_fit_sample_is_bounded_by_rows(spark):
    """Made-up documents that share one labelled id."""
    docs = spark.range(60).select(F.lit(1).cast("long").alias("doc_id"), F.concat(F.lit("word "), F.col("id")).alias("text"))
    sizes = []
    original, toxicity.fit = toxicity.fit, lambda documents, toxic: sizes.append(len(documents))
    try:
        toxicity.learn(docs, spark.createDataFrame([(1, 1)], "doc_id long, toxic int"), sample_rows=25)
    finally:
        toxicity.fit = original
    assert sizes == [25]
