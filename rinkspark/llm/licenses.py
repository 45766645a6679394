"""Find short license notices in texts, also misspelt ones.

A notice that differs from a text in at most k edits leaves at least one of
k + 1 pieces of the notice intact.  Those pieces are searched exactly; around
each find, the regex library's bounded-error matching decides whether the
notice stands there, with how many edits, and where it begins and ends.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkspark.session import ship_package


class Notice(NamedTuple):
    """A phrase of lower-case words, the license it names, and the edits it may differ by.

    A word in ``fixed`` must stand there unaltered: "it license" is no misspelt "mit license"."""

    phrase: str
    label: str
    edits: int
    fixed: str = ""


#: The phrases whose exact places are reported.
EXACT_PHRASES = ("mit license", "apache license", "general public license")

#: Short names of licenses, then sentences by which their notices are known.
NOTICES = (
    Notice("mit license", "mit", 1, "mit"),
    Notice("apache license", "apache", 2),
    Notice("general public license", "gpl", 3),
    Notice("bsd license", "bsd", 1, "bsd"),
    Notice("mozilla public license", "mpl", 3),
    Notice("creative commons", "cc", 2),
    Notice("cc by", "cc", 0),
    Notice("all rights reserved", "reserved", 2),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 4),
    Notice("redistribution and use in source and binary forms with or without modification", "bsd", 4),
    Notice("permission to use copy modify and or distribute this software for any purpose", "isc", 4),
    Notice("you may not use this file except in compliance with the license", "apache", 4),
    Notice("you can redistribute it and or modify it under the terms of the gnu", "gpl", 4, "gnu"),
    Notice("this is free and unencumbered software released into the public domain", "unlicense", 4),
)

#: Letters and digits stay, A-Z in lower case, as do bytes outside ASCII; all else parts words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

HIT_TYPE = pa.list_(pa.struct([
    ("phrase", pa.string()), ("label", pa.string()), ("edits", pa.int32()),
    ("first_word", pa.int64()), ("found", pa.string())]))
HIT_DDL = "array<struct<phrase:string,label:string,edits:int,first_word:long,found:string>>"


def plain_words(text: str) -> bytes:
    """The text's words in lower case, one space before, between and after them."""
    return b" " + b" ".join(text.encode().translate(_WORD_BYTES).split()) + b" "


def seeds(phrase: bytes, edits: int) -> list[tuple[int, bytes]]:
    """The phrase cut into edits + 1 pieces of nearly equal length, with their offsets."""
    cuts = [len(phrase) * k // (edits + 1) for k in range(edits + 2)]
    return [(low, phrase[low:high]) for low, high in zip(cuts, cuts[1:], strict=False)]


class NoticeFinder:
    """Finds all places of the given notices in plain words."""

    def __init__(self, notices: tuple[Notice, ...]):
        import regex

        self.notices = []
        for notice in notices:
            phrase = notice.phrase.encode()
            bounded = regex.compile(rb"(?b)(?<= )(?:" + regex.escape(phrase, literal_spaces=True)
                                    + b"){e<=%d}(?= )" % notice.edits)
            self.notices.append((notice, phrase, seeds(phrase, notice.edits), bounded))

    def find(self, words: bytes) -> list[dict]:
        """One hit per place, in text order: exact places, and misspelt ones that overlap no better hit of the same notice.

        Time grows with the text's length and number of notices, not with its square."""
        hits: list[tuple[int, int, int, Notice]] = []
        for notice, phrase, pieces, bounded in self.notices:
            starts = set()
            for offset, piece in pieces:
                at = words.find(piece)
                while at >= 0:
                    starts.add(at - offset)
                    at = words.find(piece, at + 1)
            places: dict[tuple[int, int], int] = {}
            for start in starts:
                end = start + len(phrase)
                if start > 0 and words[start - 1:end + 1] == b" " + phrase + b" ":
                    places[start, end] = 0
                elif notice.edits:
                    low = max(0, start - notice.edits - 1)
                    match = bounded.search(words[low:end + notice.edits + 1])
                    if match and (not notice.fixed or notice.fixed.encode() in match.group().split()):
                        places[low + match.start(), low + match.end()] = sum(match.fuzzy_counts)
            hits += [(start, end, edits, notice) for (start, end), edits in best_places(places)]
        found, word, at = [], -1, 0
        for start, end, edits, notice in sorted(hits):
            word, at = word + words.count(b" ", at, start), start
            found.append({"phrase": notice.phrase, "label": notice.label, "edits": edits, "first_word": word,
                          "found": words[start:end].decode(errors="replace")})
        return found


def best_places(places: dict[tuple[int, int], int]) -> list[tuple[tuple[int, int], int]]:
    """Of places with their edits, all exact ones, and others that overlap none with fewer edits."""
    taken: list[tuple[int, int]] = []
    kept = []
    for place, edits in sorted(places.items(), key=lambda found: (found[1], found[0])):
        # Places taken so far are in order and apart, so only the neighbours can overlap.
        at = bisect(taken, place)
        if edits and any(place[0] < high and low < place[1] for low, high in taken[max(0, at - 1):at + 1]):
            continue
        taken.insert(at, place)
        kept.append((place, edits))
    return kept


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Per document: doc_id, n_words and ``hits``, each with phrase, label, edits, first word (from 0) and found text.

    Null texts are empty.  Every row is searched for itself, so repeated rows give repeated results.
    """
    ship_package(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch in batches:
            counts, hits = [], []
            for text in batch.column(1):
                words = plain_words(text.as_py() or "")
                counts.append(max(0, words.count(b" ") - 1) if len(words) > 2 else 0)
                hits.append(finder.find(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(hits, HIT_TYPE)],
                names=["doc_id", "n_words", "hits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, f"doc_id long, n_words long, hits {HIT_DDL}")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan all documents for license notices.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    exact places of three common phrases; ``labels`` adds what misspelt and
    further notices name.  ``score`` is 1 for an exact notice and falls with
    the share of edits; it is 0 without any notice.  ``notices`` lists all
    places with their edits, first word and the text found there.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    exact = F.filter("hits", lambda h: (h["edits"] == 0) & h["phrase"].isin(*EXACT_PHRASES))
    closeness = F.transform("hits", lambda h: 1.0 - h["edits"] / F.length(h["phrase"]))
    labels = lambda hits: F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda h: h["label"]))), ",")
    return find_notices(docs).withColumn("exact", exact).select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min(F.col("exact.first_word")).alias("first_word"),
        F.array_max(F.col("exact.first_word")).alias("last_word"),
        labels("exact").alias("base_labels"), labels("hits").alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"), F.col("hits").alias("notices"))
