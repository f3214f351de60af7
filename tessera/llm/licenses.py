"""Licence scans with a positional index of rare licence words.

A template is the wording of a licence or of a statement that names one, with a key phrase that
must stand in the text as it is.  The index tells at which places of which templates a word
stands.  Of the licence words in a file, the rarest in the corpus are looked up first: a word of a
template's key phrase gives the places where the template may begin, and the other words of the
template are then counted at the same relative positions.  A place counts if the key phrase is
there in full and at least ``MIN_SHARE`` of the template's words are.

Words are runs of ASCII letters and digits and of characters beyond ASCII, in lower case.  NULL
and empty texts have none.  Repeated rows are scanned alike.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.decontaminate import words

MIN_SHARE = 0.75
FOUND = "array<struct<template:string,label:string,start:bigint,words:int,share:double>>"


class Template(NamedTuple):
    """``key`` is a part of ``text``; without a text it is the whole template."""

    name: str
    label: str
    key: str
    text: str = ""


#: Short statements that name a licence.
STATEMENTS = [
    Template("gpl statement", "gpl", "gnu general public license"),
    Template("apache statement", "apache", "apache license"),
    Template("cc-by statement", "cc-by", "cc by"),
    Template("mit statement", "mit", "mit license"),
]

#: Statements that name a version or variant, and the wording of licences and notices.
WORDINGS = [
    Template("gpl 2", "gpl-2.0", "gnu general public license version 2"),
    Template("gpl 3", "gpl-3.0", "gnu general public license version 3"),
    Template("lgpl", "lgpl", "gnu lesser general public license"),
    Template("agpl", "agpl", "gnu affero general public license"),
    Template("apache 2", "apache-2.0", "apache license version 2 0"),
    Template("cc-by-nc", "cc-by-nc", "cc by nc"),
    Template("cc-by-nd", "cc-by-nd", "cc by nd"),
    Template("cc-by-sa", "cc-by-sa", "cc by sa"),
    Template("cc-by in words", "cc-by", "creative commons attribution"),
    Template("cc0", "cc0", "cc0 1 0 universal"),
    Template("mpl", "mpl", "mozilla public license"),
    Template("gpl notice", "gpl", "redistribute it and or modify it under the terms of the gnu general public license",
             "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"
             " as published by the free software foundation"),
    Template("apache notice", "apache-2.0", "may not use this file except in compliance with the license",
             "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    Template("mit text", "mit", "to deal in the software without restriction",
             "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation"
             " files the software to deal in the software without restriction including without limitation the rights to use copy"
             " modify merge publish distribute sublicense and or sell copies of the software"),
    Template("bsd text", "bsd", "redistribution and use in source and binary forms",
             "redistribution and use in source and binary forms with or without modification are permitted provided that the"
             " following conditions are met"),
    Template("isc text", "isc", "distribute this software for any purpose with or without fee is hereby granted",
             "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
             " provided that the above copyright notice and this permission notice appear in all copies"),
]


class Index:
    """Templates by the words of their key phrases, with every word's rarity in the corpus."""

    def __init__(self, templates: Sequence[Template], rarity: Mapping[bytes, float]):
        self.rarity = rarity
        self.numbers: dict[bytes, int] = {}
        self.templates = []
        #: Per word the templates whose key phrase holds it, each with the word's places in the template.
        self.postings: dict[bytes, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for t, template in enumerate(templates):
            text, key = words(template.text or template.key), words(template.key)
            at = next(i for i in range(len(text)) if text[i:i + len(key)] == key)
            numbers = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in text])
            self.templates.append((template, numbers, slice(at, at + len(key)), frozenset(key)))
            for i in range(at, at + len(key)):
                self.postings[text[i]][t].append(i)

    def find(self, text: Sequence[bytes]) -> list[dict]:
        """The templates found in the words of a file, by place."""
        present = self.postings.keys() & set(text)
        found, tried, places, file = [], set(), None, None
        for word in sorted(present, key=lambda w: (-self.rarity.get(w, math.inf), w)):
            for t, offsets in self.postings[word].items():
                template, wanted, key, needed = self.templates[t]
                if t in tried or not needed <= present:
                    continue
                tried.add(t)
                if file is None:
                    file = np.fromiter((self.numbers.get(w, 0) for w in text), dtype=np.int64, count=len(text))
                # Each place of the word in the template says where the key phrase would stand.
                places = np.flatnonzero(file == self.numbers[word])
                starts = places - offsets[0]
                starts = starts[(starts + key.start >= 0) & (starts + key.stop <= len(file))]
                for i in range(key.start, key.stop):
                    starts = starts[file[starts + i] == wanted[i]]
                for start in starts.tolist():
                    first, last = max(start, 0), min(start + len(wanted), len(file))
                    share = float((file[first:last] == wanted[first - start:last - start]).sum()) / len(wanted)
                    if share >= MIN_SHARE:
                        found.append({"template": template.name, "label": template.label, "start": first, "words": last - first, "share": share})
        return sorted(found, key=lambda f: (f["start"], f["template"]))


def word_rarity(docs: DataFrame, templates: Sequence[Template]) -> dict[bytes, float]:
    """The inverse document frequency of every licence word, counted over all of ``docs``."""
    vocabulary = frozenset(w for t in templates for w in words(t.key))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = Counter(), 0
        for frame in frames:
            n += len(frame)
            for text in frame["text"]:
                seen.update(vocabulary.intersection(words(text)))
        yield pd.DataFrame({"word": [b"", *seen], "n": [n, *seen.values()]})

    # One row per licence word, whatever the size of the corpus.
    counts = {bytes(w): n for w, n in docs.select("text").mapInPandas(count, "word binary, n bigint").groupBy("word").agg(F.sum("n")).collect()}
    total = counts.pop(b"", 0)
    return {w: math.log((1 + total) / (1 + counts.get(w, 0))) for w in vocabulary}


def scan(docs: DataFrame, templates: Sequence[Template] = (*STATEMENTS, *WORDINGS)) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``: the templates found, with their first word and share of words."""
    index = docs.sparkSession.sparkContext.broadcast((tuple(templates), word_rarity(docs, templates)))
    built = []

    @F.pandas_udf(f"n_words bigint, licenses {FOUND}")
    def find(texts: pd.Series) -> pd.DataFrame:
        if not built:
            built.append(Index(*index.value))
        split = [words(t) for t in texts]
        return pd.DataFrame({"n_words": pd.Series(map(len, split), dtype="int64"), "licenses": pd.Series(map(built[0].find, split), dtype=object)})

    return docs.withColumn("_found", find("text")).withColumns(
        {"n_words": F.col("_found.n_words"), "licenses": F.col("_found.licenses")}).drop("_found")
