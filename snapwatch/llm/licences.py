"""Finding licence notices with a positional index of rare words.

Each notice is a template, a short run of words.  The index holds the template
words that the fewest texts contain, with their positions in the template.
Looking up a text's words there gives places where a template may start.  Places
on which all of a template's index words agree are candidates, and its key phrase
must stand there word for word.  All of it is built from Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything in ASCII but digits and letters; other characters belong to words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence label, its notice and the phrase within the notice that must be there.

    ``base`` marks short phrases that are searched for by themselves.
    """

    label: str
    notice: str
    phrase: str
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.notice.split()

    @property
    def phrase_at(self) -> int:
        words, phrase = self.words, self.phrase.split()
        return next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)


PHRASES = [
    Notice("cc-by", "cc by", "cc by", True),
    Notice("gpl", "general public license", "general public license", True),
    Notice("reserved", "all rights reserved", "all rights reserved", True),
]

NOTICES = [
    Notice("apache", "licensed under the apache license version 2 0", "apache license"),
    Notice("mit", "released under the mit license", "the mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "source and binary forms"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("gpl", "licensed under the gnu general public license version", "gnu general public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
]


def words_of(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN), "")


def rare_words(texts: DataFrame, notices: list[Notice], text: str, most: int) -> list[list[str]]:
    """For each notice the ``most`` words that the fewest texts hold, among those of its key phrase.

    Counted over all texts.  One row per template word comes back.
    """
    vocabulary = sorted({w for n in notices for w in n.phrase.split()})
    found = texts.select(F.explode(F.array_intersect(F.array(*map(F.lit, vocabulary)), words_of(F.col(text)))).alias("word"))
    count = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return [sorted(set(n.phrase.split()), key=lambda w: (count.get(w, 0), w))[:most] for n in notices]


def scan_licences(texts: DataFrame, key: str = "doc_id", text: str = "text", notices: list[Notice] | None = None,
                  index_words: int = 2) -> DataFrame:
    """Licence notices per text: (key, n_words, n_base, first_word, last_word, base_labels, labels, score).

    ``n_base`` counts the places of the base phrases, ``first_word`` and
    ``last_word`` are the smallest and largest word numbers where one starts (null
    without any).  Labels are distinct, sorted and joined by commas.  ``score`` is
    the largest share of a notice's words that stand in their places around its
    key phrase, 0 without any.  Null and empty texts have no words.  Repeated rows
    are scanned once each; other columns are ignored.  Nothing is shuffled.
    """
    notices = PHRASES + NOTICES if notices is None else notices
    rare = rare_words(texts, notices, text, index_words)
    index = sorted({w for words in rare for w in words})
    words = F.col("words")
    numbered = F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    hits = F.when(F.arrays_overlap(words, F.array(*map(F.lit, index))),
                  F.filter(numbered, lambda h: h["word"].isin(index)))
    found = (texts.select(F.col(key), words_of(F.col(text)).alias("words"))
             .select(key, "words", F.size("words").cast("long").alias("n_words"), hits.alias("hits")))

    def starts(notice: Notice, own: list[str]) -> Column:
        """Word numbers where the notice's index words all agree and its key phrase stands."""
        phrase = notice.phrase.split()
        places = lambda word, at: F.transform(F.filter("hits", lambda h: h["word"] == word), lambda h: h["at"] - at)
        by_word = [places(word, phrase.index(word)) for word in own]
        agreed = reduce(F.array_intersect, by_word)
        return F.filter(agreed, lambda s: (s >= 0) & (
            F.slice(words, F.greatest(s, F.lit(0)) + 1, len(phrase)) == F.array(*map(F.lit, phrase))))

    def share(notice: Notice, at: Column) -> Column:
        """Share of the notice's words in place when its key phrase stands at ``at``."""
        return sum((F.coalesce(F.get(words, at + (i - notice.phrase_at)) == w, F.lit(False)).cast("double")
                    for i, w in enumerate(notice.words)), F.lit(0.0)) / len(notice.words)

    none = F.array().cast("array<int>")
    found = found.select("*", *[F.coalesce(starts(n, own), none).alias(f"at{k}")
                                for k, (n, own) in enumerate(zip(notices, rare, strict=True))])
    base = F.concat(*[F.col(f"at{k}") for k, n in enumerate(notices) if n.base], none)
    labels = lambda chosen: F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*[
        F.when(F.size(f"at{k}") > 0, F.lit(n.label)) for k, n in chosen])))), ",")
    shares_of = lambda k, n: F.transform(f"at{k}", lambda s: share(n, s))
    shares = F.concat(*[shares_of(k, n) for k, n in enumerate(notices) if not n.base],
                      F.transform(base, lambda s: F.lit(0.5)), F.array(F.lit(0.0)))
    return found.select(
        key, "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(base).cast("long").alias("first_word"),
        F.array_max(base).cast("long").alias("last_word"),
        labels([(k, n) for k, n in enumerate(notices) if n.base]).alias("base_labels"),
        labels(list(enumerate(notices))).alias("labels"), F.array_max(shares).alias("score"))
