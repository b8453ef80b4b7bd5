"""Naming the language of a text from several kinds of evidence.

A naive Bayes model over byte trigrams gives each language a likelihood for the
text.  Bayes' rule joins it with a declared language (a page's markup, a
document's metadata) and a prior for the host.  The prior is smoothed by levels:
a host with few texts leans on its address suffix, a rare suffix on the whole
collection.  The counts behind it are grouped sums over all texts.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwatch.llm.arrow import map_rows
from snapwatch.llm.hashing import FOLD, as_bytes
from snapwatch.sources.state import stage

BINS = 1 << 15
BLOCK = 1 << 18

#: Trigrams times languages that are looked up at once.
CELLS = 1 << 21

#: Texts in none of the languages: every trigram is as likely as any other.
UNKNOWN = "und"

#: Neighbouring trigrams share two bytes, so each counts as a third of a witness.
WITNESS = 1 / 3


def trigrams(text: str | None):
    """Bins of the byte trigrams of a text with A-Z lower-cased, block by block."""
    data = np.frombuffer(as_bytes(text).tobytes().translate(FOLD), np.uint8)
    for i in range(0, len(data) - 2, BLOCK):
        x = data[i:i + BLOCK + 2].astype(np.uint32)
        yield (((x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64)


def train(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
          sample: int = 5000) -> dict[str, np.ndarray]:
    """Log probability of each trigram bin by language, from about ``sample`` labelled texts of each.

    A language with no more than ``sample`` texts gives all of them, so every label is
    in the model however rare it is.  The others' texts are picked by a hash of their
    id.  Eight tasks add up their counts, so only eight arrays per language reach the
    driver.  Texts without a label, or labelled as unknown, are left out; if all are, the
    model is empty.
    """
    known = labelled.where((F.lower(label) != UNKNOWN) & F.col(text).isNotNull()).select(
        F.col(label).alias("lang"), F.col(text).alias("body"), F.pmod(F.xxhash64(key), F.lit(1 << 50)).alias("draw"))
    shares = known.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("share"))
    picked = known.join(F.broadcast(shares), "lang").where(F.col("draw") < F.col("share") * float(1 << 50)).select("lang", "body")

    def count(batches):
        import pyarrow as pa

        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = counts.setdefault(lang, np.zeros(BINS, np.int64))
                for bins in trigrams(body):
                    own += np.bincount(bins, minlength=BINS)
        for lang, own in counts.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "counts": [own.tobytes()]})

    total: dict[str, np.ndarray] = {}
    for row in picked.repartition(8).mapInArrow(count, "lang string, counts binary").toLocalIterator():
        total[row["lang"]] = total.get(row["lang"], 0) + np.frombuffer(row["counts"], np.int64)
    return {lang: np.log((c + 0.1) / (c.sum() + 0.1 * BINS)) for lang, c in sorted(total.items())}


def identify(texts: DataFrame, model: dict[str, np.ndarray], key: str, text: str = "text", declared: str | None = None,
             host: str | None = None, suffix: str | None = None, trust: float = 0.9, strength: float = 20.0,
             least: float = 0.5) -> DataFrame:
    """Language per text: (key, language, confidence, text_language, accepted).

    ``declared``, ``host`` and ``suffix`` name columns with further evidence; a null
    or an unknown declared language says nothing.  ``trust`` is the chance that a
    declaration is right, ``strength`` the number of texts that a prior of the next
    level counts for.  ``accepted`` is false where no language reaches ``least``,
    and for null texts and those under three bytes without other evidence.  Equal
    chances go to the language that comes first by name.  Repeated rows are judged
    once each; other columns are ignored.  An empty model names no language.
    """
    langs = [*model, UNKNOWN]
    table = np.stack([*model.values(), np.full(BINS, -math.log(BINS))], 1).astype(np.float32) * np.float32(WITNESS)
    wide = CELLS // len(langs) + 1

    def make():
        def score(ident, body, *rest):
            total = np.zeros(len(langs))
            for bins in trigrams(body):
                for i in range(0, len(bins), wide):
                    total += table[bins[i:i + wide]].sum(0, dtype=np.float64)
            yield ident, (total - total.max()).tolist(), *rest

        return score

    extra = [F.lit(None).cast("string") if c is None else F.col(c) for c in (declared, host, suffix)]
    kind = texts.schema[key].dataType.simpleString()
    scored = stage(map_rows(texts.select(key, text, *[c.alias(n) for c, n in zip(extra, "dhs", strict=True)]), make,
                            f"{key} {kind}, logs array<double>, declared string, host string, suffix string"), "languages")

    # A region or script says nothing about the language: en, EN-us and en_GB are one.
    main = lambda name: name.lower().replace("_", "-").split("-")[0]
    heard = F.array_position(F.array(*[F.lit(main(x)) for x in langs[:-1]] or [F.lit(None).cast("string")]), F.element_at(F.split(F.lower("declared"), "[-_]"), 1))
    first_guess = F.when(F.array_min("logs") < 0, F.array_position("logs", F.array_max("logs")))
    scored = scored.withColumn("guess", first_guess).withColumn("heard", heard)

    # Arrays by language, since a column for each would make plans that grow with the square of their number.
    by_guess = scored.groupBy("suffix", "host", "guess").agg(F.count("guess").alias("n"))
    above = by_guess.groupBy("suffix", "guess").agg(F.sum("n").alias("n"))
    overall = {r["guess"]: r["n"] for r in above.groupBy("guess").agg(F.sum("n").alias("n")).collect()}
    total = sum(overall.values())
    whole = F.array(*[F.lit((overall.get(i + 1, 0) + strength / len(langs)) / (total + strength)) for i in range(len(langs))])

    def counted(counts: DataFrame, keys: list[str]) -> DataFrame:
        listed = F.map_from_entries(F.collect_list(F.when(F.col("guess").isNotNull(), F.struct("guess", "n"))))
        return counts.groupBy(*keys).agg(listed.alias("own"), F.sum("n").alias("total"))

    def chances(level: F.Column) -> F.Column:
        return F.transform(level, lambda p, i: (F.coalesce(F.try_element_at("own", (i + 1).cast("long")), F.lit(0)) + strength * p)
                           / (F.col("total") + strength))

    suffixes = counted(above, ["suffix"]).select(F.col("suffix").alias("s"), chances(whole).alias("level"))
    priors = counted(by_guess, ["suffix", "host"]).join(suffixes, F.col("suffix").eqNullSafe(F.col("s"))).select(
        F.col("suffix").alias("s"), F.col("host").alias("h"), F.transform(chances(F.col("level")), lambda p: F.log(p)).alias("prior"))
    joined = scored.join(priors, F.col("suffix").eqNullSafe(F.col("s")) & F.col("host").eqNullSafe(F.col("h")))
    right, wrong = math.log(trust), math.log((1 - trust) / max(1, len(langs) - 1))
    told = lambda i: F.when(F.col("heard") == i + 1, right).when(F.col("heard") > 0, wrong).otherwise(0.0)
    sums = joined.withColumn("sums", F.transform(F.arrays_zip("logs", "prior"), lambda x, i: x["logs"] + told(i) + x["prior"]))
    sums = sums.withColumn("top", F.array_max("sums"))
    top = F.col("top")
    chance = 1 / F.aggregate("sums", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    name = lambda at: F.element_at(F.array(*map(F.lit, langs)), at.cast("int"))
    return (sums.select(key, name(F.array_position("sums", top)).alias("language"), chance.alias("confidence"),
                        name(F.col("guess")).alias("text_language"))
            .withColumn("accepted", (F.col("language") != UNKNOWN) & (F.col("confidence") >= least)))
