"""Document quality from the text and from where it was found, by hierarchical empirical Bayes.

Text: words that are much more frequent in bad than in good labelled documents carry a shrunken log
ratio; the sum over a text's different words is its evidence. Words of good documents carry none, as they
are common words that say little and would outweigh the telling ones. Place: the share of good
documents of a site is drawn towards the share of all sites, and that of a section of the site towards
the site's, so places with few labels follow the prior. The posterior odds are the place's odds times
the evidence.

Counts per place cover all labelled documents and are summed before the shuffle. Words are learned from
about ``sample`` labelled documents, drawn by a hash of their id, which also bounds the list of telling
words; the list is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import stored

#: How many standard errors a word's log ratio has to differ from zero.
SURE = 2.7
#: The least log ratio, as a fair sign of bad documents and not of a topic or language.
TELLING = 2.0


def signs_of(text: str | None) -> set[bytes]:
    """The different words of a text, the marks that its words end in, and one sign for stuttering."""
    words = (text or "").encode().split()
    signs = set(words)
    signs |= {b" " + w[-3:] for w in signs if len(w) > 3 and not w[-2:].isalnum() and w[-3:].isascii()}
    if sum(a == b for a, b in zip(words, words[1:])) > len(words) / 4:
        signs.add(b" stutter")
    return signs


def place_priors(labelled: DataFrame, strength: float = 10.0) -> DataFrame:
    """Posterior share of good documents for each (site, section) of ``labelled`` (site, section, good)."""
    counts = labelled.groupBy("site", "section").agg(F.count("good").alias("n"), F.count_if("good").alias("k"))
    sites = counts.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("k").alias("site_k"))
    overall = sites.agg(((F.sum("site_k") + 1) / (F.sum("site_n") + 2)).alias("overall"))
    site = (F.col("site_k") + strength * F.col("overall")) / (F.col("site_n") + strength)
    sites = sites.join(F.broadcast(overall)).select(F.col("site").alias("of"), site.alias("site_share"))
    share = (F.col("k") + strength * F.col("site_share")) / (F.col("n") + strength)
    return counts.join(sites, F.col("site").eqNullSafe(F.col("of"))).select("site", "section", share.alias("place_share"))


def word_evidence(labelled: DataFrame, sample: int = 20_000) -> dict[bytes, float]:
    """Log ratios, all below zero, of the words that tell of bad documents in ``labelled`` (doc_id, text, good)."""
    labels = labelled.where("good is not null").select("doc_id").count()
    share = min(1.0, sample / max(labels, 1))
    rows = labelled.where("good is not null").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, value in zip(batch["text"], batch["good"].to_pylist(), strict=True):
                signs = [b"", *signs_of(text.as_py())]  # the empty word counts the documents
                yield pa.RecordBatch.from_arrays([pa.array(signs, pa.binary()), pa.array([value] * len(signs))], names=["word", "good"])

    each = rows.select("text", "good").mapInArrow(run, "word binary, good boolean")
    good, bad = F.count_if("good"), F.count_if(~F.col("good"))
    counts = each.groupBy("word").agg(good.alias("good"), bad.alias("bad"))
    counts = stored(counts, "quality-words")
    totals = counts.where("word = X''").first()
    if not totals or not totals["good"] or not totals["bad"]:
        return {}
    ratio = F.log((F.col("good") + 0.5) / (totals["good"] + 1)) - F.log((F.col("bad") + 0.5) / (totals["bad"] + 1))
    error = F.sqrt(1 / (F.col("good") + 0.5) + 1 / (F.col("bad") + 0.5))
    telling = counts.where("word <> X'' and good + bad >= 5").select("word", ratio.alias("ratio"), (-ratio / error).alias("sure"))
    best = telling.where((F.col("sure") >= SURE) & (F.col("ratio") <= -TELLING)).collect()
    return {bytes(r["word"]): r["ratio"] for r in best}


def score_documents(documents: DataFrame, labels: DataFrame, good: Column, site: str, section: str, keep_from: float = 0.5) -> DataFrame:
    """Per document (doc_id, text): ``place_share``, ``evidence``, ``quality`` from 0 to 1 and ``kept``.

    ``good`` is a condition on ``labels`` (doc_id, ...); null means not labelled. A null text has no
    evidence and gets its place's share. A place without labels gets its site's share or the overall one.
    """
    rows = documents.select("doc_id", "text", F.col(site).alias("site"), F.col(section).alias("section"))
    judged = labels.select("doc_id", good.alias("good"))
    priors = place_priors(rows.drop("text").join(judged, "doc_id", "left"))
    shared = documents.sparkSession.sparkContext.broadcast(word_evidence(rows.join(judged.where("good is not null"), "doc_id").select("doc_id", "text", "good")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = shared.value
        for batch in batches:
            sums = [math.fsum(ratios[w] for w in signs_of(t.as_py()) if w in ratios) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["site"], batch["section"], pa.array(sums, pa.float64())], names=["doc_id", "site", "section", "evidence"])

    scored = rows.mapInArrow(run, "doc_id long, site string, section string, evidence double")
    priors = priors.select(F.struct("site", "section").alias("place"), "place_share")
    odds = F.log(F.col("place_share") / (1 - F.col("place_share"))) + F.col("evidence")
    joined = scored.join(priors, F.struct("site", "section").eqNullSafe(F.col("place")))
    quality = 1 / (1 + F.exp(-F.greatest(F.least(odds, F.lit(500.0)), F.lit(-500.0))))
    return joined.select("doc_id", "place_share", "evidence", quality.alias("quality"), (quality >= keep_from).alias("kept"))
