"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but a document is toxic because of some of
its sentences. Each sentence gets a probability from a logistic model of its
words; the document's score is their noisy-or, 1 - product(1 - p). The model is
fitted on document labels through that formula, and then names the offending
sentences.

The fit uses a bounded, documented sample of labelled rows; scoring covers every
text whole, in Arrow batches without a shuffle. Null and empty texts score 0;
null labels are not used; without labels of both kinds every score is 0; equal
texts get equal scores; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.evidence import likelihood_ratio
from quarry.llm.stored import BATCH_LIMIT, read_documents, written
from quarry.llm.word_hash import CHUNK, PLAIN_WORDS, HashSet, hash_buffer
from quarry.sources.tables import read_table

# Labelled documents of each class that the fit reads at most.
SAMPLE_PER_CLASS = 4000
TOXIC = 0.7
# Words whose documents tell the classes apart less than this, by likelihood ratio, are left out.
LEAST_EVIDENCE = 4.0
# What cross-validation chooses from: the evidence from which a word bears no more than the penalty, and the penalty.
CLEAR_EVIDENCE = (8.0, 16.0, 32.0)
PENALTIES = (1e-7, 1e-6, 1e-5)
SHARPNESS = 4
PASSES = 150
ENDS = b".!?\n"
# As PLAIN_WORDS, but a sentence's end becomes a line end.
SENTENCES = bytes(10 if b in ENDS else c for b, c in enumerate(PLAIN_WORDS))


@dataclass(frozen=True)
class SentenceModel:
    """Word weights of the sentence probability sigmoid(bias + sum of weights)."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def sentence_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(hash, sentence number) of every word."""
    plain = text.translate(SENTENCES)
    if len(plain) < CHUNK:
        words, starts = hash_buffer(plain)
        ends = np.flatnonzero(np.frombuffer(plain, np.uint8) == 10)
        return words, np.searchsorted(ends, starts)
    parts, done, at = [], 0, 0
    while at < len(plain):  # long texts in pieces that end with a word
        cut = next((m.start() for m in re.finditer(rb"\s", plain[at + CHUNK - 1:])), None)
        end = len(plain) if cut is None else at + CHUNK + cut
        words, starts = hash_buffer(plain[at:end])
        ends = np.flatnonzero(np.frombuffer(plain[at:end], np.uint8) == 10)
        parts.append((words, np.searchsorted(ends, starts) + done))
        done, at = done + len(ends), end
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


@dataclass(frozen=True)
class Sample:
    """Labelled documents, reduced to the sentences with words that may tell the classes apart.

    Sentences of one document with the same such words are one entry with a number of
    ``times``; all others only count in ``plain``.
    """

    toxic: np.ndarray
    weight: np.ndarray  # rows of the document's class that it stands for
    plain: np.ndarray
    document: np.ndarray  # of each entry
    times: np.ndarray
    words: np.ndarray
    entry: np.ndarray  # of each use of a word
    word: np.ndarray  # its place in ``words``

    def part(self, keep: np.ndarray) -> "Sample":
        """The documents where ``keep`` is true."""
        number, entries = np.cumsum(keep) - 1, keep[self.document]
        place, uses = np.cumsum(entries) - 1, entries[self.entry]
        return Sample(self.toxic[keep], self.weight[keep], self.plain[keep], number[self.document[entries]],
                      self.times[entries], self.words, place[self.entry[uses]], self.word[uses])

    def evidence(self) -> np.ndarray:
        """Likelihood ratio by which each word's documents tell the classes apart."""
        size = max(len(self.words), 1)
        in_doc, word = np.divmod(np.unique(self.document[self.entry] * size + self.word), size)
        n, n1 = len(self.toxic), self.toxic.sum()
        df, of_toxic = np.bincount(word, minlength=len(self.words)), np.bincount(word, self.toxic[in_doc], len(self.words))

        def cell(seen: np.ndarray, row: np.ndarray, column: int) -> np.ndarray:
            return np.where(seen > 0, seen * np.log(np.maximum(seen, 1) * n / np.maximum(row * column, 1)), 0)

        return 2 * (cell(of_toxic, df, n1) + cell(df - of_toxic, df, n - n1)
                    + cell(n1 - of_toxic, n - df, n1) + cell(n - n1 - df + of_toxic, n - df, n - n1))


def _fit(sample: Sample, clear: float, l2: float, passes: int = PASSES) -> SentenceModel:
    """Weights that minimise the log loss of the documents' noisy-or probabilities.

    The further a word's evidence is below ``clear``, the more the penalty holds its weight back.
    """
    scale = np.append(np.minimum(np.maximum(sample.evidence(), 0) / clear, 1) ** SHARPNESS, 1)
    row_weight = sample.weight / sample.weight.sum()
    theta = np.append(np.zeros(len(sample.words)), -5.0)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, passes + 1):  # Adam
        weights, bias = scale[:-1] * theta[:-1], theta[-1]
        z = bias + np.bincount(sample.entry, weights[sample.word], len(sample.times))
        risk = (np.bincount(sample.document, sample.times * np.logaddexp(0, z), len(sample.plain))
                + sample.plain * np.logaddexp(0, bias))
        by_doc = row_weight * np.where(sample.toxic == 1, -1 / np.expm1(np.clip(risk, 1e-9, 50)), 1.0)
        by_entry = by_doc[sample.document] * sample.times / (1 + np.exp(-z))
        g = np.append(np.bincount(sample.word, by_entry[sample.entry], len(sample.words)),
                      by_entry.sum() + by_doc @ sample.plain / (1 + np.exp(-bias)))
        g = scale * g
        g[:-1] += l2 * theta[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        theta -= 0.1 * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.99 ** k)) + 1e-8)
    used = scale[:-1] * theta[:-1]
    return SentenceModel(sample.words, used, float(theta[-1]))


def _log_loss(model: SentenceModel, sample: Sample) -> float:
    """Weighted log loss of a model on documents; ``sample`` has the model's words."""
    z = model.bias + np.bincount(sample.entry, model.weights[sample.word], len(sample.times))
    risk = (np.bincount(sample.document, sample.times * np.logaddexp(0, z), len(sample.plain))
            + sample.plain * np.logaddexp(0, model.bias))
    p = np.clip(-np.expm1(-risk), 1e-6, 1 - 1e-6)
    return float(-sample.weight @ np.log(np.where(sample.toxic == 1, p, 1 - p)))


def fit(sample: Sample) -> SentenceModel:
    """The model of a sample, with evidence limit and penalty chosen by cross-validation on its own labels."""
    if not (sample.toxic == 1).any() or not (sample.toxic == 0).any():
        return SentenceModel(np.zeros(0, np.uint64), np.zeros(0), -50.0)
    half = np.zeros(len(sample.toxic), bool)
    for c in (0, 1):
        half[np.flatnonzero(sample.toxic == c)[::2]] = True
    loss: dict[tuple[float, float], float] = {}
    for seen, unseen in ((sample.part(half), sample.part(~half)), (sample.part(~half), sample.part(half))):
        if not 0 < seen.toxic.sum() < len(seen.toxic):
            continue
        for clear in CLEAR_EVIDENCE:
            for l2 in PENALTIES:
                loss[clear, l2] = loss.get((clear, l2), 0.0) + _log_loss(_fit(seen, clear, l2), unseen)
    return _fit(sample, *min(loss, key=loss.get))


def _sample(documents: pd.DataFrame, doc: np.ndarray, times: np.ndarray, sizes: np.ndarray, uses: np.ndarray) -> Sample:
    """From (toxic, weight, sentences) by document, and its entries with the number and hashes of their words."""
    words, word = np.unique(uses.view(np.uint64), return_inverse=True)
    plain = documents["sentences"].to_numpy(np.int64) - np.bincount(doc, times, len(documents))
    return Sample(documents["toxic"].to_numpy(np.int64), documents["weight"].to_numpy(float), plain, doc, times, words,
                  np.repeat(np.arange(len(doc)), sizes), word)


def fit_sentences(docs: Sequence[tuple[np.ndarray, np.ndarray]], toxic: Sequence[int]) -> SentenceModel:
    """Fit from (word hashes, sentence numbers) and a 0/1 label per document."""
    entries = [(i, np.unique(w[s == n])) for i, (w, s) in enumerate(docs) for n in np.unique(s)]
    documents = pd.DataFrame({"toxic": toxic, "weight": 1.0, "sentences": [len(np.unique(s)) for _, s in docs]})
    return fit(_sample(documents, np.array([i for i, _ in entries]), np.ones(len(entries), np.int64),
                       np.array([len(w) for _, w in entries]), np.concatenate([w for _, w in entries]).view(np.int64)))


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
          per_class: int = SAMPLE_PER_CLASS) -> SentenceModel:
    """Fit on at most ``per_class`` toxic and other documents, chosen by a hash of the id.

    Words are counted in Spark first. Only those that may tell the classes apart go to
    the driver, as the distinct sets in which a document's sentences hold them.
    """
    return fit(labelled_sample(docs, labels, usable, per_class))


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                    per_class: int = SAMPLE_PER_CLASS) -> Sample:
    known = labels.where(F.col("toxic").isin(0, 1))
    if usable is not None:
        known = known.where(usable)
    known = known.select("doc_id", "toxic")
    total = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    some = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
            for c in (0, 1)]
    sample = F.broadcast(some[0].union(some[1]))  # 2 * per_class rows at most
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(sample, "doc_id")

    def sentences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for doc_id, toxic, text in zip(b["doc_id"], b["toxic"], b["text"]):
                words, sentence = sentence_words(text or b"")
                yield pd.DataFrame({"doc_id": [doc_id], "toxic": [toxic], "sentences": [len(np.unique(sentence))],
                                    "uses": [[*zip(sentence.tolist(), words.view(np.int64).tolist())]]})

    texts = written(rows.mapInPandas(
        sentences, "doc_id long, toxic int, sentences long, uses array<struct<sentence:long,word:long>>"), "labelled_texts",
        BATCH_LIMIT)
    documents = texts.select("doc_id", "toxic", "sentences").toPandas().sort_values("doc_id", ignore_index=True)
    n = {c: int((documents["toxic"] == c).sum()) for c in (0, 1)}
    documents["weight"] = documents["toxic"].map({c: total[c] / max(n[c], 1) for c in total})
    in_docs = (texts.select("toxic", F.explode(F.array_distinct("uses.word")).alias("word")).groupBy("word")
               .agg(*[F.count_if(F.col("toxic") == c).alias(f"of{c}") for c in (0, 1)]))
    telling = in_docs.where(likelihood_ratio(F.col("of1"), F.lit(n[1]), F.col("of0"), F.lit(n[0])) >= LEAST_EVIDENCE)
    entries = (texts.select("doc_id", F.explode("uses").alias("u")).select("doc_id", "u.*")
               .join(telling.select("word"), "word").groupBy("doc_id", "sentence")
               .agg(F.array_sort(F.collect_set("word")).alias("words"))
               .groupBy("doc_id", "words").agg(F.count("*").alias("times")).orderBy("doc_id", "words").toArrow())
    doc_id, times = (entries[c].to_numpy().astype(np.int64) for c in ("doc_id", "times"))
    return _sample(documents, np.searchsorted(documents["doc_id"], doc_id), times,
                   pc.list_value_length(entries["words"]).to_numpy().astype(np.int64),
                   pc.list_flatten(entries["words"]).to_numpy().astype(np.int64))


def score_documents(docs: DataFrame, model: SentenceModel, worst: float = 0.5) -> DataFrame:
    """(doc_id, score, offending): sentences with a probability of ``worst`` or more.

    ``offending`` holds the sentence's number, its probability and its text.
    """
    scored = _scorer(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = [scored(*sentence_words(t or b"")) for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": [s for s, _, _ in out],
                                "offending": [_offending(t, n, p, worst) for t, (_, n, p) in zip(b["text"], out)]})

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        run, "doc_id long, score double, offending array<struct<sentence:int,score:double,text:string>>")


def toxicity_of(text: Column, model: SentenceModel) -> Column:
    """The score alone, as a column beside any others."""
    scored = _scorer(model)

    # Arrow hands over one text at a time; a pandas column would hold copies of a whole batch.
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([scored(*sentence_words(t.as_py() or b""))[0] for t in texts], pa.float64())

    return score(text.cast("binary"))


def _scorer(model: SentenceModel) -> Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray, np.ndarray]]:
    """Score from (word hashes, sentence numbers), with the sentences of known words and their probabilities."""
    lookup, size = HashSet(model.words), max(len(model.words), 1)
    clean = float(np.logaddexp(0, model.bias))

    def scored(words: np.ndarray, sentence: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        if not len(words):
            return 0.0, np.zeros(0, np.int64), np.zeros(0)
        n_sentences = 1 + np.count_nonzero(np.diff(sentence))
        hit, index = lookup.find(words)
        of, word = np.divmod(np.unique(sentence[hit].astype(np.int64) * size + index), size)
        number, at = np.unique(of, return_inverse=True)
        z = model.bias + np.bincount(at, model.weights[word], len(number))
        risk = np.logaddexp(0, z).sum() + (n_sentences - len(number)) * clean
        return float(-np.expm1(-risk)), number, 1 / (1 + np.exp(-z))

    return scored


def _offending(text: bytes | None, number: np.ndarray, p: np.ndarray, worst: float) -> list[dict]:
    bad = np.flatnonzero(p >= worst)
    parts = re.split(rb"[.!?\n]", text) if len(bad) else []
    return [{"sentence": int(number[i]), "score": float(p[i]),
             "text": parts[number[i]].strip().decode("utf-8", "replace")} for i in bad]


def held_out() -> Column:
    """A fixed third of the ids, kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    docs = read_documents(spark, folder)
    model = train(docs, read_table(spark, folder, "labels"), ~held_out())
    return score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"), "offending")
