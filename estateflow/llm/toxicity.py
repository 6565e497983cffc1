"""Toxic language by a subsequence string kernel.

Two strings are alike if they share short sequences of letters, in order but
not always side by side; each skipped letter halves what a sequence counts. So
``i.d.i.o.t`` and ``idxiot`` stay close to ``idiot``. A support vector machine
over this kernel tells toxic passages of sentences from others. It sees a
passage through its kernel values with a few landmark words (Nyström's method),
those that stand out in toxic documents. A weighted sum of kernel values is
itself one weight for each sequence, so a text of any length is scored by
looking up its sequences in a table.

A passage is a window of letters that slides over a sentence, so long sentences
have no more weight than short ones. Labels say that a document is toxic, not
where. The most suspicious passage of each of a few sentences therefore stands
for a labelled document, and a document is as toxic as its worst passage.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from functools import cache, reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from estateflow.llm.inputs import read_table
from estateflow.llm.quality_classifier import held_out
from estateflow.session import materialize

#: Letters in a sequence, letters from its first to its last at most, and what each skipped letter leaves of it.
LETTERS, SPAN, DECAY = 4, 7, 0.5
#: Letters and gaps of a passage.
PASSAGE = 20
#: Toxic and other documents that the model is fitted on at most, of each kind.
FIT_DOCUMENTS = 2_000
#: Landmark words at most, and standard deviations by which they have to be commoner in toxic documents.
LANDMARKS, DEVIATIONS = 160, 3
#: Sentences that may stand for a labelled document, and how often they are chosen anew by the model so far.
WITNESSES, ROUNDS = 3, 3
TOXIC_SCORE = 0.5
#: Characters scored at once.
CHUNK_CHARACTERS = 100_000
CHUNK_PASSAGES = 1_000

_BITS = 5


@cache
def _symbols() -> np.ndarray:
    """The symbol of each character: 1 to 26 for Latin letters with or without accents, 27 to 31 for digits and other letters, 0 for the rest."""
    table = np.zeros(0x10000, np.int32)
    for code in range(0x10000):
        if chr(code).isalnum():
            base = unicodedata.normalize("NFKD", chr(code))[0].lower()
            table[code] = ord(base) - 96 if "a" <= base <= "z" else 27 + code % 5
    return table


class Sentences(NamedTuple):
    """Sentences of some texts as one run of symbols, with the sentence of each symbol and the text of each sentence."""

    symbols: np.ndarray
    sentence: np.ndarray
    text: np.ndarray

    @classmethod
    def read(cls, texts: list[str]) -> Sentences:
        """Sentences end at line breaks and at full stops, question and exclamation marks before white space."""
        code = np.frombuffer("".join(f"\n{t}\n" for t in texts).encode("utf-32-le"), "<u4")
        text = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
        symbols = _symbols()[np.minimum(code, 0xFFFF)]
        stop = np.isin(code, [33, 46, 63])
        stop[:-1] &= code[1:] <= 32
        sentence = np.cumsum(stop | (code == 10))
        # Whatever stands between two words counts as one gap.
        kept = np.append(True, (symbols[1:] > 0) | (symbols[:-1] > 0) | (sentence[1:] != sentence[:-1]))[:len(code)]
        symbols, sentence, text = symbols[kept], sentence[kept], text[kept]
        # Single letters with gaps between them spell a word.
        gap = np.pad(symbols == 0, 2, constant_values=True)
        spelled = gap[2:-2] & gap[:-4] & ~gap[1:-3] & ~gap[3:-1] & gap[4:]
        symbols, sentence, text = symbols[~spelled], sentence[~spelled], text[~spelled]
        new = np.append(True, np.diff(sentence) > 0)[:len(symbols)]
        return cls(symbols, np.cumsum(new) - 1, text[new])

    @classmethod
    def of_passages(cls, passages: list[bytes]) -> Sentences:
        """Passages as ``worst_passages`` gives them, each a sentence of its own."""
        return cls(np.frombuffer(b"".join(passages), np.uint8).astype(np.int32), np.repeat(np.arange(len(passages)), [len(p) for p in passages]),
                   np.arange(len(passages)))

    def sequences(self) -> Iterator[tuple[np.ndarray, Iterator[np.ndarray], float]]:
        """The numbers of the sequences that begin at each symbol, once for each way to skip letters.

        They come by the letters they reach over, with a flag for those that
        stay inside the sentence, and their weight.
        """
        letters = [self.symbols.astype(np.int64) << _BITS * k for k in reversed(range(LETTERS))]
        for last in range(LETTERS - 1, SPAN):
            size = max(len(self.symbols) - last, 0)
            numbers = (reduce(np.bitwise_or, (letter[step:step + size] for letter, step in zip(letters, (0, *middle, last), strict=True)))
                       for middle in combinations(range(1, last), LETTERS - 2))
            yield self.sentence[:size] == self.sentence[last:], numbers, DECAY**(last - LETTERS + 1)

    def respond(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each sentence the greatest sum of the table's weights over the sequences of a passage, and where that passage begins."""
        found = np.zeros(len(self.symbols))
        for inside, numbers, weight in self.sequences():
            found[:len(inside)] += weight * inside * sum(map(table.take, numbers))
        before = np.append(0, np.cumsum(found))
        begins = np.searchsorted(self.sentence, np.arange(len(self.text) + 1))
        passage = before[np.minimum(np.arange(len(found)) + PASSAGE, begins[self.sentence + 1])] - before[:-1]
        most = np.maximum.reduceat(passage, begins[:-1])
        best = np.flatnonzero(passage == most[self.sentence])
        return most, best[np.searchsorted(self.sentence[best], np.arange(len(self.text)))]


def worst_passages(text: str, table: np.ndarray) -> list[bytes]:
    """The passages with the greatest response, one from each of a few sentences, as symbols."""
    read = Sentences.read([text])
    most, begin = read.respond(table)
    end = np.searchsorted(read.sentence, np.arange(len(most)), "right")
    return [read.symbols[begin[k]:min(begin[k] + PASSAGE + SPAN - 1, end[k])].astype(np.uint8).tobytes() for k in np.argsort(-most, kind="stable")[:WITNESSES]]


def _counted(strings: Sentences, known: np.ndarray) -> np.ndarray:
    """How much each string has of each known sequence."""
    table = np.zeros((len(strings.text), len(known)), np.float32)
    for inside, numbers, weight in strings.sequences():
        for number in numbers:
            column = np.minimum(np.searchsorted(known, number), len(known) - 1)
            hit = inside & (known[column] == number)
            np.add.at(table, (strings.sentence[:len(hit)][hit], column[hit]), weight)
    return table


def kernel_features(passages: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The sequences that occur in some passages, and how much each passage has of each, scaled to length 1."""
    strings = Sentences.of_passages(passages)
    known = np.unique(np.concatenate([number[inside] for inside, numbers, _ in strings.sequences() for number in numbers]))
    table = _counted(strings, known)
    return known, table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def kernel_values(passages: list[bytes], known: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The products of each passage with some features, given for the known sequences."""
    return np.concatenate([_counted(Sentences.of_passages(passages[at:at + CHUNK_PASSAGES]), known) @ features
                           for at in range(0, len(passages), CHUNK_PASSAGES)]).astype(np.float64)


def fit_margin(rows: np.ndarray, toxic: np.ndarray, decay: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights (the last is the bias) of a linear support vector machine with squared hinge loss, found by Newton's method."""
    rows, sign = np.column_stack([rows, np.ones(len(rows))]), np.where(toxic, 1.0, -1.0)
    theta, ridge = np.zeros(rows.shape[1]), np.diag(np.append(np.full(rows.shape[1] - 1, decay), 1e-6))
    for _ in range(steps):
        inside = rows[sign * (rows @ theta) < 1]
        new = np.linalg.solve(inside.T @ inside + ridge, inside.T @ sign[sign * (rows @ theta) < 1])
        if np.allclose(new, theta):
            break
        theta = new
    return theta


def fit_chance(margins: np.ndarray, toxic: np.ndarray, weight: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights (the last is the offset) that turn margins into chances of being toxic: logistic regression with a small ridge."""
    rows, theta = np.column_stack([margins, np.ones(len(margins))]), np.zeros(margins.shape[1] + 1)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ theta, -30, 30)))
        slope = rows.T @ (weight * (chance - toxic)) + 0.1 * theta
        theta = theta - np.linalg.solve((rows * (weight * chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(len(theta)), slope)
    return theta


class ToxicityModel(NamedTuple):
    """A weight for each sequence, and what turns the responses of the two worst sentences into a chance."""

    table: np.ndarray
    chance: np.ndarray

    def responses(self, texts: list[str]) -> np.ndarray:
        """The responses of the two worst sentences of each text; a single sentence counts as both."""
        sentences = Sentences.read(texts)
        most = sentences.respond(self.table)[0]
        order = np.lexsort((-most, sentences.text))
        text = sentences.text[order]
        first = np.searchsorted(text, np.arange(len(texts)))
        second = np.minimum(first + 1, len(text) - 1)
        return most[order][np.column_stack([first, np.where(text[second] == text[first], second, first)])]

    def score(self, texts: list[str]) -> np.ndarray:
        """The chance that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.responses(texts) @ self.chance[:-1] + self.chance[-1], -500, 500)))


def _labelled(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, fit_documents: int) -> tuple[DataFrame, dict[bool, float]]:
    """Up to ``fit_documents`` labelled texts of each kind, and how many each stands for."""
    known = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic")).filter(
        ~held_out("id") & F.col("toxic").isNotNull() & F.col("id").isNotNull()).distinct()
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.filter(F.col("toxic") == kind).orderBy(F.xxhash64("id"), "id").limit(fit_documents) for kind in (True, False)]
    # At most 2 * fit_documents ids; a repeated document counts once.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen[0].unionByName(chosen[1])), "id")
    return texts.dropDuplicates(["id"]), {kind: max(1.0, n / fit_documents) for kind, n in sizes.items()}


def landmark_words(texts: DataFrame, landmarks: int = LANDMARKS) -> list[str]:
    """The words that most set toxic texts apart from others, judged by the documents that hold them.

    A word's share among toxic texts has to exceed that among others by more
    than chance explains.
    """
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word")
    counts = texts.select("toxic", word).filter(F.length("word").between(2, 40)).groupBy("word").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other"))
    sizes = texts.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other")).first()
    toxic, other = max(sizes["toxic"], 1), max(sizes["other"], 1)
    share = (F.col("toxic") + F.col("other") + 1) / (toxic + other + 1)
    sure = (F.col("toxic") / toxic - F.col("other") / other) / F.sqrt(share * (1 / toxic + 1 / other))
    return [r["word"] for r in counts.filter(sure > DEVIATIONS).orderBy(F.desc(sure), "word").limit(landmarks).collect()]


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                       fit_documents: int = FIT_DOCUMENTS, landmarks: int = LANDMARKS) -> ToxicityModel:
    """A model fitted on at most ``fit_documents`` toxic and as many other documents.

    Only labels of ids outside the held-out fold are read; null labels are
    unknown. Both samples are those with the smallest hashes of their ids, so
    a rerun draws the same. Without labelled documents of both kinds, or
    without words that set toxic ones apart, every text scores 0.
    """
    texts, stands_for = _labelled(docs, labels, id_col, text_col, label_col, fit_documents)
    texts = materialize(texts)
    words = landmark_words(texts, landmarks) if len(stands_for) == 2 else []
    table = np.zeros(1 << _BITS * LETTERS, np.float32)
    if not words:
        return ToxicityModel(table, np.array([0.0, 0.0, -500.0]))

    def each_text(find: Callable[[str], list], kind: str) -> tuple[np.ndarray, list]:
        """What ``find`` gives for each labelled text, and whether the text is toxic."""

        @arrow_udf(kind)
        def found(batch: pa.Array) -> pa.Array:
            return pa.array([find(t or "") for t in batch.to_pylist()], pa.list_(pa.binary() if "binary" in kind else pa.float64()))

        rows = texts.select("id", "toxic", found("text").alias("found")).orderBy("id").toArrow()
        return np.array(rows["toxic"].to_pylist(), bool), rows["found"].to_pylist()

    marks = [_symbols()[np.frombuffer(f" {w} ".encode("utf-32-le"), "<u4") & 0xFFFF].astype(np.uint8).tobytes() for w in words]
    known, features = kernel_features(marks)
    table[known] = features.max(axis=0)
    seen: dict[bytes, None] = {}
    for _ in range(ROUNDS):
        # At most 2 * fit_documents * WITNESSES short passages.
        toxic, passages = each_text(lambda text, table=table: worst_passages(text, table), "array<binary>")
        # The worst passage stands for a toxic document, a few for another; those of earlier rounds stay.
        bad = [p[0] for p, t in zip(passages, toxic, strict=True) if t and p]
        good = [q for p, t in zip(passages, toxic, strict=True) if not t for q in p]
        alarms = Sentences.of_passages(good).respond(table)[0]
        marks += [good[k] for k in np.argsort(-alarms, kind="stable")[:landmarks // 2]]
        seen |= dict.fromkeys(good)
        known, features = kernel_features(list(dict.fromkeys(marks)))
        size, turn = np.linalg.eigh(features @ features.T)
        real = size > 1e-6 * size.max()
        towards = (features.T @ (turn[:, real] / np.sqrt(size[real]))).astype(np.float32)
        rows = kernel_values([*bad, *seen], known, towards)
        theta = fit_margin(rows, np.arange(len(rows)) < len(bad))
        table = np.zeros_like(table)
        table[known] = towards @ theta[:-1]
    model = ToxicityModel(table, np.zeros(3))
    toxic, responses = each_text(lambda text: model.responses([text])[0].tolist(), "array<double>")
    return model._replace(chance=fit_chance(np.array(responses), toxic, np.where(toxic, stands_for[True], stands_for[False])))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", toxic_score: float = TOXIC_SCORE) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from ``toxic_score`` on).

    The whole text counts and nothing else; a null text scores as an empty
    one. Columns of the added names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        texts = [t or "" for t in batch.to_pylist()]
        part = np.cumsum([len(t) for t in texts]) // CHUNK_CHARACTERS
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
        return pa.array(np.concatenate([shared.value.score(texts[a:b]) for a, b in zip(cuts, cuts[1:])]), pa.float64())

    return docs.withColumn("score", score(text_col)).withColumn("predicted", (F.col("score") >= toxic_score).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was kept from the model."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity_model(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
