"""Toxic spans from a linear-chain conditional random field, and document scores from its marginals.

Labels mark whole documents. Tokens are labelled first: words, or beginnings of words, that explain toxic
documents and are rare in others are toxic where they occur in toxic documents. The field learns these from parts of
words and from the neighbouring tags, so it also scores words it has not seen.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reportfold.llm.batches import with_columns
from reportfold.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
SAMPLE = 800  # training documents of either label
SAMPLE_CHARS = 10_000  # of one text that are used for training; longer texts give passages from all over
PASSAGES = 10  # of a longer text
TOTAL_CHARS = 3_000_000  # of all training texts of either label
FEATURES = 1 << 16
KEPT_WORDS = 400_000  # that a task remembers the scores of
SPAN = 0.5  # least marginal of a token in a reported span
STEPS = 256
SLICE = 1 << 20  # bytes of text tagged at once; a token takes some 200 bytes meanwhile


def word_features(word: str) -> list[int]:
    """Hashed features: one that every word has, the word, its beginnings, and its parts of four letters, with
    borders marked. So words of unknown parts are as likely toxic as words are on the whole."""
    marked = f"<{word}>"
    parts = {"", marked, marked[:6], marked[:7], *(marked[i:i + 4] for i in range(len(marked) - 3))}
    return [zlib.crc32(p.encode()) % FEATURES for p in parts]


def marginals(scores: np.ndarray, first: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Chance of tag 1 for each token of the texts laid end to end, by forward-backward.

    ``scores`` are the tokens' log odds for tag 1, ``first`` marks the first token of each text and
    ``links`` holds the factors of the four tag pairs. Each step multiplies by a 2 x 2 matrix, so runs
    of tokens are multiplied side by side and then joined.
    """
    n = len(scores)
    if not n:
        return np.empty(0)
    rows = -(-n // STEPS)
    odds = np.ones(rows * STEPS)
    odds[:n] = np.exp(np.clip(scores, -30, 30))
    fresh = np.ones(rows * STEPS, bool)
    fresh[:n] = first
    step = np.where(fresh[:, None, None], 1.0, links) * np.stack([np.ones_like(odds), odds], 1)[:, None, :]
    step = np.ascontiguousarray((step / step.sum(axis=(1, 2), keepdims=True)).reshape(rows, STEPS, 2, 2).transpose(1, 2, 3, 0))

    def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        made = np.stack([np.stack([a[i, 0] * b[0, j] + a[i, 1] * b[1, j] for j in (0, 1)]) for i in (0, 1)])
        return made / made.sum(axis=(0, 1))

    ahead, behind = np.empty_like(step), np.empty_like(step)
    ahead[0], behind[-1] = step[0], np.eye(2)[:, :, None]
    for i in range(1, STEPS):
        ahead[i] = times(ahead[i - 1], step[i])
        behind[-1 - i] = times(step[-i], behind[-i])
    whole = ahead[-1].transpose(2, 0, 1)
    before, after = np.empty((rows, 2)), np.empty((rows, 2))
    left = right = np.full(2, 0.5)
    for r in range(rows):
        before[r] = left
        left = left @ whole[r]
        left = left / left.sum()
        after[rows - 1 - r] = right
        right = whole[rows - 1 - r] @ right
        right = right / right.sum()
    forward = [before[:, 0] * ahead[:, 0, j] + before[:, 1] * ahead[:, 1, j] for j in (0, 1)]
    backward = [behind[:, j, 0] * after[:, 0] + behind[:, j, 1] * after[:, 1] for j in (0, 1)]
    no, yes = forward[0] * backward[0], forward[1] * backward[1]
    return (yes / (no + yes)).T.reshape(-1)[:n]


def stems(word: str) -> list[str]:
    """What a word may be known by: itself, or its first four to six letters."""
    return [f"<{word}>", *(f"<{word[:n]}" for n in (4, 5, 6) if len(word) > n)]


def explaining_stems(toxic: list[np.ndarray], clean: list[np.ndarray], n_stems: int, least_gain: float = 10.0) -> list[int]:
    """Stems that tell toxic documents from others, the most telling first. Documents are arrays of the
    numbers of their different stems. Those that a chosen stem explains no longer speak for others, so
    copies of one text do not add its vocabulary."""
    count = lambda docs: np.bincount(np.concatenate([*docs, np.empty(0, int)]).astype(int), minlength=n_stems)
    held, known, docs, chosen = count(clean), np.count_nonzero(count(toxic)), toxic, []
    while docs and known:
        counts = count(docs)
        share, other = (counts + 0.1) / (len(docs) + 0.2), (held + 0.1) / (len(clean) + 0.2)
        gain = np.where(share > other, counts * np.log(share / other) - len(docs) * (share - other), 0)
        best = int(np.argmax(gain))
        if gain[best] < least_gain + np.log(known) or share[best] < 10 * other[best]:
            break
        chosen.append(best)
        docs = [d for d in docs if best not in d]
    return chosen


@dataclass
class Tagger:
    """Feature weights, log factors of tag pairs, and remembered word scores."""

    weights: np.ndarray
    links: np.ndarray
    known: dict[str, float] = field(default_factory=dict)

    def scores(self, words: list[str]) -> np.ndarray:
        known = self.known
        if len(known) > KEPT_WORDS:
            known.clear()
        for w in set(words).difference(known):
            known[w] = float(self.weights[word_features(w)].sum())
        return np.fromiter(map(known.__getitem__, words), "float64", len(words))

    def tag(self, texts: list[str]) -> list[tuple[float, list[dict[str, int]]]]:
        """For each text its score, the largest marginal of its tokens, and its toxic spans."""
        tokens = [WORD.findall(t.lower()) for t in texts]
        ends = np.cumsum([len(t) for t in tokens])
        first = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, bool)
        first[np.concatenate([[0], ends]).astype(int)] = True
        chances = marginals(self.scores([w for t in tokens for w in t]), first[:-1], np.exp(self.links))
        made = []
        for text, end, own in zip(texts, ends, tokens):
            p = chances[end - len(own):end]
            score = float(p.max()) if len(p) else 0.0
            made.append((score, self._spans(text, p) if score >= SPAN else []))
        return made

    @staticmethod
    def _spans(text: str, chances: np.ndarray) -> list[dict[str, int]]:
        places = [m.span() for m in WORD.finditer(text.lower())]
        spans: list[dict[str, int]] = []
        for i in np.flatnonzero(chances >= SPAN):
            if spans and i and chances[i - 1] >= SPAN:
                spans[-1]["end"] = places[i][1]
            else:
                spans.append({"start": places[i][0], "end": places[i][1]})
        return spans


def fit(toxic: list[str], clean: list[str], rounds: int = 40, rate: float = 0.5) -> Tagger:
    """Train on texts of either label by gradient ascent on the tags' likelihood. If no word tells toxic
    texts from others, or there are no texts, the model finds nothing toxic."""
    numbers: dict[str, int] = {}
    parts = [[np.array([numbers.setdefault(w, len(numbers)) for w in WORD.findall(t.lower())], int) for t in texts]
             for texts in (toxic, clean)]
    stem_numbers: dict[str, int] = {}
    by_word = [np.array([stem_numbers.setdefault(s, len(stem_numbers)) for s in stems(w)]) for w in numbers]
    telling = explaining_stems(*[[np.unique(np.concatenate([by_word[w] for w in np.unique(d)])) for d in texts if len(d)]
                                 for texts in parts], len(stem_numbers))
    if not telling:
        return Tagger(np.full(FEATURES, -10.0), np.zeros((2, 2)))
    telling_word = np.array([np.isin(s, telling).any() for s in by_word], bool)
    docs = [d for texts in parts for d in texts]
    tokens = np.concatenate([*docs, np.empty(0, int)]).astype(int)
    tags = telling_word[tokens].astype(float) if len(tokens) else np.empty(0)
    tags[sum(map(len, parts[0])):] = 0
    first = np.zeros(len(tokens) + 1, bool)
    first[np.cumsum([0, *map(len, docs)])] = True
    first = first[:-1]
    features = [np.array(word_features(w), "int32") for w in numbers]
    word = np.repeat(np.arange(len(features)), [len(f) for f in features])
    feature = np.concatenate([*features, np.empty(0, "int32")])
    model = Tagger(np.zeros(FEATURES), np.zeros((2, 2)))
    count = np.bincount(tokens, minlength=len(features))
    squares, bonus, inner = np.full(FEATURES, 1e-6), np.full((2, 2), 1e-6), ~first[1:]
    pair = lambda x: np.array([[((1 - x[:-1]) * (1 - x[1:]))[inner].sum(), ((1 - x[:-1]) * x[1:])[inner].sum()],
                               [(x[:-1] * (1 - x[1:]))[inner].sum(), (x[:-1] * x[1:])[inner].sum()]])
    wanted, seen = np.bincount(tokens, tags, len(features)), pair(tags)
    for _ in range(rounds):
        score = np.bincount(word, model.weights[feature], len(features))
        chances = marginals(score[tokens], first, np.exp(model.links))
        slope = (wanted - np.bincount(tokens, chances, len(features))) / np.sqrt(count)
        slope = np.bincount(feature, slope[word], FEATURES) - 0.01 * model.weights
        squares += slope ** 2
        model.weights += rate * slope / np.sqrt(squares)
        bend = seen - pair(chances)  # neighbours taken as independent, which only shortens the step
        bonus += bend ** 2
        model.links += 0.1 * rate * bend / np.sqrt(bonus)
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def _passages(text: Column) -> Column:
    """``text``, or passages spread evenly over it that have SAMPLE_CHARS characters together."""
    size = SAMPLE_CHARS // PASSAGES
    parts = F.transform(F.sequence(F.lit(0), F.lit(PASSAGES - 1)), lambda i: F.substr(
        text, (F.floor(i * (F.length(text) - size) / (PASSAGES - 1)) + 1).cast("int"), F.lit(size)))
    return F.when(F.length(text) <= SAMPLE_CHARS, text).otherwise(F.array_join(parts, " "))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Tagger:
    """Fit on at most ``sample`` labelled texts and TOTAL_CHARS characters of either label, those with
    the smallest id hashes. Of long texts passages are read. Held-out documents are never read."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id")
    picked = [usable.where(F.col("toxic") == t).orderBy(order, "doc_id").limit(2 * sample) for t in (1, 0)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))  # at most 4 * sample pairs of numbers
    texts = docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id").withColumn("text", _passages(F.col("text")))
    read = [texts.where(F.col("toxic") == t).orderBy(order, "doc_id", "text").limit(sample) for t in (1, 0)]
    chars = F.sum(F.length("text")).over(Window.partitionBy("toxic").orderBy(order, "doc_id", "text").rowsBetween(Window.unboundedPreceding, 0))
    rows = read[0].unionByName(read[1]).withColumn("chars", chars).where(F.col("chars") <= TOTAL_CHARS).select("toxic", "text").collect()
    return fit(*[sorted({r["text"] for r in rows if r["toxic"] == t}) for t in (1, 0)])


def score(docs: DataFrame, model: Tagger) -> DataFrame:
    """``docs`` plus ``score double`` and ``spans array<struct<start, end>>`` (code points, end exclusive).

    NULL and empty texts score 0 and have no spans. Only the text enters the score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(texts: pa.Array) -> dict[str, pa.Array]:
        made = shared.value.tag([t.decode("utf-8", "replace") for t in texts.to_pylist()])
        return {"score": pa.array([s for s, _ in made], pa.float64()),
                "spans": pa.array([x for _, x in made], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))}

    return with_columns(docs, task, "score double, spans array<struct<start:int,end:int>>", text="text", limit=SLICE)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document: its score, the verdict at 0.5, and the places of toxic words."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score(docs, train(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
