"""Language identification: averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed byte n-grams; a linear layer turns
the average into one score per language. Both are trained by stochastic gradient descent
in numpy on fragments of labelled texts. Held-back fragments calibrate the softmax
temperature and two bounds below which a text is rejected as no known language: one for its
score, one for the share of its n-grams that occur in the learned fragments. The second is
set against texts in no known language: fragments with shuffled letters, and fragments
measured by the n-grams of all languages but their own.

Prediction reads whole texts. The embedding of an n-gram and the linear layer are
multiplied once after training, so that each n-gram adds its share to every language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.shingles import text_bytes

UNDETERMINED = "und"
SLOTS = 1 << 16
NGRAMS = (2, 3, 4)
DIMENSION = 12
FRAGMENT_CHARS = (40, 240)
TRAINING_TEXTS_PER_LANGUAGE = 1500
EXAMPLES_SEEN = 20_000
RARE_SHARE = 0.004
BATCH = 32
RATE = 0.5
BLOCK_BYTES = 1 << 18

# Bytes as they count: ASCII letters in lower case, other ASCII characters as one blank.
_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[:128] = 32
_PLAIN[97:123] = np.arange(97, 123)
_PLAIN[65:91] = np.arange(97, 123)


def ngram_slots(data: np.ndarray) -> np.ndarray:
    """Hash slots of all byte n-grams of a UTF-8 text, a blank on either side."""
    plain = np.full(len(data) + 2, 32, dtype=np.uint32)
    plain[1:-1] = _PLAIN[data]
    # A run of blanks counts as one.
    plain = plain[np.concatenate(([True], (plain[1:] != 32) | (plain[:-1] != 32)))]
    slots = []
    for n in NGRAMS:
        if len(plain) < n:
            continue
        value = np.full(len(plain) - n + 1, n, dtype=np.uint32)
        for k in range(n):
            value = value * np.uint32(0x01000193) ^ plain[k : k + len(value)]
        value *= np.uint32(0x9E3779B1)
        slots.append(value >> np.uint32(16))
    return np.concatenate(slots) if slots else np.zeros(0, dtype=np.uint32)


@dataclass
class LanguageModel:
    """What each n-gram slot says for each language, with calibration."""

    languages: list[str]
    slot_scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0
    least_known: float = 0.0
    known_slots: np.ndarray = field(default_factory=lambda: np.ones(SLOTS, bool))

    def read(self, data: np.ndarray) -> tuple[np.ndarray, float]:
        """Calibrated probability of each language for a whole UTF-8 text, and its known share."""
        total = np.zeros(len(self.languages))
        count, known = 0, []
        for first in range(0, len(data), BLOCK_BYTES):
            slots = ngram_slots(data[first : first + BLOCK_BYTES])
            total += np.bincount(slots, minlength=SLOTS) @ self.slot_scores
            count += len(slots)
            known.append(self.known_slots[slots])
        chances = _softmax((total / max(count, 1) + self.bias) / self.temperature)
        return chances, known_share(np.concatenate(known)) if known else 0.0


def known_share(known: np.ndarray) -> float:
    """The share of a text's n-grams that are known, with the benefit of the doubt.

    A short text has few n-grams, so one part in the root of their number is added.
    """
    return min(1.0, float(known.mean()) + len(known) ** -0.5) if len(known) else 0.0


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def training_fragments(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = TRAINING_TEXTS_PER_LANGUAGE,
) -> list[tuple[str, str]]:
    """A bounded sample of fragments: at most about ``per_language`` texts of each language.

    Texts are chosen by a hash, a fragment of 40 to 240 characters from anywhere in each.
    Copies of a text count once.
    """
    usable = labelled.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    ).where("lang is not null and text is not null and text != ''")
    key = F.xxhash64("text").alias("text_key")
    distinct = usable.select("lang", key).distinct()
    counts = {r["lang"]: r["count"] for r in distinct.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, per_language / n)])
    low, high = FRAGMENT_CHARS

    def chance(seed: int) -> Column:
        return F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)

    chosen = usable.where(chance(1) < F.element_at(share, F.col("lang")))
    length = (low + chance(2) * (high - low)).cast("int")
    start = (chance(3) * F.greatest(F.length("text") - length, F.lit(0))).cast("int") + 1
    fragment = F.substring("text", start, length).alias("fragment")
    rows = chosen.select("lang", key, fragment).distinct().collect()
    return sorted((r["lang"], r["fragment"]) for r in rows)


def train(fragments: list[tuple[str, str]], seed: int = 5) -> LanguageModel:
    """Fit embeddings and linear layer; a fifth of the fragments calibrates the scores.

    Without any fragment the model knows no language and rejects every text.
    """
    languages = sorted({lang for lang, _ in fragments})
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0)), np.zeros(0), least_score=1.0)
    random = np.random.default_rng(seed)
    examples = [
        (languages.index(lang), ngram_slots(np.frombuffer(text.encode("utf-8"), dtype=np.uint8)))
        for lang, text in fragments
    ]
    order = random.permutation(len(examples))
    held_back = [examples[k] for k in order[: len(order) // 5]]
    learned = [examples[k] for k in order[len(order) // 5 :]]
    held_texts = [fragments[k][1] for k in order[: len(order) // 5]]
    embedding = random.uniform(-1, 1, (SLOTS, DIMENSION)) / DIMENSION
    weights = np.zeros((DIMENSION, len(languages)))
    bias = np.zeros(len(languages))
    epochs = max(1, round(EXAMPLES_SEEN / max(len(learned), 1)))
    steps = epochs * -(-len(learned) // BATCH)
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(learned))
        for first in range(0, len(order), BATCH):
            rate = RATE * (1 - step / steps)
            step += 1
            batch = [learned[k] for k in order[first : first + BATCH]]
            labels = np.array([label for label, _ in batch])
            sizes = np.array([len(slots) for _, slots in batch])
            slots = np.concatenate([slots for _, slots in batch])
            owner = np.repeat(np.arange(len(batch)), sizes)
            starts = np.cumsum(sizes) - sizes
            mean = np.add.reduceat(embedding[slots], starts, axis=0) / sizes[:, None]
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(batch)), labels] -= 1
            back = error @ weights.T / sizes[:, None]
            weights -= rate * mean.T @ error / len(batch) * 4
            bias -= rate * error.mean(axis=0)
            # Each n-gram takes its share of the text's gradient, as its share of the mean.
            np.subtract.at(embedding, slots, rate * 4 * back[owner])
    model = LanguageModel(languages, embedding @ weights, bias)
    # Labels can be wrong, so an n-gram of few fragments is not yet one of their language.
    holders = np.zeros((len(languages), SLOTS), np.int64)
    for label, slots in learned:
        holders[label, np.unique(slots)] += 1
    sizes = np.bincount([label for label, _ in learned], minlength=len(languages))
    slots_of = holders > np.maximum(1, RARE_SHARE * sizes)[:, None]
    if held_back:
        model.known_slots = slots_of.any(axis=0)
        model.least_known = _least_known(slots_of, held_back, held_texts, random)
    return calibrate(model, held_back or learned)


def _least_known(
    slots_of: np.ndarray, held_back: list[tuple[int, np.ndarray]], texts: list[str],
    random: np.random.Generator,
) -> float:
    """A share of known n-grams between that of good fragments and that of strange ones.

    All but one good fragment in 200 lie above it, however alike the languages are.
    """
    times_known = slots_of.sum(axis=0)
    good, strange = [], []
    for (label, slots), text in zip(held_back, texts):
        good.append(known_share(times_known[slots] > 0))
        if len(slots_of) > 1:
            strange.append(known_share(times_known[slots] > slots_of[label, slots]))
        shuffled = "".join(random.permutation(list(text)))
        mixed = ngram_slots(np.frombuffer(shuffled.encode("utf-8"), np.uint8))
        strange.append(known_share(times_known[mixed] > 0))
    lowest = float(np.quantile(good, 0.005))
    return min(lowest, (lowest + float(np.quantile(strange, 0.95))) / 2)


def calibrate(model: LanguageModel, examples: list[tuple[int, np.ndarray]]) -> LanguageModel:
    """Choose the temperature of least log loss, and the score that good texts exceed.

    A text is rejected below half the score that all but one in a thousand correctly
    recognised fragments reach, so never above 0.5.
    """
    labels = np.array([label for label, _ in examples])
    scores = np.array(
        [model.slot_scores[slots].mean(axis=0) + model.bias for _, slots in examples]
    )
    losses = {}
    for temperature in np.geomspace(0.05, 5, 40):
        right = _softmax(scores / temperature)[np.arange(len(labels)), labels]
        losses[temperature] = -np.log(np.maximum(right, 1e-12)).mean()
    model.temperature = float(min(losses, key=losses.get))
    probabilities = _softmax(scores / model.temperature)
    top = probabilities.max(axis=1)[probabilities.argmax(axis=1) == labels]
    if len(top):
        model.least_score = float(np.quantile(top, 0.001) / 2)
    return model


def best_language(model: LanguageModel, data: np.ndarray) -> tuple[str, float, float]:
    """A UTF-8 text's most likely language, its probability and how known the text is.

    Without letters that is ``und``, 0 and 0.
    """
    text = data.tobytes().decode("utf-8", "ignore")
    if not model.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, 0.0
    chances, known = model.read(data)
    best = int(chances.argmax())
    return model.languages[best], float(chances[best]), known


def accepts(model: LanguageModel, language: str, score: float, known: float = 1.0) -> bool:
    """Whether a prediction is sure enough to call the text one in a known language."""
    return language != UNDETERMINED and score >= model.least_score and known >= model.least_known


def identify(
    documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and
    ``accepted``. A null text, or one without any letter, is ``und`` with score 0. A text
    is accepted when its score and its share of known n-grams reach the model's bounds.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [best_language(model, data) for data in text_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([language for language, _, _ in found], pa.string()),
                    pa.array([score for _, score, _ in found], pa.float64()),
                    pa.array([accepts(model, *prediction) for prediction in found], pa.bool_()),
                ],
                ["doc_id", "lang_pred", "score", "accepted"],
            )

    texts = documents.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    )
    return texts.mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double, accepted boolean"
    )


def keep_known_languages(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """The rows whose text the model accepts, with all their columns."""
    place = documents.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [best_language(model, data) for data in text_bytes(batch.column(place))]
            yield batch.filter(pa.array([accepts(model, *prediction) for prediction in found], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
