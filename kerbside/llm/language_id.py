"""Language of a text from its character n-grams.

A sparse multinomial logistic regression on TF-IDF weights of hashed character
n-grams. Document frequencies cover every training text. The weights are
learned by follow-the-regularised-leader with an elastic-net penalty from a
bounded sample, and a temperature fitted on a part of the sample kept apart
makes the scores probabilities.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.common import read_documents
from kerbside.session import ship_package

LONGEST_GRAM = 3
FEATURE_BITS = 15
# At most about this many labelled texts, spread evenly over the languages, fit the weights.
SAMPLE_TEXTS = 4000
EPOCHS = 3
RATE, SMOOTHING, L1, L2 = 2.0, 1.0, 1e-4, 1e-4
UNKNOWN = "und"
STRETCH = 1 << 18


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of up to LONGEST_GRAM characters occurs."""
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    text = text.lower()
    for low in range(0, len(text), STRETCH):
        codes = np.frombuffer(text[low : low + STRETCH + LONGEST_GRAM - 1].encode("utf-32-le", "surrogatepass"), "<u4")
        gram = np.zeros(min(len(codes), STRETCH), np.uint32)
        for n in range(LONGEST_GRAM):
            gram = gram[: len(codes) - n] * np.uint32(0x01000193) + codes[n : n + len(gram[: len(codes) - n])] + np.uint32(1)
            slots = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)
            counts += np.bincount(slots, minlength=1 << FEATURE_BITS)
    return counts


def weighted(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features in use and their TF-IDF weights, of length one."""
    used = np.flatnonzero(counts)
    values = counts[used] * idf[used]
    return used, values / max(float(np.sqrt(values @ values)), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int) -> np.ndarray:
    """Class weights by follow-the-regularised-leader, one text at a time."""
    gathered, squares = np.zeros((2, n_classes, 1 << FEATURE_BITS))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((SMOOTHING + np.sqrt(n)) / RATE + L2))

    for _ in range(EPOCHS):
        for used, values, label in rows:
            z, n = gathered[:, used], squares[:, used]
            now = weights(z, n)
            error = _softmax(now @ values)
            error[label] -= 1
            slope = error[:, None] * values
            more = n + slope**2
            gathered[:, used] = z + slope - (np.sqrt(more) - np.sqrt(n)) / RATE * now
            squares[:, used] = more
    return weights(gathered, squares).astype(np.float32)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """Divisor of the scores under which ``labels`` are most likely.

    Labels count as wrong with a small chance that shrinks as they grow in
    number, so texts that are all told apart don't make every score certain.
    """
    n, classes = scores.shape
    wanted = np.full((n, classes), 1 / (n + 2) / max(classes - 1, 1))
    wanted[np.arange(n), labels] = 1 - 1 / (n + 2)
    choices = np.geomspace(0.02, 20, 200)
    loss = [-(wanted * np.log(np.maximum(_softmax(scores / t), 1e-300))).sum() for t in choices]
    return float(choices[int(np.argmin(loss))])


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(1 << FEATURE_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found += gram_counts(text) > 0
        used = np.flatnonzero(found)
        yield pd.DataFrame({"feature": used, "n": found[used]})

    sums = texts.select("text").mapInPandas(rows, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(1 << FEATURE_BITS)
    found[sums["feature"]] = sums["n"]
    return found


def fit_language_model(labelled: DataFrame) -> dict | None:
    """Model for the languages of ``labelled`` (text, lang); None without any.

    Rows without text or language teach nothing. The sample is chosen by a hash
    of the text, so it doesn't depend on the order of rows.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    idf = (np.log((1 + sum(counts.values())) / (1 + _document_frequencies(labelled))) + 1).astype(np.float32)
    share = F.element_at(F.create_map(*(F.lit(x) for k in languages for x in (k, SAMPLE_TEXTS / len(languages) / counts[k]))), F.col("lang"))
    draw = F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1 << 30)) / float(1 << 30)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [weighted(gram_counts(t), idf) for t in batch["text"]]
            yield pd.DataFrame({"draw": batch["draw"], "lang": batch["lang"], "x": [pickle.dumps((u.astype(np.int32), v.astype(np.float32))) for u, v in pairs]})

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["draw", "lang"])
        order = np.random.default_rng(7).permutation(len(rows))
        known = [(*pickle.loads(x), languages.index(k)) for x, k in zip(rows["x"].iloc[order], rows["lang"].iloc[order])]
        apart = known[:: 5] if len(known) >= 10 * len(languages) else known
        weights = fit_weights([r for k, r in enumerate(known) if apart is known or k % 5], len(languages))
        scores = np.array([weights[:, u] @ v for u, v, _ in apart])
        temperature = fit_temperature(scores, np.array([r[2] for r in apart]))
        return pd.DataFrame({"model": [pickle.dumps((weights, temperature))]})

    sample = labelled.withColumn("draw", draw).where(F.col("draw") < share).mapInPandas(features, "draw double, lang string, x binary")
    fitted = sample.withColumn("model", F.lit(0)).groupBy("model").applyInPandas(fit, "model binary").collect()
    if not fitted:
        return None
    weights, temperature = pickle.loads(fitted[0]["model"])
    return {"languages": languages, "idf": idf, "weights": weights, "temperature": temperature}


def language_of(model: dict | None) -> Callable[[str], Column]:
    """Function from a text column to a struct (lang_pred, score).

    A text that is null or has no letter gets ``und`` and score 0, and so does
    every text without a model."""

    def one(text: str | None) -> tuple[str, float]:
        if model is None or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        used, values = weighted(gram_counts(text), model["idf"])
        chances = _softmax((model["weights"][:, used] @ values).astype(float) / model["temperature"])
        return model["languages"][int(chances.argmax())], float(chances.max())

    @F.pandas_udf("lang_pred string, score double")
    def found(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(one, texts)), columns=["lang_pred", "score"])

    return found


def predict_language(docs: DataFrame, model: dict | None) -> DataFrame:
    """``docs`` with lang_pred and score, the probability of that language (see
    ``language_of``). Existing columns of these names are replaced, all others
    stay as they are."""
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    kept = [F.col(f"`{c}`") for c in docs.columns]
    return docs.select(*kept, language_of(model)("text").alias("found")).select(*kept, "found.*")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by id; also a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one in five is kept from training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = predict_language(docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
