"""Tell the languages of each text, as a mixture.

A model holds how likely each letter trigram is in each language.  A text's
words then have a likelihood in each language, and expectation-maximisation
estimates which share of the words each language has.  Languages join a text's
set one by one, as long as the likelihood gains more than the added parameter
costs (the Bayesian information criterion).
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardline.llm.common import field, map_batches

BUCKETS = 1 << 16
SAMPLE = 4000       # labelled texts learnt from, in each language
ROUNDS = 12
LETTERS = 1 << 20   # letters that are scored at a time
UNKNOWN = "und"

_WORD = re.compile(r"[^\W\d_]+")


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # log likelihood by trigram bucket and language; the last row, for gaps, is zero


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case; none if there is no letter."""
    words = _WORD.findall((text or "").lower())
    return words if any(c.isalpha() for w in words for c in w) else []


def with_letters(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text has a letter, which are those that :func:`words_of` finds words in."""
    at = docs.columns.index(text_col)

    def work():
        def step(batch: pa.RecordBatch):
            yield batch.filter(pa.array([any(map(str.isalpha, x.as_py() or "")) for x in batch.column(at)], pa.bool_()))
        return step

    return map_batches(docs, T.StructType([field(docs, c) for c in docs.columns]), work)


def trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram around each letter, with gaps between words; and where words start."""
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), "<u4")
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA6B) ^ codes[2:] * np.uint32(0xC2B2AE35)
    buckets = ((mixed ^ mixed >> 15) * np.uint32(0x2C1B3C6D) >> 16).astype(np.int64)
    gaps = codes[1:-1] == 32
    buckets[gaps] = BUCKETS
    return buckets, np.append(0, np.flatnonzero(gaps) + 1)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    sample: int = SAMPLE) -> Model:
    """Learn from up to about ``sample`` texts of each language, chosen by their hash.

    Rows without a label or text are left out.  The number of languages must be
    small enough for the driver to list them.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((BUCKETS + 1, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, sample / sizes[lang])])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches):
        total = {}
        for batch in batches:
            for lang, text in zip(*batch.columns):
                if words := words_of(text.as_py()):
                    counts = total.setdefault(lang.as_py(), np.zeros(BUCKETS + 1, np.int64))
                    counts += np.bincount(trigrams(words)[0], minlength=BUCKETS + 1)
        for lang, counts in total.items():
            seen = np.flatnonzero(counts[:BUCKETS])
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "bucket": seen, "n": counts[seen]})

    found = chosen.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.full((BUCKETS + 1, len(languages)), 0.1)
    column = np.array([languages.index(x) for x in found["lang"].to_pylist()], int)
    counts[found["bucket"].to_numpy(), column] += found["n"].to_numpy()
    scores = np.log(counts / counts.sum(0)).astype(np.float32)
    scores[BUCKETS] = 0
    return Model(languages, scores)


def mixtures(likely: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The share of each language in each text, from the log likelihood of words; texts begin at ``starts``."""
    sizes = np.diff(np.append(starts, len(likely)))
    text = np.repeat(np.arange(len(starts)), sizes)
    chance = np.exp(np.maximum(likely - likely.max(1, keepdims=True), -500))

    def fit(allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        shares = allowed / allowed.sum(1, keepdims=True)
        for _ in range(rounds):
            parts = chance * shares[text]
            parts /= parts.sum(1, keepdims=True)
            shares = np.add.reduceat(parts, starts) / sizes[:, None]
        return shares, np.add.reduceat(np.log((chance * shares[text]).sum(1)), starts)

    place = np.argsort(np.argsort(-fit(np.ones((len(starts), likely.shape[1])), ROUNDS)[0], kind="stable"))
    best, value = fit((place == 0).astype(float), 0)
    growing = np.ones(len(starts), bool)
    for size in range(2, likely.shape[1] + 1):
        shares, now = fit((place < size).astype(float), ROUNDS)
        now = now - (size - 1) * np.log(sizes + 1) / 2
        growing &= now > value
        if not growing.any():
            break
        best[growing], value[growing] = shares[growing], now[growing]
    return best


def _identified(texts: Sequence[str | None], model: Model) -> list[np.ndarray | None]:
    """Shares for each text, None for one without letters; scored in groups of about ``LETTERS``."""
    found: list[np.ndarray | None] = [None] * len(texts)
    group, parts, letters = [], [], 0
    for i, text in enumerate(texts):
        words = words_of(text) if model.languages else []
        if words:
            group.append(i)
            for at in range(0, len(words), LETTERS // 8):
                buckets, starts = trigrams(words[at:at + LETTERS // 8])
                parts.append((len(group) - 1, np.add.reduceat(model.scores[buckets], starts)))
            letters += len(text)
        if group and (letters > LETTERS or i == len(texts) - 1):
            sizes = np.bincount([g for g, _ in parts], [len(p) for _, p in parts]).astype(int)
            shares = mixtures(np.concatenate([p for _, p in parts]).astype(float), np.append(0, np.cumsum(sizes)[:-1]))
            for at, share in zip(group, shares):
                found[at] = share
            group, parts, letters = [], [], 0
    return found


def identify_languages(docs: DataFrame, model: Model, text_col: str = "text", keep: Sequence[str] = ("doc_id",),
                       out: str = "spoken") -> DataFrame:
    """The columns ``keep`` and ``out``, a struct of ``language``, ``score`` and ``shares``.

    ``language`` has the largest share of the words, and ``score`` is that share;
    ``shares`` lists every language of the text with its share, largest first.
    A text that is null or has no letter is ``und`` with score 0, as is every
    text where the model has no language.  A column of ``keep`` that is named
    ``out`` gives way.
    """
    keep = [c for c in keep if c != out]
    model_everywhere = docs.sparkSession.sparkContext.broadcast(model)
    arrow = pa.struct([("language", pa.string()), ("score", pa.float64()),
                       ("shares", pa.list_(pa.struct([("language", pa.string()), ("share", pa.float64())])))])

    def told(shares: np.ndarray | None, languages: list[str]) -> dict:
        if shares is None:
            return {"language": UNKNOWN, "score": 0.0, "shares": []}
        order = [i for i in np.argsort(-shares, kind="stable") if shares[i] > 0]
        return {"language": languages[order[0]], "score": min(1.0, float(shares[order[0]])),
                "shares": [{"language": languages[i], "share": float(shares[i])} for i in order]}

    def work():
        model = model_everywhere.value

        def step(batch: pa.RecordBatch):
            shares = _identified([x.as_py() for x in batch.column(len(keep))], model)
            spoken = pa.array([told(s, model.languages) for s in shares], arrow)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], spoken], [*keep, out])
        return step

    spoken = T.StructType([
        T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("shares", T.ArrayType(T.StructType([T.StructField("language", T.StringType()),
                                                          T.StructField("share", T.DoubleType())])))])
    schema = T.StructType([*(field(docs, c) for c in keep), T.StructField(out, spoken)])
    return map_batches(docs.select(*keep, F.col(text_col).alias(f"{out}_text")), schema, work)
