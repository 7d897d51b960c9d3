"""Language identification in two steps: the language family, then the language.

Texts are profiles of letter pairs and triples. One-versus-one linear support
vector machines first choose the family, then separate the related languages of
that family. Models are trained with Spark on a bounded sample per language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS = 2048
ROUNDS = 10  # of training; the hinge loss gains little and slows down much after them

# Language families by ISO 639-1 code. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is fy lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "celtic": "ga gd cy br",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk ky uz tk",
    "indic": "hi bn mr ne pa gu ur",
    "iranian": "fa ps ku tg",
    "semitic": "ar he mt am",
    "malay": "id ms jv su tl",
}


def family_of(language: str) -> str:
    code = language.lower().replace("_", "-").split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), language)


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_profile(text: str | None) -> np.ndarray | None:
    """Unit vector of hashed letter pairs and triples of a whole text; None without a letter.

    Case is ignored; anything between letters counts as one space.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, 32)
    codes = codes[letter | np.append(True, letter[:-1])]
    codes = np.concatenate(([32], codes, [32])).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    triples = (pairs[:-1] ^ np.uint32(0x5BD1E995)) * np.uint32(0x85EBCA6B) + codes[2:]
    slots = (np.concatenate((pairs, triples)) * np.uint32(0xC2B2AE35)) >> np.uint32(32 - int(math.log2(DIMENSIONS)))
    counts = np.sqrt(np.bincount(slots, minlength=DIMENSIONS))
    return counts / np.linalg.norm(counts)


def has_letter(text: Column) -> Column:
    """Whether a text has a letter, as ``letter_profile`` understands it; false for NULL."""

    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)

    return found(text)


@dataclass(frozen=True)
class Choice:
    """One-versus-one machines that pick one of ``names``; row i of ``weights`` compares ``pairs[i]``."""

    names: tuple[str, ...]
    pairs: tuple[tuple[int, int], ...]
    weights: np.ndarray
    offsets: np.ndarray

    def pick(self, profile: np.ndarray) -> tuple[str, float]:
        """The name with the most wins (ties: the larger margins) and how sure it is, 0 to 1."""
        if len(self.names) == 1:
            return self.names[0], 1.0
        margins = self.weights @ profile + self.offsets
        wins, sums, least = np.zeros(len(self.names)), np.zeros(len(self.names)), np.full(len(self.names), np.inf)
        for (a, b), margin in zip(self.pairs, margins):
            wins[b if margin > 0 else a] += 1
            for at, value in ((b, margin), (a, -margin)):
                sums[at] += value
                least[at] = min(least[at], value)
        best = max(range(len(self.names)), key=lambda i: (wins[i], sums[i], -i))
        return self.names[best], 1 / (1 + math.exp(-2 * max(-50.0, min(50.0, least[best]))))


@dataclass(frozen=True)
class LanguageModel:
    family: Choice
    languages: dict[str, Choice]

    def predict(self, text: str | None) -> tuple[str, float]:
        profile = letter_profile(text)
        if profile is None or not self.languages:
            return UNKNOWN, 0.0
        family, sure = self.family.pick(profile)
        language, surer = self.languages[family].pick(profile)
        return language, sure * surer


def _train(sample: DataFrame, column: str, names: list[str]) -> Choice:
    pairs, weights, offsets = [], [], []
    for a, b in combinations(range(len(names)), 2):
        rows = (sample.where(F.col(column).isin(names[a], names[b]))
                .select("features", (F.col(column) == names[b]).cast("double").alias("label")))
        model = LinearSVC(maxIter=ROUNDS, regParam=1e-3, standardization=False).fit(rows)
        pairs.append((a, b))
        weights.append(model.coefficients.toArray())
        offsets.append(model.intercept)
    return Choice(tuple(names), tuple(pairs), np.array(weights).reshape(len(pairs), DIMENSIONS), np.array(offsets))


def train_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    rows_per_language: int = 400) -> LanguageModel:
    """Train on about ``rows_per_language`` different texts of each language of ``labelled``.

    The texts are chosen by their hashes, so reruns agree. Copies of a text count
    once, so frequent ones can't crowd out a language. Rows without a language or a
    letter teach nothing; without any usable row every prediction is ``und``.
    """
    rows = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .withColumn("draw", F.xxhash64("text", F.lit("language sample"))))
    counts = {r["lang"]: r["count"] for r in rows.select("lang", "draw").distinct().groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(Choice((), (), np.zeros((0, DIMENSIONS)), np.zeros(0)), {})
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, rows_per_language / n))])
    chance = F.pmod("draw", F.lit(1 << 20)) / (1 << 20)

    @F.pandas_udf("array<double>")
    def profile(texts: pd.Series) -> pd.Series:
        return texts.map(letter_profile)

    sample = (rows.where(chance < shares[F.col("lang")]).dropDuplicates(["lang", "draw"])
              .select("lang", profile.asNondeterministic()("text").alias("profile")).where("profile IS NOT NULL")
              .checkpoint())
    known = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    families: dict[str, list[str]] = {}
    for language in known:
        families.setdefault(family_of(language), []).append(language)
    family = F.create_map(*[F.lit(x) for lang in known for x in (lang, family_of(lang))])[F.col("lang")] if known \
        else F.lit(None).cast("string")
    sample = sample.select("lang", family.alias("family"), array_to_vector("profile").alias("features")).coalesce(4)
    return LanguageModel(_train(sample, "family", sorted(families)),
                         {name: _train(sample, "lang", languages) for name, languages in families.items()})


def language_column(text: Column, model: LanguageModel) -> Column:
    """Struct ``lang_pred, score`` of a text column. NULL texts and texts without a letter are ``und``, score 0."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict.asNondeterministic()(text)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``<id_col>, lang_pred, score`` for every row; repeated rows stay, other columns are ignored."""
    return (docs.select(id_col, language_column(F.col(text_col), model).alias("found"))
            .select(id_col, "found.lang_pred", "found.score"))
