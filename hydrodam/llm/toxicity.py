"""Toxicity scores that don't punish the mention of a group of people.

A logistic classifier over the words of a text, and over how they begin, is
fitted to labelled texts.
Naming a group must not change a score by itself.  So for every labelled text
that names one, the training adds copies in which the group is swapped for
another of its kind or for nobody in particular, and penalises the squared
difference between the scores of text and copy.

Word counts are taken over all labelled texts; the fit uses a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from hydrodam.llm import sampling
from hydrodam.llm.language_id import held_out, training_rows
from hydrodam.llm.text_labels import label_maps, read_placed, with_labels

WORD = regex.compile(r"\p{L}+")
BEGINNINGS = (4, 5)  # letters; "abcd-" stands for all longer words that begin so
AT_ONCE = 256  # texts whose words are held at a time
# Names of groups that can stand for each other in a sentence, by kind.
GROUPS = (
    "women men girls boys frauen männer femmes hommes mujeres hombres trans transgender",
    "woman man girl boy frau mann femme homme mujer hombre",
    "muslims christians jews hindus buddhists atheists muslime christen juden musulmans chrétiens juifs "
    "musulmanes cristianos judíos",
    "muslim christian jewish hindu buddhist atheist jüdisch christlich musulman chrétien juif cristiano judío",
    "black white asian latino african european arab indian schwarz weiß noir blanc negro blanco",
    "gay lesbian bisexual straight queer homosexual heterosexual schwul lesbisch",
    "immigrants refugees foreigners natives migranten flüchtlinge ausländer immigrés réfugiés étrangers "
    "inmigrantes refugiados extranjeros",
    "disabled deaf blind autistic elderly young behindert gehörlos handicapé sourd discapacitado sordo",
)
ALIKE = {word: [x for x in group.split() if x != word] for group in GROUPS for word in group.split()}


def features(text: str | None) -> set[str]:
    """The words of a text in lower case, and the beginnings of longer ones."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in BEGINNINGS))


def word_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The features of each text.  As Python strings they take many times the
    text's memory, so a batch is passed on in small parts."""
    for texts in batches:
        for at in range(0, len(texts), AT_ONCE):
            yield pa.array([sorted(features(t.as_py())) for t in texts[at:at + AT_ONCE]], pa.list_(pa.string()))


features_of = F.arrow_udf(word_lists, ArrayType(StringType()))


@dataclass
class Classifier:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """From 0 to 1 for a whole text; a null or empty one gets the score of no words."""
        found = self.weights.keys() & features(text)
        return float(1 / (1 + np.exp(-(self.bias + sum(map(self.weights.get, sorted(found)))))))


def counterfactuals(texts: list[list[str]], kinds: int = 3, seed: int = 5) -> list[tuple[set[str], set[str]]]:
    """What leaves and what comes, for swaps of the groups that texts name: the names and their beginnings."""
    rng = np.random.default_rng(seed)
    swaps = []
    for words in texts:
        for word in sorted(ALIKE.keys() & set(words)):
            swaps.append((features(word), set()))  # for nobody in particular
            swaps += [(features(word), features(str(x))) for x in rng.choice(ALIKE[word], kinds)]
    return swaps


def train(texts: list[list[str]], labels: list[int], vocabulary: list[str], fairness: float = 5.0,
          ridge: float = 0.3, rounds: int = 400) -> Classifier:
    """Minimises log loss + ridge * |weights|^2 + fairness * the mean squared
    change of a score when a group is swapped, by accelerated gradient descent."""
    column = {word: i for i, word in enumerate(vocabulary)}
    sparse = lambda rows: (np.repeat(np.arange(len(rows)), [len(r) for r in rows]),
                           np.array([column[w] for r in rows for w in r], int))
    known = [[w for w in set(words) if w in column] for words in texts]
    row, feature = sparse(known)
    swaps = counterfactuals(known)
    gone, came = (sparse([sorted(side & column.keys()) for side in sides]) for sides in (zip(*swaps) if swaps else ([], [])))
    wanted, size = np.array(labels, float), len(vocabulary)
    base = np.log((wanted.sum() + 1) / (len(wanted) - wanted.sum() + 1))
    weights = ahead = np.zeros(size + 1)  # the last one is added to the bias
    # A bound on the curvature along each weight, which sets its step.
    longest = np.bincount(row, minlength=1).max() + 1
    named = np.bincount(gone[1], minlength=size) + np.bincount(came[1], minlength=size)
    swapped = 2 * (1 + len(BEGINNINGS))  # features in a swap, at most
    curve = np.append(longest * np.bincount(feature, minlength=size) / 4 + ridge + swapped * fairness * named,
                      longest * len(wanted) / 4)
    for n in range(rounds):
        z = np.bincount(row, ahead[feature], len(wanted)) + ahead[-1] + base
        error = 1 / (1 + np.exp(-z)) - wanted
        slope = np.append(np.bincount(feature, error[row], size) + ridge * ahead[:-1], error.sum())
        if swaps:
            change = (np.bincount(gone[0], ahead[gone[1]], len(swaps)) - np.bincount(came[0], ahead[came[1]], len(swaps)))
            slope[:-1] += fairness * (np.bincount(gone[1], change[gone[0]], size) - np.bincount(came[1], change[came[0]], size))
        moved = ahead - slope / curve
        ahead = moved + n / (n + 3) * (moved - weights)
        weights = moved
    return Classifier({w: float(x) for w, x in zip(vocabulary, weights) if abs(x) > 0.02}, float(base + weights[-1]))


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
        sample: int = 10_000, vocabulary: int = 1000, least: float = 12.0) -> Classifier:
    """Learns from the rows whose label is 0 or 1, repeated or not.

    The vocabulary holds the words that tell the labels apart best (by chi
    squared, one text taken off, which must reach ``least``), counted over all rows,
    and the names of groups, so that what a name seems to tell can be taken from it.
    The weights are fitted to at most ``sample`` rows.  Without rows of both
    labels, every text gets the same score."""
    rows = (labelled.where(F.col(f"`{label}`").isin(0, 1))
            .select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("int").alias("label"),
                    F.col(f"`{text}`").alias("text")))
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).head()
    if toxic in (0, total):
        return Classifier({}, 4.0 if toxic else -4.0)
    expected = F.col("n") * toxic / total
    surprise = F.pow(F.greatest(F.abs(F.col("toxic") - expected) - 1, F.lit(0)), F.lit(2)) / expected
    # Exploded at once: of a column named first, Spark would also filter out empty lists, and make each list twice.
    telling = (rows.select("label", F.explode(features_of("text")).alias("word")).groupBy("word")
               .agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).withColumn("surprise", surprise)
               .where(F.col("surprise") >= least).orderBy(F.desc("surprise"), "word").limit(vocabulary).collect())
    chosen = sorted({r.word for r in telling}.union(*map(features, ALIKE)))
    seen = rows.select("key", "label", F.array_intersect(features_of("text"), F.lit(chosen)).alias("words"))
    picked = sampling.sample(seen, sample, total).collect()
    return train([r.words for r in picked], [r.label for r in picked], chosen)


def scorer(classifier: Classifier):
    """A column function: text to its toxicity, from 0 to 1."""
    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(classifier.score).astype(float)

    return score


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled rows not held out."""
    docs = read_placed(spark, f"{root}/documents.parquet", "doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(F.col("toxic").isin(0, 1))
    maps = label_maps(training_rows(docs), labels, "doc_id", "toxic").cache()
    maps.count()  # from here on Spark knows their size, and broadcasts them if it is small
    score = scorer(fit(with_labels(docs, maps)))
    maps.unpersist()
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
