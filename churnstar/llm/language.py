"""Language identification by character models.

Each language has an interpolated Kneser-Ney model over the letters of words.
A text goes to the language under which its letters cost the fewest bits on
average.  Texts that cost far more than the language's own texts do are
rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnstar.llm import arrays
from churnstar.llm.lexicon import Lexicon

ORDER = 4
SAMPLE_ROWS = 2000  # labelled texts per language that a model is fitted on, about
UNLIKE = 0.45        # of the way from ordinary text to the same text read backwards, a text is foreign
TRUSTED = 100        # held-out texts that bring the limit half of the way there
STEADY = 500         # letters beyond which a text's average cost gets no steadier
NO_LANGUAGE = "und"
START, END = "\x02", "\x03"
WORDS = r"\p{L}+"
_POWERS = np.array([pow(0x9E3779B97F4A7C15, n, 2**64) for n in range(ORDER)], np.uint64)


def _names(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """Hashes of the n-grams that end at each position, for n = 0 to ``order``."""
    names = [np.zeros(len(codes), np.uint64)]
    for n in range(order):
        shifted = np.concatenate([np.zeros(n, np.uint64), codes[:len(codes) - n]])
        names.append(names[-1] + arrays.mix(shifted + np.uint64(1)) * _POWERS[n])
    return names


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


@dataclass
class LanguageModels:
    """Probabilities of n-grams in all languages, in arrays sorted by hash."""

    languages: list[str]
    grams: list[np.ndarray] = field(default_factory=list)       # per order, from 1
    chances: list[np.ndarray] = field(default_factory=list)     # one column per language
    contexts: list[np.ndarray] = field(default_factory=list)
    left_over: list[np.ndarray] = field(default_factory=list)   # weight of the next lower order
    unknown: float = 1e-5
    usual: np.ndarray | None = None   # mean cost per letter of a language's own texts
    limit: np.ndarray | None = None   # largest accepted excess over it, times the root of the letters

    @classmethod
    def fit(cls, counts: dict[tuple[str, str], int]) -> "LanguageModels":
        """``counts`` holds the occurrences of each (language, n-gram of the top order)."""
        models = cls(sorted({language for language, _ in counts}))
        column = {language: i for i, language in enumerate(models.languages)}
        tables = [Counter(counts)]
        for _ in range(ORDER - 1):  # lower orders count the distinct letters before an n-gram
            tables.append(Counter((language, gram[1:]) for language, gram in tables[-1]))
        letters = {gram for _, gram in tables[-1]}
        models.unknown = 1 / (len(letters) + 1)
        lower, lower_at = np.full((1, len(column)), models.unknown), {"": 0}
        for order, table in enumerate(reversed(tables), 1):
            at = {gram: i for i, gram in enumerate(sorted({gram for _, gram in table}))}
            heads = {head: i for i, head in enumerate(sorted({gram[:-1] for gram in at}))}
            seen = np.zeros((len(at), len(column)))
            for (language, gram), n in table.items():
                seen[at[gram], column[language]] = n
            once, twice = (seen == 1).sum(0), (seen == 2).sum(0)
            discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.95)
            head = np.array([heads[gram[:-1]] for gram in at], np.int64)
            total, kinds = np.zeros((2, len(heads), len(column)))
            np.add.at(total, head, seen)
            np.add.at(kinds, head, seen > 0)
            rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            below = lower[[lower_at.get(gram[1:], 0) for gram in at]]
            chance = np.maximum(seen - discount, 0) / np.maximum(total, 1)[head] + rest[head] * below
            for grams, values, keys, size in ((at, chance, models.grams, order), (heads, rest, models.contexts, order - 1)):
                names = np.array([_names(_codes(g), size)[size][-1] if g else 0 for g in grams], np.uint64)
                by_name = np.argsort(names)
                keys.append(names[by_name])
                (models.chances if keys is models.grams else models.left_over).append(values[by_name])
            lower, lower_at = chance, at
        return models

    def score_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits that each word costs in each language, flat, and the number of languages."""
        text = "".join(START * (ORDER - 1) + w + END for w in words)
        names = _names(_codes(text), ORDER)
        sizes = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(sizes + ORDER)
        at = arrays.ranges(ends - sizes - 1, sizes + 1)
        chance = np.full((len(at), len(self.languages)), self.unknown)
        weight = np.ones_like(chance)
        live = np.arange(len(at))
        for order in range(ORDER, 0, -1):
            wanted = names[order][at[live]]
            found = np.minimum(np.searchsorted(self.grams[order - 1], wanted), len(self.grams[order - 1]) - 1)
            hit = self.grams[order - 1][found] == wanted
            chance[live[hit]] = self.chances[order - 1][found[hit]]
            live = live[~hit]
            if not len(live):
                break
            heads = names[order - 1][at[live] - 1]
            found = np.minimum(np.searchsorted(self.contexts[order - 1], heads), len(self.contexts[order - 1]) - 1)
            known = self.contexts[order - 1][found] == heads
            weight[live[known]] *= self.left_over[order - 1][found[known]]
        bits = np.add.reduceat(-np.log2(chance * weight), np.cumsum(sizes + 1) - sizes - 1, axis=0)
        return bits.ravel(), np.full(len(words), len(self.languages))

    def judge(self, texts: pa.Array, lexicon: Lexicon, words) -> dict[str, pa.Array]:
        n, width = len(texts), len(self.languages)
        cost, letters = np.zeros((n, width)), np.zeros(n)
        for first, _, offsets in arrays.parts(texts) if width else ():
            docs = [words((t or "").lower()) for t in texts.slice(first, len(offsets) - 1).to_pylist()]
            number = lexicon.numbers(w for d in docs for w in d)
            if len(number):
                ends = np.cumsum([len(d) for d in docs])
                bits = lexicon.values.reshape(-1, width)[number]
                sums = np.concatenate([np.zeros((1, width)), np.cumsum(bits, axis=0)])
                cost[first:first + len(docs)] = np.diff(sums[ends], axis=0, prepend=np.zeros((1, width)))
                letters[first:first + len(docs)] = [sum(map(len, d)) + len(d) for d in docs]
        cost /= np.maximum(letters, 1)[:, None]
        best = cost.argmin(1) if width else np.zeros(n, np.int64)
        none = (letters == 0) | (width == 0)
        lead = np.take_along_axis(cost, best[:, None], 1)[:, 0] if width else np.zeros(n)
        score = 1 / np.maximum(np.exp2((lead[:, None] - cost) * np.sqrt(letters)[:, None]).sum(1), 1)
        accepted = ~none
        if self.usual is not None and width:
            accepted &= (lead - self.usual[best]) * np.sqrt(np.minimum(letters, STEADY)) <= self.limit[best]
        names = np.array([*self.languages, NO_LANGUAGE], object)
        return {"lang_pred": pa.array(names[np.where(none, width, best)], pa.string()),
                "score": pa.array(np.where(none, 0.0, score)), "cost": pa.array(np.where(none, 0.0, lead)),
                "letters": pa.array(letters.astype(np.int64)), "accepted": pa.array(accepted)}


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = regex.compile(WORDS)
    counts: Counter = Counter()
    for batch in batches:
        met: dict[str, Counter] = {}
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            met.setdefault(language, Counter()).update(words.findall(text.lower()))
        for language, found in met.items():
            for word, n in found.items():
                padded = START * (ORDER - 1) + word + END
                for i in range(len(word) + 1):
                    counts[language, padded[i:i + ORDER]] += n
    if counts:
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in counts]), pa.array([k[1] for k in counts]), pa.array(list(counts.values()), pa.int64())],
            names=["language", "gram", "n"])


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang",
                  rows: int = SAMPLE_ROWS) -> LanguageModels:
    """Fit one model per value of ``language`` on about ``rows`` of its texts, or all if fewer.

    Rows are drawn with a fixed seed, and whole texts are read.  Spark
    counts the n-grams; the driver receives their table, which the sample bounds.
    A fifth of the sample is not fitted on and sets what a text may cost: twice the largest excess seen there, or, if that
    is more, up to ``UNLIKE`` of what these texts cost more when they are read backwards, the nearer to it the more texts they are.
    So with many texts no single odd one decides whether ordinary ones are foreign.  Rows whose text or language is null are ignored.
    """
    pairs = labelled.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text")).dropna()
    sizes = {r["language"]: r["count"] for r in pairs.groupBy("language").count().collect()}
    if not sizes:
        return LanguageModels([])
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows / n))])
    sample = pairs.withColumn("place", F.rand(17) / share[F.col("language")]).where("place < 1")
    fitted = sample.where("place < 0.8").select("language", "text")
    grams = arrays.map_batches(fitted, _count_grams, "language string, gram string, n long")
    models = LanguageModels.fit({(r["language"], r["gram"]): r["n"]
                                 for r in grams.groupBy("language", "gram").agg(F.sum("n").alias("n")).collect()})
    held = sample.where("place >= 0.8").select("language", "text")
    judged = identify_languages(held, models).where("letters > 0 AND lang_pred = row.language")
    width = len(models.languages)
    usual = {r["lang_pred"]: r["m"] for r in judged.groupBy("lang_pred").agg(F.avg("cost").alias("m")).collect()}
    if usual:
        mean = F.create_map(*[F.lit(x) for kv in usual.items() for x in kv])[F.col("lang_pred")]
        excess = {r["lang_pred"]: r["m"] for r in judged.groupBy("lang_pred").agg(
            F.max((F.col("cost") - mean) * F.sqrt(F.least("letters", F.lit(STEADY)))).alias("m")).collect()}
        backwards = identify_languages(held.select("language", F.reverse("text").alias("text")), models).where("letters > 0")
        unlike = {r["language"]: UNLIKE * (r["m"] - usual.get(r["language"], np.inf)) * STEADY**0.5 * r["n"] / (r["n"] + TRUSTED)
                  for r in backwards.groupBy("row.language").agg(F.median("cost").alias("m"), F.count("*").alias("n")).collect()}
        models.usual = np.array([usual.get(k, np.inf) for k in models.languages]).reshape(width)
        models.limit = np.array([max(2 * excess.get(k, 0), 2.0, unlike.get(k, 0)) for k in models.languages])
    return models


def identify_languages(docs: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """``row`` (the document's columns), ``lang_pred``, ``score``, ``cost``, ``letters``, ``accepted``.

    ``cost`` is the lowest cross-entropy, in bits per letter; the end of a word counts as
    a letter.  ``score`` is the share of that language's likelihood, tempered by length.
    A text that is null or has no letters is ``und`` with score 0 and not accepted; so is every text
    if no language was learned.  Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def compute():
        lexicon, words = Lexicon(shared.value.score_words), regex.compile(WORDS).findall
        return lambda texts: shared.value.judge(texts, lexicon, words)

    return arrays.add_columns(
        docs, text, "lang_pred string, score double, cost double, letters long, accepted boolean", compute)
