"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled texts. One holds the strings
that set toxic texts apart; the other holds the strings most like them that
ordinary texts have. A window of text that compresses better with the first
contains a toxic string as a whole. The savings of all windows, calibrated on labelled texts,
give the score.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.logistic import fit_logistic
from salesmart.llm.texts import map_texts

#: Bytes of a window, and by how many the next one overlaps it.
WINDOW, OVERLAP = 48, 10
GRAM = 5
#: Likelihood ratio from which a gram counts as a sign of toxic text; chance gives it to one in ten thousand.
EVIDENCE = 16.0
#: The ordinary dictionary takes strings up to so many times as frequent in toxic texts as in ordinary ones.
COMMON = 10
#: Begins every window and ends both dictionaries, so that each block holds a match and one more costs little.
PRIMER = bytes(range(200, 232))
#: Only matches of six bytes or more count, which chance rarely gives in so small a dictionary.
MATCHING = {"strategy": zstandard.STRATEGY_LAZY2, "min_match": 6, "search_log": 4}


def windows(text: bytes) -> list[bytes]:
    """Overlapping windows over the whole text, A-Z lower-cased; none for an empty text."""
    low = b" " + text.lower() + b" "
    return [low[i : i + WINDOW] for i in range(0, max(len(low) - OVERLAP, 1), WINDOW - OVERLAP)] if text else []


def _grams(text: str) -> set[str]:
    """All strings of GRAM characters that don't run from one word into the next."""
    return {g for i in range(len(text) - GRAM + 1) if " " not in (g := text[i : i + GRAM])[1:-1]}


def _evidence(inside: int, outside: int, toxic: int, ordinary: int) -> float:
    """Likelihood ratio (G squared) for a string being commoner in toxic texts; 0 if it isn't at least thrice as common."""
    share = (inside + outside) / (toxic + ordinary)
    if inside * ordinary < 3 * outside * toxic:
        return 0.0
    return 2 * sum(n * np.log(n / (share * of)) for n, of in ((inside, toxic), (outside, ordinary)) if n)


def marks(toxic: list[str], ordinary: list[str]) -> list[str]:
    """All strings that set toxic texts apart, the most frequent first.

    Kept are grams that are commoner in toxic texts than chance explains. The
    one found in the most toxic texts is extended both ways while one character
    nearly always comes next. It is then cut out of the texts, and the search
    goes on in the rest until no gram is left in four texts.
    """
    texts, own, found = list(toxic), [_grams(t) for t in toxic], []
    inside = Counter(g for grams in own for g in grams)
    inside = Counter({g: n for g, n in inside.items() if n >= 4})
    outside = Counter(g for t in ordinary for g in _grams(t) & inside.keys())
    clear = {g: e for g, n in inside.items() if (e := _evidence(n, outside[g], len(toxic), len(ordinary))) > EVIDENCE}
    own = [g & clear.keys() for g in own]
    counts = Counter(g for grams in own for g in grams)
    while counts and max(counts.values()) >= 4:
        gram = max(counts, key=lambda g: (counts[g], clear[g], g))
        holders = [i for i, grams in enumerate(own) if gram in grams]
        mark, whole = gram, "\n".join(texts[i] for i in holders)
        for after in (True, False):
            while len(mark) < 24:
                parts = whole.split(mark)
                near = Counter(p[0] for p in parts[1:] if p) if after else Counter(p[-1] for p in parts[:-1] if p)
                if not near or near.most_common(1)[0][1] < 0.8 * near.total() or near.most_common(1)[0][0] in "\0\n":
                    break
                mark = mark + near.most_common(1)[0][0] if after else near.most_common(1)[0][0] + mark
        found.append(mark)
        for i in holders:
            texts[i] = texts[i].replace(mark, "\0").replace(gram, "\0")
            counts.subtract(own[i])
            own[i] = {g for g in own[i] if g in texts[i]}
            counts.update(own[i])
    return found


def ordinary_parts(found: list[str], toxic: list[str], ordinary: list[str]) -> list[str]:
    """For each string, its longest beginning and ending that is at home in ordinary texts too."""
    own, other = "\n".join(toxic), "\n".join(ordinary)
    ratio = len(own) / max(len(other), 1)

    @cache
    def common(part: str) -> bool:
        return COMMON * ratio * other.count(part) >= own.count(part)

    parts = []
    for mark in found:
        sizes = range(1, len(mark))
        # Longer parts are rarer, so that the longest common one can be found by halving.
        begin = bisect_left(sizes, True, key=lambda n: not common(mark[:n]))
        end = bisect_left(sizes, True, key=lambda n: not common(mark[-n:]))
        parts.append(mark[:begin] + "\0" + mark[len(mark) - end :])
    return parts


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the weights that turn savings into a probability."""

    toxic: bytes
    ordinary: bytes
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Of each text's savings in bytes: the largest, the mean of the top three,
        and the share and the log number of windows that save more than a byte."""
        # The whole dictionary must stay within reach, however long.
        reach = max((len(self.toxic) + 2 * len(PRIMER) + WINDOW).bit_length(), 10)
        matching = zstandard.ZstdCompressionParameters(
            **MATCHING, window_log=reach, chain_log=reach, hash_log=reach, write_content_size=False, write_dict_id=False
        )
        own, other = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(d + PRIMER, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=matching,
            )
            for d in (self.toxic, self.ordinary)
        )
        out = np.zeros((len(texts), 4))
        for row, text in zip(out, texts, strict=True):
            if saved := [len(other.compress(w)) - len(own.compress(w)) for w in map(PRIMER.__add__, windows(text))]:
                top, clear = sorted(saved)[-3:], sum(s > 1 for s in saved)
                row[:] = top[-1], sum(top) / 3, clear / len(saved), np.log1p(clear)
        return out

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of being toxic."""
        x = (self.features(texts) - self.mean) / self.scale
        return 1 / (1 + np.exp(-np.clip(np.column_stack((np.ones(len(x)), x)) @ self.weights, -30, 30)))


def fit(toxic: list[str], ordinary: list[str], toxic_share: float) -> ToxicityModel:
    """Train both dictionaries and the calibration; ``toxic_share`` is that among all labelled texts.

    Without texts of either class every score is that share.
    """
    share = min(max(toxic_share, 1e-4), 1 - 1e-4)
    base_odds = np.log(share / (1 - share))
    if not toxic or not ordinary:
        return ToxicityModel(b"", b"", np.zeros(4), np.ones(4), np.array([base_odds, 0, 0, 0, 0]))
    toxic, ordinary = [t.lower() for t in toxic], [t.lower() for t in ordinary]
    found = marks(toxic, ordinary)[::-1]
    own, other = " ".join(found).encode(), " ".join(ordinary_parts(found, toxic, ordinary)).encode()
    size = max(len(own), len(other), 32)
    model = ToxicityModel(own.rjust(size) + b" ", other.rjust(size) + b" ", np.zeros(4), np.ones(4), np.zeros(5))
    x = model.features([t.encode() for t in toxic + ordinary])
    y = np.repeat([1.0, 0.0], [len(toxic), len(ordinary)])
    # Each class weighs as much as it does among all labelled texts.
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    return ToxicityModel(model.toxic, model.ordinary, *fit_logistic(x, y, weight))


def fit_from(
    df: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", most: int = 2000, longest: int = 50_000
) -> ToxicityModel:
    """Fit on texts of ``df`` with a ``toxic`` label (0 or 1) in ``labels``.

    The sample is bounded: at most ``most`` texts of each class, chosen by a
    hash of the id, of at most ``longest`` characters each. Null labels and
    ids are left out.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic")).filter("_id is not null")
    counts = {r[0]: r[1] for r in known.groupBy("_toxic").count().collect()}
    ones, zeros = counts.get(1, 0), counts.get(0, 0)
    chosen = [known.filter(F.col("_toxic") == c).orderBy(F.xxhash64("_id"), "_id").limit(most) for c in (0, 1)]
    sample = (
        df.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "_id")
        .filter(F.length("_text") <= longest)
        .select("_toxic", "_text", "_id")
        .collect()
    )
    sample.sort(key=lambda r: (r["_id"], r["_text"]))
    texts = [[r["_text"] for r in sample if r["_toxic"] == c] for c in (1, 0)]
    return fit(*texts, ones / max(ones + zeros, 1))


def score(df: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic. Empty and null texts get the score of no savings."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        df, text, "score double", lambda: lambda texts: [pa.array(shared.value.score(texts), pa.float64())], keep
    )
