"""Score text quality by how well it compresses against good and against bad examples.

Two zstandard dictionaries are trained, one on text labelled good and one on
text labelled bad.  A text is compressed with each, piece by piece; the side
that knows text of its kind needs fewer bytes.  The difference in compressed
size, divided by the text's own size, becomes a probability by a logistic curve
fitted on labelled text that the dictionaries have not seen.

The fit reads at most ``sample`` labelled texts of each label; every text is
scored whole.

Defined results: a missing or empty text has difference 0 and the score of the
curve there; repeated rows score alike; while a label has fewer than two texts
every score is 0.5.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.training import labelled_sample, logistic_curve, sigmoid

#: Bytes compressed at once.  Short pieces lean on the dictionary, not on what came before.
PIECE = 2048
DICTIONARY = 65_536


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    offset: float


def _dictionary(texts: list[bytes], seen: Counter) -> bytes:
    """A trained dictionary; licence lines and other lines shared between texts say nothing about quality."""
    own = [b"\n".join(line for line in t.split(b"\n") if seen[line] < 2) for t in texts]
    pieces = [t[i : i + PIECE] for t in own for i in range(0, len(t), PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces).as_bytes()
    except zstandard.ZstdError:  # too few pieces to train on: the pieces themselves serve
        return b"".join(pieces)[-DICTIONARY:] or b"\n" * 8


class Difference:
    """Compressed size against the bad examples less that against the good ones, per byte of text."""

    def __init__(self, good: bytes, bad: bytes):
        plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        self.sides = [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), **plain) for d in (bad, good)]

    def __call__(self, text: str | None) -> float:
        data = (text or "").encode()
        bad, good = (sum(len(side.compress(data[i : i + PIECE])) for i in range(0, len(data), PIECE)) for side in self.sides)
        return (bad - good) / max(1, len(data))


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = 4000) -> QualityModel | None:
    """Train the dictionaries on half of a labelled sample and the curve on the other half."""
    texts = {k: [t.encode() for t in v] for k, v in labelled_sample(documents, labels, "quality", sample).items()}
    if min(map(len, texts.values())) < 2:
        return None
    half = {k: v[::2] for k, v in texts.items()}
    seen = Counter(line for v in half.values() for t in v for line in set(t.split(b"\n")))
    good, bad = _dictionary(half[1], seen), _dictionary(half[0], seen)
    difference = Difference(good, bad)
    values = np.array([difference(t.decode()) for k in (0, 1) for t in texts[k][1::2]])
    slope, offset = logistic_curve(values, np.repeat([0.0, 1.0], [len(texts[k][1::2]) for k in (0, 1)]))
    return QualityModel(good, bad, slope, offset)


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """The chance, from 0 to 1, that ``text`` is of good quality."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        difference = Difference(model.good, model.bad)
        for texts in batches:
            values = np.array([difference(t) for t in texts], float)
            yield pd.Series(sigmoid(model.slope * values + model.offset))

    return score(text)
