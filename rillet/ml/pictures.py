"""Numbers that describe a small picture of one thing before a background."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# Workers get this module with the function, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def colour_traits(height: int, width: int, channels: int, data: bytes) -> list[float]:
    """Nine numbers: colour of the thing, its contrast to the background, hue, size and spread.

    The background is the middle colour of the picture's edge; the thing is what differs from
    it by more than half of the largest difference. Colours are in blue, green, red order.
    """
    pixels = np.frombuffer(data, np.uint8).reshape(height, width, channels).astype(float)
    pixels = np.repeat(pixels, 3, axis=2) if channels == 1 else pixels[:, :, :3]
    edge = np.concatenate([pixels[0], pixels[-1], pixels[:, 0], pixels[:, -1]])
    background = np.median(edge, axis=0)
    apart = np.abs(pixels - background).sum(axis=2)
    thing = pixels[apart >= apart.max() / 2]
    colour = np.median(thing, axis=0)
    contrast = colour - background
    hue = colour / max(colour.sum(), 1.0)
    return [*colour, *contrast, *hue[:2], len(thing) / apart.size]


@F.pandas_udf(ArrayType(DoubleType()))
def picture_traits(images: pd.DataFrame) -> pd.Series:
    """:func:`colour_traits` of image structs; null where a picture could not be decoded."""
    rows = zip(images["height"], images["width"], images["nChannels"], images["data"])
    return pd.Series([colour_traits(h, w, c, bytes(d)) if h > 0 and w > 0 else None for h, w, c, d in rows])
