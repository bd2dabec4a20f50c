"""Image rows from binary file listings.

A binary file listing has one row per file: ``path``, ``modificationTime``,
``length`` and ``content``, as ``spark.read.format("binaryFile")`` produces it. The
functions here turn such rows into image rows laid out like Spark's ``image`` source:
``origin, height, width, nChannels, mode, data`` with pixels row by row from the top,
each pixel's channels in blue, green, red (then alpha) order, and the OpenCV type
code as ``mode``. Content that is not a decodable image gives ``-1`` for the four
numbers and empty ``data``; empty files give no row.

PNG decoding runs in an Arrow-batched pandas UDF, one small helper per file, so the
work is spread over the listing's partitions. Files that live on storage can also be
read with Spark's own ``image`` source through :func:`image_source`.
"""

from __future__ import annotations

import re
import struct
import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType

# Ship this module's decoder to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IMAGE_FIELDS = StructType(
    [
        StructField("height", IntegerType(), False),
        StructField("width", IntegerType(), False),
        StructField("nChannels", IntegerType(), False),
        StructField("mode", IntegerType(), False),
        StructField("data", BinaryType(), False),
    ]
)
IMAGE_COLUMNS = ["origin", "height", "width", "nChannels", "mode", "data"]
IMAGE_SCHEMA = StructType([StructField("origin", StringType(), False), *IMAGE_FIELDS.fields])

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# OpenCV type codes for 8-bit images with 1, 3 and 4 channels.
OPENCV_MODES = {1: 0, 3: 16, 4: 24}
# Samples per pixel of the PNG colour types that are read: grey, RGB, RGBA.
PNG_SAMPLES = {0: 1, 2: 3, 6: 4}
# Adam7 interlacing passes: (first column, first row, column step, row step).
ADAM7_PASSES = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4),
                (1, 0, 2, 2), (0, 1, 1, 2)]
INVALID = (-1, -1, -1, -1, b"")


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _unfilter(raw: bytes, offset: int, width: int, height: int, bpp: int):
    """Undo the per-line PNG filters; return (pixel bytes as uint8 array, next offset).

    None, Sub and Up are whole-line numpy operations (uint8 arithmetic wraps modulo
    256 as the format requires); Average and Paeth depend on the byte to the left, so
    they run byte by byte.
    """
    stride = width * bpp
    end = offset + height * (stride + 1)
    if end > len(raw):
        raise ValueError("image data too short")
    lines = np.frombuffer(raw, dtype=np.uint8, count=height * (stride + 1), offset=offset)
    lines = lines.reshape(height, stride + 1)
    out = np.empty((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.uint8)
    for y in range(height):
        kind = lines[y, 0]
        line = lines[y, 1:]
        if kind == 0:
            cur = line
        elif kind == 1:
            cur = np.cumsum(line.reshape(width, bpp), axis=0, dtype=np.uint8).reshape(stride)
        elif kind == 2:
            cur = line + prev
        elif kind in (3, 4):
            cur_l, up = line.tolist(), prev.tolist()
            for i in range(stride):
                left = cur_l[i - bpp] if i >= bpp else 0
                if kind == 3:
                    pred = (left + up[i]) >> 1
                else:
                    pred = _paeth(left, up[i], up[i - bpp] if i >= bpp else 0)
                cur_l[i] = (cur_l[i] + pred) & 0xFF
            cur = np.array(cur_l, dtype=np.uint8)
        else:
            raise ValueError("unknown filter type")
        out[y] = cur
        prev = out[y]
    return out, end


def decode_png(content: bytes | None):
    """``(height, width, nChannels, mode, data)`` of an 8-bit PNG, or the invalid tuple.

    Grey gives one channel, RGB three and RGBA four, with colour channels in blue, green,
    red order. Palette images, grey with alpha, files with a wrong checksum and files
    without their end marker are invalid.
    """
    if not content or not content.startswith(PNG_SIGNATURE):
        return INVALID
    try:
        pos, header, idat, ended = 8, None, [], False
        while pos + 8 <= len(content):
            length, kind = struct.unpack(">I4s", content[pos:pos + 8])
            body = content[pos + 8:pos + 8 + length]
            check = content[pos + 8 + length:pos + 12 + length]
            if len(check) < 4 or zlib.crc32(kind + body) != struct.unpack(">I", check)[0]:
                return INVALID
            if kind == b"IHDR":
                header = body
            elif kind == b"IDAT":
                idat.append(body)
            elif kind == b"IEND":
                ended = True
                break
            pos += length + 12
        if header is None or len(header) != 13 or not idat or not ended:
            return INVALID
        width, height, depth, colour, method, filtering, interlace = struct.unpack(
            ">IIBBBBB", header
        )
        if depth != 8 or colour not in PNG_SAMPLES or method or filtering or interlace > 1:
            return INVALID
        if width == 0 or height == 0:
            return INVALID
        inflater = zlib.decompressobj()
        raw = inflater.decompress(b"".join(idat))
        if not inflater.eof:
            return INVALID
        bpp = PNG_SAMPLES[colour]
        if interlace == 0:
            pixels, _ = _unfilter(raw, 0, width, height, bpp)
            pixels = pixels.reshape(height, width, bpp)
        else:
            pixels = np.zeros((height, width, bpp), dtype=np.uint8)
            offset = 0
            for x0, y0, dx, dy in ADAM7_PASSES:
                w = (width - x0 + dx - 1) // dx
                h = (height - y0 + dy - 1) // dy
                if w <= 0 or h <= 0:
                    continue
                sub, offset = _unfilter(raw, offset, w, h, bpp)
                pixels[y0::dy, x0::dx] = sub.reshape(h, w, bpp)
    except (ValueError, zlib.error, struct.error):
        return INVALID

    channels = pixels.shape[2]
    if channels >= 3:
        order = [2, 1, 0] + ([3] if channels == 4 else [])
        pixels = pixels[:, :, order]
    return height, width, channels, OPENCV_MODES[channels], pixels.tobytes()


@F.pandas_udf(IMAGE_FIELDS)
def _decode_batch(content: pd.Series) -> pd.DataFrame:
    rows = [decode_png(bytes(c) if c is not None else None) for c in content]
    return pd.DataFrame(rows, columns=IMAGE_FIELDS.fieldNames())


def decode_image(content: Column | str) -> Column:
    """Struct of ``height, width, nChannels, mode, data`` decoded from file bytes."""
    return _decode_batch(F.col(content) if isinstance(content, str) else content)


def image_rows(files: DataFrame, path_column: str = "path") -> DataFrame:
    """Image rows for every non-empty file of a binary file listing; origin is the path."""
    non_empty = files.where(F.col("length") > 0).select(
        F.col(path_column).alias("origin"), decode_image("content").alias("image")
    )
    return non_empty.select("origin", "image.*")


def one_level_glob(root: str, extension: str) -> str:
    """Regex for files exactly one folder below ``root`` with a lower-case extension."""
    return "^" + re.escape(root.rstrip("/")) + r"/[^/]+/[^/]+\." + re.escape(extension) + "$"


def select_class_files(files: DataFrame, root: str, extension: str = "png") -> DataFrame:
    """Files directly inside a class folder below ``root`` with the given extension.

    The prefix test reaches the Parquet scan of a stored listing, so row groups of
    other folders are skipped before the exact pattern is checked.
    """
    prefix = root.rstrip("/") + "/"
    return files.where(
        F.col("path").startswith(prefix) & F.col("path").rlike(one_level_glob(root, extension))
    )


def binary_files(spark: SparkSession, folder: str, glob: str | None = None,
                 recursive: bool = True) -> DataFrame:
    """A binary file listing of ``folder``; content is read only if selected."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)


def image_source(spark: SparkSession, path: str, drop_invalid: bool = False,
                 recursive: bool = True) -> DataFrame:
    """Spark's own ``image`` source over files on storage, flattened to image columns."""
    df = (
        spark.read.format("image")
        .option("dropInvalid", drop_invalid)
        .option("recursiveFileLookup", recursive)
        .load(path)
    )
    return df.select("image.*").select(*IMAGE_COLUMNS)
