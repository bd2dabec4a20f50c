"""Image rows from binary file listings."""

import os
import random
import re
from datetime import datetime, timezone
from rillet.sources.images import (
    binary_files,
    image_rows,
    image_source,
    select_class_files,
)
from rillet.session import scratch_path
from tests.pngs import png

LISTING = "path string, modificationTime timestamp, length bigint, content binary"
WHEN = datetime(2020, 1, 1, tzinfo=timezone.utc)


def _local(uri):
    return re.sub(r"^file:/*", "/", uri)


def _listing(spark, files):
    return spark.createDataFrame(
        [(p, WHEN, len(c), bytearray(c)) for p, c in files], LISTING
    )


def test_one_pixel_files(spark):
    files = [
        ("/g/f/a/grey.png", png([[(128,)]])),
        ("/g/f/a/rgb.png", png([[(1, 2, 3)]])),
        ("/g/f/a/rgba.png", png([[(1, 2, 3, 4)]])),
        ("/g/f/a/not.png", b"hello, not an image"),
        ("/g/f/a/cut.png", png([[(1, 2, 3)] * 4] * 4)[:40]),
        ("/g/f/a/empty.png", b""),
    ]
    got = {r.origin.rsplit("/", 1)[1]: (r.height, r.width, r.nChannels, r.mode, bytes(r.data))
           for r in image_rows(_listing(spark, files)).collect()}
    assert got == {
        "grey.png": (1, 1, 1, 0, b"\x80"),
        "rgb.png": (1, 1, 3, 16, b"\x03\x02\x01"),
        "rgba.png": (1, 1, 4, 24, b"\x03\x02\x01\x04"),
        "not.png": (-1, -1, -1, -1, b""),
        "cut.png": (-1, -1, -1, -1, b""),
    }


def test_matches_spark_image_source(spark):
    rng = random.Random(7)
    folder = scratch_path(spark, "test-images")
    files = []
    for i in range(20):
        w, h, ch = rng.randint(1, 9), rng.randint(1, 9), rng.choice([1, 3, 4])
        pixels = [[tuple(rng.randrange(256) for _ in range(ch)) for _ in range(w)]
                  for _ in range(h)]
        files.append((f"{folder}/c{i % 3}/img{i}.png", png(pixels, filter_type=i % 5)))
    files.append((f"{folder}/c0/broken.png", b"\x89PNG\r\n\x1a\nshort"))
    for path, content in files:
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(content)
    listing = binary_files(spark, folder, glob="*.png")
    ours = {_local(r.origin): tuple(r)[1:] for r in image_rows(listing).collect()}
    ref = {_local(r.origin): tuple(r)[1:] for r in image_source(spark, folder).collect()}
    assert len(ours) == len(files)
    assert {k: (v[:4], bytes(v[4])) for k, v in ours.items()} == \
        {k: (v[:4], bytes(v[4])) for k, v in ref.items()}
