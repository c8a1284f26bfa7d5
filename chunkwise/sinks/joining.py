"""Join part files into one file by many tasks, on file systems that programs can write to at any place.

A file of a large table is made of many parts. Where each part begins in the
whole file follows from the sizes, so each task fills one block of it. Parts of
a plain file may be gzipped: then each task unpacks one part into its place, and
the full text is written only once.
"""

from __future__ import annotations

import gzip
import os
import re
import sys
from itertools import accumulate

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Ship this module's functions to Python workers by value, so tasks run
# them even where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes that one task copies, at most.
BLOCK_BYTES = 128 * 1024 * 1024


def local_path(path: str) -> str:
    """The path of a ``file:`` address as programs open it."""
    return re.sub(r"^(file:)?/+", "/", path)


def file_blocks(sizes: list[int], block_bytes: int) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """``(place, [(part, first byte, bytes)])`` for each block of the whole file."""
    blocks: list[tuple[int, list[tuple[int, int, int]]]] = []
    place = 0
    for part, size in enumerate(sizes):
        done = 0
        while done < size:
            if place % block_bytes == 0:
                blocks.append((place, []))
            n = min(size - done, block_bytes - place % block_bytes)
            blocks[-1][1].append((part, done, n))
            done, place = done + n, place + n
    return blocks


def unpacked_sizes(spark: SparkSession, paths: list[str]) -> list[int]:
    """Bytes that each gzipped file holds. A gzip file itself tells only their lower 32 bits, so tasks count them."""
    def size(path: str) -> int:
        with gzip.open(path, "rb") as part:
            return sum(iter(lambda: len(part.read(1 << 20)), 0))

    return spark.sparkContext.parallelize([local_path(p) for p in paths], len(paths)).map(size).collect()


def join_files(spark: SparkSession, parts: list[tuple[str, int]], target: str, block_bytes: int = BLOCK_BYTES) -> None:
    """Write the new file ``target`` from ``parts``, in order, each given with the bytes that it adds.

    Gzipped parts are unpacked unless ``target`` is gzipped too.
    """
    whole, paths, sizes = local_path(target), [local_path(p) for p, _ in parts], [n for _, n in parts]
    unpack = paths[0].endswith(".gz") and not whole.endswith(".gz")
    if unpack:  # from its start, so by one task for each part
        places = [(end - n, [(i, 0, n)]) for i, (end, n) in enumerate(zip(accumulate(sizes), sizes))]
    else:
        places = file_blocks(sizes, block_bytes)
    blocks = [(place, [(paths[i], first, n) for i, first, n in pieces]) for place, pieces in places]

    def fill(block: tuple[int, list[tuple[str, int, int]]]) -> None:
        place, pieces = block
        with open(os.open(whole, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as out:
            out.seek(place)
            for path, first, left in pieces:
                with (gzip.open if unpack else open)(path, "rb") as part:
                    part.seek(first)
                    while left:
                        data = part.read(min(left, 1 << 20))
                        if not data:
                            raise OSError(f"{path} is shorter than it was")
                        out.write(data)
                        left -= len(data)

    spark.sparkContext.parallelize(blocks, len(blocks)).foreach(fill)
