"""Tokenizer files for tasks on other machines, and results remembered for repeated words."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import Broadcast
from pyspark.sql import SparkSession

KEPT = 1 << 19
LONGEST = 64


def shipped(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """The content of a tokenizer file, a few megabytes whatever the corpus, for every task. It is read here, as
    executors need not have the file. ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


class Remembered(dict):
    """A dictionary that makes missing values itself and keeps up to ``KEPT`` of them for short keys, so that a
    word that comes again costs one lookup and memory stays bounded."""

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self.make(key)
        self.keep(key, value)
        return value

    def keep(self, key, value) -> None:
        if len(key) <= LONGEST:
            if len(self) >= KEPT:
                self.clear()
            self[key] = value
