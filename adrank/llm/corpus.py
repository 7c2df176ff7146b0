"""Readers for corpus tables stored in a single directory."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """Reads corpus tables from ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Documents with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Binary (0 or 1) ``quality`` and ``toxic`` labels for a subset of ``doc_id`` values."""
        return self._read("labels")

    @property
    def pages(self) -> DataFrame:
        """Web pages with columns ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    @property
    def embeddings(self) -> DataFrame:
        """Embeddings with columns ``vec_id`` and ``embedding``."""
        return self._read("embeddings")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


def tokenizer_file(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(folder, filename)
