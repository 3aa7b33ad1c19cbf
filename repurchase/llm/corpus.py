"""Locate and load corpus tables and tokenizer vocabulary files."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from repurchase.errors import SettingsError
from repurchase.sources.tables import open_table


@dataclass(frozen=True)
class Corpus:
    """A directory of corpus tables, each stored as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table: doc_id, text, lang, source and n_chars."""
        return self._table("documents")

    def labels(self) -> DataFrame:
        """Read the labels table: doc_id and `toxic` (0 or 1). Only some documents are labelled."""
        return self._table("labels")

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: vec_id and embedding."""
        return self._table("embeddings")

    def pages(self) -> DataFrame:
        """Read the pages table: page_id, url and html."""
        return self._table("pages")

    def _table(self, name: str) -> DataFrame:
        return open_table(self.spark, f"{self.folder}/{name}.parquet")


def get_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory` or TOKENIZER_DIR. Executors do not need access to it."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SettingsError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return os.path.join(directory, filename)


def read_vocabulary(path: str, max_bytes: int = 64 * 2**20) -> bytes:
    """Read a vocabulary file after checking that it is small enough to send to every executor."""
    if os.path.getsize(path) > max_bytes:
        raise SettingsError(
            f"{path} is larger than the {max_bytes} bytes allowed for a vocabulary."
        )
    with open(path, "rb") as file:
        return file.read()
