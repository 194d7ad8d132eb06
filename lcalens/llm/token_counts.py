"""Count the tokens of texts, each distinct text once.

Digest cache. A stored table holds the count of every content that was encoded
before, under the digests of the content and of the tokenizer. Documents are
joined to it by digest alone; only contents it lacks are encoded, one copy of
each, and appended. So a new release of a corpus costs as much as its new texts,
and a new tokenizer version starts afresh beside the old one.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lcalens.llm.tables import written

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"
# Characters that are encoded in one call, unless a single text is longer.
CALL_CHARS = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file: its ``kind`` (the name's ending) and whole content, which tasks get with their work."""

    kind: str
    content: bytes

    @property
    def version(self) -> str:
        """Digest of the file and of the release of the library that reads it."""
        return hashlib.sha256(f"{self.kind} {_library(self.kind).__version__} ".encode() + self.content).hexdigest()


def _library(kind: str):
    if kind == ".json":
        import tokenizers
        return tokenizers
    if kind == ".model":
        import sentencepiece
        return sentencepiece
    raise ValueError(f"no tokenizer library for files of kind {kind!r}; give a .json or a .model file")


def read_vocabulary(path: str) -> Vocabulary:
    """The tokenizer file at ``path``: ``.json`` for tokenizers, ``.model`` for sentencepiece."""
    with open(path, "rb") as file:
        return Vocabulary(os.path.splitext(path)[1], file.read())


@lru_cache(maxsize=4)
def _counter(vocabulary: Vocabulary) -> Callable[[list[str]], list[int]]:
    library = _library(vocabulary.kind)
    if vocabulary.kind == ".model":
        pieces = library.SentencePieceProcessor(model_proto=vocabulary.content)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    # Spark runs a task per core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = library.Tokenizer.from_str(vocabulary.content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def one_space(text: Column) -> Column:
    """The text with each run of ASCII white space as one space, and none at its ends.

    Only for tokenizers that drop white space; others count it.
    """
    return F.trim(F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " "))


def _encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``content`` and ``n_tokens`` of rows with ``content`` and ``text``."""
    def count(batches: Iterator[pa.RecordBatch]):
        counter = _counter(vocabulary)
        for batch in batches:
            counts: list[int] = []
            waiting: list[str] = []
            chars = 0
            for text in batch.column("text"):
                waiting.append(text.as_py())
                chars += len(waiting[-1])
                if chars >= CALL_CHARS:
                    counts += counter(waiting)
                    waiting, chars = [], 0
            counts += counter(waiting) if waiting else []
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    return texts.select("content", "text").mapInArrow(count, "content binary, n_tokens long")


def _stored_counts(cache: DataFrame, version: str) -> DataFrame:
    # Jobs that ran at the same time may both have stored a content.
    return cache.filter(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, cache_dir: str, text_col: str = "text", normalise: Callable[[Column], Column] | None = None
) -> DataFrame:
    """The columns of ``docs`` but for the text, and the long ``n_tokens``, replacing a column of that name.

    A null text counts as empty. Texts are encoded whole, without tokens added
    at their ends. What the tokenizer does with the names of special tokens
    inside a text is left to its library. ``cache_dir`` is a folder that all
    executors share; it is made if missing, and jobs may use it at the same
    time. ``normalise`` may map texts that have equal tokens to one content, so
    that they share a count.
    """
    spark, version = docs.sparkSession, vocabulary.version
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache_dir)
    cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)

    text = F.coalesce(F.col(text_col), F.lit(""))
    content = normalise(text) if normalise else text
    digest = F.unhex(F.sha2(content, 256))
    # From here on, only new contents are read again. Tables are written where their size should decide how they are joined.
    keyed = written(docs.withColumn("_content", digest).drop(text_col, "n_tokens"), "content-digests")
    contents = keyed.select(F.col("_content").alias("content")).distinct()
    missing = written(contents.join(_stored_counts(cache, version), "content", "left_anti"), "new-contents")
    new = docs.select(digest.alias("content"), content.alias("text")).dropDuplicates(["content"]).join(missing, "content", "left_semi")
    _encode(new, vocabulary).select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_dir)

    # With plain tables on both sides, a content that has very many copies is split over tasks.
    counts = _stored_counts(spark.read.schema(CACHE_SCHEMA).parquet(cache_dir), version).join(contents, "content", "left_semi")
    return keyed.join(written(counts.withColumnRenamed("content", "_content"), "content-counts"), "_content").drop("_content")
