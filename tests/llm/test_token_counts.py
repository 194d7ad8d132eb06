"""Cached token counts against direct calls of the tokenizer libraries, on texts that the test makes up."""

import os

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from lcalens.llm.queries import token_counts
from lcalens.llm.token_counts import CACHE_SCHEMA, count_tokens, one_space, read_vocabulary

TEXTS = [
    "It's a plain sentence.", " It's  a\n\tplain \r\n sentence.\n", "IT'S A PLAIN SENTENCE.", "", " \n ", None,
    # Names of special tokens inside a text, in the spelling that the library knows and in another.
    "a<|endoftext|>b", "a<|ENDOFTEXT|>b", "<|startoftext|>", " no break　", "été ́x", "123 4567", "日本語のテキスト 🙂👍🏽",
    "x" * 5000, "long text " * 40_000,
]


@pytest.fixture()
def docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate([*TEXTS, *TEXTS[:4]])]
    return spark.createDataFrame(rows, "doc_id long, text string, content string, tokenizer string").repartition(4)


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_counts(name: str) -> dict:
    if name.endswith(".model"):
        pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(name))
        counts = [len(pieces.encode(t or "")) for t in TEXTS]
    else:
        tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(name))
        counts = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    return dict(enumerate(counts + counts[:4]))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_are_those_of_the_library(docs, scratch, name):
    found = count_tokens(docs, read_vocabulary(vocabulary_path(name)), f"{scratch}/cache", normalise=one_space if "word" in name else None)
    assert found.columns == ["doc_id", "content", "tokenizer", "n_tokens"]
    assert {r["doc_id"]: r["n_tokens"] for r in found.collect()} == plain_counts(name)


def test_only_contents_new_to_the_cache_are_encoded(spark, docs, scratch):
    cache, vocabulary = f"{scratch}/cache", read_vocabulary(vocabulary_path("word_bpe_49k.json"))

    def stored():
        return spark.read.schema(CACHE_SCHEMA).parquet(cache)

    count_tokens(docs.filter("doc_id < 4"), vocabulary, cache, normalise=one_space).collect()
    # Texts 0 and 1 differ in white space only.
    assert stored().count() == 3
    # A false count shows that a later run takes it from the cache.
    wrong = stored().withColumn("n_tokens", F.lit(10**6).cast("long"))
    wrong.write.parquet(f"{scratch}/other-cache")
    again = count_tokens(docs, vocabulary, f"{scratch}/other-cache", normalise=one_space).collect()
    false = {r["doc_id"] for r in again if r["n_tokens"] == 10**6}
    assert false == {0, 1, 2, 3, 4, 5, len(TEXTS), len(TEXTS) + 1, len(TEXTS) + 2, len(TEXTS) + 3}
    # Another tokenizer doesn't share these counts.
    other = read_vocabulary(vocabulary_path("byte_bpe_50k.json"))
    assert max(r["n_tokens"] for r in count_tokens(docs.filter("doc_id < 4"), other, f"{scratch}/other-cache").collect()) < 100


def test_query_columns_and_limit(spark, docs, scratch):
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    found = {r[0]: tuple(r[1:]) for r in token_counts(spark, scratch).collect()}
    assert found == {i: (len(((TEXTS * 2)[i] or "").encode()), n, n > 2048) for i, n in plain_counts("word_bpe_49k.json").items()}
    empty = f"{scratch}/empty"
    docs.limit(0).write.parquet(os.path.join(empty, "documents.parquet"))
    assert token_counts(spark, empty).collect() == []


def test_unknown_tokenizer_files_are_refused(scratch):
    path = os.path.join(scratch, "words.txt")
    with open(path, "w") as file:
        file.write("no tokenizer")
    with pytest.raises(ValueError, match=".txt"):
        read_vocabulary(path).version
