"""Queries over a folder of corpus tables; each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lcalens.llm.decontamination import contaminated_documents
from lcalens.llm.html_templates import extract_main_text
from lcalens.llm.jaccard_join import similar_documents
from lcalens.llm.language import fit_language_model, is_held_out, labelled_sample, predict_languages
from lcalens.llm.merkle import fold, path_digest, prove_rows, row_digest
from lcalens.llm.mixing import mix_sources, word_count
from lcalens.llm.repetition import judge_repetition
from lcalens.llm.secrets import find_secrets, learn_words
from lcalens.llm.sharding import shard_by_size
from lcalens.llm.substring_dedup import remove_repeats
from lcalens.llm.tables import written
from lcalens.llm.token_counts import count_tokens, one_space, read_vocabulary
from lcalens.llm.toxicity import ToxicityChain, fit_toxicity_chain, labelled_word_sets, predict_toxicity
from lcalens.llm.whitening import comparable_vectors, finite_vectors, fit_whitening, whiten, whitening_error
from lcalens.runtime import scratch_dir, table_path


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "documents"))


def repetition_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts of each document's words, symbols and repeats, and whether the quality rules keep it."""
    return judge_repetition(read_documents(spark, base).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "repeated_words", "longest_repeat",
    )


def balanced_shards(spark: SparkSession, base: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, with each document's place in its shard."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, base).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("doc_id", "text").alias("key"),
    )
    return shard_by_size(docs, F.col("size"), F.col("key"), ties=["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources takes; documents of good quality are more likely to be taken.

    Quality is the probability that a model gives which learns from the labelled documents.
    """
    docs = predict_toxicity(read_documents(spark, base).select("doc_id", "text", "source"), quality_chain(spark, base))
    # The mix reads its rows several times, and of a text needs only its length and what tells it from others.
    docs = written(docs.select(
        "doc_id", "source", word_count("text").alias("n_words"), F.xxhash64("text").alias("text"), "quality_probability"), "mix-weights")
    return mix_sources(docs, size=F.col("n_words"), quality=F.col("quality_probability")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def repeated_passages_removed(spark: SparkSession, base: str) -> DataFrame:
    """Each document's words left once windows of 20 words that occur earlier in the corpus are removed."""
    return remove_repeats(read_documents(spark, base)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def shingle_components(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return similar_documents(read_documents(spark, base), width=3, percent=90)


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and how much of the passage matches."""
    return contaminated_documents(read_documents(spark, base), spark.read.parquet(table_path(base, "benchmark")))


def credential_spans(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in each document: counts and places of the known patterns, and places of all finds.

    ``hardest_value`` is the guess cost of the hardest value after a credential word, and null without any.
    """
    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"] != "guess")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    docs = read_documents(spark, base)
    return find_secrets(docs, words=learn_words(docs)).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(places(known), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"), F.array_max(F.transform("values", lambda v: v["cost"])).alias("hardest_value"),
    )


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(table_path(base, "pages"))
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, by a model that learns from two thirds of the labelled ones."""
    docs = read_documents(spark, base)
    sample = labelled_sample(docs.filter(~is_held_out("doc_id")), "text", "lang", per_label=100)
    model = fit_language_model([t for t, _ in sample], [label for _, label in sample]) if sample else None
    rows = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), "text")
    return predict_languages(rows, model).select("doc_id", "held_out", "lang_pred", "score")


def quality_chain(spark: SparkSession, base: str) -> ToxicityChain:
    """Models of quality and toxicity that learn from at most 8,000 labelled documents."""
    categories = ["quality", "toxic"]
    labels = spark.read.parquet(table_path(base, "labels"))
    return fit_toxicity_chain(labelled_word_sets(read_documents(spark, base), labels, categories, "doc_id", "text", most_rows=8000), categories)


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is of good quality, and toxic, by models that learn from the labelled documents."""
    return predict_toxicity(read_documents(spark, base).select("doc_id", "text"), quality_chain(spark, base)).select(
        "doc_id", F.col("is_toxic").alias("toxic"), "toxic_probability", "quality_probability"
    )


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Up to 32 uncorrelated components of every embedding, one row each, with what they explain and how exact they are."""
    fixed = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    embeddings = spark.read.parquet(table_path(base, "embeddings")).filter(finite_vectors("embedding"))
    # A few bits per entry once written, and read in every pass.
    vectors, _ = comparable_vectors(written(embeddings.select("vec_id", fixed.alias("vector")), "vectors"), "vector")
    fit = fit_whitening(vectors, "vector", most=32)
    n, sums = F.lit(fit.rows).cast("long"), F.array(*[F.lit(s).cast("long") for s in fit.sums]).cast("array<long>")
    apart = F.zip_with("vector", sums, lambda x, s: n * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, a: total + a * a)
    explained = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances]).cast("array<double>")
    rows = whiten(vectors.select("vec_id", "vector", deviation.alias("deviation")), "vector", fit)
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(whitening_error(vectors, "vector", fit)).alias("identity_error"),
    )


def document_proofs(spark: SparkSession, base: str) -> DataFrame:
    """The digest, manifest roots and proof of every document, and whether the document still agrees with them.

    Half of the documents, chosen by id, are checked as if their line breaks had been lost.
    """
    def leaf(text):
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    docs = read_documents(spark, base).select(
        "doc_id", "source", leaf(F.col("text")).alias("leaf"),
        F.when(altered & F.contains("text", F.lit("\n")), leaf(F.replace("text", F.lit("\n"), F.lit("")))).alias("altered_leaf"),
    )
    proven = prove_rows(docs, "leaf", group="source", order="doc_id")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
        fold(F.coalesce("altered_leaf", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def token_counts(spark: SparkSession, base: str, vocabulary_file: str | None = None, cache_dir: str | None = None) -> DataFrame:
    """The number of tokens of every document, and whether they exceed a context of 2048.

    ``vocabulary_file`` must be of a tokenizer that drops white space; by
    default it is ``word_bpe_49k.json`` in the folder ``$TOKENIZER_DIR``. Give
    a ``cache_dir`` to use the counts of earlier runs again; by default the
    cache starts empty in a new folder.
    """
    vocabulary = read_vocabulary(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = read_documents(spark, base).select("doc_id", size.alias("n_bytes"), "text")
    return count_tokens(docs, vocabulary, cache_dir or scratch_dir(spark, "token-cache"), normalise=one_space).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit")
    )
