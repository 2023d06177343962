"""The training-data operators applied to whole tables under a root folder.

Every function takes ``(spark, root)`` and returns the full result of one
operator with its production parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.byte_bpe import decode, encode, load_vocabulary
from rentscope.llm.decontamination import find_matches
from rentscope.llm.line_quality import learn as learn_quality
from rentscope.llm.line_quality import score_quality
from rentscope.llm.near_duplicates import near_duplicates
from rentscope.llm.nearest import nearest_neighbours
from rentscope.llm.prefix_trie import conversation_trie
from rentscope.llm.secret_scan import find_secrets
from rentscope.llm.secret_scan import learn as learn_secrets
from rentscope.llm.simhash import simhash_duplicates
from rentscope.llm.suffix_tree_lm import score_texts
from rentscope.llm.toxicity import learn as learn_toxicity
from rentscope.llm.toxicity import score_toxicity
from rentscope.llm.url_filter import Rule, judge_urls
from rentscope.llm.whitening import whiten
from rentscope.sources.tables import read_table

#: Which sites and languages are wanted; the longest rule that fits a URL decides it.
URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their 5-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in three bits at most."""
    return simhash_duplicates(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = find_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    total = lambda name: F.aggregate(name, F.lit(0).cast("long"), lambda a, b: a + b)
    n_hit = total("ends") - total("starts")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "longest_match",
    )


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score, decision and offending spans of each document."""
    docs = read_table(spark, root, "documents")
    return score_toxicity(docs, learn_toxicity(docs, read_table(spark, root, "labels")))


def token_ids(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Digests of the token ids of each document and of the text decoded from them; ``ranks`` is the path of a rank file."""
    vocabulary = load_vocabulary(ranks)
    decoded = decode(encode(read_table(spark, root, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page is wanted, by rule or by the look of its URL."""
    return judge_urls(read_table(spark, root, "pages"), URL_RULES)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and decision for each document."""
    docs = read_table(spark, root, "documents")
    return score_quality(docs, learn_quality(docs, read_table(spark, root, "labels")))


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document: counts by kind and all spans."""
    found = find_secrets(read_table(spark, root, "documents"), learn_secrets())
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a language model of the others."""
    return score_texts(read_table(spark, root, "documents"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of every vector along the eight components of largest variance."""
    return whiten(read_table(spark, root, "embeddings"))


def shared_openings(spark: SparkSession, root: str) -> DataFrame:
    """The trie of all conversations, and what sharing their first turns saves."""
    return conversation_trie(read_table(spark, root, "conversations"))
