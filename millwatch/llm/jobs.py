"""Jobs over a data folder that prepare training data: each reads whole tables and returns one
row per document, vector or preference pair."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.llm import (
    byte_language,
    decontaminate,
    lattice_score,
    lexical_search,
    licenses,
    line_dedup,
    mixing,
    ngram_join,
    perplexity_filter,
    vector_graph,
    vector_join,
    whitening,
)
from millwatch.llm.tables import stored

#: Share of the tokens that each domain should have after mixing.
DOMAIN_TARGETS = {"clean": 0.88, "poor": 0.06, "toxic": 0.06}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_bucket(buckets: int) -> Column:
    """A document's bucket by the CRC-32 of its id; bucket 0 is held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % buckets


def labelled_domains(labels: DataFrame) -> DataFrame:
    """Domains from the labels: toxic texts, other texts of poor quality, and clean ones."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain")).filter("domain is not null")


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return labels.filter("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def document_likelihood(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Log10-probability of each whole text, learnt from the nine tenths that are not held out.
    `vocabulary` is a SentencePiece model file, by default one in the folder TOKENIZER_DIR."""
    documents = table(spark, data_dir, "documents").withColumn("held_out", id_bucket(10) == 0)
    scored = lattice_score.score_texts(documents, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", (id_bucket(10) == 0).alias("held_out"), *columns)


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document that repeat an earlier line of any document up to two edits."""
    return line_dedup.find_repeated_lines(table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents holding ten-word passages of the benchmark, with a digest of the items found."""
    found = decontaminate.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of each document under links of 80 % shared five-word shingles."""
    return ngram_join.group_similar(table(spark, data_dir, "documents"))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates at which to see each document for the labelled domains to meet their targets."""
    labels = labelled_domains(table(spark, data_dir, "labels"))
    return mixing.fit_rates(table(spark, data_dir, "documents"), labels, DOMAIN_TARGETS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of each document under a model of trusted text, its language's threshold and
    whether it is kept."""
    trusted = trusted_ids(table(spark, data_dir, "labels"))
    judged = perplexity_filter.judge_quality(table(spark, data_dir, "documents"), trusted)
    return judged.select("doc_id", "lang", "perplexity", "threshold", "kept")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in each document."""
    found = licenses.scan_licenses(table(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    linked = vector_join.link_vectors(table(spark, data_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learnt from the four fifths that are not held out."""
    documents = table(spark, data_dir, "documents")
    network = byte_language.train_language_model(documents.filter(id_bucket(5) != 0))
    found = byte_language.detect_language(documents, network)
    return found.select("doc_id", (id_bucket(5) == 0).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 embeddings closest to every fiftieth one, found in a graph index of all of them."""
    embeddings = table(spark, data_dir, "embeddings")
    index = stored(vector_graph.index_vectors(embeddings), "vector-index")
    return vector_graph.search_index(index, embeddings.filter("vec_id % 50 = 0"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along its 8 main directions, one row per direction, at unit variance."""
    embeddings = table(spark, data_dir, "embeddings")
    fitted = whitening.fit_whitening(embeddings, components=8)
    shares = F.array(*map(F.lit, fitted.explained.tolist()))
    turned = whitening.whiten(embeddings, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return turned.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("place")].cast("double").alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share the most telling words with each benchmark item."""
    return lexical_search.search_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
