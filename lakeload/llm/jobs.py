"""Ready-to-run corpus jobs over a folder with one Parquet dataset per table.

Tables: ``documents`` (doc_id, text, ...), ``labels`` (doc_id, toxic, ...),
``embeddings`` (vec_id, embedding), ``pages`` (page_id, url), ``benchmark`` (item_id, text). Tokenizer files are
looked up in the folder that ``TOKENIZER_DIR`` names, which every executor needs.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import exact_dedup, lexical_search, line_quality, ngram_join, packing, sentencepiece_codec, suffix_dedup, token_counts, token_files, top_k, toxicity, url_filter, whitening
from lakeload.llm.encoding import tokenizer_path
from lakeload.sources.lake import lake_table
from lakeload.workspace import shared_folder

URL_RULES = [
    url_filter.Rule("allow", "com/"),
    url_filter.Rule("block", "example.com/en/"),
    url_filter.Rule("allow", "www.example.com/en/"),
    url_filter.Rule("block", "net/es/"),
    url_filter.Rule("block", "net/fr/"),
]


def held_out() -> F.Column:
    """Whether a document's label is kept for testing: a quarter of all, by the CRC-32 of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def near_duplicates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more of their 4-word shingles."""
    return ngram_join.similar_documents(lake_table(spark, lake_dir, "documents"), ngram_join.Similarity(words=4, percent=85))


def nearest_vectors(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector, by exact inner product."""
    vectors = lake_table(spark, lake_dir, "embeddings").select("vec_id", top_k.quantised(F.col("embedding")).alias("vector"))
    return top_k.top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def shared_passages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Passages of 50 or more words that several documents share."""
    return suffix_dedup.repeated_passages(lake_table(spark, lake_dir, "documents"))


def packed_sequences(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Documents packed into sequences of 4096 tokens; each document ends in id 2."""
    return packing.pack_documents(lake_table(spark, lake_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=2, keep_ids=False)


def token_limits(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over 512 tokens."""
    return token_counts.token_counts(lake_table(spark, lake_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def url_verdicts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the character models."""
    return url_filter.filter_urls(lake_table(spark, lake_dir, "pages"), URL_RULES).drop("score")


def sentencepiece_ids(spark: SparkSession, lake_dir: str) -> DataFrame:
    """SentencePiece ids of every document, verified and decoded again."""
    return sentencepiece_codec.encode_documents(lake_table(spark, lake_dir, "documents"), tokenizer_path("piece_bpe_32k.model"), keep_ids=False)


def token_file_index(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write all documents' ids to compact binary files, each ending in id 0, and read them back."""
    path = f"{shared_folder(spark)}/lakeload/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(lake_table(spark, lake_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(spark, path, keep_ids=False)


def toxicity_scores(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the held-out labels."""
    documents = lake_table(spark, lake_dir, "documents")
    model = toxicity.fit(documents, lake_table(spark, lake_dir, "labels").filter(~held_out()))
    return toxicity.toxicity(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space, and which one stays."""
    return exact_dedup.exact_duplicates(lake_table(spark, lake_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def benchmark_search(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return lexical_search.search(lake_table(spark, lake_dir, "documents"), lake_table(spark, lake_dir, "benchmark"), k=10)


def whitened_vectors(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every vector on up to 16 uncorrelated components; vectors are rounded to 64ths."""
    parts = F.transform(top_k.quantised(F.col("embedding"), scale=64), lambda x: x + 1_000_000)  # no component is negative
    return whitening.whiten(lake_table(spark, lake_dir, "embeddings").select("vec_id", parts.alias("vector")), components=16)


def line_cleaning(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Which documents are kept after their poor lines are removed, and the counts behind it."""
    return line_quality.clean_lines(lake_table(spark, lake_dir, "documents")).drop("cleaned")
