"""Corpus jobs: each takes a session and a folder of tables and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import archives, boosting, copies, html, licenses, mixing, near, pieces, ranking, rules, urls, whitening
from barwise.session import run_dir
from barwise.sources import sinks

GOOD_SCORE = 0.7

#: Hosts and paths known to be unwanted or wanted; they also teach the URL models.
URL_RULES = [urls.Rule(urls.BLOCK, "net/"), urls.Rule(urls.ALLOW, "example.net/en/"), urls.Rule(urls.BLOCK, "example.com/de/"),
             urls.Rule(urls.ALLOW, "org/fr/")]


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def quality_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score per document from boosted trees; a fixed quarter of the ids is never learned from."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = boosting.quality_scores(docs, labels, allowed=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact counts per document, whether the base rules fail it, and the verdict of the learned list."""
    judged, name = rules.judge(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"]
    return judged.select("doc_id", *(f"{name}.{c}" for c in columns))


def url_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, the rule that decides if any, and the verdict for every page's URL."""
    judged, name = urls.judge(table(spark, base_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", *(f"{name}.{c}" for c in ["host", "path", "rule", "verdict", "score"]))


def mixture_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's cell, its sampling probability after raking, and whether it was drawn."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "source", "lang")
    drawn, name = mixing.sample(docs)
    return drawn.select("doc_id", *(f"{name}.{c}" for c in ["source", "lang", "topic", "tokens", "probability", "kept"]))


def older_half(docs: DataFrame) -> Column:
    """Whether a document belongs to the snapshot: ids up to the middle of their range."""
    return F.col("doc_id") <= docs.agg((F.min("doc_id") + F.max("doc_id")) / 2).scalar()


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of equal texts per document: who stays, how many there are, and the text's SHA-256."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    groups = copies.copy_groups(docs, older_half(docs))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found, name = html.extract(table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col(name).alias("text"), F.length(name).cast("long").alias("n_chars"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page into packaged WARC archives in the shared folder and read all records back."""
    pages = table(spark, base_dir, "pages").select("page_id", "url", "html")
    folder = run_dir(spark, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    packages = sinks.write_and_read(archives.write_packages(pages, f"{folder}/packages"), f"{folder}/written")
    return archives.read_packages(packages).drop("payload", "url")


def piece_ids(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back."""
    model = pieces.read_model(model_path)
    coded = pieces.decode(pieces.encode(table(spark, base_dir, "documents").select("doc_id", "text"), model), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.col("ids").alias("token_ids"),
                        (F.xxhash64("text") == F.col("text_hash")).alias("round_trip"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shingle count and near-copy group of every document."""
    return near.near_groups(table(spark, base_dir, "documents"))


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices found in the documents, one row per document and license."""
    return licenses.report(table(spark, base_dir, "documents").select("doc_id", "text"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight whitened components of every embedding, one row each, numbered by falling variance."""
    rows = whitening.whiten(table(spark, base_dir, "embeddings").select("vec_id", "embedding"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    rows = rows.select("vec_id", "n", "deviation", "identity_error", each)
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten embeddings with the largest inner product for each hundredth one."""
    return ranking.nearest(table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)
