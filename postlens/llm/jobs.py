"""Jobs over the corpus tables: each reads its tables from a folder and returns the operator's full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import compression_quality, decontamination, html_extraction, language_id, licenses, mixing, quality_rules, toxicity
from postlens.llm.lexical_search import searched
from postlens.llm.near_duplicates import near_duplicate_classes
from postlens.llm.periodic_runs import periodic_runs
from postlens.llm.personal_data import KINDS, personal_data
from postlens.llm.sampling import held_out
from postlens.llm.url_filter import UrlRule, judge_urls


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is toxic."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, _table(spark, tables_dir, "labels"))
    scored = model.score(documents, output="score")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document, and whether the learnt rules keep it."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = quality_rules.fit(documents, _table(spark, tables_dir, "labels"))
    counted = documents.select("doc_id", quality_rules.text_statistics(F.col("text")).alias("s"))
    counts = lambda name: F.col(f"s.{name}")
    return counted.select(
        "doc_id", "s.n_words", "s.word_chars", "s.n_symbols", "s.n_dup_lines", "s.n_repeat_words",
        quality_rules.base_failed(counts).alias("base_failed"), quality_rules.verdict(rules, counts).alias("kept"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document."""
    documents = _table(spark, tables_dir, "documents")
    language = language_id.identifier(language_id.fit(documents))
    found = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is of good quality."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    quality = compression_quality.scorer(compression_quality.fit(documents, _table(spark, tables_dir, "labels")))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(F.col("text")).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= compression_quality.GOOD_FROM, 1).otherwise(0))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicate_classes(_table(spark, tables_dir, "documents"))


def mixed_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's chance to be in the training mix, and whether it is."""
    return mixing.mixed(_table(spark, tables_dir, "documents")).select("doc_id", "mix.*")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence sentences of each document and the licences that they amount to."""
    documents = _table(spark, tables_dir, "documents")
    scanned = documents.select("doc_id", licenses.sentence_ids(F.col("text")).alias("sentences"))
    return scanned.withColumn("licenses", licenses.licenses(F.col("sentences")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds a copy of, also an edited one."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    leaks = decontamination.finder(documents, _table(spark, tables_dir, "benchmark"))
    found = documents.select("doc_id", F.explode(leaks(F.col("text"))).alias("leak"))
    return found.select("doc_id", "leak.item_id", "leak.score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html_extraction.main_texts(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


#: Places that are known to be wanted or unwanted; other addresses are judged by what these say about similar ones.
URL_RULES = [
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each web page's address is allowed or blocked."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """For each document the number of its periodic runs, the longest one, and digests of all runs and of the collapsed text.

    The longest run (ties: smallest start, then period) is given by start,
    length, period and exponent_milli, all null if there is none.
    """
    found = documents.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    ranked = F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"], run.alias("run")))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    report = found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.array_max(ranked)["run"].alias("longest"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    exponent = F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli")
    return report.select("doc_id", "n_runs", "longest.*", exponent, "runs_sha256", "collapsed_sha256")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return searched(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers and places of the personal data in each document.

    `spans` lists kind:start:end of all of it, in characters; `base_sha256` is a
    digest of the same list without revealing terms.
    """
    found = personal_data(_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
