"""Queries that run each operator on a full table with production settings, replacing large outputs with digests."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from demandloom.functions.numbers import integer_divide
from demandloom.llm import recipe
from demandloom.llm.bpe import BytePairCodec, read_ranks
from demandloom.llm.embedding_dedup import group_similar_embeddings
from demandloom.llm.periodic_runs import collapse_runs
from demandloom.llm.quality_rules import (
    fit_line_labeller,
    apply_quality_rules,
    build_spliced_examples,
)
from demandloom.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from demandloom.llm.simhash import group_near_duplicates
from demandloom.llm.tables import DOCUMENTS, EMBEDDINGS, PAGES, read_corpus
from demandloom.llm.token_files import read_token_files, write_token_files
from demandloom.llm.tokenizing import LibraryEncoder, resolve_tokenizer_path
from demandloom.llm.top_k import quantise, top_inner_products
from demandloom.llm.warc import get_page_captures, read_warc, write_warc
from demandloom.runtime import new_scratch_path
from demandloom.sources.tables import Source, read_table


def packed_sequences(
    spark: SparkSession, source: Source, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences and a checksum of its token ids."""
    return recipe.pack_training_sequences(
        read_corpus(spark, source, DOCUMENTS), tokenizer_dir
    ).drop("ids")


def simhash_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's fingerprint as 16 hex digits and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus(spark, source, DOCUMENTS))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def bpe_round_trip(
    spark: SparkSession, source: Source, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec(
        spark,
        read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)),
    )
    encoded = read_corpus(spark, source, DOCUMENTS).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return encoded.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's probability of good quality, predicted label and held-out flag."""
    return _classify_documents(spark, source, recipe.QUALITY_CLASSIFIER)


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    return _classify_documents(spark, source, recipe.TOXICITY_CLASSIFIER)


def embedding_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95, its group and whether deduplication keeps it."""
    return group_similar_embeddings(
        read_table(spark, source, EMBEDDINGS), threshold=0.95
    )


def secret_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's secret count per base rule, a digest of those spans, and the spans from all rules.

    Base rule spans cover the full match, so the span of an assignment starts at the variable name.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    return find_secrets(read_corpus(spark, source, DOCUMENTS), rules).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def warc_round_trip(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to ``output`` (default: a scratch path) and read back each page's capture."""
    archives = write_warc(
        read_corpus(spark, source, PAGES), output or new_scratch_path(spark, "warc")
    )
    return get_page_captures(read_warc(archives))


def nearest_vectors(
    spark: SparkSession, source: Source, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Return the top ``k`` neighbours by inner product for each vector whose id is a multiple of ``query_step``."""
    vectors = quantise(read_table(spark, source, EMBEDDINGS), scale=256)
    return top_inner_products(
        vectors.filter(col("vec_id") % query_step == 0), vectors, k
    )


def token_file_round_trip(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token shards to ``output`` (default: a scratch path) and read back their locations."""
    output_dir = output or new_scratch_path(spark, "tokens")
    encoder = LibraryEncoder.load(
        spark, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    write_token_files(
        read_corpus(spark, source, DOCUMENTS), output_dir, encoder, end_id=2
    )
    return read_token_files(spark, output_dir).drop("ids")


def quality_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's counts, whether it fails their thresholds and whether it is kept after line labelling."""
    docs = read_corpus(spark, source, DOCUMENTS)
    crf_params = fit_line_labeller(
        build_spliced_examples(
            docs, recipe.QUALITY_CLASSIFIER.training_labels(spark, source)
        )
    )
    return apply_quality_rules(docs, crf_params).drop("is_content", "content")


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repetitive run, and digests of its runs and collapsed text.

    Runs are ranked by exponent (length / period), and ties go to the first. ``exponent_milli`` is that exponent in
    thousandths.
    """

    def max_by_exponent(acc: Column, run: Column) -> Column:
        return when(
            run["length"] * acc["period"] > acc["length"] * run["period"], run
        ).otherwise(acc)

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    best_run = aggregate("runs", get("runs", 0), max_by_exponent).alias("best")
    formatted_runs = transform("runs", format_run)
    return (
        collapse_runs(docs)
        .select("*", best_run)
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "best.start",
            "best.length",
            "best.period",
            integer_divide(1000 * col("best.length"), col("best.period")).alias(
                "exponent_milli"
            ),
            sha2(array_join(formatted_runs, ""), 256).alias("runs_sha256"),
            sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def _classify_documents(
    spark: SparkSession, source: Source, classifier: recipe.ClassifierSpec
) -> DataFrame:
    score = classifier.fit_score(spark, source).alias("score")
    scored = read_corpus(spark, source, DOCUMENTS).select(
        "doc_id", classifier.held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= classifier.threshold).cast("int")
    )
