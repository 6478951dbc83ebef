"""Queries that run each operator on a full table from a directory of ``<table>.parquet`` exports.

Results contain counts and digests instead of large outputs, so that runs are easy to compare.
The SQL constants are the DuckDB equivalents, for the queries that can be expressed in SQL.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import bpe, curriculum, language, secret_scan, url_filter, warc
from hirelake.llm.line_blocks import extract_main_text
from hirelake.llm.near_dedup import NearDedupConfig, find_near_duplicate_groups
from hirelake.llm.packing import pack_documents
from hirelake.llm.periodic_runs import periodic_runs
from hirelake.llm.quality import evaluate_quality
from hirelake.llm.top_k import quantize_embeddings, top_k_search
from hirelake.scale.partitions import spread
from hirelake.session import new_scratch_path
from hirelake.sources.folders import Folder

# Rules that override the blocklist, as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Weights at the start, middle and end of training: decreasing, constant and increasing schedules.
# Their averages over the whole of training are 5, 2 and 1.
SCHEDULES = ((7, 5, 3), (2, 2, 2), (0.25, 0.75, 2.25))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, Mahalanobis distance and ``kept`` flag."""
    quality_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "distance", "stratum"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict from ``URL_RULES``, falling back to a host blocklist.

    The blocklist combines link farms detected in the corpus, hosts with spam keywords in their
    names, and the ``host`` column of ``blocked_hosts.parquet`` if that table exists.
    """
    pages_df = read_table(spark, data_dir, "pages")
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules_df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_structs))
        .toDF("verdict", "host", "path")
    )
    blocklist_df = url_filter.find_link_farms(pages_df).union(
        url_filter.find_hosts_by_keyword(pages_df)
    )
    if Folder(spark, f"{data_dir}/blocked_hosts.parquet").exists():
        blocklist_df = blocklist_df.union(
            read_table(spark, data_dir, "blocked_hosts").select("host")
        )
    return url_filter.apply_url_rules(pages_df, rules_df, blocklist_df)


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
           regexp_replace(host, '{url_filter.USERINFO_AND_PORT_PATTERN}', '', 'g') AS bare_host,
           regexp_replace(html, '{url_filter.LINK_PATTERN}', '', 'g') AS unlinked,
           2 * length(regexp_replace(unlinked, '{url_filter.NON_VISIBLE_PATTERN}', '', 'g'))
               < length(regexp_replace(html, '{url_filter.NON_VISIBLE_PATTERN}', '', 'g')) AS is_links
    FROM pages),
spam AS (
    SELECT bare_host AS host FROM urls WHERE bare_host <> '' GROUP BY bare_host
    HAVING count(*) >= 5 AND 100 * count(*) FILTER (is_links) >= 80 * count(*)
        OR regexp_split_to_array(bare_host, '[^a-z]+') && {list(url_filter.SPAM_WORDS)}),
matched AS (
    SELECT u.*,
           (SELECT arg_max(r, length(r.host || r.path)) FROM rules r
            WHERE ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)) AS best,
           (SELECT arg_max(s.host, length(s.host)) FROM spam s
            WHERE ends_with('.' || u.bare_host, '.' || s.host)) AS spam_host
    FROM urls u)
SELECT page_id, host, path, best.host || best.path AS rule,
       coalesce(best.verdict, if(spam_host IS NULL, 'allow', 'block')) AS verdict,
       if(best IS NULL, spam_host, NULL) AS blocked_host
FROM matched
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding, by quantized inner product."""
    vectors_df = quantize_embeddings(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=256
    )
    neighbours_df = top_k_search(vectors_df.filter("id % 50 = 0"), vectors_df, k=5)
    return neighbours_df.withColumnRenamed("id", "vec_id")


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity of three-word shingles."""
    docs_df = spread(read_table(spark, data_dir, "documents"))
    return find_near_duplicate_groups(
        docs_df, NearDedupConfig(shingle_words=3, percent=85)
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, and their maximum guess cost.

    Spans from the fixed patterns cover the whole match, so an assignment's span starts at its name.
    """
    docs_df = spread(read_table(spark, data_dir, "documents"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    texts_df = docs_df.select("doc_id", "text")
    return secret_scan.with_secret_spans(texts_df, "found", whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("found").alias("spans"),
        F.array_max("found.cost").alias("max_log10_guesses"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs_df = spread(read_table(spark, data_dir, "documents"))
    round_trip = bpe.encode_and_decode("text", bpe.Vocabulary.load())
    return docs_df.select("doc_id", round_trip.alias("trip")).select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("trip.ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third are ``held_out`` from training to measure accuracy."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 3, F.lit(1))
    model = language.train_language_model(docs_df.filter(~held_out))
    predicted = language.predict_language("text", model).alias("predicted")
    return (
        spread(docs_df)
        .select("doc_id", held_out.alias("held_out"), predicted)
        .select("doc_id", "held_out", "predicted.*")
        .withColumnRenamed("lang", "lang_pred")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared scratch storage, normalise them and read them back."""
    archive_dir = new_scratch_path(spark, "archives")
    pages_df = read_table(spark, data_dir, "pages")
    archives = warc.write_archives(
        pages_df, f"{archive_dir}/monolithic", datetime.now(UTC)
    )
    report_df = warc.normalise_archives(archives, f"{archive_dir}/normalised")
    if error_row := report_df.filter("error IS NOT NULL").first():
        raise OSError(f"{error_row.source}: {error_row.error}")

    get_field = F.col("fields").getItem
    is_revisit = get_field("warc-type") == "revisit"
    declared_bytes = F.col("http_fields")["content-length"].cast("long")
    declared_digest = F.substring_index(get_field("warc-payload-digest"), ":", -1)
    return warc.read_records(
        warc.read_index(spark, f"{archive_dir}/normalised")
    ).select(
        get_field("page-id").cast("long").alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        get_field("warc-type").alias("record_type"),
        get_field("refers-to-page-id").cast("long").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = f"""
WITH digested AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
referring AS (
    SELECT *, if(payload_bytes >= {warc.MIN_REVISIT_BYTES},
                 nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id),
                 NULL) AS refers_to
    FROM digested)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages_df = spread(read_table(spark, data_dir, "pages"))
    texts_df = pages_df.select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's location and checksum."""
    docs_df = spread(read_table(spark, data_dir, "documents"))
    return pack_documents(docs_df, bpe.Vocabulary.load()).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in a 1.5-epoch curriculum."""
    sizes_df = curriculum.compute_document_sizes(
        read_table(spark, data_dir, "documents")
    )
    schedules = curriculum.assign_schedules_round_robin(sizes_df, SCHEDULES)
    plan = curriculum.plan_curriculum(
        sizes_df, schedules, curriculum.TrainingBudget(share=1.5, max_epochs=2)
    )
    usage_df = plan.readings.groupBy("row").agg(
        F.sum("words").alias("taken"),
        F.min("position").alias("first_position"),
        F.min("offset").alias("first_offset"),
    )
    return plan.documents.join(usage_df.hint("merge"), "row", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "first_position",
        "first_offset",
    )


def periodic_run_report(docs_df: DataFrame) -> DataFrame:
    """Return each document's run count and longest run, with digests of its runs and collapsed text.

    Ties are broken by the earliest run. If there are no runs, the four longest-run columns are null.
    """
    runs = F.col("found.runs")
    longest = F.col("longest")
    longest_index = F.array_position(runs["length"], F.array_max(runs["length"])) - 1
    lines = F.transform(
        runs,
        lambda run: F.format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    return (
        docs_df.select("doc_id", periodic_runs("text").alias("found"))
        .withColumn("longest", F.get(runs, longest_index.cast("int")))
        .select(
            "doc_id",
            F.size(runs).cast("long").alias("n_runs"),
            "longest.*",
            F.call_function("div", 1000 * longest["length"], longest["period"]).alias(
                "exponent_milli"
            ),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
        )
    )
