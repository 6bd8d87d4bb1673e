"""Predefined queries over the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables.

Each ``..._SQL`` constant is a DuckDB reference query for the columns that SQL can express.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, lit, sha2, when

from edgemate.llm.alignment import align_tokens, rate_links
from edgemate.llm.byte_tokens import read_piece_model
from edgemate.llm.collocations import mine_collocations
from edgemate.llm.decontamination import flag_contaminated
from edgemate.llm.language_id import identify_language, learn_languages
from edgemate.llm.language_model import score_documents, train_language_model
from edgemate.llm.licenses import scan_licenses
from edgemate.llm.line_dedup import dedup_lines
from edgemate.llm.packing import pack_documents
from edgemate.llm.quality import judge_quality, learn_quality_rules
from edgemate.llm.simhash import near_duplicate_groups
from edgemate.llm.token_counts import count_prefix_tokens, longest_prefix_within
from edgemate.llm.token_files import read_token_files, write_token_files
from edgemate.llm.tokenizer import read_tokenizer
from edgemate.llm.url_examples import starter_urls
from edgemate.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls, learn_url_model
from edgemate.llm.vocabulary import count_vocabulary, encode_documents
from edgemate.plans.files import new_work_path
from edgemate.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_END_ID = 1
FILE_END_ID = 2
TOKEN_LIMIT = 512
URL_RULES = (
    UrlRule("com", "/", ALLOW),
    UrlRule("example.com", "/en/", BLOCK),
    UrlRule("www.example.com", "/en/", ALLOW),
    UrlRule("net", "/es/", BLOCK),
    UrlRule("net", "/fr/", BLOCK),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license notices and license texts in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions = identify_language(docs, learn_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "mean_match"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on six sevenths of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, of=7)
    vocabulary = count_vocabulary(docs.filter(~held_out))
    encoded = encode_documents(docs, vocabulary)
    model = train_language_model(encoded.filter(~held_out), vocabulary)
    return score_documents(encoded, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that already occur earlier in the corpus from each document."""
    return dedup_lines(read_corpus_table(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in packed sequences that mix sources evenly."""
    return packing_layout(read_corpus_table(spark, data_dir))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return the chunks with token id checksums."""
    return pack_documents(docs, read_tokenizer(TOKENIZER), PACKING_END_ID).select(
        "doc_id",
        "start",
        "length",
        _checksum(),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report which item matched."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus_table(spark, data_dir), benchmark)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read them back as a per-document index."""
    output_dir = new_work_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir),
        output_dir,
        read_tokenizer(TOKENIZER),
        FILE_END_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", _checksum()
    )


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how many of its characters fit in 512 tokens."""
    return count_prefix_tokens(
        read_corpus_table(spark, data_dir), read_tokenizer(TOKENIZER)
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix_within(col("prefix_tokens"), TOKEN_LIMIT).alias("fitting_chars"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash, in hexadecimal, and its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes rules learned from the labels."""
    docs = read_corpus_table(spark, data_dir)
    rules = learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    verdict_cols = "base_failed", "kept", "rejected_by"
    return judge_quality(docs, rules).select("doc_id", *count_cols, *verdict_cols)


BASE_QUALITY_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed),
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated, range(5) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 frequent phrases per language, ranked by association score."""
    return mine_collocations(read_corpus_table(spark, data_dir))


TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents),
totals AS (SELECT lang, sum(len(words))::bigint AS n FROM pieces GROUP BY lang),
windows AS (
    SELECT lang, unnest([words[i : i + 4] FOR i IN generate_series(1, len(words))]) AS five
    FROM pieces),
frequent AS (
    SELECT lang, five[:width] AS words, count(*) AS a
    FROM windows, range(1, 6) AS widths(width) WHERE width <= len(five)
    GROUP BY ALL HAVING a >= 100),
enclosed AS (
    SELECT lang, words[start : stop] AS words, a
    FROM frequent, range(1, 6) AS starts(start), range(1, 6) AS stops(stop)
    WHERE start < stop AND stop <= len(words) AND stop - start + 1 < len(words)),
scored AS (
    SELECT p.lang, array_to_string(p.words, ' ') AS phrase, p.a, head.a AS l, tail.a AS r, n,
        (1000::hugeint * p.a * n // (l::hugeint * r))::bigint AS score, cut::int AS cut
    FROM (FROM frequent EXCEPT FROM enclosed) AS p
    JOIN range(1, 5) AS cuts(cut) ON cut < len(p.words)
    JOIN frequent AS head ON head.lang = p.lang AND head.words = p.words[:cut]
    JOIN frequent AS tail ON tail.lang = p.lang AND tail.words = p.words[cut + 1 :]
    JOIN totals ON totals.lang = p.lang
    QUALIFY row_number() OVER (PARTITION BY p.lang, phrase ORDER BY score, cut) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score, cut
FROM scored QUALIFY rank <= 2000
"""


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers' output for each document and score how common the alignments are."""
    tokenizers = read_tokenizer(TOKENIZER), read_piece_model(PIECE_MODEL)
    aligned = align_tokens(
        read_corpus_table(spark, data_dir), *tokenizers, ["groups", "id_pairs"]
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    scored = rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    count_cols = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return scored.select("doc_id", *count_cols, "groups_sha256")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by the longest matching rule, falling back to the starter model."""
    model = learn_url_model(starter_urls(spark))
    return judge_urls(read_corpus_table(spark, data_dir, "pages"), model, URL_RULES)


URL_RULES_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, map(tuple, URL_RULES)))}),
rests AS (
    SELECT page_id, if(contains(url, '://'), url[strpos(url, '://') + 3 :], '') AS rest,
        split_part(split_part(rest, '?', 1), '#', 1) AS located,
        split_part(located, '/', 1) AS written
    FROM pages),
parts AS (
    SELECT page_id, located[length(written) + 1 :] AS path,
        translate(written, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM rests)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parts LEFT JOIN rules
    ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def _in_fold(fold: int, of: int) -> Column:
    """Test whether the id string's CRC-32 modulo ``of`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _checksum() -> Column:
    return crc32("ids").alias("ids_crc32")
