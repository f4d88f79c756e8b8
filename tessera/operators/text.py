"""Term weighting over a corpus: tokens, counts, frequencies and TF-IDF.

Every function takes and returns DataFrames.  A corpus here is a table with
at least ``doc_id`` and ``text`` (one row per line; a document spans many
rows), as produced by :func:`tessera.sources.corpus.readable_lines`.

Plan shape.  Term counts aggregate on (doc_id, term) with a map-side partial
aggregate, so a common term or a very large document never lands whole in one
task.  Per-document and per-term totals are aggregates joined back, not
windows.  Spark broadcasts them while they are small; otherwise the rows of each
document or term are joined in up to ``SHARES`` separate shares, so a hot one is
spread over tasks (see :func:`with_group_total`).  The corpus size is a scalar
subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.text import float32, tokenize

DENOMINATORS = ("distinct", "tokens")

SHARES = 16  # a power of two


def tokens(corpus: DataFrame) -> DataFrame:
    """(doc_id, term): one row per token occurrence."""
    return corpus.select("doc_id", F.explode(tokenize(F.col("text"))).alias("term"))


def noted_tasks(rows: DataFrame) -> int | None:
    """The number of tasks noted on ``doc_id``, if the session's own number for shuffles is smaller."""
    tasks = rows.schema["doc_id"].metadata.get("tasks", 0)
    return tasks if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def term_counts(corpus: DataFrame) -> DataFrame:
    """(doc_id, term, n): occurrences of each term in each document.

    The explicit null filters (tokens and document ids are never null) make
    every later use of the counts carry the same constraints, so Spark can
    reuse one shuffle of the counts across branches of a plan.

    Lines of :func:`tessera.sources.corpus.readable_lines` that lie in more tasks than
    the session's shuffles have are counted there, block by block, and the blocks' counts
    are summed in as many tasks.  So the memory of a task doesn't grow with the corpus.
    """
    known = F.col("doc_id").isNotNull() & F.col("term").isNotNull()
    tasks = noted_tasks(corpus)
    if tasks is None or not {"file_path", "block"} <= set(corpus.columns):
        return tokens(corpus).where(known).groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("n"))
    toks = corpus.select("file_path", "block", "doc_id", F.explode(tokenize(F.col("text"))).alias("term")).where(known)
    counted = toks.groupBy("file_path", "block", "doc_id", "term").agg(F.count(F.lit(1)).alias("n"))
    return (counted.select("doc_id", "term", "n").repartition(tasks, "doc_id", "term")
            .groupBy("doc_id", "term").agg(F.sum("n").alias("n")))


def document_count(corpus: DataFrame) -> Column:
    """Number of distinct documents, including those without tokens, as a scalar."""
    return corpus.select(F.count_distinct("doc_id")).scalar()


def rows_of(n: Column) -> Column:
    """Number of count rows (every count is at least 1).

    Written over ``n`` rather than as count(*) so that every aggregate over
    the counts reads the same columns: Spark then computes the counts once
    and reuses that shuffle for the per-document and per-term branches.
    """
    return F.count_if(n >= 1)


def _size(denominator: str) -> Column:
    if denominator == "distinct":
        return rows_of(F.col("n")).cast("long")
    if denominator == "tokens":
        return F.sum("n").cast("long")
    raise ValueError(f"denominator must be one of {DENOMINATORS}, got {denominator!r}")


def document_sizes(counts: DataFrame, denominator: str = "distinct") -> DataFrame:
    """(doc_id, doc_size): distinct terms ("distinct") or tokens ("tokens") per document."""
    return counts.groupBy("doc_id").agg(_size(denominator).alias("doc_size"))


def with_group_total(rows: DataFrame, counts: DataFrame, key: str, member: str, name: str,
                     total: Column) -> DataFrame:
    """``rows`` with ``name``: the aggregate ``total`` over the rows of ``counts`` of equal ``key``.

    A key's rows are dealt to ``SHARES`` shares by a hash of ``member``, and the join
    is on key and share, so no task gets all rows of a hot key.  The aggregate notes
    the shares in which a key occurs as bits of one number, and its total is repeated
    for those alone: a rare key's total isn't copied.  Every (key, member) of
    ``rows`` must occur in ``counts``.  Counts of a large corpus are joined in as many
    tasks as held its lines.
    """
    # Never null, so Spark adds no null filter to one branch and they still share the counts' shuffle.
    share = F.xxhash64(member).bitwiseAND(F.lit(SHARES - 1)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1), share)
    totals = counts.groupBy(key).agg(total.alias(name), F.bit_or(bit).alias("_shares"))
    held = F.filter(F.sequence(F.lit(0), F.lit(SHARES - 1)),
                    lambda s: F.call_function("shiftright", F.col("_shares"), s) % 2 == 1)
    shared, tasks = rows.withColumn("_share", share), noted_tasks(rows)
    return ((shared.repartition(tasks, key, "_share") if tasks else shared)
            .join(totals.select(key, name, F.explode(held).alias("_share")), [key, "_share"])
            .drop("_share"))


def term_frequencies(counts: DataFrame, denominator: str = "distinct") -> DataFrame:
    """(doc_id, term, n, doc_size).  The ratio n / doc_size is left to the caller."""
    return with_group_total(counts, counts, "doc_id", "term", "doc_size", _size(denominator)).select(
        "doc_id", "term", "n", "doc_size")


def document_frequencies(counts: DataFrame, n_docs: Column | int) -> DataFrame:
    """(term, df, idf): documents holding each term and log10(n_docs / df), unsmoothed.

    ``counts`` holds one row per document and term, so counting rows counts
    documents without a DISTINCT.
    """
    df = counts.groupBy("term").agg(rows_of(F.col("n")).alias("df"))
    return df.select("term", "df", _idf(n_docs, F.col("df")).alias("idf"))


def _idf(n_docs: Column | int, df: Column) -> Column:
    n_docs = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return F.log10(n_docs.cast("double") / df)


def tfidf_weights(counts: DataFrame, n_docs: Column | int,
                  denominator: str = "distinct") -> DataFrame:
    """(doc_id, term, tfidf) in double from (doc_id, term, n) counts.

    Document sizes and document frequencies are both aggregates of the same
    counts and keep ``n`` in their inputs, so the three branches share one
    computation of the counts (Spark reuses its shuffle output).
    """
    freqs = with_group_total(term_frequencies(counts, denominator), counts, "term", "doc_id", "idf",
                             _idf(n_docs, rows_of(F.col("n"))))
    return freqs.select("doc_id", "term",
                        (F.col("n") / F.col("doc_size") * F.col("idf")).alias("tfidf"))


def tfidf(corpus: DataFrame, denominator: str = "distinct", n_docs: Column | int | None = None) -> DataFrame:
    """TF-IDF in one plan: term frequency times log10(n_docs / df), in double.

    ``n_docs`` defaults to the number of distinct documents of the corpus,
    including documents whose lines hold no token.
    """
    counts = term_counts(corpus)
    total = document_count(corpus) if n_docs is None else n_docs
    return tfidf_weights(counts, total, denominator)


def tfidf_float32(freqs: DataFrame, n_docs: int = 4, counts: DataFrame | None = None) -> DataFrame:
    """Scores with 32-bit rounding at three steps and a fixed corpus size.

    tfidf = f32(f32(n / doc_size) * log10(f32(n_docs / df))); the logarithm
    and product are taken in double.  df counts the rows of each term in
    ``counts`` when given (so that the counts are computed once for both
    branches), else in ``freqs``.  The corpus size is a fixed constant
    (four by default, the compatibility setting of the stored chain) rather
    than a count, so terms in more than ``n_docs`` documents score below zero;
    they are kept.
    """
    scored = with_group_total(freqs, freqs if counts is None else counts, "term", "doc_id", "df",
                              rows_of(F.col("n")))
    tf = float32(F.col("n") / F.col("doc_size")).cast("double")
    idf = F.log10(float32(F.lit(float(n_docs)) / F.col("df")).cast("double"))
    return scored.select("doc_id", "term", float32(tf * idf).alias("tfidf"))


def tfidf_compat(corpus: DataFrame, n_docs: int = 4) -> DataFrame:
    """Compatibility TF-IDF from a corpus: fixed corpus size, float32 steps."""
    counts = term_counts(corpus)
    return tfidf_float32(term_frequencies(counts, "distinct"), n_docs, counts)


def top_terms(weights: DataFrame, k: int = 5) -> DataFrame:
    """(doc_id, rank, term, tfidf): the k best terms per document.

    Ordered by tfidf descending, then term in code-point order.  The rank
    filter lets Spark limit each group before and after the shuffle, so a
    document with many terms sends only k rows per input partition.
    """
    w = Window.partitionBy("doc_id").orderBy(F.col("tfidf").desc(), F.col("term").asc())
    return (weights.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("doc_id", F.col("rank").cast("int").alias("rank"), "term", "tfidf"))


def term_totals(counts: DataFrame) -> DataFrame:
    """(term, total, df): corpus-wide occurrences and documents per term."""
    return counts.groupBy("term").agg(F.sum("n").cast("long").alias("total"),
                                      rows_of(F.col("n")).alias("df"))


def document_profile(lines: DataFrame) -> DataFrame:
    """(doc_id, files, lines, tokens, distinct_terms) for every document.

    ``lines`` holds (doc_id, file_path, line_no, text) with each line once.
    Documents without tokens get zero tokens and terms.
    """
    per_doc = lines.groupBy("doc_id").agg(
        F.count_distinct("file_path").alias("files"), F.count(F.lit(1)).alias("lines"))
    words = term_counts(lines).groupBy("doc_id").agg(
        F.sum("n").cast("long").alias("tokens"), F.count(F.lit(1)).alias("distinct_terms"))
    return per_doc.join(words, "doc_id", "left").select(
        "doc_id", "files", "lines",
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        F.coalesce("distinct_terms", F.lit(0)).cast("long").alias("distinct_terms"))


def corpus_statistics(lines: DataFrame) -> DataFrame:
    """One row: documents, lines, tokens, doc_term_pairs, distinct_terms, max_df, at_tokens.

    Pair-level and term-level figures are each one struct-valued scalar
    subquery over the same counts; the de-duplication shuffle is shared, and
    so is the count shuffle when adaptive execution reuses it between the
    two subqueries.
    """
    counts = term_counts(lines)
    pairs = counts.agg(F.struct(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("tokens"),
        rows_of(F.col("n")).cast("long").alias("pairs"),
        F.coalesce(F.sum(F.when(F.col("term").contains("@"), F.col("n")).otherwise(0)), F.lit(0))
        .cast("long").alias("at_tokens"))).scalar()
    terms = counts.groupBy("term").agg(rows_of(F.col("n")).alias("df")).agg(F.struct(
        F.count(F.lit(1)).cast("long").alias("distinct_terms"),
        F.coalesce(F.max("df"), F.lit(0)).cast("long").alias("max_df"))).scalar()
    base = lines.agg(F.count_distinct("doc_id").alias("documents"),
                     F.count(F.lit(1)).alias("lines"))
    return base.select(
        "documents", "lines", pairs["tokens"].alias("tokens"),
        pairs["pairs"].alias("doc_term_pairs"), terms["distinct_terms"].alias("distinct_terms"),
        terms["max_df"].alias("max_df"), pairs["at_tokens"].alias("at_tokens"))


def approx_distinct_terms(corpus: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: a HyperLogLog++ estimate of the number of distinct terms."""
    return tokens(corpus).agg(F.approx_count_distinct("term", rsd).cast("long").alias("distinct_terms"))


def frequent_terms(corpus: DataFrame, min_share: float = 0.01) -> DataFrame:
    """(term, df_estimate) for terms in at least ``min_share`` of the documents.

    Document frequencies are counted with a partial aggregate per term; the
    corpus size is a scalar subquery, so only the qualifying terms leave the
    final aggregation.  Only the presence of a term in a document matters, so
    ``corpus`` may repeat lines.
    """
    counts = term_counts(corpus)
    n_docs = document_count(corpus)
    dfs = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df_estimate"))
    return dfs.where(F.col("df_estimate") >= F.lit(min_share) * n_docs).select(
        "term", F.col("df_estimate").cast("long"))


def document_length_quantiles(corpus: DataFrame, quantiles=(0.5, 0.9, 0.99),
                              accuracy: int = 10000) -> DataFrame:
    """(quantile, tokens): approximate quantiles of tokens per document.

    Documents without tokens count as zero.  ``percentile_approx`` keeps a
    mergeable sketch per partition, so no document list is gathered.
    """
    per_doc = (corpus.select("doc_id", F.size(tokenize(F.col("text"))).alias("t"))
               .groupBy("doc_id").agg(F.sum("t").cast("long").alias("tokens")))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = per_doc.agg(F.percentile_approx("tokens", qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "tokens")).select(
        F.element_at(qs, F.col("i") + 1).alias("quantile"), F.col("tokens").cast("long"))


# --- Reference SQL (DuckDB) for the corpus operators -------------------------------
# Readable lines: hidden names out, each (file_path, line_no) once, doc_id the
# name without its last extension.
READABLE_LINES_SQL = r"""
readable AS (
  SELECT file_path, line_no, any_value(text) AS text,
         regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.[^.]*$', '') AS doc_id
  FROM corpus_lines
  WHERE left(regexp_extract(file_path, '[^/]*$'), 1) NOT IN ('.', '_')
  GROUP BY file_path, line_no
),
toks AS (
  SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS term FROM readable
),
counts AS (SELECT doc_id, term, count(*)::BIGINT AS n FROM toks GROUP BY doc_id, term)
"""

TOKENS_SQL = "WITH " + READABLE_LINES_SQL + "SELECT doc_id, term FROM toks"

TERM_COUNTS_SQL = "WITH " + READABLE_LINES_SQL + "SELECT doc_id, term, n FROM counts"

CORPUS_SCAN_SQL = "WITH " + READABLE_LINES_SQL + """
SELECT regexp_extract(file_path, '[^/]*$') AS file_name, file_path, line_no, text FROM readable"""

DOCUMENT_IDS_SQL = "WITH " + READABLE_LINES_SQL + """
SELECT DISTINCT file_path, doc_id FROM readable"""

FILTERED_SCAN_SQL = "WITH " + READABLE_LINES_SQL + r"""
SELECT file_path, line_no, text FROM readable
WHERE starts_with(file_path, '/data/corpus/') AND regexp_matches(regexp_extract(file_path, '[^/]*$'), '^[^/]*\.txt$')"""

TERM_FREQUENCIES_SQL = "WITH " + READABLE_LINES_SQL + """
SELECT doc_id, term, n, (count(*) OVER (PARTITION BY doc_id))::BIGINT AS doc_size FROM counts"""

TERM_FREQUENCIES_TOKENS_SQL = "WITH " + READABLE_LINES_SQL + """
SELECT doc_id, term, n, (sum(n) OVER (PARTITION BY doc_id))::BIGINT AS doc_size FROM counts"""

DOCUMENT_FREQUENCIES_SQL = "WITH " + READABLE_LINES_SQL + """
SELECT term, count(*)::BIGINT AS df,
       log10((SELECT count(DISTINCT doc_id) FROM readable)::DOUBLE / count(*)) + 0.0 AS idf
FROM counts GROUP BY term"""

TFIDF_SQL = "WITH " + READABLE_LINES_SQL + """,
f AS (SELECT doc_id, term, n, count(*) OVER (PARTITION BY doc_id) AS doc_size,
             count(*) OVER (PARTITION BY term) AS df FROM counts)
SELECT doc_id, term,
       n::DOUBLE / doc_size * log10((SELECT count(DISTINCT doc_id) FROM readable)::DOUBLE / df) + 0.0 AS tfidf
FROM f"""

TFIDF_TOKENS_SQL = "WITH " + READABLE_LINES_SQL + """,
f AS (SELECT doc_id, term, n, sum(n) OVER (PARTITION BY doc_id) AS doc_size,
             count(*) OVER (PARTITION BY term) AS df FROM counts)
SELECT doc_id, term,
       n::DOUBLE / doc_size * log10((SELECT count(DISTINCT doc_id) FROM readable)::DOUBLE / df) + 0.0 AS tfidf
FROM f"""

TFIDF_COMPAT_SQL = "WITH " + READABLE_LINES_SQL + """,
f AS (SELECT doc_id, term, n, count(*) OVER (PARTITION BY doc_id) AS doc_size,
             count(*) OVER (PARTITION BY term) AS df FROM counts)
SELECT doc_id, term,
       CAST(CAST(CAST(n AS DOUBLE) / doc_size AS FLOAT)::DOUBLE
            * log10(CAST(4.0 / df AS FLOAT)::DOUBLE) AS FLOAT) AS tfidf
FROM f"""

TOP_TERMS_PER_DOCUMENT_SQL = "WITH " + READABLE_LINES_SQL + """,
f AS (SELECT doc_id, term, n, count(*) OVER (PARTITION BY doc_id) AS doc_size,
             count(*) OVER (PARTITION BY term) AS df FROM counts),
w AS (SELECT doc_id, term,
             n::DOUBLE / doc_size * log10((SELECT count(DISTINCT doc_id) FROM readable)::DOUBLE / df) + 0.0 AS tfidf
      FROM f),
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY tfidf DESC, term COLLATE "binary" ASC) AS rank FROM w)
SELECT doc_id, rank::INTEGER AS rank, term, tfidf FROM r WHERE rank <= 5"""

TERM_TOTALS_SQL = "WITH " + READABLE_LINES_SQL + """
SELECT term, sum(n)::BIGINT AS total, count(*)::BIGINT AS df FROM counts GROUP BY term"""

DOCUMENT_SIZES_SQL = "WITH " + READABLE_LINES_SQL + """,
d AS (SELECT doc_id, count(DISTINCT file_path)::BIGINT AS files, count(*)::BIGINT AS lines
      FROM readable GROUP BY doc_id),
t AS (SELECT doc_id, sum(n)::BIGINT AS tokens, count(*)::BIGINT AS distinct_terms FROM counts GROUP BY doc_id)
SELECT d.doc_id, files, lines, coalesce(tokens, 0)::BIGINT AS tokens,
       coalesce(distinct_terms, 0)::BIGINT AS distinct_terms
FROM d LEFT JOIN t USING (doc_id)"""

CORPUS_STATISTICS_SQL = "WITH " + READABLE_LINES_SQL + """
SELECT (SELECT count(DISTINCT doc_id) FROM readable)::BIGINT AS documents,
       (SELECT count(*) FROM readable)::BIGINT AS lines,
       (SELECT coalesce(sum(n), 0) FROM counts)::BIGINT AS tokens,
       (SELECT count(*) FROM counts)::BIGINT AS doc_term_pairs,
       (SELECT count(DISTINCT term) FROM counts)::BIGINT AS distinct_terms,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM counts GROUP BY term))::BIGINT AS max_df,
       (SELECT coalesce(sum(n), 0) FROM counts WHERE contains(term, '@'))::BIGINT AS at_tokens"""
