"""Corpus sources: stored file lines, real text files, and document ids.

A corpus is a table of file lines ``(file_path, line_no, text)``.  Files whose
names start with '.' or '_' are skipped, as a file reader skips markers and
temporary files, and a line listed more than once is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import document_id, file_name, glob_to_regex, is_hidden

CORPUS_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

TASKS_PER_SCAN = 8
LINES_PER_TASK = 1 << 16
BLOCK_BITS = 10  # blocks of 1,024 lines
WHOLE_FILE_BYTES = 4 << 20
COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst|zstd|passthrough)$"


def read_corpus_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Stored file lines, read with a fixed schema (never inferred)."""
    return spark.read.schema(CORPUS_LINES_SCHEMA).parquet(*paths)


def readable_lines(lines: DataFrame) -> DataFrame:
    """Lines ``(file_path, line_no, text)`` of readable files, each line once.

    Adds ``file_name`` and ``doc_id``.  A line listed twice is an exact copy,
    so whole rows are de-duplicated with a hash aggregate.  Lines are shuffled in
    blocks of neighbours: even a very large file is spread over all tasks, and a
    task that counts terms afterwards meets a document's terms together.

    Each partition of the scan is dealt to ``TASKS_PER_SCAN`` tasks, or to more if these
    would get over ``LINES_PER_TASK`` lines on average.  So a task's lines, and the memory
    to tell them apart and to count their terms, don't grow with the corpus.  Counting the
    lines of stored tables reads no text.  The columns ``block``, whose
    lines of one file lie in one task, and ``doc_id``, which notes the number of tasks,
    let :func:`tessera.operators.text.term_counts` keep to that.
    """
    name = file_name(F.col("file_path"))
    block = F.shiftright("line_no", BLOCK_BITS).alias("block")
    tasks = max(1, TASKS_PER_SCAN * lines.rdd.getNumPartitions(), -(-lines.count() // LINES_PER_TASK))
    return (lines.where(~is_hidden(name))
            .select("file_path", "line_no", "text", block)
            .repartition(tasks, "file_path", "block").distinct()
            .withColumn("file_name", file_name(F.col("file_path")))
            .withColumn("doc_id", document_id(F.col("file_name")).alias("doc_id", metadata={"tasks": tasks})))


def visible_lines(lines: DataFrame) -> DataFrame:
    """Lines of readable files with ``doc_id``, repeats kept.

    For questions a repeated line cannot change (which terms occur, which
    documents hold a term, how many documents there are) this skips the
    de-duplication shuffle of the whole text.
    """
    name = file_name(F.col("file_path"))
    return (lines.where(~is_hidden(name)).select("file_path", "line_no", "text")
            .withColumn("doc_id", document_id(file_name(F.col("file_path")))))


def corpus_scan(lines: DataFrame) -> DataFrame:
    """(file_name, file_path, line_no, text): one row per line of a readable file."""
    return readable_lines(lines).select("file_name", "file_path", "line_no", "text")


def corpus_scan_paths(spark: SparkSession, *paths: str) -> DataFrame:
    """corpus_scan over several stored roots at once; their union, no line twice."""
    return corpus_scan(read_corpus_lines(spark, *paths))


def filtered_scan(lines: DataFrame, root: str, recursive: bool = True,
                  glob: str | None = None) -> DataFrame:
    """(file_path, line_no, text) of readable files below ``root`` matching ``glob``.

    With ``recursive`` files at any depth count, otherwise only direct
    children of ``root``.  The glob applies to the file name, case-sensitively.
    """
    prefix = root.rstrip("/") + "/"
    rel = F.substring(F.col("file_path"), len(prefix) + 1, 1 << 30)
    cond = F.col("file_path").startswith(prefix)
    if not recursive:
        cond = cond & (F.instr(rel, "/") == 0)
    if glob:
        cond = cond & file_name(F.col("file_path")).rlike(glob_to_regex(glob))
    return readable_lines(lines.where(cond)).select("file_path", "line_no", "text")


def document_ids(lines: DataFrame) -> DataFrame:
    """(file_path, doc_id) for every readable file; folders play no part."""
    name = file_name(F.col("file_path"))
    return (lines.select("file_path").where(~is_hidden(name)).distinct()
            .select("file_path", document_id(file_name(F.col("file_path"))).alias("doc_id")))


def _file_reader(spark: SparkSession, form: str, recursive: bool, glob: str | None):
    reader = spark.read.format(form)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.option("pathGlobFilter", glob) if glob else reader


def _visible_files(files: DataFrame) -> DataFrame:
    """Plain ``file_path`` from the listing's ``uri``, without hidden files.

    The uri is percent-decoded, keeping a literal '+'.  The listing leaves out most
    names starting with '.' or '_', but keeps those that also hold a '='.
    """
    path = F.url_decode(F.replace(F.col("uri"), F.lit("+"), F.lit("%2B")))
    named = files.withColumn("file_path", F.regexp_replace(path, "^file:(//)?", "")).drop("uri")
    return named.where(~is_hidden(file_name(F.col("file_path"))))


def read_text_files(spark: SparkSession, paths: list[str], recursive: bool = False,
                    glob: str | None = None) -> DataFrame:
    """Real text files as ``(file_path, text)`` lines, the line-reader form of a corpus.

    ``recursive`` descends into folders and ``glob`` keeps matching file names,
    both applied by the file listing itself.  Names starting with '.' or '_'
    are skipped, and so is a byte-order mark that opens a file.

    Opening a file line by line costs more than reading a small one, so files of up to
    ``WHOLE_FILE_BYTES`` are read whole and then split.  Large and compressed files are
    read line by line.
    """
    files = _file_reader(spark, "binaryFile", recursive, glob).load(paths)
    path = F.col("_metadata.file_path")
    by_line = (F.col("_metadata.file_size") > WHOLE_FILE_BYTES) | path.rlike(COMPRESSED)
    content = F.col("content").cast("string")
    content = F.when(content.startswith("\ufeff"), F.substring(content, F.lit(2), F.length(content))).otherwise(content)
    # What follows the last line break is a line only if it isn't empty.
    lines = F.split(F.regexp_replace(content, r"(\r\n|\n|\r)\z", ""), "\r\n|\n|\r", -1)
    raw = files.where(~by_line & (F.length(content) > 0)).select(path.alias("uri"), F.explode(lines).alias("text"))
    if files.where(by_line).select("path").head():
        large = _file_reader(spark, "text", recursive, glob).load(paths).where(by_line)
        raw = raw.unionByName(large.select(path.alias("uri"), F.col("value").alias("text")))
    return _visible_files(raw).select("file_path", "text")


def listed_documents(spark: SparkSession, paths: list[str], recursive: bool = False,
                     glob: str | None = None) -> DataFrame:
    """(file_path, doc_id) of the files that :func:`read_text_files` reads, blank ones too.

    Only the listing is read, no file's content.  It leaves out files of no bytes.
    """
    files = _file_reader(spark, "binaryFile", recursive, glob).load(paths).select(F.col("_metadata.file_path").alias("uri"))
    return _visible_files(files).select("file_path", document_id(file_name(F.col("file_path"))).alias("doc_id"))


def text_corpus(files: DataFrame) -> DataFrame:
    """Document lines ``(doc_id, text)`` from ``(file_path, text)`` lines of real files."""
    return files.select(document_id(file_name(F.col("file_path"))).alias("doc_id"), "text")
