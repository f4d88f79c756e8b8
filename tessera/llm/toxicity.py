"""Toxicity scores that see through disguised spelling.

Writers hide insults with look-alike characters (``1d10t``), spacing (``i d i o t``)
and repetition (``idiooot``).  Each such word is a noisy copy of a plain one: its
possible spellings form a lattice, and the Viterbi algorithm finds the likeliest
under a character model of the corpus.  A classifier then scores the restored
words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.near_copies import mix, shingle_bags
from tessera.llm.texts import bounded, ragged_take, split_words, store

# Labelled documents that the classifier learns from, at most, and toxic words it keeps.
SAMPLE_DOCUMENTS = 20_000
LEXICON_WORDS = 2_000
THRESHOLD = 0.7

# Letters that a character may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou"}
# Characters that may be put between letters.
SEPARATORS = " .-_*~'"
# Costs, in nats, of a look-alike, a separator or repeat left out, and any other character left out.
LOOK_ALIKE_COST, SKIP_COST, DROP_COST = 1.0, 0.5, 5.0

_BOUNDARY, _OTHER, _SIZE = 0, 27, 28  # codes: a word's edge, a to z as 1 to 26, any other letter
_DISGUISED = re.compile(r"[^\W\d_].*[0-9@$|+(*._~-]|[0-9@$!|+(*._~-].*[^\W\d_]|!.*[^\W\d_]|([^\W\d_])\1\1")
_LETTERS = re.compile(r"[^\W\d_]+")
_SYMBOL_RUN = re.compile(r"([^\w\s])\1\1+")
_EDGES = ".,;:!?\"')("


def _letter_codes() -> np.ndarray:
    """Code of every UTF-8 byte of lower-case text; -1 for bytes inside a character."""
    codes = np.zeros(256, np.int64)
    codes[ord("a"):ord("z") + 1] = np.arange(1, 27)
    codes[0x80:0xC0] = -1
    codes[0xC0:] = _OTHER
    return codes


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all runs of four letter codes in the texts that a task reads."""
    table, counts = _letter_codes().astype(np.int32), np.zeros(_SIZE**4, np.int64)
    for batch in bounded(batches, max_bytes=4_000_000):
        text = b" ".join(x.encode() for x in pc.ascii_lower(pc.fill_null(batch.column(0), "")).to_pylist())
        codes = table[np.frombuffer(b"   " + text + b" ", np.uint8)]
        codes = codes[codes >= 0]
        grams = ((codes[:-3] * _SIZE + codes[1:-2]) * _SIZE + codes[2:-1]) * _SIZE + codes[3:]
        counts += np.bincount(grams, minlength=_SIZE**4)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["gram", "n"])


def letter_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Cost (negative log probability) of each letter code after the three before it.

    Counts every text of ``docs``.  The table's size is fixed by the alphabet.
    """
    counts = np.zeros(_SIZE**4)
    grams = docs.select(F.col(text_col).alias("text")).mapInArrow(_count_letters, "gram long, n long")
    for row in grams.groupBy("gram").agg(F.sum("n").alias("n")).collect():  # at most 28^4 rows
        counts[row["gram"]] = row["n"]
    likely = np.full(1, 1 / _SIZE)
    for order in range(1, 5):  # each order falls back on the next shorter context
        table = counts.reshape(-1, _SIZE**order).sum(axis=0).reshape(-1, _SIZE)
        shorter = np.tile(likely.reshape(-1, _SIZE), (_SIZE if order > 1 else 1, 1)) if order > 1 else np.full((1, _SIZE), 1 / _SIZE)
        likely = (table + 5 * shorter) / (table.sum(axis=1, keepdims=True) + 5)
    return -np.log(likely).ravel().astype(np.float32)


def restore(word: str, costs: np.ndarray) -> list[str]:
    """The likeliest plain words behind a disguised one (lower case), by Viterbi decoding.

    A character may be itself, a letter it looks like, a separator to leave out or,
    between words, a boundary.  A state is the last three letter codes.
    """
    best = {0: (0.0, "")}
    for at, char in enumerate(word + " "):
        choices: list[tuple[int, str, float]] = []
        if char.isalpha():
            choices.append((ord(char) - 96 if "a" <= char <= "z" else _OTHER, char, 0.0))
        choices += [(ord(x) - 96, x, LOOK_ALIKE_COST) for x in LOOK_ALIKES.get(char, "")]
        if not char.isalnum():
            edge = 0.0 if at == len(word) else SKIP_COST if char in SEPARATORS and char != "*" else DROP_COST
            choices.append((_BOUNDARY, " ", edge))
        skip = None
        if at < len(word):
            repeated = at and char == word[at - 1] and char.isalpha()
            skip = SKIP_COST if char in SEPARATORS or repeated else DROP_COST if not char.isalpha() else None
        following: dict[int, tuple[float, str]] = {}
        for state, (cost, text) in best.items():
            for code, letter, extra in choices:
                gram = state * _SIZE + code
                total, then = cost + extra + float(costs[gram]), gram % _SIZE**3
                if then not in following or total < following[then][0]:
                    following[then] = (total, text + letter)
            if skip is not None and (state not in following or cost + skip < following[state][0]):
                following[state] = (cost + skip, text)
        best = following
    return min(best.values())[1].split()


def restored_words(texts: pa.Array, costs: np.ndarray, known: dict[str, list[str]]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Restored words of a batch: (document, code, words), with ``words[code]`` in ``document``.

    ``known`` remembers decoded words between batches.
    """
    starts, codes, tokens = split_words(pc.utf8_lower(pc.fill_null(texts, "")))
    spelled = tokens.to_pylist()
    numbers: dict[str, int] = {}
    flat: list[int] = []
    sizes = np.empty(len(spelled), np.int64)

    def decode(token: str) -> list[str]:
        if token not in known:
            known[token] = restore(token, costs)
        return known[token]

    for n, token in enumerate(spelled):
        bare = token.strip(_EDGES)
        if bare.isalpha() and not _DISGUISED.search(bare):
            words = [bare]
        else:
            bare = _SYMBOL_RUN.sub(" ", token.rstrip(_EDGES)).strip()
            words = _LETTERS.findall(bare)
            if words and _DISGUISED.search(bare):
                words = [*words, *decode(bare)]
        flat += [numbers.setdefault(w, len(numbers)) for w in words]
        sizes[n] = len(words)
    found, ends = ragged_take(np.concatenate([[0], np.cumsum(sizes)]), np.array(flat, np.int64), codes)
    document = np.repeat(np.arange(len(starts) - 1), np.diff(ends[starts]))

    # Three or more single characters in a row may spell a word.
    single = np.array([len(x) == 1 and (x.isalpha() or x in LOOK_ALIKES) for x in spelled], bool)[codes] if spelled else np.zeros(0, bool)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    places = np.flatnonzero(single)
    more_documents, more = [], []
    if len(places):
        breaks = np.flatnonzero((np.diff(places) > 1) | (np.diff(owner[places]) > 0)) + 1
        for run in np.split(places, breaks):
            if len(run) >= 3:
                for word in decode(" ".join(spelled[c] for c in codes[run])):
                    more_documents.append(owner[run[0]])
                    more.append(numbers.setdefault(word, len(numbers)))
    return (np.concatenate([document, np.array(more_documents, np.int64)]), np.concatenate([found, np.array(more, np.int64)]),
            list(numbers))


@dataclass
class ToxicityModel:
    """Letter costs, the log odds of toxic words, and the weights of the final score."""

    costs: np.ndarray
    lexicon: dict[str, float]
    weights: np.ndarray

    def features(self, texts: pa.Array, known: dict[str, list[str]]) -> np.ndarray:
        """Per text: 1, the log odds of its most toxic word, and the logarithm of its number of toxic words."""
        document, code, words = restored_words(texts, self.costs, known)
        odds = np.array([self.lexicon.get(w, 0.0) for w in words] or [0.0])
        document, value = (x[odds[code] > 0] for x in (document, odds[code])) if len(code) else (document, np.zeros(0))
        out = np.zeros((len(texts), 3))
        out[:, 0] = 1
        np.maximum.at(out[:, 1], document, value)
        out[:, 2] = np.log1p(np.bincount(document, minlength=len(texts)))
        return out


def _word_labels(costs) -> object:
    """Task function: in how many documents, and in how many toxic ones, each word occurs."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[str]] = {}
        for batch in batches:
            document, code, words = restored_words(batch.column(0), costs.value, known)
            pairs = np.unique(document * max(1, len(words)) + code)
            toxic = batch.column(1).to_numpy()[pairs // max(1, len(words))]
            each = pairs % max(1, len(words))
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array(np.bincount(each, minlength=len(words))),
                 pa.array(np.bincount(each, weights=toxic, minlength=len(words)).astype(np.int64))], names=["word", "docs", "toxic"])

    return task


def _smallest_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Four min-hashes of the five-word shingles of each text."""
    for batch in batches:
        document, element, *_ = shingle_bags(batch.column(1))
        least = np.zeros((4, batch.num_rows), np.uint64)
        for k in range(4):
            values = np.full(batch.num_rows, np.uint64(2**64 - 1))
            np.minimum.at(values, document, mix(element, k))
            least[k] = values
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x.view(np.int64)) for x in least)], names=["row", "a", "b", "c", "d"])


def _labelled_sample(docs: DataFrame, labels: DataFrame, sample_documents: int) -> DataFrame:
    """Stored ``text`` and ``toxic`` of at most ``sample_documents`` labelled documents.

    Of copies and near copies, which would make their words look like evidence,
    few stay: no two texts share a min-hash.
    """
    chosen = labels.dropna().orderBy(F.xxhash64("id"), "id", "toxic").limit(sample_documents)
    found = store(docs.join(F.broadcast(chosen), "id").select(F.monotonically_increasing_id().alias("row"), "text", "toxic"), "toxicity-sample")
    hashes = found.select("row", "text").mapInArrow(_smallest_shingles, "row long, a long, b long, c long, d long").toPandas()
    hashes = hashes.sort_values("row")
    for name in "abcd":
        hashes = hashes.drop_duplicates(name)
    different = docs.sparkSession.createDataFrame([(int(x),) for x in hashes["row"]], "row long")
    return found.join(F.broadcast(different), "row").select("text", "toxic")


def _fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Newton's method for a logistic regression with a small ridge penalty."""
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        chance = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (chance - labels) + ridge * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            return weights
    raise RuntimeError("the toxicity classifier did not converge")


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn from the rows of ``labels`` (id and 0/1 label; nulls are left out).

    The letter model covers all of ``docs``.  The words and their weights come from
    at most ``sample_documents`` labelled ones, chosen by a hash of their id.  A
    word counts as toxic only if its share of toxic documents can't be chance, given
    how many words were tried.  Without any label every text scores 0.5.
    """
    spark = docs.sparkSession
    costs = letter_model(docs, text_col)
    shared = spark.sparkContext.broadcast(costs)
    sample = _labelled_sample(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                              labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("toxic")), sample_documents)
    words = sample.mapInArrow(_word_labels(shared), "word string, docs long, toxic long").groupBy("word").agg(
        F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
    n_docs, n_toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    base = min(max((n_toxic or 0) / max(n_docs, 1), 1e-3), 1 - 1e-3)
    rate = F.col("toxic") / F.col("docs")
    # Chernoff bound of seeing so many toxic documents by chance.
    surprise = F.col("toxic") * F.log(rate / base) + F.when(rate < 1, (F.col("docs") - F.col("toxic")) * F.log((1 - rate) / (1 - base))).otherwise(0.0)
    likely = words.filter((F.col("toxic") > 0) & (rate > base)).withColumn("surprise", surprise).filter("surprise > 8")
    tried = words.count()
    kept = likely.filter(F.col("surprise") > float(np.log(max(tried, 1) / 0.05))).orderBy(F.desc("surprise"), "word").limit(LEXICON_WORDS).collect()
    lexicon = {r["word"]: float(np.log((r["toxic"] + 0.5) / (r["docs"] - r["toxic"] + 0.5)) - np.log(base / (1 - base))) for r in kept}
    model = ToxicityModel(costs, {w: x for w, x in lexicon.items() if x > 0}, np.zeros(3))
    draft = spark.sparkContext.broadcast(model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[str]] = {}
        for batch in batches:
            found = draft.value.features(batch.column(0), known)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 1]), pa.array(found[:, 2]), batch.column(1)], names=["best", "many", "toxic"])

    seen = sample.mapInArrow(task, "best double, many double, toxic long").toPandas()  # at most the sampled documents
    if len(seen):
        model.weights = _fit_logistic(np.column_stack([np.ones(len(seen)), seen["best"], seen["many"]]), seen["toxic"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", output_col: str = "toxicity") -> DataFrame:
    """``docs`` with the chance that each text is toxic, in ``output_col`` (replaced if present).

    Reads whole texts.  A null or empty text scores as one without toxic words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[str]] = {}
        for batch in bounded(batches, max_bytes=8_000_000):
            score = 1 / (1 + np.exp(-shared.value.features(batch.column(1), known) @ shared.value.weights))
            if len(known) > 200_000:
                known.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["doc", output_col])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != output_col]).alias("doc"), F.col(text_col).alias("text"))
    return rows.mapInArrow(task, rows.select("doc").schema.add(output_col, "double")).select("doc.*", output_col)
