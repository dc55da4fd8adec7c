"""Language identification with interpolated Kneser-Ney character models.

Letters are lower-cased and everything between them becomes one space. Each
language has a model of character n-grams, kept as sorted arrays of n-gram
hashes with their log probabilities side by side for all languages. A text gets
the language whose model has the lowest cross-entropy per character. Texts that
cost clearly more than that language's own texts usually do are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.llm.storage import stored

ORDER = 4
#: About this many documents of each language are used to fit, and as many again
#: to calibrate, chosen by a hash of the text.
SAMPLE_DOCUMENTS = 2_000
DISCOUNT = 0.75
ACCEPTED_SHARE = 0.995
UNKNOWN = "und"
_START, _SPACE = 1, 0  # codes of the padding before a text and of a gap between words
_SLICE = 1 << 20


def letter_codes() -> np.ndarray:
    """For each code point a 16-bit code of its lower-case letter, 0 for others."""
    codes = np.zeros(0x110000, np.uint16)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            codes[point] = ord(char.lower()[0]) % 65_521 + 2
    return codes


def characters(texts: list[str], codes: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all texts in one array and the text that each belongs to.

    ``order - 1`` start codes, which belong to text -1, come before each slice of
    a text; very long texts have more than one slice.
    """
    pad = "\0" * (order - 1)
    slices = [(i, t[at : at + _SLICE]) for i, t in enumerate(texts) for at in range(0, len(t), _SLICE)]
    blob = "".join(pad + t for _, t in slices)
    points = np.frombuffer(blob.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = codes[points]
    sizes = np.array([len(t) + order - 1 for _, t in slices], np.int64)
    owner = np.repeat(np.array([i for i, _ in slices], np.int64), sizes)
    starts = np.cumsum(sizes) - sizes
    for i in range(order - 1):
        found[starts + i], owner[starts + i] = _START, -1
    again = np.zeros(len(found), bool)
    again[1:] = (found[1:] == _SPACE) & ((found[:-1] == _SPACE) | (found[:-1] == _START))
    return found[~again], owner[~again]


def _grams(chars: np.ndarray, size: int) -> np.ndarray:
    """For each position the hash of the ``size`` codes that end there."""
    grams = chars.astype(np.uint64)
    for back in range(1, size):
        grams[back:] |= chars[:-back].astype(np.uint64) << np.uint64(16 * back)
    return grams


@dataclass(frozen=True)
class LanguageModels:
    """Log probabilities of n-grams and weights of contexts, for all languages.

    ``grams[n - 1]`` and ``contexts[n - 1]`` hold sorted hashes and a row for
    each: log P of the last character, and the log weight that passes to n-grams
    of size n - 1, or below single characters to ``unseen``, the same for all. ``limits`` is the highest accepted cross-entropy.
    """

    languages: tuple[str, ...]
    grams: tuple[tuple[np.ndarray, np.ndarray], ...]
    contexts: tuple[tuple[np.ndarray, np.ndarray], ...]
    unseen: float
    limits: tuple[float, ...] = ()

    @property
    def order(self) -> int:
        return len(self.grams)

    def losses(self, texts: list[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy of each text by language, and whether it has letters."""
        chars, owner = characters(texts, codes, self.order)
        counted = owner >= 0
        owner = owner[counted]
        log_p = np.zeros((len(owner), len(self.languages)), np.float32)
        open_ = np.arange(len(owner))
        full = _grams(chars, self.order)[counted]
        for size in range(self.order, 0, -1):
            keys, values = self.grams[size - 1]
            grams = full[open_] & np.uint64((1 << 16 * size) - 1)
            at, hit = _find(keys, grams)
            log_p[open_[hit]] += values[at[hit]]
            open_, grams = open_[~hit], grams[~hit]
            keys, values = self.contexts[size - 1]
            at, hit = _find(keys, grams >> np.uint64(16))
            log_p[open_[hit]] += values[at[hit]]
        log_p[open_] += self.unseen
        sums = np.stack([np.bincount(owner, log_p[:, j], len(texts)) for j in range(log_p.shape[1])], axis=1)
        letters = np.bincount(owner, chars[counted] != _SPACE, len(texts)) > 0
        return -sums / np.maximum(np.bincount(owner, minlength=len(texts)), 1)[:, None], letters


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and which of them are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def kneser_ney(counts: dict[str, tuple[np.ndarray, np.ndarray]], order: int = ORDER) -> LanguageModels:
    """Models from each language's n-gram hashes of the highest order and their counts."""
    languages = tuple(sorted(counts))
    chars = np.unique(np.concatenate([k & np.uint64(0xFFFF) for k, _ in counts.values()]))
    uniform = 1 / (len(chars) + 1)
    levels: list[dict[str, tuple[np.ndarray, np.ndarray]]] = [counts]
    for size in range(order - 1, 0, -1):
        mask = np.uint64((1 << 16 * size) - 1)
        # Lower orders count in how many different characters an n-gram is preceded by.
        levels.insert(0, {k: np.unique(grams & mask, return_counts=True) for k, (grams, _) in levels[0].items()})
    gram_tables, context_tables = [], []
    for size, level in enumerate(levels, 1):
        keys = np.unique(np.concatenate([grams for grams, _ in level.values()]))
        contexts, of = np.unique(keys >> np.uint64(16), return_inverse=True)
        log_p = np.zeros((len(keys), len(languages)), np.float32)
        weights = np.zeros((len(contexts), len(languages)), np.float32)
        for j, language in enumerate(languages):
            grams, seen = level[language]
            count = np.zeros(len(keys))
            count[np.searchsorted(keys, grams)] = seen
            total = np.bincount(of, count, len(contexts))
            kinds = np.bincount(of, count > 0, len(contexts))
            weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            if size == 1:
                lower = np.full(len(keys), uniform)
            else:
                lower = np.exp(_lower(keys, size - 1, j, gram_tables, context_tables, np.log(uniform)))
            p = np.maximum(count - DISCOUNT, 0) / np.maximum(total[of], 1) + weight[of] * lower
            log_p[:, j], weights[:, j] = np.log(p), np.log(weight)
        gram_tables.append((keys, log_p))
        context_tables.append((contexts, weights))
    return LanguageModels(languages, tuple(gram_tables), tuple(context_tables), float(np.log(uniform)))


def _lower(keys: np.ndarray, size: int, j: int, grams: list, contexts: list, unseen: float) -> np.ndarray:
    """Log P by n-grams of ``size``: all of them are known from the order above."""
    at, hit = _find(grams[size - 1][0], keys & np.uint64((1 << 16 * size) - 1))
    return np.where(hit, grams[size - 1][1][at, j], unseen)


def _sample(labelled: DataFrame, sample_documents: int) -> DataFrame:
    """``text``, ``lang`` and ``use``: 0 to fit, 1 to calibrate."""
    rows = labelled.filter("text IS NOT NULL AND lang IS NOT NULL")
    # Languages are as few as the models, so their sizes can be part of the plan: no text is shuffled.
    sizes = rows.groupBy("lang").count().collect()
    shares = F.create_map(*(F.lit(x) for lang, n in sizes for x in (lang, min(0.5, sample_documents / n)))) if sizes else None
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    use = F.floor(place / shares[F.col("lang")]).cast("int") if sizes else F.lit(0)
    placed = rows.withColumn("use", use)
    return stored(placed.filter("use < 2").select("text", "lang", "use"), "language-sample")


def train(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = ORDER,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> LanguageModels | None:
    """Fit a model for each language of ``labelled``; None when no row can be used.

    Rows with a NULL text or language are left out. The n-grams that reach the
    driver are those of the bounded sample.
    """
    sample = _sample(labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")), sample_documents)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = letter_codes()
        for batch in batches:
            texts, langs = np.array(batch.column(0).to_pylist(), object), np.array(batch.column(1).to_pylist(), object)
            for lang in set(langs.tolist()):
                chars, owner = characters(texts[langs == lang].tolist(), codes, order)
                grams, seen = np.unique(_grams(chars, order)[owner >= 0], return_counts=True)
                columns = [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(seen)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    grams = sample.filter("use = 0").mapInArrow(count, "lang string, gram long, n long")
    found = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not found.num_rows:
        return None
    langs, keys, seen = (found.column(i).to_numpy() for i in range(3))
    counts = {}
    for lang in sorted(set(langs.tolist())):
        own, n = keys[langs == lang].view(np.uint64), seen[langs == lang]
        by_key = np.argsort(own)
        counts[lang] = own[by_key], n[by_key]
    models = kneser_ney(counts, order)
    usual = (
        identify(sample.filter("use = 1"), models, "lang", "text")
        .filter("lang = lang_pred")
        .groupBy("lang")
        .agg(F.percentile_approx("loss", ACCEPTED_SHARE).alias("limit"))
    )
    limits = dict(usual.collect())
    return LanguageModels(
        models.languages, models.grams, models.contexts, models.unseen, tuple(limits.get(x, np.inf) for x in models.languages)
    )


def identify(docs: DataFrame, models: LanguageModels | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its most likely language.

    Columns: the id, ``lang_pred`` (``und`` for NULL texts and texts without
    letters, or without models), ``score`` (the share of the language when each
    is weighted by how well it predicts a stretch of ten characters), ``loss``
    (nats per character, NULL for ``und``) and ``accepted`` (false when the text
    costs more than the language's own texts do).
    """
    parts = models and tuple(getattr(models, f.name) for f in fields(models))
    sent = docs.sparkSession.sparkContext.broadcast(parts)
    slim = docs.select(F.col(id_col), F.col(text_col))
    schema = T.StructType(
        [
            slim.schema[0],
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("loss", T.DoubleType()),
            T.StructField("accepted", T.BooleanType()),
        ]
    )

    def judged(texts: list[str], models: LanguageModels, codes: np.ndarray) -> list[tuple]:
        losses, letters = models.losses(texts, codes)
        best = losses.argmin(axis=1)
        least = losses[np.arange(len(texts)), best]
        scores = 1 / np.exp(-10 * (losses - least[:, None])).sum(axis=1)
        limits = np.array(models.limits or [np.inf] * len(models.languages))
        return [
            (models.languages[b], float(s), float(x), bool(x <= limits[b])) if ok else (UNKNOWN, 0.0, None, False)
            for b, s, x, ok in zip(best.tolist(), scores, least, letters, strict=True)
        ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, codes = sent.value and LanguageModels(*sent.value), letter_codes()
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            found: list[tuple] = []
            while len(found) < len(texts):
                end, size = len(found), 0
                while end < len(texts) and (size == 0 or size + len(texts[end]) <= _SLICE):
                    size += len(texts[end]) + 1
                    end += 1
                part = texts[len(found) : end]
                found += judged(part, models, codes) if models else [(UNKNOWN, 0.0, None, False)] * len(part)
            columns = [pa.array([r[i] for r in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema.names)

    return slim.mapInArrow(run, schema)
