"""Compression-based toxicity scoring: measure the bytes each text window saves under a toxic zstandard dictionary.

A window is a single word wrapped in start and end markers. Toxic documents consist mostly of ordinary text, so
dictionaries trained on whole documents differ only by noise. Each is therefore trained on selected excerpts:

- the toxic dictionary on the *stems* (word prefixes) that are characteristic of toxic documents;
- the ordinary dictionary on the stems characteristic of ordinary documents, plus *hard negatives*: substrings that
  ordinary words share with a toxic stem. These cancel the savings of harmless words that resemble toxic ones.

The number of bytes a window must save to count as toxic, and the mapping from toxic window counts to a score,
are calibrated on the labels.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import combinations

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollscope.llm.calibration import LabelCounts, LogisticModel
from tollscope.llm.corpus import binary_labels, doc_id, make_text_udf, text_or_empty
from tollscope.runtime import broadcast_if_small, checkpoint

log = logging.getLogger(__name__)

DICTIONARY_BYTES = 64 << 10
WORD_START = b"<<"
# Prevents zstandard from storing a short window uncompressed, which would hide small savings.
WINDOW_END = bytes(32)
MIN_MATCH_LENGTH = 6
# In bytes. The compressor cannot match a shorter stem, so short words are padded with spaces.
MIN_STEM_LENGTH = MIN_MATCH_LENGTH - len(WORD_START)
MAX_STEM_LENGTH = 16
# The trainer builds a dictionary from segments of this size. Padding gives each excerpt its own segment.
SEGMENT_BYTES = 32
SEGMENT_PADDING = b"\x01" * SEGMENT_BYTES
SAMPLE_REPEATS = 8
# A stem is selected only if its lift (frequency ratio between classes) and log-likelihood ratio exceed these.
MIN_LIFT = 6
MIN_LOG_LIKELIHOOD_RATIO = 10
# Candidate thresholds for the number of bytes a window must save to count as toxic.
THRESHOLDS = range(1, 7)
# Smoothing term added to every window count, so that one toxic window does not flag a very short text.
NEUTRAL_WINDOWS = 72
# Ordinary words can match a toxic stem by chance, but rarely this many times in one text.
MIN_RECURRING_WINDOWS = 3
DEFAULT_CALIBRATION = LogisticModel(-3.0, (2.0, 0.0))
WINDOW_CACHE_SIZE = 1 << 18


def toxicity_scores(
    documents: DataFrame,
    labels: DataFrame,
    max_training_documents: int = 4000,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_windows``, ``toxic_windows`` and the toxicity probability ``score`` for each row.

    ``labels`` has ``doc_id`` and ``toxic``. The dictionaries are trained on a deterministic sample of at most
    ``max_training_documents`` per class; a warning is logged if ``dictionary_bytes`` is too small for either.
    Thresholds are calibrated on all labelled rows. Scores depend only on the text, so identical texts score the same.
    Null and empty texts get the baseline (no evidence) score, as do all texts if either class has no labels.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(doc_id(), text_or_empty().alias("text"))
    labels_df = checkpoint(binary_labels(labels, "toxic"))
    dictionaries = train_dictionaries(
        texts, labels_df, max_training_documents, dictionary_bytes
    )
    compare_udf = make_text_udf(
        texts.sparkSession,
        dictionaries.compare_windows,
        "n_windows long, saving array<long>",
    )
    windows = texts.select(
        "doc_id", compare_udf(F.array_join(_words(), " ")).alias("windows")
    )
    savings_df = checkpoint(windows.select("doc_id", "windows.*"))
    threshold_idx, model = _fit_calibration(savings_df.join(labels_df, "doc_id"))
    counts_df = savings_df.select(
        "doc_id", "n_windows", F.col("saving")[threshold_idx].alias("toxic_windows")
    )
    return counts_df.withColumn(
        "score", model.probability(*_calibration_features().values())
    )


@dataclass(frozen=True)
class CompressionDictionaries:
    """Serialized zstandard dictionaries for the toxic and ordinary classes."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def trained_on(
        cls, toxic: Sequence[bytes], ordinary: Sequence[bytes], size: int
    ) -> CompressionDictionaries:
        """Train both dictionaries on window excerpts, ordered from most to least discriminative."""
        return cls(
            _train_dictionary("toxic", toxic, size),
            _train_dictionary("ordinary", ordinary, size),
        )

    def compare_windows(self, spaced_words: bytes) -> tuple[int, list[int]]:
        """Return the window count and, for each of ``THRESHOLDS``, how many windows save at least that many bytes."""
        savings = Counter(map(self._saving, spaced_words.split()))
        return savings.total(), [
            sum(n for saving, n in savings.items() if saving >= t) for t in THRESHOLDS
        ]

    @cached_property
    def _saving(self) -> Callable[[bytes], int]:
        compress_toxic, compress_ordinary = map(compressor, (self.toxic, self.ordinary))

        @lru_cache(WINDOW_CACHE_SIZE)
        def compute_bytes_saved(word: bytes) -> int:
            window = _mark_and_pad_word(word) + WINDOW_END
            return len(compress_ordinary(window)) - len(compress_toxic(window))

        return compute_bytes_saved


def compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=MIN_MATCH_LENGTH,
        search_log=8,
        write_dict_id=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress


def train_dictionaries(
    texts: DataFrame, labels: DataFrame, max_documents: int, size: int
) -> CompressionDictionaries:
    """Train both dictionaries on excerpts selected from up to ``max_documents`` texts per ``label``."""
    counts = checkpoint(_word_counts(texts, labels, max_documents))
    sums = F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")
    totals = counts.agg(*sums).first()
    if not (totals.toxic and totals.ordinary):
        return CompressionDictionaries.trained_on([], [], size)
    llr = _log_likelihood_ratio(totals.toxic / (totals.toxic + totals.ordinary))
    stems = _with_stems(counts).groupBy("stem").agg(*sums).withColumn("evidence", llr)
    significant_stems = checkpoint(
        stems.filter(F.col("evidence") > MIN_LOG_LIKELIHOOD_RATIO)
    )
    toxic_rate = F.col("toxic") / totals.toxic
    ordinary_rate = F.col("ordinary") / totals.ordinary
    toxic = _select_top_stems(
        significant_stems.filter(toxic_rate > MIN_LIFT * ordinary_rate), size
    )
    ordinary = _select_top_stems(
        significant_stems.filter(ordinary_rate > MIN_LIFT * toxic_rate), size
    )
    return CompressionDictionaries.trained_on(
        toxic, _find_hard_negatives(counts, toxic, size) + ordinary, size
    )


def _train_dictionary(name: str, excerpts: Sequence[bytes], size: int) -> bytes:
    # Reserve a few segments for the dictionary's internal tables.
    capacity = size // SEGMENT_BYTES - 8
    if len(excerpts) > capacity:
        log.warning(
            "The %s dictionary has room for only %d of %d excerpts",
            name,
            capacity,
            len(excerpts),
        )
    samples = [
        SEGMENT_PADDING + excerpt + SEGMENT_PADDING
        for excerpt in (WORD_START, *excerpts[:capacity])
    ] * SAMPLE_REPEATS
    return zstandard.train_dictionary(
        size, samples, k=SEGMENT_BYTES, d=8, split_point=1.0
    ).as_bytes()


def _mark_and_pad_word(word: bytes) -> bytes:
    return WORD_START + (word + b" ").ljust(MIN_STEM_LENGTH)


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)


def _word_counts(texts: DataFrame, labels: DataFrame, max_documents: int) -> DataFrame:
    """Count each word per class, once per distinct (previous, next) context, so duplicates don't inflate counts."""
    toxic, ordinary = (
        labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
        for label in (1, 0)
    )
    sample = texts.join(broadcast_if_small(toxic.union(ordinary)), "doc_id")
    words = sample.select("label", _words().alias("words"))
    context_hash = F.hash(
        F.get("words", F.col("at") - 1), F.get("words", F.col("at") + 1)
    )
    exploded = words.select(
        "*", F.posexplode_outer("words").alias("at", "word")
    ).filter(F.col("at") >= 0)
    contexts_by_word = (
        exploded.select("label", "word", context_hash).distinct().groupBy("word")
    )
    return contexts_by_word.agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")
    )


def _with_stems(words: DataFrame) -> DataFrame:
    """Explode each padded ``word`` into one row per prefix that is long enough for the compressor to match."""
    spaces = F.repeat(
        F.lit(" "), F.greatest(MIN_STEM_LENGTH - F.octet_length("word"), F.lit(1))
    )
    padded = words.withColumn("word", F.concat("word", spaces))
    lengths = F.sequence(F.lit(1), F.least(F.length("word"), F.lit(MAX_STEM_LENGTH)))
    stems = padded.withColumn("length", F.explode(lengths)).withColumn(
        "stem", F.left("word", "length")
    )
    return stems.filter(
        F.octet_length("stem").between(MIN_STEM_LENGTH, MAX_STEM_LENGTH)
    )


def _log_likelihood_ratio(toxic_share: float) -> Column:
    total_count = F.col("toxic") + F.col("ordinary")

    def class_term(count: Column, share: float) -> Column:
        return F.when(count > 0, count * F.ln(count / (total_count * share))).otherwise(
            0
        )

    return class_term(F.col("toxic"), toxic_share) + class_term(
        F.col("ordinary"), 1 - toxic_share
    )


def _select_top_stems(stems: DataFrame, size: int) -> list[bytes]:
    """Select a prefix-free set of stems in descending order of ``evidence``, preferring the longer stem on ties.

    Collects at most ``size`` candidates, one per dictionary byte, which is more than can ever fit.
    """
    selected: dict[str, None] = {}
    covered_prefixes: set[str] = set()
    for (stem,) in (
        stems.orderBy(F.desc("evidence"), F.desc("stem")).select("stem").take(size)
    ):
        prefixes = [stem[:length] for length in range(1, len(stem))]
        if stem not in covered_prefixes and selected.keys().isdisjoint(prefixes):
            selected[stem] = None
            covered_prefixes.update(prefixes)
    return [WORD_START + stem.encode() for stem in selected]


def _find_hard_negatives(
    counts: DataFrame, stems: list[bytes], size: int
) -> list[bytes]:
    """Return substrings that ordinary words share with toxic ``stems``, most frequent first, excluding whole stems."""
    parts = {
        stem[start:end]
        for stem in stems
        for start, end in combinations(range(len(stem) + 1), 2)
    }
    longest_match = make_text_udf(
        counts.sparkSession, partial(_longest_matching_part, parts), "binary"
    )(F.col("word"))
    part_counts = (
        counts.filter(F.col("ordinary") > 0)
        .select(longest_match.alias("part"), "ordinary")
        .groupBy("part")
        .sum()
    )
    ranked = part_counts.orderBy(F.desc("sum(ordinary)"), "part").take(size)
    excluded = {b"", *stems}
    return [part for part, _ in ranked if part not in excluded]


def _longest_matching_part(parts: set[bytes], word: bytes) -> bytes:
    window, longest = _mark_and_pad_word(word), b""
    for start in range(len(window)):
        for end in range(
            start + max(MIN_MATCH_LENGTH, len(longest) + 1), len(window) + 1
        ):
            if window[start:end] not in parts:
                break
            longest = window[start:end]
    return longest


def _calibration_features() -> dict[str, Column]:
    """Return the model features: the smoothed, asinh-scaled percentage of toxic windows and their capped count."""
    share = F.asinh(
        100 * F.col("toxic_windows") / (F.col("n_windows") + NEUTRAL_WINDOWS)
    )
    return {
        "share": share,
        "recurring": F.least("toxic_windows", F.lit(MIN_RECURRING_WINDOWS)),
    }


def _fit_calibration(labelled_df: DataFrame) -> tuple[int, LogisticModel]:
    """Return the index of the threshold that maximizes the label likelihood, and its fitted logistic model."""
    by_threshold = labelled_df.select(
        "*", F.posexplode("saving").alias("threshold", "toxic_windows")
    )
    label_counts = LabelCounts.of(
        by_threshold.withColumns(_calibration_features()),
        "threshold",
        *_calibration_features(),
    )
    candidates = []
    for threshold_idx in range(len(THRESHOLDS)):
        subset = label_counts.where(label_counts.scores[0] == threshold_idx)
        model = subset.fit(subset.scores[1:], DEFAULT_CALIBRATION)
        candidates.append(
            (subset.loss(model.log_odds(*subset.scores[1:])), threshold_idx, model)
        )
    return min(candidates)[1:]
