"""Language identification using a byte-level convolutional network trained on labelled documents."""

import unicodedata
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    min_by,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from quotelake.llm.byte_network import (
    PADDING,
    STRIDE,
    WINDOW_BYTES,
    ByteNetwork,
    split_into_windows,
    train_network,
)
from quotelake.llm.rows import map_texts, unwrap_rows, to_utf8_bytes, wrap_rows

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_EXCERPTS_PER_DOCUMENT = 8
# Small enough for a batch's activations to fit in the CPU cache.
_WINDOWS_PER_BATCH = 32
_SAMPLING_HASH_RANGE = 2**53


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with its labels and the Unicode scripts seen during training."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None
    scripts: frozenset[str] = frozenset()

    def predict(self, data: bytes) -> tuple[str, float]:
        """Return the most likely language and its confidence score.

        Probabilities are averaged over all windows, weighted by length. Softmax is overconfident
        on unseen input, so the score is the top probability multiplied by the fraction of letters
        that belong to a script seen during training.
        """
        text = data.decode(errors="ignore")
        if self.network is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        data = _normalize_text(text)
        windows = split_into_windows(data)
        probabilities = np.concatenate(
            [
                self.network.probabilities(windows[start : start + _WINDOWS_PER_BATCH])
                for start in range(0, len(windows), _WINDOWS_PER_BATCH)
            ]
        )
        lengths = np.minimum(len(data) - STRIDE * np.arange(len(windows)), STRIDE)
        weighted_probs = lengths @ probabilities
        score = float(
            weighted_probs.max() / weighted_probs.sum()
        ) * self._legible_share(text)
        return self.languages[weighted_probs.argmax()], score

    def _legible_share(self, text: str) -> float:
        if _detect_scripts(text) <= self.scripts:
            return 1.0
        letter_counts = Counter(filter(str.isalpha, text))
        known_count = sum(
            count
            for letter, count in letter_counts.items()
            if _get_script(letter) in self.scripts
        )
        return known_count / letter_counts.total()


def train_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 8_000,
    filters_per_width: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on at most ``max_documents`` distinct texts.

    The sample is stratified with an equal quota per language, and each sampled text contributes
    eight windows at random offsets. Rows with no label or no letters are ignored; if no rows
    remain, an untrained model is returned. The result is independent of row order.
    """
    valid_docs = labelled_docs.select("lang", "text").filter(
        isnotnull("lang") & col("text").rlike(_LETTER_PATTERN)
    )
    lang_counts = dict(valid_docs.groupBy("lang").count().collect())
    if not lang_counts:
        return LanguageModel()

    sample = _sample_excerpts(valid_docs, lang_counts, max_documents, seed)
    languages = sorted({row.lang for row in sample})
    excerpts = [
        excerpt.decode(errors="ignore") for row in sample for excerpt in row.excerpts
    ]
    windows = [split_into_windows(_normalize_text(excerpt))[0] for excerpt in excerpts]
    labels = np.repeat(
        [languages.index(row.lang) for row in sample], _EXCERPTS_PER_DOCUMENT
    )
    network = train_network(np.stack(windows), labels, filters_per_width, steps, seed)
    return LanguageModel(tuple(languages), network, _detect_scripts("".join(excerpts)))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each full text independently, adding ``lang_pred`` and a ``score`` from 0 to 1.

    Null texts and texts with no letters get ``und`` with score 0, as does every text if the model
    is untrained. A text written entirely in unseen scripts gets one of the model's languages with
    score 0. Ties resolve to the first language alphabetically. No shuffle is required.
    """
    prediction = col("found")
    return unwrap_rows(
        _predict_languages(docs, model),
        lang_pred=prediction.language,
        score=prediction.score,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents that score at least ``min_score`` in one of the model's languages.

    Null texts and texts with no letters are always dropped. If the model is untrained, all other
    documents are kept.
    """
    if model.network is None:
        return docs.filter(col("text").rlike(_LETTER_PATTERN))
    score = col("found.score")
    return unwrap_rows(
        _predict_languages(docs, model).filter((score > 0) & (score >= min_score))
    )


def _predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    return wrap_rows(
        docs, found=map_texts(model.predict, "struct<language: string, score: double>")
    )


def _get_script(letter: str) -> str:
    """Return the first word of a letter's Unicode name, such as LATIN or HANGUL."""
    return unicodedata.name(letter, "").partition(" ")[0]


def _detect_scripts(text: str) -> frozenset[str]:
    return frozenset(map(_get_script, filter(str.isalpha, set(text))))


def _normalize_text(text: str) -> bytes:
    return PADDING + text.lower().encode()


def _sample_excerpts(
    docs: DataFrame, lang_counts: dict[str, int], max_documents: int, seed: int
) -> list:
    """Sample rows of ``lang`` and ``excerpts`` by text hash, so duplicate texts count once."""
    text_bytes = to_utf8_bytes("text")
    sample_hash = col("draw")
    num_offsets = greatest(octet_length("text") - WINDOW_BYTES + 1, lit(1))
    excerpts = [
        substring(
            text_bytes,
            (pmod(xxhash64(sample_hash, lit(i)), num_offsets) + 1).cast("int"),
            WINDOW_BYTES,
        )
        for i in range(_EXCERPTS_PER_DOCUMENT)
    ]
    # The rank approximates the number of texts in the same language with a lower hash.
    lang_total = map_from_arrays(
        lit(list(lang_counts)), lit(list(lang_counts.values()))
    )[col("lang")]
    ranked = docs.withColumn(
        "draw", pmod(xxhash64(lit(seed), "text"), _SAMPLING_HASH_RANGE)
    ).select(
        (sample_hash / _SAMPLING_HASH_RANGE * lang_total).alias("rank"),
        "lang",
        array(*excerpts).alias("excerpts"),
    )
    candidates = ranked.filter(
        col("rank") < max_documents / len(lang_counts)
    ).distinct()
    sample = candidates.orderBy("rank", "lang").limit(max_documents).collect()
    # Hash sampling can miss a language that consists of a few heavily duplicated texts.
    if missing_langs := set(lang_counts) - {row.lang for row in sample}:
        first_excerpts = min_by("excerpts", "rank").alias("excerpts")
        fallback_rows = (
            ranked.filter(col("lang").isin(missing_langs))
            .groupBy("lang")
            .agg(first_excerpts)
        )
        sample = (fallback_rows.orderBy("lang").collect() + sample)[:max_documents]
    return sample
