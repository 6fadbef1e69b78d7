"""Identify document languages with character n-gram models and reject unknown languages.

Each language has an interpolated Kneser-Ney model. A text is assigned the language with the lowest
cross-entropy per character, and is rejected if that value exceeds the language's threshold.

Thresholds are calibrated on held-out labelled texts. A threshold is the midpoint between the median
in-language cross-entropy and the lowest out-of-language reference: another language's texts, the
language's own texts reversed, or its unigram baseline. The baseline keeps the threshold tight when
no similar language is labelled. Thresholds are raised for short texts to allow for the standard
error of a mean over few characters. A language with too few texts to calibrate uses the median
calibration of the others, so one mistyped label cannot cause every unknown text to be accepted.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm import arrays, kneser_ney
from tablewright.llm.runtime import stage
from tablewright.llm.texts import iter_blocks, select_texts
from tablewright.sources.scratch import scratch_scope
from tablewright.sources.tasks import Batches, map_arrow_batches

UNDETERMINED = "und"

# Training fails above these limits, which bound the data that is collected and broadcast.
MAX_LANGUAGES = 1000
MAX_NGRAMS = 1 << 23

_CALIBRATION_INTERVAL = 5
_STANDARD_ERRORS = 3

# Another label sets a language's threshold only if this fraction of in-language texts stays below
# it. A closer label is treated as a variant or alias, not as an out-of-language reference.
_OWN_SHARE = 0.99

# Minimum cost, in bits, of a character that a model has never seen.
_UNSEEN_BITS = 20.0


class LanguageProfile(NamedTuple):
    """A language's model and its calibration statistics, in bits per character.

    ``own`` is the median cross-entropy of its held-out texts, and ``foreign`` is that of the
    closest out-of-language reference. ``spread`` is the per-character standard deviation.
    """

    name: str
    model: list[kneser_ney.NgramLevel]
    own: float
    foreign: float
    spread: float


def train_languages(
    labelled: DataFrame, order: int = 4, texts_per_language: int = 1000
) -> list[LanguageProfile]:
    """Train a profile for each non-null ``lang`` on a bounded sample of its ``text`` values.

    Up to ``texts_per_language`` distinct, untruncated texts are sampled by hash, and a fifth are
    held out for calibration. The rest are used for training, with no n-gram pruning. Texts without
    letters are ignored. If no language has five texts, only unknown scripts will be rejected.
    """
    valid_df = labelled.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    with scratch_scope(labelled.sparkSession):
        sample_df = stage(_sample_per_language(valid_df, texts_per_language))
        is_holdout = F.col("rank") % _CALIBRATION_INTERVAL == 0
        return _calibrate(
            _fit(sample_df.where(~is_holdout), order), sample_df.where(is_holdout)
        )


def identify_languages(docs: DataFrame, languages: list[LanguageProfile]) -> DataFrame:
    """Predict the language of each row from its text alone.

    Returns ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``. ``score``
    ranges from 0 to 1: the best language's normalized likelihood times a logistic function that
    equals 0.5 at its rejection threshold. Rejected texts still report their best language.

    A text that is null or has no letters is rejected as "und" with score 0 and null cross-entropy,
    as is every text if ``languages`` is empty. Texts are never truncated, and ties go to the
    language that sorts first. Rows with a null id are dropped, and duplicate rows are preserved.
    Other columns are ignored, and empty input gives an empty result.
    """
    return _with_predictions(select_texts(docs), languages, ["doc_id"])


def filter_accepted_documents(
    docs: DataFrame, languages: list[LanguageProfile]
) -> DataFrame:
    """Return the rows that ``identify_languages`` accepts, unchanged and without a shuffle."""
    other_cols = [name for name in docs.columns if name != "text"]
    packed_df = select_texts(
        docs, F.struct(*(docs[name] for name in other_cols)).alias("others")
    )
    scored_df = _with_predictions(packed_df, languages, ["text", "others"])
    return (
        scored_df.where(~F.col("rejected"))
        .select("text", "others.*")
        .select(*docs.columns)
    )


def _sample_per_language(df: DataFrame, size: int) -> DataFrame:
    """Return each language's ``size`` distinct texts with the lowest hashes, and their ``rank``."""
    hashed_df = df.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
    keys_df = stage(hashed_df.select("lang", "draw"))
    counts_df = keys_df.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("texts")
    )
    lang_counts = counts_df.limit(MAX_LANGUAGES + 1).toArrow()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"More than {MAX_LANGUAGES} languages.")
    # Hashes are uniform, so this leaves about twice the sample size to rank for any corpus size.
    is_candidate = F.col("draw") / 2.0**63 * F.col("texts") < 2 * size + 50
    sampled_keys_df = (
        keys_df.join(F.broadcast(df.sparkSession.createDataFrame(lang_counts)), "lang")
        .where(is_candidate)
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(F.col("rank") <= size)
    )
    sample_df = hashed_df.join(F.broadcast(sampled_keys_df), ["lang", "draw"])
    return sample_df.select("lang", "text", "rank").distinct()


def _count_ngrams(batches: Batches, order: int) -> Batches:
    for block in iter_blocks(batches):
        texts = np.array([kneser_ney.normalize(text) for text in block.texts()], object)
        labels = block.rows["lang"].to_numpy(zero_copy_only=False)
        for lang in set(labels):
            for ngrams, indices, _ in kneser_ney.iter_distinct_ngrams(
                texts[labels == lang], order
            ):
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": arrays.to_binary_array(
                            ngrams, 4 * order * np.arange(len(ngrams) + 1)
                        ),
                        "count": np.bincount(indices),
                    }
                )


def _fit(train_df: DataFrame, order: int) -> list[LanguageProfile]:
    """Fit one model per language, using its unigram entropy as a placeholder for ``own``."""
    counts = (
        map_arrow_batches(
            train_df,
            partial(_count_ngrams, order=order),
            "lang string, gram binary, count long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .limit(MAX_NGRAMS + 1)
        .toArrow()
    )
    if len(counts) > MAX_NGRAMS:
        raise ValueError(
            f"More than {MAX_NGRAMS} n-grams: lower texts_per_language or the order."
        )
    languages = []
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == lang)
        ngrams = arrays.flat_bytes(lang_counts["gram"].combine_chunks())[0].view(
            np.uint32
        )
        model = kneser_ney.fit(
            ngrams.reshape(-1, order), lang_counts["count"].to_numpy()
        )
        char_indices = np.unique(ngrams[order - 1 :: order], return_inverse=True)[1]
        char_counts = np.bincount(char_indices, lang_counts["count"].to_numpy())
        baseline = np.average(
            np.log2(char_counts.sum() / char_counts), weights=char_counts
        )
        languages.append(
            LanguageProfile(lang, model, baseline, _UNSEEN_BITS, spread=0.0)
        )
    return languages


def _measure_cross_entropies(batches: Batches, shared: Broadcast) -> Batches:
    """Compute each text's cross-entropy under every model, and reversed under its label's model."""
    for block in iter_blocks(batches):
        texts = np.array([kneser_ney.normalize(text) for text in block.texts()], object)
        labels = block.rows["lang"].to_numpy(zero_copy_only=False)
        lengths = list(map(len, texts))
        model_entropies = kneser_ney.cross_entropies(
            [language.model for language in shared.value], texts
        )
        for language, entropies in zip(shared.value, model_entropies, strict=True):
            in_language, reversed_entropies = labels == language.name, np.zeros(
                len(texts)
            )
            if reversed_texts := [text[::-1] for text in texts[in_language]]:
                reversed_entropies[in_language] = kneser_ney.cross_entropies(
                    [language.model], reversed_texts
                )[0]
            yield pa.record_batch(
                {
                    "model": pa.repeat(language.name, len(texts)),
                    "lang": block.rows["lang"],
                    "length": lengths,
                    "entropy": entropies,
                    "backwards": pa.array(reversed_entropies, mask=~in_language),
                }
            )


def _calibrate(
    languages: list[LanguageProfile], holdout_df: DataFrame
) -> list[LanguageProfile]:
    languages_bc = holdout_df.sparkSession.sparkContext.broadcast(languages)
    schema = "model string, lang string, length long, entropy double, backwards double"
    entropies_df = stage(
        map_arrow_batches(
            holdout_df, partial(_measure_cross_entropies, shared=languages_bc), schema
        )
    )
    languages_bc.destroy()
    in_language = F.col("model") == F.col("lang")
    medians_df = (
        entropies_df.where(~in_language)
        .groupBy("model", "lang")
        .agg(F.median("entropy").alias("mid"))
    )
    medians = medians_df.toArrow().to_pandas()
    baselines = {language.name: language.own for language in languages}
    calibrations = {}
    for lang, lang_pdf in (
        entropies_df.where(in_language).toArrow().to_pandas().groupby("lang")
    ):
        median, upper_quantile = lang_pdf["entropy"].quantile([0.5, _OWN_SHARE])
        # 1.4826 converts a median absolute deviation to a standard deviation.
        spread = (
            1.4826
            * (
                (lang_pdf["entropy"] - median).abs() * np.sqrt(lang_pdf["length"])
            ).median()
        )
        foreign_medians = medians["mid"][
            (medians["model"] == lang)
            & ((median + medians["mid"]) / 2 > upper_quantile)
        ]
        references = [*foreign_medians, lang_pdf["backwards"].median(), baselines[lang]]
        # A model that does not beat the unigram baseline has too few texts to calibrate.
        if median < baselines[lang]:
            calibrations[lang] = (
                median,
                min(entropy for entropy in references if entropy > median),
                spread,
            )
    if not calibrations:
        return languages
    fallback = np.median(list(calibrations.values()), axis=0)
    return [
        LanguageProfile(lang, model, *calibrations.get(lang, fallback))
        for lang, model, *_ in languages
    ]


def _with_predictions(
    texts_df: DataFrame, languages: list[LanguageProfile], keep: list[str]
) -> DataFrame:
    languages_bc = texts_df.sparkSession.sparkContext.broadcast(languages)
    passthrough_ddl = texts_df.select(*keep).schema.toDDL()
    schema = f"{passthrough_ddl}, lang_pred string, score double, cross_entropy double, rejected boolean"
    return map_arrow_batches(
        texts_df, partial(_predict_blocks, shared=languages_bc, keep=keep), schema
    )


def _predict_blocks(batches: Batches, shared: Broadcast, keep: list[str]) -> Batches:
    languages = shared.value
    labels = pa.array([*(language.name for language in languages), UNDETERMINED])
    for block in iter_blocks(batches):
        texts = [kneser_ney.normalize(text) for text in block.texts()]
        is_undetermined = np.array(
            [not (languages and any(map(str.isalpha, text))) for text in texts]
        )
        best_index, score, entropy, margin = (
            _predict(languages, texts)
            if languages
            else np.zeros((4, len(texts)), np.int64)
        )
        predictions = {
            "lang_pred": labels.take(
                np.where(is_undetermined, len(languages), best_index)
            ),
            "score": np.where(is_undetermined, 0.0, score),
            "cross_entropy": pa.array(entropy, pa.float64(), mask=is_undetermined),
            "rejected": is_undetermined | (margin < 0),
        }
        yield pa.record_batch({name: block.rows[name] for name in keep} | predictions)


def _predict(
    languages: list[LanguageProfile], texts: list[str]
) -> tuple[np.ndarray, ...]:
    """Return each text's best language index, score, cross-entropy and threshold margin in bits."""
    entropies = kneser_ney.cross_entropies(
        [language.model for language in languages], texts
    )
    lengths = np.maximum(np.fromiter(map(len, texts), np.int64), 1)
    best_index = entropies.argmin(axis=0)
    entropy = entropies.min(axis=0)
    own_entropy, foreign_entropy, spread = np.array(
        [language[2:] for language in languages]
    )[best_index].T
    margin = (
        (own_entropy + foreign_entropy) / 2
        + _STANDARD_ERRORS * spread / np.sqrt(lengths)
        - entropy
    )
    in_language_prob = (1 + np.tanh(5 * margin / (foreign_entropy - own_entropy))) / 2
    posterior = 1 / np.exp2((entropy - entropies) * lengths).sum(axis=0)
    return best_index, posterior * in_language_prob, entropy, margin
