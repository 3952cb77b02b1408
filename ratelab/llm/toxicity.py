"""Toxicity scoring using an SVM with a Nystroem-approximated subsequence string kernel.

The model is trained on labelled sentences or longer texts. Toxicity comes from a few words, so
training uses multiple-instance learning with each text as a bag: a clean text has no toxic words,
and a toxic text has at least one. The SVM classifies words, and a text is scored by its maximum
word margin, regardless of length. If the labels show that such words also occur in clean texts,
their count and density contribute to the score too.

The kernel is robust to inserted letters. Preprocessing normalizes leetspeak and rejoins letters
separated by spaces or punctuation.
"""

import functools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ratelab.llm import batches, examples, string_kernel

NOT_A_LETTER = r"[^\pL\pM]+"
LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "@": "a"}

# Pseudocount for additive smoothing of word and subsequence counts.
PRIOR_TEXTS = 4
PENALTY = 10.0
MAX_TRAINING_ROWS = 2048
RELABEL_PASSES = 2

# L2 penalty per text feature. Favours the maximum margin when that feature alone is sufficient.
RIDGE_PENALTIES = np.array([1e-6, 1e-3, 1e-3, 1e-6])


@dataclass(frozen=True)
class WordSVM:
    """Word-level SVM. A positive margin indicates a toxic word."""

    landmarks: string_kernel.LandmarkKernel
    weights: np.ndarray
    bias: float

    def margins(self, words: pa.Array) -> pa.Array:
        return pa.array(
            self.landmarks.kernel(words.to_pylist(), self.weights)
            + np.float32(self.bias)
        )


class ToxicityModel:
    """Scores texts from 0 to 1. Without an SVM, every text gets the score ``prior``."""

    def __init__(
        self, svm: WordSVM | None, coef: np.ndarray | None = None, prior: float = 0.5
    ):
        self.machine = svm
        self.line = coef
        self.prior = prior
        if svm is not None:
            word_cache = batches.WordCache(svm.margins)
            self._of_tokens = batches.WordCache(
                functools.partial(_compute_token_margins, word_cache)
            )

    def score(self, texts: pa.Array) -> pa.Array:
        if self.machine is None:
            return pa.array(np.full(len(texts), self.prior))
        tokens, offsets = _tokenize(texts)
        features = _build_text_features(self._of_tokens(tokens).to_numpy(), offsets)
        return pa.array(_sigmoid(features @ self.line))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    per_label: int = 3000,
    max_chars: int = 4000,
    n_landmarks: int = 256,
    max_negatives: int = 20_000,
) -> ToxicityModel:
    """Fit a model on at most ``per_label`` texts per class, each up to ``max_chars`` long.

    A class that has only longer texts is trained on those; see ``examples.sample``. The SVM's hard
    negatives are the ``max_negatives`` clean words in the sample most similar to the toxic words.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); other values are treated as unlabelled. If a
    class is missing, the model returns a constant score biased towards the observed class, or 0.25
    if both are missing.
    """
    label = col("toxic").cast("int")
    valid_labels = labels.filter(label.isin(0, 1)).select(
        "doc_id", label.alias("label")
    )
    texts, is_toxic = examples.sample(
        documents, valid_labels, per_label, max_chars, required=(0, 1)
    )
    return fit_toxicity_model(
        texts, np.array(is_toxic, bool), n_landmarks, max_negatives
    )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column, computed only from each row's full ``text``.

    Null and empty texts score the same as a text with no suspect words. Rows are scored
    independently, so duplicates and all other columns are preserved. Empty input stays empty.
    """
    return documents.withColumn("score", _score_documents(documents, model))


def accepted(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return documents.filter(_score_documents(documents, model) < threshold)


def fit_toxicity_model(
    texts: list[str],
    is_toxic: np.ndarray,
    n_landmarks: int = 256,
    max_negatives: int = 20_000,
) -> ToxicityModel:
    """Fit a multiple-instance SVM (Andrews et al.) on an in-memory sample."""
    constant_model = ToxicityModel(
        None, prior=(is_toxic.sum() + 0.5) / (len(texts) + 2)
    )
    if is_toxic.all() or not is_toxic.any():
        return constant_model
    tokens, token_offsets = _encode_tokens(texts)
    vocabulary, text_ids, word_ids = _build_bags_of_words(tokens, token_offsets)
    toxic_counts, clean_counts = (
        np.bincount(word_ids[is_toxic[text_ids] == label], minlength=len(vocabulary))
        for label in (1, 0)
    )
    is_suspect = toxic_counts / is_toxic.sum() > 4 * clean_counts / (~is_toxic).sum()
    log_odds = np.where(
        is_suspect, _compute_log_odds(vocabulary, toxic_counts, clean_counts), 0
    )
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    bag_max = batches.reduce_segments(np.maximum, log_odds[word_ids], offsets, 0)
    is_witness = (
        is_toxic[text_ids]
        & (log_odds[word_ids] == bag_max[text_ids])
        & (bag_max[text_ids] > 0)
    )
    positive_ids = np.unique(word_ids[is_witness])
    if not len(positive_ids):
        return constant_model

    suspect_ids = np.flatnonzero(is_suspect)
    clean_words = vocabulary[~is_suspect].tolist()
    for _ in range(RELABEL_PASSES):
        toxic_words = vocabulary[
            positive_ids[np.argsort(-toxic_counts[positive_ids], kind="stable")]
        ].tolist()
        svm = _fit_word_svm(toxic_words, clean_words, n_landmarks, max_negatives)
        margins = svm.margins(pa.array(vocabulary[suspect_ids], pa.string())).to_numpy()
        positive_ids = np.union1d(positive_ids, suspect_ids[margins > 0])
    token_margins = _compute_token_margins(svm.margins, tokens.dictionary).to_numpy()
    features = _build_text_features(
        token_margins[tokens.indices.to_numpy()], token_offsets
    )
    return ToxicityModel(svm, _calibrate(features, is_toxic))


def _score_documents(documents: DataFrame, model: ToxicityModel) -> Column:
    return batches.apply_text_udf(
        documents.sparkSession, model.score, "double", col("text")
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace, merging consecutive single-character tokens."""
    tokens, offsets = batches.split_words(texts)
    data, starts = batches.to_byte_buffer(tokens)
    is_single_char = pc.utf8_length(tokens).to_numpy() == 1
    is_boundary = np.ones(len(starts), bool)
    is_boundary[1:-1] = ~(is_single_char[1:] & is_single_char[:-1])
    is_boundary[offsets] = True
    merged_tokens = batches.to_binary_array(data, starts[is_boundary]).view(pa.string())
    return merged_tokens, batches.sizes_to_offsets(is_boundary)[offsets]


def _extract_candidate_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each token's candidate words: its normalized letter runs and their concatenation."""
    normalized = pc.utf8_lower(tokens)
    for symbol, letter in LEETSPEAK_MAP.items():
        normalized = pc.replace_substring(normalized, symbol, letter)
    parts = pc.replace_substring_regex(normalized, NOT_A_LETTER, " ")
    joined = pc.replace_substring(parts, " ", "")
    has_multiple_parts = pc.match_substring(pc.ascii_trim_whitespace(parts), " ")
    candidates = pc.binary_join_element_wise(parts, joined, " ")
    return batches.split_words(pc.if_else(has_multiple_parts, candidates, joined))


def _compute_token_margins(
    of_words: Callable[[pa.Array], pa.Array], tokens: pa.Array
) -> pa.Array:
    words, offsets = _extract_candidate_words(tokens)
    return pa.array(
        batches.reduce_segments(np.maximum, of_words(words).to_numpy(), offsets, -1)
    )


def _build_text_features(margins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build per-text features: max margin, suspect word count, length (if any suspects) and bias.

    Unobfuscated toxic words lie far beyond the margin, so clipping keeps obfuscated ones comparable.
    """
    max_margin = np.clip(
        batches.reduce_segments(np.maximum, margins, offsets, -1), -1, 1
    )
    n_suspect = batches.reduce_segments(
        np.add, np.clip(margins + 0.5, 0, 1), offsets, 0
    )
    log_length = np.minimum(n_suspect, 1) * np.log1p(np.diff(offsets))
    return np.column_stack(
        [max_margin, np.log1p(n_suspect), log_length, np.ones(len(max_margin))]
    )


def _encode_tokens(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    tokens, offsets = _tokenize(pa.array(texts, pa.string()))
    return pc.dictionary_encode(tokens), offsets


def _build_bags_of_words(
    tokens: pa.DictionaryArray, token_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and the sorted, distinct (text id, word id) pairs as two arrays."""
    words, word_offsets = _extract_candidate_words(tokens.dictionary)
    words = pc.dictionary_encode(words)
    word_ids, offsets = batches.flatten_lists(
        batches.to_list_array(words.indices, word_offsets).take(tokens.indices)
    )
    text_ids = np.repeat(
        np.arange(len(token_offsets) - 1), np.diff(offsets[token_offsets])
    )
    pairs = np.sort(text_ids << 32 | word_ids.to_numpy())
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return (
        np.array(words.dictionary.to_pylist(), object),
        pairs >> 32,
        pairs & 0xFFFFFFFF,
    )


def _compute_log_odds(
    vocabulary: np.ndarray, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Score each word by the smoothed toxic-to-clean log odds of the word and its subsequences."""
    toxic_share = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + clean_counts.sum() + 2
    )

    def log_odds(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        return np.log(
            (toxic / toxic_share + PRIOR_TEXTS)
            / (clean / (1 - toxic_share) + PRIOR_TEXTS)
        )

    words = vocabulary.tolist()
    counts = np.zeros((2, 1 << string_kernel.FEATURE_BITS), np.float32)
    for word_ids, row_idx, feature_ids, _ in string_kernel.features(words):
        for class_counts, word_counts in zip(
            counts, (toxic_counts, clean_counts), strict=True
        ):
            np.add.at(
                class_counts,
                feature_ids,
                word_counts[word_ids].astype(np.float32)[row_idx],
            )
    scores = log_odds(toxic_counts, clean_counts)
    for word_ids, row_idx, feature_ids, weights in string_kernel.features(words):
        scores[word_ids] += 2 * np.bincount(
            row_idx, weights**2 * log_odds(*counts[:, feature_ids])
        )
    return scores


def _fit_word_svm(
    toxic_words: list[str], clean_words: list[str], n_landmarks: int, n_shown: int
) -> WordSVM:
    """Fit the SVM using the most frequent toxic words and the nearest clean words as landmarks."""
    toxic_landmarks = string_kernel.LandmarkKernel(
        toxic_words[: max(1, n_landmarks * 3 // 4)]
    )
    similarity = toxic_landmarks.kernel(
        clean_words, np.ones(len(toxic_landmarks.words))
    )
    ranked_clean_words = [
        clean_words[i] for i in np.argsort(-similarity, kind="stable")
    ]
    negatives = ranked_clean_words[:n_shown]
    landmarks = string_kernel.LandmarkKernel(
        (toxic_landmarks.words + negatives)[:n_landmarks]
    )

    eigenvalues, eigenvectors = np.linalg.eigh(
        landmarks.kernel(landmarks.words, np.eye(len(landmarks.words)))
    )
    whitening = eigenvectors[:, eigenvalues > 1e-5] / np.sqrt(
        eigenvalues[eigenvalues > 1e-5]
    )
    # Augment the positives with single-letter insertions to make the SVM robust to obfuscation.
    negative_set = set(negatives)
    augmented = [
        f"{word[:i]}x{word[i:]}"
        for word in toxic_landmarks.words
        for i in range(1, len(word))
    ]
    positives = toxic_words + [word for word in augmented if word not in negative_set]
    features = landmarks.kernel(positives + negatives, whitening)
    labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
    coef = _minimize_squared_hinge(
        np.hstack([features, np.ones((len(features), 1), np.float32)]), labels
    )
    return WordSVM(landmarks, whitening @ coef[:-1], coef[-1])


def _minimize_squared_hinge(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Solve the primal SVM by Newton's method, using least squares on the margin violators."""
    coef, loss = np.zeros(features.shape[1]), np.inf

    def hinge_losses(coef: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - labels * (features @ coef.astype(features.dtype)))

    def objective(coef: np.ndarray) -> float:
        return coef @ coef + PENALTY * (hinge_losses(coef) ** 2).sum()

    while objective(coef) < loss * (1 - 1e-6):
        loss = objective(coef)
        active_idx = np.flatnonzero(hinge_losses(coef))
        hessian = np.eye(len(coef)) / PENALTY
        rhs = np.zeros(len(coef))
        for batch_idx in np.array_split(
            active_idx, len(active_idx) // MAX_TRAINING_ROWS + 1
        ):
            batch = features[batch_idx].astype(float)
            hessian += batch.T @ batch
            rhs += batch.T @ labels[batch_idx]
        step = np.linalg.solve(hessian, rhs) - coef
        coef = min(
            (coef + step / 2**n_halvings for n_halvings in range(5)), key=objective
        )
    return coef


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit Platt scaling coefficients on the text features, with balanced class weights."""
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    weights = np.where(is_toxic, 1 / n_toxic, 1 / n_clean)
    coef = np.zeros(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ coef)
        hessian = features.T * (weights * probs * (1 - probs)) @ features + np.diag(
            RIDGE_PENALTIES
        )
        coef += np.linalg.solve(
            hessian, features.T @ (weights * (targets - probs)) - RIDGE_PENALTIES * coef
        )
    return coef


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
