"""Dense feature extraction and lexicon learning for toxicity scoring."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meterlake.llm.tasks import Columns, text_slices
from meterlake.llm.words import (
    HashIndex,
    Words,
    hash_words,
    mix64,
    text_bytes,
    make_translation_table,
)

FOLDS = 4
FEATURES = (
    "offensive_density",
    "offensive_words",
    "insult_density",
    "strong_word_density",
    "strong_stem_density",
    "mild_word_density",
    "mild_stem_density",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

# Common English insults and swear words.
INSULTS = """
arsehole asshole assholes bastard bastards bitch bitches bullshit cretin dickhead disgusting dumb dumbass fuck
fucker fucking idiot idiotic idiots imbecile jackass jerk loser losers moron moronic morons pathetic prick scum
scumbag shit shitty slut stupid twat wanker whore worthless
""".split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
you your yours yourself youre u ur du dich dir dein deine euch tu toi tes vous votre tú usted ustedes vosotros
""".split()

_PROXIMITY_WORDS = 5
_STEM_BYTES = (4, 6)
_MILD, _STRONG = 1, 2

# Normalise leetspeak digits and symbols, as in "1d10t", to the letters they replace.
_DISGUISES, _DISGUISED = "013457@$", "oieastas"
_WORD_RULE = make_translation_table(
    (
        byte
        for byte in range(128)
        if not chr(byte).isalnum() and chr(byte) not in _DISGUISES
    ),
    lower=True,
).translate(bytes.maketrans(_DISGUISES.encode(), _DISGUISED.encode()))


class Lexicon(NamedTuple):
    """Hashes of words and stems, each mildly or strongly associated with toxic documents."""

    terms: np.ndarray
    strengths: np.ndarray

    @classmethod
    def learn(
        cls, terms: np.ndarray, counts: np.ndarray, class_sizes: np.ndarray
    ) -> "Lexicon":
        """Learn term strengths from per-class term ``counts`` and the numbers of clean and toxic documents.

        ``lift`` is how far a term moves the toxic rate from the prior towards 1, and ``llr`` is the log-likelihood
        ratio against chance. Larger samples have more rare terms, so strong terms need a higher ratio.
        """
        totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        priors = (class_sizes + 0.5) / (class_sizes.sum() + 1)
        lift = (counts[:, 1] / totals[:, 0] - priors[1]) / priors[0]
        llr = (counts * np.log(np.maximum(counts, 1) / totals / priors)).sum(axis=1)
        is_strong = (lift >= 0.75) & (llr >= 1.4 * np.log(class_sizes.sum() + 1))
        strengths = np.where(
            is_strong, _STRONG, np.where((lift >= 0.5) & (llr >= 3), _MILD, 0)
        )
        return cls(terms[strengths > 0], strengths[strengths > 0].astype(np.int8))


def text_features(texts: pa.Array, lexicon: Lexicon, name: str = "features") -> Columns:
    """Return one feature vector per text, in ``FEATURES`` order."""
    words = Words(texts, _WORD_RULE)
    index = HashIndex(lexicon.terms)
    word_level, stem_level = np.zeros((2, len(words)), np.int8)
    for term_type, (positions, terms) in enumerate(_hash_words_and_stems(words)):
        strengths = stem_level if term_type else word_level
        matches, lexicon_indices = index.find(terms)
        np.maximum.at(strengths, positions[matches], lexicon.strengths[lexicon_indices])
    is_insult, is_pronoun = (
        _is_in_word_list(words, word_list) for word_list in (INSULTS, SECOND_PERSON)
    )
    is_offensive = is_insult | (word_level == _STRONG) | (stem_level == _STRONG)

    n_offensive = words.per_text(is_offensive)
    n_words = np.maximum(words.counts, 1)
    masks = (
        is_insult,
        word_level == _STRONG,
        stem_level == _STRONG,
        word_level >= _MILD,
        stem_level >= _MILD,
        is_pronoun,
    )
    proximity = words.per_text(
        _flag_nearby_words(words, is_offensive, is_pronoun)
    ) / np.maximum(n_offensive, 1)
    densities = (words.per_text(mask) / n_words for mask in masks)
    matrix = np.column_stack(
        [
            n_offensive / n_words,
            n_offensive,
            *densities,
            proximity,
            *_style_rates(texts, n_words),
        ]
    )
    return {
        name: pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURES), matrix.ravel()
        )
    }


def out_of_fold_features(
    batches: Iterable[pa.RecordBatch], lexicons: list[Lexicon]
) -> Iterator[Columns]:
    for batch in text_slices(batches):
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            rows = batch.filter(folds == fold)
            yield {
                "fold": rows["fold"],
                "label": rows["label"],
                **text_features(rows["text"], lexicons[fold]),
            }


def count_terms(
    batches: Iterable[pa.RecordBatch], cells: list[str]
) -> Iterator[Columns]:
    """Count the terms in each slice by fold and label. ``cells`` names the clean and toxic columns of each fold.

    A word counts once per document, and a stem once per distinct word with that stem in the document.
    """
    for batch in text_slices(batches):
        words = Words(batch["text"], _WORD_RULE)
        is_first = np.zeros(len(words), bool)
        is_first[
            np.unique(words.hashes + words.owners.view(np.uint64), return_index=True)[1]
        ] = True
        positions, terms = map(np.concatenate, zip(*_hash_words_and_stems(words)))
        vocab, term_ids = np.unique(terms[is_first[positions]], return_inverse=True)
        rows = words.owners[positions[is_first[positions]]]
        cell_ids = (2 * batch["fold"].to_numpy() + batch["label"].to_numpy())[
            rows
        ].astype(np.int64)
        counts = np.bincount(
            cell_ids * len(vocab) + term_ids, minlength=len(cells) * len(vocab)
        )
        yield {
            "term": vocab.view(np.int64),
            **dict(zip(cells, counts.reshape(len(cells), len(vocab)))),
        }


def _hash_words_and_stems(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and hashes for all words, then for each stem size, the stems of longer words."""
    yield np.arange(len(words)), words.hashes
    lengths = words.ends - words.starts
    prefixes = words.heads(max(_STEM_BYTES))
    for size in _STEM_BYTES:
        positions = np.flatnonzero(lengths > size)
        yield positions, mix64(prefixes[positions] & np.uint64((1 << 8 * size) - 1))


def _is_in_word_list(words: Words, word_list: list[str]) -> np.ndarray:
    mask = np.zeros(len(words), bool)
    mask[HashIndex(hash_words(word_list)).find(words.hashes)[0]] = True
    return mask


def _flag_nearby_words(
    words: Words, mask: np.ndarray, context_mask: np.ndarray
) -> np.ndarray:
    """Flag words in ``mask`` within ``_PROXIMITY_WORDS`` of a ``context_mask`` word in the same text."""
    positions = np.flatnonzero(mask)
    rows = np.searchsorted(words.bounds, positions, side="right") - 1
    windows = positions[:, None] + np.arange(-_PROXIMITY_WORDS, _PROXIMITY_WORDS + 1)
    is_near = np.zeros(len(words), bool)
    is_near[positions] = context_mask[
        windows.clip(words.bounds[rows, None], words.bounds[rows + 1, None] - 1)
    ].any(axis=1)
    return is_near


def _style_rates(texts: pa.Array, n_words: np.ndarray) -> list[np.ndarray]:
    """Return per-word rates of capitals, "!" and "?", all punctuation, and obfuscating symbols inside words."""
    data, offsets = text_bytes(texts)
    non_lower = np.flatnonzero(
        (data - np.uint8(ord("a")) >= 26) & (data > ord(" ")) & (data < 0x80)
    )

    def is_in(characters, positions=non_lower):
        table = np.zeros(256, bool)
        table[list(characters.encode())] = True
        return table[data.take(positions, mode="clip")]

    symbols = non_lower[is_in(_DISGUISES + "*#!")]
    symbols = symbols[~np.isin(symbols, offsets) & ~np.isin(symbols + 1, offsets)]
    obfuscated = symbols[
        is_in(string.ascii_letters, symbols - 1)
        & is_in(string.ascii_letters + "*", symbols + 1)
    ]
    matches = [
        *(
            non_lower[is_in(chars)]
            for chars in (string.ascii_uppercase, "!?", string.punctuation)
        ),
        obfuscated,
    ]
    return [
        np.diff(np.searchsorted(positions, offsets)) / n_words for positions in matches
    ]
