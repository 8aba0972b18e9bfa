"""Word shape features, such as `Aa` for a name or `999-9999` for part of a number."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlake.llm.words import PUNCTUATION

# Context cue words by category. All other words are represented only by their shape.
CUES = {
    "title": (
        "mr",
        "mrs",
        "ms",
        "dr",
        "prof",
        "herr",
        "frau",
        "mme",
        "mlle",
        "señor",
        "señora",
    ),
    "street": (
        "street",
        "st",
        "avenue",
        "ave",
        "road",
        "rd",
        "lane",
        "drive",
        "boulevard",
    ),
    "phone": (
        "phone",
        "tel",
        "telephone",
        "mobile",
        "fax",
        "call",
        "telefon",
        "teléfono",
    ),
    "ssn": ("ssn",),
    "at": ("at",),
    "dot": ("dot",),
}

_CUE_WORDS = [word for words in CUES.values() for word in words]
_CUE_CLASSES = [name for name, words in CUES.items() for _ in words]

# Leading and trailing punctuation used as features. Other surrounding punctuation is ignored.
_OPENING, _CLOSING = "+([", ".,:)]"


def _character_class(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "9" if character.isdecimal() else character


def _word_shape(core: str) -> str:
    return re.sub(r"([Aa])\1+", r"\1", "".join(map(_character_class, core)))


def _keep_allowed_characters(
    characters: pa.StringArray, allowed: str
) -> pa.StringArray:
    return pc.if_else(pc.is_in(characters, pa.array(list(allowed))), characters, "")


def word_types(words: pa.StringArray) -> tuple[list[str], np.ndarray]:
    """Return the distinct word types (inputs to `features_of`) and each word's type index."""
    trimmed = pc.utf8_trim(words, PUNCTUATION)
    is_non_alpha = pc.invert(pc.utf8_is_alpha(trimmed))
    title_or_lower = pc.if_else(pc.utf8_is_title(trimmed), "Aa", "a")
    case_shapes = pc.if_else(pc.utf8_is_upper(trimmed), "A", title_or_lower)
    non_alpha_shapes = pa.array(
        map(_word_shape, trimmed.filter(is_non_alpha).to_pylist()), pa.string()
    )
    right_trimmed = pc.utf8_rtrim(words, "".join(set(PUNCTUATION) - set(_CLOSING)))
    cues = pa.array(_CUE_CLASSES).take(
        pc.index_in(pc.utf8_lower(trimmed), pa.array(_CUE_WORDS))
    )
    encoded = pc.binary_join_element_wise(
        _keep_allowed_characters(pc.utf8_slice_codeunits(words, 0, 1), _OPENING),
        pc.replace_with_mask(case_shapes, is_non_alpha, non_alpha_shapes),
        _keep_allowed_characters(pc.utf8_slice_codeunits(right_trimmed, -1), _CLOSING),
        cues.fill_null(""),
        " ",
    ).dictionary_encode()
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy()


def features_of(word_type: str) -> list[str]:
    opening, shape, closing, cue = word_type.split(" ")
    coarse_shape = re.sub("[Aa9]+", "x", shape)
    return [
        f"shape={opening}{shape}",
        f"runs={re.sub('9+', '9', shape)}",
        f"outline={coarse_shape}",
        f"after_at={coarse_shape.partition('@')[2][:3]}",
        f"classes={''.join(sorted(set(shape.lower())))}",
        f"digits={min(shape.count('9'), 20)}",
        f"opening={opening}",
        f"closing={closing}",
        f"cue={opening}{cue}",
    ]
