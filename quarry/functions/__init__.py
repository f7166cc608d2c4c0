"""Column expressions shared by the operators."""

from quarry.functions.geometry import nearest_centre, squared_distance
from quarry.functions.hashing import seeded_md5
from quarry.functions.numbers import is_strict_int, is_strict_long, strict_int, strict_long
from quarry.functions.text import (
    CONTROL_AND_SPACE,
    DEFAULT_STOP_WORDS,
    EXTENDED_SEPARATORS,
    EXTENDED_STOP_WORDS,
    has_token,
    normalize_word,
    normalized_stop_words,
    register_has_token,
    separator_class,
    space_tokens,
    split_pieces,
    terms_mentioned,
)

__all__ = [
    "CONTROL_AND_SPACE", "DEFAULT_STOP_WORDS", "EXTENDED_SEPARATORS", "EXTENDED_STOP_WORDS",
    "has_token", "is_strict_int", "is_strict_long", "nearest_centre", "normalize_word",
    "normalized_stop_words", "register_has_token", "seeded_md5", "separator_class",
    "space_tokens", "split_pieces", "squared_distance", "strict_int", "strict_long",
    "terms_mentioned",
]
