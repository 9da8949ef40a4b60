"""Normalization and validation of the options passed to Spark's parsers."""

from collections.abc import Mapping

# These define how the strict readers split files into records and cannot be changed.
_FIXED_OPTIONS = {
    "multiline": "false",
    "linesep": "\n",
    "encoding": "utf-8",
    "charset": "utf-8",
}
# Every reader quarantines corrupt records regardless of these options.
_OVERRIDDEN_OPTIONS = ("mode", "columnnameofcorruptrecord")


def normalize_options(options: Mapping[str, object]) -> dict[str, str]:
    """Convert option values to the strings Spark expects, dropping options that would disable quarantining."""
    allowed = {
        name: value
        for name, value in options.items()
        if name.lower() not in _OVERRIDDEN_OPTIONS
    }
    return {
        name: str(value).lower() if isinstance(value, bool) else str(value)
        for name, value in allowed.items()
    }


def normalize_record_options(options: Mapping[str, object]) -> dict[str, str]:
    """Apply ``normalize_options`` for a single-record parser, rejecting options it would silently ignore."""
    normalized = normalize_options(options)
    unsupported = [
        name
        for name, value in normalized.items()
        if _FIXED_OPTIONS.get(name.lower(), value.lower()) != value.lower()
    ]
    if unsupported:
        raise ValueError(f"only read_permissive takes {', '.join(unsupported)}")
    return normalized
