r"""Parse identifiers from file names.

An epoch is named ``<trip label>_<start frame>``, and a trip label ends in the trip id, so the last
two numbers in a name form its clip id. Some names prefix the start frame with ``b``. Extractors
return null when the name does not match. Patterns are anchored with ``\z`` because ``$`` would
also match before a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from epochlab.study import LABEL_SUFFIX

# Matches a clip id in any naming convention. Numbers of up to 18 digits always fit in 64 bits.
_ANY_CLIP_ID = r"(?<!\d)(\d{1,18})_[b_]?(-?\d{1,18})(?:_[A-Za-z]+)?\z"


def _extract(name: Column | str, pattern: str, group: int = 1) -> Column:
    return F.nullif(F.regexp_extract(name, pattern, group), F.lit(""))


def _extract_number(name: Column | str, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract(name, pattern, group).try_cast("bigint")


def trip_id(name: Column | str) -> Column:
    """101 for ``101_900``, ``101_b900``, ``101__900``, ``101_900_glance`` and the like."""
    return _extract_number(name, _ANY_CLIP_ID, 1)


def start_frame(name: Column | str) -> Column:
    """Extract the start frame, which may be negative, from any name that ``trip_id`` accepts."""
    return _extract_number(name, _ANY_CLIP_ID, 2)


def clip_id(name: Column | str) -> Column:
    """Extract ``<trip id>_<start frame>`` from any name ``trip_id`` accepts, digits unchanged."""
    return F.concat(
        _extract(name, _ANY_CLIP_ID, 1), F.lit("_"), _extract(name, _ANY_CLIP_ID, 2)
    )


def coded_clip_id(name: Column | str) -> Column:
    """Extract the clip id before the label suffix. Also matches the names of copied files."""
    return _extract(name, rf"(?<!\d)(\d++_\d++){LABEL_SUFFIX}")


def delivered_clip_id(name: Column | str) -> Column:
    """Extract the trailing clip id if it has no ``b`` marker."""
    return _extract(name, r"(?<!\d)(\d++_\d++)\z")


def video_clip_id(name: Column | str) -> Column:
    """Extract the trailing clip id, stripping the optional ``b`` marker."""
    return F.replace(_extract(name, r"(?<!\d)(\d++_b?\d++)\z"), F.lit("b"))


def baseline_clip_id(name: Column | str) -> Column:
    """Extract the trailing clip id if it has a ``b`` marker, stripping the marker."""
    return F.replace(_extract(name, r"(?<!\d)(\d++_b\d++)\z"), F.lit("b"))


def leading_number(name: Column | str) -> Column:
    return _extract_number(name, r"^(\d+)")


def trailing_number(name: Column | str, max_digits: int | None = None) -> Column:
    """Extract the trailing number. For performance, only the last ``_`` segment is searched."""
    return _extract_number(
        F.substring_index(name, "_", -1), rf"(?<!\d)(\d{{1,{max_digits or ''}}}+)\z"
    )


def trip_label(epoch: Column | str) -> Column:
    """Strip the start frame from an epoch name, if present."""
    return F.regexp_replace(epoch, r"_\d++\z", "")


def epoch_start(epoch: Column | str) -> Column:
    """Extract the start frame from a name in the exact format ``<trip label>_<start frame>``."""
    return _extract_number(epoch, r"_(\d{1,18})\z")


def epoch_name(label: Column | str, clip: Column | str) -> Column:
    """Build a clip's delivery name from its trip label and clip id."""
    return F.concat(label, F.lit("_"), F.substring_index(clip, "_", -1))


def replace_first(name: Column | str, old: str, new: str) -> Column:
    """Replace the first occurrence of the literal ``old`` with the plain word ``new``."""
    return F.regexp_replace(name, rf"(?s)\Q{old}\E(.*)", f"{new}$1")


def labelled_epoch(name: Column | str = "file", suffix: str = LABEL_SUFFIX) -> Column:
    """Derive the epoch name from a label file name by removing the first ``suffix``."""
    return replace_first(name, suffix, "")


def label_file_name(epoch: Column | str) -> Column:
    """Build a name that round-trips via ``labelled_epoch``, even if the epoch contains the suffix."""
    suffixed = F.concat(epoch, F.lit(LABEL_SUFFIX))
    double_suffixed = replace_first(epoch, LABEL_SUFFIX, 2 * LABEL_SUFFIX)
    return F.when(F.contains(epoch, F.lit(LABEL_SUFFIX)), double_suffixed).otherwise(
        suffixed
    )


def asset_epoch(name: Column | str) -> Column:
    """Derive the epoch name from a delivered file name by removing one trailing ``_word``."""
    return F.regexp_replace(name, r"_\p{L}++\z", "")
