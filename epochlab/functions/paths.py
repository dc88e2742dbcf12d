"""Column expressions for filtering, parsing and building file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_under_folder(folder: str, path: str = "in_path") -> Column:
    """Check whether the path is under ``folder`` at any depth. Pushed down to the Parquet scan."""
    return F.col(path).startswith(folder.rstrip("/") + "/")


def is_direct_child(folder: str, path: str = "in_path") -> Column:
    """Check whether the path is directly in ``folder`` rather than in a subfolder."""
    name_start_pos = len(folder.rstrip("/")) + 2
    return is_under_folder(folder, path) & (F.locate("/", path, name_start_pos) == 0)


def has_extension(extension: str, path: str = "in_path") -> Column:
    return F.col(path).endswith(f".{extension}")


def file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def file_stem(path: Column | str) -> Column:
    """Return the file name without its final extension."""
    return F.regexp_replace(file_name(path), r"\.[^.]*\z", "")


def build_path(folder: Column | str, stem: Column | str, extension: str) -> Column:
    """Build ``<folder>/<stem>.<extension>``; null for a null stem. A str ``folder`` is a literal."""
    return F.concat(F.lit(folder), F.lit("/"), stem, F.lit(f".{extension}"))


def unescape(path: Column | str) -> Column:
    """Decode a percent-encoded path, preserving plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
