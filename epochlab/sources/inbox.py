"""Unpack uploads stored as table rows into a directory tree for the file readers."""

from pyspark.sql import DataFrame

from epochlab import storage
from epochlab.sinks.text_files import write_file_tree
from epochlab.sources.listing import Tree, list_files


def unpack_uploads(uploads: DataFrame, *folders: str) -> Tree:
    """Write each ``raw_text`` to a file with mtime ``received_at``. Always create ``folders``."""
    spark = uploads.sparkSession
    tree = Tree(storage.create_scratch_folder(spark), escaped=True)
    files = uploads.selectExpr(
        "in_path AS path", "raw_text AS text", "received_at AS modified_at"
    )
    write_file_tree(files, tree.root)
    for folder in folders:
        storage.make_folder(spark, tree.below(folder).root)
    return tree


def unpack_and_list_files(uploads: DataFrame) -> DataFrame:
    """Unpack the uploads and list all files, preserving their original ``in_path``."""
    return list_files(uploads.sparkSession, unpack_uploads(uploads), hidden=True)
