"""Atomic publishing of versioned sets of tables.

A run writes to a hidden staging folder. Once complete, the folder is renamed to the next version (``set-000001``,
``set-000002`` and so on) and a commit marker is added. The highest committed version is current, so readers see either
the previous version or the new one, never a mixture. Older versions are left for a retention policy to clean up.
"""

import uuid

from pyspark.sql import SparkSession

from shelfcast.sources import paths
from shelfcast.sources.paths import Location

_SET_GLOB = "set-" + "[0-9]" * 6
_MARKER = "_PUBLISHED"


def new_draft_name(folder: Location) -> str:
    """Return a unique staging folder path."""
    return paths.join(folder, f"_draft-{uuid.uuid4().hex}")


def publish(spark: SparkSession, staging_path: str, folder: Location) -> str:
    """Publish a staging folder as the current version and return its new path."""
    versions = paths.list_names(spark, folder, _SET_GLOB)
    target = paths.join(
        folder, f"set-{int(versions[-1][-6:]) + 1 if versions else 1:06d}"
    )
    paths.rename(spark, staging_path, target)
    # Object stores rename folders file by file, so a commit marker is needed to show that the version is complete.
    paths.create_marker(spark, paths.join(target, _MARKER))
    return target


def get_current_version_path(spark: SparkSession, folder: Location) -> str:
    """Return the path of the latest published version, raising ``FileNotFoundError`` if there is none."""
    for version in reversed(paths.list_names(spark, folder, _SET_GLOB)):
        if paths.is_file(spark, paths.join(folder, version, _MARKER)):
            return paths.join(folder, version)
    raise FileNotFoundError(f"Nothing has been published in {folder}")
