"""Glob patterns for filtering a folder's files and pruning directories during listing."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

_RECURSIVE_WILDCARD = "**"
_WILDCARDS = {"*": "[^/]*", "?": "[^/]"}


class PathPatterns:
    """Include files whose whole relative path matches any glob, or all files if none is given.

    Within a path segment, ``*`` matches any number of characters and ``?`` matches exactly one,
    including a leading dot. A ``**`` segment matches any number of directories, and a trailing
    ``**`` matches all files recursively. All other characters match literally.
    """

    def __init__(self, patterns: Sequence[str] | str = ()):
        self.patterns = [patterns] if isinstance(patterns, str) else list(patterns)
        self._names = [pattern.split("/") for pattern in self.patterns]
        if any(name in ("", ".", "..") for names in self._names for name in names):
            raise ValueError(
                f"patterns must be plain relative paths, unlike in {self.patterns}"
            )

    def choose(self, files: DataFrame) -> DataFrame:
        """Return the rows whose ``path`` is included by the patterns."""
        if not self.patterns:
            return files
        regex = "|".join(map(_path_regex, self._names))
        return files.filter(col("path").rlike(rf"(?s)\A(?:{regex})\z"))

    def may_hold(self, directory: str) -> bool:
        """Return whether any file under ``directory`` could match. Expects a trailing slash."""
        parents = directory.split("/")[:-1]
        return not self.patterns or any(
            _may_match_under(names, parents) for names in self._names
        )


ALL_FILES = PathPatterns()


def _may_match_under(names: list[str], parents: list[str]) -> bool:
    for name, parent in zip(names, parents):
        if name == _RECURSIVE_WILDCARD:
            return True
        if not re.fullmatch(_name_regex(name), parent):
            return False
    return len(names) > len(parents)


def _path_regex(names: list[str]) -> str:
    *parents, basename = names
    parent_regexes = (
        "(?:.+/)?" if name == _RECURSIVE_WILDCARD else f"{_name_regex(name)}/"
        for name in parents
    )
    return "".join(parent_regexes) + (
        ".+" if basename == _RECURSIVE_WILDCARD else _name_regex(basename)
    )


def _name_regex(name: str) -> str:
    return "".join(
        _WILDCARDS.get(character) or re.escape(character) for character in name
    )
