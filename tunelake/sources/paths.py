"""Names of input files."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def relative_path(root: str, path: Column | None = None) -> Column:
    """The path of the scanned file, or the plain ``path``, relative to ``root``.

    For a root with wildcards, paths are relative to its last folder before the first wildcard. A
    file elsewhere raises an error, since an empty or wrong path would merge the records of files.
    """
    base = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?(?=/)", "", root)
    wildcard = re.search(r"[*?\[{]", base)
    if wildcard:
        base = base[: base.rfind("/", 0, wildcard.start()) + 1]
    base = base.rstrip("/")
    stored, escaped = path, F.lit(False)
    if path is None:
        # File paths are URIs: decode their escapes, but keep plus signs as they are.
        stored = F.col("_metadata.file_path")
        escaped = F.contains(stored, F.lit("%"))
        path = F.when(escaped, F.url_decode(F.replace(stored, F.lit("+"), F.lit("%2B")))).otherwise(stored)

    def below_base(path: Column) -> Column:
        start = F.locate(f"{base}/", path)
        unknown = F.raise_error(F.concat(F.lit(f"not below {root}: "), path))
        return F.when(start > 0, F.substring(path, start + F.lit(len(base) + 1), F.length(path))).when(
            path.endswith(base), F.substring_index(path, "/", -1)
        ).otherwise(unknown.cast("string"))

    # Most paths need no decoding. In the others, as the value of a one-item array, it is done once a row.
    start = F.locate(f"{base}/", stored)
    plain = F.substring(stored, start + F.lit(len(base) + 1), F.length(stored))
    return F.when(~escaped & (start > 0), plain).otherwise(F.transform(F.array(path), below_base)[0])
