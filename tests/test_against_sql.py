"""Every query over the Parquet tables that has reference SQL returns exactly what DuckDB
returns for that SQL, on the 0.01 scale tables."""

import pytest

from tests.oracle import compare, data_dir
from tunelake.plans import companions, text


def test_long_sessions_are_paired_in_blocks(spark, monkeypatch):
    """With blocks this small, every session is cut into several."""
    monkeypatch.setattr(companions, "BLOCK_SONGS", 3)
    tables = data_dir("odd")
    assert compare(companions.songs_played_together(spark, tables), companions.SONGS_PLAYED_TOGETHER_SQL, tables) == []
