"""Fault injection that simulates a node failure during a chosen write."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from lapwing.sources import tables


@contextmanager
def stopped_while_writing(table: str, after_writes: int = 0) -> Iterator[None]:
    """Fail one write to `table`, leaving partial output, and assert that the block raises."""
    original_write = tables._write
    write_counter = count()

    def write_or_fail(df, path, *args):
        if (
            f"/{table.replace('.', '/')}/" in path
            and next(write_counter) == after_writes
        ):
            Path(path).mkdir(parents=True)
            # Simulate a truncated Parquet file by writing only the magic bytes.
            (Path(path) / "part-0.parquet").write_text("PAR1")
            raise RuntimeError("stopped on purpose")
        return original_write(df, path, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "_write", write_or_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
