from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from stintworks.sources.scratch import scratch_scope, new_scratch_path


def test_scope_cleans_up_only_directories_from_its_own_thread(spark):
    def create_scratch_dir() -> Path:
        scratch_dir = Path(new_scratch_path(spark, "step"))
        scratch_dir.mkdir()
        return scratch_dir

    unscoped_dir = create_scratch_dir()
    with scratch_scope(spark, "outer"), ThreadPoolExecutor(1) as pool:
        outer_dir = create_scratch_dir()
        other_thread_dir = pool.submit(create_scratch_dir).result()
        with scratch_scope(spark, "inner"):
            inner_dir = create_scratch_dir()
        assert outer_dir.exists() and not inner_dir.exists()
    assert (
        unscoped_dir.exists() and other_thread_dir.exists() and not outer_dir.exists()
    )
    assert create_scratch_dir().parent == unscoped_dir.parent


def test_failed_scope_directory_is_retained_and_not_reused(spark):
    with pytest.raises(RuntimeError), scratch_scope(spark, "failing") as path:
        raise RuntimeError
    assert Path(path).exists()
    assert not new_scratch_path(spark, "later").startswith(path)
