import weakref
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from daybars.llm.worker_memory import get_stage_cache, get_or_build_for_stage, one_heap


def test_stage_cache_is_shared_across_tasks_and_evicted_by_next_stage(monkeypatch):
    def run_stage(stage_id: int) -> None:
        monkeypatch.setattr(
            TaskContext, "get", lambda: SimpleNamespace(stageId=lambda: stage_id)
        )
        get_stage_cache()

    run_stage(1)
    cached_ref = weakref.ref(get_or_build_for_stage(np.zeros, 3))
    run_stage(1)
    assert (
        get_or_build_for_stage(np.zeros, 3) is cached_ref()
        and len(get_or_build_for_stage(np.zeros, 4)) == 4
    )
    run_stage(2)
    assert cached_ref() is None


def test_restores_arrow_memory_pool_after_exception():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(InterruptedError), one_heap():
        assert pa.default_memory_pool().backend_name == "system"
        raise InterruptedError
    assert pa.default_memory_pool().backend_name == original_backend
