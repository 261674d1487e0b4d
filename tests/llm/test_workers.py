import os
import subprocess

import pyarrow as pa
import pytest

from bookend.llm.workers import MEGABYTE, make_arrow_udf, map_groups, map_rows
from tests.llm.support import frame

WORKING_MEGABYTES = 256
RESULT_TYPE = "array<bigint>"


def as_column(rows, compute):
    return rows.select(make_arrow_udf(rows.sparkSession, compute, RESULT_TYPE)("text"))


def by_rows(rows, compute):
    return map_rows(rows.select("text"), compute, f"result {RESULT_TYPE}")


def by_groups(rows, compute):
    return map_groups(rows, "doc_id", compute, f"result {RESULT_TYPE}")


@pytest.mark.parametrize("apply", [as_column, by_rows, by_groups])
def test_idle_worker_releases_working_memory(spark, apply):
    is_column = apply is as_column

    def get_rss_mb(pid: int) -> int:
        return (
            int(subprocess.check_output(["ps", "-o", "rss=", "-p", str(pid)])) // 1024
        )

    def allocate_memory(texts: pa.Array) -> pa.Array | list[pa.Array]:
        buffers = [pa.repeat(1, MEGABYTE // 8) for _ in range(WORKING_MEGABYTES)]
        result = pa.array([[os.getpid(), get_rss_mb(os.getpid())]] * len(texts))
        buffers.clear()
        return result if is_column else [result]

    (((worker_pid, busy_rss_mb),),) = apply(
        frame(spark, [(0, "a " * MEGABYTE)], 1), allocate_memory
    ).collect()
    assert busy_rss_mb - get_rss_mb(worker_pid) > 0.8 * WORKING_MEGABYTES
