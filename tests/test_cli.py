import json
import time

import pytest

from bookend.catalog import JOBS, STREAMS
from bookend.cli import main
from bookend.streaming import relay
from tests.support.build import (
    BOOKINGS,
    CONFIRMATIONS,
    HOUR,
    deliver,
    request,
    response,
    write_data,
)
from tests.support.results import read_parquet_rows


def test_every_job_and_stream_is_listed(capsys):
    main(["list"])
    listed_names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed_names >= {*JOBS, *STREAMS}


def test_job_accepts_parameters_and_writes_result(spark, tmp_path):
    data_dir = write_data(tmp_path, [request(0, 0, "p", "c"), response(0, 50, "p-b")])
    options = [f"--data={data_dir}", "--set=deadline_ms=9", f"--result={data_dir}/r"]
    main(["run", "deadline_attainment", *options], spark)
    assert read_parquet_rows(tmp_path / "r", "on_time", "slow") == [(0, 1)] * 4


def test_rejects_unsupported_job_parameter(spark, tmp_path):
    with pytest.raises(SystemExit, match="output_dir"):
        main(f"run correlate --data {tmp_path} --output {tmp_path}".split(), spark)


def test_service_runs_with_input_output_and_state_dirs(spark, tmp_path, capsys):
    deliver(tmp_path / "input", request(0, 0, "p", "c"))
    dir_options = [
        f"--{name}={tmp_path / name}" for name in ("input", "output", "state")
    ]
    main(["stream", "service", *dir_options], spark)
    assert capsys.readouterr().out == "read 1 rows\n"
    assert read_parquet_rows(tmp_path / "output" / BOOKINGS, "record_key") == [
        (b"p-b",)
    ]


def test_service_starts_from_restored_snapshot(spark, tmp_path):
    data_dir = write_data(tmp_path / "data", [request(0, 0, "p", "c")])
    changelog_dir = tmp_path / "saved"
    restored_dir = tmp_path / "restored"
    main(
        [
            "run",
            "publish_store_changelog",
            f"--data={data_dir}",
            f"--output={changelog_dir}",
        ],
        spark,
    )
    main(
        [
            "run",
            "restore_pending_store",
            f"--data={changelog_dir}",
            f"--output={restored_dir}",
        ],
        spark,
    )

    deliver(tmp_path / "input", response(0, 5, "p-b"))
    dir_options = [
        f"--{name}={tmp_path / name}" for name in ("input", "output", "state")
    ]
    main(
        [
            "stream",
            "service",
            *dir_options,
            f"--snapshot={restored_dir}/pending_snapshot",
        ],
        spark,
    )
    assert read_parquet_rows(tmp_path / "output" / CONFIRMATIONS, "record_key") == [
        (b"p",)
    ]


def test_topic_service_runs_end_to_end_until_interrupted(spark, tmp_path, monkeypatch):
    def interrupt(seconds: float) -> None:
        assert 0 < seconds <= 3600
        raise KeyboardInterrupt

    monkeypatch.setattr(relay, "sleep", interrupt)
    deliver(tmp_path / "input", request(0, 0, "p", "c"), response(0, 5, "p-b"))
    options = [f"--{name}={tmp_path / name}" for name in ("input", "output", "state")]
    options += ["--every=1 hour", "--batch-limit=1000000", "--set=clock=now()"]
    with pytest.raises(KeyboardInterrupt):
        main(["stream", "topic_service", *options], spark)
    [(confirmation,)] = read_parquet_rows(
        tmp_path / "output" / "sent" / CONFIRMATIONS, "record_value"
    )
    assert json.loads(confirmation)["eventTime"] == pytest.approx(
        time.time() * 1000, abs=HOUR
    )
