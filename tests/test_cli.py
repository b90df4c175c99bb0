"""Test the command-line interface."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from subferry.cli import build_parser, main
from subferry.jobs import JOBS
from subferry.sources.inputs import LEGACY_CLIENT
from tests.support import client, write_table


def run(command: str) -> None:
    main(command.split())


@pytest.mark.parametrize("job", JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([job, "--help"])
    assert exc_info.value.code == 0
    assert job in capsys.readouterr().out


def test_run_time_defaults_to_now():
    args = build_parser().parse_args(["migrate_wide", "--source", "folder"])
    assert abs(args.run_time - datetime.now(UTC)) < timedelta(minutes=1)


def test_migrate_selected_servers_requires_servers_option(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["migrate_selected_servers", "--source", "folder"])
    assert "required: --servers" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_migrate_export_log_and_publish_to_database(
    make_source, target, tmp_path, capsys
):
    source = make_source(
        legacy_client=[
            client(1, "A", server_location="EAST"),
            client(2, "B", client_name="Left Out"),
        ]
    )
    run(
        f"migrate_subscribers --source {source} --target {target} --servers EAST --run-time 2030-01-01"
    )
    stdout = capsys.readouterr().out
    assert "Ana Cruz" in stdout and "Left Out" not in stdout

    run(
        f"published_table --target {target} --table import_log --output {tmp_path}/log --format csv"
    )
    (csv_path,) = Path(f"{tmp_path}/log").glob("*.csv")
    assert csv_path.read_text().splitlines()[1:] == [
        "1,A,,Ana Cruz,false,true,false,true"
    ]

    run(
        f"publish_to_database --target {target} --module sqlite3 --database {tmp_path}/live.db --connections 1"
    )
    assert "subscription_profile" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_streaming_job_processes_available_input_and_exits(
    empty_source, target, tmp_path_factory, capsys
):
    feed_dir = tmp_path_factory.mktemp("feed")
    write_table(feed_dir / "0.parquet", LEGACY_CLIENT, [client(1, "A", email="")])
    run(
        f"audit_arriving_contacts --feed {feed_dir} --target {target} --source {empty_source}"
    )
    run(f"published_table --target {target} --table contact_events")
    assert "opened" in capsys.readouterr().out
