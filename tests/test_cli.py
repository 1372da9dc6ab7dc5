"""Tests for the command-line interface. The records and the salt are synthetic."""

import pytest

from placevault.cli.main import main
from tests.support.ciphers import sha256_hex
from tests.support.places import STREET_NAME, line, lines, record, write_json_lines
from tests.support.rows import column


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command, expanding ``@`` to the temporary directory, and return its stdout."""

    def run_command(command: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    write_json_lines(tmp_path / "feeds", a=[record(1), record(2)])
    lines(spark, line(1, record(1)), line(2, None)).write.parquet(f"{tmp_path}/lines")
    return run_command


def test_publish_read_rotate_and_erase_keys_end_to_end(run, tmp_path, caplog):
    run("publish-classic @feeds @table @keys")
    assert "rows_read_A=2, rows_merged=2, rows_written=4" in caplog.text
    assert "rows_per_place" in run("describe @table")
    assert run("read @table @keys --rows 3").count(STREET_NAME) == 3

    run("rotate-keys @table @keys @rotated @new-keys")
    assert STREET_NAME not in run("read @rotated/outcome=accepted @keys")
    write_json_lines(tmp_path / "feeds", a=[record(1)])
    with pytest.raises(ValueError, match="refusing to erase 1 keys"):
        run("erase-keys @feeds @new-keys @erased")
    write_json_lines(tmp_path / "cut", a=[record(1), "a cut-off line"])
    with pytest.raises(ValueError, match="1 feed lines are damaged"):
        run("erase-keys @cut @new-keys @erased --max-share 0.5")
    run("erase-keys @feeds @new-keys @erased --max-share 0.5")
    assert run("read @rotated/outcome=accepted @new-keys").count(STREET_NAME) == 2


@pytest.mark.parametrize(
    ("commands", "written", "n_rows"),
    [
        ("publish-feed-places @feeds @out @keys", "out", 2),
        ("publish-lossless @lines @out @keys @rejected", "out", 1),
        ("publish-resumably @feeds @out @keys march", "out", 2),
        ("load-feeds @feeds @out @damaged --strict", "out", 2),
        (
            "publish-resumably @feeds @in @keys march; repair-tokens @in @keys @out @lost",
            "out",
            2,
        ),
        ("validate @feeds @out", "out/outcome=accepted", 2),
        ("ingest @lines @all; pseudonymise @all/outcome=accepted @out", "out", 1),
        (
            "ingest @lines @out; republish-brand @lines @out/outcome=accepted A",
            "out",
            2,
        ),
        ("load-snapshot @feeds @out; merge @lines @out", "out/changes", 1),
        ("stream-ingest @lines @out", "out/table", 2),
        ("stream-dedup @lines @out", "out/table", 1),
        ("stream-publish @lines @out @keys", "out/table", 2),
        ("stream-latest @lines @out", "out/table/full", 1),
        ("stream-counts @lines @out", "out/table/full", 2),
    ],
)
def test_job_writes_expected_row_count(spark, run, tmp_path, commands, written, n_rows):
    for command in commands.split(";"):
        run(command)
    assert spark.read.parquet(f"{tmp_path}/{written}").count() == n_rows


def test_analyst_copy_and_label_stream_read_published_table(spark, run, tmp_path):
    (tmp_path / "salt").write_text("pepper\n")
    run("publish-lossless @lines @table @keys @rejected")
    run("copy-for-analysts @table @keys @copy @salt")
    analyst_df = spark.read.parquet(f"{tmp_path}/copy")
    assert column(analyst_df, "address.streetname") == [
        sha256_hex(f"pepper{STREET_NAME}")
    ]
    run("stream-labels @lines @unseen @table")
    assert spark.read.parquet(f"{tmp_path}/unseen/table/full").isEmpty()


def test_rejects_overlapping_input_and_output_paths(run):
    with pytest.raises(ValueError, match="must be apart"):
        run("ingest @out/lines @out")


def test_accepts_custom_province_ranges(spark, run, tmp_path, odd_tables):
    ranges_path = f"{odd_tables.folder}/province_ranges.parquet"
    run(f"publish-places @lines @out @keys @rejected --provinces {ranges_path}")
    assert column(spark.read.parquet(f"{tmp_path}/out"), "province") == ["Low"]


def test_resolves_query_by_name(spark, run, tmp_path, odd_tables):
    assert "position" in run(f"query place_preview {odd_tables.folder} --output @out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 10
    with pytest.raises(SystemExit, match="choose from .*place_preview"):
        run(f"query preview {odd_tables.folder}")
