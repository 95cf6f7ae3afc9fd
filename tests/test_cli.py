"""End-to-end CLI tests, from a synthetic export on disk to the Gold layer."""

import json

import pytest

from sessionveil.cli import main
from tests.support import index_by_key, rows


@pytest.fixture
def bronze(spark, tmp_path):
    """Return a JSON Lines Bronze store populated with 200 messages by the feed command."""
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    sessions = [
        {"date": "20240101", "geoNetwork": {"continent": "Asia", "city": city}}
        for city in ("Lyon", "(not set)")
    ]
    (export_dir / "sound.jsonl").write_text("\r\n\r\n".join(map(json.dumps, sessions)))
    (export_dir / "cut off.jsonl").write_text(
        '{"geoNetwork":{"continent":"Lost"}}\n{"date":'
    )
    store = tmp_path / "bronze"
    main(
        ["feed", f"--export={export_dir}", f"--messages={store}/events", "--draws=200"]
    )
    return store


def layers(bronze, output, layout="lines"):
    output_args = [f"--{layer}={output}/{layer}" for layer in ("silver", "gold")]
    return [f"--bronze={bronze}", f"--layout={layout}", *output_args]


def read_sessions_by_continent(output):
    (run_dir,) = (output / "gold" / "dp_results").iterdir()
    return json.loads((run_dir / "sessions_by_continent.json").read_text())


def test_feed_then_run(bronze, output):
    main(["run", *layers(bronze, output)])
    assert {
        row["continent"]: row["raw_count"] for row in read_sessions_by_continent(output)
    } == {"Asia": 200}


def test_feed_then_private_only_refresh(bronze, output):
    options = [f"--state={output}/state", "--once", "--private-only"]
    main(["refresh", *layers(bronze, output), *options])
    assert read_sessions_by_continent(output) == [
        {"continent": "Asia", "dp_count": pytest.approx(200, abs=12)}
    ]


def test_refresh_reads_files_layout(spark, tmp_path, output):
    (tmp_path / "events" / "2024").mkdir(parents=True)
    (tmp_path / "events" / "2024" / "a").write_text(
        '{\n"geoNetwork": {"continent": "Asia"}\n}'
    )
    main(
        [
            "refresh",
            *layers(tmp_path, output, "files"),
            f"--state={output}/state",
            "--once",
        ]
    )
    assert read_sessions_by_continent(output)[0]["raw_count"] == 1


def test_query_saves_result_as_parquet(spark, awkward, output):
    main(["query", "split_by_city", f"--data={awkward.path}", f"--save={output}"])
    assert sum(index_by_key(rows(spark.read.parquet(str(output)))).values()) == 300


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert (
        "sessions_by_continent: The number of sessions per continent."
        in capsys.readouterr().out
    )


def test_run_requires_all_layer_paths(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--bronze=somewhere"])
    assert "--silver, --gold" in capsys.readouterr().err
