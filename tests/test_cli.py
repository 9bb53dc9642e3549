"""End-to-end CLI tests that run complete jobs on small synthetic files."""

import json

import pytest

from netloft.cli import main
from netloft.sources.snapshots import SnapshotTable
from netloft.sources.tables import SCHEMAS
from tests.support import assert_rows_equal, list_data_files, table, utc

CONFIG = """
[input]
paths = ["${root}/logs.json", "${root}/absent"]
format = "json"
schema = "at timestamp, app string"
time_column = "at"
columns = { app = "lower(app)" }
[output]
path = "${root}/reports"
base = "Daily"
[calendar]
anchor = 2024-02-01
[metrics]
calls = { kind = "count" }
[reports.apps]
dimensions = ["app"]
metrics = ["calls"]
[reports.all]
metrics = ["calls"]
"""


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command, expanding ``@`` to ``tmp_path``, and parses its JSON output."""

    def run_command(command: str):
        main(command.replace("@", str(tmp_path)).split())
        return json.loads(capsys.readouterr().out or "null")

    return run_command


@pytest.fixture
def site(spark, tmp_path):
    (tmp_path / "seeds.txt").write_text("http://site.test\tparse_class=links\n")
    homepage_response = {
        "response_id": 1,
        "url": "http://site.test/",
        "fetch_time": 1,
        "code": 200,
        "content": b"<a href=next>n</a>",
    }
    table(spark, SCHEMAS["http_responses"], [homepage_response]).write.parquet(
        f"{tmp_path}/responses"
    )


def test_report_rejects_undeclared_metric(run, tmp_path):
    (tmp_path / "job.toml").write_text(
        CONFIG + '[reports.faulty]\nmetrics = ["visits"]'
    )
    with pytest.raises(ValueError, match="undeclared metric 'visits'"):
        run("report @/job.toml --set root=@")


def test_crawl_stages_run_individually(spark, run, site, tmp_path):
    run("inject @/table @/seeds.txt")
    run("generate @/table @/segments --lists 2 --now 2024-03-06")
    for command in (
        "fetch @/segments @/responses",
        "parse @/segments",
        "update @/table @/segments",
    ):
        assert run(command) == ["20240306000000-1-000001"]
        assert run(command) == []
    crawl_df = (
        SnapshotTable(spark, f"{tmp_path}/table")
        .read()
        .select("url", "status", "attrs.parse_class")
    )
    assert_rows_equal(
        crawl_df,
        [("http://site.test/", 2, "links"), ("http://site.test/next", 1, "links")],
    )


def test_crawl_runs_end_to_end(run, site):
    assert run("crawl @/crawl @/responses @/seeds.txt --stop-after 1") == {"rounds": 1}


def test_index_and_search(spark, run, tmp_path):
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists/main.txt").write_text("研究\n", encoding="utf-8")
    (tmp_path / "mapping.toml").write_text(
        'key = "id"\nrevision = "1"\n[texts]\nbody = "body"'
    )
    (tmp_path / "notes.json").write_text(
        '{"id":1,"body":"研究生"}\n{"id":2,"body":"other"}\n{}', encoding="utf-8"
    )
    clause = {
        "clause_id": 1,
        "query_id": 7,
        "and_group": 0,
        "negated": False,
        "field": "body",
        "op": "term",
        "lo": "研究",
    }
    (tmp_path / "clauses.json").write_text(json.dumps(clause))
    index_stats = run(
        "index @/index @/notes.json --format json --mapping @/mapping.toml --word-lists @/lists --shards 2"
    )
    assert index_stats == {"added": 2, "removed": 0, "skipped": 1}
    run("search @/index @/clauses.json @/found --format json --word-lists @/lists")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/found"), [(7, "1")])


def test_ingest(spark, run, tmp_path):
    events = [
        (1, utc("2024-03-01 10:00"), "c", {"s.n": "web", "host": "a/b"}, b"hello")
    ]
    table(spark, SCHEMAS["log_events"], events).write.parquet(f"{tmp_path}/inbox")
    run("ingest @/inbox @/logs --format text")
    (file,) = list_data_files(
        tmp_path / "logs/events/source=web/version=~/day=2024-03-01/hour=10/host=a~2Fb"
    )
    assert file.read_text() == "hello\n"


def test_ip_tables(run, tmp_path):
    (tmp_path / "ranges.txt").write_text(
        "1 2 a b c d 1 0 0 0\n1 2 a b c d 2 0 0 0\nshort\n"
    )
    assert run("ip-tables @/ranges.txt @/ip") == {
        "ranges": 1,
        "areas": 2,
        "rejected": 1,
    }


def test_dataset_tools(spark, run, tmp_path):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "a")]
    table(spark, "src string, url string", edges).write.parquet(f"{tmp_path}/edges")
    run("sample @/edges @/few --order src url --rows 3")
    run("triangles @/few @/triangles")
    run("to-json @/triangles @/lines")
    run("compact @/lines @/compacted")
    assert [file.read_text() for file in list_data_files(tmp_path / "compacted")] == [
        '{"a":"a","b":"b","c":"c"}\n'
    ]


def test_lists_and_runs_builtin_queries(spark, run, sample, tmp_path):
    queries = run("queries")
    assert "datasets.head_sample" in queries and all(queries.values())
    run(f"query datasets.head_sample {sample.folder} --output @/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 10
