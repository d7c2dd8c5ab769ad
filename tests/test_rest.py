"""Fetching a paginated API: retries, pages that keep failing, early ends. All answers are made up for the tests."""

from __future__ import annotations

import json

import pytest

from healthstar.sources import rest


class Answers:
    """Stands in for the network: each offset has its answers in order, the last one for good."""

    def __init__(self, answers: dict[int, list[tuple[int, str | None]]]):
        self.answers, self.calls = answers, []

    def __call__(self, url: str, timeout: float) -> tuple[int, str | None]:
        limit, offset = map(int, url.split("/")[-2:])
        self.calls.append((offset, limit, timeout))
        left = self.answers.get(offset, [(200, json.dumps([{"camis": str(offset)}]))])
        return left.pop(0) if len(left) > 1 else left[0]


@pytest.fixture
def serve(monkeypatch):
    waits = []
    monkeypatch.setattr(rest.time, "sleep", waits.append)

    def start(answers: dict, **options) -> tuple[rest.InspectionApiReader, Answers, list]:
        network = Answers(answers)
        monkeypatch.setattr(rest, "fetch", network)
        given = {"url": "any://host/{limit}/{offset}", "target_records": "50", "page_size": "10", "pages_per_task": "5", "timeout": "7"}
        return rest.InspectionApiReader(given | options), network, waits

    return start


def rows(reader: rest.InspectionApiReader) -> list[tuple]:
    return [row for part in reader.partitions() for row in reader.read(part)]


def test_a_failed_page_is_asked_for_again_after_growing_waits(serve):
    good = (200, "[{}]")
    reader, network, waits = serve({10: [(503, None), (200, '{"error": "busy"}'), (0, None), good]}, backoff="2")
    found = rows(reader)
    assert [(r[2], r[5]) for r in found] == [(0, 200), (10, 503), (10, 200), (10, 0), (10, 200), (20, 200), (30, 200), (40, 200)]
    assert waits == [2, 4, 8]
    assert len({r[1] for r in found}) == len(found)
    assert {timeout for _, _, timeout in network.calls} == {7}


def test_a_page_that_keeps_failing_stops_the_read(serve):
    reader, network, _ = serve({20: [(500, None)]}, retries="2")
    with pytest.raises(RuntimeError, match="offset 20 failed after 3 attempts"):
        rows(reader)
    assert [offset for offset, _, _ in network.calls] == [0, 10, 20, 20, 20]


def test_a_page_that_keeps_failing_ends_only_its_own_range(serve):
    reader, _, _ = serve({10: [(500, None)]}, retries="1", on_failure="stop", pages_per_task="2")
    assert [(r[2], r[5]) for r in rows(reader)] == [(0, 200), (10, 500), (10, 500), (20, 200), (30, 200), (40, 200)]


def test_an_empty_page_ends_the_range(serve):
    reader, network, _ = serve({20: [(200, "[]")]})
    assert [r[2] for r in rows(reader)] == [0, 10, 20]
    assert len(network.calls) == 3


def test_the_last_page_asks_only_for_missing_records(serve):
    reader, network, _ = serve({}, target_records="25")
    rows(reader)
    assert [(offset, limit) for offset, limit, _ in network.calls] == [(0, 10), (10, 10), (20, 5)]
    assert serve({}, target_records="0")[0].partitions() == []


def test_pages_are_read_by_spark(spark, tmp_path):
    for offset, body in ((0, '[{"camis": "1"}, {"camis": "2"}]'), (2, '[{"camis": "é"}]'), (4, "[]")):
        (tmp_path / f"{offset}.json").write_text(body)
    options = {"url": f"file://{tmp_path}/{{offset}}.json", "target_records": 12, "page_size": 2, "retries": 0, "on_failure": "stop", "pages_per_task": 6}
    log = rest.fetch_log(spark, options, str(tmp_path / "log"))
    assert [(r.page_offset, r.http_status, r.body) for r in log.orderBy("request_id").collect()] == [
        (0, 200, '[{"camis": "1"}, {"camis": "2"}]'),
        (2, 200, '[{"camis": "é"}]'),
        (4, 200, "[]"),
    ]
    missing = rest.fetch_log(spark, options | {"url": f"file://{tmp_path}/none/{{offset}}"}, str(tmp_path / "missing"))
    assert [(r.http_status, r.body) for r in missing.collect()] == [(0, None)]


def test_many_runs_are_fetched_in_one_job(spark, tmp_path):
    large = 2**40  # its request ids must fit as well
    runs = [(run, f"file://{tmp_path}/{run}-{{offset}}.json", 5, 2) for run in (1, 2, large)]
    for run, *_ in runs:
        for offset in (0, 2, 4):
            (tmp_path / f"{run}-{offset}.json").write_text(f'[{{"camis": "{run}-{offset}"}}]')
    given = spark.createDataFrame([*runs, (3, "file:///none", 0, 2)], "run_id long, url string, target_records long, page_size int")
    log = rest.fetch_runs(given, {"retries": 0, "pages_per_task": 2}, str(tmp_path / "log")).collect()
    assert sorted((r.run_id, r.page_offset, r.body) for r in log) == [
        (run, offset, f'[{{"camis": "{run}-{offset}"}}]') for run in (1, 2, large) for offset in (0, 2, 4)
    ]
    assert len({r.request_id for r in log}) == 9
