"""Page requests over HTTP, with the opener replaced by answers made up for the test."""

from __future__ import annotations

import io
import json
import os
import urllib.error
import urllib.parse

import pytest

from strata.schemas import ENDPOINT_PARAMS, ENDPOINT_TABLES
from strata.sources import paged_api


class Answer(io.BytesIO):
    status = 200


@pytest.fixture()
def requests(monkeypatch):
    """Plays the given answers in order and records the URLs asked for."""
    asked: list[str] = []
    answers: list = []

    def urlopen(url, timeout):
        asked.append(url)
        answer = answers.pop(0)
        if isinstance(answer, Exception):
            raise answer
        return Answer(answer)

    monkeypatch.setattr(paged_api.urllib.request, "urlopen", urlopen)
    monkeypatch.setattr(paged_api.time, "sleep", lambda seconds: None)
    return asked, answers


def failure(status: int) -> urllib.error.HTTPError:
    return urllib.error.HTTPError("http://api.test", status, "failed", {}, io.BytesIO(b"reason"))


def test_url_carries_selectors_and_window(requests):
    asked, answers = requests
    answers.append(b'{"records": []}')
    endpoint = "occs/opinions.json"
    assert paged_api.fetch_http("http://api.test/", endpoint, 500, 250, ENDPOINT_PARAMS[endpoint]) == (200, '{"records": []}')
    url = urllib.parse.urlsplit(asked[0])
    assert url.path == "/occs/opinions.json"
    assert dict(urllib.parse.parse_qsl(url.query)) == {
        "all_records": "True", "op_type": "class", "offset": "500", "limit": "250"}


def test_server_errors_are_retried_and_client_errors_are_not(requests):
    asked, answers = requests
    answers += [failure(503), urllib.error.URLError("reset"), b"{}"]
    assert paged_api.fetch_http("http://api.test", "refs/list.json", 0, 10, {}) == (200, "{}")
    assert len(asked) == 3
    answers.append(failure(404))
    assert paged_api.fetch_http("http://api.test", "refs/list.json", 0, 10, {}) == (404, "reason")
    assert len(asked) == 4
    answers += [failure(500)] * 4
    assert paged_api.fetch_http("http://api.test", "refs/list.json", 0, 10, {})[0] == 500


def test_every_endpoint_selects_its_records():
    assert set(ENDPOINT_PARAMS) == {endpoint for endpoint, _ in ENDPOINT_TABLES}
    assert all("all_records" in p or "all_taxa" in p for p in ENDPOINT_PARAMS.values())


def test_few_tasks_share_many_pages():
    requests = [{"endpoint": "occs/list", "run_id": "r", "page_size": 5, "offset": 5 * k} for k in range(50)]
    shares = paged_api.PagedApiReader({"requests": json.dumps(requests), "tasks": "8"}).partitions()
    assert len(shares) == 8 and max(len(s.requests) for s in shares) == 7
    assert sorted(r["offset"] for s in shares for r in s.requests) == [5 * k for k in range(50)]
    assert not paged_api.PagedApiReader({"requests": "[]"}).partitions()


def test_long_runs_take_few_rounds(spark, tmp_dir):
    for offset in range(0, 202, 2):  # made-up pages: a hundred full ones and a short last one
        path = paged_api.page_file(f"{tmp_dir}/pages", "refs/list.json", offset, "r")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as page:
            json.dump({"records": [{"oid": str(offset)}] * (1 if offset == 200 else 2)}, page)
    got = paged_api.fetch_run(spark, "refs/list.json", 2, {"transport": "files", "root": f"{tmp_dir}/pages"}, wave=4,
                              run_id="r", landing=f"{tmp_dir}/landed").collect()
    assert sorted((r.offset, r.status) for r in got) == [(k, 200 if k <= 200 else 404) for k in range(0, 208, 2)]
    assert len(os.listdir(f"{tmp_dir}/landed")) < 12
