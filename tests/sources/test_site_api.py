"""Tests for fetching site API responses. Sites and responses are synthetic, and no network calls are made."""

import io
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

from tests.support.comparing import assert_same_rows
from wardledger.sources.site_api import land_responses, read_landed_responses

REQUESTS_SCHEMA = (
    "site_id bigint, tx_indicator string, start_date string, end_date string"
)


def test_lands_responses_for_successful_and_failed_requests(make, folder):
    def fake_open_url(url, timeout):
        if "/2/" in url:
            raise HTTPError(url, 503, "busy", None, None)
        if "/3/" in url:
            raise URLError("no route")
        return addinfourl(io.BytesIO(url.encode()), {}, url, 200)

    requests_df = make.frame(
        REQUESTS_SCHEMA,
        [(site_id, "tx new&old", "2024-10-01", "2024-12-31") for site_id in (1, 2, 3)],
    )
    url_template = "https://example.org/{site_id}/{tx_indicator}?to={end_date}"
    assert read_landed_responses(folder / "landing").isEmpty()
    for _ in range(2):
        land_responses(
            requests_df,
            url_template,
            folder / "landing",
            callers=2,
            open_url=fake_open_url,
        )

    responses_df = read_landed_responses(folder / "landing")
    expected = [
        (1, 200, "https://example.org/1/tx%20new%26old?to=2024-12-31"),
        (2, 503, None),
        (3, None, None),
    ]
    assert_same_rows(
        responses_df.select("site_id", "status_code", "payload"), expected * 2
    )
    assert (
        responses_df.dropna(subset="fetched_at")
        .select("response_id")
        .distinct()
        .count()
        == 6
    )
