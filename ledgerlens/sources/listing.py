"""A Spark data source for the paged listing service.

``spark.read.format("listing_pages")`` fetches pages ``0 .. pages-1`` and yields
one row per page: ``(page, page_size, http_status, body)``. Pages are split into
``partitions`` contiguous ranges, each fetched by one task, so the number of
partitions caps how many requests run at once. The state filter is sent to the
service as a request parameter. Any status but 200 fails the read.

``first`` starts at a later page. With ``failures`` set to ``rows`` a failed page is a row
with its status, and a range ends with its first page that failed or is marked ``last``: so a
range may reach past the end of the listing.

Task retries repeat requests, so the intended use is to land the pages once
(:func:`ledgerlens.sources.pages.land_pages`) and read the landed copy afterwards.

Transports: ``http`` (the default) requests ``<url>?uf=<state>&pagina=<n>&tamanhoDaPagina=<size>``
with the standard library; ``files`` reads ``<url>/page-<n>.json`` from a folder,
and an optional ``page-<n>.status`` file holds a status code to replay.
"""

from __future__ import annotations

import json
import os
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

LISTING_SCHEMA = "page int, page_size int, http_status int, body string"


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        self.first = first
        self.last = last


class ListingPageError(RuntimeError):
    """The service answered a page with a status other than 200."""


def _fetch_http(url: str, page: int, size: int, state: str | None, timeout: float) -> tuple[int, str]:
    params = {"pagina": page, "tamanhoDaPagina": size}
    if state:
        params["uf"] = state
    request = urllib.request.Request(
        f"{url}?{urllib.parse.urlencode(params)}", headers={"accept": "*/*"}
    )
    try:
        with urllib.request.urlopen(request, timeout=timeout) as reply:
            return reply.status, reply.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def _fetch_file(folder: str, page: int) -> tuple[int, str]:
    status_file = os.path.join(folder, f"page-{page}.status")
    status = 200
    if os.path.exists(status_file):
        with open(status_file, encoding="utf-8") as fh:
            status = int(fh.read().strip())
    body_file = os.path.join(folder, f"page-{page}.json")
    if not os.path.exists(body_file):
        return (status if status != 200 else 404), ""
    with open(body_file, encoding="utf-8") as fh:
        return status, fh.read()


class ListingPagesReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options.get("url", "")
        self.transport = options.get("transport", "http")
        self.first = int(options.get("first", "0"))
        self.pages = int(options.get("pages", "100"))
        self.keep_failures = options.get("failures") == "rows"
        self.page_size = int(options.get("pageSize", "100"))
        self.state = options.get("state")
        self.partitions_wanted = int(options.get("partitions", "4"))
        self.timeout = float(options.get("timeout", "30"))

    def partitions(self):
        n = max(1, min(self.partitions_wanted, self.pages))
        step = -(-self.pages // n)
        return [
            PageRange(self.first + i, self.first + min(i + step, self.pages) - 1) for i in range(0, self.pages, step)
        ]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        for page in range(partition.first, partition.last + 1):
            if self.transport == "files":
                status, body = _fetch_file(self.url, page)
            else:
                status, body = _fetch_http(self.url, page, self.page_size, self.state, self.timeout)
            if status != 200 and not self.keep_failures:
                raise ListingPageError(f"page {page}: status {status}")
            reply = json.loads(body) if status == 200 else None
            yield (page, self.page_size, status, body)
            if self.keep_failures and (status != 200 or (isinstance(reply, dict) and reply.get("last") is True)):
                return


class ListingPagesSource(DataSource):
    """``spark.read.format("listing_pages").option("url", ...).load()``."""

    @classmethod
    def name(cls) -> str:
        return "listing_pages"

    def schema(self):
        return LISTING_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return ListingPagesReader(self.options)


def register(spark) -> None:
    """Make ``format("listing_pages")`` available in this session."""
    spark.dataSource.register(ListingPagesSource)
