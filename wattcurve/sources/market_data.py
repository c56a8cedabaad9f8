"""A client for market data APIs that return IEC 62325 XML time series."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from typing import NamedTuple
from urllib import error, parse, request
from xml.etree import ElementTree

import pyarrow as pa

from wattcurve.names import LOAD, PRICES, SOLAR, TIMESTAMP, VALUE, WIND
from wattcurve.settings import FeedSettings
from wattcurve.sources.credentials import get_secret

TOKEN_VARIABLE = "WATTCURVE_FEED_TOKEN"

# IEC 62325 codes for each series, and the query parameters that identify the bidding zone.
DOCUMENT_CODES = {
    PRICES: {"documentType": "A44"},
    LOAD: {"documentType": "A65", "processType": "A01"},
    WIND: {"documentType": "A69", "processType": "A01", "psrType": "B19"},
    SOLAR: {"documentType": "A69", "processType": "A01", "psrType": "B16"},
}
AREA_PARAMETERS = {
    PRICES: ("in_Domain", "out_Domain"),
    LOAD: ("outBiddingZone_Domain",),
    WIND: ("in_Domain",),
    SOLAR: ("in_Domain",),
}
STEP_MINUTES = {"PT15M": 15, "PT30M": 30, "PT60M": 60, "PT1H": 60}
# This curve type omits points that repeat the previous value, so it must be forward-filled.
BLOCK_CURVE = "A03"
NO_DATA_NOTICE = b"No matching data found"


class Chunk(NamedTuple):
    """The area, series and UTC time range of a single request."""

    area_code: str
    series: str
    start: datetime
    end: datetime


POINTS = pa.schema(
    {
        TIMESTAMP: pa.timestamp("us"),
        VALUE: pa.float64(),
        "published_at": pa.timestamp("us"),
    }
)

# Fetches a chunk as a table with the ``POINTS`` schema, empty if it has no data. Raises on failure.
Source = Callable[[Chunk], pa.Table]


@dataclass(frozen=True)
class HttpSource:
    """A :data:`Source` backed by an HTTP endpoint."""

    endpoint: str
    token: str = field(repr=False)
    timeout_s: float = 60.0

    def __call__(self, chunk: Chunk) -> pa.Table:
        query = {
            **DOCUMENT_CODES[chunk.series],
            **dict.fromkeys(AREA_PARAMETERS[chunk.series], chunk.area_code),
            "periodStart": f"{chunk.start:%Y%m%d%H%M}",
            "periodEnd": f"{chunk.end:%Y%m%d%H%M}",
            "securityToken": self.token,
        }
        url = f"{self.endpoint}?{parse.urlencode(query)}"
        try:
            with request.urlopen(url, timeout=self.timeout_s) as response:
                return parse_points(response.read())
        except error.HTTPError as exc:
            if NO_DATA_NOTICE in exc.read():
                return POINTS.empty_table()
            raise ConnectionError(f"HTTP {exc.code}: {exc.reason}") from None
        except Exception as exc:
            # Redact the token: errors are written to the request log, and some include the URL.
            message = str(exc).replace(parse.quote_plus(self.token), "<token>")
            raise ConnectionError(message) from None


def create_source(settings: FeedSettings) -> Source | None:
    """Create the configured source, or return None if the endpoint or token is missing."""
    token = get_secret(TOKEN_VARIABLE)
    if not (settings.endpoint and token):
        return None
    return HttpSource(settings.endpoint, token, settings.timeout_s)


def _parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).astimezone(UTC).replace(tzinfo=None)


def parse_points(document: bytes) -> pa.Table:
    """Parse the points of every period in an XML document, in document order."""
    root = ElementTree.fromstring(document)
    if (
        root.tag.endswith("Acknowledgement_MarketDocument")
        and NO_DATA_NOTICE not in document
    ):
        raise ValueError(root.findtext("{*}Reason/{*}text", "request refused"))
    created_text = root.findtext("{*}createdDateTime")
    published_at = _parse_utc(created_text) if created_text else None
    points = [
        {TIMESTAMP: timestamp, VALUE: value, "published_at": published_at}
        for curve in root.iterfind("{*}TimeSeries")
        for period in curve.iterfind("{*}Period")
        for timestamp, value in _parse_period_values(
            period, curve.findtext("{*}curveType") == BLOCK_CURVE
        )
    ]
    return pa.Table.from_pylist(points, POINTS)


def _parse_period_values(
    period: ElementTree.Element, forward_fill: bool
) -> Iterator[tuple[datetime, float]]:
    start = _parse_utc(period.findtext("{*}timeInterval/{*}start"))
    end = _parse_utc(period.findtext("{*}timeInterval/{*}end"))
    step = timedelta(minutes=STEP_MINUTES[period.findtext("{*}resolution")])
    values_by_position = {
        int(point.findtext("{*}position")): float(
            point.findtext("{*}price.amount") or point.findtext("{*}quantity")
        )
        for point in period.iterfind("{*}Point")
    }
    value = None
    for index in range((end - start) // step):
        value = values_by_position.get(index + 1, value if forward_fill else None)
        if value is not None:
            yield start + index * step, value
