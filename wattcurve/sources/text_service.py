"""Call an LLM service from the executors. Failed calls are recorded as rows, never raised."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib import request

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattcurve.names import ZONE
from wattcurve.session import repartition_by_hash
from wattcurve.settings import CommentarySettings
from wattcurve.sources.credentials import get_secret
from wattcurve.sources.fetching import utc_now
from wattcurve.sources.tables import SCHEMAS

KEY_VARIABLE = "WATTCURVE_COMMENTARY_KEY"

# The request key: requests that match on these columns are duplicates.
REQUEST_COLUMNS = [ZONE, "forecast_date", "system_prompt", "context_json"]


class ChatResponse(NamedTuple):
    response_text: str | None
    prompt_tokens: int | None = None
    completion_tokens: int | None = None
    total_tokens: int | None = None


# Returns the response to a system prompt and a user prompt. Raises on failure.
Service = Callable[[str, str], ChatResponse]


@dataclass(frozen=True)
class ChatService:
    """A :data:`Service` backed by an HTTP chat-completions endpoint."""

    settings: CommentarySettings
    key: str | None = field(repr=False)

    @classmethod
    def configured(cls, settings: CommentarySettings) -> ChatService:
        return cls(settings, get_secret(KEY_VARIABLE))

    def __call__(self, system_prompt: str, user_prompt: str) -> ChatResponse:
        if not (self.settings.endpoint and self.key):
            raise ConnectionError(
                f"no endpoint configured, or {KEY_VARIABLE} is not set"
            )
        body = {
            "model": self.settings.model,
            "temperature": self.settings.temperature,
            "max_tokens": self.settings.max_tokens,
            "messages": [
                {"role": "system", "content": system_prompt},
                {"role": "user", "content": user_prompt},
            ],
        }
        http_request = request.Request(
            self.settings.endpoint,
            json.dumps(body).encode(),
            {"Content-Type": "application/json"},
        )
        http_request.add_unredirected_header("Authorization", f"Bearer {self.key}")
        with request.urlopen(http_request, timeout=self.settings.timeout_s) as response:
            completion = json.load(response)
        usage = completion.get("usage") or {}
        token_counts = (usage.get(name) for name in ChatResponse._fields[1:])
        return ChatResponse(
            completion["choices"][0]["message"]["content"], *token_counts
        )


def _call_and_log(row: dict, service: Service, schema: pa.Schema) -> pa.RecordBatch:
    record = {**row, "timestamp_utc": utc_now()}
    start_time = time.monotonic()
    try:
        response = service(row["system_prompt"], row["user_prompt"])
        latency_ms = round(1000 * (time.monotonic() - start_time))
        result = {**response._asdict(), "latency_ms": latency_ms, "success": True}
        # Convert inside the try block so a response with invalid types is also logged as a failure.
        return pa.RecordBatch.from_pylist([{**record, **result}], schema)
    except Exception as exc:
        result = {"success": False, "error_text": f"{type(exc).__name__}: {exc}"}
        return pa.RecordBatch.from_pylist([{**record, **result}], schema)


def send_prompts(
    requests_df: DataFrame,
    service: Service,
    settings: CommentarySettings,
    first_call_id: int,
) -> DataFrame:
    """Call the service and return one row per request, with the ``commentary_calls`` schema.

    Each evaluation of the result triggers the calls, so write it once and read it back. A task
    retried after an executor loss repeats its calls, but only one attempt is logged.
    """
    schema = StructType.fromDDL(SCHEMAS["commentary_calls"])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _call_and_log(row, service, arrow_schema) for row in batch.to_pylist()
            ]
            yield from pa.Table.from_batches(
                results, arrow_schema
            ).combine_chunks().to_batches()

    return (
        repartition_by_hash(requests_df, REQUEST_COLUMNS, settings.connections)
        .withColumn("model", F.lit(settings.model))
        .withColumn("temperature", F.lit(float(settings.temperature)))
        .mapInArrow(process_partition, schema)
        .withColumn("call_id", F.monotonically_increasing_id() + first_call_id)
    )
