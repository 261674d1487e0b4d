"""Pure-Python reference model of the payment flow: record by record, with a dict as state store."""

import json
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import cached_property
from math import inf

import pyarrow.parquet as pq

from tests.support.build import (
    BOOKINGS,
    CHANGELOG,
    CONFIRMATIONS,
    DAY,
    HOUR,
    LOG_TABLES,
    MINUTE,
    REQUESTS,
    RESPONSES,
)
from tests.support.results import to_named_tuples

FIELDS = {
    REQUESTS: ("eventTime", "paymentUID", "correlationId", "payload"),
    RESPONSES: ("bookingRequestId", "status", "payload"),
    BOOKINGS: ("bookingRequestId", "payload"),
    CONFIRMATIONS: ("eventTime", "correlationId", "payload", "status"),
    CHANGELOG: ("eventTime", "paymentUID", "correlationId", "payload"),
}
_SHORT_ESCAPES = {
    '"': '"',
    "\\": "\\",
    "\b": "b",
    "\f": "f",
    "\n": "n",
    "\r": "r",
    "\t": "t",
}
_ESCAPES = {code: f"\\u{code:04X}" for code in range(32)}
_ESCAPES |= {ord(char): f"\\{letter}" for char, letter in _SHORT_ESCAPES.items()}


def _reject_constant(constant):
    raise ValueError(constant)


class JsonObject(dict):
    """A parsed JSON object that keeps the raw JSON text of each value in ``sources``."""

    sources: dict[str, str]

    def __or__(self, updates):
        merged = JsonObject({**self, **updates})
        merged.sources = self.sources
        return merged


def _parse_object(text_and_start, strict, scan, *_):
    sources = []

    def scan_and_capture_source(text, start):
        value, end = scan(text, start)
        sources.append(text[start:end])
        return value, end

    pairs, end = json.decoder.JSONObject(
        text_and_start, strict, scan_and_capture_source, None, list
    )
    members = JsonObject(pairs)
    members.sources = {name: source for (name, _), source in zip(pairs, sources)}
    return members, end


STRICT_JSON = json.JSONDecoder(parse_constant=_reject_constant)
STRICT_JSON.parse_object = _parse_object
STRICT_JSON.scan_once = json.scanner.py_make_scanner(STRICT_JSON)


def text(raw):
    return None if raw is None else raw.decode(errors="replace")


def ms_to_date(ms):
    return date(1970, 1, 1) + timedelta(days=ms // DAY)


def hour_of(ms):
    return ms // HOUR * HOUR


def mean(values):
    values = list(values)
    return sum(values) / len(values) if values else None


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def parse_leading_object(value):
    try:
        parsed, _ = STRICT_JSON.raw_decode((value or b"").decode().lstrip(" \t\r\n"))
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def parse_fields(topic, members):
    """Extract the topic's fields from a JSON object, or return None if any fails validation."""
    fields = {name: members.get(name) for name in FIELDS[topic]}
    event_time = fields.get("eventTime")
    if event_time is not None and not (
        type(event_time) is int and -(2**63) <= event_time < 2**63
    ):
        return None
    if fields.get("status") not in (None, "SUCCESS", "FAIL"):
        return None
    for name, value in fields.items():
        if name != "eventTime" and not isinstance(value, str | None):
            fields[name] = members.sources[name]
    return fields


def compact_json(**fields):
    def serialize(value):
        return (
            f'"{value.translate(_ESCAPES)}"'
            if isinstance(value, str)
            else json.dumps(value)
        )

    return (
        "{"
        + ",".join(f'"{name}":{serialize(value)}' for name, value in fields.items())
        + "}"
    )


def format_payment_uid(payment_uid):
    return "null" if payment_uid is None else payment_uid


def booking_request(request):
    payload = f"Booking request for {format_payment_uid(request.payment)}"
    return {"bookingRequestId": request.booking, "payload": payload}


def confirmation(request, response):
    return {
        "eventTime": response.ms,
        "correlationId": request.caller,
        "payload": f"Posting complted for {format_payment_uid(request.payment)}",
        "status": response.status,
    }


class Record:
    """The decoded log record at one topic, partition and offset."""

    def __init__(self, raw, deliveries):
        self.raw, self.deliveries = raw, deliveries
        self.topic = raw.topic
        self.ms = raw.record_ts
        self.value = raw.record_value
        self.partition, self.offset = self.position = (
            raw.partition_no,
            raw.record_offset,
        )
        self.place = (self.topic, *self.position)
        self.key = text(raw.record_key)
        self.is_response = self.topic == RESPONSES
        self.order = (self.ms, self.is_response, *self.position)

        headers = {
            h["header_key"]: text(h["header_value"]) for h in raw.headers or () if h
        }
        self.trace = headers.get("trace")
        self.producer = (
            "unknown" if headers.get("producer") is None else headers["producer"]
        )
        self.passed_headers = raw.headers and [
            h for h in raw.headers if not h or h["header_key"] != "__TypeId__"
        ]

        body = self.value[8:] if self.topic == CHANGELOG and self.value else self.value
        self.members = parse_leading_object(body)
        self.fields = (
            None if self.members is None else parse_fields(self.topic, self.members)
        )
        self.valid = self.fields is not None
        fields = self.fields or {}
        self.payment = fields.get("paymentUID")
        self.caller = fields.get("correlationId")
        self.status = fields.get("status")
        self.body_id = fields.get("bookingRequestId")
        self.booking = None
        if self.valid:
            self.booking = (
                self.key
                if self.is_response
                else f"{format_payment_uid(self.payment)}-b"
            )

    @property
    def reason(self):
        if not (self.value or b"").strip(b" \t\r\n"):
            return "empty"
        return "malformed" if self.members is None else "bad_field"


class ServiceRun:
    """Simulate the service's request-response matching over valid records in the given order."""

    def __init__(self, records, store=()):
        self.store = dict(store)
        self.request_of = {}
        self.answer_to = {}
        self.replaced_by = {}
        for record in records:
            pending_request = self.store.pop(record.booking, None)
            if not record.is_response:
                self.store[record.booking] = record
            if pending_request and record.is_response:
                self.request_of[record], self.answer_to[pending_request] = (
                    pending_request,
                    record,
                )
            elif pending_request:
                self.replaced_by[pending_request] = record
        self.pairs = list(self.answer_to.items())

    def outcome(self, record):
        if record.is_response:
            return "matched" if record in self.request_of else "orphan"
        if record in self.answer_to:
            return "confirmed"
        return "superseded" if record in self.replaced_by else "pending"


def compute_lateness(records):
    """Return each record's lag in ms behind the running maximum timestamp of its partition."""
    max_timestamps, lateness = {}, {}
    for record in sorted(records, key=lambda record: record.place):
        partition = (record.topic, record.partition)
        max_timestamps[partition] = max(
            max_timestamps.get(partition, record.ms), record.ms
        )
        lateness[record] = max_timestamps[partition] - record.ms
    return lateness


def expected_dead_letters(records):
    """Return the expected dead-letter table rows for these records."""
    return [(*record.raw, record.reason) for record in records if not record.valid]


class Logs:
    """The logs and side tables of a data directory, loaded without Spark."""

    def __init__(self, path):
        self.path = path
        self.log = {
            topic: self._records(table_name) for topic, table_name in LOG_TABLES.items()
        }
        self.inputs = self.log[REQUESTS] + self.log[RESPONSES]
        self.invalid = [record for record in self.inputs if not record.valid]
        self.events = sorted((r for r in self.inputs if r.valid), key=lambda r: r.order)
        self.requests = [record for record in self.events if not record.is_response]
        self.responses = [record for record in self.events if record.is_response]
        self.requested = {request.booking for request in self.requests}
        self.now = max((record.ms for record in self.events), default=None)
        self.run = ServiceRun(self.events)
        self.snapshot = self._rows("pending_snapshot")
        self.commits = set(self._rows("offset_commits"))
        self.acks = set(self._rows("send_acks"))

    def _rows(self, table_name):
        return to_named_tuples(pq.read_table(f"{self.path}/{table_name}.parquet"))

    def _records(self, table_name):
        rows = self._rows(table_name)
        deliveries = Counter((row.partition_no, row.record_offset) for row in rows)
        unique_rows = {(row.partition_no, row.record_offset): row for row in rows}
        return [
            Record(unique_rows[position], deliveries[position])
            for position in sorted(unique_rows)
        ]

    def valid(self, topic):
        return [record for record in self.log[topic] if record.valid]

    @cached_property
    def histories(self):
        """Records grouped by booking ID, in replay order."""
        return dict(
            group_by(
                (r for r in self.events if r.booking is not None), lambda r: r.booking
            )
        )

    @cached_property
    def late(self):
        return {
            record
            for record, ms in compute_lateness(self.events).items()
            if ms > 10 * MINUTE
        }

    @cached_property
    def positions(self):
        """The latest committed offset for each consumer group, topic and partition."""
        sorted_commits = sorted(
            self.commits, key=lambda c: (c.committed_at, c.next_offset)
        )
        return {commit[:3]: commit.next_offset for commit in sorted_commits}

    @cached_property
    def live_run(self):
        """The simulated service run with records processed in broker append order."""
        arrivals = [
            ((a.topic, a.partition_no, a.record_offset), False, a.arrived_at)
            for a in self._rows("record_arrivals")
        ]
        latest_arrival = defaultdict(lambda: -inf)
        arrival_times = {}
        for position, is_record, item in sorted(
            arrivals + [(r.place, True, r) for r in self.events]
        ):
            if is_record:
                arrival_times[item] = latest_arrival[position[:2]]
            else:
                latest_arrival[position[:2]] = max(latest_arrival[position[:2]], item)
        return ServiceRun(
            sorted(self.events, key=lambda r: (arrival_times[r], *r.order[1:]))
        )
