"""Generate a small dataset with a high proportion of edge cases.

All data is synthetic, including the deliberately corrupted values and keys. Timestamps fall on
and next to every threshold the jobs use, one hot payment key accounts for a third of the
traffic, and offsets cross bitmap word and slice boundaries.
"""

import json
import random
from collections import defaultdict
from pathlib import Path

from tests.support.build import (
    BOOKINGS,
    CHANGELOG,
    CONFIRMATIONS,
    DAY,
    HOUR,
    MINUTE,
    REQUESTS,
    RESPONSES,
    SECOND,
    START,
    as_bytes,
    log_row,
    write_data,
)

THRESHOLDS = [100, SECOND, 10 * SECOND, MINUTE, 5 * MINUTE, 10 * MINUTE, HOUR]
GAPS = [0, 0, 0, 1, 7, *THRESHOLDS, *(threshold + 1 for threshold in THRESHOLDS)]
EDGE_CASE_PAYMENT_UIDS = [
    None,
    "",
    "null",
    7,
    "P1",
    "p1 ",
    'q"\\\n\x1f',
    "dé",
    "dé",
    "\U0001f4b6",
]
EDGE_CASE_PAYMENT_UIDS += ["～", "bad�", {"a": [1, True]}]
CORRUPT_VALUES = [
    None,
    b"",
    b" \t\r\n",
    b"\x0b",
    b"\xc2\x85",
    b"\x00\x01\xfe",
    b'{"payload":"caf\xe9"}',
    b'\xef\xbb\xbf{"payload":"x"}',
    b'{"paymentUID":"p1","status":"FAIL"',
    b"{'payload':'x'}",
    b'{"payload":"x",}',
    b'{"payload":"a\tb"}',
    b'{"other":"a\t}',
    b'{"other":NaN}',
    b'{"other":01}',
    b"null",
    b"42",
    b"[]",
    b"[1]",
    b"[{},{}]",
    b"[[{}]]",
    b"[{'payload':'x'}]",
    b' [ {"eventTime":-5,"paymentUID":"p2","status":" fail"} ] ',
    b'[{"eventTime":"007","payload":{"a":1},"status":null}]',
    b'[{"eventTime":"-5","status":"MAYBE"}]',
    b'{"eventTime":"12","status":"success "}',
    b'{"eventTime":"12\\n","status":"\\tFAIL"}',
    b'{"eventTime":"1234567890123456789","status":"\xc5\xbfuccess"}',
    b'{"eventTime":1.0,"status":200}',
    b'{"eventTime":9223372036854775808,"status":""}',
    b'{"eventTime":{"a":1,"a":2},"status":["FAIL"]}',
    b'{"eventTime":3,"eventTime":"3","status":"FAIL","status":"fail"}',
    b"<fault/>",
    b'[{"paymentUID":"a"}] x',
    b'[{"paymentUID":"a"}] x ]',
    b'[{"paymentUID":1.50,"payload":[ 1e400 ]}]',
]
UNUSUAL_VALUES = [
    b"{}",
    b'\n {"paymentUID" : "p\\u0031", "status" : "FAIL"} and more',
    b'{"paymentuid":"p1","Status":"odd","":null,"a.b":[{"x":1,"x":2}],"n":1e3,"s":"true"}',
    b'{"eventTime":"x","eventTime":-9223372036854775808,"status":1,"status":null}',
    b'{"paymentUID":"p1","paymentUID":"p2","_unread":"x","meta":{"status":"NEW"},"ok":false}',
    b'{"eventTime":9223372036854775807,"paymentUID":true,"payload":["\\"",{}]}',
    b'{"eventTime":-0,"paymentUID":1.50,"correlationId":-0,"payload":{ "a" : 12345678.90 }}',
]
FIRST_OFFSETS = {0: 0, 1: 65_500, 2: 2**32 - 40}


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.sent = defaultdict(list)

    def pick(self, *options):
        return self.random.choice(options)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def headers(self, trace_id):
        standard = [
            ("trace", trace_id),
            ("producer", self.pick("web", "web", "Web", "app", "ALL", None)),
        ]
        extra = [
            ("__TypeId__", "a.B"),
            ("__typeid__", "a.B"),
            (None, "x"),
            None,
            ("hops", b"\xff"),
        ]
        extra += [("__TypeId__", None), ("trace", "stale"), ("producer", "")]
        combined = standard + self.random.sample(extra, self.pick(0, 1, 1, 3))
        return self.pick(None, [], *[self.random.sample(combined, len(combined))] * 12)

    def send(self, topic, ms, key, body, trace_id=None, prefix=b""):
        value = as_bytes(body)
        if self.chance(0.05):
            value = self.pick(
                *UNUSUAL_VALUES, json.dumps(body, ensure_ascii=False).encode()
            )
        self.send_raw(topic, ms, key, prefix + value, trace_id)

    def send_raw(self, topic, ms, key, value, trace_id=None):
        arrival_ms = ms + (
            self.pick(*GAPS, 2 * HOUR, 30 * HOUR) if self.chance(0.2) else 0
        )
        partition = self.pick(0, 0, 1, 2)
        self.sent[topic, partition].append(
            (arrival_ms, ms, key, value, self.headers(trace_id))
        )

    def mangled(self, key: str):
        index = self.random.randrange(len(key))
        head, tail = key[:index], key[index + 1 :]
        typos = [head + tail, head + "ß" + tail, key + "x", "x" + key]
        return self.pick(
            None, "", b"bad\xff-b", "nobody-b", key[:-2], f" {key.upper()}", *typos
        )

    def exchange(self, index: int, ms: int):
        payment_uid = self.pick(
            *["hot"] * 3, *[f"p{index % 23}"] * 2, *[f"once-{index}"] * 3, None
        )
        payment_uid = payment_uid or self.pick(*EDGE_CASE_PAYMENT_UIDS)
        payment_key = (
            payment_uid
            if isinstance(payment_uid, str)
            else as_bytes(json.dumps(payment_uid)).decode()
        )
        correlation_id = self.pick(
            None, "", "shared", *[f"c{index // 2}"] * 4, *[f"own-{index}"] * 3
        )
        for attempt in range(self.pick(1, 1, 1, 2, 3, 4)):
            trace_id = self.pick(None, "busy", *[f"t{index}.{attempt}"] * 8)
            event_time = START + ms + self.pick(0, -3, 250, DAY, -DAY, DAY + 1)
            request_body = {
                "eventTime": self.pick(None, *[event_time] * 6),
                "paymentUID": payment_uid,
                "correlationId": self.pick(
                    correlation_id, correlation_id, f"c{index // 2 + 1}"
                ),
                "payload": self.pick("card 12.50 EUR", "wire 9000 USD ü", "", None),
            }
            self.send(
                REQUESTS,
                ms,
                self.pick(payment_key, payment_key, None, "", b"\xf0\x9f"),
                request_body,
                trace_id,
            )
            for _ in range(self.pick(0, 0, 1, 1, 1, 1, 2, 3)):
                key = (
                    self.mangled(f"{payment_key}-b")
                    if self.chance(0.2)
                    else f"{payment_key}-b"
                )
                response_body = {
                    "bookingRequestId": self.pick(
                        None, None, "p3-b", *[f"{payment_key}-b"] * 5
                    ),
                    "status": self.pick("SUCCESS", "SUCCESS", "FAIL", "FAIL", None),
                    "payload": "done",
                }
                delay = self.pick(*GAPS) * self.pick(1, 1, 1, 1, -1)
                self.send(RESPONSES, ms + delay, key, response_body, trace_id)
            ms += self.pick(*GAPS)

    def published(self, ms: int):
        payment_uid = self.pick(
            "", "null", "a", "A", "é", f"b{self.random.randrange(40)}"
        )
        booking = {
            "bookingRequestId": self.pick(None, *[f"{payment_uid}-b"] * 5),
            "payload": "x",
        }
        self.send(BOOKINGS, ms, self.pick(None, "other"), booking)
        status = self.pick("FAIL", None)
        confirmation = {"eventTime": ms, "correlationId": f"c{ms}", "status": status}
        if self.chance(0.8):
            self.send(
                CONFIRMATIONS, ms, self.pick(None, *[payment_uid] * 5), confirmation
            )
        stored_at = self.pick(START + ms, -1, 0).to_bytes(8, "big", signed=True)
        entry = {"eventTime": ms, "paymentUID": payment_uid, "correlationId": f"c{ms}"}
        self.send(CHANGELOG, ms, f"{payment_uid}-b", entry, prefix=stored_at)
        corrupt_values = [
            b"",
            b"{}",
            stored_at,
            stored_at + b"{",
            stored_at + b'{"eventTime":"1"}',
        ]
        self.send_raw(
            CHANGELOG,
            ms,
            f"{payment_uid}-b",
            self.pick(None, None, None, *corrupt_values),
        )

    def rows(self) -> list[dict]:
        rows = []
        for (topic, partition), records in self.sent.items():
            offset = FIRST_OFFSETS[partition]
            for _, ms, key, value, headers in sorted(
                records, key=lambda record: record[0]
            ):
                num_deliveries = self.pick(*[1] * 20, 2, 5)
                rows += [
                    log_row(topic, offset, ms, key, value, partition, headers)
                ] * num_deliveries
                offset += self.pick(*[1] * 30, 2, 64, 200_000)
        self.random.shuffle(rows)
        return rows

    def commits(self, rows) -> list[tuple]:
        commits = [
            ("elsewhere", "other.topic", 0, offset, START - offset) for offset in (5, 9)
        ]
        for r in self.random.sample(
            [r for r in rows if r["topic"] in (REQUESTS, RESPONSES)], 90
        ):
            consumer_group = (
                self.pick("correlator", "archiver")
                if r["partition_no"] != 1
                else "archiver"
            )
            committed_at = r["record_ts"] // DAY * DAY + self.pick(
                0, 0, 3 * DAY, -DAY, 5
            )
            position = (
                r["topic"],
                r["partition_no"],
                r["record_offset"] + self.pick(0, 1, 2),
            )
            commits += [(consumer_group, *position, committed_at)] * self.pick(1, 1, 2)
        return commits

    def acks(self, rows) -> list[tuple]:
        acks = [(START, "other.topic", 0, 0, START, None)]
        for r in (r for r in rows if r["topic"] in (BOOKINGS, CONFIRMATIONS)):
            for _ in range(self.pick(0, 1, 1, 3)):
                partition = self.pick(None, *[r["partition_no"]] * 6)
                offset = self.pick(None, 10**12, *[r["record_offset"]] * 6)
                error = self.pick("timeout", "Timeout", "fenced", *[None] * 8)
                acked_at = r["record_ts"] + self.pick(5, 5, -3, DAY)
                acks.append(
                    (acked_at, r["topic"], partition, offset, r["record_ts"], error)
                )
        return acks

    def arrivals(self, rows) -> list[tuple]:
        timestamps = {
            (r["topic"], r["partition_no"], r["record_offset"]): r["record_ts"]
            for r in rows
        }
        timestamps[REQUESTS, 0, 10**12] = START
        positions = [
            pos for pos in timestamps if pos[0] in (REQUESTS, RESPONSES) and pos[2]
        ]
        arrivals = [
            (*pos, timestamps[pos] + self.pick(0, 3, 3, -2, SECOND))
            for pos in positions
        ]
        return [
            arrival for arrival in arrivals for _ in range(self.pick(0, 2, *[1] * 20))
        ]


def write_edge_case_data(data_dir: Path, seed: int = 0) -> str:
    generator = _DataGenerator(seed)

    def random_time_ms() -> int:
        return (
            generator.pick(0, 1, 2, 4, 8, 9) * DAY
            + generator.pick(0, 1, 2, 23) * HOUR
            + generator.pick(*GAPS)
        )

    for index in range(500):
        generator.exchange(index, random_time_ms())
    for _ in range(80):
        generator.published(random_time_ms())
    for topic in (REQUESTS, RESPONSES, BOOKINGS, CONFIRMATIONS):
        for value in CORRUPT_VALUES + UNUSUAL_VALUES:
            generator.send_raw(
                topic, random_time_ms(), generator.pick("hot-b", "p1-b", None), value
            )
    generator.send_raw(RESPONSES, 12 * DAY, "hot-b", b"the newest record is invalid")
    generator.send(
        REQUESTS, 0, "long", {"paymentUID": "long", "payload": 'x\\"y ' * 30_000}
    )

    rows = generator.rows()
    pending_ids = [
        "hot-b",
        "nobody-b",
        "null-b",
        "p3-b",
        "",
        "untouched-b",
        "also untouched-b",
    ]
    snapshot = [
        (
            booking_id,
            generator.pick(None, 5),
            booking_id[:-2],
            f"s{age}",
            generator.pick(None, "€"),
            START - age,
        )
        for booking_id, age in zip(
            pending_ids, (0, 1, DAY, 90 * DAY, -20 * DAY, -9 * DAY, -5 * DAY)
        )
    ]
    return write_data(
        data_dir,
        rows,
        pending_snapshot=snapshot,
        offset_commits=generator.commits(rows),
        send_acks=generator.acks(rows),
        record_arrivals=generator.arrivals(rows),
    )
