"""Small source tables of edge cases: nulls, ties, duplicates, blanks, NaN and timestamps at rule boundaries.

All data is synthetic, including the phone numbers, addresses and corrupt log files.
"""

import json
import random
from datetime import date, datetime, time, timedelta

from tests.support import RUN_DATE, at

NAN, INFINITY = float("nan"), float("inf")
ONE_MICROSECOND = timedelta(microseconds=1)
BATCH_ID_STEP = 9001
CAMPAIGNS = [
    "reactivation_sms",
    "price_drop_sms",
    "saved_search_sms",
    "007",
    "_Été/50% a=b:c*",
    "",
]
MODELS = ["v3.2.0", "v3.2.0", "v3.2.0", "v4", "V4", "late"]
STATUS_CODES = [
    200,
    200,
    200,
    299,
    429,
    429,
    500,
    503,
    599,
    None,
    None,
    199,
    300,
    400,
    499,
    600,
]
RETRY_AFTER_HEADERS = [
    None,
    "2",
    "0",
    "-0",
    "-5",
    " 3 ",
    "1e1",
    ".5",
    "4.",
    "+1",
    "1e999",
    "nan",
    "inf",
    "",
    "soon",
    "1_0",
    "2d",
]
METRICS = {
    "system.cpu.user": (95.0, 85.0),
    "system.mem.pct_usable": (5.0, 15.0),
    "system.disk.in_use": (90.0, 10.0),
    "system.io.await": (300.0, 200.0),
    "system.mem.used": (900.0, -3.0),
    "kubernetes.memory.requests": (900.0, 0.0),
}
SENT_LOGS = [
    '{"a": ["r1", "r2"]}',
    ' {\n "a" : [ "r2" , "r1", "r1" ] , "b": []\t}\r\n',
    '{"a": ["r1"], "b": ["r1"], "a": ["r3", "r\\u00e9"]}',
    '{"a": 1, "a": ["r4"]}',
    '{"a": ["r4"], "a": 1}',
    '{"reactivation_sms": ["", "\\"", "r1", "\\uffff", "\\ud83c\\udfe0"], "": ["r5"]}',
    "{}",
    '{"a": []}',
    '{"a": [1]}',
    '{"a": ["r1", null]}',
    '{"a": [null]}',
    '{"a": [["r1"]]}',
    '{"a": null}',
    '{"a": "r1"}',
    '{"a": "[\\"r1\\"]"}',
    '{"a": {"b": ["r1"]}}',
    '{"a": ["r1"]} and more',
    '{"a": ["r1"]}]',
    '{"a": ["r1"]}, {"b": []}',
    '{"a": ["r1"]}, {"b": []}]',
    '{"a": ["r1",]}',
    '{"a": ["r\t1"]}',
    '{"a": ["r1", "r',
    "{'a': ['r1']}",
    '[{"a": ["r1"]}]',
    '["r1"]',
    "null",
    "",
    None,
]
LOG_LINES = [
    "INFO batch_attempt campaign_id=a batch_size=100 attempt=0 status=200 latency_ms=12.5",
    "INFO batch_attempt campaign_id=a=é batch_size=007 attempt=2147483647 status=200 latency_ms=0.0",
    "INFO batch_attempt campaign_id=a batch_size=2147483648 attempt=0 status=200 latency_ms=12.5",
    f"INFO batch_attempt campaign_id=a batch_size=1 attempt=0 status=200 latency_ms={'9' * 400}.0",
    "INFO batch_attempt campaign_id=a batch_size=1 attempt=0 status=200 latency_ms=12",
    "INFO batch_attempt campaign_id=a batch_size=1 attempt=0 status=200 latency_ms=12.5\r",
    "INFO batch_attempt campaign_id=a batch_size=١ attempt=0 status=200 latency_ms=12.5",
    "WARNING rate_limited campaign_id=a attempt=1 sleeping=2.25s",
    "WARNING rate_limited campaign_id=a attempt=1 sleeping=2.25",
    "ERROR rate_limited campaign_id=a attempt=1 sleeping=2.25s",
    "WARNING transient_error campaign_id=a attempt=1 status=503 sleeping=3.50s",
    "WARNING batch_exception campaign_id=a attempt=0 error= sleeping=1.50s latency_ms=30000.0",
    "WARNING batch_exception campaign_id=a attempt=0 error=error=$1 \\ sleeping=9.0s\r sleeping=1.5s latency_ms=1.0",
    "ERROR batch_permanent_failure campaign_id=a attempt=0 status=400 batch_size=5",
    "ERROR batch_retries_exhausted campaign_id=a batch_size=5",
    "ERROR batch_dropped campaign_id=a batch_size=5",
    "ERROR batch_dropped campaign_id=a b batch_size=5",
    "ERROR batch_dropped campaign_id=a batch_size=5 ",
    f"ERROR persist_failed campaign_id=a batch_size=5 error={'disk full ' * 900}duplicate_risk=true",
    "ERROR persist_failed campaign_id=a batch_size=5 error=disk full duplicate_ri",
    "INFO task started",
]
LOG_TIMES = ["2024-03-10T02:30:00.123"] * 6 + [
    "2024-02-30T05:00:00.000",
    " 2024-04-01T05:00:00.000",
    "05:00",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all source tables.

    The only guarantees are that required columns are non-null and rows sharing a key are exact duplicates.
    """
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        self.renters = [f"r{index}" for index in range(150)] + [
            "",
            " r1",
            "R1",
            "ré",
            "\uffff",
            "🏠",
        ]
        return {
            "renter_activity": self.with_repeats(self.event() for _ in range(2500)),
            "renter_profiles": self.with_repeats(self.profile() for _ in range(500)),
            "suppression_list": self.with_repeats(
                self.suppression() for _ in range(40)
            ),
            "renter_send_scores": self.with_repeats(self.score() for _ in range(4000)),
            "campaign_config": list(self.config()),
            "sent_ledger": self.with_repeats(self.entry() for _ in range(1500)),
            "campaign_runs": self.with_repeats(self.report() for _ in range(250)),
            "task_runs": self.unique(
                (self.task_try() for _ in range(900)),
                *self.run(),
                "task_id",
                "try_number",
            ),
            "send_attempts": self.with_repeats(
                call for index in range(-20, 500) for call in self.calls(index)
            ),
            "provider_deliveries": self.with_repeats(
                row for index in range(500) for row in self.callbacks(index)
            ),
            "worker_files": list(self.files()),
            "worker_metrics": self.with_repeats(
                self.unique(self.samples(), "host", "metric", "sampled_at")
            ),
        }

    def with_repeats(self, rows) -> list[dict]:
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def unique(self, rows, *key_cols: str) -> list[dict]:
        return list(
            {tuple(row[column] for column in key_cols): row for row in rows}.values()
        )

    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.85 else self.choice(edge_cases)

    def renter(self) -> str:
        return self.mostly(self.choice(self.renters), "r1", "r2")

    def day(self, days_back: int = 20) -> date:
        return RUN_DATE - timedelta(days=self.randint(-1, days_back))

    def moment(self, day: date) -> datetime:
        offset = timedelta(hours=self.choice([0, 0, 5, 5.25, 6, 8, 13]))
        return (
            datetime.combine(day, time())
            + offset
            + self.choice([-1, 0, 0, 1]) * ONE_MICROSECOND
        )

    def run(self, days_back: int = 20) -> dict:
        run_id = self.mostly("scheduled", "manual", "")
        return {
            "campaign_id": self.choice(CAMPAIGNS),
            "run_date": self.day(days_back),
            "dag_run_id": run_id,
        }

    def event(self) -> dict:
        event_types = ["search"] * 5 + [
            "page_view",
            "application_complete",
            "lease_signed",
        ]
        return {
            "renter_id": self.mostly(self.renter(), None, "r1"),
            "event_type": self.mostly(
                self.choice(event_types), None, "Search", "search "
            ),
            "event_timestamp": self.mostly(
                self.moment(self.day(110)), None, at("01-26"), at("03-10 02:30")
            ),
            "channel": self.mostly("web", None, "ios", "Web"),
            "utm_source": self.mostly("mail", None, "", "\u3000\n", "\u200b"),
        }

    def profile(self) -> dict:
        phone = f"+999{self.randrange(1500):07}"
        email = f"é{self.randrange(1500)}@example.com"
        return {
            "renter_id": self.mostly(self.renter(), None, "r1", "r3"),
            "email": self.mostly(
                email,
                None,
                "",
                "\u2003",
                "none",
                f" {email[0]}{email[1:].upper()} ",
                email.upper(),
            ),
            "phone": self.mostly(
                phone,
                None,
                "",
                " \t\x85",
                "\xa0",
                "\x1c",
                "n/a",
                "12345",
                f"({phone[1:]}) ",
            ),
            "last_login": self.mostly(
                self.moment(self.day(100)), None, at("03-26"), at("02-01"), at("02-01")
            ),
            "subscription_status": self.mostly(
                self.choice(["churned"] * 3 + ["active"]), None, "Churned"
            ),
            "sms_consent": self.mostly(True, None, False),
            "email_consent": self.mostly(True, None, False),
            "dnd_until": self.mostly(
                None, self.moment(self.day()), at("04-25"), datetime(9999, 12, 31)
            ),
            "created_at": self.mostly(at("01-01"), None, at("01-02")),
        }

    def suppression(self) -> dict:
        return {
            "renter_id": self.mostly(
                self.choice(self.renters[130:150]), None, "unknown"
            ),
            "suppression_reason": self.choice(
                ["bounced", "complained", "unsubscribed", "Bounced", None]
            ),
            "suppressed_at": self.mostly(self.moment(self.day()), None),
        }

    def score(self) -> dict:
        model = self.mostly(self.choice(MODELS), None, "v3.2.0")
        day = self.choice(
            [RUN_DATE] * 3
            + [date(2024, 4, 12), date(2024, 4, 11), date(2024, 4, 2), self.day(4)]
        )
        scored_at = (
            datetime.combine(day, time(6, 0, 0, day.day % 2))
            if model == "late"
            else self.moment(day)
        )
        return {
            "renter_id": self.mostly(self.renter(), None, "r1"),
            "predicted_conversion_probability": self.mostly(
                self.randrange(101) / 100, None, NAN, -1.0, 1.25, 0.3, 0.0
            ),
            "model_version": model,
            "scored_at": self.mostly(scored_at, None, scored_at),
        }

    def config(self):
        settings = [
            ("churned_renters", "v3.2.0", 0.3, "skip"),
            ("churned_renters", "late", 0.5, "send_unfiltered"),
            ("churned_renters", "unknown", 0.5, "fail"),
            ("active_renters", "v4", 0.0, None),
            ("churned_renters", "v4", 0.7, "fail"),
            ("churned_renters", "V4", -1.0, "skip"),
            ("paused_renters", "v3.2.0", 0.3, None),
            ("churned_renters", "late", 0.3, "Fail"),
        ]
        for campaign_id, row in zip(
            [*CAMPAIGNS, "nobody", "miscased"], settings, strict=True
        ):
            columns = ("segment", "model_version", "score_threshold", "timeout_action")
            yield {"campaign_id": campaign_id, **dict(zip(columns, row))}

    def entry(self) -> dict:
        campaign_id = self.choice([*CAMPAIGNS, *CAMPAIGNS[:1] * 4])
        return {
            "campaign_id": campaign_id,
            "run_date": self.mostly(self.day(), RUN_DATE),
            "renter_id": self.renter(),
        }

    def report(self) -> dict:
        audience_count = self.mostly(self.choice([50, 100, 101]), 0, 25, 200, 201, 900)
        return {
            **self.run(40),
            "audience_count": audience_count,
            "total_sent": self.choice([0, audience_count * 9 // 10, audience_count]),
            "total_failed": self.choice([0, 0, 10]),
            "total_skipped": self.choice([0, 5]),
            "elapsed_seconds": self.choice([0.0, 1.5]),
            "status": self.choice(
                ["success"] * 4 + ["failed", "failed", "skipped", "Success"]
            ),
        }

    def task_try(self) -> dict:
        run_key = self.run(self.choice([3, 60]))
        started_at = datetime.combine(run_key["run_date"], time(5)) + timedelta(
            seconds=self.choice([0, 10, 60, 400])
        )
        duration = timedelta(
            seconds=self.choice([-5, 0, 20, 50, 60, 200.5, 10_800, 10_800.001, 90_000])
        )
        return {
            **run_key,
            "task_id": self.choice(["build", "validate", "send", "report"]),
            "try_number": self.randint(1, 3),
            "host": self.mostly(self.choice(["h1", "h2"]), None, "idle"),
            "started_at": self.mostly(started_at, None),
            "ended_at": self.mostly(started_at + duration, None),
            "status": self.choice(
                ["success", "success", "success", "skipped", "failed", "running"]
            ),
        }

    def calls(self, batch_index: int):
        hot_run_key = {
            "campaign_id": CAMPAIGNS[0],
            "run_date": RUN_DATE,
            "dag_run_id": "scheduled",
        }
        lane_key = {**self.choice([hot_run_key, self.run()]), "lane": self.randrange(2)}
        attempted_at = at("04-25 23:50") + timedelta(
            seconds=self.randrange(0, 6000, 20)
        )
        for attempt in sorted(self.sample(range(6), self.randint(1, 4))):
            attempted_at += timedelta(seconds=self.choice([0, 1, 2.0005, 3, 5, 9, 40]))
            yield {
                **lane_key,
                "lane": self.mostly(lane_key["lane"], lane_key["lane"], 9),
                "batch_id": batch_index * BATCH_ID_STEP,
                "attempt": attempt,
                "batch_size": self.choice([1, 10, 100]),
                "attempted_at": attempted_at,
                "status_code": self.choice(STATUS_CODES),
                "retry_after": self.choice(RETRY_AFTER_HEADERS),
                "latency_ms": self.mostly(
                    self.choice([0.0, 49.9, 50.0, 1000.5, 1e4]),
                    None,
                    NAN,
                    INFINITY,
                    -1.0,
                ),
                "error": self.mostly(None, "", "disk full"),
                "renter_ids": self.choice(
                    [None, [], [self.renter(), None, "r1", "r1"], [self.renter()]]
                ),
            }

    def callbacks(self, message_index: int):
        ledger_entry = self.entry()
        sent_at = at("04-25 05:00") + timedelta(minutes=self.choice([0, 30, 60, 120]))
        for _ in range(self.randint(1, 4)):
            statuses = (
                ["accepted"] * 4
                + ["delivered"] * 3
                + ["bounced", "failed", "unsubscribed", "complained"]
            )
            yield {
                "message_id": f"m{message_index}",
                "campaign_id": self.mostly(
                    ledger_entry["campaign_id"], ledger_entry["campaign_id"], "007"
                ),
                "run_date": self.mostly(ledger_entry["run_date"], None),
                "renter_id": self.mostly(ledger_entry["renter_id"], None, "r1"),
                "status": self.mostly(self.choice(statuses), "Delivered", "queued"),
                "occurred_at": sent_at
                + timedelta(seconds=self.choice([0, 0, 1.5, 7, 3600, 3601])),
            }

    def files(self):
        filenames = ["a_2024-04-25.json"] * 2 + [
            "a_2024-02-30.json",
            "a.json",
            "a_2024-04-25.json.tmp",
            "a.JSON",
        ]
        for log_index, content in enumerate(SENT_LOGS):
            for file_index, filename in enumerate(filenames):
                host = self.choice(["h1", "h2", "H1"])
                yield {
                    "path": f"{host}/{log_index}-{file_index}/{filename}",
                    "host": host,
                    "content": content,
                }
        full_sent_log = json.dumps(
            {campaign_id: sorted(self.renters) for campaign_id in CAMPAIGNS}
        )
        yield {"path": "h1/all_2024-04-20.json", "host": "h1", "content": full_sent_log}
        for log_index in range(4):
            lines = [
                self.mostly(f"{self.choice(LOG_TIMES)} {line}", "", line)
                for line in LOG_LINES * 2
            ]
            yield {
                "path": f"h1/{log_index}/send.log",
                "host": "h1",
                "content": "\n".join(lines),
            }
        yield {"path": "h1/unreadable/send.log", "host": "h1", "content": None}

    def samples(self):
        for _ in range(4000):
            metric = self.choice(list(METRICS))
            breaching_value, non_breaching_value = METRICS[metric]
            minute = at("04-25 04:55") + timedelta(
                days=-self.randrange(3), minutes=self.randrange(40)
            )
            yield {
                "host": self.choice(["h1", "h2", "h3"]),
                "worker_pool": self.mostly("campaign", None, "default", "campaign"),
                "metric": metric,
                "sampled_at": minute
                + timedelta(seconds=self.choice([0, 10, 59.999999])),
                "value": self.mostly(
                    breaching_value + self.randrange(9),
                    non_breaching_value,
                    None,
                    NAN,
                    INFINITY,
                ),
            }
