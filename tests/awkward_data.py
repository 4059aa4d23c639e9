"""Generate a small random dataset with a high proportion of edge cases.

Every table has a hot key, ties, duplicates, nulls and invalid values; the malformed text is
intentional.
"""

from __future__ import annotations

import random
from pathlib import Path

from costloom.forecasting.features import FEATURES
from costloom.schemas import COST, HOURLY_METRICS, SAMPLE_METRICS, TABLE_SCHEMAS
from costloom.telemetry.archive import HEADER_NAMES
from tests import builders
from tests.support import INF, NAN, add_parquet_file, time_at

_EDGE_CASE_NAMES = (
    "a",
    "A",
    "a ",
    " ",
    "",
    None,
    "ä",
    "Ä",
    'x,"y"',
    "two\nlines",
    "\U0001f600",
    "～",
)
_BAD_NUMBERS = (
    None,
    "",
    "NaN",
    "Infinity",
    "1e999",
    "1,5",
    "1.5d",
    "0x10",
    "--1",
    "1\n",
    ".",
)
_BAD_TIMES = (
    None,
    "",
    "2026",
    "2026-1-1",
    "2026-02-30",
    "2026-01-01T25:00:00",
    "2026-01-01T10:00",
)
_EDGE_CASE_DOUBLES = (None, NAN, INF, -INF, -1.5, 0.0)


class _TableGenerator:
    """Seeded row generator with one method per input table."""

    def __init__(self, seed: int) -> None:
        self.draw = random.Random(seed)

    def pick(self, *options):
        return self.draw.choice(options)

    def mostly(self, default, *alternatives, chance: float = 0.15):
        return (
            self.draw.choice(alternatives) if self.draw.random() < chance else default
        )

    def key(self, max_key: int) -> int:
        return 1 if self.draw.random() < 0.5 else self.draw.randint(1, max_key)

    def double(self, chance: float = 0.1) -> float | None:
        return self.mostly(
            round(self.draw.uniform(0, 30), 1), *_EDGE_CASE_DOUBLES, chance=chance
        )

    def number_text(self) -> str | None:
        number = self.mostly(
            self.draw.randint(-400, 4000) / 64, 0, "-0", "+.5", "3.", "2E-3", 64
        )
        return self.mostly(self.mostly(f"{number}", f" {number}  "), *_BAD_NUMBERS)

    def time_text(self) -> str | None:
        date_part = f"2026-01-{self.pick(1, 2, 3, 7, 8):02d}"
        time_part = f"{self.pick('T', ' ')}{self.pick('00', '12', '23')}:30:00"
        offset = self.pick("", "Z", "+02:00", "-07:30")
        timestamp = date_part + time_part + self.pick("", ".5", ".000001") + offset
        return self.mostly(
            self.mostly(timestamp, date_part, f" {timestamp} "), *_BAD_TIMES
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return (
            rows
            + self.draw.choices(rows, k=len(rows) // 10)
            + [rows[0]] * (len(rows) // 5)
        )

    def billing_charges(self) -> list[dict]:
        text_columns = ("service_name", "resource_id", "resource_type", "tags")
        return self.with_repeats(
            [
                builders.make_charge(
                    account_id=self.key(12),
                    charge_period_start=self.time_text(),
                    charge_period_end=self.time_text(),
                    billed_cost=self.number_text(),
                    charge_category=self.mostly("Usage", "usage", "Credit", "", None),
                    **{name: self.pick(*_EDGE_CASE_NAMES) for name in text_columns},
                )
                for _ in range(400)
            ]
        )

    def cost_history(self) -> list[dict]:
        return self.with_repeats(
            [
                builders.make_cost_line(
                    account_id=self.key(3),
                    time_bucket=self.time_text(),
                    provider=self.pick(*_EDGE_CASE_NAMES[:8]),
                    service=self.pick("a", "A", "", None),
                    cost_usd=self.number_text(),
                )
                for _ in range(400)
            ]
        )

    def cloud_providers(self) -> list[dict]:
        return [{"provider_name": name} for name in ("a", "A", "Ä", "", "absent")]

    def vm_samples(self) -> list[dict]:
        rows = [
            builders.sample(
                self.draw.uniform(0, 60 * self.pick(2, 30)),
                self.mostly(1, 10, 11, 900, -600),
                fleet_id=self.key(8),
                vm_id=self.key(4),
                **{name: self.double() for name in SAMPLE_METRICS},
            )
            for _ in range(1500)
        ]
        null_time_rows = [
            builders.sample(0, fleet_id=fleet, sampled_at=None) for fleet in (1, 20)
        ]
        constant_rows = [builders.sample(40 * n, fleet_id=21) for n in range(20)]
        null_cpu_rows = [
            builders.sample(40 * n, fleet_id=22, cpu_pct=None) for n in range(9)
        ]
        return self.with_repeats(rows) + null_time_rows + constant_rows + null_cpu_rows

    def telemetry_files(self) -> list[dict]:
        def make_content() -> str:
            header = self.draw.sample(list(HEADER_NAMES.values()), self.mostly(11, 10))
            lines = [
                [
                    (
                        self.mostly(1_767_225_600 + 400 * n, "", "1.5", "1" * 11)
                        if name == HEADER_NAMES["sampled_at"]
                        else (self.number_text() or "").strip("\n")
                    )
                    for name in header
                ][: self.mostly(11, 0, 5)]
                for n in range(40)
            ]
            lines.append(self.mostly(header, [*header, "surplus"]))
            text = builders.make_vm_file(
                lines, [self.mostly(name, f" {name} ") for name in header]
            )
            return self.mostly(
                text, "", f"\n{text}", text.replace("\n", "\r\n"), chance=0.3
            )

        def make_path(site_id: int) -> str:
            name = self.mostly(
                f"{self.key(5)}.csv", "7.CSV", "7 (copy).csv", "_7.csv", "5%.csv"
            )
            return f"site {site_id}/ü/{name}"

        return [
            dict(file_path=make_path(n), fleet_id=self.key(3), content=make_content())
            for n in range(30)
        ]

    def hourly_metrics(self) -> list[dict]:
        lengths = (2300, 260, 231, 92, 45, 26, 9, 8, 3, 2, 1)
        rows = [
            row
            for series_id, length in enumerate(lengths, start=1)
            for row in builders.make_daily_cycle(
                length, series_id, self.draw.randint(0, 9999) / 4
            )
        ]
        rows += builders.make_hourly_series(
            [0.25] * 240, 12
        ) + builders.make_hourly_series([0, 0, 0, 8] * 60, 13)
        rows += builders.make_daily_cycle(80, 14, start=-56 * 365.25 * 24 - 40)
        faults = [
            {"time_bucket": time}
            for time in (None, time_at(3), time_at(3.5), time_at(39), time_at(99))
        ]
        faults += [{self.pick(*HOURLY_METRICS): value} for value in _EDGE_CASE_DOUBLES]
        for series_id, fault in enumerate(faults, start=15):
            faulty_rows = builders.make_daily_cycle(40, series_id)
            faulty_rows[self.pick(4, 38, 39)].update(fault)
            rows += faulty_rows
        return rows

    def deployments(self) -> list[dict]:
        profiles = (
            builders.make_profile(),
            builders.make_profile([], [1], minimum_production_samples=0),
            builders.make_profile(
                [0], [0, 1], minimum_production_samples="5", psi_thresholds=None
            ),
            builders.make_profile(
                model_version=1, psi_thresholds={"moderate": 0, "significant": 9}
            ),
            builders.make_profile([20, 10]),
            builders.make_profile([10, 10.0]),
            builders.make_profile([10, "20"]),
            builders.make_profile(None),
            builders.make_profile(shares=[0.5, 0.5, True]),
            builders.make_profile(shares=[0.5, 0.5, 0.1]),
            builders.make_profile(model_version="1 "),
            builders.make_profile(features=[]),
            builders.make_profile(features={COST: 1}),
            builders.make_profile()[:-3],
            builders.make_profile() + "}",
            "[]",
            "{}",
            None,
        )

        def make_model() -> dict | None:
            weights = [round(self.draw.uniform(-0.01, 0.1), 3) for _ in FEATURES]
            return self.mostly(
                builders.make_telemetry_model(
                    coefficients=weights, intercept=self.double(0.3)
                ),
                None,
                builders.make_telemetry_model(coefficients=weights[1:]),
                builders.make_telemetry_model(
                    coefficients=[self.pick(None, NAN), *weights[1:]]
                ),
                builders.make_telemetry_model(
                    feature_names=self.pick(None, FEATURES[::-1])
                ),
                chance=0.3,
            )

        return [
            builders.make_deployment(
                series_id,
                reference_profile=profile,
                model_version="1" if series_id < 8 else self.mostly("1", " 1 ", "v1"),
                intercept=self.pick(0.0, 1.5, -10.0),
                slope=self.mostly(1.0, NAN, INF),
                production_test_mae=self.double(0.2),
                telemetry_model=make_model(),
            )
            for series_id, profile in enumerate(profiles, start=1)
        ]

    def model_runs(self) -> list[dict]:
        return [
            builders.run(
                run_id,
                series_id=self.key(22),
                run_name=self.pick("naive_baseline", "line", None),
                status=self.mostly("FINISHED", "FAILED", "finished"),
                started_at=time_at(self.draw.randint(0, 20)),
                validation_mae=self.double(),
                test_mae=self.mostly(self.double(), 49.0),
                champion_test_mae=self.mostly(self.double(), 50.0),
                test_samples=self.mostly(30, 29, 0, -1, None),
                feature_names=self.mostly(
                    [COST], None, [], [""], [COST, None], [COST] * 2, ["x"]
                ),
                output_name=self.mostly("predicted_next_hour_cost", None, "other"),
                candidate_version=self.pick(
                    None, None, "", " ", "1", "2", " 2 ", "007", "1" * 10
                ),
                allow_promotion=self.mostly(True, False, None),
            )
            for run_id in range(300)
        ]

    def score_requests(self) -> list[dict]:
        values = ('"7"', "true", "null", "[1]", "{}", "-0.5", "1e999", "7", "0")
        invalid_bodies = (
            None,
            "",
            "{}",
            "[1]",
            "7",
            '{"estimated_cost_index": 1',
            '{"z": 1, "a": 2}',
        )
        bodies = (
            *map(builders.cost_body, values),
            *invalid_bodies,
            builders.cost_body('7, "z": [1]'),
        )
        valid_body = builders.cost_body(21.5)
        return self.with_repeats(
            [
                builders.make_request(
                    n,
                    self.mostly(valid_body, *bodies, chance=0.5),
                    self.mostly(self.key(22), None),
                )
                for n in range(200)
            ]
        )

    def score_uploads(self) -> list[dict]:
        def make_content() -> str:
            notes = (
                "",
                "x",
                '"a,b"',
                '"a\nb"',
                '""',
                '"say ""hi"""',
                '5"',
                '"a\r\n\r\n"',
            )
            edge_cases = (
                '"',
                '"12"',
                '" 3 "',
                '"1,5"',
                '""',
                "-1",
                "",
                "1,2",
                "1e999",
                '"7"""',
            )
            records = [
                f"{self.pick(*notes)},{self.mostly(self.draw.randint(5, 99), *edge_cases)}"
                for _ in range(self.draw.randint(0, 5))
            ]
            header = self.mostly(
                f"note,{COST}", f'"a,b","{COST}"', f"note, {COST}", "", chance=0.3
            )
            return self.pick("\n", "\r\n", "\n\n").join([header, *records]) + self.pick(
                "", "\n"
            )

        return [
            {
                "upload_id": upload_id,
                "series_id": self.mostly(self.key(22), None),
                "file_name": self.mostly("a.csv", "A.CSV", "a.csv.txt", None),
                "content": make_content(),
            }
            for upload_id in range(300)
        ]

    def prediction_log(self) -> list[dict]:
        def make_row(index: int) -> dict:
            minutes = 20 * self.draw.randint(0, 200)
            received_at = time_at(minutes=minutes + self.mostly(65, -30, 600, 5000))
            overrides = {
                "series_id": 1 if index % 3 else self.draw.randint(2, 20),
                "prediction_timestamp_utc": self.mostly(
                    time_at(minutes=minutes), None, chance=0.03
                ),
                "status": self.mostly(
                    "completed", *["awaiting_actual"] * 8, "Completed", None
                ),
            }
            row = builders.make_document(
                index, self.double(), self.double(), **overrides
            )
            row["actual"]["received_timestamp_utc"] = self.mostly(
                received_at, None, chance=0.03
            )
            row["model"]["version"] = self.mostly("1", "2", None, chance=0.05)
            row["data_quality"]["passed"] = self.mostly(True, False, None, chance=0.05)
            struct_columns = (
                "input_features",
                "data_quality",
                "prediction",
                "actual",
                "model",
            )
            return self.mostly(
                row, *[{**row, name: None} for name in struct_columns], chance=0.05
            )

        rows = [make_row(index) for index in range(3000)]
        for row in rows[:100]:
            rows += [
                {**row, "prediction_id": pad + row["prediction_id"]}
                for pad in (" ", "\t")
            ]
        return rows + [{**rows[1], "prediction_id": blank} for blank in ("", " ")]

    def promotion_approvals(self) -> list[dict]:
        def make_row(approval_id: int) -> dict:
            version = self.mostly(
                str(self.key(6)), "*", " * ", " 2 ", "", None, chance=0.25
            )
            overrides = {"series_id": self.key(22), "decided_at": time_at(self.key(20))}
            allow = self.mostly(True, False, None)
            return builders.make_approval(approval_id, version, allow, **overrides)

        return self.with_repeats([make_row(index) for index in range(400)])

    def actual_reports(self) -> list[dict]:
        def make_row(report_id: int) -> dict:
            row = builders.report(
                report_id, self.key(400), self.double(), 20 * self.key(210)
            )
            valid_id = row["prediction_id"]
            edge_case_ids = (
                valid_id.upper(),
                f"{valid_id}\n",
                f" {valid_id}",
                valid_id.replace("a", "b"),
                None,
            )
            return {**row, "prediction_id": self.mostly(valid_id, *edge_case_ids)}

        return self.with_repeats([make_row(index) for index in range(3000)])


def edge_case_rows(table_name: str, seed: int = 0) -> list[dict]:
    """Generate the rows of one table in random order."""
    generator = _TableGenerator(seed)
    rows = getattr(generator, table_name)()
    generator.draw.shuffle(rows)
    return rows


def write_edge_case_data(data_dir: Path, seed: int = 0) -> None:
    """Write all tables, each split across two Parquet files."""
    for table_name in TABLE_SCHEMAS:
        rows = edge_case_rows(table_name, seed)
        add_parquet_file(data_dir, table_name, rows[::2])
        add_parquet_file(data_dir, table_name, rows[1::2])


def write_empty_data(data_dir: Path) -> None:
    """Write an empty Parquet file for each table."""
    for table_name in TABLE_SCHEMAS:
        add_parquet_file(data_dir, table_name, [])
