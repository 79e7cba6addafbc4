"""Helpers for writing small raw exports. All names and values are synthetic test data, including the corrupt ones."""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.schema.exports import EXPORT_SCHEMAS, FEEDS

Rows = Sequence[Mapping[str, object]]

EXPORT_NAMES = [
    *(
        f"{feed}_{entity}"
        for entity in ("goals", "datapoints")
        for feed in [*FEEDS, "next"]
    ),
    *("raw_pledges", "raw_slope_history", "fitbit_autodata", "strava_autodata"),
]

DEFAULT_CREATED_AT = "2019-01-01T00:00:00+00:00"
DEFAULT_GOAL_KEY = ("ann", "read", datetime(2019, 1, 1))

_DEFAULTS = {
    **{
        "user_id": "ann",
        "goal_id": "read",
        "created_at": DEFAULT_CREATED_AT,
        "data_source": "main",
    },
    **{"username": "ann", "slug": "read", "createdat": DEFAULT_CREATED_AT},
}


def write_export(path: Path, name: str, rows: Rows) -> None:
    """Write one export file. Rows default to `DEFAULT_GOAL_KEY` and the main feed; other columns default to null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [_DEFAULTS | row for row in rows], to_arrow_schema(EXPORT_SCHEMAS[name])
        ),
        path,
    )


def write_exports(output_dir: Path, **tables: Rows) -> str:
    """Write a complete export directory. Tables that aren't provided are written with no rows."""
    for name in EXPORT_NAMES:
        write_export(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def epoch(timestamp: str | datetime) -> str:
    """Format a UTC timestamp as an epoch-seconds string, as used in the exports."""
    timestamp = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return str(int(timestamp.replace(tzinfo=UTC).timestamp()))


class _EdgeCaseGenerator:
    """Generates rows from small pools of edge-case values, so that ties, duplicates and near matches are common."""

    USERS = ["ann", "Ann", "ann ", "", "bo", "čé", "dee", "eli", "fay", "u" * 70]
    NAMES = [
        "reading",
        "Reading",
        "readin",
        "leading",
        "",
        "NULL",
        'a,"b"\\',
        "x\ny",
        "x\r\ny",
        "run🏃",
        "g" * 300,
    ]
    INTEGRATIONS = ["", "", None, "api", "API", "sms", " ", "Manual"]
    BAD_TIMES = [
        *(
            None,
            "",
            "-",
            "2019-02-30T00:00:00+00:00",
            "2019-01-01T24:00:00+00:00",
            "2019-01-01T00:00:00+14:01",
        ),
        *("2019-01-01T00:00:60Z", "2019-01-01T00:00:00", "2019-01-01T00:00:00+00:00\n"),
        *(" 2019-01-01", "２０１９-01-01"),
    ]
    # Timestamps around year boundaries and within New York's DST gap and overlap.
    INSTANTS = [
        *(
            "2017-06-01T12:00:00",
            "2018-12-31T23:59:59",
            "2019-01-01T00:00:00",
            "2019-03-10T02:30:00",
        ),
        *(
            "2019-03-10T04:30:00",
            "2019-03-11T04:30:00",
            "2019-07-01T00:00:00",
            "2019-10-03T09:00:00",
        ),
        *(
            "2019-11-03T01:30:00",
            "2019-12-31T23:59:59",
            "2020-01-01T00:00:00",
            "2020-01-03T10:00:00",
        ),
    ]

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        instants = [datetime.fromisoformat(text) for text in self.INSTANTS]
        self.hot_key = ("ann", "reading", instants[3])
        self.keys = [
            (user, self.pick(*self.NAMES), self.pick(*instants[index:]))
            for index, user in enumerate(self.USERS)
            for _ in range(4)
        ]
        self.keys += [("ann", "reading", instant) for instant in instants]

    def pick(self, *options):
        return self.random.choice(options)

    def mostly(self, default, *edge_cases):
        return default if self.random.random() < 0.85 else self.pick(*edge_cases)

    def later(self, timestamp: datetime) -> datetime:
        days = self.pick(
            -40,
            -1,
            0,
            0,
            1,
            2,
            3,
            7,
            13,
            14,
            29,
            30,
            60,
            89,
            90,
            self.random.randrange(300),
        )
        return timestamp + timedelta(
            days=days, seconds=self.pick(0, 0, 1, 1800, 1801, 3601)
        )

    def offset_time(self, timestamp: datetime) -> str | None:
        tz = timezone(timedelta(minutes=self.pick(0, -300, 330, 840, -30)))
        text = timestamp.replace(tzinfo=UTC).astimezone(tz).isoformat()
        return self.mostly(
            text, text[:19] + ".999" + text[19:], self.pick(*self.BAD_TIMES)
        )

    def epoch(self, timestamp: datetime) -> str | None:
        text = epoch(timestamp)
        return self.mostly(
            text,
            text + ".9",
            text + "000",
            "-",
            "",
            "-5",
            "61200",
            "4102444800",
            "1e9",
            None,
        )

    def number(self) -> str | None:
        edge_cases = [
            "2.5",
            "-2.5",
            "2.49",
            "5.00",
            "1.5e-05",
            "2E3",
            "99999999.5",
            "1e999",
            "NaN",
            "1,5",
            "+5",
            ".5",
        ]
        return self.mostly(
            self.pick("-", "-", "0", "5", "10", "30"), *edge_cases, "", None
        )

    def key(self, is_child: bool) -> tuple[dict, datetime]:
        user, name, created_at = (
            self.hot_key if self.random.random() < 1 / 3 else self.pick(*self.keys)
        )
        if is_child:
            user = self.mostly(user, user, "nobody")
            created_at += timedelta(seconds=self.mostly(0, 3600, -3600, 86400, 86401))
        user = self.mostly(user, user, None)
        name = self.mostly(name, name, None)
        created_at_str = self.offset_time(created_at)
        feed = self.mostly(self.pick(*FEEDS), "MAIN", "other", "f" * 51)
        columns = [
            "user_id",
            "goal_id",
            "created_at",
            "username",
            "slug",
            "createdat",
            "data_source",
        ]
        return (
            dict(
                zip(
                    columns,
                    [user, name, created_at_str, user, name, created_at_str, feed],
                    strict=True,
                )
            ),
            created_at,
        )

    def goals(self) -> dict:
        key, created_at = self.key(is_child=False)
        flag_values = ["TRUE", "true", "FALSE", "FALSE", "TRUE ", "yes", "", None]
        return key | {
            **{
                flag: self.pick(*flag_values)
                for flag in ("has_credit_card", "is_archived", "has_no_excuses")
            },
            "premium_plan": self.pick(
                "", " ", None, "beelite", "BeeMium", "beemium", "planbee", "gold"
            ),
            "end_state": self.pick("", "", "won", "WON", "lost", "paused", None),
            "end_date": self.pick("", self.offset_time(self.later(created_at))),
            "goal_type": self.pick(
                "hustler",
                "hustler",
                "HUSTLER",
                "biker",
                "fatloser",
                "drinker",
                "",
                "t" * 51,
                None,
            ),
            "slope": self.mostly(
                self.pick(1.0, 2.5, -1.0), 0.0, -0.0, float("nan"), float("inf"), None
            ),
            "target_date": self.offset_time(datetime(2099, 12, 31)),
            "respite_days": self.pick(7, 0, -1, None),
            "autodata_source": self.pick(
                *self.INTEGRATIONS, self.pick(*"abcdefghij") * 2
            ),
            "updated_at": self.offset_time(
                created_at + timedelta(days=self.pick(0, 1, 2))
            ),
        }

    def datapoints(self) -> dict:
        key, created_at = self.key(is_child=True)
        logged_at = self.later(created_at)
        fraction = self.mostly("", ".5", ".499999", ".1234567")
        entry_date = logged_at.date() - timedelta(days=self.mostly(0, 1, 2, -2, 400))
        edge_cases = [500.0, 0.0, -0.0, -3.0, float("nan"), float("inf"), None]
        return key | {
            "logged_at": self.mostly(
                f"{logged_at.isoformat()}{fraction}Z", *self.BAD_TIMES
            ),
            "value": self.mostly(self.pick(1.0, 1.5, 2.0, 0.1), *edge_cases),
            "entry_date": self.mostly(
                entry_date.isoformat(),
                "2019-1-1",
                "0000-00-00",
                "2019-02-29",
                *self.BAD_TIMES,
            ),
        }

    def pledges(self) -> dict:
        key, created_at = self.key(is_child=True)
        event = self.mostly(
            self.pick("RCM", "RCM", "P++", "P--", "CRD"),
            "rcm",
            "-",
            "",
            "ADJ",
            "é" * 50,
            None,
        )
        return key | {
            "logged_at": self.epoch(self.later(created_at)),
            "new_amount": self.number(),
            "event": event,
        }

    def history(self) -> dict:
        key, created_at = self.key(is_child=True)
        value = self.pick("-", self.number())
        return key | {
            "end_date": self.epoch(self.later(created_at)),
            "value": value,
            "rate": self.number(),
        }

    def autodata(self) -> dict:
        activities = [
            "Run",
            "run",
            "RUN",
            "VirtualRide",
            "EBikeRide",
            "WheelChair",
            "Wheelchair",
            "aBcD",
            "",
            None,
        ]
        return self.key(is_child=True)[0] | {
            "fitbit_field": self.pick(
                "steps", "Steps", "weight", "floors", "", "mood", "m" * 51, None
            ),
            "metric": self.pick(
                "miles",
                "MILES",
                "Weighted_Duration2",
                "weighted_duration",
                "",
                "watts",
                None,
            ),
            "activitytypes": self.pick(*activities),
        }


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every export, with duplicates across exports and a third of the rows on one goal."""
    generator = _EdgeCaseGenerator(seed)
    row_counts = {
        "goals": 40,
        "datapoints": 250,
        "pledges": 500,
        "history": 400,
        "autodata": 80,
    }
    shared_rows = {
        entity: [getattr(generator, entity)() for _ in range(count // 10)]
        for entity, count in row_counts.items()
    }
    tables = {}
    for name in EXPORT_NAMES:
        entity = name.rpartition("_")[2]
        new_rows = [getattr(generator, entity)() for _ in range(row_counts[entity])]
        tables[name] = new_rows + generator.random.choices(
            shared_rows[entity], k=row_counts[entity] // 5
        )
        generator.random.shuffle(tables[name])
    return tables
